"""Deal documents into shards of nearly equal size, equal texts together, longest processing time first.

Groups of equal texts, largest first, go to the shard with the least so far, kept in a heap. Only groups that matter
for the balance are dealt one by one: those over a thousandth of a shard, of which there are at most a thousand per
shard. All smaller groups are joined into bundles by hash before. So the heap sees a bounded number of sizes, however
many documents there are.
"""

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwell.llm.running import running_total
from staffwell.llm.storage import stored

PER_SHARD = 1_000
BUNDLES_PER_SHARD = 256


def deal(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """A shard for each name: the largest first, each to the least loaded shard; ties by name and shard number."""
    heap, dealt = [(0, shard) for shard in range(shards)], {}
    for name in sorted(sizes, key=lambda x: (-sizes[x], x)):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + sizes[name], shard))
        dealt[name] = shard
    return dealt


def _assigned(rows: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` to rows with ``text_key``, by the ``size`` of all rows with it in ``sizes``."""
    groups = sizes.groupBy("text_key").agg(F.sum("size").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * (shards * PER_SHARD) > total
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("text_key"), F.lit(shards * BUNDLES_PER_SHARD)))
    parts = groups.groupBy(F.when(large, F.col("text_key")).otherwise(bundle).alias("part")).agg(F.sum("size").alias("size"))
    dealt = deal({row["part"]: row["size"] for row in parts.collect()}, shards)
    table = F.broadcast(rows.sparkSession.createDataFrame(list(dealt.items()), "part string, shard int"))
    single = table.select(F.col("part").alias("__single"), F.col("shard").alias("__one"))
    bundled = table.select(F.col("part").alias("__bundle"), F.col("shard").alias("__many"))
    found = rows.join(single, F.col("text_key") == F.col("__single"), "left").join(bundled, bundle == F.col("__bundle"), "left")
    return found.withColumn("shard", F.coalesce("__one", "__many")).drop("__single", "__one", "__bundle", "__many")


def _measured(docs: DataFrame, *columns: str) -> DataFrame:
    """Narrow rows: ``columns``, the ``size`` and checksum of each text and a key that equal texts share."""
    text = F.coalesce("text", F.lit(""))
    return stored(docs.select(*columns, (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("text_key")))


def with_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """All columns of ``docs`` and ``shard``, from 0 on, in the place of any earlier one; dealt as in ``sharded``."""
    keyed = docs.drop("shard").select(F.struct("*").alias("row"), F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))
    return _assigned(keyed, _measured(docs), shards).select("row.*", "shard")


def sharded(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The shard and place of each document.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (bytes of the text and one for its end), ``text_crc32``,
    ``shard`` from 0 on and ``slot``, the place within the shard, without gaps. A null text counts as empty. Rows with
    equal texts share a shard even if they outweigh all others.
    """
    rows = _measured(docs, "doc_id")
    placed = running_total(_assigned(rows, rows, shards).withColumn("one", F.lit(1)), "shard", "one", ["doc_id", "text_crc32"], "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("bigint").alias("slot"))
