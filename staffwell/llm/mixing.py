"""Mix sources by weight.

Each document gets a random key by hash. Within its source, documents are sorted by key, and running sums of their
sizes show where the budget of the source ends. A source that is smaller than its budget is taken again.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwell.llm.running import running_total
from staffwell.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def budgets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add ``target`` to ``source`` and ``source_size``: each source's part of the whole size.

    Sources in order of their names, null last, have the ``weights`` in turn. No target is above ``most`` times the
    source's size; what is above goes to the others by weight. There is one row per source, so one task sorts them.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weighed = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(names) - 1) % len(weights) + 1))
        .withColumn("room", most * F.col("source_size") / F.col("weight"))
        .withColumn("full", F.coalesce(F.sum(most * F.col("source_size")).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("rest", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
    )
    # What a unit of weight gets if all sources with less room are full; the true share is the largest of these.
    share = (F.sum("source_size").over(everything) - F.col("full")) / F.col("rest")
    shared = weighed.withColumn("share", share).withColumn("share", F.max("share").over(everything))
    return shared.select("source", "source_size", F.least(most * F.col("source_size"), F.col("weight") * F.col("share")).alias("target"))


def mixture(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """How much of each document a mix of the whole size takes.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` of the
    source and the words ``taken``, more than ``size`` if the document is repeated. The last document of a source is
    taken in part, so that each source gives its target to the word. Null texts have no words. Rows with the same
    doc_id are documents of their own; every run takes the same ones.
    """
    sizes = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")))
    sources = budgets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most).withColumnRenamed("source", "__source")
    keyed = running_total(sizes, "source", "size", ["doc_id", "size"], "before")
    budget = F.round("target").cast("bigint")
    size = F.greatest("source_size", F.lit(1))
    epochs = F.floor(budget / size)
    last = F.least(F.greatest(budget - epochs * F.col("source_size") - F.col("before"), F.lit(0)), F.col("size"))
    joined = keyed.join(sources, F.col("source").eqNullSafe(F.col("__source")))
    return joined.select("doc_id", "source", "size", "source_size", "target", (epochs * F.col("size") + last).cast("bigint").alias("taken"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """The documents of the mix, all columns, as often as they are taken.

    Texts stay whole: the one at the end of a source's budget is there in full if at least half of it is in the mix.
    Rows that share a doc_id, such as those of an earlier mix, are taken alike. Documents without words or doc_id are
    never taken.
    """
    taken = mixture(docs, weights, most).groupBy(F.col("doc_id").alias("__id")).agg(F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("__times"))
    found = docs.join(taken.where("__times > 0"), F.col("doc_id") == F.col("__id"))
    return found.withColumn("__time", F.explode(F.sequence(F.lit(1), "__times"))).select(*[docs[c] for c in docs.columns])
