"""Groups of nearly equal documents by b-bit MinHash.

Of each document's shingles, runs of words, 512 hashes each keep the smallest value. Documents that agree in all values
of one of 32 bands, 5 hashes each, are candidates. Two low bits of every value, packed into 16 numbers, estimate how
similar a pair is: bits that agree by chance are taken off. What may be similar enough is then confirmed on the full sets
of shingles.

Documents with equal sets are one from the start. Everyone is compared with a few centres, which are the same ones in all
bands of a group of copies. Only members that this leaves in another group than their centre are compared with all whom
they share a band with, so that no link between groups is lost.

Comparisons take place in cells: a slice of one side of a group against a slice of the other. A text travels once to each
cell, not once for each pair, a group of any size is spread over many cells, and only links leave them.
"""

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwell.llm.storage import stored
from staffwell.llm.words import Words, hashed_words, mix, pieces, utf8, word_runs

BANDS, ROWS = 32, 5
HASHES = 512
#: How far an estimate may be under the true similarity: about five standard deviations.
MARGIN = 0.11
#: The member whose doc_id is the closest to one of these, as the smallest number after an exclusive or, is a centre.
CENTRES = (0, 0x2A5D39C16B7E94F3, 0x55A2C63E94816B0C, 0x7C9B5A3366E1D2A5)
#: Rows of 64 bits in the table that tells which texts to compare: about 20 MB when full.
FILTER_WORDS = 1 << 19
_random = np.random.default_rng(20)
_FACTORS = _random.integers(1, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(1, 1 << 32, HASHES, dtype=np.uint32)
_U = np.uint64


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted. A text of fewer than ``size`` words has one, one without words none."""
    runs, first = word_runs(words, size)
    for k in range(len(first) - 1):
        if first[k + 1] > first[k]:
            yield np.unique(runs[first[k] : first[k + 1]])
        else:
            whole = words.hashes[words.first[k] : words.first[k + 1]]
            yield mix(np.array([int.from_bytes(whole.tobytes(), "little") % ((1 << 61) - 1)], np.uint64) + _U(len(whole))) if len(whole) else whole


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    data, offsets = utf8(texts)
    for a, b in pieces(offsets):
        yield from shingle_sets(hashed_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]), size)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash over the shingles."""
    short, least = (shingles >> _U(32)).astype(np.uint32), np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for a in range(0, len(short), 2048):
        least = np.minimum(least, ((short[a : a + 2048] ^ _SHIFTS[:, None]) * _FACTORS[:, None]).min(axis=1))
    return least


_PROFILE = "doc_id bigint, n_shingles bigint, content binary, bands array<int>, bits array<bigint>"


def _profiles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in pieces(offsets):
                sets = list(shingle_sets(hashed_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]), size))
                least = np.array([signature(x) for x in sets]).reshape(-1, HASHES)
                bands = np.zeros((len(sets), BANDS), np.uint64)
                for k in range(ROWS):
                    bands = mix(bands + least[:, k : BANDS * ROWS : ROWS] + _U(1))
                low = (least * np.uint32(0x9E3779B1)) >> np.uint32(30)
                bits = np.packbits(np.stack([low >> 1, low & 1], axis=2).astype(np.uint8).reshape(len(sets), -1), axis=1).view(np.int64)
                content = [int(np.bitwise_xor.reduce(mix(x))).to_bytes(8, "little") + int(np.add.reduce(mix(x ^ _U(5)))).to_bytes(8, "little") if len(x) else None for x in sets]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(a, b - a),
                    "n_shingles": np.array([len(x) for x in sets], np.int64),
                    "content": pa.array(content, pa.binary()),
                    "bands": _lists((bands >> _U(32)).astype(np.uint32).view(np.int32)),
                    "bits": _lists(bits),
                })

    return run


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def estimate(one: str, other: str) -> Column:
    """The similarity of two documents by their packed ``bits``, without the quarter of pairs that agree by chance."""
    differ = [F.col(one)[k].bitwiseXOR(F.col(other)[k]) for k in range(HASHES // 32)]
    lanes = sum((F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))) for x in differ), F.lit(0))
    return 1 - lanes / HASHES / 0.75


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in the distinct ``ids``, without shuffling the texts of most others.

    Hashed ids set bits in a table of at most ``FILTER_WORDS`` rows, which is small enough to broadcast at any size of the
    corpus. Rows without their bit are dropped before the exact join; the fuller the table, the more rows reach that join.
    """
    word = lambda column: F.pmod(F.xxhash64(column), F.lit(FILTER_WORDS))
    bit = lambda column: F.pmod(F.hash(column), F.lit(64))
    words = ids.groupBy(word("wanted").alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit("wanted"))).alias("set"))
    passed = docs.join(F.broadcast(words), word("doc_id") == F.col("word")).where(F.call_function("getbit", F.col("set"), bit("doc_id")) == 1)
    # An inner join, as Spark would move a semi join ahead of the filter.
    return passed.drop("word", "set").join(ids, F.col("doc_id") == F.col("wanted")).drop("wanted")


def _cells(sides: DataFrame, weight: int) -> DataFrame:
    """Deal the rows of each ``key`` into cells ``i``, ``j``, in which every left row meets every right one exactly once.

    ``sides`` has ``key``, ``doc_id``, ``left`` and ``weight``; a cell takes about ``weight`` of either side.
    """
    slices = lambda side: (F.coalesce(F.sum(F.when(side, F.col("weight"))), F.lit(0)) / weight).cast("int")
    counts = sides.groupBy(F.col("key").alias("of")).agg(slices(F.col("left")).alias("last_i"), slices(~F.col("left")).alias("last_j"))
    dealt = sides.join(counts, F.col("key") == F.col("of"))
    own = lambda last: F.array(F.pmod(F.xxhash64("doc_id"), F.col(last) + 1).cast("int"))
    every = lambda last: F.sequence(F.lit(0), F.col(last))
    dealt = dealt.withColumn("i", F.explode(F.when(F.col("left"), own("last_i")).otherwise(every("last_i"))))
    dealt = dealt.withColumn("j", F.explode(F.when(F.col("left"), every("last_j")).otherwise(own("last_j"))))
    return dealt.drop("of", "last_i", "last_j", "weight")


def _linked(sides: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between left and right rows of the same ``key`` but different ``own`` group, by their full sets.

    Of the links between a left row and one group, each cell returns one.
    """

    def run(cell: pa.Table) -> pa.Table:
        ids, own, left = (cell[name].to_numpy() for name in ("doc_id", "own", "left"))
        sets = list(_sets(cell["text"], size))
        right = np.flatnonzero(~left)
        lengths = np.array([len(sets[k]) for k in right], np.int64)
        right, lengths = right[lengths > 0], lengths[lengths > 0]
        found = []
        if len(right):
            shingles, first = np.concatenate([sets[k] for k in right]), np.cumsum(lengths) - lengths
            for k in np.flatnonzero(left):
                if len(sets[k]):
                    at = np.minimum(np.searchsorted(sets[k], shingles), len(sets[k]) - 1)
                    shared = np.add.reduceat((sets[k][at] == shingles).astype(np.int64), first)
                    near = right[(100 * shared >= percent * (len(sets[k]) + lengths - shared)) & (own[right] != own[k])]
                    found += [(ids[k], ids[near[x]]) for x in np.unique(own[near], return_index=True)[1]]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    cells = _cells(sides, 1 << 15).join(texts.select(F.col("doc_id").alias("of"), "text"), F.col("doc_id") == F.col("of")).drop("of")
    return stored(cells.groupBy("key", "i", "j").applyInArrow(run, "a bigint, b bigint"))


def _likely(sides: DataFrame, bits: DataFrame, least: float) -> DataFrame:
    """The rows of ``sides`` that some row of the other side, but of another ``own`` group, may be similar to."""

    def run(cell: pa.Table) -> pa.Table:
        own, left = cell["own"].to_numpy(), cell["left"].to_numpy()
        packed = cell["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(own), -1)
        one, other, wanted = np.flatnonzero(left), np.flatnonzero(~left), np.zeros(len(own), bool)
        for k in one:
            differ = packed[other] ^ packed[k]
            lanes = np.bitwise_count((differ | differ >> _U(1)) & _U(0x5555555555555555)).sum(axis=1, dtype=np.int64)
            near = other[(1 - lanes / HASHES / 0.75 >= least) & (own[other] != own[k])]
            wanted[near] = True
            wanted[k] = len(near) > 0
        return cell.select(["key", "doc_id", "own", "left", "size"]).filter(pa.array(wanted))

    cells = _cells(sides.withColumn("size", F.col("weight")).withColumn("weight", F.lit(1)), 256)
    cells = cells.join(bits.select(F.col("doc_id").alias("of"), "bits"), F.col("doc_id") == F.col("of")).drop("of")
    found = cells.groupBy("key", "i", "j").applyInArrow(run, "key bigint, doc_id bigint, own bigint, left boolean, size bigint")
    return stored(found.distinct().withColumnRenamed("size", "weight"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked with over any number of steps, for all but the roots.

    Each round ties all larger neighbours of a node to its smallest one, then all smaller ones, until nothing changes.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct()
    before = None
    while True:
        both = links.union(links.select("root", "node"))
        least = both.groupBy(F.col("node").alias("at")).agg(F.min("root").alias("least")).select("at", F.least("at", "least").alias("least"))
        up = both.join(least, F.col("node") == F.col("at")).where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = up.groupBy(F.col("node").alias("at")).agg(F.min("root").alias("least"))
        down = up.join(least, F.col("node") == F.col("at"))
        links = stored(down.select(F.col("root").alias("node"), F.col("least").alias("root")).where("node != root").union(least.select("at", "least")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of each document: all that can be reached over links of at least ``percent`` similarity.

    Similarity is that of the sets of runs of ``size`` words: what two documents share over what either has. Returns one
    row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id of the group) and
    ``kept`` (whether that is the document itself). Texts without words, null ones too, are linked with nothing. Rows
    with the same doc_id count as one document. Those without a doc_id are not compared; they are kept, in no group.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    profiles = stored(docs.mapInArrow(_profiles(size), _PROFILE))
    classes = profiles.where("content is not null and doc_id is not null").groupBy(F.col("content").alias("same")).agg(F.min("doc_id").alias("first"))
    heads = profiles.join(classes, (F.col("content") == F.col("same")) & (F.col("doc_id") == F.col("first")))
    heads = stored(heads.select("doc_id", F.col("n_shingles").alias("weight"), "bands", "bits").dropDuplicates(["doc_id", "bits"]))
    bits = heads.select("doc_id", "bits")
    members = heads.select("doc_id", "weight", F.posexplode("bands").alias("band", "value"))
    closest = lambda column, k: F.min(F.col(column).bitwiseXOR(F.lit(CENTRES[k]))).bitwiseXOR(F.lit(CENTRES[k]))
    centres = members.groupBy(F.col("band").alias("b1"), F.col("value").alias("v1")).agg(F.count("*").alias("n"), *[closest("doc_id", k).alias(f"centre{k}") for k in range(len(CENTRES))])
    centres = centres.where("n > 1").select("b1", "v1", F.array(*[f"centre{k}" for k in range(len(CENTRES))]).alias("centres"))
    gathered = members.join(centres, (F.col("band") == F.col("b1")) & (F.col("value") == F.col("v1")))
    gathered = stored(gathered.select("doc_id", "weight", "centres").distinct())
    texts = stored(_with_ids(docs, gathered.select(F.col("doc_id").alias("wanted")).distinct()))
    least = percent / 100 - MARGIN

    side = lambda name: bits.select(F.col("doc_id").alias(name), F.col("bits").alias(f"bits_{name}"))
    near = gathered.select("doc_id", "weight", F.posexplode("centres").alias("k", "centre")).where("centre != doc_id").distinct()
    near = near.join(side("centre"), "centre").join(side("doc_id"), "doc_id").where(estimate("bits_doc_id", "bits_centre") >= least)
    near = near.groupBy("doc_id", "k").agg(F.max("weight").alias("weight"), *[closest("centre", k).alias(f"centre{k}") for k in range(len(CENTRES))])
    near = stored(near.select("doc_id", "k", "weight", F.array(*[f"centre{k}" for k in range(len(CENTRES))])[F.col("k")].alias("key")))

    def with_centres(pairs: DataFrame) -> DataFrame:
        """Links between the documents and the centres ``key`` of ``pairs``."""
        pairs = pairs.select("key", "doc_id", F.col("doc_id").alias("own"), F.lit(False).alias("left"), "weight").distinct()
        own = pairs.select("key", F.col("key").alias("doc_id"), F.col("key").alias("own"), F.lit(True).alias("left"), F.lit(0).cast("bigint").alias("weight")).distinct()
        return _linked(pairs.union(own), texts, size, percent)

    def placed(rows: DataFrame, column: str, groups: DataFrame, name: str) -> DataFrame:
        """Add ``name``: the group of the document ``column``."""
        roots = groups.select(F.col("node").alias("__node"), F.col("root").alias("__root"))
        return rows.join(roots, F.col(column) == F.col("__node"), "left").withColumn(name, F.coalesce("__root", column)).drop("__node", "__root")

    joined = lambda groups, links: components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links))
    groups = components(with_centres(near.where("k = 0")))
    apart = placed(placed(near.where("k > 0"), "doc_id", groups, "own"), "key", groups, "main").where("own != main")
    groups = joined(groups, with_centres(apart))

    shared = gathered.select("doc_id", "weight", F.col("centres")[0].alias("centre")).distinct()
    shared = placed(placed(shared, "doc_id", groups, "own"), "centre", groups, "key")
    shared = stored(shared.select("key", "doc_id", "own", "weight").distinct())
    lone = shared.where("own != key")
    others = shared.join(lone.select("key").distinct(), "key", "leftsemi")
    columns = lambda rows, left: rows.select("key", "doc_id", "own", F.lit(left).alias("left"), "weight")
    likely = _likely(columns(lone, True).union(columns(others, False)), bits, least)
    groups = joined(groups, _linked(likely, texts, size, percent))

    found = profiles.select("doc_id", "n_shingles", "content").join(classes, F.col("content") == F.col("same"), "left").join(groups, F.col("first") == F.col("node"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "first", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with all its columns."""
    dropped = near_duplicates(docs, size, percent).where("not kept").select(F.col("doc_id").alias("__dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col("__dropped"), "leftanti")
