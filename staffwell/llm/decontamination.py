"""Find texts of a benchmark in documents by greedy string tiling.

Runs of words that document and benchmark text share are the seeds, found by their rolling hashes. The longest match
that seeds make up is marked as a tile, then the longest of what is left, and so on; no word is marked twice. The
tiles' share of the benchmark text tells how much of it the document holds, in whatever order. Of a long benchmark text, a
certain number of words is enough, whatever their share.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwell.llm.words import PLAIN_WORDS, hashed_words, pieces, utf8, word_runs

_U = np.uint64
_FILTER_BITS = 22
#: Bytes of benchmark text that go to all executors at once; a larger benchmark is searched for part by part.
BENCHMARK_BYTES = 16 << 20


def tiles(item: np.ndarray, doc: np.ndarray, run: int) -> list[tuple[int, int, int]]:
    """Item position, document position and length of all tiles, from seeds that begin at ``item`` and ``doc``."""
    found = []
    order = np.lexsort((item, doc - item))
    item, doc = item[order], doc[order]
    while len(item):
        borders = np.flatnonzero(np.concatenate([[True], (np.diff(item) != 1) | (np.diff(doc) != 1)]))
        lengths = np.diff(np.append(borders, len(item)))
        best = np.lexsort((doc[borders], item[borders], -lengths))[0]
        i, j, size = int(item[borders[best]]), int(doc[borders[best]]), int(lengths[best]) + run - 1
        found.append((i, j, size))
        free = ((item + run <= i) | (item >= i + size)) & ((doc + run <= j) | (doc >= j + size))
        item, doc = item[free], doc[free]
    return found


class _Benchmark:
    """The seeds of some benchmark texts, sorted, with their text and place."""

    def __init__(self, texts: pa.ChunkedArray, run: int):
        words = hashed_words(*utf8(texts), PLAIN_WORDS)
        seeds, first = word_runs(words, run)
        order = np.argsort(seeds, kind="stable")
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.sizes, self.run = np.diff(words.first), run
        self.seeds, self.item, self.place = seeds[order], owner[order], (np.arange(len(seeds)) - first[owner])[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[seeds >> _U(64 - _FILTER_BITS)] = True

    def covered(self, seeds: np.ndarray, least: float, enough: int) -> list[tuple[int, float, int]]:
        """Text number, share and number of tiles of each benchmark text that a document with ``seeds`` holds."""
        at = np.flatnonzero(self.filter[seeds >> _U(64 - _FILTER_BITS)])
        begin, end = np.searchsorted(self.seeds, seeds[at], "left"), np.searchsorted(self.seeds, seeds[at], "right")
        n = end - begin
        if not n.any():
            return []
        doc = np.repeat(at, n)
        match = np.repeat(begin, n) + np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
        result = []
        for item in np.unique(self.item[match]):
            own = self.item[match] == item
            place = self.place[match][own]
            if len(np.unique(place)) * self.run < min(least * self.sizes[item], enough):
                continue
            marked = tiles(place, doc[own], self.run)
            held = sum(size for _, _, size in marked)
            share = held / self.sizes[item]
            if share >= least or held >= enough:
                result.append((int(item), float(share), len(marked)))
        return result


def leaked_items(text: Column, benchmark: DataFrame, run: int = 5, least: float = 0.6, enough: int = 50) -> Column:
    """An array of the benchmark texts that each text holds, with ``item_id``, ``share`` and number of ``tiles``.

    ``benchmark`` has ``item_id`` and ``text``. Words are compared without case and punctuation; a tile has at least
    ``run`` words, and the tiles at least the share ``least`` of the benchmark text or ``enough`` words. Benchmark texts
    of fewer than ``run`` words say too little to be looked for. Null and empty texts hold none.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    result = f"array<struct<item_id: {kind}, share: double, tiles: int>>"
    known = benchmark.select("item_id", "text").where("text is not null")
    parts = (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BENCHMARK_BYTES + 1

    def search(part: int) -> Column:
        table = known.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow()
        ids = table["item_id"].to_pylist()
        index = known.sparkSession.sparkContext.broadcast(_Benchmark(table["text"], run))

        @F.arrow_udf(result)
        def find(texts: pa.Array) -> pa.Array:
            data, offsets = utf8(texts)
            found = []
            for a, b in pieces(offsets):
                words = hashed_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], PLAIN_WORDS)
                seeds, first = word_runs(words, run)
                hit = np.cumsum(np.concatenate([[0], index.value.filter[seeds >> _U(64 - _FILTER_BITS)]]))[first]
                for k in range(b - a):
                    held = index.value.covered(seeds[first[k] : first[k + 1]], least, enough) if hit[k + 1] > hit[k] else []
                    found.append([{"item_id": ids[i], "share": share, "tiles": n} for i, share, n in held])
            return pa.array(found, pa.list_(pa.struct({"item_id": table["item_id"].type, "share": pa.float64(), "tiles": pa.int32()})))

        return find(text)

    return reduce(F.concat, map(search, range(parts)))


def leaks(docs: DataFrame, benchmark: DataFrame, run: int = 5, least: float = 0.6, enough: int = 50) -> DataFrame:
    """One row for each document and benchmark text that it holds: ``doc_id``, ``item_id``, ``share`` and ``tiles``."""
    found = docs.select("doc_id", F.explode(leaked_items(F.col("text"), benchmark, run, least, enough)).alias("item"))
    return found.select("doc_id", "item.*")


def decontaminated(docs: DataFrame, benchmark: DataFrame, run: int = 5, least: float = 0.6, enough: int = 50) -> DataFrame:
    """The documents that hold no benchmark text, all columns."""
    return docs.where(F.size(leaked_items(F.col("text"), benchmark, run, least, enough)) == 0)
