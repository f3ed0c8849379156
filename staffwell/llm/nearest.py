"""Exact search for the vectors with the largest inner products, by branch and bound over blocks of dimensions.

Vectors lie in columns, one row for each dimension. Products are summed block by block. After each block, a vector can
gain at most the product of the lengths of what is left of it and of the query; those that can't reach the k-th best
score any more are dropped, and the next block is only worked out for the rest.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries that go to all executors at once; more are answered in several passes over the vectors.
QUERIES_AT_ONCE = 4_096
_VECTORS_AT_ONCE = 2_048
_BLOCK = 16


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """One column per vector; missing components are zero."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    offsets, values = vectors.offsets.to_numpy(), vectors.values.to_numpy(zero_copy_only=False)
    sizes = np.minimum(np.diff(offsets), width)
    result = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    result[row, within] = values[np.repeat(offsets[:-1], sizes) + within]
    return np.ascontiguousarray(result.T)


def _lengths_left(columns: np.ndarray) -> np.ndarray:
    """Row b: the length of each vector without its first b blocks, a little rounded up."""
    squares = np.add.reduceat(columns**2, range(0, len(columns), _BLOCK), axis=0)
    return np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros(columns.shape[1])])) * (1 + 1e-9)


class _Search:
    """The best k vectors so far for each query."""

    def __init__(self, ids: np.ndarray, columns: np.ndarray, k: int):
        self.ids, self.columns, self.left, self.k = ids, columns, _lengths_left(columns), k
        self.best = [(np.empty(0), np.empty(0, np.int64))] * len(ids)

    def add(self, ids: np.ndarray, columns: np.ndarray) -> None:
        left = _lengths_left(columns)
        starts = self.columns[:_BLOCK].T @ columns[:_BLOCK]
        for q, own in enumerate(self.ids):
            scores, chosen = self.best[q]
            least = scores[-1] if len(scores) == self.k else -np.inf
            alive = np.flatnonzero((starts[q] + self.left[1, q] * left[1] >= least) & (ids != own))
            sums = starts[q][alive]
            for b in range(1, len(left) - 1):
                if not len(alive):
                    break
                rows = slice(b * _BLOCK, (b + 1) * _BLOCK)
                sums = sums + self.columns[rows, q] @ columns[rows][:, alive]
                hope = sums + self.left[b + 1, q] * left[b + 1][alive] >= least
                alive, sums = alive[hope], sums[hope]
            if len(alive):
                scores, chosen = np.concatenate([scores, sums]), np.concatenate([chosen, ids[alive]])
                order = np.lexsort((chosen, -scores))[: self.k]
                self.best[q] = scores[order], chosen[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``, exactly.

    Both have ``vec_id`` and ``vector``, an array of doubles. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller vec_id, a query never finds its own vec_id, and finds all others if they are
    fewer than ``k``. Shorter vectors count as filled up with zeros. Rows without an id or vector take no part. Sums of
    whole numbers are exact below 2**53.
    """
    usable = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    vectors, queries = vectors.select("vec_id", "vector").where(usable), queries.select("vec_id", "vector").where(usable)
    parts = queries.count() // QUERIES_AT_ONCE + 1

    def search(part: int) -> DataFrame:
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow()
        width = max(map(len, asked["vector"].to_pylist()), default=0) or 1
        known = vectors.sparkSession.sparkContext.broadcast((asked["vec_id"].to_numpy(), _matrix(asked["vector"], width)))

        def run(batches):
            found = _Search(*known.value, k)
            for batch in batches:
                for a in range(0, batch.num_rows, _VECTORS_AT_ONCE):
                    some = batch.slice(a, _VECTORS_AT_ONCE)
                    found.add(some["vec_id"].to_numpy(), _matrix(pa.chunked_array([some["vector"]]), width))
            sizes = [len(scores) for scores, _ in found.best]
            if sum(sizes):
                scores, chosen = map(np.concatenate, zip(*found.best))
                yield pa.record_batch({"query_id": np.repeat(found.ids, sizes), "vec_id": chosen, "score": scores})

        return vectors.mapInArrow(run, "query_id bigint, vec_id bigint, score double")

    found = reduce(DataFrame.union, map(search, range(parts)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
