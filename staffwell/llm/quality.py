"""Quality of texts by supervised subword embeddings.

Every word and every run of 3 or 5 bytes is hashed to a row of a table of learned vectors. The mean of a text's rows
goes through a softmax. Both layers are fitted with stochastic gradient descent in numpy, in one task, on a bounded
sample of labelled documents. Since the output is linear in the mean, each row then shrinks to a single number, and
scoring a text is one lookup for each of its features.
"""

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwell.llm.labelled import labelled_sample
from staffwell.llm.words import hashed_words, pieces, utf8

BITS = 16
GRAMS = (3, 5)
_U = np.uint64
_FACTORS = {n: _U(0x9E3779B97F4A7C15 + 2 * n) for n in GRAMS}
#: The row for a word that repeats the one before it, and how often it counts, so that it isn't lost among the others.
_AGAIN, _AGAIN_TIMES = 1, 8


class Scorer(NamedTuple):
    """``table``: what each feature adds to the score, over the number of features; ``bias``: what all texts get."""

    table: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the features of all texts, kind by kind, and where those of each text begin, with the last end."""
    spare = np.concatenate([data, np.zeros(8, np.uint8)])
    numbers = np.ndarray(len(data), "<u8", spare, strides=(1,)).copy()
    for n in GRAMS:
        rows = ((numbers << _U(64 - 8 * n)) * _FACTORS[n]) >> _U(64 - BITS)
        inside = np.ones(len(data), bool)
        for k in range(1, n):
            last = offsets[1:] - k
            inside[last[last >= offsets[:-1]]] = False
        yield rows[inside].astype(np.int32), np.concatenate([[0], np.cumsum(np.maximum(np.diff(offsets) - n + 1, 0))])
    words = hashed_words(data, offsets)
    yield (words.hashes >> _U(64 - BITS)).astype(np.int32), words.first
    again = np.zeros(len(words.hashes) + 1, np.int64)
    again[2:] = words.hashes[1:] == words.hashes[:-1]
    again[words.first[:-1][np.diff(words.first) > 0] + 1] = 0
    first = np.cumsum(again)[words.first] * _AGAIN_TIMES
    yield np.full(first[-1], _AGAIN, np.int32), first


def _train(sample: pa.Table, width: int, epochs: int, rate: float) -> Scorer:
    data, offsets = utf8(sample["text"])
    labels, texts = sample["label"].to_numpy(), []
    for a, b in pieces(offsets):
        kinds = list(_features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
        for k in range(b - a):
            rows, times = np.unique(np.concatenate([x[first[k] : first[k + 1]] for x, first in kinds]), return_counts=True)
            texts.append((rows.astype(np.int32), (times / max(times.sum(), 1)).astype(np.float32)))
    random = np.random.default_rng(7)
    table = (random.standard_normal((1 << BITS, width)) / width).astype(np.float32)
    squares = np.full(1 << BITS, 1e-8, np.float32)
    out, bias = np.zeros((width, 2), np.float32), np.log((np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)).astype(np.float32)
    steps, done = epochs * len(texts), 0
    for _ in range(epochs):
        for k in random.permutation(len(texts)):
            rows, share = texts[k]
            speed, done = rate * (1 - done / steps), done + 1
            mean = share @ table[rows]
            scores = mean @ out + bias
            wrong = np.exp(scores - scores.max())
            wrong /= wrong.sum()
            wrong[labels[k]] -= 1
            back = out @ wrong
            squares[rows] += share * share * (back @ back)
            table[rows] -= (speed * share / np.sqrt(squares[rows]))[:, None] * back
            out -= speed * np.outer(mean, wrong)
            bias -= 0.1 * speed * wrong
    difference = out[:, 1] - out[:, 0]
    return Scorer((table @ difference).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, target: str = "quality", rows: int = 3_000, width: int = 4, epochs: int = 4, rate: float = 0.5) -> Scorer:
    """Learn from at most about ``rows`` labelled documents. Without any, every text scores one half."""

    def run(sample: pa.Table) -> pa.Table:
        scorer = _train(sample.sort_by("doc_id"), width, epochs, rate)
        return pa.table({"table": pa.array([scorer.table.tobytes()], pa.binary()), "bias": [scorer.bias]})

    sample = labelled_sample(docs, labels, target, rows)
    found = sample.groupBy(F.lit(0).alias("all")).applyInArrow(run, "table binary, bias double").first()
    if found is None:
        return Scorer(np.zeros(1 << BITS, np.float32), 0.0)
    return Scorer(np.frombuffer(found["table"], np.float32), found["bias"])


def quality(text: Column, scorer: Scorer) -> Column:
    """The probability that each text is of good quality. Null and empty texts get the share of good ones in training."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        scores = [np.empty(0)]
        for a, b in pieces(offsets):
            total, count = np.zeros(b - a), np.zeros(b - a)
            for rows, first in _features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]):
                sums = np.concatenate([[0.0], np.cumsum(scorer.table[rows], dtype=np.float64)])
                total += sums[first[1:]] - sums[first[:-1]]
                count += np.diff(first)
            scores.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + scorer.bias, -30, 30))))
        return pa.array(np.concatenate(scores), pa.float64())

    return score(text)
