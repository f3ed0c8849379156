"""Spelling variants of words, found through pairs of trie nodes.

A node of the forward trie stands for the first letters of a word, one of the reversed trie for its last letters. Nodes are
numbered by a hash of the letters that lead to them, so every task gives a node the same number without sharing a trie.
Each word is entered in a dictionary under the pairs of nodes around each of its letters, which skips that letter, and
around each gap between letters. Words that differ by a replaced letter meet where both skip it; those that differ by an
inserted one meet where the longer word skips it and the shorter has a gap. The letters themselves are then compared.
"""

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwell.llm.storage import stored

_BASE = np.uint64(0x9E3779B97F4A7C15)
_ENTRIES = "before bigint, after bigint, id bigint, place int, gap boolean, last boolean"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``: every run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case. Null texts have none."""
    runs = F.regexp_extract_all(F.translate("text", _CAPITALS, _CAPITALS.lower()), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of nodes around each letter and each gap; ``last``: whether another letter than the skipped one follows."""
    for batch in batches:
        words = batch["word"].to_pylist()
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        sizes = np.array([len(w) for w in words], np.int64)
        first = np.concatenate([[0], np.cumsum(sizes)])
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(int(sizes.max(initial=0)), _BASE)]), dtype=np.uint64)
        place = np.arange(len(letters)) - np.repeat(first[:-1], sizes)
        left = np.concatenate([[np.uint64(0)], np.cumsum(letters * powers[place], dtype=np.uint64)])
        right = np.concatenate([[np.uint64(0)], np.cumsum(letters * powers[np.repeat(sizes, sizes) - 1 - place], dtype=np.uint64)])
        ids, ends = batch["id"].to_numpy(), first[1:]
        for gap in (False, True):
            each = sizes + gap
            word = np.repeat(np.arange(len(words)), each)
            at = np.arange(len(word)) - np.repeat(np.cumsum(each) - each, each)
            here = first[word] + at
            before, after = left[here] - left[first[word]], right[ends[word]] - right[here + (not gap)]
            last = np.ones(len(word), bool)
            if not gap:
                last = (here + 1 == ends[word]) | (letters[here] != np.append(letters, np.uint64(0))[here + 1])
            for start in range(0, len(word), 1 << 18):
                columns = before.view(np.int64), after.view(np.int64), ids[word], at.astype(np.int32), np.full(len(word), gap), last
                yield pa.RecordBatch.from_arrays([pa.array(x[start : start + (1 << 18)]) for x in columns], ["before", "after", "id", "place", "gap", "last"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words with exactly one letter inserted, deleted or replaced, each pair in both directions.

    ``words`` has ``id``, ``word`` and ``n``, is read several times and should be stored. Returns the ``id`` of one word and
    ``other`` and ``other_n`` of the other.
    """
    entries = stored(words.select("id", "word").mapInArrow(_entries, _ENTRIES))
    skips = entries.where("not gap").select("before", "after", "id", "place", "last")
    met = entries.select("before", "after", F.col("id").alias("other_id"), "gap")
    meeting = skips.join(met, ["before", "after"]).where("if(gap, last, id < other_id)").select("id", "other_id", "place", "gap")
    others = words.select(F.col("id").alias("other_id"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    named = meeting.join(words.select("id", "word", "n"), "id").join(others, "other_id")
    same_start = F.expr("left(word, place) = left(other, place)")
    same_end = F.expr("substring(word, place + 2) = substring(other, place + if(gap, 1, 2))")
    pairs = named.where(same_start & same_end & F.expr("length(word) = length(other) + int(gap) and word != other"))
    both = F.explode(F.array(F.struct("id", "other", "other_n"), F.struct(F.col("other_id").alias("id"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def _ends(steps: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` until no step is left; each round doubles the steps taken."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if steps.join(further, "root").isEmpty():
            return steps
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")))


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: float = 5) -> DataFrame:
    """Group the spellings of each word under the most common one.

    ``words`` has a row with ``word`` for each occurrence. Words of at least ``least_length`` letters that occur
    ``least_count`` times or more are returned once, with ``n`` occurrences and ``n_near`` words that differ by one letter.
    ``form`` is the most frequent of these, the first in the order of code points among equals, if it occurs ``ratio`` times
    as often as the word, and ``form_n`` its occurrences; else both are null. ``root`` is the last form that forms lead to.
    Null words do not count.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    known = stored(counted.withColumn("id", F.monotonically_increasing_id()))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best")
    near = near_words(known).groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), best)
    joined = known.join(near, "id", "left")
    is_form = -F.col("best.n") >= F.col("n") * ratio
    found = stored(joined.select("word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.n")).alias("form_n")))
    roots = _ends(stored(found.where("form is not null").select("word", F.col("form").alias("root"))))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
