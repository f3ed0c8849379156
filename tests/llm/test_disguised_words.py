"""Insults in disguise, excused phrases in long texts, and shards of documents with clashing column names."""

import time

import pytest
from pyspark.sql import functions as F

from staffwell.llm.sharding import sharded, with_shards
from staffwell.llm.toxicity import EXCEPTIONS, UNTRAINED, _automaton, weighted_hits

FOUND = _automaton(UNTRAINED.weights)


# Made-up insults, written as people write them to get past a word list.
@pytest.mark.parametrize("text", ["1oser", "s1ut", "worth1ess", "!diot", "id\u200biot", "i\u0301diot", "you 1D10T!", "\u0456diot", "c|own"])
def test_disguised_insults_count_once(text):
    assert weighted_hits(text, FOUND) == 3.0


@pytest.mark.parametrize("text", ["", "11 of 100!", "closer", "hello! 1 loss", "garbage can", "a class c1own", "\u200b", "||||"])
def test_harmless_texts_have_no_hits(text):
    assert weighted_hits(text, FOUND) == 0


def test_excused_phrases_in_long_texts_take_no_square_time():
    begin = time.perf_counter()
    assert weighted_hits("garbage can idiot " * 60_000, FOUND) == 3.0 * 60_000
    assert time.perf_counter() - begin < 10
    assert all(weighted_hits(phrase, FOUND) == 0 for phrase in EXCEPTIONS)


def test_shards_keep_all_other_columns(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 9 > 0, F.concat(F.lit("text "), F.col("id") % 7)).alias("text"), F.lit("own").alias("text_key"), F.lit("old").alias("shard"), F.lit(1).alias("row"))
    found = with_shards(docs, 4)
    assert found.columns == ["doc_id", "text", "text_key", "row", "shard"]
    expected = {r.doc_id: r.shard for r in sharded(docs, 4).collect()}
    assert {r.doc_id: r.shard for r in found.where("text_key = 'own' and row = 1").collect()} == expected
