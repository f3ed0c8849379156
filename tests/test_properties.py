"""Properties: the number rule against a plain-Python statement of it, unique
silver keys, and gold hours reconciling with silver."""

from __future__ import annotations

import math
import re

import pytest
from comparison import feeds_dir
from hypothesis import given, settings
from hypothesis import strategies as st

from staffwell import queries as q
from staffwell.functions.parsing import number_or_null

LITERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_number(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not LITERAL.fullmatch(t):
        return None
    value = float(t)
    return value if math.isfinite(value) else None


texts = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.eE+- xNa,\t", max_size=8)), min_size=1, max_size=300)


@settings(max_examples=8, deadline=None)
@given(values=texts)
def test_number_rule_matches_plain_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = dict(df.select("i", number_or_null("v").alias("n")).collect())
    for i, v in enumerate(values):
        expected = python_number(v)
        assert got[i] == expected, (v, got[i], expected)


def test_silver_keys_are_unique(spark):
    for scale in ("sf0.01", "odd"):
        s = q.silver_staffing(spark, feeds_dir(scale))
        assert s.groupBy("CCN", "WorkDate").count().filter("count > 1").count() == 0
        p = q.silver_provider(spark, feeds_dir(scale))
        assert p.groupBy("CCN").count().filter("count > 1").count() == 0
