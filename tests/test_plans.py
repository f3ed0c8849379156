"""Physical plan checks: no Python evaluation, one exchange per de-duplication,
broadcast of the small dimension, pruning and pushdown, top-k."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest
from comparison import feeds_dir
from pyspark.sql import functions as F

from staffwell import queries as q
from staffwell.operators import dashboard
from staffwell.plans import refresh
from staffwell.plans.storage import TableStore
from staffwell.sources.feeds import Feeds


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "name",
    ["silver_staffing", "gold_monthly_staffing", "top_contract_hours", "state_ownership_summary", "rolling_7day_hprd",
     "hprd_rank_in_state", "feed_profile", "citations_per_facility"],
)
def test_no_python_in_plans(spark, name):
    text = plan(getattr(q, name)(spark, feeds_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_dedupe_uses_one_exchange_with_partial_limit(spark):
    text = plan(q.silver_staffing(spark, feeds_dir("sf0.001")))
    assert text.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in text


def test_scan_prunes_columns(spark):
    df = q.citations_per_facility(spark, feeds_dir("sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "Deficiency_Description" not in text.split("ReadSchema")[1].split("\n")[0]


def test_dimension_is_broadcast(spark):
    df = q.staffing_detail(spark, feeds_dir("sf0.001"))
    df.collect()
    assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_top_k_plans_take_ordered(spark):
    text = plan(q.top_deficiency_tags(spark, feeds_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_state_filter_prunes_gold_partitions(spark, scratch):
    f = Feeds(spark, feeds_dir("sf0.001"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))
    refresh.refresh_end_to_end(spark, f.staffing(), f.providers(), f.citations(), store, datetime(2024, 10, 15, tzinfo=timezone.utc))
    fact, dim = refresh.read_gold_fact(store), refresh.read_gold_provider(store)
    df = dashboard.detail(fact, dim, state="TX")
    assert "PartitionFilters: [isnotnull(State" in plan(df) and "= TX)]" in plan(df)
    expected = fact.filter(F.col("State") == "TX").join(dim.select("CCN"), "CCN").count()
    assert df.count() == expected and df.filter(F.col("State") != "TX").count() == 0
