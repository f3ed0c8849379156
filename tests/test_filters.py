"""Dashboard filters (fact state, provider name, dimension state) against the
reference SQL, including a name that must match exactly and an empty slice."""

from __future__ import annotations

import pytest
from comparison import duck_for, feeds_dir, same_as_sql
from pyspark.sql import functions as F

from staffwell import queries as q
from staffwell.operators import dashboard
from staffwell.operators import dashboard_sql as D

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def star(spark):
    return q.gold_monthly_staffing(spark, feeds_dir(SCALE)), q.gold_provider(spark, feeds_dir(SCALE))


@pytest.fixture(scope="module")
def duck():
    return duck_for(feeds_dir(SCALE))


@pytest.fixture(scope="module")
def busy_name(star):
    """The provider name with the most facility-months (namesakes included)."""
    fact, dim = star
    row = dashboard.detail(fact, dim).groupBy("Provider_Name").count().orderBy(F.desc("count"), "Provider_Name").first()
    return row["Provider_Name"]


@pytest.mark.parametrize("state", [None, "TX", "tx", "ZZ"])
def test_detail_and_kpis_by_state(star, duck, state):
    fact, dim = star
    same_as_sql(dashboard.detail(fact, dim, state=state), duck, D.detail_sql(state))
    same_as_sql(dashboard.kpi_summary(fact, dim, state=state), duck, D.kpi_summary_sql(state))


def test_detail_by_name_and_state(star, duck, busy_name):
    fact, dim = star
    same_as_sql(dashboard.detail(fact, dim, provider_name=busy_name), duck, D.detail_sql(None, busy_name))
    same_as_sql(dashboard.detail(fact, dim, "TX", busy_name), duck, D.detail_sql("TX", busy_name))
    # Names are trimmed in silver, so a trailing space never matches.
    assert dashboard.detail(fact, dim, provider_name=busy_name + " ").count() == 0


def test_name_with_apostrophe_is_a_literal(star, duck):
    fact, dim = star
    # A made-up name with quotes and an apostrophe: it must match nothing and never break the query.
    name = "St. Mary's \"Home\"; DROP"
    assert dashboard.detail(fact, dim, provider_name=name).count() == 0
    same_as_sql(dashboard.kpi_summary(fact, dim, provider_name=name), duck, D.kpi_summary_sql(None, name))


@pytest.mark.parametrize("state", [None, "TX", "CA"])
def test_facility_list_by_dimension_state(star, duck, state):
    _, dim = star
    same_as_sql(dashboard.facility_list(dim, state), duck, D.facility_list_sql(state), ordered=True)
