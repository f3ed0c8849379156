"""Merges, releases, replays and dated versions on small made-up staffing rows."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timezone
from math import asin, cos, radians, sin, sqrt

import pytest

from staffwell import schema as S
from staffwell.operators import gold, market, quality, silver
from staffwell.plans import  provider_history, quarantine, refresh
from staffwell.plans.storage import TableStore

RUN = datetime(2024, 10, 15, 6, 0, tzinfo=timezone.utc)
STAFFING = ", ".join(f"{c} string" for c in S.STAFFING_COLUMNS)


def day(ccn, work_date, state="TX", census="10", hours="20", quarter="2024Q1"):
    values = {c: None for c in S.STAFFING_COLUMNS}
    values |= {"PROVNUM": ccn, "STATE": state, "WorkDate": work_date, "MDScensus": census, "Hrs_RN": hours, "CY_Qtr": quarter}
    return tuple(values[c] for c in S.STAFFING_COLUMNS)


def staffing(spark, *rows):
    return spark.createDataFrame(list(rows), STAFFING)


@pytest.fixture
def store(spark, scratch):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))


def days_of(store, *columns):
    return sorted(tuple(r) for r in refresh.read_silver_staffing(store, with_extra=True).select("CCN", "WorkDate", *columns).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_large_hours_are_summed_exactly(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for hours, total in (("5e12", 1.5e13), ("1e13", 3e13), ("0.1", 0.3), ("-2.25", -6.75)):
            rows = staffing(spark, *[day("1", f"2024010{k}", hours=hours) for k in (1, 2, 3)])
            assert gold.monthly_fact(silver.silver_staffing(rows)).first()["Total_Nurse_Hours"] == total
        with pytest.raises(Exception, match="too large"):
            gold.monthly_fact(silver.silver_staffing(staffing(spark, *[day("1", f"2024010{k}", hours="9e18") for k in (1, 2)]))).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_replay_moves_rows_once(spark, store, monkeypatch):
    rows = staffing(
        spark, day("1", "20240105"), day("1", " 2024-01-05", hours="10"), day("1", "2024-01-06 "), day("2", "2024-02-30"), day("3", "2024-01-07", census="x"), day(None, "2024-01-07")
    )
    refresh.write_quarantine(store, quality.validate_staffing(rows), RUN, "a")
    refresh.replace_silver_staffing(store, quality.split_valid(quality.validate_staffing(rows))[0])

    def stop(*_, **__):
        raise KeyboardInterrupt

    replace = store.replace_partitions
    with monkeypatch.context() as patch:
        patch.setattr(store, "replace_partitions", lambda df, layer, table, *rest, **more: stop() if table == S.QUARANTINE_TABLE else replace(df, layer, table, *rest, **more))
        with pytest.raises(KeyboardInterrupt):
            quarantine.replay_quarantine(store)
    for _ in range(2):
        quarantine.replay_quarantine(store)
        assert days_of(store, "Hrs_RN") == [("000001", date(2024, 1, 5), 10.0), ("000001", date(2024, 1, 6), 20.0)]
        left = sorted((r.quarantine_reason, r.WorkDate) for r in refresh.read_quarantine(store).collect())
        assert left == [(S.INVALID_CENSUS_VALUE, "2024-01-07"), (S.INVALID_WORK_DATE, "2024-02-30"), (S.MISSING_PROVIDER_NUM, "2024-01-07")]


def provider(ccn, owner):
    return tuple({"CCN": ccn, "Ownership_Type": owner}.get(c) for c in S.PROVIDER_COLUMNS)


def test_provider_versions(spark, store):
    kinds = {"Certified_Beds": "int"} | dict.fromkeys(("Total_Nursing_Turnover_Pct", "RN_Turnover_Pct", "Latitude", "Longitude"), "double")
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in S.PROVIDER_COLUMNS)
    load = lambda month, *rows: provider_history.load_snapshot(store, spark.createDataFrame(list(rows), schema), date(2024, month, 1))
    load(1, provider("a", "x"), provider("b", None), provider("c", "x"))
    load(2, provider("a", "x"), provider("b", None))
    load(3, provider("a", "wrong"))
    for _ in range(2):
        load(3, provider("a", "y"), provider("b", None), provider("c", "x"))
    found = sorted((r.CCN, r.Ownership_Type, r.valid_from.month, r.valid_to and r.valid_to.month) for r in provider_history.read_provider_history(store).collect())
    assert found == [("a", "x", 1, 3), ("a", "y", 3, None), ("b", None, 1, None), ("c", "x", 1, 2), ("c", "x", 3, None)]
    on = provider_history.providers_on(provider_history.read_provider_history(store), date(2024, 2, 15))
    assert sorted(r.CCN for r in on.collect()) == ["a", "b"]
    with pytest.raises(ValueError):
        load(2, provider("a", "x"))


def km(a, b):
    p, q, r, s = map(radians, (a[3], a[4], b[3], b[4]))
    return 2 * 6371 * asin(min(1, sqrt(sin((r - p) / 2) ** 2 + cos(p) * cos(r) * sin((s - q) / 2) ** 2)))


def test_neighbours_at_poles_meridian_and_crowds(spark):
    places = [(89.9, 0), (89.9, 180), (-90, 5), (-89.8, 77), (10, 179.9), (10, -179.9), (10, 180), (0, 0), (0, 0.4497), (0, 0.4496), (40, 7.0)] + [(30, 5)] * 60 + [(30.2, 5.2)] * 60
    rows = [(f"{k:06d}", "n", "TX", float(a), float(b), float(k % 7), float(k % 5)) for k, (a, b) in enumerate(places)]
    sites = spark.createDataFrame(rows, "CCN string, Provider_Name string, State string, Latitude double, Longitude double, hprd double, contractor_pct double")
    found = {r.CCN: r for r in market.local_market_staffing(sites.select("CCN", "hprd", "contractor_pct"), sites.drop("hprd", "contractor_pct")).collect()}
    for a in rows:
        near = [b for b in rows if b[0] != a[0] and km(a, b) <= 50]
        got = found[a[0]]
        assert got.neighbours == len(near)
        assert got.area_hprd == (pytest.approx(sum(b[5] for b in near) / len(near)) if near else None)
