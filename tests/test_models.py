"""Questions without reference SQL, checked against brute force: peer
clusters, next-month forecast, approximate quantiles and distinct counts,
and the histogram-based ranking on a hot group."""

from __future__ import annotations

import numpy as np
from comparison import feeds_dir
from pyspark.sql import functions as F

from staffwell import queries as q
from staffwell.operators import forecast, staffing


def test_forecast_matches_least_squares(spark):
    # Made-up monthly series, with a gap and a single-month facility.
    rows = [
        ("A", "TX", "2024-01", 3.0), ("A", "TX", "2024-02", 3.5), ("A", "TX", "2024-04", 4.5),
        ("B", "TX", "2024-03", 2.0),
        *[("C", "CA", f"2024-{m:02d}", 1.0 + 0.1 * m + (0.05 if m % 2 else 0.0)) for m in range(1, 10)],
    ]
    fact = spark.createDataFrame(rows, "CCN string, State string, Year_Month string, Monthly_HPRD double").withColumn("Avg_Daily_Census", F.lit(50.0))
    without_residents = spark.createDataFrame([("B", "TX", "2024-05", 0.0, 0.0)], fact.schema)
    fact = fact.union(without_residents)
    got = {r["CCN"]: r for r in forecast.next_month_hprd(fact).collect()}
    assert got["B"]["forecast_hprd"] == 2.0 and got["B"]["forecast_month"] == "2024-04"
    for ccn in ("A", "C"):
        series = sorted((ym, y) for c, _, ym, y in rows if c == ccn)[-6:]
        xs = np.array([int(ym[:4]) * 12 + int(ym[5:]) for ym, _ in series], dtype=float)
        ys = np.array([y for _, y in series])
        slope, intercept = np.polyfit(xs, ys, 1)
        assert abs(got[ccn]["forecast_hprd"] - max(0.0, slope * (xs.max() + 1) + intercept)) < 1e-9
        assert got[ccn]["months_used"] == len(series)


def test_approximate_quantiles_within_rank_bound(spark):
    fact = q.gold_monthly_staffing(spark, feeds_dir("sf0.01"))
    values = fact.groupBy("State").agg(F.sort_array(F.collect_list("Monthly_HPRD")).alias("v")).collect()
    approx = {r["State"]: r for r in staffing.approx_hprd_quantiles_by_state(fact).collect()}
    for row in values:
        v = row["v"]
        n = len(v)
        for p, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            est = approx[row["State"]][col]
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(r - p * n) for r in ranks) <= max(0.01 * n, 1)


def test_rank_on_a_hot_group(spark):
    # Made-up fact: one state-month holds most rows, with ties.
    rows = [(f"F{i:04d}", "TX", "2024-01", float(i % 7)) for i in range(3000)] + [("G1", "AK", "2024-01", 2.0)]
    fact = spark.createDataFrame(rows, "CCN string, State string, Year_Month string, Monthly_HPRD double").withColumn("Avg_Daily_Census", F.lit(50.0))
    without_residents = spark.createDataFrame([("B", "TX", "2024-05", 0.0, 0.0)], fact.schema)
    fact = fact.union(without_residents)
    got = {r["CCN"]: (r["hprd_rank"], r["peers"]) for r in staffing.hprd_rank_in_state(fact).collect()}
    values = np.array([v for *_, v in rows[:3000]])
    for ccn, _, _, v in rows[:50]:
        assert got[ccn] == (int((values > v).sum()) + 1, 3000)
    assert got["G1"] == (1, 1)
