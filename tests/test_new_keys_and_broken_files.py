"""Successor facilities, level shifts, period counts and broken CSV records on small made-up rows."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import date, timedelta

import pytest
from comparison import rows_equal, spark_rows

from staffwell.operators.shifts import staffing_level_shifts
from staffwell.operators.successors import facility_successors
from staffwell.plans import period_counts
from staffwell.plans.storage import GOLD, TableStore

LISTING = "CCN string, State string, Provider_Name string, Provider_Address string, City_Town string"


@pytest.fixture
def store(spark, scratch):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))


def grams(row):
    text = " ".join(x for x in row[2:] if x is not None).lower()
    return {text[i : i + 3] for i in range(len(text) - 2)}


def test_successors_match_every_pair_compared(spark):
    pick = random.Random(5)
    words = ["Oak", "Élan", "Manor", "Care", "Center", "Home", "Hill", "River", "of", "View"]

    def listing(key):
        name = " ".join(pick.choices(words, k=pick.randint(1, 4)))
        return key, pick.choice(["TX", "AL", None]), name, pick.choice([None, f"{pick.randint(1, 9)} Main Street"]), pick.choice(["Oakville", "", None])

    old = [listing(f"{pick.randint(0, 40):06}") for _ in range(200)] + [("000099", "TX", "X", None, None), ("000098", "TX", None, None, None)]
    new = [listing(f"{pick.randint(30, 70):06}") for _ in range(200)] + [("100099", "TX", "X", None, None)]
    expected = {}
    for a in old:
        for b in new:
            if a[0] in {x[0] for x in new} or b[0] in {x[0] for x in old} or a[1] is None or a[1] != b[1] or not grams(a) | grams(b):
                continue
            share = len(grams(a) & grams(b)) / len(grams(a) | grams(b))
            if share >= 0.6:
                expected[a[0], b[0]] = max(share, expected.get((a[0], b[0]), 0))
    assert len(expected) > 20
    found = facility_successors(spark.createDataFrame(old + old[:9], LISTING), spark.createDataFrame(new, LISTING))
    rows_equal(spark_rows(found), [(*k, v) for k, v in expected.items()])


def test_level_shift_takes_the_earliest_of_equal_days(spark):
    series = {
        "one step": [2.0] * 20 + [5.0] * 16,
        "steps alike": [1.0] * 14 + [3.0] * 2 + [1.0] * 14,
        "too short": [1.0] * 13 + [2.0] * 14,
        "level": [3.3] * 40,
        "step too early": [9.0] * 3 + [1.0] * 30,
    }
    first = date(2024, 1, 1)
    rows = [(k, first + timedelta(2 * i), 10.0, x) for k, v in series.items() for i, x in enumerate(v)]
    rows.append(("one step", date(2023, 1, 1), 0.0, 900.0))
    random.Random(1).shuffle(rows)
    days = spark.createDataFrame(rows, "CCN string, WorkDate date, MDScensus double, Nurse_Hours_Per_Resident_Day double")
    found = {r.CCN: tuple(r)[1:] for r in staffing_level_shifts(days).collect()}
    assert set(found) == {"one step", "steps alike", "step too early"}
    assert found["one step"] == (first + timedelta(40), 20, 16, 2.0, 5.0)
    assert found["steps alike"][:3] == (first + timedelta(28), 14, 16)
    assert found["step too early"][:3] == (first + timedelta(28), 14, 19)


def test_month_summaries_are_added_and_replaced(spark, store):
    fact = lambda *rows: spark.createDataFrame(list(rows), "CCN string, State string, Year_Month string")
    period_counts.add_month_summaries(store, fact(("1", "TX", "2024-03"), ("2", "TX", "2024-03"), ("1", "AL", "2024-03")))
    period_counts.add_month_summaries(store, fact(("1", "TX", "2024-04"), ("3", "TX", "2024-04")))
    period_counts.add_month_summaries(store, fact(("1", "TX", "2024-04"), ("4", "TX", "2024-04")))
    assert store.read(GOLD, period_counts.FACILITY_SUMMARIES).count() == 3
    found = {tuple(r)[:3]: tuple(r)[3:] for r in period_counts.facility_counts_by_period(store).collect()}
    assert found[False, "TX", "2024"] == (3, 4) and found[True, None, "all"] == (3, 5)
    assert found[False, "TX", "2024Q1"] == (2, 2) and found[True, None, "2024Q2"] == (2, 2)
    assert (False, "AL", "2024Q2") not in found


def test_many_facilities_are_counted_within_two_percent(spark, store):
    rows = spark.range(300_000).selectExpr("cast(id % 200000 as string) CCN", "'TX' State", "if(id < 150000, '2024-01', '2024-02') Year_Month")
    period_counts.add_month_summaries(store, rows)
    found = {r.period: r for r in period_counts.facility_counts_by_period(store).where("all_states").collect()}
    assert abs(found["all"].facilities / 200_000 - 1) < 0.02 and found["all"].fact_rows == 300_000
