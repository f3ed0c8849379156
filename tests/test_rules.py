"""Hand-built rows for every rule, guard and rounding tie (both ANSI settings).

All rows here are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from staffwell import schema as S
from staffwell.functions.measures import ratio_half_up
from staffwell.functions.parsing import compact_date, is_number, number_or_null, padded_key
from staffwell.operators import dashboard, gold, quality, silver


@pytest.fixture(params=["false", "true"], ids=["ansi-off", "ansi-on"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def staffing_rows(spark, rows):
    """Staffing feed rows from partial dicts; absent columns are NULL."""
    full = [{c: r.get(c) for c in S.STAFFING_COLUMNS} for r in rows]
    schema = ", ".join(f"{c} string" for c in S.STAFFING_COLUMNS)
    return spark.createDataFrame([Row(**r) for r in full], schema)


def day(provnum, state, workdate, census, rn, lpn, cna, rn_ctr="0", lpn_ctr="0", cna_ctr="0"):
    return {
        "PROVNUM": provnum,
        "STATE": state,
        "WorkDate": workdate,
        "MDScensus": census,
        "Hrs_RN": rn,
        "Hrs_LPN": lpn,
        "Hrs_CNA": cna,
        "Hrs_RN_ctr": rn_ctr,
        "Hrs_LPN_ctr": lpn_ctr,
        "Hrs_CNA_ctr": cna_ctr,
    }


# Made-up staffing days: each row exercises one rule or guard.
EXAMPLE = [
    day("15009", "AL", "20240401", "50", "20", "30", "100", "5", "0", "10"),  # key padded
    day("015009", "AL", "20240401", "50", "20", "30", "100", "5", "0", "10"),  # duplicate of row 1
    day("015009", " AL ", "20240402", "100", "30", "40", "130", "0", "10", "15"),  # state trimmed
    day("015009", "AL", "20240403", "0", "8", None, "x", None, None, None),  # zero census, junk hours
    day("015009", "AL", "20240501", "40", "16", "24", "80", "0", "0", "30"),  # second month
    day("14E169", "IL", "20240401", "8", "1", "2", "6", "1", "2", "6"),  # letter key; tie 1.125
    day("055001", "CA", "20240401", "0", "0", "0", "0"),  # both ratio guards
    day(None, "AL", "bad", "-1", "1", "1", "1"),  # missing key
    day("  ", "AL", "20240401", "5", "1", "1", "1"),  # blank key
    day("015009", "AL", "20240231", "-1", "1", "1", "1"),  # impossible date
    day("015009", "AL", "2024041", "5", "1", "1", "1"),  # seven digits
    day("015009", "AL", "20240404", "-1", "1", "1", "1"),  # negative census
    day("015009", "AL", "20240405", "n/a", "1", "1", "1"),  # census not a number
    day("015009", "AL", "20240406", "NaN", "1", "1", "1"),  # NaN is not a number
]


def test_parsing_rules(spark, ansi):
    values = ["12.5", " 7 ", "1e3", ".5", "5.", "+2", "-0.5", "NaN", "Infinity", "1,024.5", "n/a", "", "1d", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: (r["ok"], r["n"]) for r in df.select("v", is_number("v").alias("ok"), number_or_null("v").alias("n")).collect()}
    assert got["12.5"] == (True, 12.5) and got[" 7 "] == (True, 7.0) and got["1e3"] == (True, 1000.0)
    assert got[".5"] == (True, 0.5) and got["5."] == (True, 5.0) and got["+2"] == (True, 2.0)
    for bad in ("NaN", "Infinity", "1,024.5", "n/a", "", "1d", None):
        assert got[bad] == (False, None)


def test_dates_and_keys(spark, ansi):
    df = spark.createDataFrame([("20240229", "15009"), ("20230229", " 45E012 "), ("2024-04-02", "  "), ("20240401 ", "1234567")], "d string, k string")
    rows = df.select(compact_date("d").cast("string").alias("d"), padded_key("k").alias("k")).collect()
    assert [r["d"] for r in rows] == ["2024-02-29", None, None, None]
    assert [r["k"] for r in rows] == ["015009", "45E012", None, "123456"]


def test_validation_reasons(spark, ansi):
    v = quality.validate_staffing(staffing_rows(spark, EXAMPLE))
    reasons = [r[0] for r in v.select(quality.REASON).collect()]
    assert reasons == [None] * 7 + [
        S.MISSING_PROVIDER_NUM,
        S.MISSING_PROVIDER_NUM,
        S.INVALID_WORK_DATE,
        S.INVALID_WORK_DATE,
        S.INVALID_CENSUS_VALUE,
        S.INVALID_CENSUS_VALUE,
        S.INVALID_CENSUS_VALUE,
    ]


def test_silver_and_gold_example(spark, ansi):
    s = silver.silver_staffing(staffing_rows(spark, EXAMPLE))
    assert s.count() == 6
    zero = s.filter(F.col("WorkDate") == F.lit("2024-04-03").cast("date")).first()
    assert zero["Total_Nurse_Hours"] == 8.0 and zero["Nurse_Hours_Per_Resident_Day"] == 0.0
    fact = {(r["CCN"], r["Year_Month"]): r for r in gold.monthly_fact(s).collect()}
    april = fact[("015009", "2024-04")]
    assert (april["Avg_Daily_Census"], april["Total_Nurse_Hours"], april["Total_Contract_Hours"]) == (50.0, 358.0, 40.0)
    assert (april["Monthly_HPRD"], april["Contractor_Hour_Pct"]) == (2.39, 11.17)
    assert fact[("14E169", "2024-04")]["Monthly_HPRD"] == 1.13  # 9 / 8 = 1.125 rounds up
    assert fact[("14E169", "2024-04")]["Contractor_Hour_Pct"] == 100.0
    ca = fact[("055001", "2024-04")]
    assert (ca["Monthly_HPRD"], ca["Contractor_Hour_Pct"]) == (0.0, 0.0)


def test_half_up_ties_and_negatives(spark, ansi):
    df = spark.createDataFrame([(9, 8), (1005, 1000), (-9, 8), (0, 5), (5, 0)], "n int, d int")
    out = df.select(ratio_half_up(F.col("n").cast("decimal(18,6)"), F.col("d").cast("decimal(18,6)")).alias("r"))
    assert [r[0] for r in out.collect()] == [1.13, 1.01, -1.13, 0.0, 0.0]


def test_survivor_is_order_independent(spark):
    rows = [
        day("015009", "TX", "20240401", "50", "20", "1", "1"),
        day("15009", "TX", "20240401", "50", "19.5", "1", "1"),
        day("015009", "TX", "20240401", "50", None, "1", "1"),
    ]
    a = silver.silver_staffing(staffing_rows(spark, rows)).collect()
    b = silver.silver_staffing(staffing_rows(spark, list(reversed(rows))).repartition(3)).collect()
    assert len(a) == 1 and a == b
    assert a[0]["Hrs_RN"] == 0.0  # the junk value types to 0.0, which sorts first


def provider_rows(spark, rows):
    schema = ", ".join(f"{c} string" for c in S.PROVIDER_FEED_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c) for c in S.PROVIDER_FEED_COLUMNS) for r in rows], schema)


def test_provider_conformance(spark, ansi):
    # Made-up provider listings.
    rows = [
        {"CMS_Certification_Number_CCN": "15009", "Provider_Name": '"Oak Manor" ', "State": "AL", "ZIP_Code": "3660", "Number_of_Certified_Beds": "120.0"},
        {"CMS_Certification_Number_CCN": "14E169", "Provider_Name": "St. Mary's", "State": "IL", "ZIP_Code": "61602", "Number_of_Certified_Beds": "n/a", "Total_nursing_staff_turnover": "NA"},
        {"CMS_Certification_Number_CCN": None, "Provider_Name": "No Key", "State": "TX"},
        {"CMS_Certification_Number_CCN": "  ", "Provider_Name": "Blank Key", "State": "TX"},
    ]
    dim = {r["CCN"]: r for r in silver.silver_providers(provider_rows(spark, rows)).collect()}
    assert set(dim) == {"015009", "14E169"}
    assert dim["015009"]["Provider_Name"] == "Oak Manor" and dim["015009"]["ZIP_Code"] == "03660"
    assert dim["015009"]["Certified_Beds"] == 120 and dim["14E169"]["Certified_Beds"] == 0
    assert dim["14E169"]["Total_Nursing_Turnover_Pct"] is None


def test_dashboard_filters_and_empty_detail(spark):
    s = silver.silver_staffing(staffing_rows(spark, EXAMPLE))
    fact = gold.monthly_fact(s)
    dim = spark.createDataFrame(
        [("015009", "Oak Manor", "Mobile", "AL", "03660", "C", "For profit", 100, None, None, None, None),
         ("14E169", "St. Mary's", "Peoria", "IL", "61602", "C", "Non profit", 10, None, None, None, None)],
        ", ".join(f"{c} {t}" for c, t in zip(S.PROVIDER_COLUMNS, ["string"] * 7 + ["int"] + ["double"] * 4)),
    )
    assert dashboard.detail(fact, dim, provider_name="St. Mary's").count() == 1
    assert dashboard.detail(fact, dim, state="AL").count() == 2
    assert dashboard.kpi_summary(fact, dim, state="ZZ").count() == 0
    kpi = dashboard.kpi_summary(fact, dim).first()
    assert kpi["Total_Nurse_Hours"] == pytest.approx(358 + 120 + 9)
