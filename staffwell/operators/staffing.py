"""Staffing analytics over silver daily rows and the gold monthly fact.

Census-weighted intensities are always ratios of sums (hours / resident days),
never means of daily ratios. Aggregates run as partial + final hash
aggregates, so a hot state or facility is combined map-side before any
shuffle. Windows are partitioned by facility, whose rows are bounded by the
calendar (one per day or month); per-state rankings are computed from value
histograms rather than by sorting a whole state in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwell.functions.measures import guarded_ratio, ratio_or_null
from staffwell.operators.gold import year_month


def _intensity(nurse: str = "nurse", census: str = "census", contract: str = "contract") -> list[Column]:
    return [
        guarded_ratio(nurse, census).alias("hprd"),
        guarded_ratio(contract, nurse, scale=100.0).alias("contractor_pct"),
    ]


def _sums() -> list[Column]:
    return [
        F.sum("MDScensus").alias("census"),
        F.sum("Total_Nurse_Hours").alias("nurse"),
        F.sum("Total_Contract_Hours").alias("contract"),
    ]


def state_monthly_hprd(silver: DataFrame) -> DataFrame:
    rows = silver.withColumn("Year_Month", year_month())
    g = rows.groupBy("State", "Year_Month").agg(
        F.count_distinct("CCN").alias("facilities"), F.count(F.lit(1)).alias("days"), *_sums()
    )
    return g.select(
        "State",
        "Year_Month",
        "facilities",
        "days",
        F.col("census").alias("census_days"),
        F.col("nurse").alias("nurse_hours"),
        *_intensity(),
    )


def ownership_monthly_hprd(silver: DataFrame, dim: DataFrame) -> DataFrame:
    rows = silver.withColumn("Year_Month", year_month()).join(dim.select("CCN", "Ownership_Type"), "CCN", "inner")
    g = rows.groupBy("Ownership_Type", "Year_Month").agg(
        F.count_distinct("CCN").alias("facilities"), F.count(F.lit(1)).alias("days"), *_sums()
    )
    return g.select("Ownership_Type", "Year_Month", "facilities", "days", *_intensity())


def national_monthly_staffing(silver: DataFrame) -> DataFrame:
    rows = silver.withColumn("Year_Month", year_month())
    g = rows.groupBy("Year_Month").agg(
        F.count_distinct("CCN").alias("facilities"),
        F.count(F.lit(1)).alias("days"),
        F.avg("MDScensus").alias("avg_census"),
        F.sum("Hrs_RN").alias("rn"),
        *_sums(),
    )
    return g.select(
        "Year_Month",
        "facilities",
        "days",
        "avg_census",
        guarded_ratio("nurse", "census").alias("hprd"),
        guarded_ratio("rn", "census").alias("rn_hprd"),
        guarded_ratio("contract", "nurse", scale=100.0).alias("contractor_pct"),
    )


def staffing_by_county(silver: DataFrame) -> DataFrame:
    rows = silver.withColumn("Year_Month", year_month())
    g = rows.groupBy("State", "COUNTY_FIPS", "Year_Month").agg(F.count_distinct("CCN").alias("facilities"), *_sums())
    return g.select("State", "COUNTY_FIPS", "Year_Month", "facilities", *_intensity())


def contractor_reliance_by_role(silver: DataFrame) -> DataFrame:
    rows = silver.withColumn("Year_Month", year_month())
    roles = ("RN", "LPN", "CNA")
    sums = [F.sum(f"Hrs_{r}").alias(f"t_{r}") for r in roles] + [F.sum(f"Hrs_{r}_ctr").alias(f"c_{r}") for r in roles]
    g = rows.groupBy("State", "Year_Month").agg(*sums)
    return g.select(
        "State",
        "Year_Month",
        *[guarded_ratio(f"c_{r}", f"t_{r}", scale=100.0).alias(f"{r.lower()}_ctr_pct") for r in roles],
    )


def hours_component_mismatch(silver: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Facility-days whose role hours differ from employee + contractor hours."""
    per_role = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r).alias("role"),
                    F.col(f"Hrs_{r}").alias("total"),
                    F.col(f"Hrs_{r}_emp").alias("emp"),
                    F.col(f"Hrs_{r}_ctr").alias("ctr"),
                )
                for r in ("RN", "LPN", "CNA")
            ]
        )
    ).alias("r")
    rows = silver.select("CCN", "WorkDate", per_role).select("CCN", "WorkDate", "r.*")
    return rows.filter(F.abs(F.col("total") - (F.col("emp") + F.col("ctr"))) > tolerance)


def facility_staffing_profile(silver: DataFrame) -> DataFrame:
    g = silver.groupBy("CCN").agg(
        F.min("WorkDate").alias("first_day"),
        F.max("WorkDate").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.avg("MDScensus").alias("avg_census"),
        F.sum("Hrs_RN").alias("rn"),
        *_sums(),
    )
    return g.select(
        "CCN",
        "first_day",
        "last_day",
        "days",
        "avg_census",
        guarded_ratio("nurse", "census").alias("hprd"),
        guarded_ratio("rn", "nurse", scale=100.0).alias("rn_share_pct"),
        guarded_ratio("contract", "nurse", scale=100.0).alias("contractor_pct"),
    )


def facility_quarter_staffing(silver: DataFrame) -> DataFrame:
    rows = silver.withColumn(
        "quarter", F.concat(F.year("WorkDate").cast("string"), F.lit("Q"), F.quarter("WorkDate").cast("string"))
    )
    g = rows.groupBy("CCN", "State", "quarter").agg(
        F.count(F.lit(1)).alias("days"), F.avg("MDScensus").alias("avg_census"), *_sums()
    )
    return g.select(
        "CCN",
        "State",
        "quarter",
        "days",
        "avg_census",
        F.col("nurse").alias("nurse_hours"),
        F.col("contract").alias("contract_hours"),
        *_intensity(),
    )


def weekend_weekday_hprd(silver: DataFrame) -> DataFrame:
    weekend = F.dayofweek("WorkDate").isin(1, 7)

    def side(flag: Column, col: str) -> Column:
        return F.sum(F.when(flag, F.col(col)))

    g = silver.groupBy("CCN").agg(
        F.count(F.when(~weekend, F.lit(1))).alias("weekday_days"),
        F.count(F.when(weekend, F.lit(1))).alias("weekend_days"),
        side(~weekend, "Total_Nurse_Hours").alias("wd_nurse"),
        side(~weekend, "MDScensus").alias("wd_census"),
        side(weekend, "Total_Nurse_Hours").alias("we_nurse"),
        side(weekend, "MDScensus").alias("we_census"),
    )
    wd = ratio_or_null("wd_nurse", "wd_census")
    we = ratio_or_null("we_nurse", "we_census")
    return g.select(
        "CCN",
        "weekday_days",
        "weekend_days",
        wd.alias("weekday_hprd"),
        we.alias("weekend_hprd"),
        (wd - we).alias("gap"),
    )


def low_hprd_days(silver: DataFrame, threshold: float) -> DataFrame:
    low = (F.col("MDScensus") > 0) & (F.col("Nurse_Hours_Per_Resident_Day") < F.lit(float(threshold)))
    return silver.filter(low).select(
        "CCN", "WorkDate", "State", "MDScensus", "Total_Nurse_Hours", "Nurse_Hours_Per_Resident_Day"
    )


def facility_reporting_gaps(silver: DataFrame) -> DataFrame:
    """Missing calendar days per facility and month it reported in.

    Silver holds one row per facility-day, so the row count is the number of
    distinct days reported.
    """
    rows = silver.select("CCN", "WorkDate", year_month().alias("Year_Month"))
    g = rows.groupBy("CCN", "Year_Month").agg(
        F.count(F.lit(1)).alias("days_reported"), F.dayofmonth(F.last_day(F.min("WorkDate"))).alias("days_in_month")
    )
    return g.select(
        "CCN", "Year_Month", "days_reported", "days_in_month", (F.col("days_in_month") - F.col("days_reported")).alias("missing_days")
    )


def rolling_7day_hprd(silver: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day weighted HPRD per facility-day.

    A range window over the day number: missing days are simply absent. The
    window is partitioned by facility, whose rows are bounded by the calendar.
    """
    day = F.unix_date("WorkDate")
    w = Window.partitionBy("CCN").orderBy(day).rangeBetween(-6, 0)
    return silver.select(
        "CCN",
        "WorkDate",
        F.count(F.lit(1)).over(w).alias("days_in_window"),
        ratio_or_null(F.sum("Total_Nurse_Hours").over(w), F.sum("MDScensus").over(w)).alias("hprd_7d"),
    )


def _month_index(ym: str = "Year_Month") -> Column:
    return F.substring(F.col(ym), 1, 4).cast("int") * 12 + F.substring(F.col(ym), 6, 2).cast("int")


def hprd_month_over_month(fact: DataFrame) -> DataFrame:
    """Each facility-month's HPRD next to the calendar month just before."""
    w = Window.partitionBy("CCN", "State").orderBy("Year_Month")
    idx = _month_index()
    rows = fact.select("CCN", "State", "Year_Month", "Monthly_HPRD", idx.alias("_m"))
    prev_ok = (F.col("_m") - F.lag("_m").over(w)) == 1
    prev = F.when(prev_ok, F.lag("Monthly_HPRD").over(w))
    return rows.select("CCN", "State", "Year_Month", "Monthly_HPRD", prev.alias("prev_hprd")).withColumn(
        "change", F.col("Monthly_HPRD") - F.col("prev_hprd")
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def hprd_rank_in_state(fact: DataFrame) -> DataFrame:
    """Rank facility-months by HPRD within their state and month (1, 1, 3).

    The rank of a value is one plus the number of rows above it, so it is read
    from a histogram of distinct values per state-month (map-side combined)
    rather than by sorting every row of a state in one task; the histogram is
    bounded by the distinct two-place HPRD values, not by the row count.
    """
    group = ["State", "Year_Month"]
    hist = fact.groupBy(*group, "Monthly_HPRD").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*group).orderBy(F.col("Monthly_HPRD").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*group)
    ranks = hist.select(
        *group,
        "Monthly_HPRD",
        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias("hprd_rank"),
        F.sum("_n").over(whole).cast("long").alias("peers"),
    )
    joined = _null_safe_join(fact.select("CCN", *group, "Monthly_HPRD"), ranks, [*group, "Monthly_HPRD"])
    return joined.select("CCN", "State", "Year_Month", "Monthly_HPRD", "hprd_rank", "peers")


QUANTILES = (0.1, 0.5, 0.9)


def hprd_quantiles_by_state(fact: DataFrame) -> DataFrame:
    """Exact interpolated 10th, 50th and 90th percentiles of monthly HPRD per state.

    `percentile` keeps a map of distinct values and their counts per group, so
    its memory follows the distinct two-place values, not the rows.
    """
    g = fact.groupBy("State").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("Monthly_HPRD", list(QUANTILES)).alias("_q")
    )
    return g.select("State", "n", *[F.col("_q")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(QUANTILES)])


def approx_hprd_quantiles_by_state(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error at most n / accuracy) per state."""
    g = fact.groupBy("State").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("Monthly_HPRD", list(QUANTILES), accuracy).alias("_q"),
    )
    return g.select("State", "n", *[F.col("_q")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(QUANTILES)])
