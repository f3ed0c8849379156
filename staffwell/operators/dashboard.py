"""Dashboard questions over the gold star schema (fact joined to provider).

Each function takes the gold fact and the gold provider dimension as
DataFrames and returns a lazy DataFrame, so Catalyst plans the join, filters
and aggregates as one query. Filter values are literals, never SQL text.

The dimension has one row per facility, so the join is many-to-one. No join
hint is forced: Spark broadcasts the dimension only while its measured size is
below `spark.sql.autoBroadcastJoinThreshold` (re-checked at run time by
adaptive execution) and falls back to a sort-merge join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwell import schema as S
from staffwell.functions.measures import exact, mean_of_hundredths, ratio_half_up, round_half_up

DETAIL_COLUMNS = (
    "CCN",
    "Provider_Name",
    "State",
    "City",
    "Ownership_Type",
    "Certified_Beds",
    "Year_Month",
    *S.FACT_MEASURES,
)


def star(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows with their provider attributes; facts without a provider drop.

    The dimension's State is exposed as `Provider_State`; `State` stays the
    fact's state.
    """
    d = dim.select(
        "CCN",
        F.col("State").alias("Provider_State"),
        "Provider_Name",
        "City",
        "Ownership_Type",
        "Certified_Beds",
    )
    return fact.join(d, "CCN", "inner")


def detail(fact: DataFrame, dim: DataFrame, state: str | None = None, provider_name: str | None = None) -> DataFrame:
    """Facility-month measures with provider attributes, optionally filtered.

    `state` is compared exactly with the fact's State (it reaches the fact's
    partition filter); `provider_name` with the dimension's Provider_Name.
    """
    if state is not None:
        fact = fact.filter(F.col("State") == F.lit(state))
    if provider_name is not None:
        dim = dim.filter(F.col("Provider_Name") == F.lit(provider_name))
    return star(fact, dim).select(*DETAIL_COLUMNS)


def staffing_detail(fact, dim, state=None, provider_name=None) -> DataFrame:
    return detail(fact, dim, state, provider_name).orderBy(*[F.col(c).asc_nulls_last() for c in ("Year_Month", "CCN", "State")])


def kpi_summary(fact, dim, state=None, provider_name=None) -> DataFrame:
    """Total hours and plain means of the monthly census, HPRD and share.

    No row when the detail is empty.
    """
    d = detail(fact, dim, state, provider_name)
    return (
        d.agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum("Total_Nurse_Hours").alias("Total_Nurse_Hours"),
            F.avg("Avg_Daily_Census").alias("Avg_Daily_Census"),
            F.avg("Monthly_HPRD").alias("Avg_HPRD"),
            F.avg("Contractor_Hour_Pct").alias("Avg_Contractor_Pct"),
        )
        .filter(F.col("_rows") > 0)
        .drop("_rows")
    )


def hprd_trend(fact, dim, state=None, provider_name=None) -> DataFrame:
    d = detail(fact, dim, state, provider_name)
    return d.groupBy("Year_Month").agg(F.avg("Monthly_HPRD").alias("Monthly_HPRD")).orderBy("Year_Month")


def hours_mix(fact, dim, state=None, provider_name=None) -> DataFrame:
    d = detail(fact, dim, state, provider_name)
    sums = [F.sum(c).alias(c) for c in ("Total_RN_Hours", "Total_LPN_Hours", "Total_CNA_Hours", "Total_Contract_Hours")]
    return d.groupBy("Year_Month").agg(*sums).orderBy("Year_Month")


def contractor_share_series(fact, dim, state=None, provider_name=None) -> DataFrame:
    return detail(fact, dim, state, provider_name).select("Year_Month", "Contractor_Hour_Pct")


FACILITY_GROUP = ("Provider_Name", "State", "Ownership_Type")


def facility_contractor_means(fact, dim, state=None, provider_name=None) -> DataFrame:
    """Unweighted means per facility name, fact state and ownership type.

    Rows with a NULL group value are left out; namesakes in one state with one
    ownership type merge.
    """
    d = detail(fact, dim, state, provider_name)
    keep = F.col("Provider_Name").isNotNull() & F.col("State").isNotNull() & F.col("Ownership_Type").isNotNull()
    return (
        d.filter(keep)
        .groupBy(*FACILITY_GROUP)
        .agg(*[mean_of_hundredths(c).alias(c) for c in ("Contractor_Hour_Pct", "Monthly_HPRD")])
    )


def top_contractor_share(fact, dim, state=None, provider_name=None, n: int = 10) -> DataFrame:
    """The `n` facility groups with the highest mean contractor share."""
    means = facility_contractor_means(fact, dim, state, provider_name)
    return means.orderBy(F.col("Contractor_Hour_Pct").desc(), *[F.col(c).asc_nulls_last() for c in FACILITY_GROUP]).limit(n)


def occupancy_vs_hprd(fact, dim) -> DataFrame:
    """Occupancy next to HPRD and share for every facility-month with beds."""
    rows = star(fact, dim).filter(F.col("Certified_Beds") > 0)
    occupancy = ratio_half_up(exact("Avg_Daily_Census"), F.col("Certified_Beds"), places=2, scale=100)
    return rows.select(
        "Provider_Name",
        "State",
        "Year_Month",
        "Avg_Daily_Census",
        "Certified_Beds",
        occupancy.alias("Occupancy_Rate_Pct"),
        "Monthly_HPRD",
        "Contractor_Hour_Pct",
    ).orderBy(F.col("Occupancy_Rate_Pct").desc(), *[F.col(c).asc_nulls_last() for c in ("Provider_Name", "State", "Year_Month")])


CONTRACT_GROUP = ("Provider_Name", "State", "City", "Ownership_Type")


def facility_contract_hours(fact, dim) -> DataFrame:
    """Contract hours and mean share per provider name, state, city, ownership.

    Grouped on the dimension's attributes, NULLs forming groups. Sums and means
    of the published two-place values are exact decimals rounded half up.
    """
    rows = star(fact, dim).select(
        "Provider_Name",
        F.col("Provider_State").alias("State"),
        "City",
        "Ownership_Type",
        exact("Total_Contract_Hours").alias("hours"),
        exact("Contractor_Hour_Pct").alias("pct"),
    )
    sums = rows.groupBy(*CONTRACT_GROUP).agg(
        F.sum("hours").alias("hours"), F.sum("pct").alias("pct"), F.count(F.lit(1)).alias("months")
    )
    return sums.select(
        *CONTRACT_GROUP,
        round_half_up("hours").alias("Total_Contract_Hours"),
        ratio_half_up(F.col("pct"), F.col("months")).alias("Avg_Contractor_Pct"),
    )


def top_contract_hours(fact, dim, n: int = 10) -> DataFrame:
    """The `n` groups with the most contract hours; ties by the group, NULLs last."""
    totals = facility_contract_hours(fact, dim)
    order = [F.col("Total_Contract_Hours").desc()] + [F.col(c).asc_nulls_last() for c in CONTRACT_GROUP]
    return totals.orderBy(*order).limit(n)


def state_ownership_summary(fact, dim) -> DataFrame:
    """Facility count and mean census, HPRD and share per dimension state and ownership."""
    rows = star(fact, dim).select(
        F.col("Provider_State").alias("State"),
        "Ownership_Type",
        "CCN",
        exact("Avg_Daily_Census").alias("census"),
        exact("Monthly_HPRD").alias("hprd"),
        exact("Contractor_Hour_Pct").alias("pct"),
    )
    sums = rows.groupBy("State", "Ownership_Type").agg(
        F.count_distinct("CCN").alias("Facility_Count"),
        F.count(F.lit(1)).alias("months"),
        F.sum("census").alias("census"),
        F.sum("hprd").alias("hprd"),
        F.sum("pct").alias("pct"),
    )
    return sums.select(
        "State",
        "Ownership_Type",
        "Facility_Count",
        ratio_half_up(F.col("census"), F.col("months"), places=1).alias("Avg_Daily_Census"),
        ratio_half_up(F.col("hprd"), F.col("months")).alias("Avg_State_HPRD"),
        ratio_half_up(F.col("pct"), F.col("months")).alias("Avg_Contractor_Share_Pct"),
    ).orderBy(F.col("State").asc_nulls_last(), F.col("Avg_State_HPRD").desc(), F.col("Ownership_Type").asc_nulls_last())


def state_list(dim: DataFrame) -> DataFrame:
    """Distinct dimension states, ascending, a NULL state last."""
    return dim.select("State").distinct().orderBy(F.col("State").asc_nulls_last())


def facility_list(dim: DataFrame, state: str | None = None) -> DataFrame:
    """CCN and name of each facility, optionally within one dimension state."""
    if state is not None:
        dim = dim.filter(F.col("State") == F.lit(state))
    return dim.select("CCN", "Provider_Name").orderBy(F.col("Provider_Name").asc_nulls_last(), "CCN")


TOTALS = ("Total_Nurse_Hours", "Total_RN_Hours", "Total_LPN_Hours", "Total_CNA_Hours", "Total_Contract_Hours")


def dashboard_cube(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """The dashboard's figures for every state and month, every state, every month and all of them.

    `all_states` and `all_months` mark the rows that cover all of them. Facilities
    are counted exactly on each level, and means are those of the facility-months,
    not of finer rows.
    """
    means = {"Avg_Daily_Census": "Avg_Daily_Census", "Avg_HPRD": "Monthly_HPRD", "Avg_Contractor_Pct": "Contractor_Hour_Pct"}
    cube = star(fact, dim).cube("State", "Year_Month").agg(
        F.grouping("State").cast("boolean").alias("all_states"),
        F.grouping("Year_Month").cast("boolean").alias("all_months"),
        F.count_distinct("CCN").alias("facilities"),
        *[F.sum(exact(c)).cast("double").alias(c) for c in TOTALS],
        *[mean_of_hundredths(c).alias(name) for name, c in means.items()],
    )
    return cube.select("all_states", "all_months", "State", "Year_Month", "facilities", *TOTALS, *means)
