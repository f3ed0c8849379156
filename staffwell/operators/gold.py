"""Published (gold) tables: the facility-month fact and the provider dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwell import schema as S
from staffwell.functions.measures import MICROS, micros_half_up, sum_of_micros, whole_ratio_half_up
from staffwell.operators.quality import keep_first


def year_month(day: str = "WorkDate"):
    return F.date_format(F.col(day), "yyyy-MM")


def monthly_fact(silver: DataFrame) -> DataFrame:
    """Roll silver staffing up to one row per CCN, State and Year_Month.

    Sums are exact whole numbers of millionths; the weighted HPRD and the
    contractor share are ratios of those sums; every measure is rounded half up to
    two places only at the end. One partial + final hash aggregate: a hot state or
    facility is combined map-side before the shuffle.
    """
    month = year_month().alias("Year_Month")
    sums = silver.groupBy("CCN", "State", month).agg(
        F.count(F.lit(1)).alias("days"),
        sum_of_micros("MDScensus").alias("census"),
        sum_of_micros("Total_Nurse_Hours").alias("nurse"),
        sum_of_micros("Hrs_RN").alias("rn"),
        sum_of_micros("Hrs_LPN").alias("lpn"),
        sum_of_micros("Hrs_CNA").alias("cna"),
        sum_of_micros("Total_Contract_Hours").alias("contract"),
    )
    return sums.select(
        *S.FACT_KEYS,
        whole_ratio_half_up(F.col("census"), F.col("days") * F.lit(MICROS)).alias("Avg_Daily_Census"),
        micros_half_up(F.col("nurse")).alias("Total_Nurse_Hours"),
        micros_half_up(F.col("rn")).alias("Total_RN_Hours"),
        micros_half_up(F.col("lpn")).alias("Total_LPN_Hours"),
        micros_half_up(F.col("cna")).alias("Total_CNA_Hours"),
        micros_half_up(F.col("contract")).alias("Total_Contract_Hours"),
        whole_ratio_half_up(F.col("nurse"), F.col("census")).alias("Monthly_HPRD"),
        whole_ratio_half_up(F.col("contract"), F.col("nurse"), scale=100).alias("Contractor_Hour_Pct"),
    )


def provider_dimension(silver_provider: DataFrame) -> DataFrame:
    """The twelve published provider columns, one row per CCN."""
    cols = list(S.PROVIDER_COLUMNS)
    return keep_first(silver_provider.select(*cols), ["CCN"], cols[1:])
