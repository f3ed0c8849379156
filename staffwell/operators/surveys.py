"""Staffing in the days before a survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwell.functions.measures import guarded_ratio


def staffing_before_survey(days: DataFrame, citations: DataFrame, window_days: int = 30) -> DataFrame:
    """HPRD in the `window_days` before each survey, next to the facility's usual level and what the survey cited.

    `days` has one row per facility and day. Days and surveys of a facility are put
    in one order and summed over a moving range of days, so no day is joined with a
    survey. Surveys without a staffing day in their window are left out.
    """
    surveys = citations.where("Survey_Date is not null").groupBy("CCN", F.col("Survey_Date").alias("day")).agg(
        F.count(F.lit(1)).alias("citations"), F.max("Scope_Severity_Code").alias("worst_severity")
    )
    staffed = days.select("CCN", F.col("WorkDate").alias("day"), "Total_Nurse_Hours", "MDScensus", F.lit(1).alias("staffed"))
    both = staffed.unionByName(surveys, allowMissingColumns=True).withColumn("number", F.unix_date("day"))
    facility = Window.partitionBy("CCN")
    before = facility.orderBy("number").rangeBetween(-window_days, -1)
    summed = both.select(
        "CCN",
        F.col("day").alias("Survey_Date"),
        "citations",
        "worst_severity",
        F.count("staffed").over(before).alias("days"),
        *[F.sum(c).over(w).alias(f"{c}_{name}") for c in ("Total_Nurse_Hours", "MDScensus") for name, w in (("before", before), ("usual", facility))],
    )
    return summed.where("citations is not null and days > 0").select(
        "CCN",
        "Survey_Date",
        "citations",
        "worst_severity",
        "days",
        *[guarded_ratio(f"Total_Nurse_Hours_{name}", f"MDScensus_{name}").alias(f"hprd_{name}") for name in ("before", "usual")],
    )
