"""The day on which a facility's staffing moved to another level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Errors that differ by less than this part of the undivided series' error are equal; the earliest such day is taken.
TIE = 1e-9


def staffing_level_shifts(days: DataFrame, min_days: int = 14) -> DataFrame:
    """For each facility the day that best divides its daily HPRD into two levels, and both levels.

    `days` has one row per facility and day; those without residents are left out.
    The best day leaves the smallest sum of squared distances from the means before
    and after it, with at least `min_days` rows on either side. Facilities with too
    few days, or the same value on all of them, have no row.

    A part's error follows from the running sum of distances from the facility's
    mean, so a facility's days are sorted once and never compared with each other.
    """
    facility = Window.partitionBy("CCN")
    by_day = facility.orderBy("WorkDate")
    series = days.where("MDScensus > 0").select("CCN", "WorkDate", F.col("Nurse_Hours_Per_Resident_Day").alias("hprd"))
    whole = series.select(
        "*",
        F.count(F.lit(1)).over(facility).alias("n"),
        F.avg("hprd").over(facility).alias("mean"),
        (F.min("hprd").over(facility) < F.max("hprd").over(facility)).alias("varies"),
    ).where((F.col("n") >= 2 * min_days) & F.col("varies"))
    off = F.col("hprd") - F.col("mean")
    running = whole.select(
        "CCN", "WorkDate", "hprd", "n",
        (F.row_number().over(by_day) - 1).cast("bigint").alias("earlier"),
        F.sum(off).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("off_before"),
        F.sum(off * off).over(facility).alias("error"),
    )
    # How much smaller the error becomes when the series is cut before this day.
    later = F.col("n") - F.col("earlier")
    gain = F.when((F.col("earlier") >= min_days) & (later >= min_days), F.pow("off_before", F.lit(2)) * (1 / F.col("earlier") + 1 / later))
    best = running.withColumn("gain", gain).withColumn("most", F.max("gain").over(facility))
    cut = F.min(F.when(F.col("gain") >= F.col("most") - TIE * F.col("error"), F.col("earlier"))).over(facility)
    before = F.col("earlier") < F.col("cut")
    return best.withColumn("cut", cut).groupBy("CCN").agg(
        F.min(F.when(~before, F.col("WorkDate"))).alias("shift_day"),
        F.count_if(before).alias("days_before"),
        F.count_if(~before).alias("days_after"),
        F.avg(F.when(before, F.col("hprd"))).alias("hprd_before"),
        F.avg(F.when(~before, F.col("hprd"))).alias("hprd_after"),
    )
