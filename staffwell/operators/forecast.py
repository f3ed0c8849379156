"""Next-month HPRD forecast per facility from its recent months.

A least-squares line through the facility's last few reported months (month
number against Monthly_HPRD), evaluated one calendar month after the latest
one. The fit is closed-form from five sums, so it is one window (bounded by
the months kept per facility) and one aggregate, with no per-facility Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECENT_MONTHS = 6


# Months are counted from January 2000 so that the sums of squares stay small.
BASE_YEAR = 2000


def _month_number(col: str = "Year_Month"):
    year = F.substring(F.col(col), 1, 4).cast("int") - BASE_YEAR
    return year * 12 + F.substring(F.col(col), 6, 2).cast("int") - 1


def next_month_hprd(fact: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """Forecast Monthly_HPRD for the month after each facility's latest month.

    One row per CCN, which `fact` holds once per month. Months without residents have no
    HPRD and are left out. Returns the latest month, the forecast month, how many
    months were used (up to `months`), the fitted monthly slope (0 with a
    single month) and the forecast, floored at 0.
    """
    recent = Window.partitionBy("CCN").orderBy(F.col("Year_Month").desc())
    rows = (
        fact.where((F.col("Avg_Daily_Census") > 0) | (F.col("Monthly_HPRD") > 0))
        .select("CCN", "Year_Month", "Monthly_HPRD")
        .withColumn("_k", F.row_number().over(recent))
        .filter(F.col("_k") <= months)
        .withColumn("x", _month_number().cast("double"))
        .withColumn("y", F.col("Monthly_HPRD"))
    )
    g = rows.groupBy("CCN").agg(
        F.count(F.lit(1)).alias("months_used"),
        F.max("Year_Month").alias("last_month"),
        F.max("x").alias("x_last"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    n = F.col("months_used")
    var_x = F.col("sxx") - n * F.col("mx") * F.col("mx")
    cov_xy = F.col("sxy") - n * F.col("mx") * F.col("my")
    slope = F.when(var_x > 0, cov_xy / var_x).otherwise(F.lit(0.0))
    x_next = F.col("x_last") + 1
    forecast = F.greatest(F.lit(0.0), F.col("my") + slope * (x_next - F.col("mx")))
    next_month = F.date_format(F.add_months(F.to_date(F.concat(F.col("last_month"), F.lit("-01"))), 1), "yyyy-MM")
    return g.select(
        "CCN",
        "last_month",
        next_month.alias("forecast_month"),
        "months_used",
        slope.alias("slope"),
        forecast.alias("forecast_hprd"),
    )
