"""Running totals over groups of any size."""

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: str, value: str, order: list[str], total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows of the group that come earlier in a random, fixed order.

    The order is by a hash of the columns ``order`` and then by these. The hash also cuts each group into slices, about as
    many as one has rows, and these are summed first; so one group may hold most of the rows without landing in one task.
    Equal rows are apart by chance. ``rows`` is read several times and should be stored.
    """
    slices = isqrt(rows.count()) + 1
    hashed = rows.withColumn("__key", F.xxhash64(*order)).withColumn("__slice", F.pmod(F.shiftright("__key", 20), F.lit(slices)).cast("int"))
    parts = hashed.groupBy(F.col(group).alias("__group"), F.col("__slice").alias("__part")).agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy("__group").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("__before", F.coalesce(F.sum("__sum").over(earlier), F.lit(0))).drop("__sum")
    within = Window.partitionBy(group, "__slice").orderBy("__key", *order).rowsBetween(Window.unboundedPreceding, -1)
    joined = hashed.join(parts, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__slice") == F.col("__part")))
    summed = joined.withColumn(total, F.col("__before") + F.coalesce(F.sum(value).over(within), F.lit(0)))
    return summed.drop("__key", "__slice", "__group", "__part", "__before")
