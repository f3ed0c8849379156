"""Small monthly summaries that answer how many facilities reported over any period.

Distinct counts of months cannot be added up, as a facility reports in many of
them. So each State and month keeps a sketch of its facilities: sketches can be
merged in any order, and their size is bounded. A new month adds its summaries and
reads no earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwell.plans.storage import GOLD, TableStore

FACILITY_SUMMARIES = "facility_month_summaries"
# Counts up to 2 to this power are exact; larger ones are off by 0.4% (one standard deviation). A sketch takes 512 KB at most.
SKETCH_BITS = 16


def add_month_summaries(store: TableStore, fact: DataFrame) -> None:
    """Summarise the monthly `fact` by State and month; months that it holds replace their earlier summaries."""
    summaries = fact.groupBy("State", "Year_Month").agg(
        F.theta_sketch_agg("CCN", SKETCH_BITS).alias("facilities"), F.count(F.lit(1)).alias("fact_rows")
    )
    store.replace_partitions(summaries, GOLD, FACILITY_SUMMARIES, ["Year_Month"], lambda month: False, few_rows=True)


def facility_counts_by_period(store: TableStore) -> DataFrame:
    """Reporting facilities and fact rows by month, quarter, year and over all months, for each State and all together.

    Reads the summaries alone. Rows over all States have `all_states` true and no State.
    """
    year, month = F.substring("Year_Month", 1, 4), F.substring("Year_Month", 6, 2).cast("int")
    quarter = F.concat(year, F.lit("Q"), F.ceil(month / 3).cast("string"))
    rows = store.read(GOLD, FACILITY_SUMMARIES).withColumn("period", F.explode(F.array("Year_Month", quarter, year, F.lit("all"))))
    rows = rows.withColumn("all_states", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("State", F.when(~F.col("all_states"), F.col("State")))
    merged = F.theta_sketch_estimate(F.theta_union_agg("facilities", SKETCH_BITS))
    return rows.groupBy("all_states", "State", "period").agg(merged.cast("bigint").alias("facilities"), F.sum("fact_rows").alias("fact_rows"))
