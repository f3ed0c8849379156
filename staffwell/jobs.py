"""Named warehouse jobs over a folder of raw feeds.

Each function takes a SparkSession and the folder holding the raw feed tables
(standing for bronze), runs a job into a fresh warehouse folder under the
session's shared folder (`spark.checkpoint.dir`), and returns a DataFrame read
back from what the job wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwell.operators import dashboard
from staffwell.plans import ingest, period_counts, refresh
from staffwell.plans.storage import TableStore, new_run_folder
from staffwell.queries import gold_fact_of
from staffwell.sources import listing as lst
from staffwell.sources.feeds import Feeds

# The load time stamped on rows by these jobs, fixed so results are repeatable.
RUN_TIME = datetime(2024, 10, 15, 6, 0, 0, tzinfo=timezone.utc)
# The high-water mark of a folder before its first incremental run.
FIRST_MARK = datetime(2024, 6, 30, 0, 0, 0, tzinfo=timezone.utc)


def fresh_store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_run_folder(spark, purpose))


def _feeds(spark: SparkSession, folder: str):
    f = Feeds(spark, folder)
    return f.staffing(), f.providers(), f.citations()


def staffing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected staffing rows after one quarantine write into empty storage."""
    store = fresh_store(spark, "quarantine")
    from staffwell.operators.quality import validate_staffing

    refresh.write_quarantine(store, validate_staffing(Feeds(spark, folder).staffing()), RUN_TIME)
    return refresh.read_quarantine(store)


def refresh_bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    store = fresh_store(spark, "silver")
    return refresh.refresh_bronze_to_silver(spark, *_feeds(spark, folder), store, RUN_TIME)


def refresh_silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    store = fresh_store(spark, "gold")
    refresh.refresh_bronze_to_silver(spark, *_feeds(spark, folder), store, RUN_TIME)
    return refresh.refresh_silver_to_gold(store)


def refresh_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    store = fresh_store(spark, "refresh")
    return refresh.refresh_end_to_end(spark, *_feeds(spark, folder), store, RUN_TIME)


def catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    store = fresh_store(spark, "catalog")
    refresh.refresh_end_to_end(spark, *_feeds(spark, folder), store, RUN_TIME)
    return refresh.catalog_table_counts(store)


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Every figure of the dashboard by state and month, from the published gold tables."""
    store = fresh_store(spark, "cube")
    refresh.refresh_end_to_end(spark, *_feeds(spark, folder), store, RUN_TIME)
    return dashboard.dashboard_cube(refresh.read_gold_fact(store), refresh.read_gold_provider(store))


def facility_counts_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting facilities by State and period, from monthly summaries of the staffing fact."""
    store = fresh_store(spark, "periods")
    period_counts.add_month_summaries(store, gold_fact_of(spark, folder))
    return period_counts.facility_counts_by_period(store)


def csv_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return lst.csv_manifest(Feeds(spark, folder).listing())


def incremental_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """New CSV entries of the first listed folder since the initial mark.

    The folder is the smallest folder id with CSV entries; its mark history is
    kept in a fresh run folder, so the result is the first incremental run.
    """
    listing = Feeds(spark, folder).listing()
    first = lst.csv_entries(listing).agg(F.min("parent_id")).first()[0]
    marks = new_run_folder(spark, "marks") + "/ingest_marks"
    if first is None:
        return lst.entries_since(listing, "", FIRST_MARK).withColumn("new_mark", F.lit(FIRST_MARK))
    return ingest.incremental_feed_ingest(spark, listing, first, marks, FIRST_MARK)
