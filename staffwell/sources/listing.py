"""Routing of shared-folder listings (file id, name, folder, type, size,
time) to bronze tables, and selection of files new since a high-water mark."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwell.sources.csv_files import clean_file_name, table_name_of

CSV_MIME = "text/csv"


def csv_entries(listing: DataFrame) -> DataFrame:
    """Listing entries that are CSV files and not trashed, in every folder."""
    return listing.filter((F.col("mime_type") == F.lit(CSV_MIME)) & ~F.col("trashed"))


def csv_manifest(listing: DataFrame) -> DataFrame:
    """Each CSV entry routed to its bronze table, flagging empty files and
    table-name collisions within a folder.

    Collisions are counted per folder and table name with an aggregate joined
    back on that key, so even a folder holding a large share of all entries is
    combined map-side rather than gathered in one task.
    """
    clean = clean_file_name(F.col("name"))
    rows = csv_entries(listing).select(
        "parent_id",
        "file_id",
        "name",
        clean.alias("clean_name"),
        table_name_of(clean).alias("table_name"),
        "size_bytes",
        (F.col("size_bytes").isNull() | (F.col("size_bytes") == 0)).alias("skipped"),
    )
    per_name = rows.groupBy("parent_id", "table_name").agg(F.count(F.lit(1)).alias("_entries"))
    return rows.join(per_name, ["parent_id", "table_name"], "inner").select(
        "parent_id",
        "file_id",
        "name",
        "clean_name",
        "table_name",
        "size_bytes",
        "skipped",
        (F.col("_entries") > 1).alias("collides"),
    )


def entries_since(listing: DataFrame, folder_id: str, mark: datetime) -> DataFrame:
    """CSV entries of one folder modified strictly after `mark`."""
    rows = csv_entries(listing).filter(
        (F.col("parent_id") == F.lit(folder_id)) & (F.col("modified_time") > F.lit(mark))
    )
    clean = clean_file_name(F.col("name"))
    return rows.select("file_id", "name", table_name_of(clean).alias("table_name"), "modified_time")
