"""Load CSV exports that hold broken records.

A record with more or fewer fields than its file's header is neither padded nor
cut: it goes to a table of rejects as it stands in the file, and all others reach
bronze.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwell.plans.ingest import IngestError, catalog_name, routed, stamp_lineage
from staffwell.plans.storage import BRONZE, TableStore
from staffwell.sources.csv_files import list_csv_files, read_csv_records

CSV_REJECTS = "csv_rejected_records"
REPORT = "file_name string, table_name string, row_count bigint, rejected bigint"


def field_count(record: str = "record"):
    """Fields of a CSV record: one more than it has commas outside quotes."""
    plain = F.regexp_replace(record, '"[^"]*+"', "")
    return (F.length(plain) - F.length(F.replace(plain, F.lit(","), F.lit(""))) + 1).cast("int")


def load_damaged_csv(spark: SparkSession, folder: str, store: TableStore, run_time: datetime | None = None, multiline: bool = False) -> DataFrame:
    """Load each CSV file of `folder` into its bronze table, and its broken records into the table of rejects.

    Returns for each file its table, the rows loaded and the records rejected, which
    add up to the file's records. Loading a file again replaces its rows in both
    tables. Empty files are left out. With `multiline`, values may hold line breaks;
    a file that has some is read by a single task.
    """
    files = routed(list_csv_files(spark, folder))
    if not files:
        raise IngestError(f"no CSV file in {folder}")
    report = []
    for path, name, table, size in files:
        if not size:
            continue
        sound, broken = read_csv_records(spark, path, multiline)
        store.replace(stamp_lineage(sound, name, run_time), BRONZE, catalog_name(table))
        rejects = broken.select(field_count().alias("fields"), "record", F.lit(name).alias("source_file_name"))
        store.replace_partitions(rejects, BRONZE, CSV_REJECTS, ["source_file_name"], lambda values: values[0] == name)
        rows = store.read(BRONZE, catalog_name(table)).count()
        report.append((name, table, rows, read_csv_rejects(store).where(F.col("source_file_name") == name).count()))
    return spark.createDataFrame(report, REPORT)


def read_csv_rejects(store: TableStore) -> DataFrame:
    """Rejected records: the file's name, the record's number of fields, and its text."""
    return store.read(BRONZE, CSV_REJECTS, ["source_file_name", "fields", "record"])
