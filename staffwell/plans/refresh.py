"""The warehouse refresh: bronze feeds -> silver tables -> gold star schema.

`refresh_bronze_to_silver` validates staffing, appends rejects to the
quarantine, and replaces the three silver tables. `refresh_silver_to_gold`
reads silver by table name and replaces the gold fact and dimension.
`refresh_end_to_end` runs both in order in one application; gold starts only
after every silver table was written and registered.

Every replaced table is written to a fresh version folder before the catalog
switches to it, so a refresh stopped at any point leaves each table either at
its previous or at its new contents, and a rerun converges to the same
result as one clean run. The quarantine keeps what earlier runs rejected: each
run, or batch of a stream, adds partitions of its own under its `run_id`.

Each job returns a report with one row per written table and partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staffwell import schema as S
from staffwell.operators import gold, quality, silver
from staffwell.plans.storage import GOLD, SILVER, TableStore

REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("partition_value", StringType()),
        StructField("row_count", LongType()),
    ]
)

# Partition layout of each table.
QUARANTINE_PARTITIONS = ("quarantine_reason", "run_id")
SILVER_STAFFING_PARTITIONS = ("State", "Year_Month")
GOLD_FACT_PARTITIONS = ("State",)

Step = Callable[[str], None]


def _utc(run_time: datetime | None) -> datetime:
    t = run_time or datetime.now(timezone.utc)
    return t if t.tzinfo else t.replace(tzinfo=timezone.utc)


def _noop(_: str) -> None:
    return None


def quarantine_rows(validated: DataFrame, run_time: datetime) -> DataFrame:
    """Rejected rows with the time they were quarantined."""
    _, rejected = quality.split_valid(validated)
    return rejected.withColumn("quarantined_at", F.lit(_utc(run_time)))


def write_quarantine(store: TableStore, validated: DataFrame, run_time: datetime, run_id: str | None = None) -> dict[str, int]:
    """Add this run's rejected rows; return the rows written per reason.

    Writing again under the same `run_id` replaces what it wrote before.
    """
    run_id = run_id or uuid.uuid4().hex
    rows = quarantine_rows(validated, run_time or datetime.now(timezone.utc)).withColumn("run_id", F.lit(run_id))
    store.replace_partitions(rows, SILVER, S.QUARANTINE_TABLE, QUARANTINE_PARTITIONS, lambda values: values[1] == run_id)
    written = store.read(SILVER, S.QUARANTINE_TABLE).where(F.col("run_id") == run_id)
    return dict(written.groupBy(quality.REASON).count().collect())


def _report_rows(spark: SparkSession, table: str, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(table, k, v) for k, v in counts.items() if v > 0], REPORT_SCHEMA)


def silver_table(typed: DataFrame) -> DataFrame:
    """Conformed staffing rows with the month that silver is partitioned by."""
    return typed.withColumn("Year_Month", gold.year_month())


def replace_silver_staffing(store: TableStore, valid: DataFrame) -> None:
    store.replace(
        silver_table(silver.staffing_days(valid)), SILVER, S.SILVER_STAFFING_TABLE, SILVER_STAFFING_PARTITIONS, derived=silver.daily_totals()
    )


def replace_gold_fact(store: TableStore, months: list[str] | None = None) -> None:
    """Publish the monthly fact; with `months`, only these are rolled up anew and the others taken over."""
    days = store.read(SILVER, S.SILVER_STAFFING_TABLE)
    if months is None or not store.exists(GOLD, S.GOLD_FACT_TABLE):
        fact = gold.monthly_fact(days)
    else:
        chosen = F.col("Year_Month").isin(months)
        fact = read_gold_fact(store).where(~chosen).unionByName(gold.monthly_fact(days.where(chosen)))
    store.replace(fact, GOLD, S.GOLD_FACT_TABLE, GOLD_FACT_PARTITIONS, few_rows=True)


def refresh_bronze_to_silver(
    spark: SparkSession,
    staffing: DataFrame,
    providers: DataFrame,
    citations: DataFrame,
    store: TableStore,
    run_time: datetime | None = None,
    on_step: Step = _noop,
) -> DataFrame:
    """Validate, quarantine and conform the three feeds into silver tables."""
    validated = quality.validate_staffing(staffing)
    rejected = write_quarantine(store, validated, _utc(run_time))
    on_step(S.QUARANTINE_TABLE)

    valid, _ = quality.split_valid(validated)
    replace_silver_staffing(store, valid)
    on_step(S.SILVER_STAFFING_TABLE)
    store.replace(silver.silver_providers(providers), SILVER, S.SILVER_PROVIDER_TABLE)
    on_step(S.SILVER_PROVIDER_TABLE)
    store.replace(silver.silver_citations(citations), SILVER, S.SILVER_CITATIONS_TABLE)
    on_step(S.SILVER_CITATIONS_TABLE)

    return (
        _report_rows(spark, S.QUARANTINE_TABLE, rejected)
        .unionByName(store.partition_counts(SILVER, S.SILVER_STAFFING_TABLE, "State"))
        .unionByName(store.partition_counts(SILVER, S.SILVER_PROVIDER_TABLE, None))
        .unionByName(store.partition_counts(SILVER, S.SILVER_CITATIONS_TABLE, None))
    )


def refresh_silver_to_gold(store: TableStore, on_step: Step = _noop) -> DataFrame:
    """Roll silver staffing into the gold fact and publish the provider dimension."""
    replace_gold_fact(store)
    on_step(S.GOLD_FACT_TABLE)
    dim = gold.provider_dimension(store.read(SILVER, S.SILVER_PROVIDER_TABLE))
    store.replace(dim, GOLD, S.GOLD_PROVIDER_TABLE)
    on_step(S.GOLD_PROVIDER_TABLE)
    return store.partition_counts(GOLD, S.GOLD_FACT_TABLE, "State").unionByName(
        store.partition_counts(GOLD, S.GOLD_PROVIDER_TABLE, None)
    )


def refresh_end_to_end(
    spark: SparkSession,
    staffing: DataFrame,
    providers: DataFrame,
    citations: DataFrame,
    store: TableStore,
    run_time: datetime | None = None,
    on_step: Step = _noop,
) -> DataFrame:
    """Silver job, then (only if it succeeded) the gold job, in one run."""
    silver_report = refresh_bronze_to_silver(spark, staffing, providers, citations, store, run_time, on_step)
    gold_report = refresh_silver_to_gold(store, on_step)
    return silver_report.unionByName(gold_report)


# Column order of the published tables when read back by name (the catalog
# lists partition columns last).
def read_quarantine(store: TableStore) -> DataFrame:
    cols = [*S.STAFFING_COLUMNS, "quarantine_reason", "quarantined_at"]
    return store.read(SILVER, S.QUARANTINE_TABLE, cols)


def read_silver_staffing(store: TableStore, with_extra: bool = False) -> DataFrame:
    """Silver staffing in feed order; `with_extra` adds the columns that only some deliveries have."""
    df = store.read(SILVER, S.SILVER_STAFFING_TABLE)
    order = [("State" if c == "STATE" else c) for c in S.STAFFING_COLUMNS] + list(silver.DERIVED_STAFFING)
    extra = [c for c in df.columns if c not in order and c != "Year_Month"] if with_extra else []
    return df.select(*order, *extra)


def read_gold_fact(store: TableStore) -> DataFrame:
    return store.read(GOLD, S.GOLD_FACT_TABLE, list(S.FACT_COLUMNS))


def read_gold_provider(store: TableStore) -> DataFrame:
    return store.read(GOLD, S.GOLD_PROVIDER_TABLE, list(S.PROVIDER_COLUMNS))


def catalog_table_counts(store: TableStore) -> DataFrame:
    """Rows per partition of every warehouse table, each read by name."""
    layout = [
        (SILVER, S.QUARANTINE_TABLE, "quarantine_reason"),
        (SILVER, S.SILVER_STAFFING_TABLE, "State"),
        (SILVER, S.SILVER_PROVIDER_TABLE, None),
        (SILVER, S.SILVER_CITATIONS_TABLE, None),
        (GOLD, S.GOLD_FACT_TABLE, "State"),
        (GOLD, S.GOLD_PROVIDER_TABLE, None),
    ]
    out = None
    for db, name, part in layout:
        counts = store.partition_counts(db, name, part)
        out = counts if out is None else out.unionByName(counts)
    return out
