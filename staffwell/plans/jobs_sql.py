"""Reference SQL (DuckDB dialect) for what the warehouse jobs report and land.

Reports count rows per table and partition; an empty or NULL partition value
reads back as NULL. Bronze tables hold the feed's text with empty values as
NULL plus the three lineage columns.
"""

from __future__ import annotations

from staffwell import schema as S
from staffwell.operators.gold_sql import GOLD_MONTHLY_STAFFING_SQL, GOLD_PROVIDER_SQL
from staffwell.operators.silver_sql import (
    SILVER_CITATIONS_SQL,
    SILVER_PROVIDER_SQL,
    SILVER_STAFFING_SQL,
    STAFFING_QUARANTINE_ROWS_SQL,
)
from staffwell.sources.listing_sql import clean_name, table_name


def _count(table: str, source: str, partition: str | None) -> str:
    value = "CAST(NULL AS VARCHAR)" if partition is None else f"nullif({partition}, '')"
    group = "" if partition is None else " GROUP BY 2"
    return f"SELECT '{table}' AS table_name, {value} AS partition_value, count(*) AS row_count FROM ({source}) t{group}"


QUARANTINE_COUNTS_SQL = _count(S.QUARANTINE_TABLE, STAFFING_QUARANTINE_ROWS_SQL, "quarantine_reason")
SILVER_COUNTS_SQL = " UNION ALL ".join(
    [
        _count(S.SILVER_STAFFING_TABLE, SILVER_STAFFING_SQL, "State"),
        _count(S.SILVER_PROVIDER_TABLE, SILVER_PROVIDER_SQL, None),
        _count(S.SILVER_CITATIONS_TABLE, SILVER_CITATIONS_SQL, None),
    ]
)
GOLD_COUNTS_SQL = " UNION ALL ".join(
    [
        _count(S.GOLD_FACT_TABLE, GOLD_MONTHLY_STAFFING_SQL, "State"),
        _count(S.GOLD_PROVIDER_TABLE, GOLD_PROVIDER_SQL, None),
    ]
)

REFRESH_BRONZE_TO_SILVER_SQL = f"{QUARANTINE_COUNTS_SQL} UNION ALL {SILVER_COUNTS_SQL}"
REFRESH_SILVER_TO_GOLD_SQL = GOLD_COUNTS_SQL
REFRESH_END_TO_END_SQL = f"{REFRESH_BRONZE_TO_SILVER_SQL} UNION ALL {GOLD_COUNTS_SQL}"
CATALOG_TABLES_SQL = REFRESH_END_TO_END_SQL
TABLE_COUNTS_WITHOUT_QUARANTINE_SQL = f"{SILVER_COUNTS_SQL} UNION ALL {GOLD_COUNTS_SQL}"


def bronze_sql(table: str, columns: tuple[str, ...], file_name: str, run_time: str) -> str:
    """A feed table as landed in bronze at `run_time` ('yyyy-MM-dd HH:mm:ss', UTC)."""
    text = ", ".join(f"nullif({c}, '') AS {c}" for c in columns)
    return (
        f"SELECT {text}, '{file_name}' AS source_file_name, TIMESTAMP '{run_time}' AS ingestion_timestamp, "
        f"'{run_time[:10]}' AS ingestion_date FROM {table}"
    )


def ingest_report_sql(tables: tuple[str, ...], empty_files: tuple[str, ...]) -> str:
    """The ingest report for one CSV file per feed table plus header-only files."""
    parts = [
        f"SELECT '{t}.csv' AS file_name, {table_name(clean_name(repr(t + '.csv')))} AS table_name, "
        f"count(*) AS row_count, CASE WHEN count(*) > 0 THEN 'loaded' ELSE 'skipped' END AS status FROM {t}"
        for t in tables
    ]
    parts += [
        f"SELECT '{f}', {table_name(clean_name(repr(f)))}, CAST(0 AS BIGINT), 'skipped'" for f in empty_files
    ]
    return " UNION ALL ".join(parts)
