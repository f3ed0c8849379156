"""Reference SQL (DuckDB dialect) for routing listing entries to tables."""

from __future__ import annotations


def clean_name(name: str) -> str:
    """SQL: unsafe characters to `_`, then `.csv` appended unless present (any case)."""
    cleaned = f"regexp_replace({name}, '[^A-Za-z0-9._-]', '_', 'g')"
    return f"(CASE WHEN lower({cleaned}) LIKE '%.csv' THEN {cleaned} ELSE {cleaned} || '.csv' END)"


def table_name(clean: str) -> str:
    """SQL: the cleaned name without its last dot and what follows."""
    return f"regexp_extract({clean}, '^(.*)\\.[^.]*$', 1)"


CSV_ENTRIES_SQL = "SELECT * FROM drive_files WHERE mime_type = 'text/csv' AND NOT trashed"

CSV_MANIFEST_SQL = f"""
WITH m AS (
  SELECT parent_id, file_id, name, {clean_name('name')} AS clean_name,
    {table_name(clean_name('name'))} AS table_name, size_bytes,
    (size_bytes IS NULL OR size_bytes = 0) AS skipped
  FROM ({CSV_ENTRIES_SQL}) e)
SELECT parent_id, file_id, name, clean_name, table_name, size_bytes, skipped,
  count(*) OVER (PARTITION BY parent_id, table_name) > 1 AS collides
FROM m
"""


def incremental_sql(mark: str) -> str:
    """New CSV entries of the smallest folder id after `mark` (UTC text), with the new mark."""
    return f"""
WITH f AS (SELECT min(parent_id) AS folder FROM ({CSV_ENTRIES_SQL}) e),
n AS (
  SELECT file_id, name, {table_name(clean_name('name'))} AS table_name, CAST(modified_time AS TIMESTAMP) AS modified_time
  FROM ({CSV_ENTRIES_SQL}) e, f
  WHERE parent_id = f.folder AND CAST(modified_time AS TIMESTAMP) > TIMESTAMP '{mark}')
SELECT *, max(modified_time) OVER () AS new_mark FROM n
"""
