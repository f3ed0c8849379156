"""Where the test tables lie, and a comparison of result rows that ignores their order."""

from __future__ import annotations

import math
import os

import duckdb

FEEDS = ("nurse_staffing_daily", "provider_info", "health_citations", "drive_files")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def feeds_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__ if x is not None else ""), str(x)) for x in row)


def rows_equal(actual, expected, rel=1e-9, ordered=False) -> None:
    """Assert two lists of row tuples match, floats to a relative tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"row {i} col {j}: {ra} != {re_}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), f"row {i} col {j}: {ra} != {re_}"
            else:
                assert x == y, f"row {i} col {j}: {ra} != {re_}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def same_as_sql(df, con, sql, ordered=False, rel=1e-9):
    """Compare a Spark DataFrame with the rows of a DuckDB statement."""
    rows_equal(spark_rows(df), duck_rows(con, sql), rel=rel, ordered=ordered)
