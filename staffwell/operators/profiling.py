"""Profiles of the raw feeds before any refresh: per-column null, blank and
parse-failure counts, and the spellings of the facility key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwell import schema as S
from staffwell.functions.parsing import compact_date_sql, is_number_sql, iso_date_sql, padded_key, text_sql

# Columns with a parse rule, per feed; every other column has none.
NUMERIC_RULE_COLUMNS = {
    "nurse_staffing_daily": ("MDScensus", *S.TYPED_HOURS),
    "provider_info": (
        "Number_of_Certified_Beds",
        "Total_nursing_staff_turnover",
        "Registered_Nurse_turnover",
        "Latitude",
        "Longitude",
    ),
    "health_citations": ("Deficiency_Tag_Number", "Inspection_Cycle"),
}
DATE_RULE_COLUMNS = {
    "nurse_staffing_daily": {"WorkDate": compact_date_sql},
    "health_citations": {"Survey_Date": iso_date_sql},
}


def _rule_sql(table: str, column: str) -> str | None:
    """SQL that is true when a (non-blank) value passes the column's rule."""
    if column in NUMERIC_RULE_COLUMNS.get(table, ()):
        return is_number_sql(column)
    parse = DATE_RULE_COLUMNS.get(table, {}).get(column)
    if parse is not None:
        return f"({parse(column)}) IS NOT NULL"
    return None


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: rows, nulls, blanks and values failing the rule.

    All counts come from a single aggregation pass over the table (each a
    `count_if`, combined map-side); the one result row is then unpivoted with
    `stack`.
    """
    aggs = ["count(1) AS _rows"]
    for i, name in enumerate(df.columns):
        c = text_sql(name)
        present = f"{c} IS NOT NULL AND trim({c}) != ''"
        rule = _rule_sql(table, name)
        bad = "0L" if rule is None else f"count_if({present} AND NOT ({rule}))"
        aggs += [
            f"count_if({c} IS NULL) AS _n{i}",
            f"count_if({c} IS NOT NULL AND trim({c}) = '') AS _b{i}",
            f"{bad} AS _x{i}",
        ]
    one = df.selectExpr(*aggs)
    pairs = ", ".join(f"'{name}', _n{i}, _b{i}, _x{i}" for i, name in enumerate(df.columns))
    unpivot = f"stack({len(df.columns)}, {pairs}) AS (column_name, nulls, blanks, bad)"
    return one.selectExpr(f"'{table}' AS table_name", "_rows AS rows", unpivot).select(
        "table_name", "column_name", "rows", "nulls", "blanks", "bad"
    )


def feed_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several feeds, keyed by table and column name."""
    out = None
    for table, df in feeds.items():
        p = column_profile(df, table)
        out = p if out is None else out.unionByName(p)
    return out


def ccn_spellings(staffing: DataFrame, providers: DataFrame, citations: DataFrame) -> DataFrame:
    """Every raw facility-key spelling, its normalised CCN and rows per feed."""
    keys = (
        staffing.select(F.col("PROVNUM").alias("raw_key"), F.lit(0).alias("feed"))
        .unionByName(providers.select(F.col(S.PROVIDER_KEY).alias("raw_key"), F.lit(1).alias("feed")))
        .unionByName(citations.select(F.col(S.CITATION_KEY).alias("raw_key"), F.lit(2).alias("feed")))
        .filter(F.col("raw_key").isNotNull())
    )
    g = keys.groupBy("raw_key").agg(
        *[F.count(F.when(F.col("feed") == i, F.lit(1))).alias(n) for i, n in enumerate(("staffing_rows", "provider_rows", "citation_rows"))]
    )
    return g.select("raw_key", padded_key("raw_key").alias("ccn"), "staffing_rows", "provider_rows", "citation_rows")
