"""Data-quality rules, survivor selection and duplicate reports.

Row rules are ordered `(reason, condition)` pairs; the first one that holds
names the row's quarantine reason. Survivors of duplicate keys are chosen by a
total order so that results never depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwell import schema as S
from staffwell.functions.parsing import compact_date, is_blank, is_number, number_or_null
from staffwell.plans.storage import checkpointed

REASON = "quarantine_reason"


def staffing_rules() -> list[tuple[str, Column]]:
    """The staffing row rules in the order they are tried.

    1. the facility number is missing or blank;
    2. the work day is not an eight-digit yyyyMMdd calendar date;
    3. the census is not a finite number, or is negative (zero is valid).
    Hours and state are not checked.
    """
    census = number_or_null("MDScensus")
    return [
        (S.MISSING_PROVIDER_NUM, is_blank("PROVNUM")),
        (S.INVALID_WORK_DATE, compact_date("WorkDate").isNull()),
        (S.INVALID_CENSUS_VALUE, ~is_number("MDScensus") | (census < 0)),
    ]


def first_failing_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """A CASE expression naming the first rule that holds, NULL if none."""
    expr = None
    for reason, condition in rules:
        expr = F.when(condition, F.lit(reason)) if expr is None else expr.when(condition, F.lit(reason))
    return expr


def validate_staffing(raw: DataFrame) -> DataFrame:
    """Raw staffing rows plus `quarantine_reason` (NULL when every rule passes)."""
    return raw.withColumn(REASON, first_failing_rule(staffing_rules()))


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the reason column, rejected rows with it)."""
    valid = validated.filter(F.col(REASON).isNull()).drop(REASON)
    rejected = validated.filter(F.col(REASON).isNotNull())
    return valid, rejected


def keep_first(df: DataFrame, keys: Sequence[str], order: Iterable[str]) -> DataFrame:
    """One row per key: the first by `order`, each ascending with NULLs last.

    Planned as a window with a group limit of one, so the only shuffle is on
    the key and no group is ever collected whole.
    """
    ordering = [F.col(c).asc_nulls_last() for c in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_survivor", F.row_number().over(w)).filter(F.col("_survivor") == 1).drop("_survivor")


# Sets of 64 bits that mark keys held by several rows, which bounds the table sent to all tasks.
MARKS = 1 << 20


def split_repeated(df: DataFrame, keys: Sequence[Column | str]) -> tuple[DataFrame, DataFrame]:
    """(rows whose key no other row has, all rows whose key several rows have and a few others).

    Only hashes of the keys are shuffled to tell them apart. Those of repeated keys
    are kept as marked bits; a key that shares its bit with one of them counts as
    repeated too. The keys are counted at once; the rows are read when they are used,
    once for each part.
    """
    key = F.xxhash64(*keys)

    def mark(h: Column) -> Column:
        return F.pmod(F.shiftright(h, 6), F.lit(MARKS))

    def bit(h: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(h, F.lit(64)).cast("int"))

    repeated = df.select(key.alias("_key")).groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    bits = repeated.groupBy(mark(F.col("_key")).alias("_mark")).agg(F.bit_or(bit(F.col("_key"))).alias("_bits"))
    marks = F.broadcast(checkpointed(bits))
    marked = (mark(key) == marks["_mark"]) & (marks["_bits"].bitwiseAND(bit(key)) != 0)
    return df.join(marks, marked, "left_anti"), df.join(marks, marked, "left_semi")


def duplicate_key_report(rows: DataFrame, keys: Sequence[str], version_columns: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows, with copies and distinct versions.

    A version is a distinct combination of `version_columns`, NULL equal to
    NULL. Exact repeats collapse in the map-side partial aggregate, so a hot
    key of identical copies never reaches one task whole.
    """
    version = F.struct(*[F.col(c) for c in version_columns])
    per_version = rows.groupBy(*keys, version.alias("_version")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy(*keys)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("copies") >= 2)
    )


def reason_counts(validated: DataFrame) -> DataFrame:
    """Rejected rows per reason and their share (percent) of all input rows."""
    per_reason = validated.groupBy(REASON).agg(F.count(F.lit(1)).alias("rows"))
    # At most one row per reason plus the passing group: the window is tiny.
    total = F.sum("rows").over(Window.partitionBy())
    return (
        per_reason.withColumn("pct_of_input", F.lit(100.0) * F.col("rows") / total)
        .filter(F.col(REASON).isNotNull())
        .select(REASON, "rows", "pct_of_input")
    )
