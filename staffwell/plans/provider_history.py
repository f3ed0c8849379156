"""A dated history of the facility dimension.

Every version of a facility is valid from the first snapshot that lists it so until
the first later one that changes or no longer lists it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwell import schema as S
from staffwell.operators.quality import keep_first
from staffwell.plans.storage import GOLD, TableStore

HISTORY_TABLE = "dim_gold_provider_history"
HISTORY_COLUMNS = (*S.PROVIDER_COLUMNS, "valid_from", "valid_to")


def read_provider_history(store: TableStore) -> DataFrame:
    return store.read(GOLD, HISTORY_TABLE, list(HISTORY_COLUMNS))


def providers_on(history: DataFrame, day: date) -> DataFrame:
    """The facility dimension as it was on `day`."""
    valid = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return history.where(valid).select(*S.PROVIDER_COLUMNS)


def load_snapshot(store: TableStore, snapshot: DataFrame, day: date) -> None:
    """Add the facility dimension of `day` to the history. Snapshots are loaded in the order of their dates.

    Loading the latest one again replaces it, so a repeat changes nothing; an older date is an error.
    """
    listed = keep_first(snapshot.select(*S.PROVIDER_COLUMNS), ["CCN"], S.PROVIDER_COLUMNS[1:])
    fresh = listed.withColumn("valid_from", F.lit(day)).withColumn("valid_to", F.lit(None).cast("date"))
    if not store.exists(GOLD, HISTORY_TABLE):
        return store.replace(fresh, GOLD, HISTORY_TABLE)
    history = read_provider_history(store)
    latest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if latest and latest > day:
        raise ValueError(f"the history already holds a snapshot of {latest}, after {day}")
    before = history.where(F.col("valid_from") < F.lit(day)).withColumn("valid_to", F.when(F.col("valid_to") < F.lit(day), F.col("valid_to")))
    closed, current = before.where("valid_to is not null"), before.where("valid_to is null")
    same = F.lit(True)
    for column in S.PROVIDER_COLUMNS:
        same = same & F.col(f"h.{column}").eqNullSafe(F.col(f"s.{column}"))
    both = current.alias("h").join(fresh.alias("s"), F.col("h.CCN") == F.col("s.CCN"), "full_outer")
    ended = F.when(~same, F.lit(day)).cast("date")
    versions = F.array(
        F.when(F.col("h.CCN").isNotNull(), F.struct(*[F.col(f"h.{c}").alias(c) for c in HISTORY_COLUMNS[:-1]], ended.alias("valid_to"))),
        F.when(~same & F.col("s.CCN").isNotNull(), F.struct(*[F.col(f"s.{c}").alias(c) for c in HISTORY_COLUMNS])),
    )
    changed = both.select(F.explode(F.filter(versions, lambda v: v.isNotNull())).alias("v")).select("v.*")
    store.replace(closed.unionByName(changed), GOLD, HISTORY_TABLE)
