"""Second chances for quarantined staffing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwell import schema as S
from staffwell.functions.parsing import iso_date
from staffwell.operators import quality
from staffwell.plans import merge
from staffwell.plans.refresh import QUARANTINE_PARTITIONS
from staffwell.plans.storage import SILVER, TableStore, checkpointed


def replay_quarantine(store: TableStore) -> DataFrame:
    """Merge rows that were rejected only for the format of their work date into silver and take them out of the quarantine.

    A row that fails again stays, under its new reason and with its date as it was.
    Silver is written first: after a stop between both writes, the next replay merges
    the same rows again, which changes nothing. Returns the facility-months touched.
    """
    rejected = store.read(SILVER, S.QUARANTINE_TABLE)
    fixable = (F.col(quality.REASON) == S.INVALID_WORK_DATE) & F.col("_fixed").isNotNull()
    marked = rejected.withColumn("_trimmed", F.trim("WorkDate")).withColumn("_fixed", iso_date("_trimmed")).drop("_trimmed")
    runs = [r[0] for r in marked.where(fixable).select("run_id").distinct().collect()]
    affected = checkpointed(marked.where(F.col("run_id").isin(runs)))
    repaired = affected.where(fixable).withColumn("_written", F.col("WorkDate")).withColumn("WorkDate", F.date_format("_fixed", "yyyyMMdd"))
    again = quality.validate_staffing(repaired.drop(quality.REASON))
    valid, failed = quality.split_valid(again)
    touched = merge.merge_into_silver(store, valid.drop("quarantined_at", "run_id", "_fixed", "_written"))
    kept = affected.where(~F.coalesce(fixable, F.lit(False))).unionByName(failed.withColumn("WorkDate", F.col("_written")).drop("_written"))
    if runs:
        store.replace_partitions(kept.drop("_fixed"), SILVER, S.QUARANTINE_TABLE, QUARANTINE_PARTITIONS, lambda values: values[1] in runs)
    return touched
