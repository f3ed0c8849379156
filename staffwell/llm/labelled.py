"""Labelled documents to fit a classifier on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, rows: int) -> DataFrame:
    """``label`` (0 or 1) and ``text`` of at most about ``rows`` labelled documents, the same ones in every run.

    Rows without a doc_id or label are left out; of several labels for one doc_id the largest holds.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("labelled_id"), F.col(target).cast("int").alias("label"))
        .where("labelled_id is not null and label in (0, 1)")
        .groupBy("labelled_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(rows)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    return found.select("doc_id", "label", F.coalesce("text", F.lit("")).alias("text"))
