"""Only rows of repeated keys are shuffled to find duplicates."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from staffwell.operators import quality, silver
from staffwell.plans.storage import TableStore, checkpointed


def test_only_repeated_keys_are_compared(spark):
    rows = spark.range(2000).select((F.col("id") % 1990).cast("string").alias("k"), F.when(F.col("id") % 7 > 0, F.col("id")).alias("d"), "id")
    single, repeated = quality.split_repeated(rows, ["k"])
    assert single.count() + repeated.count() == 2000
    assert {r.k for r in repeated.collect()} >= {str(k) for k in range(10)} and repeated.count() < 40
    assert single.groupBy("k").count().where("count > 1").isEmpty()


def test_facility_days_without_copies_are_not_shuffled(spark):
    names = ["PROVNUM", "STATE", "WorkDate", "MDScensus", *silver.S.TYPED_HOURS]
    days = [("15009", "AL", "20240101", "9"), ("015009", "AL", "20240101", "8"), (" 15009", "AL", "20240102", "7"), ("2", "AK", "20240101", "6")]
    rows = spark.createDataFrame([(*d, *["1"] * 9) for d in days], ", ".join(f"{n} string" for n in names))
    found = silver.staffing_days(rows)
    assert sorted((r.CCN, str(r.WorkDate), r.MDScensus) for r in found.collect()) == [
        ("000002", "2024-01-01", 6.0), ("015009", "2024-01-01", 8.0), ("015009", "2024-01-02", 7.0)
    ]
    parts = found._jdf.queryExecution().optimizedPlan().children()
    assert "Window" not in parts.apply(0).toString() and "Window" in parts.apply(1).toString()


def test_steps_are_stored_as_parquet(spark):
    kept = checkpointed(spark.range(3).withColumn("t", F.lit(None).cast("string")))
    assert kept.count() == 3 and all(f.endswith(".parquet") for f in kept.inputFiles())


def test_derived_columns_are_computed_after_the_shuffle(spark, scratch):
    # Made-up texts with the characters that packing uses.
    texts = ['a","b', "\x01", '\\","', '"', "", None, '\\u0001', "x\ny"]
    rows = spark.createDataFrame([("p", t, t, float(i)) for i, t in enumerate(texts)], "part string, t string, u string, n double")
    store = TableStore(spark, tempfile.mkdtemp(prefix="derived-", dir=scratch))
    store.replace(rows.withColumn("twice", F.lit(-1.0)), "silver", "packed", ["part"], derived={"twice": F.col("n") * 2})
    found = store.read("silver", "packed").select("t", "u", "n", "twice").collect()
    assert sorted(map(tuple, found), key=lambda r: r[2]) == [(t, t, float(i), 2.0 * i) for i, t in enumerate(texts)]


def test_large_partitions_are_sorted_in_small_tasks(spark, scratch):
    # Digests hardly shrink in the shuffle: 40 MB of them belong to one partition.
    rows = spark.range(0, 600_000, 1, 8).select(F.lit("p").alias("part"), F.sha2(F.col("id").cast("string"), 256).alias("t"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size, None)
    store = TableStore(spark, tempfile.mkdtemp(prefix="large-", dir=scratch))
    store.replace(rows, "silver", "large", ["part"])
    found = store.read("silver", "large")
    assert found.count() == 600_000 and len(found.inputFiles()) > 1
    assert spark.conf.get(size, None) == before
