"""Storage and job behaviour: refresh, rerun, restart, quarantine, ingest,
manifest and incremental selection."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest
from comparison import duck_for, feeds_dir, rows_equal, spark_rows
from pyspark.sql import functions as F

from staffwell import queries
from staffwell import schema as S
from staffwell.plans import jobs_sql, refresh
from staffwell.plans.storage import GOLD, SILVER, TableStore
from staffwell.sources.feeds import Feeds
from staffwell.sources.listing import csv_manifest
from staffwell.sources.listing_sql import CSV_MANIFEST_SQL

RUN = datetime(2024, 10, 15, 6, 0, tzinfo=timezone.utc)
SMALL = "sf0.001"


def store_in(spark, scratch):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))


def feeds(spark, scale=SMALL):
    f = Feeds(spark, feeds_dir(scale))
    return f.staffing(), f.providers(), f.citations()


def test_refresh_matches_queries_and_rerun_is_stable(spark, scratch):
    store = store_in(spark, scratch)
    refresh.refresh_end_to_end(spark, *feeds(spark), store, RUN).collect()
    silver_1 = spark_rows(refresh.read_silver_staffing(store))
    fact_1 = spark_rows(refresh.read_gold_fact(store))
    rows_equal(silver_1, spark_rows(queries.silver_staffing(spark, feeds_dir(SMALL))))
    rows_equal(fact_1, spark_rows(queries.gold_monthly_staffing(spark, feeds_dir(SMALL))))
    quarantined_1 = refresh.read_quarantine(store).count()

    rerun = TableStore(spark, store.root)
    refresh.refresh_end_to_end(spark, *feeds(spark), rerun, RUN).collect()
    rows_equal(spark_rows(refresh.read_silver_staffing(rerun)), silver_1)
    rows_equal(spark_rows(refresh.read_gold_fact(rerun)), fact_1)
    assert refresh.read_quarantine(rerun).count() == 2 * quarantined_1


def test_valid_plus_rejected_equals_input(spark, scratch):
    staffing, providers, citations = feeds(spark)
    store = store_in(spark, scratch)
    report = {(r[0], r[1]): r[2] for r in refresh.refresh_bronze_to_silver(spark, staffing, providers, citations, store, RUN).collect()}
    rejected = sum(v for (t, _), v in report.items() if t == S.QUARANTINE_TABLE)
    valid = staffing.count() - rejected
    assert queries.staffing_validation(spark, feeds_dir(SMALL)).filter(F.col("quarantine_reason").isNull()).count() == valid


def test_restart_after_stop_matches_clean_run(spark, scratch):
    class Stop(Exception):
        pass

    def stop(step):
        if step == S.GOLD_FACT_TABLE:
            raise Stop

    store = store_in(spark, scratch)
    with pytest.raises(Stop):
        refresh.refresh_end_to_end(spark, *feeds(spark), store, RUN, stop)
    rerun = TableStore(spark, store.root)
    refresh.refresh_end_to_end(spark, *feeds(spark), rerun, RUN).collect()
    clean = store_in(spark, scratch)
    refresh.refresh_end_to_end(spark, *feeds(spark), clean, RUN).collect()
    rows_equal(spark_rows(refresh.read_gold_fact(rerun)), spark_rows(refresh.read_gold_fact(clean)))
    rows_equal(spark_rows(refresh.read_gold_provider(rerun)), spark_rows(refresh.read_gold_provider(clean)))


def test_stores_keep_apart_and_results_stay(spark, scratch):
    one, other = store_in(spark, scratch), store_in(spark, scratch)
    one.replace(spark.range(3), SILVER, "probe")
    other.replace(spark.range(5), SILVER, "probe")
    before = one.read(SILVER, "probe")
    assert before.count() == 3
    one.replace(spark.range(7), SILVER, "probe")
    assert (before.count(), one.read(SILVER, "probe").count(), other.read(SILVER, "probe").count()) == (3, 7, 5)


def test_stop_before_the_switch_keeps_the_old_table(spark, scratch, monkeypatch):
    store = store_in(spark, scratch)
    store.replace(spark.range(3), SILVER, "probe")

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(store, "_switch", stop)
    with pytest.raises(KeyboardInterrupt):
        store.replace(spark.range(7), SILVER, "probe")
    assert TableStore(spark, store.root).read(SILVER, "probe").count() == 3


def test_tables_read_by_name_keep_text_partitions(spark, scratch):
    store = store_in(spark, scratch)
    # Made-up rows whose partition value looks like a number.
    df = spark.createDataFrame([("a", "01"), ("b", "01"), ("c", "TX")], "v string, State string")
    store.replace(df, SILVER, "partition_probe", ["State"])
    got = {r[0]: r[1] for r in store.partition_counts(SILVER, "partition_probe", "State").select("partition_value", "row_count").collect()}
    assert got == {"01": 2, "TX": 1}
    empty = spark.createDataFrame([], "v string, State string")
    store.replace(empty, GOLD, "empty_probe", ["State"])
    assert store.read(GOLD, "empty_probe").columns == ["v", "State"]


def _write_csv(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_manifest_rules(spark):
    # Made-up listing entries.
    rows = [
        ("f1", "Daily Staffing (Q2).CSV", "text/csv", 10, "p1", False),
        ("f2", "staffing 2024Q2.csv", "text/csv", 0, "p1", False),
        ("f3", "staffing_2024Q2.csv", "text/csv", None, "p1", False),
        ("f4", "Données.csv", "text/csv", 5, "p1", False),
        ("f5", "_hidden", "text/csv", 5, "p2", False),
        ("f6", "x.csv", "application/pdf", 5, "p1", False),
        ("f7", "y.csv", "text/csv", 5, "p1", True),
    ]
    listing = spark.createDataFrame(
        [(a, b, c, d, datetime(2024, 7, 1, tzinfo=timezone.utc), e, f) for a, b, c, d, e, f in rows],
        "file_id string, name string, mime_type string, size_bytes bigint, modified_time timestamp, parent_id string, trashed boolean",
    )
    m = {r["file_id"]: r for r in csv_manifest(listing).collect()}
    assert set(m) == {"f1", "f2", "f3", "f4", "f5"}
    assert m["f1"]["clean_name"] == "Daily_Staffing__Q2_.CSV" and m["f1"]["table_name"] == "Daily_Staffing__Q2_"
    assert m["f2"]["collides"] and m["f3"]["collides"] and not m["f1"]["collides"]
    assert m["f2"]["skipped"] and m["f3"]["skipped"] and not m["f1"]["skipped"]
    assert m["f4"]["table_name"] == "Donn_es" and m["f5"]["clean_name"] == "_hidden.csv"


def test_refresh_report_matches_reference_sql(spark, scratch):
    store = store_in(spark, scratch)
    report = refresh.refresh_end_to_end(spark, *feeds(spark), store, RUN)
    rows_equal(spark_rows(report), duck_for(feeds_dir(SMALL)).execute(jobs_sql.REFRESH_END_TO_END_SQL).fetchall())
    rows_equal(spark_rows(refresh.catalog_table_counts(store)), spark_rows(report))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_manifest_matches_reference_sql(spark, scale):
    got = csv_manifest(Feeds(spark, feeds_dir(scale)).listing())
    rows_equal(spark_rows(got), duck_for(feeds_dir(scale)).execute(CSV_MANIFEST_SQL).fetchall())
