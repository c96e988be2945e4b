"""Archive, dead letters, alerts of computed revenue and table scans."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tillflow.plans import avro, ingest, revenue, topics
from tillflow.session import work_dir
from tillflow.sources.tables import stream_table
from tillflow.streaming import archive
from tests.oracle import assert_same_rows, duckdb_rows


def test_archive_equals_batch_decode_and_rerun_adds_nothing(spark, sf_dir):
    base = work_dir(spark, "archive-test")
    schemas = avro.sale_schemas(spark, sf_dir)
    archive.run_archive(spark, stream_table(spark, sf_dir, "purchase_records"), schemas, base)
    first = archive.read_documents(spark, base)
    n = first.count()
    report = archive.run_archive(spark, stream_table(spark, sf_dir, "purchase_records"), schemas, base)
    assert report.input_rows == 0 and archive.read_documents(spark, base).count() == n
    batch = avro.decode_avro(spark, sf_dir)
    assert first.exceptAll(batch).count() == 0 and batch.exceptAll(first).count() == 0


def test_revenue_alerts_render_the_published_json(spark, sf_dir):
    values = {(r.store_id, r.window_end): r.value for r in revenue.revenue_json(spark, sf_dir).collect()}
    for r in topics.revenue_alerts(spark, sf_dir).collect():
        doc = json.loads(values[(r.store_id, r.window_end)])
        assert r.alert == (
            f"Store ID:   {doc['store_id']}\nTime Window: {doc['window_end']}\n"
            f"Revenue:     ${doc['total_revenue']}"
        )


def test_tables_and_windows_match_duckdb(spark, sf_dir):
    assert_same_rows(revenue.tumbling_window(spark, sf_dir).collect(),
                     duckdb_rows(sf_dir, revenue.TUMBLING_WINDOW_SQL))
    assert_same_rows(revenue.store_daily_scorecard(spark, sf_dir).collect(),
                     duckdb_rows(sf_dir, revenue.STORE_DAILY_SCORECARD_SQL))


def test_multi_topic_scan_and_item_counts(spark, sf_dir):
    scanned = topics.scan_multi_topic(spark, sf_dir)
    raw = spark.read.parquet(f"{sf_dir}/text_messages.parquet")
    assert scanned.count() == raw.where(F.col("topic").isin(
        "poc_raw_sale_events", "poc_malformed_sale_events", "poc_rejected_sale_events")).count()
    items = ingest.require_items(spark, sf_dir)
    outcomes = ingest.request_outcomes(spark, sf_dir)
    joined = items.join(outcomes, "request_id")
    assert joined.where(~F.col("has_items") & (F.col("status") != "malformed")).count() == 0
    assert outcomes.where((F.col("status") == "malformed") != (F.size("errors") > 0)).count() == 0


def test_sale_table_scans(spark, sf_dir):
    sales = avro.scan_purchases(spark, sf_dir)
    assert sales.count() == avro.decode_avro(spark, sf_dir).count()
    assert avro.project_sales(spark, sf_dir).columns == ["store_id", "total_amount", "timestamp"]
