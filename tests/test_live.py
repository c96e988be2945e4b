"""Jobs that run together until stopped, fed while they run."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tillflow.plans import avro, ingest, topics
from tillflow.schemas import LANDING_TABLES, SALE_REQUESTS_DDL, TOPIC_DDL
from tillflow.session import make_folder, work_dir
from tillflow.sources.tables import read_table, stream_folder
from tillflow.streaming import live
from tillflow.streaming import revenue as srev
from tillflow.streaming.runner import ingest_order_chunks, spool_chunks


def test_alerts_follow_the_revenue_that_is_published(spark, sf_dir):
    alerts = live.live_sale_alerts(spark, sf_dir)
    want = srev.revenue_to_topic(spark, sf_dir)
    rows = alerts.drop("alert")
    assert rows.exceptAll(want).count() == 0 and want.exceptAll(rows).count() == 0
    row = alerts.head()
    lines = row.alert.split("\n")
    assert lines[:2] == [f"Store ID:   {row.store_id}", f"Time Window: {row.window_end}"]
    assert lines[2].startswith("Revenue:     $") and abs(float(lines[2][14:]) - row.total_revenue) < 1e-3


def outputs(spark, base: str) -> dict[str, int]:
    return {r.output: r.records for r in live.platform_outputs(spark, base).collect()}


def expected(spark, sf_dir: str) -> dict[str, int]:
    """What the batch jobs make of the same tables."""
    texts = read_table(spark, sf_dir, "text_messages").groupBy("topic").count().collect()
    texts = {r.topic: r["count"] for r in texts}
    status = {r.status: r["count"] for r in ingest.request_outcomes(spark, sf_dir).groupBy("status").count().collect()}
    accepted = ingest.conform_purchases(spark, sf_dir)
    last = accepted.agg(F.max(F.expr("try_to_timestamp(timestamp, 'yyyy-MM-dd HH:mm:ss')"))).first()[0]
    revenue = ingest.requests_to_revenue(spark, sf_dir)
    closed = revenue.where(F.col("window_end") <= F.lit(last).cast("timestamp_ntz") - F.expr("interval 5 seconds")).count()
    raw, malformed, rejected = LANDING_TABLES
    return {
        "raw_sale_events_topic": status["accepted"],
        "sales_db.raw_events": status["accepted"],
        "store_revenue_output": closed,
        "alerts": closed,
        "poc_transformed_sale_events": texts[raw],
        LANDING_TABLES[raw]: texts[raw],
        LANDING_TABLES[malformed]: texts[malformed] + status["malformed"],
        LANDING_TABLES[rejected]: texts[rejected] + status.get("rejected", 0),
    }


def test_platform_fills_every_output(spark, small_dir):
    found = {r.output: r.records for r in live.live_sales_platform(spark, small_dir).collect()}
    assert found == expected(spark, small_dir)


def test_platform_takes_what_arrives_and_resumes_after_a_stop(spark, small_dir):
    base, schemas = work_dir(spark, "platform"), avro.sale_schemas(spark, small_dir)
    requests = ingest_order_chunks(read_table(spark, small_dir, "sale_requests"), "received_at", 3)
    texts = ingest_order_chunks(read_table(spark, small_dir, "text_messages"), "timestamp", 3)
    for name in ("requests", "messages"):
        make_folder(spark, f"{base}/{name}")

    def platform():
        return live.sales_platform(
            spark,
            lambda: stream_folder(spark, f"{base}/requests", SALE_REQUESTS_DDL),
            lambda: stream_folder(spark, f"{base}/messages", TOPIC_DDL),
            schemas,
            base,
            flush_records=None,
        )

    def arrive(chunk: int) -> None:
        spool_chunks(spark, requests, f"{base}/requests", [chunk])
        spool_chunks(spark, texts, f"{base}/messages", [chunk])

    first = platform().start()  # over empty topics
    try:
        time.sleep(2)
        assert not first.failures() and all(q.isActive for q in first.queries.values())
        arrive(0)
        first.catch_up()
        first.queries["archive"].stop()  # one job ends; the others go on
        arrive(1)
        for name, query in first.queries.items():
            if name != "archive":
                query.processAllAvailable()
        assert outputs(spark, base)["sales_db.raw_events"] < outputs(spark, base)["raw_sale_events_topic"]
    finally:
        first.stop()
    arrive(2)  # while nothing runs
    second = platform().start()
    try:
        second.catch_up()
    finally:
        second.stop()
    want, found = expected(spark, small_dir), outputs(spark, base)
    # Sales out of order between the parts may miss their window.
    for name in ("store_revenue_output", "alerts"):
        assert 0 < found.pop(name) <= want.pop(name)
    assert found == want
