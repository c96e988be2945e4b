"""Jobs without a SQL statement, checked against plain Python over the tables."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from tillflow.operators.avro_frames import decode_frames
from tillflow.plans import avro, ingest, topics
from tillflow.streaming import relay
from tillflow.streaming import revenue as srev
from tests.test_ingest import _python_status


def test_ingest_outcome_daily(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/sale_requests.parquet").collect()
    want = Counter((r.received_at.date(), _python_status(r.body)) for r in rows)
    got = {(r.day, r.status): r.requests for r in ingest.ingest_outcome_daily(spark, sf_dir).collect()}
    assert got == dict(want)


def _python_revenue_doc(raw: bytes | None):
    if raw is None:
        return None
    try:
        doc = json.loads(raw.decode("utf-8", errors="replace"), parse_constant=lambda c: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None
    if not isinstance(doc, dict):
        return None
    for key, kinds in (("store_id", (str,)), ("window_end", (str,)), ("total_revenue", (int, float))):
        v = doc.get(key)
        if v is not None and (not isinstance(v, kinds) or isinstance(v, bool)):
            return None
    return doc


def test_decode_revenue_json(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/revenue_messages.parquet").collect()
    got = {(r.partition, r.offset): r for r in topics.decode_revenue_json(spark, sf_dir).collect()}
    assert len(got) == len(raw)
    for r in raw:
        doc = _python_revenue_doc(r.value)
        row = got[(r.partition, r.offset)]
        assert row.corrupt == (doc is None)
        if doc is not None:
            assert row.store_id == doc.get("store_id") and row.window_end == doc.get("window_end")
            tr = doc.get("total_revenue")
            assert (row.total_revenue is None) == (tr is None)
            assert tr is None or row.total_revenue == float(tr)


def test_scan_strings(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/text_messages.parquet").collect()
    got = {(r.topic, r.partition, r.offset): r.value for r in topics.scan_strings(spark, sf_dir).collect()}
    assert got == {(r.topic, r.partition, r.offset): None if r.value is None else r.value.decode("utf-8", "replace")
                   for r in raw}


def test_streaming_relay(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/text_messages.parquet").where(
        F.col("topic") == "poc_raw_sale_events").collect()
    got = {(r.partition, r.offset): r.value for r in relay.relay_uppercase(spark, sf_dir).collect()}
    assert got == {(r.partition, r.offset): None if r.value is None else r.value.decode("utf-8", "replace").upper()
                   for r in raw}


def test_sale_topic_frames_decode_to_conformed_purchases(spark, sf_dir):
    published = ingest.publish_sale_topic(spark, sf_dir)
    decoded = decode_frames(published, avro.sale_schemas(spark, sf_dir))
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    conformed = ingest.conform_purchases(spark, sf_dir).drop("request_id")
    cols = conformed.columns
    assert decoded.select(*cols).exceptAll(conformed).count() == 0
    assert conformed.exceptAll(decoded.select(*cols)).count() == 0


def test_revenue_topic_values_read_back(spark, sf_dir):
    values = srev.sink_revenue_json(spark, sf_dir).collect()
    assert values
    for r in values:
        doc = json.loads(r.value)
        assert set(doc) == {"store_id", "window_end", "total_revenue"} and r.topic == "store_revenue_output"
