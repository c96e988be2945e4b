"""Watermarks by topic partition, on sales made up here and on the sale topic."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F
from tillflow.operators.windows import windowed_sum, with_event_time
from tillflow.plans import avro
from tillflow.schemas import REVENUE_TOPIC, TOPIC_DDL
from tillflow.session import work_dir
from tillflow.sources.tables import read_table, stream_folder
from tillflow.streaming import partition_progress as progress
from tillflow.streaming.runner import ingest_order_chunks, spool_chunks

START = dt.datetime(2024, 1, 1, 10)


def test_no_sale_of_an_active_partition_is_lost(spark, sf_dir):
    """One partition sends at half the speed of the others."""
    base, schemas = work_dir(spark, "slow-partition"), avro.sale_schemas(spark, sf_dir)
    records = read_table(spark, sf_dir, "purchase_records")
    chunks = ingest_order_chunks(records, "timestamp", 4)
    slow = chunks.withColumn("_chunk", F.when(F.col("partition") == 1, F.col("_chunk")).otherwise(F.floor(F.col("_chunk") / 2)))
    # A second between steps, so that no partition counts as idle.
    ends = F.lit(dt.datetime(2024, 3, 1)) + F.make_interval(secs=F.col("_chunk") * 1)
    slow = slow.withColumn("timestamp", ends)
    for step in range(4):
        spool_chunks(spark, slow, f"{base}/in", [step])
        source = stream_folder(spark, f"{base}/in", TOPIC_DDL)
        progress.run_partitioned_revenue(source, schemas, base, delay_seconds=3 * 86_400)
    decoded = avro.decoded_sale_records(spark, sf_dir, avro.REVENUE_FIELDS).where("reason is null")
    want = windowed_sum(with_event_time(decoded), "event_time", "1 minute")
    still_open = spark.read.parquet(f"{base}/open/batch_id=3")
    found = progress.published_revenue(spark, base).select("store_id", "window_end", "total_revenue").unionByName(
        still_open.select("store_id", F.col("window_end").cast("timestamp_ntz"), F.col("total").cast("float").alias("total_revenue"))
    )
    assert spark.read.parquet(f"{base}/late").count() == 0
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0


def test_windows_close_while_a_partition_is_silent(spark, sf_dir):
    out = progress.idle_partition_progress(spark, sf_dir)
    lo, hi = read_table(spark, sf_dir, "purchase_records").agg(F.min("timestamp"), F.max("timestamp")).first()
    middle = lo + (hi - lo) / 2
    assert out.where(F.col("window_end") > F.lit(middle).cast("timestamp_ntz")).count() > 0
    assert out.groupBy("store_id", "window_end").count().where("count > 1").count() == 0
