"""Streaming revenue per store and event-time minute.

Event time comes from the sale's ``timestamp`` text (exact
``yyyy-MM-dd HH:mm:ss``, UTC).  A 5-second watermark bounds disorder: each
minute window is emitted once, in append mode, when the watermark passes
its end, and rows arriving for a window that has already closed are dropped
and counted in the query progress.  Spark's watermark follows the largest
event time seen over all input partitions; ``partition_progress`` has a form
that waits for slow partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.functions.event_time import event_time
from tillflow.operators.avro_frames import decode_frames
from tillflow.operators.windows import float_sum
from tillflow.plans.avro import REVENUE_FIELDS, sale_schemas
from tillflow.plans.revenue import STORE_REVENUE_SQL, TIMED_SALES_DUCKDB, revenue_message_value
from tillflow.schemas import PURCHASE_EVENTS_DDL, REVENUE_TOPIC, TOPIC_DDL
from tillflow.session import work_dir
from tillflow.sources.tables import read_table, stream_folder, stream_table
from tillflow.streaming.sinks import topic_sink
from tillflow.streaming.runner import (
    RunReport,
    ingest_order_chunks,
    run_available_now,
    save_report,
    spool_chunks,
)

REVENUE_STORE_DDL = "store_id string, window_end timestamp, total_revenue float"

# With the whole archive in one micro-batch, the stream emits exactly the
# minute windows that end at or before the final watermark.
STORE_REVENUE_STREAM_SQL = STORE_REVENUE_SQL.rstrip() + f"""
HAVING date_trunc('minute', event_time) + INTERVAL 1 MINUTE
       <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM {TIMED_SALES_DUCKDB})
"""


def revenue_stream(
    sales: DataFrame, delay: str = "5 seconds", duration: str = "1 minute"
) -> DataFrame:
    """Watermarked minute revenue of a stream of sales (``store_id``,
    ``total_amount``, ``timestamp`` text).  Rows without an event time
    cannot be placed in a window and are left to the dead-letter path."""
    timed = sales.select(
        "store_id", "total_amount", event_time("timestamp").alias("event_time")
    ).where(F.col("event_time").isNotNull())
    return (
        timed.withWatermark("event_time", delay)
        .groupBy("store_id", F.window("event_time", duration).alias("window"))
        .agg(float_sum("total_amount").alias("total_revenue"))
        .select("store_id", F.col("window.end").alias("window_end"), "total_revenue")
    )


def write_revenue(revenue: DataFrame, out_dir: str, checkpoint: str) -> RunReport:
    """Append closed windows to a Parquet table; return the run's report.

    The report (including rows dropped by the watermark) is also appended
    to a progress table next to the checkpoint.
    """
    writer = (
        revenue.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    report = run_available_now(writer)
    save_report(revenue.sparkSession, report, f"{checkpoint.rstrip('/')}-progress")
    return report


def read_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(REVENUE_STORE_DDL).parquet(out_dir).select(
        "store_id", F.col("window_end").cast("timestamp_ntz").alias("window_end"), "total_revenue"
    )


def store_revenue_stream_run(spark: SparkSession, root: str) -> tuple[DataFrame, RunReport]:
    """Stream the sale archive (one batch per file) through the revenue job."""
    base = work_dir(spark, "revenue-stream")
    report = write_revenue(
        revenue_stream(stream_table(spark, root, "purchase_events")),
        f"{base}/out",
        f"{base}/checkpoint",
    )
    return read_revenue(spark, f"{base}/out"), report


def store_revenue_stream(spark: SparkSession, root: str) -> DataFrame:
    """Closed minute windows of store revenue from the archive streamed with a 5 s watermark."""
    return store_revenue_stream_run(spark, root)[0]


def revenue_in_chunks(
    spark: SparkSession, root: str, chunks: int = 6
) -> tuple[DataFrame, list[RunReport]]:
    """Replay the archive in ingest-time order, one chunk per micro-batch.

    The job stops after each chunk and is started again on the same
    checkpoint once the next one has arrived.
    """
    base = work_dir(spark, "revenue-chunks")
    spool = f"{base}/spool"
    chunked = ingest_order_chunks(read_table(spark, root, "purchase_events"), "ingest_time", chunks)
    reports = []
    for chunk in range(chunks):
        spool_chunks(spark, chunked, spool, [chunk])
        source = stream_folder(spark, spool, PURCHASE_EVENTS_DDL)
        reports.append(write_revenue(revenue_stream(source), f"{base}/out", f"{base}/checkpoint"))
    return read_revenue(spark, f"{base}/out"), reports


def revenue_stream_restart(spark: SparkSession, root: str) -> DataFrame:
    """Stop the revenue stream again and again on its way through the archive."""
    return revenue_in_chunks(spark, root)[0]


# --- from the Avro sale topic to the revenue topic -------------------------------------


def sale_dead_letters(decoded: DataFrame) -> DataFrame:
    """Records the revenue job cannot use: undecodable, or no event time."""
    no_time = F.col("reason").isNull() & event_time("timestamp").isNull()
    return decoded.where(F.col("reason").isNotNull() | no_time).select(
        "topic",
        "partition",
        "offset",
        F.when(F.col("reason").isNotNull(), "decode").otherwise("event_time").alias("stage"),
        F.coalesce("reason", F.lit("bad_timestamp")).alias("reason"),
    )


def revenue_topic_rows(revenue: DataFrame) -> DataFrame:
    """Revenue rows as keyless JSON records of the revenue topic."""
    return revenue.select(
        F.lit(REVENUE_TOPIC).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.col("window_end").alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(
            revenue_message_value("store_id", F.col("window_end").cast("timestamp_ntz"), "total_revenue"),
            "UTF-8",
        ).alias("value"),
    )


def run_decode_stage(records: DataFrame, schemas, base: str) -> tuple[RunReport, StructType]:
    """Decode what revenue needs of every new sale-topic record, once.

    Decoded records and undecodable ones (with their ``reason``) land in one
    table through the file sink, which commits each micro-batch exactly
    once; later stages stream from that table instead of decoding again.
    """
    decoded = decode_frames(records, schemas, REVENUE_FIELDS)
    report = run_available_now(
        decoded.writeStream.format("parquet")
        .option("path", f"{base}/decoded")
        .option("checkpointLocation", f"{base}/checkpoint-decode")
    )
    return report, decoded.schema


def run_revenue_to_topic(
    spark: SparkSession, root: str, source: DataFrame | None = None, base: str | None = None,
    tolerate_errors: bool = True, output: str | None = None,
) -> tuple[str, RunReport]:
    """Decode the sale topic, publish closed windows as JSON, dead-letter the rest.

    The topic is decoded once (``run_decode_stage``); two queries then
    stream from the decoded table: the dead-letter writer (stateless) and
    the revenue aggregation (stateful, append).  Each stage has its own
    checkpoint, so a restart neither repeats nor loses windows or dead
    letters.  With ``tolerate_errors`` false the job fails once dead letters
    were written.  ``output`` is the revenue topic's location (see
    ``topic_sink``).
    """
    base = base or work_dir(spark, "revenue-to-topic")
    schemas = sale_schemas(spark, root)
    records = source if source is not None else stream_table(spark, root, "purchase_records")
    _, decoded_schema = run_decode_stage(records, schemas, base)
    decoded = spark.readStream.schema(decoded_schema).parquet(f"{base}/decoded")
    letters = run_available_now(
        sale_dead_letters(decoded)
        .writeStream.format("parquet")
        .option("path", f"{base}/dead_letters")
        .option("checkpointLocation", f"{base}/checkpoint-dead-letters")
    )
    if not tolerate_errors and letters.input_rows and spark.read.parquet(f"{base}/dead_letters").limit(1).count():
        raise RuntimeError(f"dead letters written to {base}/dead_letters")
    good = decoded.where(F.col("reason").isNull())
    sink = topic_sink(
        revenue_topic_rows(revenue_stream(good)),
        output or f"{base}/{REVENUE_TOPIC}",
        f"{base}/checkpoint-revenue",
    )
    report = run_available_now(sink.outputMode("append"))
    return base, report


def read_revenue_topic(spark: SparkSession, path: str) -> DataFrame:
    """Parse published revenue JSON back into typed rows."""
    msgs = spark.read.schema(TOPIC_DDL).parquet(path)
    parsed = F.from_json(
        F.col("value").cast("string"), "store_id string, window_end string, total_revenue float"
    )
    return msgs.select(parsed.alias("m")).select(
        "m.store_id",
        F.col("m.window_end").try_cast("timestamp_ntz").alias("window_end"),
        "m.total_revenue",
    )


def revenue_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """The streaming revenue job from the Avro topic; returns what it published."""
    base, _ = run_revenue_to_topic(spark, root)
    return read_revenue_topic(spark, f"{base}/{REVENUE_TOPIC}")


def revenue_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """The dead-letter table the streaming revenue job writes."""
    base, _ = run_revenue_to_topic(spark, root)
    return spark.read.parquet(f"{base}/dead_letters")


def sink_revenue_json(spark: SparkSession, root: str) -> DataFrame:
    """The revenue topic records the streaming job publishes, values as text."""
    base, _ = run_revenue_to_topic(spark, root)
    msgs = spark.read.schema(TOPIC_DDL).parquet(f"{base}/{REVENUE_TOPIC}")
    return msgs.select("topic", "timestamp", F.col("value").cast("string").alias("value"))
