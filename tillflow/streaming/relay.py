"""The upper-case relay: one string topic in, its upper-cased copy out.

Records of ``poc_raw_sale_events`` (exact name) are read as UTF-8, upper-
cased whole (JSON keys too) with full Unicode case mapping, and appended
to ``poc_transformed_sale_events`` as UTF-8.  Partition and offset are
carried through, since records map one to one.  The start mode decides
where a first run begins; later runs continue from the checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import upper_text, utf8_text
from tillflow.schemas import RAW_STRING_TOPIC, TOPIC_DDL, TRANSFORMED_TOPIC
from tillflow.session import path_exists, work_dir
from tillflow.sources.tables import read_table, stream_folder, stream_table
from tillflow.sources.topics import latest_start_offsets, start_position
from tillflow.streaming.sinks import topic_sink
from tillflow.streaming.runner import (
    RunReport,
    ingest_order_chunks,
    run_available_now,
    spool_chunks,
)

DEFAULT_CHECKPOINT_INTERVAL_MS = 60_000


def start_offsets(
    spark: SparkSession, records: DataFrame, topic: str, mode: str | None, state_dir: str
) -> DataFrame:
    """Per-partition offsets to start after, fixed at the first start.

    The first start records its decision in the job's state folder:
    ``latest`` records each partition's last offset, any other mode an
    empty table (start from the earliest record).  Every later start reads
    that record and ignores the mode, so a restart continues from the
    checkpoint and never skips records that arrived while it was stopped.
    """
    path = f"{state_dir}/start_offsets"
    if not path_exists(spark, path):
        offsets = latest_start_offsets(records, [topic])
        if start_position(mode) != "latest":
            offsets = offsets.limit(0)
        offsets.write.parquet(path)
    return spark.read.parquet(path)


def topic_from(records: DataFrame, topic: str, offsets: DataFrame) -> DataFrame:
    """Records of ``topic`` after the start offsets (all of a partition
    without an entry).

    The start-offset table has at most one row per topic partition; joining
    it to the stream is a stream-static join on (topic, partition).
    """
    selected = records.where(F.col("topic") == topic)
    joined = selected.join(offsets, ["topic", "partition"], "left")
    return joined.where(
        F.col("start_after").isNull() | (F.col("offset") > F.col("start_after"))
    ).drop("start_after")


def relay_rows(records: DataFrame, output_topic: str = TRANSFORMED_TOPIC) -> DataFrame:
    """Envelope rows of the output topic, upper-cased values as UTF-8."""
    return records.select(
        F.lit(output_topic).alias("topic"),
        "partition",
        "offset",
        "timestamp",
        F.lit(None).cast("binary").alias("key"),
        F.encode(upper_text(utf8_text("value")), "UTF-8").alias("value"),
    )


def run_relay(
    spark: SparkSession,
    source: DataFrame,
    static_records: DataFrame,
    base: str,
    mode: str | None = "earliest",
    checkpoint_interval_ms: int = DEFAULT_CHECKPOINT_INTERVAL_MS,
    output: str | None = None,
    input_topic: str = RAW_STRING_TOPIC,
    output_topic: str = TRANSFORMED_TOPIC,
    query_name: str = "uppercase-relay",
) -> RunReport:
    """One run of the relay over what the source holds now.

    ``input_topic`` and ``output_topic`` name the topics (exact names);
    ``output`` is the output topic's location (see ``topic_sink``), by
    default a folder under ``base``; ``query_name`` names the streaming
    query in Spark's progress reports.

    With a positive checkpoint interval progress is kept in ``base`` and a
    rerun resumes; zero or less runs without keeping progress (a fresh
    checkpoint each run, so every run starts from the start mode).  Such a
    run writes to a folder of its own within the output folder, because the
    file sink takes a batch number it has seen for a batch it has written.
    """
    kept = checkpoint_interval_ms > 0
    state = base if kept else work_dir(spark, "relay-once")
    offsets = start_offsets(spark, static_records, input_topic, mode, state)
    rows = relay_rows(topic_from(source, input_topic, offsets), output_topic)
    target = output or f"{base}/{TRANSFORMED_TOPIC}"
    if not kept and not target.startswith("kafka://"):
        target = f"{target}/{uuid.uuid4().hex}"
    sink = topic_sink(rows, target, f"{state}/checkpoint")
    return run_available_now(sink.queryName(query_name))


def read_relayed(spark: SparkSession, base: str) -> DataFrame:
    out = spark.read.schema(TOPIC_DDL).option("recursiveFileLookup", "true").parquet(f"{base}/{TRANSFORMED_TOPIC}")
    return out.select("partition", "offset", F.col("value").cast("string").alias("value"))


def relay_uppercase(spark: SparkSession, root: str, mode: str | None = "earliest") -> DataFrame:
    """Run the relay over the string-topic table; return the output topic."""
    base = work_dir(spark, "relay")
    run_relay(spark, stream_table(spark, root, "text_messages"), read_table(spark, root, "text_messages"), base, mode)
    return read_relayed(spark, base)


def relay_restart(spark: SparkSession, root: str, chunks: int = 4, stop_after: int = 2) -> DataFrame:
    """Stop the relay after part of the topic and resume it on its checkpoint."""
    base = work_dir(spark, "relay-restart")
    records = read_table(spark, root, "text_messages")
    chunked = ingest_order_chunks(records, "timestamp", chunks)
    for start, stop in ((0, stop_after), (stop_after, chunks)):
        spool_chunks(spark, chunked, f"{base}/spool", range(start, stop))
        source = stream_folder(spark, f"{base}/spool", TOPIC_DDL)
        run_relay(spark, source, records, base)
    return read_relayed(spark, base)


def scan_start_position(
    spark: SparkSession, root: str, topic: str = RAW_STRING_TOPIC, mode: str | None = "earliest"
) -> DataFrame:
    """Read one string topic from where the start mode says, as a stream.

    Over a fixed table ``latest`` yields nothing (the end offsets are taken
    at first start); any other mode reads every record of the topic.
    """
    base = work_dir(spark, "scan-start")
    records = read_table(spark, root, "text_messages")
    offsets = start_offsets(spark, records, topic, mode, base)
    rows = topic_from(stream_table(spark, root, "text_messages"), topic, offsets).select(
        "partition", "offset", utf8_text("value").alias("value")
    )
    run_available_now(
        rows.writeStream.format("parquet")
        .option("path", f"{base}/out")
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    return spark.read.schema("partition int, offset bigint, value string").parquet(f"{base}/out")
