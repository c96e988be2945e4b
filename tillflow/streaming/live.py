"""Jobs that run side by side until they are stopped.

Every job is a streaming query that reads topics and appends to a topic or a
table, so jobs meet only in what is stored: one may be stopped, fail or be
restarted without the others.  Each keeps its progress in a checkpoint of its
own under the platform's folder; starting the jobs again on that folder goes
on where they were, and no record is lost or repeated.

Topics are folders of records.  A topic that several jobs or clients append to
is several folders, since a folder written by one job's sink is read by that
sink's log.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.operators.avro_frames import SubjectSchemas, decode_frames, encode_frames
from tillflow.plans.avro import REVENUE_FIELDS, sale_schemas
from tillflow.plans.ingest import conformed_purchases, judged_requests, topic_rows
from tillflow.schemas import (
    LANDING_TABLES,
    MALFORMED_TOPIC,
    RAW_STRING_TOPIC,
    REJECTED_TOPIC,
    REVENUE_TOPIC,
    SALE_TOPIC,
    TOPIC_DDL,
    TRANSFORMED_TOPIC,
)
from tillflow.session import make_folder, work_dir
from tillflow.sources.tables import stream_folder, stream_table
from tillflow.streaming.alerts import alert_batch_writer, read_alerts
from tillflow.streaming.archive import archive_batch_writer
from tillflow.streaming.landing import landing_stream, landing_writer
from tillflow.streaming.relay import relay_rows
from tillflow.streaming.revenue import revenue_stream, revenue_topic_rows
from tillflow.streaming.sinks import topic_sink

log = logging.getLogger(__name__)

Jobs = Mapping[str, Callable[[], DataStreamWriter]]


class LivePlatform:
    """Named jobs, each started as a query of its own.

    A job is a function that makes its stream writer, in the order in which
    records pass from one job to the next.
    """

    def __init__(self, jobs: Jobs, every: str = "1 second") -> None:
        self.jobs, self.every = jobs, every
        self.queries: dict[str, StreamingQuery] = {}

    def start(self) -> LivePlatform:
        """Start each job that is not running; those stopped or failed go on
        from their checkpoints."""
        for name, job in self.jobs.items():
            if name not in self.queries or not self.queries[name].isActive:
                self.queries[name] = job().queryName(name).trigger(processingTime=self.every).start()
        return self

    def failures(self) -> dict[str, str]:
        return {n: str(q.exception()) for n, q in self.queries.items() if not q.isActive and q.exception()}

    def run(self, check_seconds: float = 10) -> None:
        """Keep the jobs running until this call is interrupted.

        A failed job is reported and started again; the others go on meanwhile.
        """
        self.start()
        try:
            while True:
                time.sleep(check_seconds)
                for name, error in self.failures().items():
                    log.error("job %s failed and is started again: %s", name, error)
                self.start()
        finally:
            self.stop()

    def catch_up(self) -> None:
        """Wait until each job has worked off what there was when called."""
        for query in self.queries.values():
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all jobs.  Windows still open stay open in their checkpoint."""
        for query in self.queries.values():
            query.stop()


def appended(spark: SparkSession, *folders: str) -> DataFrame:
    """A topic that is appended to in these folders, as one stream."""
    for folder in folders:
        make_folder(spark, folder)
    streams = [stream_folder(spark, folder, TOPIC_DDL) for folder in folders]
    for stream in streams[1:]:
        streams[0] = streams[0].union(stream)
    return streams[0]


def revenue_job(sales: DataFrame, schemas: SubjectSchemas, base: str) -> DataStreamWriter:
    """Closed revenue windows of the sale topic to the revenue topic."""
    decoded = decode_frames(sales, schemas, REVENUE_FIELDS)
    rows = revenue_topic_rows(revenue_stream(decoded.where(F.col("reason").isNull())))
    return topic_sink(rows, f"{base}/{REVENUE_TOPIC}", f"{base}/checkpoint-revenue").outputMode("append")


def alert_job(revenue: DataFrame, base: str) -> DataStreamWriter:
    """An alert for each message of the revenue topic; bad ones are reported."""
    writer = revenue.writeStream.foreachBatch(alert_batch_writer(f"{base}/alerts"))
    return writer.option("checkpointLocation", f"{base}/checkpoint-alerts")


def sale_alerts(spark: SparkSession, sales: Callable[[], DataFrame], schemas: SubjectSchemas, base: str) -> LivePlatform:
    """The revenue job over ``sales``, and the alert job over what it publishes."""
    return LivePlatform(
        {
            "revenue": lambda: revenue_job(sales(), schemas, base),
            "alerts": lambda: alert_job(appended(spark, f"{base}/{REVENUE_TOPIC}"), base),
        }
    )


def live_sale_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts that both jobs, running together, give for the sale topic."""
    base = work_dir(spark, "live-alerts")
    platform = sale_alerts(
        spark, lambda: stream_table(spark, root, "purchase_records"), sale_schemas(spark, root), base
    ).start()
    try:
        platform.catch_up()
    finally:
        platform.stop()
    return read_alerts(spark, f"{base}/alerts").select(
        "store_id",
        F.col("window_end").try_cast("timestamp_ntz").alias("window_end"),
        F.col("total_revenue").cast("float").alias("total_revenue"),
        "alert",
    )


def sales_platform(
    spark: SparkSession,
    requests: Callable[[], DataFrame],
    texts: Callable[[], DataFrame],
    schemas: SubjectSchemas,
    base: str,
    flush_records: int | None = 100,
    flush_seconds: float = 10,
) -> LivePlatform:
    """All jobs of the sale platform.

    ``requests`` makes a stream of posted sales.  Accepted ones go to the sale
    topic and from there to the archive, revenue and alerts.  ``texts`` makes a
    stream of the text topics, to which malformed and rejected requests are
    added; they are relayed and landed.  Without ``flush_records`` the landing
    job holds nothing back.
    """
    latest = schemas.latest_id
    outcomes = f"{base}/outcomes"
    judged = judged_requests(requests()).select("request_id", "received_at", "body", "status", "purchase")

    def stored() -> DataFrame:
        make_folder(spark, outcomes)
        return stream_folder(spark, outcomes, judged.schema)

    def accepted() -> DataStreamWriter:
        sales = conformed_purchases(stored(), "received_at")
        framed = encode_frames(sales, schemas.texts[latest], latest, keep=("received_at",))
        return topic_sink(topic_rows(framed, F.lit(SALE_TOPIC), F.col("value")), f"{base}/{SALE_TOPIC}", f"{base}/checkpoint-accepted")

    def refused() -> DataStreamWriter:
        bodies = stored().where(F.col("status") != "accepted")
        topic = F.when(F.col("status") == "malformed", MALFORMED_TOPIC).otherwise(REJECTED_TOPIC)
        rows = topic_rows(bodies, topic, F.encode("body", "UTF-8"))
        return topic_sink(rows, f"{base}/texts", f"{base}/checkpoint-refused")

    def sales() -> DataFrame:
        return appended(spark, f"{base}/{SALE_TOPIC}")

    def all_texts() -> DataFrame:
        return texts().union(appended(spark, f"{base}/texts"))

    def archive() -> DataStreamWriter:
        writer = sales().writeStream.foreachBatch(archive_batch_writer(schemas, f"{base}/archive"))
        return writer.option("checkpointLocation", f"{base}/checkpoint-archive")

    def relay() -> DataStreamWriter:
        raw = all_texts().where(F.col("topic") == RAW_STRING_TOPIC)
        return topic_sink(relay_rows(raw), f"{base}/{TRANSFORMED_TOPIC}", f"{base}/checkpoint-relay")

    def landing() -> DataStreamWriter:
        rows = landing_stream(all_texts(), flush_records, flush_seconds) if flush_records else all_texts()
        return landing_writer(rows, f"{base}/landing", tolerance="all")

    return LivePlatform(
        {
            "ingest": lambda: topic_sink(
                judged_requests(requests()).select(*judged.columns), outcomes, f"{base}/checkpoint-ingest"
            ),
            "accepted": accepted,
            "refused": refused,
            "archive": archive,
            **sale_alerts(spark, sales, schemas, base).jobs,
            "relay": relay,
            "landing": landing,
        }
    )


def platform_outputs(spark: SparkSession, base: str) -> DataFrame:
    """How many records each output of the platform holds."""

    def records(path: str, output: str) -> DataFrame:
        make_folder(spark, path)
        rows = spark.read.schema("key binary").option("recursiveFileLookup", "true").parquet(path)
        return rows.agg(F.count(F.lit(1)).alias("records")).select(F.lit(output).alias("output"), "records")

    found = records(f"{base}/{SALE_TOPIC}", SALE_TOPIC)
    for path, output in (
        (REVENUE_TOPIC, REVENUE_TOPIC),
        (TRANSFORMED_TOPIC, TRANSFORMED_TOPIC),
        ("archive/documents", "sales_db.raw_events"),
        ("alerts/alerts", "alerts"),
    ):
        found = found.union(records(f"{base}/{path}", output))
    make_folder(spark, f"{base}/landing/tables")
    landed = spark.read.schema("target_table string").parquet(f"{base}/landing/tables")
    tables = spark.createDataFrame([(t,) for t in LANDING_TABLES.values()], "output string")
    counts = landed.groupBy(F.col("target_table").alias("output")).agg(F.count(F.lit(1)).alias("records"))
    return found.union(tables.join(counts, "output", "left").fillna(0, ["records"]))


def live_sales_platform(spark: SparkSession, root: str) -> DataFrame:
    """What each output holds once all jobs have caught up with the tables."""
    base = work_dir(spark, "live-platform")
    platform = sales_platform(
        spark,
        lambda: stream_table(spark, root, "sale_requests"),
        lambda: stream_table(spark, root, "text_messages"),
        sale_schemas(spark, root),
        base,
        flush_records=None,
    ).start()
    try:
        platform.catch_up()
    finally:
        platform.stop()
    return platform_outputs(spark, base)
