"""Streaming revenue that waits for slow partitions, but not for silent ones.

Spark's own watermark follows the newest event time of the whole stream, so
rows of a partition that lags behind come too late.  Here every partition of
the sale topic has a frontier, its newest event time, and the watermark is the
smallest frontier of all *active* partitions, less a delay.  A partition that
has appended nothing for a while is idle and holds no window open; one counts
from its first record on.

What is kept between micro-batches is small: one row for each partition, and
the sums of open windows.  Each micro-batch writes its state, closed windows,
late rows and dead letters under its batch id, from the state of the batch
before, so a replayed batch replaces its own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.event_time import event_time
from tillflow.operators.avro_frames import SubjectSchemas, decode_frames
from tillflow.plans.avro import REVENUE_FIELDS, sale_schemas
from tillflow.schemas import REVENUE_TOPIC, TOPIC_DDL
from tillflow.session import work_dir
from tillflow.sources.tables import read_table, stream_folder
from tillflow.streaming.revenue import read_revenue_topic, revenue_topic_rows, sale_dead_letters
from tillflow.streaming.runner import RunReport, ingest_order_chunks, run_available_now, spool_chunks

FRONTIER_DDL = "partition int, newest timestamp, last_append timestamp, watermark timestamp"
SUMS_DDL = "store_id string, window_end timestamp, total double"


def watermark_of(frontier: list, before: dt.datetime | None, delay: dt.timedelta, idle: dt.timedelta) -> dt.datetime | None:
    """The smallest newest event time among active partitions, less ``delay``.

    A partition is idle when its last record was appended ``idle`` or longer
    before the last record of all.  A watermark never goes back.
    """
    last = max((p.last_append for p in frontier), default=None)
    times = [p.newest for p in frontier if p.newest and last - p.last_append < idle]
    found = [min(times) - delay] if times else []
    return max([*found, *([before] if before else [])], default=None)


def revenue_batch_writer(schemas: SubjectSchemas, base: str, delay_seconds: float, idle_seconds: float):
    delay, idle = dt.timedelta(seconds=delay_seconds), dt.timedelta(seconds=idle_seconds)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def before(name: str, ddl: str) -> DataFrame:
            if not batch_id:
                return spark.createDataFrame([], ddl)
            return spark.read.schema(ddl).parquet(f"{base}/{name}/batch_id={batch_id - 1}")

        def save(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(f"{base}/{name}/batch_id={batch_id}")

        records = batch.withColumn("appended", F.col("timestamp"))
        decoded = decode_frames(records, schemas, REVENUE_FIELDS, carry=["appended"])
        decoded = decoded.withColumn("event_time", event_time("timestamp")).persist()
        save(sale_dead_letters(decoded), "dead_letters")

        known = before("frontier", FRONTIER_DDL)
        seen = decoded.groupBy("partition").agg(F.max("event_time").alias("newest"), F.max("appended").alias("last_append"))
        merged = known.drop("watermark").unionByName(seen).groupBy("partition")
        # One row for each partition of the topic.
        frontier = merged.agg(F.max("newest").alias("newest"), F.max("last_append").alias("last_append")).collect()
        old = next((p.watermark for p in known.collect()), None)
        new = watermark_of(frontier, old, delay, idle)
        save(spark.createDataFrame([(*p, new) for p in frontier], FRONTIER_DDL), "frontier")

        window_end = F.window("event_time", "1 minute")["end"]
        timed = decoded.where(F.col("event_time").isNotNull()).withColumn("window_end", window_end)
        late = F.coalesce(F.col("window_end") <= F.lit(old).cast("timestamp"), F.lit(False))
        save(timed.where(late).select("partition", "offset", "store_id", "window_end", "total_amount"), "late")
        added = timed.where(~late).groupBy("store_id", "window_end").agg(F.sum(F.col("total_amount").cast("double")).alias("total"))
        sums = before("open", SUMS_DDL).unionByName(added).groupBy("store_id", "window_end").agg(F.sum("total").alias("total"))
        sums = sums.persist()
        closed = F.coalesce(F.col("window_end") <= F.lit(new).cast("timestamp"), F.lit(False))
        revenue = sums.where(closed).withColumn("total_revenue", F.col("total").cast("float"))
        save(revenue_topic_rows(revenue), REVENUE_TOPIC)
        save(sums.where(~closed), "open")
        sums.unpersist()
        decoded.unpersist()

    return write


def run_partitioned_revenue(
    source: DataFrame, schemas: SubjectSchemas, base: str, delay_seconds: float = 5, idle_seconds: float = 5
) -> RunReport:
    """Publish the revenue windows that the records of ``source`` close."""
    writer = source.writeStream.foreachBatch(revenue_batch_writer(schemas, base, delay_seconds, idle_seconds))
    return run_available_now(writer.option("checkpointLocation", f"{base}/checkpoint"))


def published_revenue(spark: SparkSession, base: str) -> DataFrame:
    return read_revenue_topic(spark, f"{base}/{REVENUE_TOPIC}")


def idle_partition_progress(spark: SparkSession, root: str) -> DataFrame:
    """Revenue published while partition 0 of the sale topic falls silent.

    The first half (by append time) of every partition comes first, then the
    rest of all partitions but 0.  Windows of the second half close without
    waiting for partition 0.  Its own rest comes last; rows of windows that
    closed meanwhile are kept as late ones.
    """
    base, schemas = work_dir(spark, "partition-progress"), sale_schemas(spark, root)
    halves = ingest_order_chunks(read_table(spark, root, "purchase_records"), "timestamp", 2)
    silent = (F.col("partition") == 0) & (F.col("_chunk") == 1)
    staged = halves.withColumn("_chunk", F.when(silent, 2).otherwise(F.col("_chunk")))
    for step in range(3):
        spool_chunks(spark, staged, f"{base}/spool", [step])
        run_partitioned_revenue(stream_folder(spark, f"{base}/spool", TOPIC_DDL), schemas, base)
    return published_revenue(spark, base)
