"""Deduplicating sale records by transaction id, in a stream and in a table.

Clients resend sales and brokers redeliver records, so one transaction id
can arrive several times.  The streaming job drops a repeat whose event
time lies within 10 minutes of a kept row; its state expires behind the
watermark, so memory stays bounded however long the stream runs.  The
keyed table keeps the latest delivery of every transaction id and can be
merged into again and again with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.event_time import event_time
from tillflow.plans.quality import ARCHIVE_COLUMNS
from tillflow.session import path_exists, work_dir
from tillflow.sources.tables import read_table, stream_table
from tillflow.streaming.runner import ingest_order_chunks, run_available_now

DEDUP_DDL = "transaction_id string, store_id string, event_time timestamp, total_amount float"


def dedup_stream(sales: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Drop repeats of a transaction id within ``delay`` of a kept row."""
    timed = sales.select(
        "transaction_id", "store_id", event_time("timestamp").alias("event_time"), "total_amount"
    ).where(F.col("event_time").isNotNull())
    return timed.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["transaction_id"])


def stream_dedup_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Stream the archive through watermark deduplication; return kept rows."""
    base = work_dir(spark, "stream-dedup")
    run_available_now(
        dedup_stream(stream_table(spark, root, "purchase_events"))
        .writeStream.format("parquet")
        .option("path", f"{base}/out")
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    out = spark.read.schema(DEDUP_DDL).parquet(f"{base}/out")
    return out.withColumn("event_time", F.col("event_time").cast("timestamp_ntz"))


# --- keyed table of latest deliveries -------------------------------------------------

UPSERT_COLUMNS = [c for c in ARCHIVE_COLUMNS if c != "schema_id"]

UPSERT_PURCHASES_BY_TRANSACTION_SQL = """
SELECT transaction_id, user_id, store_id, "timestamp", total_amount, items, channel,
       "partition", "offset", ingest_time
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                   ORDER BY ingest_time DESC, "partition" DESC, "offset" DESC) AS rn
      FROM purchase_events) WHERE rn = 1
"""


def latest_per_transaction(rows: DataFrame) -> DataFrame:
    """The last delivery (largest ingest_time, partition, offset) per transaction id.

    Column ``bucket``, a function of the id, stays if there is one.

    A ``max_by`` aggregate: associative and idempotent, so merging a batch
    twice, or in pieces, leaves the same table.
    """
    order = F.struct("ingest_time", "partition", "offset")
    row = F.struct(*[c for c in UPSERT_COLUMNS if c != "transaction_id"])
    keys = [c for c in ("bucket", "transaction_id") if c in rows.columns]
    return rows.groupBy(*keys).agg(F.max_by(row, order).alias("r")).select(*keys, "r.*")


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("transaction_id"), F.lit(buckets)).cast("int")


def _changed_buckets(current: DataFrame, updates: DataFrame) -> list[int]:
    """Buckets in which ``updates`` hold a new id or a later delivery.

    Only the ids and the columns that order deliveries are moved.
    """
    order = F.struct("ingest_time", "partition", "offset").alias("at")
    both = current.select("bucket", "transaction_id", order, F.lit(True).alias("known")).unionByName(
        updates.select("bucket", "transaction_id", order, F.lit(False).alias("known"))
    )
    last = both.groupBy("bucket", "transaction_id").agg(
        F.max(F.when(F.col("known"), F.col("at"))).alias("stored"),
        F.max(F.when(~F.col("known"), F.col("at"))).alias("sent"),
    )
    newer = F.col("sent").isNotNull() & (F.col("stored").isNull() | (F.col("sent") > F.col("stored")))
    return [r.bucket for r in last.where(newer).select("bucket").distinct().collect()]


def merge_into_table(
    spark: SparkSession, updates: DataFrame, table_dir: str, buckets: int = 64
) -> None:
    """Merge ``updates`` into the keyed table at ``table_dir``.

    The table is split into hash buckets of transaction id; only buckets
    that the updates change are read whole, merged and rewritten (dynamic
    partition overwrite), so a replay writes nothing.  Merged buckets are
    stored aside first, so the rewrite does not read the files it replaces.
    Rows are dealt out by bucket, so each moves once and a bucket has few files.
    """

    def merged(rows: DataFrame) -> DataFrame:
        return latest_per_transaction(rows.repartition(buckets, "bucket"))

    updates = updates.select(*UPSERT_COLUMNS).withColumn("bucket", _bucket(buckets))
    if path_exists(spark, table_dir):
        current = spark.read.parquet(table_dir).select(*UPSERT_COLUMNS, "bucket")
        changed = _changed_buckets(current, updates)
        if not changed:
            return
        combined = current.unionByName(updates).where(F.col("bucket").isin(changed))
        rows = merged(combined)
        aside = f"{work_dir(spark, 'merged')}/buckets"
        rows.write.partitionBy("bucket").parquet(aside)
        rows = spark.read.parquet(aside)
    else:
        rows = merged(updates)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table_dir)
    )


def upsert_purchases_by_transaction(spark: SparkSession, root: str, passes: int = 2) -> DataFrame:
    """Merge the archive into the keyed table in two ingest-time halves,
    ``passes`` times.  Later passes replay every record again; the table
    must not change.
    """
    table_dir = f"{work_dir(spark, 'upsert')}/table"
    archive = ingest_order_chunks(read_table(spark, root, "purchase_events"), "ingest_time", 2)
    for _ in range(passes):
        for k in (0, 1):
            merge_into_table(spark, archive.where(F.col("_chunk") == k).drop("_chunk"), table_dir)
    return spark.read.parquet(table_dir).select(*UPSERT_COLUMNS)
