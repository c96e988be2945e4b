"""Archiving the Avro sale topic as nested purchase documents.

Every decodable record becomes one document (its fields resolved to the
latest schema version, items kept in order, nothing filtered); every other
record goes to the dead-letter table with topic, partition, offset and the
reason.  One ``foreachBatch`` decodes each micro-batch once and writes both
outputs under the batch id with overwrite, so a replayed batch replaces its
own output and a rerun on a finished checkpoint adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.avro_frames import SubjectSchemas, decode_frames
from tillflow.plans.avro import SALE_FIELDS, sale_schemas
from tillflow.session import work_dir
from tillflow.sources.tables import stream_table
from tillflow.streaming.runner import RunReport, run_available_now


def archive_batch_writer(schemas: SubjectSchemas, base: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_frames(batch, schemas).persist()
        decoded.where(F.col("reason").isNull()).select(
            "partition", "offset", F.col("schema_id").cast("int").alias("schema_id"), *SALE_FIELDS
        ).write.mode("overwrite").parquet(f"{base}/documents/batch_id={batch_id}")
        decoded.where(F.col("reason").isNotNull()).select(
            "topic", "partition", "offset", "schema_id", "reason"
        ).write.mode("overwrite").parquet(f"{base}/dead_letters/batch_id={batch_id}")
        decoded.unpersist()

    return write


def run_archive(spark: SparkSession, source: DataFrame, schemas: SubjectSchemas, base: str) -> RunReport:
    writer = source.writeStream.foreachBatch(archive_batch_writer(schemas, base)).option(
        "checkpointLocation", f"{base}/checkpoint"
    )
    return run_available_now(writer)


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    docs = spark.read.option("basePath", f"{base}/documents").parquet(f"{base}/documents/batch_id=*")
    return docs.drop("batch_id")


def archive_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Archive the sale topic from its earliest record; return the documents."""
    base = work_dir(spark, "archive")
    run_archive(spark, stream_table(spark, root, "purchase_records"), sale_schemas(spark, root), base)
    return read_documents(spark, base)
