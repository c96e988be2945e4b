"""Jobs over the Avro sale topic and the schema registry.

The sale topic holds framed Avro records written under versions of the
subject ``raw_sale_events_topic-value``: version 1 has six fields, version 2
adds a nullable ``channel`` with default null.  Decoding resolves every
record to the latest version, so both versions read as one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.event_time import event_time
from tillflow.operators.avro_frames import SubjectSchemas, decode_frames, encode_frames, subject_schemas
from tillflow.schemas import SALE_SUBJECT
from tillflow.sources.tables import read_table

SALE_FIELDS = [
    "user_id", "transaction_id", "store_id", "timestamp", "total_amount", "items", "channel",
]


def sale_schemas(spark: SparkSession, root: str) -> SubjectSchemas:
    """The schema versions registered under the sale subject."""
    return subject_schemas(read_table(spark, root, "schema_versions"), SALE_SUBJECT)


# What revenue is made of; jobs that need no more skip the other fields.
REVENUE_FIELDS = ["store_id", "total_amount", "timestamp"]


def decoded_sale_records(spark: SparkSession, root: str, fields: list[str] | None = None) -> DataFrame:
    """Every sale-topic record with its decode outcome (``reason`` null when decoded)."""
    return decode_frames(read_table(spark, root, "purchase_records"), sale_schemas(spark, root), fields)


def decode_avro(spark: SparkSession, root: str) -> DataFrame:
    """Decodable sale records resolved to the latest schema version."""
    rows = decoded_sale_records(spark, root).where(F.col("reason").isNull())
    return rows.select(
        "partition", "offset", F.col("schema_id").cast("int").alias("schema_id"), *SALE_FIELDS
    )


def avro_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Sale records that cannot be decoded, with the first reason that applies."""
    rows = decoded_sale_records(spark, root, fields=[]).where(F.col("reason").isNotNull())
    return rows.select("topic", "partition", "offset", "schema_id", "reason")


def encode_avro(spark: SparkSession, root: str) -> DataFrame:
    """Each archived purchase as a framed Avro record under the latest schema."""
    schemas = sale_schemas(spark, root)
    latest = schemas.latest_id
    purchases = read_table(spark, root, "purchase_events")
    return encode_frames(purchases, schemas.texts[latest], latest)


SCHEMA_VERSION_MIX_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
                  CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) AS schema_id
           FROM purchase_records
           WHERE octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00')
SELECT day, r.schema_id, count(*) AS records, any_value(v.version) IS NOT NULL AS registered,
       any_value(v.version) AS version
FROM r LEFT JOIN (SELECT schema_id, version FROM schema_versions
                  WHERE subject = 'raw_sale_events_topic-value') AS v ON v.schema_id = r.schema_id
GROUP BY day, r.schema_id
"""


def schema_version_mix(spark: SparkSession, root: str) -> DataFrame:
    """Daily count of sale records per frame schema id, with registration.

    Only the 5-byte header is read; bodies are not decoded.  The subject's
    versions are a few rows; adaptive execution broadcasts them once their
    measured size is small.
    """
    records = read_table(spark, root, "purchase_records")
    framed = records.where(
        (F.octet_length("value") >= 5) & (F.substring("value", 1, 1) == F.lit(bytes([0])))
    ).select(
        F.to_date("timestamp").alias("day"),
        F.conv(F.hex(F.substring("value", 2, 4)), 16, 10).cast("bigint").alias("schema_id"),
    )
    counts = framed.groupBy("day", "schema_id").agg(F.count(F.lit(1)).alias("records"))
    versions = (
        read_table(spark, root, "schema_versions")
        .where(F.col("subject") == SALE_SUBJECT)
        .select(F.col("schema_id").cast("bigint").alias("schema_id"), "version")
    )
    return counts.join(versions, "schema_id", "left").select(
        "day", "schema_id", "records", F.col("version").isNotNull().alias("registered"), "version"
    )


def scan_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The sale topic as a typed sales table: decodable records from the
    beginning, with the revenue job's columns and the derived event time."""
    rows = decoded_sale_records(spark, root, REVENUE_FIELDS).where(F.col("reason").isNull())
    return rows.select(
        "partition", "offset", "store_id", "total_amount", "timestamp",
        event_time("timestamp").alias("row_time"),
    )


def project_sales(spark: SparkSession, root: str) -> DataFrame:
    """The three fields the revenue job reads, by name, from decoded sales."""
    rows = decoded_sale_records(spark, root, REVENUE_FIELDS).where(F.col("reason").isNull())
    return rows.select(*REVENUE_FIELDS)
