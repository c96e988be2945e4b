"""Topic records as text, and where a topic reader starts.

Topics are stored in the envelope layout of Spark's Kafka source
(``topic, partition, offset, timestamp, key, value``).  The same functions
apply to a batch range of a topic, to a file stream of envelope rows and to
``readStream.format("kafka")`` output.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.text import utf8_text


def read_string_topics(
    records: DataFrame,
    topics: Iterable[str] | None = None,
    with_key: bool = False,
) -> DataFrame:
    """Values (and optionally keys) of string topics as UTF-8 text.

    ``topics`` are exact names; matching is case-sensitive, as topic names
    are.  The ``isin`` filter reaches the Parquet scan as a pushed filter.
    """
    if topics is not None:
        records = records.where(F.col("topic").isin(list(topics)))
    cols = [F.col("topic"), F.col("partition"), F.col("offset")]
    if with_key:
        cols.append(utf8_text("key").alias("key"))
    cols.append(utf8_text("value").alias("value"))
    return records.select(*cols)


def start_position(mode: str | None) -> str:
    """``latest`` when the start mode says so in any letter case, else ``earliest``."""
    return "latest" if (mode or "").lower() == "latest" else "earliest"


def latest_start_offsets(records: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Per topic partition, the last offset present: a reader starting at
    ``latest`` consumes only offsets after it.  One row per partition."""
    return (
        records.where(F.col("topic").isin(list(topics)))
        .groupBy("topic", "partition")
        .agg(F.max("offset").alias("start_after"))
    )


def kafka_stream(
    spark,
    bootstrap_servers: str,
    topics: Iterable[str],
    mode: str | None,
    max_records_per_batch: int | None = None,
):
    """Read topics from a Kafka cluster (needs Spark's Kafka connector).

    Returns the envelope columns; ``startingOffsets`` follows the start
    mode, and ``max_records_per_batch`` caps each micro-batch (the landing
    job flushes every 100 records).  Only usable where the connector is on
    the classpath; the tests run on file topics instead.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", start_position(mode))
    )
    if max_records_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", str(max_records_per_batch))
    return reader.load()
