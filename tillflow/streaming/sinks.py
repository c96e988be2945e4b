"""Where streaming jobs append topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def topic_sink(rows: DataFrame, location: str, checkpoint: str) -> DataStreamWriter:
    """A stream writer appending envelope rows to a topic.

    ``location`` is either a folder (rows are appended as Parquet through
    the file sink, which commits each batch once) or
    ``kafka://<bootstrap servers>/<topic>`` (needs Spark's Kafka connector;
    delivery is at least once).  Only ``key`` and ``value`` go to Kafka.
    """
    if location.startswith("kafka://"):
        servers, topic = location.removeprefix("kafka://").rsplit("/", 1)
        return (
            rows.select("key", "value")
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
        )
    return (
        rows.writeStream.format("parquet")
        .option("path", location)
        .option("checkpointLocation", checkpoint)
    )
