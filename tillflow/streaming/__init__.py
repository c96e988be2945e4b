"""Structured Streaming jobs.

Each job builds a streaming DataFrame from a source (a Kafka topic in
production, or a folder of Parquet files of topic records), writes it to
a sink with a checkpoint, and can be re-run on the same checkpoint to
resume: Spark's offset log and commit log make a rerun continue after the
last committed micro-batch.
"""
