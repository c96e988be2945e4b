"""Batch and streaming readers for tables stored as Parquet.

A table named ``t`` lives at ``<root>/t.parquet`` (a file or a folder of
files).  Readers pass the declared schema so no inference scan runs, and
keep the plan lazy so Catalyst can prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow.schemas import TABLE_DDL
from tillflow.session import ensure_conventions


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` as a batch DataFrame."""
    ensure_conventions(spark)
    return spark.read.parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` under ``root`` as a file stream.

    The table may be a file or a folder of files: a file stream takes either
    when its path is a pattern, so the last letter is written as one.  Each
    new file is picked up once; progress lives in the checkpoint of the query
    that consumes it.
    """
    ensure_conventions(spark)
    reader = spark.readStream.schema(TABLE_DDL[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{table_path(root, name)[:-1]}[t]")


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read every Parquet file that lands in ``path`` as a stream."""
    ensure_conventions(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
