"""Spreading CPU-heavy work over the available task slots."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Tasks that work heavy per row is dealt out to; unset, it stays where it is read.
SPREAD_SETTING = "spark.tillflow.spreadTasks"


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Deal ``df`` out evenly to as many tasks as ``SPREAD_SETTING`` says.

    A table stored as one Parquet row group is read by one task, which then
    does all per-row work; the setting buys more tasks for one shuffle.  It is
    unset by default, for tables that arrive in many splits.  Streams keep the
    partitions of their source.
    """
    tasks = df.sparkSession.conf.get(SPREAD_SETTING, None)
    return df.repartition(int(tasks)) if tasks and not df.isStreaming else df
