"""Ordered scans that stay balanced when one key holds much of the data.

A window partitioned only by a key sends all of that key's rows to one
task.  The operators here either shrink each key first (to distinct values
whose count is bounded by the time resolution, not the data volume) or cut
the order into buckets and stitch bucket edges through a small summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(
    values: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bucket: Column,
) -> DataFrame:
    """Every pair of consecutive distinct values per key: ``prev``, ``cur``.

    ``values`` holds distinct ``(keys, value_col)`` rows; ``bucket`` must be
    monotone in the value (e.g. ``value div 2**20`` or the day of a time).
    Pairs inside a bucket come from a window over ``(keys, bucket)``; pairs
    that cross buckets come from a window over the per-bucket min and max,
    which has one row per bucket.  No task sees more than one bucket of one
    key.
    """
    keyed = values.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    within = (
        keyed.withColumn("prev", F.lag(value_col).over(inside))
        .where(F.col("prev").isNotNull())
        .select(*keys, "prev", F.col(value_col).alias("cur"))
    )
    edges = keyed.groupBy(*keys, "_bucket").agg(
        F.min(value_col).alias("_first"), F.max(value_col).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    crossing = (
        edges.withColumn("prev", F.lag("_last").over(across))
        .where(F.col("prev").isNotNull())
        .select(*keys, "prev", F.col("_first").alias("cur"))
    )
    return within.unionByName(crossing)


def prefix_max_before(
    rows: DataFrame,
    order_cols: Sequence[str],
    value_col: str,
    bucket: Column,
    out_col: str = "frontier",
) -> DataFrame:
    """Maximum of ``value_col`` over all rows strictly earlier in a global order.

    ``order_cols`` must order rows totally (no two rows equal on them) and
    ``bucket`` must be monotone in that order.  Within a bucket a running
    window gives the maximum so far; the maximum of all earlier buckets comes
    from a window over the per-bucket maxima, one row per bucket.  The rows
    are already hash-partitioned by bucket for the inner window, so joining
    the summary back by bucket shuffles only the summary (adaptive execution
    may broadcast it once its measured size is small).
    """
    keyed = rows.withColumn("_bucket", bucket)
    inside = (
        Window.partitionBy("_bucket")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    keyed = keyed.withColumn("_inside", F.max(value_col).over(inside))
    per_bucket = keyed.groupBy("_bucket").agg(F.max(value_col).alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = per_bucket.select(
        "_bucket", F.max("_bucket_max").over(earlier).alias("_before")
    )
    return (
        keyed.join(summary, "_bucket")
        .withColumn(out_col, F.greatest("_inside", "_before"))
        .drop("_bucket", "_inside", "_before")
    )
