"""Event-time windows over sales.

Tumbling and sliding windows are grouping keys built with ``window``, so the
same operator runs in batch and in a watermarked streaming aggregation.
Sums are taken over 32-bit amounts widened to double and narrowed once at
the end: for cent amounts below 2**23 in absolute value that is exact in any
order, unlike a 32-bit running sum whose last digit depends on arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.event_time import event_time_ntz


def with_event_time(
    sales: DataFrame, text_col: str = "timestamp", out_col: str = "event_time"
) -> DataFrame:
    """Add the wall-clock event time and keep only rows that have one."""
    return sales.withColumn(out_col, event_time_ntz(text_col)).where(
        F.col(out_col).isNotNull()
    )


def float_sum(col: str | Column) -> Column:
    """Sum of a 32-bit amount, accumulated as double and returned as float."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("double")).cast("float")


def windowed_sum(
    sales: DataFrame,
    time_col: str,
    duration: str,
    slide: str | None = None,
    key_col: str = "store_id",
    amount_col: str = "total_amount",
    out_col: str = "total_revenue",
    count_col: str | None = None,
    keep_start: bool = False,
) -> DataFrame:
    """Sum ``amount_col`` per key and event-time window.

    Windows are half-open and aligned to the epoch; each is labelled by its
    exclusive end.  With ``slide`` the windows overlap and a row counts in
    every window that holds it.  Partial aggregation runs before the shuffle,
    so a hot key spreads over its many windows rather than one task.
    """
    win = F.window(time_col, duration, slide) if slide else F.window(time_col, duration)
    aggs = [float_sum(amount_col).alias(out_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    if sales.isStreaming:
        # A streaming aggregation evicts state by the window struct, which
        # carries the watermark of the event-time column.
        grouped = sales.groupBy(key_col, win.alias("window")).agg(*aggs)
        keys = [F.col("window.start").alias("window_start")] if keep_start else []
        keys.append(F.col("window.end").alias("window_end"))
    else:
        # In batch the window end alone identifies a tumbling window (and,
        # with its start, a sliding one): a narrower grouping key.
        windowed = sales.select("*", win.alias("_w"))
        keys = [F.col("_w.start").alias("window_start")] if keep_start else []
        keys.append(F.col("_w.end").alias("window_end"))
        grouped = windowed.groupBy(key_col, *keys).agg(*aggs)
        keys = [k for k in (["window_start"] if keep_start else []) + ["window_end"]]
    cols = [key_col, *keys, out_col]
    if count_col:
        cols.append(count_col)
    return grouped.select(*cols)
