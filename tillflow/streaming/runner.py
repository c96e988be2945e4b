"""Running streaming queries to completion and replaying tables as streams."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

log = logging.getLogger(__name__)


@dataclass
class RunReport:
    """What one run of a streaming query did, from its progress events."""

    batches: int = 0
    input_rows: int = 0
    dropped_by_watermark: int = 0
    progress: list = field(default_factory=list)

    @classmethod
    def of(cls, events: Iterable) -> "RunReport":
        report = cls()
        for p in events:
            report.batches += 1
            report.input_rows += int(p.get("numInputRows", 0) or 0)
            for op in p.get("stateOperators", []) or []:
                report.dropped_by_watermark += int(op.get("numRowsDroppedByWatermark", 0) or 0)
            report.progress.append(p)
        return report


def save_report(spark: SparkSession, report: RunReport, path: str) -> None:
    """Append the run's counts (batches, input rows, rows dropped by the
    watermark) as one row to a small progress table."""
    row = [(report.batches, report.input_rows, report.dropped_by_watermark)]
    spark.createDataFrame(
        row, "batches bigint, input_rows bigint, dropped_by_watermark bigint"
    ).withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(path)
    log.info(
        "streaming run: %d batches, %d input rows, %d dropped by the watermark",
        report.batches, report.input_rows, report.dropped_by_watermark,
    )


def run_available_now(writer: DataStreamWriter) -> RunReport:
    """Process everything available now, in as many micro-batches as the
    source allows, then stop.  Raises if the query failed."""
    query = writer.trigger(availableNow=True).start()
    # Spark keeps only the latest events, so they are gathered on the way.
    events: dict[tuple[int, str], object] = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(0.5)
        events.update(((p["batchId"], p["timestamp"]), p) for p in query.recentProgress)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return RunReport.of(events.values())


def ingest_order_chunks(df: DataFrame, order_col: str, chunks: int) -> DataFrame:
    """Label rows with ``_chunk`` 0..chunks-1 by equal ranges of ``order_col``.

    The range limits come from one small aggregate (min and max); rows are
    labelled by arithmetic, with no sort.
    """
    bounds = df.agg(
        F.min(F.unix_micros(order_col)).alias("lo"), F.max(F.unix_micros(order_col)).alias("hi")
    ).first()
    lo, hi = bounds.lo, bounds.hi
    width = max(1, (hi - lo + chunks) // chunks) if lo is not None else 1
    return df.withColumn(
        "_chunk",
        F.least(F.lit(chunks - 1), ((F.unix_micros(order_col) - F.lit(lo or 0)) / F.lit(width)).cast("int")),
    )


def spool_chunks(
    spark: SparkSession,
    chunked: DataFrame,
    path: str,
    which: range | list[int],
) -> None:
    """Append the given chunks to ``path``, in order and each by many tasks.

    A job that runs after each call takes what the call wrote as one batch.
    """
    for k in which:
        chunked.where(F.col("_chunk") == k).drop("_chunk").write.mode("append").parquet(path)
