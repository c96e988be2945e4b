"""Exact ranks and percentiles without funnelling a group into one task.

``global_ntile`` places every row of a table in its tile of a total order.
A window without ``partitionBy`` would sort the whole table in one task;
here the table is range-partitioned on the order, each range numbers its
own rows, and a per-range count (one row per range) turns local numbers
into global positions.

``exact_percentiles`` finds nearest-rank percentiles per group.  A sorted
window per group would put a whole group in one task; instead a histogram
of the values (one row per group and bin) locates the bin that holds each
wanted rank, and only the rows of those bins are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import checkpointed


def global_positions(
    df: DataFrame, order: Sequence[Column], out_col: str = "position", ranges: int | None = None
) -> DataFrame:
    """1-based position of each row in ``order`` (which must be a total order).

    ``repartitionByRange`` samples the order keys once and sends each row to
    the range that holds it; ranges are ordered, so a row's position is the
    number of rows in earlier ranges plus its number inside its range.  The
    per-range counts have one row per range (``ranges`` of them) and are
    joined back as a broadcast.
    """
    ranges = ranges or df.sparkSession.sparkContext.defaultParallelism
    # Ranges come from a sample, so they are written once: rows and counts
    # then agree on them.
    ranged = checkpointed(df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    )
    counts = local.groupBy("_range").agg(F.max("_local").alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(out_col, F.col("_before") + F.col("_local"))
        .drop("_range", "_local", "_before")
    )


def ntile_of(position: Column, total: Column, tiles: int) -> Column:
    """The tile (1..tiles) of a 1-based position among ``total`` rows, with
    tile sizes differing by at most one and earlier tiles larger."""
    small = F.floor(total / tiles)
    extra = total % tiles
    big_rows = extra * (small + 1)
    return F.when(position <= big_rows, F.ceil(position / (small + 1))).otherwise(
        extra + F.ceil((position - big_rows) / small)
    ).cast("int")


def global_ntile(
    df: DataFrame, tiles: int, order: Sequence[Column], out_col: str, total: Column | int | None = None
) -> DataFrame:
    """Add ``out_col``: the ``tiles``-quantile of each row in ``order``."""
    n = F.lit(total) if isinstance(total, int) else total
    if n is None:
        n = F.lit(df.count())
    placed = global_positions(df, order, "_pos")
    return placed.withColumn(out_col, ntile_of(F.col("_pos"), n, tiles)).drop("_pos")


def exact_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value_col: str,
    quantiles: dict[str, float],
    resolution: float = 1000.0,
) -> DataFrame:
    """Nearest-rank percentiles (the smallest value with at least a share
    ``q`` of the group at or below it) per group, exactly.

    Values are binned by ``floor(value * resolution)``.  Cumulative bin
    counts (a window over one row per group and bin) give, for each wanted
    rank, its bin and its rank inside the bin; only rows of those bins are
    then ordered.  Returns ``groups`` and one column per quantile.
    """
    binned = df.select(*groups, value_col, F.floor(F.col(value_col) * resolution).alias("_bin"))
    hist = binned.groupBy(*groups, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    cum = Window.partitionBy(*groups).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_c").over(cum)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*groups))
    )
    targets = hist.select(
        *groups,
        "_bin",
        "_n",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("q"), F.ceil(F.col("_n") * q).alias("k"))
                      for name, q in quantiles.items()])
        ).alias("_t"),
        (F.col("_cum") - F.col("_c")).alias("_before"),
        "_cum",
    ).where((F.col("_t.k") > F.col("_before")) & (F.col("_t.k") <= F.col("_cum"))).select(
        *groups, "_bin", "_n", F.col("_t.q").alias("_q"), (F.col("_t.k") - F.col("_before")).alias("_k")
    )
    candidates = binned.join(targets, [*groups, "_bin"])
    in_bin = Window.partitionBy(*groups, "_q").orderBy(value_col)
    picked = candidates.withColumn("_rn", F.row_number().over(in_bin)).where(
        F.col("_rn") == F.col("_k")
    )
    return picked.groupBy(*groups).pivot("_q", list(quantiles)).agg(F.first(value_col))
