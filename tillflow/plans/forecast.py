"""Expectations for store revenue: anomalies and next-day forecasts.

The plain alert feed prints every revenue row.  These jobs add what an
alert needs: how unusual a minute is for its store and time of day, and
what each hour of the coming day should bring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators.windows import with_event_time
from tillflow.plans.revenue import store_revenue
from tillflow.sources.tables import read_table


def minute_anomalies(
    minutes: DataFrame, threshold: float = 3.0, min_history: int = 10
) -> DataFrame:
    """Score each store-minute against the same store's minutes in the same
    hour of day on other days.

    The profile of a minute leaves the minute itself out (its count, sum and
    sum of squares are subtracted), so a spike cannot hide itself by raising
    its own baseline.  A minute is flagged when at least ``min_history``
    other minutes form the profile and its revenue lies ``threshold``
    standard deviations or more from their mean.  Only minutes with sales
    exist, so the profile describes trading minutes.

    The profile window is partitioned by (store, hour of day); a partition
    holds at most 60 minutes per day of history, however busy the store.
    """
    x = F.col("total_revenue").cast("double")
    profile = Window.partitionBy("store_id", "_hour")
    scored = (
        minutes.withColumn("_hour", F.hour(F.col("window_end") - F.expr("INTERVAL 1 MINUTE")))
        .withColumn("_n", F.count(F.lit(1)).over(profile) - 1)
        .withColumn("_s", F.sum(x).over(profile) - x)
        .withColumn("_q", F.sum(x * x).over(profile) - x * x)
    )
    mean = F.col("_s") / F.col("_n")
    var = F.greatest(F.col("_q") / F.col("_n") - mean * mean, F.lit(0.0))
    scored = scored.withColumn("expected", F.when(F.col("_n") > 0, mean)).withColumn(
        "spread", F.when(F.col("_n") > 1, F.sqrt(var * F.col("_n") / (F.col("_n") - 1)))
    )
    z = (x - F.col("expected")) / F.col("spread")
    flagged = scored.withColumn("z_score", F.when(F.col("spread") > 0, z)).where(
        (F.col("_n") >= min_history) & (F.abs("z_score") >= threshold)
    )
    alert = F.format_string(
        "Store %s revenue %.2f in the minute to %s is %s: expected %.2f (z %.1f)",
        F.col("store_id"),
        x,
        F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"),
        F.when(F.col("z_score") > 0, "high").otherwise("low"),
        F.col("expected"),
        F.col("z_score"),
    )
    return flagged.select(
        "store_id",
        "window_end",
        "total_revenue",
        "expected",
        "spread",
        "z_score",
        F.col("_n").alias("history_minutes"),
        alert.alias("alert"),
    )


def revenue_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Store-minute revenues unusual for the store and hour of day, with alert text."""
    return minute_anomalies(store_revenue(spark, root))


def hourly_forecast(purchases: DataFrame, decay: float = 0.8) -> DataFrame:
    """Forecast each store's revenue for every hour of the day after the data.

    History is a dense grid: every store, every day from its first sale to
    the last day of the data, every hour, with revenue 0 where nothing sold.
    The forecast for an hour of day is the average of that hour over past
    days, weighted by ``decay ** age_in_days``; ``lower`` and ``upper`` are
    one weighted standard deviation around it.  The grid grows with stores
    and days, not with sales.
    """
    sales = with_event_time(purchases.select("store_id", "total_amount", "timestamp"))
    hourly = sales.groupBy(
        "store_id",
        F.to_date("event_time").alias("day"),
        F.hour("event_time").alias("hour"),
    ).agg(F.sum(F.col("total_amount").cast("double")).alias("revenue"))
    last_day = sales.agg(F.max(F.to_date("event_time"))).scalar()
    firsts = hourly.groupBy("store_id").agg(F.min("day").alias("_first"))
    grid = firsts.select(
        "store_id",
        F.explode(F.sequence("_first", last_day)).alias("day"),
    ).select("store_id", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    history = grid.join(hourly, ["store_id", "day", "hour"], "left").fillna(0.0, ["revenue"])
    weighted = history.withColumn("_w", F.pow(F.lit(decay), F.datediff(last_day, F.col("day"))))
    stats = weighted.groupBy("store_id", "hour").agg(
        (F.sum(F.col("_w") * F.col("revenue")) / F.sum("_w")).alias("forecast_revenue"),
        (F.sum(F.col("_w") * F.col("revenue") * F.col("revenue")) / F.sum("_w")).alias("_m2"),
        F.count(F.lit(1)).alias("history_days"),
    )
    spread = F.sqrt(F.greatest(F.col("_m2") - F.col("forecast_revenue") ** 2, F.lit(0.0)))
    hour_start = F.timestamp_add(
        "HOUR", F.col("hour"), F.date_add(last_day, 1).cast("timestamp_ntz")
    )
    return stats.select(
        "store_id",
        hour_start.alias("forecast_hour"),
        "forecast_revenue",
        F.greatest(F.col("forecast_revenue") - spread, F.lit(0.0)).alias("lower"),
        (F.col("forecast_revenue") + spread).alias("upper"),
        "history_days",
    )


def store_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each store's forecast revenue for every hour of the day after the data."""
    return hourly_forecast(read_table(spark, root, "purchase_events"))
