"""Revenue jobs over the archive of sale events.

Revenue is the sum of the stated ``total_amount`` of each sale; items never
enter it.  Nothing is deduplicated or filtered: a resent sale or a copied
record counts each time, refunds (negative totals) count, and only rows
without an event time are left out.  ``store_id`` is compared as exact text,
so a store written in another case or with blanks is its own store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.event_time import event_time_ntz
from tillflow.operators.windows import windowed_sum, with_event_time
from tillflow.sources.tables import read_table

# DuckDB expression for the event time of the ``timestamp`` text: the exact
# layout, then a cast that rejects impossible dates and times.
EVENT_TIME_DUCKDB = (
    "CASE WHEN regexp_full_match(\"timestamp\", "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN TRY_CAST(\"timestamp\" AS TIMESTAMP) END"
)

# Sales with an event time, as DuckDB sees them.
TIMED_SALES_DUCKDB = (
    f"(SELECT * FROM (SELECT *, {EVENT_TIME_DUCKDB} AS event_time FROM purchase_events) "
    "WHERE event_time IS NOT NULL) AS s"
)


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchase_events")


# --- event time -------------------------------------------------------------

EVENT_TIME_SQL = f"""
SELECT "partition", "offset", "timestamp", {EVENT_TIME_DUCKDB} AS event_time
FROM purchase_events
"""


def sale_event_times(purchases: DataFrame) -> DataFrame:
    """Every row with its event time; null where the text does not fit."""
    return purchases.select(
        "partition",
        "offset",
        "timestamp",
        event_time_ntz("timestamp").cast("timestamp").alias("event_time"),
    )


def event_time(spark: SparkSession, root: str) -> DataFrame:
    """Every archived row with its event time (UTC instant), null where the text does not fit."""
    return sale_event_times(_purchases(spark, root))


# --- minute revenue (the flagship) -----------------------------------------

STORE_REVENUE_SQL = f"""
SELECT store_id,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       CAST(sum(CAST(total_amount AS DOUBLE)) AS FLOAT) AS total_revenue
FROM {TIMED_SALES_DUCKDB}
GROUP BY 1, 2
"""


def minute_revenue(purchases: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Revenue per store and tumbling event-time window, labelled by window end."""
    sales = with_event_time(purchases.select("store_id", "total_amount", "timestamp"))
    return windowed_sum(sales, "event_time", duration)


def store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per exact store id and event-time minute over the archive."""
    return minute_revenue(_purchases(spark, root))


TUMBLING_WINDOW_SQL = f"""
SELECT "partition", "offset", store_id, event_time,
       date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end
FROM {TIMED_SALES_DUCKDB}
"""


def tumbling_window(spark: SparkSession, root: str, duration: str = "1 minute") -> DataFrame:
    """The half-open, epoch-aligned window of each sale with an event time."""
    sales = with_event_time(
        _purchases(spark, root).select("partition", "offset", "store_id", "timestamp")
    )
    w = F.window("event_time", duration)
    return sales.select(
        "partition", "offset", "store_id", "event_time",
        w.start.alias("window_start"), w.end.alias("window_end"),
    )


# --- coarser and overlapping windows ---------------------------------------

STORE_REVENUE_HOURLY_SQL = f"""
SELECT store_id,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(CAST(total_amount AS DOUBLE)) AS FLOAT) AS total_revenue,
       count(*) AS sales
FROM {TIMED_SALES_DUCKDB}
GROUP BY 1, 2
"""


def store_revenue_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and sale count per store and event-time hour."""
    sales = with_event_time(
        _purchases(spark, root).select("store_id", "total_amount", "timestamp")
    )
    return windowed_sum(sales, "event_time", "1 hour", count_col="sales")


STORE_REVENUE_SLIDING_SQL = f"""
SELECT store_id,
       w.start_min AS window_start,
       w.start_min + INTERVAL 10 MINUTE AS window_end,
       CAST(sum(CAST(total_amount AS DOUBLE)) AS FLOAT) AS total_revenue
FROM (SELECT store_id, total_amount,
             date_trunc('minute', event_time) - to_minutes(k) AS start_min
      FROM {TIMED_SALES_DUCKDB}, range(0, 10) AS r(k)) AS w
GROUP BY 1, 2, 3
"""


def store_revenue_sliding(
    spark: SparkSession, root: str, duration: str = "10 minutes", slide: str = "1 minute"
) -> DataFrame:
    """Revenue per store over sliding event-time windows (10 min, every minute)."""
    sales = with_event_time(
        _purchases(spark, root).select("store_id", "total_amount", "timestamp")
    )
    return windowed_sum(sales, "event_time", duration, slide=slide, keep_start=True)


# --- daily figures ----------------------------------------------------------

STORE_REVENUE_DAILY_SQL = f"""
SELECT store_id, CAST(event_time AS DATE) AS day,
       sum(CAST(total_amount AS DOUBLE)) AS revenue,
       count(*) AS sales,
       sum(CAST(total_amount AS DOUBLE)) / count(*) AS avg_sale
FROM {TIMED_SALES_DUCKDB}
GROUP BY 1, 2
"""


def daily_store_revenue(purchases: DataFrame) -> DataFrame:
    """Revenue (as double), sale count and average sale per store and UTC day."""
    sales = with_event_time(purchases.select("store_id", "total_amount", "timestamp"))
    return (
        sales.groupBy("store_id", F.to_date("event_time").alias("day"))
        .agg(
            F.sum(F.col("total_amount").cast("double")).alias("revenue"),
            F.count(F.lit(1)).alias("sales"),
        )
        .withColumn("avg_sale", F.col("revenue") / F.col("sales"))
    )


def store_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, sale count and average sale per store and UTC event day."""
    return daily_store_revenue(_purchases(spark, root))


STORE_REVENUE_SHARE_DAILY_SQL = f"""
SELECT day, store_id, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY day) = 0 THEN NULL
            ELSE revenue / sum(revenue) OVER (PARTITION BY day) END AS share
FROM (SELECT CAST(event_time AS DATE) AS day, store_id,
             sum(CAST(total_amount AS DOUBLE)) AS revenue
      FROM {TIMED_SALES_DUCKDB} GROUP BY 1, 2) AS d
"""


def store_revenue_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each store's share of the day's revenue over all stores.

    The day total is a window over the per-store daily rows, so a day's
    partition holds one row per store that sold that day, however many sales
    there were.
    """
    daily = daily_store_revenue(_purchases(spark, root)).select("day", "store_id", "revenue")
    day_total = F.sum("revenue").over(Window.partitionBy("day"))
    return daily.withColumn(
        "share", F.when(day_total != 0, F.col("revenue") / day_total)
    )


TOP_STORES_DAILY_SQL = f"""
SELECT day, rank, store_id, revenue FROM (
  SELECT day, store_id, revenue,
         row_number() OVER (PARTITION BY day ORDER BY revenue DESC, store_id ASC) AS rank
  FROM (SELECT CAST(event_time AS DATE) AS day, store_id,
               sum(CAST(total_amount AS DOUBLE)) AS revenue
        FROM {TIMED_SALES_DUCKDB} GROUP BY 1, 2) AS d) AS r
WHERE rank <= 10
"""


def top_stores_daily(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` highest-revenue stores of each day, ties by store id."""
    daily = daily_store_revenue(_purchases(spark, root))
    order = Window.partitionBy("day").orderBy(F.desc("revenue"), F.asc("store_id"))
    return (
        daily.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top_n)
        .select("day", "rank", "store_id", "revenue")
    )


STORE_HOURLY_RANK_SQL = f"""
SELECT window_end, store_id, revenue,
       CAST(dense_rank() OVER (PARTITION BY window_end ORDER BY revenue DESC) AS INTEGER) AS dense_rank
FROM (SELECT date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, store_id,
             sum(CAST(total_amount AS DOUBLE)) AS revenue
      FROM {TIMED_SALES_DUCKDB} GROUP BY 1, 2) AS h
"""


def store_hourly_rank(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of stores by revenue within every event-time hour."""
    sales = with_event_time(
        _purchases(spark, root).select("store_id", "total_amount", "timestamp")
    )
    hourly = sales.groupBy(
        F.window("event_time", "1 hour").end.alias("window_end"), "store_id"
    ).agg(F.sum(F.col("total_amount").cast("double")).alias("revenue"))
    order = Window.partitionBy("window_end").orderBy(F.desc("revenue"))
    return hourly.withColumn("dense_rank", F.dense_rank().over(order))


STORE_RUNNING_REVENUE_SQL = f"""
SELECT store_id, window_end, total_revenue,
       sum(CAST(total_revenue AS DOUBLE)) OVER (
         PARTITION BY store_id, CAST(window_end - INTERVAL 1 MINUTE AS DATE)
         ORDER BY window_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM ({STORE_REVENUE_SQL}) AS m
"""


def store_running_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative revenue of each store through its day, minute by minute.

    The window is partitioned by store and day, so one partition holds at
    most the 1,440 minutes of a day even for the busiest store.
    """
    minutes = store_revenue(spark, root)
    day = F.to_date(F.col("window_end") - F.expr("INTERVAL 1 MINUTE"))
    running = (
        Window.partitionBy("store_id", "day")
        .orderBy("window_end")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        minutes.withColumn("day", day)
        .withColumn(
            "running_revenue", F.sum(F.col("total_revenue").cast("double")).over(running)
        )
        .drop("day")
    )


# --- JSON messages for the revenue topic -------------------------------------

def revenue_message_value(
    store_col: str = "store_id", end_col: str = "window_end", revenue_col: str = "total_revenue"
):
    """One JSON object per revenue row, null fields written as ``null``.

    ``window_end`` is rendered as ``yyyy-MM-dd HH:mm:ss`` text and the float
    revenue as the shortest number that reads back to the same float.
    """
    return F.to_json(
        F.struct(
            F.col(store_col).alias("store_id"),
            F.date_format(end_col, "yyyy-MM-dd HH:mm:ss").alias("window_end"),
            F.col(revenue_col).alias("total_revenue"),
        ),
        {"ignoreNullFields": "false"},
    )


def revenue_json(spark: SparkSession, root: str) -> DataFrame:
    """Minute revenue rows rendered as revenue-topic JSON values."""
    return store_revenue(spark, root).select(
        "store_id", "window_end", revenue_message_value().alias("value")
    )


# --- channels ---------------------------------------------------------------

CHANNEL_REVENUE_DAILY_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, channel, schema_id,
       sum(CAST(total_amount AS DOUBLE)) AS revenue, count(*) AS sales
FROM {TIMED_SALES_DUCKDB}
GROUP BY 1, 2, 3
"""


def channel_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per sales channel and schema id; no channel is a group."""
    sales = with_event_time(
        _purchases(spark, root).select("channel", "schema_id", "total_amount", "timestamp")
    )
    return sales.groupBy(
        F.to_date("event_time").alias("day"), "channel", "schema_id"
    ).agg(
        F.sum(F.col("total_amount").cast("double")).alias("revenue"),
        F.count(F.lit(1)).alias("sales"),
    )


CHANNEL_HOUR_CUBE_SQL = f"""
SELECT channel, CAST(hour(event_time) AS INTEGER) AS hour,
       grouping(channel) = 1 AS channel_total, grouping(hour(event_time)) = 1 AS hour_total,
       sum(CAST(total_amount AS DOUBLE)) AS revenue, count(*) AS sales
FROM {TIMED_SALES_DUCKDB}
GROUP BY CUBE (channel, hour(event_time))
"""


def channel_hour_cube(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and sales over channel x hour of day, with subtotals and total.

    ``channel_total`` and ``hour_total`` come from ``grouping``, so a sale
    without a channel stays distinguishable from the channel subtotal.
    """
    sales = with_event_time(
        _purchases(spark, root).select("channel", "total_amount", "timestamp")
    ).withColumn("hour", F.hour("event_time"))
    return sales.cube("channel", "hour").agg(
        (F.grouping("channel") == 1).alias("channel_total"),
        (F.grouping("hour") == 1).alias("hour_total"),
        F.sum(F.col("total_amount").cast("double")).alias("revenue"),
        F.count(F.lit(1)).alias("sales"),
    ).select("channel", "hour", "channel_total", "hour_total", "revenue", "sales")


# --- refunds --------------------------------------------------------------------

REFUND_RATE_DAILY_SQL = f"""
SELECT store_id, CAST(event_time AS DATE) AS day, count(*) AS sales,
       count(*) FILTER (WHERE total_amount < 0) AS refunds,
       count(*) FILTER (WHERE total_amount < 0) / count(*) AS refund_rate,
       coalesce(sum(CAST(total_amount AS DOUBLE)) FILTER (WHERE total_amount < 0), 0) AS refund_amount
FROM {TIMED_SALES_DUCKDB}
GROUP BY 1, 2
"""


def refund_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per store and UTC event day, the share of sales with a negative total
    and the sum of those totals, to spot stores with unusual refunds."""
    sales = with_event_time(_purchases(spark, root).select("store_id", "total_amount", "timestamp"))
    refund = F.when(F.col("total_amount") < 0, F.col("total_amount").cast("double"))
    return (
        sales.groupBy("store_id", F.to_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count(refund).alias("refunds"),
            F.coalesce(F.sum(refund), F.lit(0.0)).alias("refund_amount"),
        )
        .select(
            "store_id", "day", "sales", "refunds",
            (F.col("refunds") / F.col("sales")).alias("refund_rate"), "refund_amount",
        )
    )


# --- one row per store and day -------------------------------------------------

STORE_DAILY_SCORECARD_SQL = f"""
SELECT store_id, CAST(event_time AS DATE) AS day,
       sum(CAST(total_amount AS DOUBLE)) AS revenue, count(*) AS sales,
       count(DISTINCT user_id) AS buyers,
       avg(len(items)) AS avg_lines,
       count(*) FILTER (WHERE total_amount < 0) AS refunds,
       coalesce(sum(CAST(total_amount AS DOUBLE)) FILTER (WHERE total_amount < 0), 0) AS refund_amount,
       count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(event_time) > 10000000)
         / count(*) AS late_share
FROM {TIMED_SALES_DUCKDB}
GROUP BY 1, 2
"""


def store_daily_scorecard(spark: SparkSession, root: str, late_seconds: int = 10) -> DataFrame:
    """Per store and UTC event day: revenue, sales, distinct buyers, average
    basket lines, refunds (sales with a negative total) and the share of
    sales that reached the broker more than ``late_seconds`` after their
    event time.  One aggregation over the archive, reduced map-side."""
    sales = with_event_time(
        _purchases(spark, root).select(
            "store_id", "user_id", "total_amount", "items", "ingest_time", "timestamp"
        )
    )
    amount = F.col("total_amount").cast("double")
    delay = F.unix_micros("ingest_time") - F.unix_micros(F.col("event_time").cast("timestamp"))
    return sales.groupBy("store_id", F.to_date("event_time").alias("day")).agg(
        F.sum(amount).alias("revenue"),
        F.count(F.lit(1)).alias("sales"),
        F.count_distinct("user_id").alias("buyers"),
        F.avg(F.size("items")).alias("avg_lines"),
        F.count(F.when(F.col("total_amount") < 0, 1)).alias("refunds"),
        F.coalesce(F.sum(F.when(F.col("total_amount") < 0, amount)), F.lit(0.0)).alias("refund_amount"),
        (F.count(F.when(delay > late_seconds * 1_000_000, 1)) / F.count(F.lit(1))).alias("late_share"),
    )
