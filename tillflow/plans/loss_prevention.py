"""Sales that loss prevention should look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.plans.warehouse import CURATE_SALES_SQL, curate_sales
from tillflow.sources.tables import read_table

TIME_OF_DAY = "^([01][0-9]|2[0-3]):[0-5][0-9]$"

SUSPICIOUS_SALES_SQL = f"""
WITH sale AS MATERIALIZED ({CURATE_SALES_SQL}),
hours AS (SELECT store_id, opens_at AS o, closes_at AS c FROM store_settings
          WHERE regexp_full_match(opens_at, '([01][0-9]|2[0-3]):[0-5][0-9]')
            AND regexp_full_match(closes_at, '([01][0-9]|2[0-3]):[0-5][0-9]')),
judged AS (
    SELECT s.*,
        s.channel = 'store' AND h.o IS NOT NULL AND h.o <> h.c AND NOT CASE WHEN h.o < h.c
            THEN strftime(event_time, '%H:%M') >= h.o AND strftime(event_time, '%H:%M') < h.c
            ELSE strftime(event_time, '%H:%M') >= h.o OR strftime(event_time, '%H:%M') < h.c END AS closed,
        s.channel = 'store' AND EXISTS (
            FROM sale t WHERE t.user_id = s.user_id AND t.channel = 'store' AND t.city <> s.city
                AND t.event_time BETWEEN s.event_time - INTERVAL 30 MINUTE
                                     AND s.event_time + INTERVAL 30 MINUTE) AS apart,
        s.total_amount < 0 AND NOT EXISTS (
            FROM sale t WHERE t.user_id = s.user_id AND t.store_id = s.store_id
                AND t.total_amount > 0 AND t.event_time < s.event_time) AS unbought
    FROM sale s LEFT JOIN hours h USING (store_id))
SELECT transaction_id, user_id, store_id, city, event_time, total_amount, channel,
       list_filter([CASE WHEN closed THEN 'closed_store' END, CASE WHEN apart THEN 'two_cities' END,
                    CASE WHEN unbought THEN 'refund_without_purchase' END], lambda x: x IS NOT NULL) AS reasons
FROM judged WHERE closed OR apart OR unbought
"""


def _closed(opens, closes, time):
    """Whether a store is closed at ``time``; all three are ``HH:mm`` texts,
    which order as times do.  Hours past midnight end before they begin."""
    by_day = (time >= opens) & (time < closes)
    overnight = (time >= opens) | (time < closes)
    stated = opens.rlike(TIME_OF_DAY) & closes.rlike(TIME_OF_DAY)
    return stated & ~F.when(opens < closes, by_day).when(opens > closes, overnight).otherwise(True)


def buyers_in_two_cities(sales: DataFrame, minutes: int = 30, block_hours: int = 6) -> DataFrame:
    """``user_id``, ``event_time`` and ``city`` of sales with another sale of
    the same buyer in a different city at most ``minutes`` away.

    Only distinct seconds and cities count.  A buyer's time is cut into
    blocks, each with the ``minutes`` around it, so that a busy buyer is
    spread over tasks and no window holds more than a block.
    """
    reach, width = minutes * 60, block_hours * 3600
    second = F.unix_seconds(F.col("event_time").cast("timestamp"))
    block = [F.floor((F.col("second") + shift) / width) for shift in (-reach, 0, reach)]
    seen = (
        sales.select("user_id", "event_time", "city").distinct()
        .withColumn("second", second)
        .withColumn("home", block[1])
        .withColumn("block", F.explode(F.array_distinct(F.array(*block))))
    )
    around = Window.partitionBy("user_id", "block").orderBy("second").rangeBetween(-reach, reach)
    return (
        seen.withColumns({"low": F.min("city").over(around), "high": F.max("city").over(around)})
        .where("block = home AND low < high")
        .select("user_id", "event_time", "city")
    )


def find_suspicious(sales: DataFrame, settings: DataFrame) -> DataFrame:
    """Clean ``sales`` with at least one reason to look at them.

    ``closed_store``: rung up in a store outside its opening hours.
    ``two_cities``: one buyer in stores of two cities within half an hour.
    ``refund_without_purchase``: money back in a store where the buyer had
    not bought anything before.
    """
    in_store = F.coalesce(F.col("channel") == "store", F.lit(False))
    hours = settings.select("store_id", "opens_at", "closes_at")
    apart = buyers_in_two_cities(sales.where(in_store)).withColumn("apart", F.lit(True))
    bought = sales.where("total_amount > 0").groupBy("user_id", "store_id").agg(F.min("event_time").alias("first_bought"))
    # Only refunds need their buyer's purchases, so only they are joined to them.
    unbought = (
        sales.where("total_amount < 0").join(bought, ["user_id", "store_id"], "left")
        .where("first_bought IS NULL OR first_bought >= event_time")
        .select("transaction_id", F.lit(True).alias("unbought"))
    )
    time = F.date_format("event_time", "HH:mm")
    reasons = F.array_compact(F.array(
        F.when(in_store & _closed(F.col("opens_at"), F.col("closes_at"), time), "closed_store"),
        F.when(in_store & F.col("apart"), "two_cities"),
        F.when(F.col("unbought"), "refund_without_purchase"),
    ))
    return (
        sales.join(hours, "store_id", "left")
        .join(apart, ["user_id", "event_time", "city"], "left")
        .join(unbought, "transaction_id", "left")
        .withColumn("reasons", reasons)
        .where(F.size("reasons") > 0)
        .select("transaction_id", "user_id", "store_id", "city", "event_time", "total_amount", "channel", "reasons")
    )


def suspicious_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales of the archive that loss prevention should look at, with the reasons."""
    return find_suspicious(curate_sales(spark, root), read_table(spark, root, "store_settings"))
