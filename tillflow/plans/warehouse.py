"""Clean sales and the star schema that reports read.

``load_clean_sales`` turns the archive of deliveries into one row per sale,
with a real event time and a store that head office knows; sales without
them are set aside with the reasons.  ``load_warehouse`` spreads clean sales
over facts and dimensions.  Both only append what their tables lack, so a
load that was cut off or runs again adds nothing twice.  One load of a
warehouse runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.event_time import event_time_ntz
from tillflow.plans.quality import DEDUP_PURCHASES_SQL, canonical_store_id, first_delivered
from tillflow.plans.revenue import EVENT_TIME_DUCKDB
from tillflow.schemas import ITEM_DDL
from tillflow.session import make_folder, work_dir
from tillflow.sources.tables import read_table

SALE_DDL = (
    "transaction_id string, user_id string, store_id string, city string, "
    f"event_time timestamp_ntz, total_amount float, items array<{ITEM_DDL}>, channel string"
)
SALE_COLUMNS = ["transaction_id", "user_id", "store_id", "city", "event_time", "total_amount", "items", "channel"]

# Every sale with how it was judged; ``timestamp`` and ``sent_store_id`` are as sent.
JUDGED_DDL = f"{SALE_DDL}, timestamp string, sent_store_id string, reasons array<string>, status string"

DIMENSIONS = {
    "buyer": "buyer_key bigint, user_id string",
    "store": "store_key bigint, store_id string, city string",
    "item": "item_key bigint, item_id string",
    "day": "day date, year int, month int, iso_week int, weekday string",
}
FACTS = {
    "sales": (
        "transaction_id string, day date, event_time timestamp_ntz, buyer_key bigint, "
        "store_key bigint, channel string, total_amount float"
    ),
    "lines": (
        "transaction_id string, line_no int, day date, buyer_key bigint, store_key bigint, "
        "item_key bigint, price float, quantity int"
    ),
}


# --- clean sales -------------------------------------------------------------------

CURATE_SALES_SQL = rf"""
WITH sale AS (
    SELECT *, {EVENT_TIME_DUCKDB} AS event_time,
           replace(lower(regexp_replace(store_id, '^\s+|\s+$', '', 'g')), '-', '_') AS form
    FROM ({DEDUP_PURCHASES_SQL})),
store AS (
    SELECT store_id, city,
           replace(lower(regexp_replace(store_id, '^\s+|\s+$', '', 'g')), '-', '_') AS form
    FROM store_settings),
near AS (SELECT form, min(store_id) AS store_id, arg_min(city, store_id) AS city FROM store GROUP BY form)
SELECT s.transaction_id, s.user_id, coalesce(e.store_id, n.store_id) AS store_id,
       CASE WHEN e.store_id IS NULL THEN n.city ELSE e.city END AS city,
       s.event_time, s.total_amount, s.items, s.channel
FROM sale s LEFT JOIN store e ON e.store_id = s.store_id LEFT JOIN near n ON n.form = s.form
WHERE s.event_time IS NOT NULL AND coalesce(e.store_id, n.store_id) IS NOT NULL
"""


def judge_sales(purchases: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per transaction id, from its first delivery, with the
    ``reasons`` that keep it out of reports (none for a clean sale).

    The store is the one in ``settings`` with exactly the id as sent, else
    the first whose id differs only by case, outer blanks or separator.
    """
    sales = first_delivered(purchases).withColumnRenamed("store_id", "sent_store_id")
    store = F.struct("store_id", "city")
    exact = settings.groupBy(F.col("store_id").alias("sent_store_id")).agg(F.min(store).alias("exact"))
    near = settings.groupBy(canonical_store_id().alias("form")).agg(F.min(store).alias("near"))
    known = sales.join(exact, "sent_store_id", "left").join(
        near, canonical_store_id("sent_store_id") == F.col("form"), "left"
    )
    reasons = F.array_compact(F.array(
        F.when(F.col("event_time").isNull(), "no event time"),
        F.when(F.col("store").isNull(), "unknown store"),
    ))
    return (
        known.withColumn("store", F.coalesce("exact", "near"))
        .withColumn("event_time", event_time_ntz("timestamp"))
        .withColumns({"store_id": F.col("store.store_id"), "city": F.col("store.city"), "reasons": reasons})
        .withColumn("status", F.when(F.size("reasons") == 0, "clean").otherwise("quarantined"))
        .select(*SALE_COLUMNS, "timestamp", "sent_store_id", "reasons", "status")
    )


def _stored(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(make_folder(spark, folder))


def load_clean_sales(spark: SparkSession, purchases: DataFrame, settings: DataFrame, folder: str) -> None:
    """Judge the sales that the table in ``folder`` lacks and append them.

    Clean and quarantined sales are one write, so that a lost load leaves
    neither half.  A sale is judged once: later deliveries don't change it.
    """
    known = _stored(spark, folder, JUDGED_DDL).select("transaction_id")
    new = purchases.join(known, "transaction_id", "left_anti")
    judge_sales(new, settings).write.mode("append").partitionBy("status").parquet(folder)


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder, JUDGED_DDL).where("status = 'clean'").select(*SALE_COLUMNS)


def quarantined_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales set aside, as sent, with every reason."""
    return _stored(spark, folder, JUDGED_DDL).where("status = 'quarantined'").drop("status")


def curate_sales(spark: SparkSession, root: str) -> DataFrame:
    """The archive's clean sales: one row each, with event time, store and city."""
    folder = work_dir(spark, "clean-sales")
    load_clean_sales(spark, read_table(spark, root, "purchase_events"), read_table(spark, root, "store_settings"), folder)
    return clean_sales(spark, folder)


# --- star schema -------------------------------------------------------------------

# Line facts with their texts; surrogate keys are free and left out.
SALES_WAREHOUSE_SQL = f"""
SELECT transaction_id, line_no, CAST(event_time AS DATE) AS day, user_id, store_id, city,
       line.item_id AS item_id, line.price AS price, line.quantity AS quantity
FROM (SELECT *, unnest(items) AS line, generate_subscripts(items, 1) AS line_no
      FROM ({CURATE_SALES_SQL}))
WHERE line IS NOT NULL
"""


def _extend(spark: SparkSession, folder: str, name: str, members: DataFrame) -> DataFrame:
    """Give members that dimension ``name`` lacks a key above all present ones;
    return the dimension.

    The first column of ``members`` tells them apart, null being a member
    like any other.
    """
    path, ddl = f"{folder}/{name}", DIMENSIONS[name]
    present = _stored(spark, path, ddl)
    key, label = present.columns[0], members.columns[0]
    last = present.agg(F.max(key)).first()[0]
    new = members.join(present, members[label].eqNullSafe(present[label]), "left_anti")
    number = F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)
    new.select(number.alias(key), *members.columns).write.mode("append").parquet(path)
    return _stored(spark, path, ddl)


def _add_days(spark: SparkSession, folder: str, days: DataFrame) -> None:
    path = f"{folder}/day"
    new = days.join(_stored(spark, path, DIMENSIONS["day"]), "day", "left_anti")
    new.select(
        "day", F.year("day").alias("year"), F.month("day").alias("month"),
        F.weekofyear("day").alias("iso_week"), F.date_format("day", "EEEE").alias("weekday"),
    ).write.mode("append").parquet(path)


def _with_key(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    key, label = dimension.columns[:2]
    looked_up = dimension.select(key, F.col(label).alias("_label"))
    return rows.join(looked_up, rows[label].eqNullSafe(looked_up["_label"])).drop("_label")


def load_warehouse(spark: SparkSession, sales: DataFrame, folder: str) -> None:
    """Add clean ``sales`` to the star schema in ``folder``.

    Dimensions grow first, so every key of a fact is in its dimension even
    if the load stops halfway.  Sale and line facts each look up what they
    already hold: the next load completes whichever is behind.
    """
    sales = sales.withColumn("day", F.to_date("event_time"))
    lines = sales.select(
        "transaction_id", "day", "user_id", "store_id", F.posexplode("items").alias("place", "line")
    ).where("line IS NOT NULL").select(
        "transaction_id", (F.col("place") + 1).alias("line_no"), "day", "user_id", "store_id", "line.*"
    )
    buyers = _extend(spark, folder, "buyer", sales.select("user_id").distinct())
    stores = _extend(spark, folder, "store", sales.groupBy("store_id").agg(F.min("city").alias("city")))
    items = _extend(spark, folder, "item", lines.select("item_id").distinct())
    _add_days(spark, folder, sales.select("day").distinct())

    for name, rows, dimensions in (("sales", sales, [buyers, stores]), ("lines", lines, [buyers, stores, items])):
        path = f"{folder}/{name}"
        present = _stored(spark, path, FACTS[name])
        new = rows.join(present.select("transaction_id").distinct(), "transaction_id", "left_anti")
        for dimension in dimensions:
            new = _with_key(new, dimension)
        new.select(*present.columns).write.mode("append").parquet(path)


def warehouse_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A fact or dimension table of the warehouse in ``folder``."""
    return _stored(spark, f"{folder}/{name}", (DIMENSIONS | FACTS)[name])


def described_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line facts with the texts their keys stand for."""
    lines = warehouse_table(spark, folder, "lines")
    for name in ("buyer", "store", "item"):
        lines = lines.join(warehouse_table(spark, folder, name), f"{name}_key")
    return lines.select(
        "transaction_id", "line_no", "day", "buyer_key", "user_id", "store_key", "store_id", "city",
        "item_key", "item_id", "price", "quantity",
    )


def sales_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the archive's clean sales into a new star schema; return its described basket lines."""
    folder = work_dir(spark, "warehouse")
    load_warehouse(spark, curate_sales(spark, root), folder)
    return described_lines(spark, folder)
