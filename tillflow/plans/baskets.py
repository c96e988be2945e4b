"""Item-level jobs over the basket lines of archived sales.

A line is one element of ``items``; the same item may appear twice in a
basket.  Line revenue is ``price * quantity`` in double precision and is
unrelated to the sale's stated total.  Basket mining works on distinct
records (copies of one delivery are one basket) and on the distinct item
ids of each basket.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.event_time import event_time_ntz
from tillflow.plans.quality import distinct_records
from tillflow.plans.revenue import TIMED_SALES_DUCKDB
from tillflow.sources.tables import read_table


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchase_events")


def _line_revenue(line: str = "line"):
    return F.col(f"{line}.price").cast("double") * F.col(f"{line}.quantity")


ITEM_REVENUE_DAILY_SQL = f"""
SELECT l.item_id, CAST(event_time AS DATE) AS day, sum(l.quantity) AS units,
       count(*) AS lines, sum(CAST(l.price AS DOUBLE) * l.quantity) AS line_revenue
FROM (SELECT event_time, unnest(items) AS l FROM {TIMED_SALES_DUCKDB})
GROUP BY 1, 2
"""


def item_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Units, lines and line revenue per item and UTC event day."""
    lines = (
        _purchases(spark, root)
        .select(event_time_ntz("timestamp").alias("event_time"), F.explode("items").alias("line"))
        .where(F.col("event_time").isNotNull())
    )
    return lines.groupBy(
        F.col("line.item_id").alias("item_id"), F.to_date("event_time").alias("day")
    ).agg(
        F.sum(F.col("line.quantity").cast("long")).alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(_line_revenue()).alias("line_revenue"),
    )


TOP_ITEMS_PER_STORE_SQL = """
SELECT store_id, rank, item_id, units FROM (
  SELECT store_id, item_id, units,
         row_number() OVER (PARTITION BY store_id ORDER BY units DESC, item_id ASC) AS rank
  FROM (SELECT store_id, l.item_id, sum(l.quantity) AS units
        FROM (SELECT store_id, unnest(items) AS l FROM purchase_events) GROUP BY 1, 2))
WHERE rank <= 5
"""


def top_items_per_store(spark: SparkSession, root: str, top_n: int = 5) -> DataFrame:
    """The ``top_n`` items by units sold in each store, ties by item id.

    Units are summed per (store, item) before ranking, so the ranking
    window sees one row per item a store sold.
    """
    lines = _purchases(spark, root).select("store_id", F.explode("items").alias("line"))
    units = lines.groupBy("store_id", F.col("line.item_id").alias("item_id")).agg(
        F.sum(F.col("line.quantity").cast("long")).alias("units")
    )
    order = Window.partitionBy("store_id").orderBy(F.desc("units"), F.asc("item_id"))
    return (
        units.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top_n)
        .select("store_id", "rank", "item_id", "units")
    )


BASKET_TOTAL_MISMATCH_SQL = """
SELECT "partition", "offset", transaction_id, total_amount, line_sum,
       CAST(total_amount AS DOUBLE) - line_sum AS diff
FROM (SELECT DISTINCT "partition", "offset", transaction_id, total_amount,
             coalesce(list_reduce(list_prepend(0.0::DOUBLE,
                 list_transform(items, lambda x: CAST(x.price AS DOUBLE) * x.quantity)),
                 lambda a, b: a + b), 0.0) AS line_sum
      FROM purchase_events)
WHERE abs(CAST(total_amount AS DOUBLE) - line_sum) > 0.01
"""


def basket_total_mismatch(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    """Sales whose stated total differs from the sum of their lines.

    Copies of a record agree everywhere, so the filter runs first and only
    mismatching rows are shuffled to drop copies.
    """
    line_sum = F.aggregate(
        "items",
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x["price"].cast("double") * x["quantity"],
    )
    mismatched = (
        _purchases(spark, root)
        .select("partition", "offset", "transaction_id", "total_amount", line_sum.alias("line_sum"))
        .withColumn("diff", F.col("total_amount").cast("double") - F.col("line_sum"))
        .where(F.abs("diff") > tolerance)
    )
    return distinct_records(mismatched).select(
        "partition", "offset", "transaction_id", "total_amount", "line_sum", "diff"
    )


BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT store_id, CAST(len(items) AS INTEGER) AS lines, count(*) AS sales,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS share
FROM purchase_events GROUP BY 1, 2
"""


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Sales per store and number of basket lines, with the store's share."""
    sizes = (
        _purchases(spark, root)
        .groupBy("store_id", F.size("items").alias("lines"))
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    store_total = F.sum("sales").over(Window.partitionBy("store_id"))
    return sizes.withColumn("share", F.col("sales") / store_total)


QUANTITY_OUTLIERS_SQL = """
SELECT "partition", "offset", CAST(line_no AS INTEGER) AS line_no, store_id,
       items[line_no].item_id AS item_id, items[line_no].price AS price,
       items[line_no].quantity AS quantity
FROM (SELECT DISTINCT "partition", "offset", store_id, items FROM purchase_events) AS r,
     range(1, len(r.items) + 1) AS g(line_no)
WHERE items[line_no].quantity <= 0 OR items[line_no].quantity >= 100
"""


def quantity_outliers(
    spark: SparkSession, root: str, low: int = 0, high: int = 100
) -> DataFrame:
    """Lines with quantity at most ``low`` or at least ``high``.

    Lines are filtered before copies of a record are dropped, so only the
    outlying lines are shuffled.
    """
    lines = _purchases(spark, root).select(
        "partition", "offset", "store_id", F.posexplode("items").alias("pos", "line")
    )
    outliers = lines.where(
        (F.col("line.quantity") <= low) | (F.col("line.quantity") >= high)
    ).dropDuplicates(["partition", "offset", "pos"])
    return outliers.select(
        "partition",
        "offset",
        (F.col("pos") + 1).alias("line_no"),
        "store_id",
        F.col("line.item_id").alias("item_id"),
        F.col("line.price").alias("price"),
        F.col("line.quantity").alias("quantity"),
    )


ITEM_PRICE_PERIODS_SQL = f"""
WITH l AS (SELECT l.item_id, event_time, l.price
           FROM (SELECT event_time, unnest(items) AS l FROM {TIMED_SALES_DUCKDB})),
c AS (SELECT item_id, event_time, price, count(*) AS n FROM l GROUP BY 1, 2, 3),
f AS (SELECT *, CASE WHEN lag(price) OVER w IS DISTINCT FROM price THEN 1 ELSE 0 END AS starts
      FROM c WINDOW w AS (PARTITION BY item_id ORDER BY event_time, price)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY item_id ORDER BY event_time, price
                                  ROWS UNBOUNDED PRECEDING) AS run FROM f),
p AS (SELECT item_id, run, min(event_time) AS valid_from, any_value(price) AS price,
             sum(n) AS lines FROM r GROUP BY 1, 2)
SELECT item_id, valid_from, price,
       lead(valid_from) OVER (PARTITION BY item_id ORDER BY run) AS valid_to, lines
FROM p
"""


def item_price_periods(spark: SparkSession, root: str) -> DataFrame:
    """Price history per item: maximal runs of one price in event-time order.

    Lines are first counted per (item, event time, price): the ordered scan
    then sees at most one row per distinct second and price of an item,
    however many lines a popular item has.
    """
    lines = (
        _purchases(spark, root)
        .select(event_time_ntz("timestamp").alias("event_time"), F.explode("items").alias("line"))
        .where(F.col("event_time").isNotNull())
        .select(F.col("line.item_id").alias("item_id"), "event_time", F.col("line.price").alias("price"))
    )
    counted = lines.groupBy("item_id", "event_time", "price").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("item_id").orderBy("event_time", "price")
    starts = F.when(
        F.lag("price").over(order).eqNullSafe(F.col("price")), 0
    ).otherwise(1)
    runs = counted.withColumn("_start", starts).withColumn(
        "_run", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    periods = runs.groupBy("item_id", "_run").agg(
        F.min("event_time").alias("valid_from"),
        F.first("price").alias("price"),
        F.sum("n").alias("lines"),
    )
    following = Window.partitionBy("item_id").orderBy("_run")
    return periods.select(
        "item_id",
        "valid_from",
        "price",
        F.lead("valid_from").over(following).alias("valid_to"),
        "lines",
    )


# --- basket mining --------------------------------------------------------------


def basket_item_sets(purchases: DataFrame) -> DataFrame:
    """One basket per delivered record, holding its distinct item ids."""
    records = distinct_records(purchases.select("partition", "offset", "items"))
    return records.select(F.array_distinct(F.col("items.item_id")).alias("items"))


ITEM_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT "partition", "offset", items FROM purchase_events),
s AS (SELECT "partition", "offset", unnest(list_distinct(list_transform(items, lambda x: x.item_id))) AS item
      FROM b)
SELECT a.item AS item_a, c.item AS item_b, count(*) AS baskets
FROM s AS a JOIN s AS c ON a."partition" = c."partition" AND a."offset" = c."offset" AND a.item < c.item
GROUP BY 1, 2 HAVING count(*) >= 5
"""


def item_pair_counts(spark: SparkSession, root: str, min_baskets: int = 5) -> DataFrame:
    """Baskets holding each pair of distinct items, for pairs in at least
    ``min_baskets`` baskets.

    Pairs are generated inside each basket from its own sorted item set
    (quadratic in the basket's item count, never in the number of baskets)
    and counted with a partial aggregate before the shuffle.
    """
    baskets = basket_item_sets(_purchases(spark, root)).select(
        F.array_sort("items").alias("items")
    )
    pairs = baskets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "items",
                    lambda a, i: F.transform(
                        F.slice("items", i + 2, F.greatest(F.size("items") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("item_a"), b.alias("item_b")),
                    ),
                )
            )
        ).alias("pair")
    )
    return (
        pairs.groupBy(F.col("pair.item_a").alias("item_a"), F.col("pair.item_b").alias("item_b"))
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )


def _fpgrowth_model(baskets: DataFrame, min_support: float, min_confidence: float = 0.1):
    """Fit Spark's parallel FP-growth with an exact minimum basket count.

    FP-growth keeps sets with count >= ceil(support * baskets).  The support
    handed over is nudged half a basket below that count so floating-point
    rounding cannot move the cut.
    """
    total = baskets.count()
    min_count = max(1, math.ceil(min_support * total - 1e-9))
    support = (min_count - 0.5) / total if total else 1.0
    # Conditional FP-trees are mined in parallel groups of items; spread them
    # over at least as many partitions as the session has task slots.
    partitions = max(baskets.sparkSession.sparkContext.defaultParallelism, 1)
    model = FPGrowth(
        itemsCol="items", minSupport=support, minConfidence=min_confidence, numPartitions=partitions
    ).fit(baskets)
    return model, total


def frequent_item_sets(purchases: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Item sets contained in at least ``min_support`` of all baskets."""
    model, _ = _fpgrowth_model(basket_item_sets(purchases), min_support)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").alias("support"),
    )


def frequent_itemsets(spark: SparkSession, root: str, min_support: float = 0.001) -> DataFrame:
    """Item sets contained in at least ``min_support`` of all baskets, with their basket counts."""
    return frequent_item_sets(_purchases(spark, root), min_support)


def item_association_rules(
    spark: SparkSession, root: str, min_support: float = 0.001, min_confidence: float = 0.1
) -> DataFrame:
    """Rules ``antecedent -> consequent`` from the frequent item sets.

    Confidence and lift come from FP-growth; ``support`` is the basket count
    of the whole set, looked up from the frequent sets by the sorted item
    list.
    """
    baskets = basket_item_sets(_purchases(spark, root))
    model, _ = _fpgrowth_model(baskets, min_support, min_confidence)
    sets = model.freqItemsets.select(
        F.array_sort("items").alias("_set"), F.col("freq").alias("support")
    )
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.element_at("consequent", 1).alias("consequent"),
        "confidence",
        "lift",
    ).withColumn("_set", F.array_sort(F.array_union("antecedent", F.array("consequent"))))
    return rules.join(sets, "_set").select(
        "antecedent", "consequent", "support", "confidence", "lift"
    )


HEAVY_HITTER_ITEMS_SQL = """
WITH l AS (SELECT unnest(items).item_id AS item_id FROM purchase_events)
SELECT item_id, count(*) AS est_lines FROM l GROUP BY 1
HAVING count(*) >= 0.005 * (SELECT count(*) FROM l)
"""


def heavy_hitter_items(spark: SparkSession, root: str, share: float = 0.005) -> DataFrame:
    """Items making up at least ``share`` of all basket lines, with counts.

    Counts are exact: each task counts its lines per item before the
    shuffle, so the cost is one scan plus one row per item and task.  The
    total number of lines is a scalar subquery over the same counts.
    """
    lines = _purchases(spark, root).select(F.explode("items.item_id").alias("item_id"))
    counts = lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("est_lines"))
    total = counts.agg(F.sum("est_lines")).scalar()
    return counts.where(F.col("est_lines") >= F.lit(share) * total)
