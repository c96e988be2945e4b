"""What buyers may want next, and whether they come back.

Both models are trained by Spark on the sale archive.  Only the vectors of a
block of items and a handful of coefficients ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.event_time import event_time_ntz
from tillflow.operators.ranking import global_positions
from tillflow.session import checkpointed
from tillflow.sources.tables import read_table

# Items whose vectors one task holds at a time (64 bytes each at 16 factors).
ITEM_BLOCK = 200_000


# --- recommendations -----------------------------------------------------------------


def _best_new_items(low: int, vectors: np.ndarray, top: int):
    """Scores of the items numbered from ``low``, but for those a buyer has."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for buyer, taste, bought in zip(batch["buyer"], batch["features"], batch["bought"]):
                scores = vectors @ np.asarray(taste, np.float64)
                own = np.asarray(bought) - low
                scores[own[(own >= 0) & (own < len(scores))]] = -np.inf
                best = np.argsort(-scores, kind="stable")[:top]
                best = best[np.isfinite(scores[best])]
                found.append(pd.DataFrame({"buyer": buyer, "item": best + low, "score": scores[best]}))
            yield pd.concat(found) if found else pd.DataFrame({"buyer": [], "item": [], "score": []})

    return score


def recommend_items(purchases: DataFrame, top: int = 10, factors: int = 16, item_block: int = ITEM_BLOCK) -> DataFrame:
    """The ``top`` items that each buyer is likeliest to want and has not bought.

    Buyers and items get vectors from alternating least squares over how
    often each buyer bought each item.  Every buyer is then scored against
    all items, block by block, so a buyer who has nearly everything still
    gets what is left.
    """
    lines = purchases.select("user_id", F.explode("items").alias("line")).select("user_id", "line.item_id")
    counts = checkpointed(
        lines.where("user_id IS NOT NULL AND item_id IS NOT NULL").groupBy("user_id", "item_id").agg(F.count("*").alias("times"))
    )
    spark = purchases.sparkSession
    empty = spark.createDataFrame([], "user_id string, rank int, item_id string, score double")
    if counts.isEmpty():
        return empty
    # The training takes whole numbers for buyers and items.
    buyers = checkpointed(global_positions(counts.select("user_id").distinct(), [F.col("user_id")], "buyer"))
    items = checkpointed(global_positions(counts.select("item_id").distinct(), [F.col("item_id")], "item"))
    numbered = checkpointed(
        counts.join(buyers, "user_id").join(items, "item_id")
        .select(F.col("buyer").cast("int"), F.col("item").cast("int"), F.col("times").cast("float"))
    )
    blocks = max(10, spark.sparkContext.defaultParallelism)
    model = ALS(
        rank=factors, maxIter=8, regParam=0.05, alpha=5.0, implicitPrefs=True, seed=7,
        userCol="buyer", itemCol="item", ratingCol="times", numUserBlocks=blocks, numItemBlocks=blocks,
    ).fit(numbered)
    tastes = checkpointed(
        model.userFactors.withColumnRenamed("id", "buyer")
        .join(numbered.groupBy("buyer").agg(F.collect_list("item").alias("bought")), "buyer")
    )
    found = None
    for low in range(1, items.count() + 1, item_block):
        block = model.itemFactors.where(F.col("id").between(low, low + item_block - 1)).orderBy("id").toPandas()
        vectors = np.stack(block["features"]).astype(np.float64)
        part = tastes.mapInPandas(_best_new_items(low, vectors, top), "buyer int, item int, score double")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("buyer").orderBy(F.desc("score"), "item")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .join(buyers, "buyer").join(items, "item").select("user_id", "rank", "item_id", "score")
    )


def buyer_item_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten items for each buyer, learned from what all buyers bought."""
    return recommend_items(read_table(spark, root, "purchase_events"))


# --- return forecast -----------------------------------------------------------------

HABITS = ["last_week", "week_before", "per_day", "days_since", "active_share"]


def buyer_habits(sales: DataFrame, at: str) -> DataFrame:
    """How often and how lately each buyer bought, as known at ``at``.

    ``sales`` has ``user_id``, ``event_time`` and ``ingest_time``.  Rates
    are by day of the time that the archive then covered, so that habits at
    different times compare.
    """
    now = F.lit(at).cast("timestamp_ntz")
    known = sales.where((F.col("event_time") < now) & (F.col("ingest_time") < F.lit(at).cast("timestamp")))
    # The archive starts with its first delivery; stray event times lie before.
    start = known.agg(F.min("ingest_time").cast("timestamp_ntz").alias("start"))
    days = F.timestamp_diff("SECOND", F.col("event_time"), now) / 86400
    counts = known.withColumn("age", days).groupBy("user_id").agg(
        F.count_if(F.col("age") <= 7).alias("week1"),
        F.count_if((F.col("age") > 7) & (F.col("age") <= 14)).alias("week2"),
        F.count("*").alias("sales"),
        F.min("age").alias("days_since"),
        F.count_distinct(F.floor("age")).alias("active_days"),
    )
    first = start.first()["start"]
    covered = F.greatest(F.timestamp_diff("SECOND", F.lit(first).cast("timestamp_ntz"), now) / 86400, F.lit(1.0))
    return counts.select(
        "user_id",
        F.log1p("week1").alias("last_week"),
        F.log1p("week2").alias("week_before"),
        F.log(F.col("sales") / covered).alias("per_day"),
        F.log1p("days_since").alias("days_since"),
        F.least(F.col("active_days") / covered, F.lit(1.0)).alias("active_share"),
    )


def forecast_returns(purchases: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Each buyer's chance of a purchase in the ``days`` from ``as_of`` on.

    The model learns how habits ``days`` earlier led to purchases until
    ``as_of``; nothing that was sold or delivered later is read.  Without
    any earlier habits to learn from, everyone gets one half.
    """
    sales = purchases.select("user_id", "ingest_time", event_time_ntz("timestamp").alias("event_time"))
    known = checkpointed(
        sales.where(F.col("event_time") < F.lit(as_of).cast("timestamp_ntz"))
        .where(F.col("ingest_time") < F.lit(as_of).cast("timestamp"))
        .groupBy("user_id", "event_time").agg(F.min("ingest_time").alias("ingest_time"))
    )
    before = str(pd.Timestamp(as_of) - pd.Timedelta(days=days))
    returned = known.where(F.col("event_time") >= F.lit(before).cast("timestamp_ntz")).select("user_id").distinct()
    vectors = VectorAssembler(inputCols=HABITS, outputCol="habits")
    past = checkpointed(
        buyer_habits(known, before).join(returned.withColumn("label", F.lit(1.0)), "user_id", "left").fillna(0.0, ["label"])
    )
    habits = buyer_habits(known, as_of)
    if past.isEmpty():
        return habits.select("user_id", F.lit(0.5).alias("return_probability"))
    model = LogisticRegression(featuresCol="habits", labelCol="label", regParam=0.001).fit(vectors.transform(past))
    return model.transform(vectors.transform(habits)).select(
        "user_id", vector_to_array("probability")[1].alias("return_probability")
    )


def buyer_return_forecast(spark: SparkSession, root: str, as_of: str = "2024-01-25 00:00:00") -> DataFrame:
    """The chance that each buyer known at ``as_of`` buys again within a week."""
    return forecast_returns(read_table(spark, root, "purchase_events"), as_of)
