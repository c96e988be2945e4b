"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id: str) -> Column:
    """A third of all ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, most: int, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Different texts with their ``label`` (0 or 1): up to ``most`` of each.

    Only rows that are not held out count.  Ids and texts with both labels are
    left out; copies of a text count once.  The choice follows a hash of the id.
    """
    known = (
        labels.filter(~held_out(id) & F.col(id).isNotNull() & F.col(label).isin(0, 1))
        .groupBy(id)
        .agg(F.min(label).alias("label"), F.max(label).alias("_other"))
        .filter("label = _other")
        .drop("_other")
    )
    order = F.xxhash64(id, F.lit(11))
    chosen = known.filter("label = 1").orderBy(order).limit(most).unionAll(
        known.filter("label = 0").orderBy(order).limit(most)
    )
    texts = docs.select(id, F.coalesce(text, F.lit("")).alias("text"))
    found = texts.join(F.broadcast(chosen), id).groupBy("text").agg(F.min("label").alias("label"), F.max("label").alias("_other"))
    return found.filter("label = _other").drop("_other")
