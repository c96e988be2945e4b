"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.stored import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node next to it."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    others = edges.join(least, "a").filter("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return others.unionAll(least.select("a", F.col("root").alias("b")))


def component_roots(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node of each connected node's component: ``node``, ``root``.

    Roots themselves have no row.  Nodes are integers; null ends and loops are
    ignored, edges may repeat and run either way.  Rounds of two joins make
    every edge end in its root; their number grows with the logarithm of the
    component's size.  A node's edges are never gathered in one place.
    """
    high, low = F.greatest(a, b), F.least(a, b)
    known = edges.filter(F.col(a) != F.col(b)).select(high.alias("a"), low.alias("b")).distinct()
    before, current = None, stored(known, "edges")
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        current = stored(_small_star(_large_star(current).distinct()).distinct(), "edges")
