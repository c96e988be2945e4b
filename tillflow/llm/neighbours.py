"""Nearest vectors by cosine, with multi-probe hashing.

Each table hashes a vector by a few random projections, cut into intervals
(p-stable hashing); their combination is a bucket.  Where a neighbour of a
query falls follows from the query's own projections, so the query visits
buckets in order of that chance until it adds up to the target.  Vectors and
visits meet bucket by bucket in blocks of bounded size, each query keeps its
nearest of every block by exact cosine, and the tables' finds are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.stored import stored

TABLES = 2
PROJECTIONS = 3
# Ends of a projection's intervals, in standard deviations.
CUTS = (-0.8, 0.0, 0.8)
# A neighbour with this cosine is found with the target chance; nearer ones
# are found more often.
NEIGHBOUR_COSINE = 0.3
TARGET_RECALL = 0.97
# Vectors, and queries, that meet in one block.
BLOCK = 10_000

_BUCKETS = list(product(range(len(CUTS) + 1), repeat=PROJECTIONS))


def projections(vectors: np.ndarray) -> np.ndarray:
    """Projections of unit vectors: table, vector, projection."""
    axes = np.random.default_rng(17).standard_normal((TABLES, vectors.shape[1], PROJECTIONS))
    shifts = np.random.default_rng(18).uniform(-0.3, 0.3, (TABLES, 1, PROJECTIONS))
    return vectors @ axes + shifts


def buckets_of(places: np.ndarray) -> np.ndarray:
    """Bucket number of each vector in each table."""
    levels = np.searchsorted(CUTS, places, side="right")
    return levels @ (len(CUTS) + 1) ** np.arange(PROJECTIONS)[::-1]


def visited(places: np.ndarray, counts: np.ndarray, k: int, cosine: float, recall: float) -> list[np.ndarray]:
    """Buckets that each query visits in one table, likeliest first.

    ``counts`` has the vectors of each bucket.  Besides reaching the chance of
    a hit, the visits must offer more than ``k`` vectors, if there are so many.
    """
    spread = sqrt(1 - cosine**2)
    normal = np.vectorize(lambda x: 0.5 * (1 + erf(x / sqrt(2))))
    below = [normal((cut - cosine * places) / spread) for cut in CUTS]
    chance = np.diff(np.stack([np.zeros_like(places), *below, np.ones_like(places)], axis=-1), axis=-1)
    total = np.ones((len(places), len(_BUCKETS)))
    for i in range(PROJECTIONS):
        total *= chance[:, i, [b[i] for b in _BUCKETS]]
    order = np.argsort(-total, axis=1)
    reached = np.cumsum(np.take_along_axis(total, order, axis=1), axis=1)
    offered = np.cumsum(counts[order], axis=1)
    found = []
    for row, chances, vectors in zip(order, reached, offered):
        last = max(np.searchsorted(chances, recall), np.searchsorted(vectors, k + 1))
        visits = row[: last + 1]
        found.append(visits[counts[visits] > 0])
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nearest_in_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` nearest vectors of a block, but for its own id."""
    ids = vectors.column("id").to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], _matrix(vectors.column("vector").combine_chunks())[order]
    names, wanted = queries.column("id").to_numpy(), _matrix(queries.column("vector").combine_chunks())
    units, lengths = _unit(rows), np.linalg.norm(rows, axis=1)
    found = []
    for start in range(0, len(names), 256):
        part = wanted[start : start + 256]
        near = np.round(_unit(part) @ units.T, 12)
        near[names[start : start + 256, None] == ids[None, :]] = -np.inf
        most = min(k, len(ids))
        least = np.partition(near, len(ids) - most, axis=1)[:, len(ids) - most]
        for i, limit in enumerate(least):
            above, level = np.flatnonzero(near[i] > limit), np.flatnonzero(near[i] == limit)
            best = np.concatenate([above, level[: most - len(above)]])  # the smallest ids of equals
            best = best[np.isfinite(near[i, best])]
            exact = (rows[best] * part[i]).sum(axis=1) / (lengths[best] * np.linalg.norm(part[i]))
            found.append((np.full(len(best), names[start + i]), ids[best], exact))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table({"query_id": columns[0].astype(np.int64), "vec_id": columns[1].astype(np.int64), "score": columns[2]})


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    k: int,
    id: str = "vec_id",
    vector: str = "embedding",
    cosine: float = NEIGHBOUR_COSINE,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """The ``k`` nearest rows of every row that meets ``is_query``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    cosine in double precision; equal scores rank by id.  Rows with a null id,
    and vectors that are null or zero, hold a null or non-finite number, or
    have another length than most, take no part.  An id that repeats counts
    once, with its smallest vector.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.filter(F.col(id).isNotNull() & finite & F.exists(values, lambda x: x != 0))
    size = valid.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    valid = valid.filter(F.size(vector) == (size.n if size else 0))
    one = valid.groupBy(F.col(id).cast("long").alias("id")).agg(F.min(values).alias("vector"), F.max(is_query).alias("asks"))
    placed = T.StructType([*one.schema.fields, T.StructField("buckets", T.ArrayType(T.LongType()))])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = buckets_of(projections(_unit(_matrix(batch.column(1))))).T if batch.num_rows else []
            column = pa.array(list(found), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=placed.names)

    rows = stored(one.mapInArrow(place, placed), "vectors")
    entries = rows.select("id", "vector", F.posexplode("buckets").alias("tab", "bucket"))
    counts = np.zeros((TABLES, len(_BUCKETS)), np.int64)
    for r in entries.groupBy("tab", "bucket").count().collect():
        counts[r.tab, r.bucket] = r["count"]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            places = projections(_unit(_matrix(batch.column(1))))
            for number, table in enumerate(places):
                visits = visited(table, counts[number], k, cosine, 1 - (1 - recall) ** (1 / TABLES))
                at = pa.array(np.repeat(np.arange(len(visits)), list(map(len, visits))))
                ids, asked = batch.column(0).take(at), batch.column(1).take(at)
                columns = [ids, asked, pa.array(np.full(len(at), number, np.int32)), pa.array(np.concatenate(visits))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "tab", "bucket"])

    asked = rows.filter("asks").select("id", "vector")
    visits = stored(asked.mapInArrow(visit, "id long, vector array<double>, tab int, bucket long"), "visits")

    # Large buckets are cut into blocks on both sides; every pair of blocks meets.
    busy = visits.groupBy("tab", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("_q"))
    full = entries.groupBy("tab", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("_v"))
    parts = F.broadcast(busy.join(full, ["tab", "bucket"]))  # at most one row a bucket
    keys = ["tab", "bucket", "part_v", "part_q"]

    def block(of: str):
        return F.pmod(F.xxhash64("id"), F.col(of)).cast("int")

    def every(of: str):
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    left = visits.join(parts, ["tab", "bucket"]).select(
        "id", "vector", "tab", "bucket", every("_v").alias("part_v"), block("_q").alias("part_q")
    )
    right = entries.join(parts, ["tab", "bucket"]).select(
        "id", "vector", "tab", "bucket", block("_v").alias("part_v"), every("_q").alias("part_q")
    )

    def meet(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return nearest_in_block(queries, candidates, k)

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, "query_id long, vec_id long, score double")
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
