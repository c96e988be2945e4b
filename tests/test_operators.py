"""The skew-safe operators against brute force, with tiny buckets so that
bucket edges are crossed all the time."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillflow.operators.ranking import exact_percentiles, global_ntile
from tillflow.operators.sequences import consecutive_pairs, prefix_max_before

_SETTINGS = settings(
    max_examples=5, deadline=None,
    suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture],
)


@_SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 60)), min_size=1, max_size=80))
def test_consecutive_pairs(spark, rows):
    values = sorted(set(rows))
    df = spark.createDataFrame(values, "k string, v long")
    got = sorted((r.k, r.prev, r.cur) for r in consecutive_pairs(df, ["k"], "v", F.col("v").bitwiseAND(-4)).collect())
    want = []
    for key in "abc":
        vs = sorted(v for k, v in values if k == key)
        want += [(key, a, b) for a, b in zip(vs, vs[1:])]
    assert got == sorted(want)


@_SETTINGS
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=80))
def test_prefix_max_before(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "o long, v long")
    out = prefix_max_before(df, ["o"], "v", F.floor(F.col("o") / 3))
    got = {r.o: r.frontier for r in out.collect()}
    assert got == {i: (max(values[:i]) if i else None) for i in range(len(values))}


@_SETTINGS
@given(st.lists(st.integers(0, 20), min_size=1, max_size=90), st.integers(1, 7))
def test_global_ntile(spark, measures, tiles):
    rows = [(f"u{i:03d}", m) for i, m in enumerate(measures)]
    df = spark.createDataFrame(rows, "user_id string, m long")
    out = global_ntile(df, tiles, [F.desc("m"), F.asc("user_id")], "tile", len(rows))
    got = {r.user_id: r.tile for r in out.collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    n = len(order)
    small, extra = divmod(n, tiles)
    want, pos = {}, 0
    for t in range(1, tiles + 1):
        size = small + (1 if t <= extra else 0)
        for user, _ in order[pos:pos + size]:
            want[user] = t
        pos += size
    assert got == want


@_SETTINGS
@given(st.lists(st.tuples(st.sampled_from("xy"), st.floats(-5, 5, allow_nan=False)), min_size=1, max_size=80))
def test_exact_percentiles(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}, resolution=2.0).collect()}
    for g in {g for g, _ in rows}:
        vs = sorted(v for k, v in rows if k == g)
        for name, q in (("p50", 0.5), ("p95", 0.95)):
            assert getattr(out[g], name) == vs[math.ceil(q * len(vs)) - 1]


def test_positions_of_many_rows_are_one_to_n(spark):
    from tillflow.operators.ranking import global_positions

    count = 300_000
    rows = spark.range(count).select("id", F.xxhash64("id").alias("key"))
    placed = global_positions(rows, [F.col("key"), F.col("id")]).agg(
        F.countDistinct("position"), F.min("position"), F.max("position")
    )
    assert tuple(placed.first()) == (count, 1, count)
