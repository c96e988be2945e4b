"""Approximate and mined results against brute-force versions."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pandas as pd
import pytest

from tillflow.plans import baskets, forecast
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module")
def archive(sf_dir):
    return pd.read_parquet(f"{sf_dir}/purchase_events.parquet")


def _baskets(archive):
    records = archive.drop_duplicates(["partition", "offset"])
    return [frozenset(x["item_id"] for x in items) for items in records["items"]]


def test_frequent_itemsets_match_enumeration(spark, sf_dir, archive):
    sets = _baskets(archive)
    min_count = math.ceil(0.001 * len(sets) - 1e-9)
    counts = Counter()
    for s in sets:
        for k in range(1, len(s) + 1):
            counts.update(frozenset(c) for c in itertools.combinations(sorted(s), k))
    want = {tuple(sorted(k)): v for k, v in counts.items() if v >= min_count}
    got = {tuple(r.items): (r.size, r.support) for r in baskets.frequent_itemsets(spark, sf_dir).collect()}
    assert {k: v[1] for k, v in got.items()} == want
    assert all(size == len(k) for k, (size, _) in got.items())


def test_association_rules_follow_from_itemsets(spark, sf_dir, archive):
    sets = _baskets(archive)
    n = len(sets)
    support = Counter()
    for s in sets:
        for k in range(1, len(s) + 1):
            support.update(frozenset(c) for c in itertools.combinations(sorted(s), k))
    min_count = math.ceil(0.001 * n - 1e-9)
    want = {}
    for items, sup in support.items():
        if len(items) < 2 or sup < min_count:
            continue
        for c in items:
            ante = items - {c}
            conf = sup / support[ante]
            if conf >= 0.1:
                want[(tuple(sorted(ante)), c)] = (sup, conf, conf * n / support[frozenset([c])])
    got = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
           for r in baskets.item_association_rules(spark, sf_dir).collect()}
    assert got.keys() == want.keys()
    for k, (sup, conf, lift) in want.items():
        assert got[k][0] == sup
        assert math.isclose(got[k][1], conf) and math.isclose(got[k][2], lift)


def test_heavy_hitters_are_within_bounds(spark, sf_dir, archive):
    lines = Counter(x["item_id"] for items in archive["items"] for x in items)
    total = sum(lines.values())
    got = {r.item_id: r.est_lines for r in baskets.heavy_hitter_items(spark, sf_dir).collect()}
    for item, count in lines.items():
        if count >= 0.005 * total:
            assert item in got
        if count < 0.004 * total:
            assert item not in got
    for item, est in got.items():
        assert abs(est - lines[item]) <= 0.001 * total


def test_forecast_matches_weighted_profile(spark, sf_dir):
    got = forecast.store_revenue_forecast(spark, sf_dir, ).toPandas()
    rows = duckdb_rows(sf_dir, """
        SELECT store_id, CAST(event_time AS DATE) AS day, hour(event_time) AS hour,
               sum(CAST(total_amount AS DOUBLE)) AS revenue
        FROM (SELECT *, CASE WHEN regexp_full_match("timestamp",
                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS event_time FROM purchase_events)
        WHERE event_time IS NOT NULL GROUP BY 1, 2, 3""")
    hist = pd.DataFrame(rows, columns=["store_id", "day", "hour", "revenue"])
    last_day = hist["day"].max()
    store = hist["store_id"].value_counts().index[0]
    mine = hist[hist.store_id == store]
    first = mine["day"].min()
    days = pd.date_range(first, last_day).date
    for hour in (0, 9, 17):
        num = den = 0.0
        for d in days:
            w = 0.8 ** (last_day - d).days
            r = mine[(mine.day == d) & (mine.hour == hour)]["revenue"].sum()
            num += w * r
            den += w
        row = got[(got.store_id == store) & (got.forecast_hour.dt.hour == hour)].iloc[0]
        assert math.isclose(row.forecast_revenue, num / den, rel_tol=1e-9, abs_tol=1e-9)


def test_anomalies_flag_an_injected_spike(spark):
    from pyspark.sql import functions as F
    import datetime as dt

    # Made-up minute revenues: a steady store with one spike at 10:05 on day 20.
    rows = [("S", dt.datetime(2024, 1, d, 10, m + 1), 10.0 + (m % 3)) for d in range(1, 21) for m in range(10)]
    rows.append(("S", dt.datetime(2024, 1, 20, 10, 30), 500.0))
    minutes = spark.createDataFrame(rows, "store_id string, window_end timestamp_ntz, total_revenue double")
    minutes = minutes.withColumn("total_revenue", F.col("total_revenue").cast("float"))
    flagged = forecast.minute_anomalies(minutes).collect()
    assert [r.window_end for r in flagged] == [dt.datetime(2024, 1, 20, 10, 30)]
