"""Recommendations and return forecasts, on held-out outcomes and made-up tastes."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd

from tillflow.plans import buyer_models
from tillflow.schemas import PURCHASE_EVENTS_DDL


def test_recommendations_are_new_ranked_and_complete(spark, small_dir):
    got = defaultdict(list)
    for r in buyer_models.buyer_item_recommendations(spark, small_dir).collect():
        got[r.user_id].append((r.rank, r.item_id, r.score))
    archive = pd.read_parquet(f"{small_dir}/purchase_events.parquet")
    bought = defaultdict(set)
    for user, items in zip(archive["user_id"], archive["items"]):
        bought[user] |= {x["item_id"] for x in items}
    everything = set().union(*bought.values())
    assert got.keys() == {u for u, own in bought.items() if own and own != everything}
    for user, rows in got.items():
        rows.sort()
        names = [name for _, name, _ in rows]
        assert [rank for rank, _, _ in rows] == list(range(1, min(10, len(everything - bought[user])) + 1))
        assert len(set(names)) == len(names) and set(names) <= everything - bought[user]
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))


def _tastes(spark):
    # Made-up buyers of two groups, each with its own twelve items; everyone lacks some,
    # but for one who has bought all.
    rows = []
    for buyer in range(40):
        group = "ab"[buyer % 2]
        for k in range(12):
            if (buyer // 2 + k) % 4:
                rows.append((f"{group}{buyer}", f"{group}-item{k}"))
    rows += [("all", f"{g}-item{k}") for g in "ab" for k in range(12)]
    line = [(str(i), u, "s", "2024-01-02 00:00:00", 1.0, [(item, 1.0, 1), None], 1, None, 0, i, dt.datetime(2024, 1, 2))
            for i, (u, item) in enumerate(rows)]
    return spark.createDataFrame(line, PURCHASE_EVENTS_DDL)


def test_recommendations_follow_the_buyers_taste(spark):
    sales = _tastes(spark)
    got = buyer_models.recommend_items(sales, top=3).collect()
    assert len({r.user_id for r in got}) == 40
    assert all(r.item_id[0] == r.user_id[0] for r in got)
    split = buyer_models.recommend_items(sales, top=3, item_block=5).collect()
    assert {(r.user_id, r.item_id) for r in split} == {(r.user_id, r.item_id) for r in got}


def test_no_sales_no_recommendations(spark):
    assert buyer_models.recommend_items(_tastes(spark).where("false")).isEmpty()


def _outcomes(folder, as_of):
    archive = pd.read_parquet(f"{folder}/purchase_events.parquet")
    fits = archive["timestamp"].str.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
    archive["at"] = pd.to_datetime(archive["timestamp"].where(fits), errors="coerce")
    now = pd.Timestamp(as_of)
    delivered = pd.to_datetime(archive["ingest_time"], utc=True).dt.tz_localize(None)
    known = archive[(archive["at"] < now) & (delivered < now)]
    later = archive[(archive["at"] >= now) & (archive["at"] < now + pd.Timedelta(days=7))]
    back = set(later["user_id"])
    return {u: float(u in back) for u in known["user_id"].unique()}


def test_return_forecast_beats_the_average(spark, data_dir):
    for size in ("sf0.01", "sf0.1"):
        want = _outcomes(f"{data_dir}/{size}", "2024-01-25 00:00:00")
        got = {r.user_id: r.return_probability for r in buyer_models.buyer_return_forecast(spark, f"{data_dir}/{size}").collect()}
        assert got.keys() == want.keys()
        share = sum(want.values()) / len(want)
        error = sum((got[u] - y) ** 2 for u, y in want.items()) / len(want)
        assert error <= 0.75 * share * (1 - share)


def test_return_forecast_reads_nothing_later(spark, small_dir):
    archive = spark.read.parquet(f"{small_dir}/purchase_events.parquet")
    as_of = "2024-01-20 00:00:00"
    past = archive.where(f"ingest_time < timestamp'{as_of}'").where(f"timestamp < '{as_of}'")
    a = {r[0]: round(r[1], 9) for r in buyer_models.forecast_returns(archive, as_of).collect()}
    b = {r[0]: round(r[1], 9) for r in buyer_models.forecast_returns(past, as_of).collect()}
    assert a == b
    assert buyer_models.forecast_returns(archive.where("false"), as_of).isEmpty()
