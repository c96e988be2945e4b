"""Revenue jobs against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tillflow.plans import quality, revenue
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    ("store_revenue", revenue.STORE_REVENUE_SQL),
    ("store_revenue_hourly", revenue.STORE_REVENUE_HOURLY_SQL),
    ("store_revenue_sliding", revenue.STORE_REVENUE_SLIDING_SQL),
    ("store_revenue_daily", revenue.STORE_REVENUE_DAILY_SQL),
    ("store_revenue_share_daily", revenue.STORE_REVENUE_SHARE_DAILY_SQL),
    ("top_stores_daily", revenue.TOP_STORES_DAILY_SQL),
    ("store_hourly_rank", revenue.STORE_HOURLY_RANK_SQL),
    ("store_running_revenue", revenue.STORE_RUNNING_REVENUE_SQL),
    ("channel_revenue_daily", revenue.CHANNEL_REVENUE_DAILY_SQL),
    ("channel_hour_cube", revenue.CHANNEL_HOUR_CUBE_SQL),
    ("event_time", revenue.EVENT_TIME_SQL),
    ("refund_rate_daily", revenue.REFUND_RATE_DAILY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf_dir, name, sql):
    df = getattr(revenue, name)(spark, sf_dir)
    assert_same_rows(df.collect(), duckdb_rows(sf_dir, sql))


def test_late_window_corrections(spark, sf_dir):
    found = quality.late_window_corrections(spark, sf_dir).collect()
    assert found
    assert_same_rows(found, duckdb_rows(sf_dir, quality.LATE_WINDOW_CORRECTIONS_SQL))


def test_revenue_json_reads_back(spark, sf_dir):
    import json

    import numpy as np

    rows = revenue.revenue_json(spark, sf_dir).collect()
    want = {
        (r[0], r[1].isoformat(sep=" ")): r[2]
        for r in duckdb_rows(sf_dir, revenue.STORE_REVENUE_SQL)
    }
    assert len(rows) == len(want)
    for row in rows:
        doc = json.loads(row.value)
        assert set(doc) == {"store_id", "window_end", "total_revenue"}
        assert doc["store_id"] == row.store_id
        assert doc["window_end"] == row.window_end.isoformat(sep=" ")
        # The JSON number is the shortest text of the float; compare as floats.
        expected = want[(doc["store_id"], doc["window_end"])]
        assert np.float32(doc["total_revenue"]) == np.float32(expected)
