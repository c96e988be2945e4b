"""Physical plans: one shuffle for the flagship, pruned scans, no Python on
the JVM-only paths."""

from __future__ import annotations

import pytest

from tillflow.plans import ingest, revenue, topics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_revenue_has_one_exchange_and_a_narrow_scan(spark, sf_dir):
    plan = _plan(revenue.store_revenue(spark, sf_dir))
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<store_id:string,timestamp:string,total_amount:float>" in plan
    assert "partial_sum" in plan


@pytest.mark.parametrize(
    "job",
    [revenue.store_revenue, revenue.event_time, revenue.revenue_json, ingest.validate_sales,
     ingest.conform_purchases, topics.uppercase_relay, topics.scan_strings, topics.decode_revenue_json],
)
def test_no_python_stage(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF"):
        assert marker not in plan


def test_string_topic_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(topics.scan_multi_topic(spark, sf_dir))
    assert "PushedFilters: [In(topic," in plan
