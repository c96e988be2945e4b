"""Running a job from the command line."""

from __future__ import annotations

import pytest

from tillflow import cli
from tillflow.plans import revenue
from tillflow.session import work_dir


def test_cli_writes_the_job_result(spark, small_dir):
    out = f"{work_dir(spark, 'cli')}/store_revenue"
    cli.main(["plans.revenue.store_revenue", small_dir, out])
    written = spark.read.parquet(out)
    expected = revenue.store_revenue(spark, small_dir)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_unknown_jobs_are_refused():
    with pytest.raises(ValueError):
        cli.resolve_job("store_revenue")
    with pytest.raises(ValueError):
        cli.resolve_job("plans.revenue.no_such_job")
