"""Run one job from the command line and write its result.

    python -m tillflow plans.revenue.store_revenue /data/sales /data/out/store_revenue

The job is named by its module path under ``tillflow`` and function name;
it is called with the session and the table folder, and the DataFrame it
returns is written to the output folder (Parquet by default).  Under
``spark-submit`` the cluster's settings apply; ``--master`` is only for
local runs.
"""

from __future__ import annotations

import argparse
import importlib

from tillflow.session import build_session


def resolve_job(name: str):
    """The function ``tillflow.<module>.<function>`` for ``<module>.<function>``."""
    module_name, _, function_name = name.rpartition(".")
    if not module_name:
        raise ValueError(f"name a job as <module>.<function>, got {name!r}")
    module = importlib.import_module(f"tillflow.{module_name}")
    job = getattr(module, function_name, None)
    if not callable(job):
        raise ValueError(f"no job {function_name!r} in tillflow.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module path and function, e.g. plans.revenue.store_revenue")
    parser.add_argument("tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--master", default=None, help="Spark master for local runs")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    job = resolve_job(args.job)
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    job(spark, args.tables).write.mode("overwrite").format(args.format).save(args.output)
