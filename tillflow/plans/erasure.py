"""Erase buyers from every table that keeps their sales.

A data-protection request names user ids.  Tables with a user column are
searched by it; where a sale cannot be read (a rejected or cut-off body, a
broken record, free text), any mention of the id counts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.avro_frames import SubjectSchemas, decode_frames
from tillflow.plans.avro import sale_schemas
from tillflow.session import work_dir
from tillflow.sources.tables import read_table, table_path

ERASED_COLUMNS = ["source", "topic", "partition", "offset", "request_id"]
SEARCHED_TABLES = ["purchase_events", "sale_requests", "purchase_records", "text_messages"]


def mentions(column: str, user_ids: Sequence[str]) -> Column:
    """Whether a text or its bytes hold one of the ids, not followed by a
    digit: ``user_1`` is not found in ``user_11``."""
    any_id = "|".join(re.escape(u) for u in user_ids)
    return F.coalesce(F.col(column).cast("string").rlike(f"({any_id})(?![0-9])"), F.lit(False))


def mark_erased(name: str, rows: DataFrame, schemas: SubjectSchemas, user_ids: Sequence[str]) -> DataFrame:
    """All ``rows`` of table ``name``, unchanged, with ``_erased``."""
    named = F.coalesce(F.col("user_id").isin(*user_ids), F.lit(False))
    anywhere = mentions("key", user_ids) | mentions("value", user_ids) if "value" in rows.columns else None
    if name == "purchase_events":
        return rows.withColumn("_erased", named)
    if name == "sale_requests":
        return rows.withColumn("_erased", mentions("body", user_ids))
    if name == "text_messages":
        return rows.withColumn("_erased", anywhere)
    rest = [c for c in rows.columns if c not in ("topic", "partition", "offset")]
    read = decode_frames(rows, schemas, ["user_id"], carry=rest)
    return read.select(*rows.columns, F.when(F.col("reason").isNull(), named).otherwise(anywhere).alias("_erased"))


def erase_from_tables(
    spark: SparkSession, root: str, target: str, schemas: SubjectSchemas, user_ids: Sequence[str]
) -> DataFrame:
    """Write the tables under ``root`` anew under ``target``, without the
    records of ``user_ids``; return one row per erased record.

    Records that stay keep their copies and their bytes.  The tables under
    ``root`` are left alone: swap them once the new ones are complete.
    """
    if not user_ids:
        raise ValueError("no user ids to erase")
    erased = []
    for name in SEARCHED_TABLES:
        marked = mark_erased(name, read_table(spark, root, name), schemas, user_ids)
        marked.where("NOT _erased").drop("_erased").write.parquet(table_path(target, name))
        keys = {"source": F.lit(name), "topic": F.lit(None).cast("string"), "partition": F.lit(None).cast("int"),
                "offset": F.lit(None).cast("bigint"), "request_id": F.lit(None).cast("bigint")}
        keys |= {c: F.col(c) for c in marked.columns if c in keys}
        found = marked.where("_erased").select(*(keys[c].alias(c) for c in ERASED_COLUMNS))
        erased.append(found.distinct())
    return reduce(DataFrame.unionByName, erased)


def erase_buyers(spark: SparkSession, root: str, user_ids: Sequence[str] = ("user_1", "user_42")) -> DataFrame:
    """Erase ``user_ids`` from copies of all sale tables; return what was erased."""
    return erase_from_tables(spark, root, work_dir(spark, "erased"), sale_schemas(spark, root), user_ids)
