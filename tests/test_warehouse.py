"""Clean sales, the star schema, loss prevention and erasure."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_rows
from tillflow.plans import avro, erasure, loss_prevention, quality, warehouse
from tillflow.session import work_dir
from tillflow.sources.tables import read_table


def test_clean_sales(spark, sf_dir):
    assert_same_rows(warehouse.curate_sales(spark, sf_dir).collect(), duckdb_rows(sf_dir, warehouse.CURATE_SALES_SQL))


def test_every_sale_is_clean_or_quarantined_and_reruns_add_nothing(spark, small_dir):
    folder = work_dir(spark, "clean")
    purchases, settings = read_table(spark, small_dir, "purchase_events"), read_table(spark, small_dir, "store_settings")
    first_half = purchases.where("partition = 0")
    for part in (first_half, purchases, purchases):
        warehouse.load_clean_sales(spark, part, settings, folder)
    clean, bad = warehouse.clean_sales(spark, folder), warehouse.quarantined_sales(spark, folder)
    ids = [r[0] for r in clean.select("transaction_id").union(bad.select("transaction_id")).collect()]
    assert len(ids) == len(set(ids)) == purchases.select("transaction_id").distinct().count()
    for r in bad.collect():
        assert r.reasons and ("no event time" in r.reasons) == (r.event_time is None)
        assert ("unknown store" in r.reasons) == (r.store_id is None)


def test_store_is_matched_exactly_first_then_by_form(spark):
    # Made-up store ids that differ by case, blanks and separator.
    settings = spark.createDataFrame([("store-A", "X"), ("STORE_A", "Y"), ("ΟΔΟΣ", "Z")], "store_id string, city string")
    at = dt.datetime(2024, 1, 2)
    rows = [(str(i), "u", s, "2024-01-02 00:00:00", 1.0, [], 1, None, 0, i, at)
            for i, s in enumerate(["store-A", " store_a\u2003", "οδοσ", "store_B"])]
    from tillflow.schemas import PURCHASE_EVENTS_DDL

    judged = warehouse.judge_sales(spark.createDataFrame(rows, PURCHASE_EVENTS_DDL), settings)
    got = {r.transaction_id: (r.store_id, r.city) for r in judged.collect()}
    assert got == {"0": ("store-A", "X"), "1": ("STORE_A", "Y"), "2": ("ΟΔΟΣ", "Z"), "3": (None, None)}


def test_warehouse_lines(spark, sf_dir):
    lines = warehouse.sales_warehouse(spark, sf_dir).drop("buyer_key", "store_key", "item_key")
    assert_same_rows(lines.collect(), duckdb_rows(sf_dir, warehouse.SALES_WAREHOUSE_SQL))


def test_later_loads_keep_keys_and_add_nothing_twice(spark, small_dir):
    sales = warehouse.curate_sales(spark, small_dir)
    # A line without an item id is made up here: the archive has none.
    nameless = F.transform("items", lambda line: line.withField("item_id", F.lit(None).cast("string")))
    sales = sales.withColumn("items", F.when(F.col("transaction_id") < "1", nameless).otherwise(F.col("items")))
    folder = work_dir(spark, "star")

    def keys(name):
        return {r[1]: r[0] for r in warehouse.warehouse_table(spark, folder, name).collect()}

    warehouse.load_warehouse(spark, sales.where("total_amount < 20"), folder)
    early = {name: keys(name) for name in ("buyer", "store", "item")}
    for _ in range(2):
        warehouse.load_warehouse(spark, sales, folder)
    for name, known in early.items():
        table, now = warehouse.warehouse_table(spark, folder, name), keys(name)
        assert known.items() <= now.items()
        assert table.count() == len(now) == len(set(now.values()))
    assert None in keys("item")
    assert warehouse.warehouse_table(spark, folder, "sales").count() == sales.count()
    lines = sales.select(F.explode("items").alias("x")).where("x IS NOT NULL").count()
    assert warehouse.warehouse_table(spark, folder, "lines").count() == lines
    assert warehouse.described_lines(spark, folder).count() == lines
    days = [r.day for r in warehouse.warehouse_table(spark, folder, "day").collect()]
    assert sorted(days) == sorted({r[0] for r in sales.select(F.to_date("event_time")).distinct().collect()})


def test_suspicious_sales(spark, sf_dir):
    got = loss_prevention.suspicious_sales(spark, sf_dir).collect()
    assert_same_rows(got, duckdb_rows(sf_dir, loss_prevention.SUSPICIOUS_SALES_SQL))
    assert {reason for r in got for reason in r.reasons} == {"closed_store", "two_cities", "refund_without_purchase"}


def test_two_cities_across_blocks(spark):
    # Made-up sales around the end of a six-hour block.
    day = dt.datetime(2024, 1, 5)
    rows = [("u", day + dt.timedelta(minutes=m), c) for m, c in [(345, "A"), (375, "B"), (406, "A"), (800, "A"), (800, "A")]]
    sales = spark.createDataFrame(rows, "user_id string, event_time timestamp_ntz, city string")
    found = loss_prevention.buyers_in_two_cities(sales).collect()
    assert sorted((r.event_time - day).seconds // 60 for r in found) == [345, 375]


def test_erased_buyers_are_gone_and_all_else_stays(spark, small_dir):
    ids, schemas = ["user_1", "user_42"], avro.sale_schemas(spark, small_dir)
    target = work_dir(spark, "erase")
    erased = {tuple(r) for r in erasure.erase_from_tables(spark, small_dir, target, schemas, ids).collect()}
    pattern = re.compile(rb"(user_1|user_42)(?![0-9])")
    decoded = {(r.partition, r.offset): r.user_id for r in avro.decode_avro(spark, small_dir).collect()}
    want = set()
    for name in erasure.SEARCHED_TABLES:
        before, kept = read_table(spark, small_dir, name).collect(), []
        for r in before:
            if name == "purchase_events":
                gone, key = r.user_id in ids, (name, None, r.partition, r.offset, None)
            elif name == "sale_requests":
                gone, key = bool(pattern.search(r.body.encode())), (name, None, None, None, r.request_id)
            else:
                key = (name, r.topic, r.partition, r.offset, None)
                if name == "purchase_records" and (r.partition, r.offset) in decoded:
                    gone = decoded[r.partition, r.offset] in ids
                else:
                    gone = any(pattern.search(v) for v in (r.key or b"", r.value or b""))
            (want.add(key) if gone else kept.append(r))
        after = read_table(spark, target, name)
        assert after.columns == read_table(spark, small_dir, name).columns
        assert sorted(map(repr, after.collect())) == sorted(map(repr, kept))
    assert erased == want and {k[0] for k in want} >= {"purchase_events", "sale_requests", "purchase_records"}
    again = erasure.erase_from_tables(spark, target, work_dir(spark, "erase"), schemas, ids)
    assert again.isEmpty()
    with pytest.raises(ValueError):
        erasure.erase_from_tables(spark, small_dir, target, schemas, [])


def test_canonical_store_ids_are_lowered_letter_by_letter(spark):
    ids = spark.createDataFrame([("ΑΣ",), ("İ-X ",)], "store_id string")
    assert [r[0] for r in ids.select(quality.canonical_store_id()).collect()] == ["ασ", "i_x"]
