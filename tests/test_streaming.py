"""Streaming jobs: watermark behaviour, restarts and exactly-once sinks."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillflow.operators.windows import with_event_time
from tillflow.schemas import PURCHASE_EVENTS_DDL
from tillflow.session import work_dir
from tillflow.sources.tables import read_table, stream_folder, stream_table
from tillflow.streaming import dedup, relay
from tillflow.streaming import revenue as srev
from tillflow.streaming.runner import ingest_order_chunks, run_available_now, spool_chunks
from tests.oracle import assert_same_rows, duckdb_rows

def test_store_revenue_stream_emits_closed_windows(spark, sf_dir):
    df, report = srev.store_revenue_stream_run(spark, sf_dir)
    assert_same_rows(df.collect(), duckdb_rows(sf_dir, srev.STORE_REVENUE_STREAM_SQL))
    assert report.dropped_by_watermark == 0


def _sales(spark, rows, partition=0):
    data = [
        ("t", "u", store, f"2024-01-01 {hms}", float(amount), [], 1, None, partition, i, dt.datetime(2024, 1, 1))
        for i, (store, hms, amount) in enumerate(rows)
    ]
    return spark.createDataFrame(data, PURCHASE_EVENTS_DDL)


# Made-up sales for the watermark script, one list per step.
WATERMARK_STEPS = [
    [("A", "10:00:00", 10), ("A", "10:00:59", 20), ("B", "10:00:30", 5), ("A", "10:01:00", 7)],
    [("A", "10:01:04", 1)],
    [("A", "10:00:58", 2)],
    [("A", "10:01:05", 3)],
    [("A", "10:00:10", 100)],
    [("A", "10:00:11", 1000), ("A", "10:01:00", 4)],
    [("B", "10:02:05", 9)],
]


@pytest.mark.parametrize("later_partition", [0, 1])
def test_watermark_script(spark, later_partition):
    # One micro-batch per step on one checkpoint; steps after the first may
    # come from another partition, which must not change what is emitted.
    base = work_dir(spark, "watermark-script")
    emitted = []
    for step, rows in enumerate(WATERMARK_STEPS):
        part = 0 if step == 0 else later_partition
        _sales(spark, rows, part).coalesce(1).write.mode("append").parquet(f"{base}/in")
        source = stream_folder(spark, f"{base}/in", PURCHASE_EVENTS_DDL)
        srev.write_revenue(srev.revenue_stream(source), f"{base}/out", f"{base}/cp")
        emitted.append({(r.store_id, r.window_end.strftime("%H:%M"), r.total_revenue)
                        for r in srev.read_revenue(spark, f"{base}/out").collect()})
    assert emitted[2] == set()
    assert emitted[3] == {("A", "10:01", 32.0), ("B", "10:01", 5.0)}
    assert emitted[5] == emitted[3]
    assert emitted[6] == emitted[3] | {("A", "10:02", 15.0)}


def test_watermark_moves_between_batches_not_within(spark):
    # All seven steps in one run, one file per micro-batch: the watermark
    # used to drop rows is the previous batch's, so step 5's late row still
    # lands in the batch that closes the window.
    base = work_dir(spark, "watermark-one-run")
    for rows in WATERMARK_STEPS:
        _sales(spark, rows).coalesce(1).write.mode("append").parquet(f"{base}/in")
    source = stream_folder(spark, f"{base}/in", PURCHASE_EVENTS_DDL, max_files_per_trigger=1)
    report = srev.write_revenue(srev.revenue_stream(source), f"{base}/out", f"{base}/cp")
    out = {(r.store_id, r.window_end.strftime("%H:%M")): r.total_revenue
           for r in srev.read_revenue(spark, f"{base}/out").collect()}
    assert out[("A", "10:01")] == 132.0
    assert report.dropped_by_watermark >= 1


def test_revenue_restart_matches_uninterrupted_run(spark, sf_dir):
    resumed, _ = srev.revenue_in_chunks(spark, sf_dir, chunks=4)
    base = work_dir(spark, "uninterrupted")
    chunked = ingest_order_chunks(read_table(spark, sf_dir, "purchase_events"), "ingest_time", 4)
    events = chunked.where(F.lit(False)).drop("_chunk")
    events.write.parquet(f"{base}/in")
    revenue = srev.revenue_stream(stream_folder(spark, f"{base}/in", PURCHASE_EVENTS_DDL))
    running = revenue.writeStream.format("parquet").option("checkpointLocation", f"{base}/cp").start(f"{base}/out")
    for chunk in range(4):  # one query sees every chunk arrive
        spool_chunks(spark, chunked, f"{base}/new", [chunk])
        for file in Path(f"{base}/new").glob("*.parquet"):
            file.rename(f"{base}/in/{file.name}")
        running.processAllAvailable()
    running.stop()
    straight = srev.read_revenue(spark, f"{base}/out")
    assert resumed.exceptAll(straight).count() == 0 and straight.exceptAll(resumed).count() == 0
    assert resumed.groupBy("store_id", "window_end").count().where("count > 1").count() == 0


def test_revenue_to_topic_and_dead_letters(spark, sf_dir):
    base, _ = srev.run_revenue_to_topic(spark, sf_dir)
    published = srev.read_revenue_topic(spark, f"{base}/store_revenue_output")
    letters = spark.read.parquet(f"{base}/dead_letters")
    from tillflow.plans.avro import decoded_sale_records
    from tillflow.operators.windows import windowed_sum, with_event_time

    decoded = decoded_sale_records(spark, sf_dir)
    good = with_event_time(decoded.where(F.col("reason").isNull()))
    batch = windowed_sum(good, "event_time", "1 minute")
    limit = good.agg(F.max("event_time")).first()[0] - dt.timedelta(seconds=5)
    closed = batch.where(F.col("window_end") <= F.lit(limit))
    assert closed.exceptAll(published).count() == 0 and published.exceptAll(closed).count() == 0
    total = spark.read.parquet(f"{sf_dir}/purchase_records.parquet").count()
    assert good.count() + letters.count() == total


def test_relay_restart_relays_each_record_once(spark, sf_dir):
    out = relay.relay_restart(spark, sf_dir).collect()
    raw = spark.read.parquet(f"{sf_dir}/text_messages.parquet").where(
        F.col("topic") == "poc_raw_sale_events").collect()
    want = {(r.partition, r.offset): None if r.value is None else r.value.decode("utf-8", "replace").upper()
            for r in raw}
    got = {(r.partition, r.offset): r.value for r in out}
    assert len(out) == len(want) and got == want


def test_start_modes(spark, sf_dir):
    n = spark.read.parquet(f"{sf_dir}/text_messages.parquet").where(
        F.col("topic") == "poc_raw_sale_events").count()
    assert relay.scan_start_position(spark, sf_dir, mode="LaTeSt").count() == 0
    assert relay.scan_start_position(spark, sf_dir, mode="bogus").count() == n


def test_stream_dedup_keeps_one_row_per_transaction(spark, sf_dir):
    kept = dedup.stream_dedup_transactions(spark, sf_dir)
    timed = with_event_time(spark.read.parquet(f"{sf_dir}/purchase_events.parquet"))
    assert kept.count() == timed.select("transaction_id").distinct().count()


def test_upsert_is_latest_delivery_and_idempotent(spark, sf_dir):
    table = dedup.upsert_purchases_by_transaction(spark, sf_dir)
    assert_same_rows(table.collect(), duckdb_rows(sf_dir, dedup.UPSERT_PURCHASES_BY_TRANSACTION_SQL))


def test_merge_rewrites_only_what_changes(spark):
    """Sales made up for this test: resent, without an id, and without a time."""
    columns = "transaction_id string, user_id string, store_id string, timestamp string, total_amount float, " \
        "items array<struct<item_id:string,price:float,quantity:int>>, channel string, partition int, " \
        "offset bigint, ingest_time timestamp"

    def sales(*rows):
        made = [
            (id, "u", "s", "2024-01-01", 1.0, [("i", 1.0, 1)], "web", 0, at, dt.datetime(2024, 1, 1, hour) if hour else None)
            for id, hour, at in rows
        ]
        return spark.createDataFrame(made, columns)

    def files():
        return {p.name: p.parent.name for p in Path(table_dir.removeprefix("file:")).glob("bucket=*/*.parquet")}

    table_dir = f"{work_dir(spark, 'merge-test')}/table"
    first = sales(*((f"t{i}", 5, i) for i in range(50)), ("t0", 6, 90), (None, 5, 91), ("late", None, 92))
    dedup.merge_into_table(spark, first, table_dir)
    before = files()
    dedup.merge_into_table(spark, first, table_dir)
    dedup.merge_into_table(spark, sales(("t1", 4, 99), (None, None, 99)), table_dir)
    assert files() == before
    dedup.merge_into_table(spark, sales(("t1", 5, 100), ("late", 1, 3)), table_dir)
    after = files()
    assert 1 <= len({bucket for name, bucket in before.items() if name not in after}) <= 2
    found = {r.transaction_id: r.offset for r in spark.read.parquet(table_dir).collect()}
    assert found == {f"t{i}": i for i in range(2, 50)} | {"t0": 90, "t1": 100, None: 91, "late": 3}


def test_restart_ignores_a_changed_start_mode(spark, sf_dir):
    # First start at earliest on part of the topic, then restart saying
    # latest after more records arrived: nothing may be skipped.
    base = work_dir(spark, "relay-mode-change")
    records = spark.read.parquet(f"{sf_dir}/text_messages.parquet")
    from tillflow.schemas import TOPIC_DDL

    chunked = ingest_order_chunks(records, "timestamp", 2)
    for chunk, mode in ((0, "earliest"), (1, "latest")):
        spool_chunks(spark, chunked, f"{base}/spool", [chunk])
        source = stream_folder(spark, f"{base}/spool", TOPIC_DDL)
        relay.run_relay(spark, source, spark.read.parquet(f"{base}/spool"), base, mode=mode)
    out = relay.read_relayed(spark, base)
    assert out.count() == records.where(F.col("topic") == "poc_raw_sale_events").count()


def _drop_last_commit(checkpoint: str) -> None:
    """Simulate a crash after a batch's output was written but before Spark
    committed it, by dropping the last commit entry of this test's own
    checkpoint (and its checksum file)."""
    import os

    commits = f"{checkpoint.removeprefix('file:')}/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_replayed_relay_batch_is_not_relayed_twice(spark, sf_dir):
    from tillflow.sources.tables import stream_table

    base = work_dir(spark, "relay-replay")
    records = spark.read.parquet(f"{sf_dir}/text_messages.parquet")
    relay.run_relay(spark, stream_table(spark, sf_dir, "text_messages"), records, base)
    first = relay.read_relayed(spark, base).count()
    _drop_last_commit(f"{base}/checkpoint")
    relay.run_relay(spark, stream_table(spark, sf_dir, "text_messages"), records, base)
    assert relay.read_relayed(spark, base).count() == first


def test_replayed_revenue_batch_emits_no_window_twice(spark, sf_dir):
    from tillflow.sources.tables import stream_table

    base = work_dir(spark, "revenue-replay")
    srev.write_revenue(srev.revenue_stream(stream_table(spark, sf_dir, "purchase_events")),
                       f"{base}/out", f"{base}/cp")
    first = srev.read_revenue(spark, f"{base}/out")
    n = first.count()
    _drop_last_commit(f"{base}/cp")
    srev.write_revenue(srev.revenue_stream(stream_table(spark, sf_dir, "purchase_events")),
                       f"{base}/out", f"{base}/cp")
    again = srev.read_revenue(spark, f"{base}/out")
    assert again.count() == n
    assert again.groupBy("store_id", "window_end").count().where("count > 1").count() == 0


def test_replayed_archive_batch_adds_no_documents(spark, sf_dir):
    from tillflow.plans.avro import sale_schemas
    from tillflow.sources.tables import stream_table
    from tillflow.streaming import archive

    base = work_dir(spark, "archive-replay")
    schemas = sale_schemas(spark, sf_dir)
    archive.run_archive(spark, stream_table(spark, sf_dir, "purchase_records"), schemas, base)
    n = archive.read_documents(spark, base).count()
    _drop_last_commit(f"{base}/checkpoint")
    archive.run_archive(spark, stream_table(spark, sf_dir, "purchase_records"), schemas, base)
    assert archive.read_documents(spark, base).count() == n


def test_relay_without_checkpoints_relays_everything_again(spark, small_dir):
    base = work_dir(spark, "relay-no-checkpoint")
    records = read_table(spark, small_dir, "text_messages")
    sizes = []
    for _ in range(2):
        records.write.mode("append").parquet(f"{base}/in")
        source = stream_folder(spark, f"{base}/in", records._jdf.schema().toDDL())
        relay.run_relay(spark, source, records, base, checkpoint_interval_ms=0)
        sizes.append(relay.read_relayed(spark, base).count())
    assert sizes[1] == 3 * sizes[0] > 0


def test_report_covers_more_batches_than_spark_keeps(spark):
    base = work_dir(spark, "many-batches")
    spark.range(0, 12, 1, 12).write.parquet(f"{base}/in")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "5")
    try:
        source = stream_folder(spark, f"{base}/in", "id bigint", max_files_per_trigger=1)
        writer = source.writeStream.format("parquet").option("path", f"{base}/out")
        report = run_available_now(writer.option("checkpointLocation", f"{base}/cp"))
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert report.input_rows == 12
