"""Avro framing: fixed bytes, round trips and dead-letter accounting."""

from __future__ import annotations

from pyspark.sql import functions as F

import pyarrow as pa
import pytest
from tillflow.operators.avro_frames import SubjectSchemas, decode_frames
from tillflow.plans import avro
from tests.oracle import assert_same_rows, duckdb_rows

V1 = (
    '{"type": "record", "name": "PurchaseEvent", "namespace": "example.sales", "fields": ['
    '{"name": "user_id", "type": "string"}, {"name": "transaction_id", "type": "string"}, '
    '{"name": "store_id", "type": "string"}, {"name": "timestamp", "type": "string"}, '
    '{"name": "total_amount", "type": "float"}, {"name": "items", "type": {"type": "array", '
    '"items": {"type": "record", "name": "Item", "fields": [{"name": "item_id", "type": "string"}, '
    '{"name": "price", "type": "float"}, {"name": "quantity", "type": "int"}]}}}]}'
)
V2 = V1[:-2] + ', {"name": "channel", "type": ["null", "string"], "default": null}]}'

BASE = {
    "user_id": "user_1", "transaction_id": "t1", "store_id": "store_LDN_1",
    "timestamp": "2024-01-01 10:00:00", "total_amount": 10.5,
    "items": [{"item_id": "item_1", "price": 10.0, "quantity": 2}],
}

# Frame and body of BASE under schema id 1, as the Apache Avro library writes it.
BASE_V1_FRAME = bytes.fromhex(
    "00" "00000001"
    "0c757365725f31" "047431" "1673746f72655f4c444e5f31"
    "26323032342d30312d30312031303a30303a3030" "00002841"
    "020c6974656d5f3100002041" "0400"
)


def test_skipped_fields_are_still_checked(spark):
    schemas = SubjectSchemas("s", {1: V1, 2: V2}, {1: 1, 2: 2})
    values = [BASE_V1_FRAME, BASE_V1_FRAME[:-3], BASE_V1_FRAME[:-2] + b"\x03\x00"]
    few = decode_frames(_envelope(spark, values), schemas, ["store_id", "channel"]).orderBy("offset").collect()
    assert few[0].asDict().keys() == {"topic", "partition", "offset", "schema_id", "reason", "store_id", "channel"}
    assert [(r.reason, r.store_id) for r in few] == [(None, "store_LDN_1"), ("bad_body", None), (None, "store_LDN_1")]
    none = decode_frames(_envelope(spark, values), schemas, []).orderBy("offset").collect()
    assert [r.reason for r in none] == [None, "bad_body", None]


def _envelope(spark, values):
    rows = [("raw_sale_events_topic", 0, i, None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
    )


def test_encode_then_decode_round_trip(spark, sf_dir):
    encoded = avro.encode_avro(spark, sf_dir)
    schemas = avro.sale_schemas(spark, sf_dir)
    env = encoded.select(F.lit("t").alias("topic"), "partition", "offset", "value")
    decoded = decode_frames(env, schemas)
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    cols = ["partition", "offset", *avro.SALE_FIELDS]
    original = spark.read.parquet(f"{sf_dir}/purchase_events.parquet").select(*cols)
    assert original.exceptAll(decoded.select(*cols)).count() == 0
    assert decoded.select(*cols).exceptAll(original).count() == 0


def test_decoded_plus_dead_letters_is_every_record(spark, sf_dir):
    total = spark.read.parquet(f"{sf_dir}/purchase_records.parquet").count()
    good = avro.decode_avro(spark, sf_dir).count()
    bad = avro.avro_dead_letters(spark, sf_dir)
    assert good + bad.count() == total
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {
        "null_value", "bad_frame", "unknown_schema", "bad_body"}


def test_schema_version_mix_matches_duckdb(spark, sf_dir):
    df = avro.schema_version_mix(spark, sf_dir)
    assert_same_rows(df.collect(), duckdb_rows(sf_dir, avro.SCHEMA_VERSION_MIX_SQL))


def test_an_unusable_schema_version_spoils_only_its_own_records(spark, small_dir):
    from pyspark.sql import functions as F

    from tillflow.operators.avro_frames import SubjectSchemas, decode_frames, subject_schemas
    from tillflow.sources.tables import read_table

    records = read_table(spark, small_dir, "purchase_records")
    known = subject_schemas(read_table(spark, small_dir, "schema_versions"), "raw_sale_events_topic-value")
    odd = '{"type": "record", "name": "Odd", "fields": [{"name": "other", "type": "long"}]}'
    more = SubjectSchemas(known.subject, {**known.texts, 77: odd}, {**known.versions, 77: 0})
    one, other = (decode_frames(records, s).groupBy(F.isnull("reason")).count() for s in (known, more))
    assert sorted(one.collect()) == sorted(other.collect())
