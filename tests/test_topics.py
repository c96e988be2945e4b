"""String-topic and revenue-topic jobs."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillflow.plans import topics
from tests.oracle import assert_same_rows, duckdb_rows


def test_partition_offsets_match_duckdb(spark, sf_dir):
    df = topics.topic_partition_offsets(spark, sf_dir)
    assert_same_rows(df.collect(), duckdb_rows(sf_dir, topics.TOPIC_PARTITION_OFFSETS_SQL))


@pytest.mark.parametrize("name", ["revenue_topic_latest", "revenue_topic_conflicts"])
def test_revenue_topic_matches_duckdb(spark, sf_dir, name):
    df = getattr(topics, name)(spark, sf_dir)
    sql = getattr(topics, name.upper() + "_SQL")
    assert_same_rows(df.collect(), duckdb_rows(sf_dir, sql))


def _python_alert(raw: bytes | None):
    """The alert a Python consumer prints for one message, or None if skipped."""
    if raw is None:
        return None
    try:
        doc = json.loads(raw.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None
    return (
        f"Store ID:   {doc.get('store_id')}\n"
        f"Time Window: {doc.get('window_end')}\n"
        f"Revenue:     ${doc.get('total_revenue')}"
    )


def test_alerts_match_a_python_consumer(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/revenue_messages.parquet").select(
        "partition", "offset", "value"
    ).collect()
    want = {(r.partition, r.offset): _python_alert(r.value) for r in raw}
    got = {(r.partition, r.offset): r.alert for r in topics.revenue_alert_feed(spark, sf_dir).collect()}
    assert got == {k: v for k, v in want.items() if v is not None}


def test_decode_revenue_json_flags_corrupt(spark):
    # Made-up messages covering each kind of defect.
    values = [
        b'{"store_id":"A","window_end":"2024-01-01 10:01:00","total_revenue":1.5}',
        b'{"store_id":"A"}',
        b'{bad',
        b'[1]',
        b'null',
        b'',
        None,
        b'{"store_id":"A","total_revenue":"x"}',
        b'{"store_id":7}',
    ]
    rows = [("store_revenue_output", 0, i, None, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")
    out = {r.offset: r for r in topics.decode_revenue_messages(df).collect()}
    assert [out[i].corrupt for i in range(len(values))] == [False, False, True, True, True, True, True, True, True]
    assert out[0].total_revenue == 1.5 and out[0].window_end == "2024-01-01 10:01:00"
    assert out[1].store_id == "A" and out[1].window_end is None


def test_strings_and_upper_case(spark):
    # Made-up records: an ill-formed byte, ligatures, sharp s, dotless i.
    values = [b"a\xff", "straße ﬁ é ı".encode(), b"", None]
    rows = [("t", 0, i, None, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")
    upper = {r.offset: r.value for r in topics.uppercase_values(df).collect()}
    assert upper == {0: "A�", 1: "STRASSE FI É I", 2: "", 3: None}
    mapped = {r.offset: r.value for r in topics.map_string_values(df, lambda s: None if s is None else s[::-1]).collect()}
    assert mapped == {0: "�a", 1: "ı é ﬁ eßarts", 2: "", 3: None}


def test_uppercase_relay_matches_python_upper(spark, sf_dir):
    rows = topics.uppercase_relay(spark, sf_dir).collect()
    raw = {
        (r.topic, r.partition, r.offset): r.value
        for r in spark.read.parquet(f"{sf_dir}/text_messages.parquet").collect()
    }
    assert len(rows) == len(raw)
    for r in rows:
        v = raw[(r.topic, r.partition, r.offset)]
        expected = None if v is None else v.decode("utf-8", errors="replace").upper()
        assert r.value == expected


def test_reconciliation_matches_duckdb(spark, sf_dir):
    df = topics.revenue_reconciliation(spark, sf_dir)
    assert_same_rows(df.collect(), duckdb_rows(sf_dir, topics.REVENUE_RECONCILIATION_SQL))


_field = st.one_of(
    st.none(), st.text(max_size=8), st.integers(-(2**62), 2**62),
    st.floats(allow_nan=False, allow_infinity=False), st.booleans(),
)


@st.composite
def _revenue_message(draw):
    # Made-up revenue messages with random field values, some fields missing.
    doc = {}
    for name in ("store_id", "window_end", "total_revenue"):
        if draw(st.booleans()) or draw(st.booleans()):
            doc[name] = draw(_field)
    return json.dumps(doc).encode()


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(_revenue_message(), min_size=30, max_size=80))
def test_alerts_match_python_for_any_message(spark, values):
    rows = [("store_revenue_output", 0, i, None, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")
    got = {r.offset: r.alert for r in topics.render_alerts(df).collect()}
    assert got == {i: _python_alert(v) for i, v in enumerate(values)}
