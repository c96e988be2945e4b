"""Sale request validation, conforming, outcomes and publishing."""

from __future__ import annotations

import json
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillflow.plans import ingest
from tests.oracle import assert_same_rows, duckdb_rows

BASE = {
    "user_id": "user_1", "transaction_id": "t1", "timestamp": "2024-01-01 10:00:00",
    "store_id": "store_LDN_1", "total_amount": 10.5,
    "items": [{"item_id": "item_1", "name": "Widget", "price": 10.0, "quantity": 2}],
}


def _with(**change):
    doc = json.loads(json.dumps(BASE))
    for k, v in change.items():
        if k.startswith("item_"):
            key = k[5:]
            if v is ...:
                doc["items"][0].pop(key)
            else:
                doc["items"][0][key] = v
        elif v is ...:
            doc.pop(k)
        else:
            doc[k] = v
    return json.dumps(doc)


# Made-up request bodies, one per rule, with the outcome each must get.
CASES = [
    (json.dumps(BASE), "accepted"),
    ('{"user_id": 123}', "malformed"),
    (_with(user_id=123), "malformed"),
    (_with(store_id=None), "malformed"),
    (_with(items=[]), "malformed"),
    (_with(item_name=...), "malformed"),
    (_with(item_quantity=2.5), "malformed"),
    (_with(item_quantity=2.0), "accepted"),
    (_with(item_quantity="2"), "accepted"),
    (_with(total_amount="12.5"), "accepted"),
    (_with(total_amount=-5), "accepted"),
    (_with(extra="x" * 5000), "accepted"),
    (_with(timestamp="yesterday"), "accepted"),
    (_with(item_quantity=3000000000), "rejected"),
    (_with(item_quantity=-3000000000), "rejected"),
    (_with(item_quantity=3.7316002822398323e74), "rejected"),
    (_with(item_quantity=99999999999999999999999), "rejected"),
    (_with().replace('"quantity": 2', '"quantity": 1e400'), "malformed"),
    ("not json", "malformed"),
    ('{"user_id": "user_1"', "malformed"),
    ("", "malformed"),
    ("null", "malformed"),
    ("[1]", "malformed"),
    (_with(total_amount=None), "malformed"),
    (_with(items=[1]), "malformed"),
    ('{"user_id": 1, "user_id": "u", "transaction_id": "t", "timestamp": "x", "store_id": "s", '
     '"total_amount": 1, "items": [{"item_id": "i", "name": "n", "price": "1.5", "quantity": 1}]}', "accepted"),
]


def _requests(spark, bodies):
    rows = [(i, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp, body string")


def test_outcome_of_each_case(spark):
    judged = ingest.judged_requests(_requests(spark, [b for b, _ in CASES]))
    got = {r.request_id: (r.status, r.valid, list(r.errors)) for r in judged.collect()}
    for i, (body, status) in enumerate(CASES):
        assert got[i][0] == status, (body[:80], got[i])
        assert got[i][1] == (status != "malformed")
        assert (len(got[i][2]) == 0) == got[i][1]


def test_conformed_values(spark):
    bodies = [_with(item_quantity="2", total_amount="12.5"), _with(item_quantity=2.0)]
    rows = ingest.conformed_purchases(ingest.judged_requests(_requests(spark, bodies))).collect()
    by_id = {r.request_id: r for r in rows}
    assert by_id[0].total_amount == np.float32(12.5) and by_id[0].items[0].quantity == 2
    assert by_id[1].items[0].asDict() == {"item_id": "item_1", "price": 10.0, "quantity": 2}
    assert list(by_id[0].asDict()) == [
        "request_id", "user_id", "transaction_id", "store_id", "timestamp", "total_amount", "items"]


def _python_status(body: str) -> str:
    """An independent statement of the rules in plain Python."""
    def no_constants(name):
        raise ValueError(name)

    try:
        doc = json.loads(body, parse_constant=no_constants)
    except ValueError:
        return "malformed"
    if not isinstance(doc, dict):
        return "malformed"

    def is_num(v):
        if isinstance(v, bool):
            return False
        if isinstance(v, (int, float)):
            return True
        if isinstance(v, str):
            try:
                float(v)
                return True
            except ValueError:
                return False
        return False

    def whole(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v
        if isinstance(v, float) and math.isfinite(v) and v == int(v):
            return int(v)
        if isinstance(v, str) and v.strip().lstrip("+-").isdigit():
            return int(v)
        return None

    if not all(isinstance(doc.get(k), str) for k in ("user_id", "transaction_id", "timestamp", "store_id")):
        return "malformed"
    if not is_num(doc.get("total_amount")):
        return "malformed"
    items = doc.get("items")
    if not isinstance(items, list) or not items:
        return "malformed"
    qs = []
    for it in items:
        if not isinstance(it, dict) or not isinstance(it.get("item_id"), str) or not isinstance(it.get("name"), str):
            return "malformed"
        if not is_num(it.get("price")):
            return "malformed"
        q = whole(it.get("quantity"))
        if q is None:
            return "malformed"
        qs.append(q)
    return "accepted" if all(-(2**31) <= q < 2**31 for q in qs) else "rejected"


def test_outcomes_match_plain_python_rules(spark, sf_dir):
    reqs = spark.read.parquet(f"{sf_dir}/sale_requests.parquet")
    want = {r.request_id: _python_status(r.body) for r in reqs.collect()}
    got = {r.request_id: r.status for r in ingest.judged_requests(reqs).select("request_id", "status").collect()}
    assert got == want


def test_ingest_sales_publishes_every_outcome(spark, sf_dir):
    out = ingest.ingest_sales(spark, sf_dir)
    rows = out.collect()
    total = spark.read.parquet(f"{sf_dir}/sale_requests.parquet").count()
    assert len(rows) == total
    assert {r.status for r in rows} <= {"accepted", "malformed", "rejected"}
    assert all((r.transaction_id is not None) == (r.status == "accepted") for r in rows)


def test_resent_requests_match_duckdb(spark, sf_dir):
    df = ingest.resent_requests(spark, sf_dir)
    assert_same_rows(df.collect(), duckdb_rows(sf_dir, ingest.RESENT_REQUESTS_SQL))


def test_requests_to_revenue_sums_accepted_totals(spark, sf_dir):
    from pyspark.sql import functions as F

    from tillflow.operators.windows import windowed_sum, with_event_time

    judged = ingest.judged_requests(spark.read.parquet(f"{sf_dir}/sale_requests.parquet"))
    direct = windowed_sum(with_event_time(ingest.conformed_purchases(judged)), "event_time", "1 minute")
    via_wire = ingest.requests_to_revenue(spark, sf_dir)
    assert direct.exceptAll(via_wire).count() == 0 and via_wire.exceptAll(direct).count() == 0
    assert via_wire.count() > 0
    assert via_wire.where(F.col("total_revenue").isNull()).count() == 0


_values = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**40), 2**40), st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=6), st.sampled_from(["2", "2.5", "12.5", " 3 ", "x", ""]), st.just([]), st.just({}),
)
_FIELDS = ["user_id", "transaction_id", "timestamp", "store_id", "total_amount", "items"]
_ITEM_FIELDS = ["item_id", "name", "price", "quantity"]


@st.composite
def _mutated_body(draw):
    # Made-up sale bodies: the base sale with random fields dropped or replaced.
    doc = json.loads(json.dumps(BASE))
    for name in _FIELDS:
        action = draw(st.sampled_from(["keep", "keep", "keep", "drop", "replace"]))
        if action == "drop":
            doc.pop(name)
        elif action == "replace":
            doc[name] = draw(_values)
    if isinstance(doc.get("items"), list):
        for item in doc["items"]:
            for name in _ITEM_FIELDS:
                action = draw(st.sampled_from(["keep", "keep", "drop", "replace"]))
                if action == "drop":
                    item.pop(name)
                elif action == "replace":
                    item[name] = draw(_values)
    return json.dumps(doc)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(_mutated_body(), min_size=50, max_size=120))
def test_each_mutated_body_gets_the_plain_python_outcome(spark, bodies):
    judged = ingest.judged_requests(_requests(spark, bodies)).collect()
    assert len(judged) == len(bodies)
    for row in judged:
        assert row.status == _python_status(bodies[row.request_id]), bodies[row.request_id]


def test_a_body_is_one_json_value_and_nothing_else(spark):
    from tillflow.functions.json_fields import strict_json

    texts = ["{}", ' {"a": [1]} ', "1", "null", '{"a":1} rest', "{}{}", "", " ", "1,2", '1} , {"v":2', "1] , [2", "[", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    good = {r.i for r in rows.where(strict_json(F.col("t")).isNotNull()).collect()}
    assert good == {0, 1, 2, 3}


def test_event_time_takes_no_line_end(spark):
    from tillflow.functions.event_time import event_time_ntz

    rows = spark.createDataFrame([("2024-01-01 10:00:00",), ("2024-01-01 10:00:00\n",)], "t string")
    assert [r[0] is not None for r in rows.select(event_time_ntz("t")).collect()] == [True, False]


def test_amounts_written_as_text_are_decimal_numbers(spark):
    from tillflow.functions.sale_json import parse_body, sale_facts, validation_errors

    # Made-up bodies that differ in the amount alone.
    body = (
        '{"user_id":"u","transaction_id":"t","timestamp":"x","store_id":"s","total_amount":"%s",'
        '"items":[{"item_id":"i","name":"n","price":1,"quantity":1}]}'
    )
    texts = ["12.5", " -3 ", "1e3", ".5", "12.5f", "0x1p3", "abc", ""]
    rows = spark.createDataFrame([(i, body % t) for i, t in enumerate(texts)], "i int, b string")
    facts = rows.select("i", sale_facts(parse_body(F.col("b"))).alias("f"))
    valid = {r.i for r in facts.where(F.size(validation_errors(F.col("f"))) == 0).collect()}
    assert valid == {0, 1, 2, 3}
