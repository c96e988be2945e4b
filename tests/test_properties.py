"""Property tests: codec round trips and conservation of revenue."""

from __future__ import annotations

import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st

import pyarrow as pa

floats32 = st.floats(width=32, allow_nan=False)
items = st.fixed_dictionaries(
    {"item_id": st.text(), "price": floats32, "quantity": st.integers(-(2**31), 2**31 - 1)}
)
records = st.fixed_dictionaries(
    {"user_id": st.text(), "total_amount": floats32, "items": st.lists(items, max_size=5),
     "channel": st.none() | st.text()}
)


def number(n: int) -> bytes:
    n = n << 1 ^ n >> 63
    found = bytearray()
    while n > 0x7F:
        found.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*found, n])


def text(value: str) -> bytes:
    return number(len(value.encode())) + value.encode()


def by_hand(record: dict) -> bytes:
    """One record of ``SCHEMA`` as the Avro specification writes it."""
    lines = [text(i["item_id"]) + struct.pack("<f", i["price"]) + number(i["quantity"]) for i in record["items"]]
    block = number(len(lines)) + b"".join(lines) if lines else b""
    channel = number(0) if record["channel"] is None else number(1) + text(record["channel"])
    return text(record["user_id"]) + struct.pack("<f", record["total_amount"]) + block + b"\x00" + channel


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", " a", ""]), st.integers(0, 7200),
                          st.integers(-50000, 50000)), min_size=1, max_size=60))
def test_window_sums_add_up_to_the_input(spark, rows):
    from tillflow.operators.windows import windowed_sum, with_event_time

    # Made-up sales: store, second of the day, amount in cents.
    data = [(s, f"2024-01-01 {t // 3600:02d}:{t % 3600 // 60:02d}:{t % 60:02d}", c / 100) for s, t, c in rows]
    df = spark.createDataFrame(data, "store_id string, timestamp string, total_amount float")
    out = windowed_sum(with_event_time(df), "event_time", "1 minute").collect()
    total = sum(r.total_revenue for r in out)
    assert math.isclose(total, sum(c / 100 for _, _, c in rows), abs_tol=1e-2 * len(rows))
    assert len(out) == len({(s, t // 60) for s, t, _ in rows})
