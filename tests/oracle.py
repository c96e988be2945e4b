"""Compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "purchase_events",
    "sale_requests",
    "purchase_records",
    "text_messages",
    "revenue_messages",
    "schema_versions",
    "store_settings",
)


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value):
    if value is None:
        return ("null", "")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, (int, float)):
        if isinstance(value, float) and math.isnan(value):
            return ("nan", 0)
        return ("num", float(value))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value).hex())
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        # DuckDB structs arrive as dicts in field order; Spark rows as tuples.
        return ("list", tuple(_norm(v) for v in value.values()))
    return ("v", value)


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] in ("list",):
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    if a[0] == "dict":
        return len(a[1]) == len(b[1]) and all(
            ka == kb and _close(x, y, rel) for (ka, x), (kb, y) in zip(a[1], b[1])
        )
    return a == b


def _key(row):
    # Sort on everything; float noise only moves rows among equal prefixes.
    return tuple((v[0], round(v[1], 3)) if v[0] == "num" else v for v in row)


def assert_same_rows(spark_rows, expected_rows, rel: float = 1e-6) -> None:
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b, rel) for a, b in zip(g, w)), (g, w)
