"""Property tests for text decoding and event-time parsing."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillflow.functions.event_time import event_time_ntz
from tillflow.functions.text import utf8_text

_SETTINGS = settings(
    max_examples=6, deadline=None,
    suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture],
)


@_SETTINGS
@given(st.lists(st.binary(max_size=24) | st.text(max_size=12).map(str.encode), min_size=20, max_size=60))
def test_utf8_repair_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v binary")
    got = {r.i: r.t for r in df.select("i", utf8_text("v").alias("t")).collect()}
    assert got == {i: v.decode("utf-8", errors="replace") for i, v in enumerate(values)}


_digits = st.integers(0, 99).map(lambda n: f"{n:02d}")


@st.composite
def _near_timestamp(draw):
    year = draw(st.integers(1000, 9999))
    month, day, hour, minute, second = (draw(_digits) for _ in range(5))
    text = f"{year}-{month}-{day} {hour}:{minute}:{second}"
    damage = draw(st.sampled_from(["none", "none", "T", "slash", "Z", "frac", "blank", "short"]))
    return {
        "none": text,
        "T": text.replace(" ", "T"),
        "slash": text.replace("-", "/"),
        "Z": text + "Z",
        "frac": text + ".5",
        "blank": " " + text,
        "short": text[:-1],
    }[damage]


def _python_event_time(text: str):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@_SETTINGS
@given(st.lists(_near_timestamp(), min_size=30, max_size=80))
def test_event_time_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.e for r in df.select("i", event_time_ntz("t").alias("e")).collect()}
    assert got == {i: _python_event_time(t) for i, t in enumerate(texts)}
