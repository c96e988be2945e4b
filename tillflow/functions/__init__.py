"""Column expressions shared by the jobs."""

from tillflow.functions.event_time import (
    EVENT_TIME_FORMAT,
    event_time,
    event_time_ntz,
)
from tillflow.functions.text import upper_text, utf8_text

__all__ = [
    "EVENT_TIME_FORMAT",
    "event_time",
    "event_time_ntz",
    "upper_text",
    "utf8_text",
]
