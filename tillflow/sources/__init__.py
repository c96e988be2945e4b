"""Readers for the sale-event tables and topics."""

from tillflow.sources.tables import read_table, stream_table
from tillflow.sources.topics import (
    latest_start_offsets,
    read_string_topics,
    start_position,
)

__all__ = [
    "latest_start_offsets",
    "read_string_topics",
    "read_table",
    "start_position",
    "stream_table",
]
