"""Event time from the sale's timestamp text.

A sale carries its event time as text.  Only the exact form
``yyyy-MM-dd HH:mm:ss`` with a real calendar date and clock time counts;
anything else (a ``T`` or ``/`` separator, a ``Z``, fractional seconds,
surrounding blanks, words, empty text) has no event time.  Parsing never
fails the job: bad text gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The exact shape of the accepted text, without a line end; the cast then checks the calendar.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def event_time_ntz(col: Column | str = "timestamp") -> Column:
    """Wall-clock event time (``timestamp_ntz``), null when the text does not fit.

    The regular expression fixes the layout; ``try_cast`` rejects impossible
    dates and times such as February 30 or 24:00:00.  Neither step depends on
    the session time zone.
    """
    text = _as_column(col)
    return F.when(
        text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz")
    )


def event_time(col: Column | str = "timestamp") -> Column:
    """Event time as an instant (``timestamp``), reading the text as UTC.

    Streaming watermarks need this type.  The conversion assumes the UTC
    session time zone that ``ensure_conventions`` pins.
    """
    return event_time_ntz(col).cast("timestamp")
