"""Holding back records of a live stream until a flush is worth its while.

A sink that writes a file or a transaction for every few records is slow to
read later.  ``flushed`` holds the records of each key in Spark's streaming
state and lets them go together: when enough have come, or when the first of
them has waited long enough.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType


class _Flushes(StatefulProcessor):
    def __init__(self, schema: StructType, records: int, seconds: float) -> None:
        self.schema, self.records, self.seconds = schema, records, seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", self.schema)
        self.number = handle.getValueState("number", "n long")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        waiting = self.number.get()[0] if self.number.exists() else 0
        first = list(islice(rows, self.records - waiting))
        if waiting + len(first) < self.records:
            self.held.appendList([tuple(r) for r in first])
            self.number.update((waiting + len(first),))
            if not waiting:
                self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + int(1000 * self.seconds))
            return
        yield from self.release()
        yield from first
        yield from rows  # what else came goes along, however much it is

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        yield from self.release()

    def release(self) -> Iterator[Row]:
        if self.number.exists():
            for row in self.held.get():
                yield Row(**dict(zip(self.schema.names, row)))
            self.held.clear()
            self.number.clear()
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)

    def close(self) -> None:
        pass


def flushed(stream: DataFrame, keys: Sequence[str], records: int, seconds: float) -> DataFrame:
    """Rows of ``stream``, each key's held back until ``records`` of them have
    come or the first has waited for ``seconds``.

    No row is lost, repeated or changed.  Fewer than ``records`` rows of a key
    are ever held; they are part of the query's checkpoint, so a restarted
    query goes on with them.  Needs the RocksDB state store.
    """
    return stream.groupBy(*keys).transformWithState(
        _Flushes(stream.schema, records, seconds), stream.schema, outputMode="Append", timeMode="ProcessingTime"
    )
