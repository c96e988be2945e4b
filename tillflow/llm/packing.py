"""Packing pieces of text into training sequences of a fixed capacity.

Only the lengths decide a packing, and there are at most ``capacity`` of
them.  So the plan is made from how many items have each length, however many
items there are:

1. *Large* items, above a third of the capacity, go at most two to a
   sequence: the longest one is matched with the longest that still fits.
2. The other items, longest first, go to the smallest gap that takes them.

The plan says which run of sequences takes the first, the next, ... items of
a length.  Items find their place by their number among those of one length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.stored import stored


class Run(NamedTuple):
    """``count`` items of one ``length``, from item ``first`` on, lie at
    ``offset`` of the sequences ``sequence``, ``sequence + 1``, ..."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


class _Gaps:
    """Runs of sequences with equal room, by that room."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> (sequence, count)

    def add(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            self.runs[room].append((sequence, count))

    def fill(self, length: int, first: int, count: int) -> Iterator[Run]:
        """Place up to ``count`` items in the smallest gaps that take them."""
        room = length
        while count and room <= self.capacity:
            if not self.runs[room]:
                room += 1
                continue
            sequence, free = self.runs[room].pop()
            taken = min(free, count)
            self.add(room, sequence + taken, free - taken)
            self.add(room - length, sequence, taken)
            yield Run(length, first, taken, sequence, self.capacity - room)
            first, count = first + taken, count - taken
            room = max(length, room - length)


def plan_packing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where the items of each length go, given how many there are."""
    left, used = dict(counts), defaultdict(int)
    plan: list[Run] = []
    gaps = _Gaps(capacity)
    sequence = 0

    def place(length: int, count: int, at: int, offset: int) -> None:
        plan.append(Run(length, used[length], count, at, offset))
        used[length] += count
        left[length] -= count

    large = sorted((n for n in counts if 3 * n > capacity), reverse=True)
    for longest in large:
        for partner in large:
            if longest + partner > capacity or not left[longest]:
                continue
            pairs = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
            if pairs:
                place(longest, pairs, sequence, 0)
                place(partner, pairs, sequence, longest)
                gaps.add(capacity - longest - partner, sequence, pairs)
                sequence += pairs
        if alone := left[longest]:
            place(longest, alone, sequence, 0)
            gaps.add(capacity - longest, sequence, alone)
            sequence += alone

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        for run in gaps.fill(length, 0, left[length]):
            plan.append(run)
            left[length] -= run.count
        if rest := left[length]:
            opened = -(-rest // (capacity // length))
            gaps.add(capacity, sequence, opened)
            sequence += opened
            plan.extend(gaps.fill(length, counts[length] - rest, rest))
    return plan


def pack(items: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items of 1 to ``capacity`` tokens.

    Each sequence is filled from offset 0 without gaps.  Every row of
    ``items`` is placed, repeated rows included; rows whose length is null or
    out of range stop the job.  Columns named as the added ones are replaced.
    """
    kept = items.drop("sequence_id", "offset")
    at = kept.columns.index(length)
    numbered = T.StructType(
        [*kept.schema.fields, T.StructField("_task", T.IntegerType()), T.StructField("_number", T.LongType())]
    )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the items of each length within their task."""
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            column = batch.column(at)
            sizes = column.to_numpy(zero_copy_only=False)
            if column.null_count or (len(sizes) and not 1 <= sizes.min() <= sizes.max() <= capacity):
                raise ValueError(f"an item is not 1 to {capacity} tokens long")
            order = np.argsort(sizes, kind="stable")
            group = np.bincount(sizes, minlength=capacity + 1)
            place = np.empty(len(sizes), np.int64)
            place[order] = np.arange(len(sizes)) - np.repeat(np.cumsum(group) - group, group)
            place += seen[sizes]
            seen += group
            tasks = pa.array(np.full(len(sizes), task, np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, tasks, pa.array(place)], schema=_named(batch, numbered))

    rows = stored(kept.mapInArrow(number, numbered), "pack-items")
    by_task = rows.groupBy(length, "_task").agg(F.count("*").alias("_items"))
    before = Window.partitionBy(length).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select(length, "_task", F.coalesce(F.sum("_items").over(before), F.lit(0)).alias("_first"))

    counts = {r[0]: r[1] for r in by_task.groupBy(length).agg(F.sum("_items")).collect()}
    plan = np.array(sorted(plan_packing(counts, capacity)) or np.zeros((0, 5)), np.int64)
    shared = items.sparkSession.sparkContext.broadcast(plan)
    placed = T.StructType(
        [*kept.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, first, _, sequence, offset = shared.value.T
        starts = lengths * (1 << 48) + first
        for batch in batches:
            sizes, item = (batch.column(i).to_numpy(zero_copy_only=False) for i in (at, batch.num_columns - 1))
            run = np.searchsorted(starts, sizes * (1 << 48) + item, side="right") - 1
            found = [pa.array(sequence[run] + item - first[run]), pa.array(offset[run])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], schema=_named(batch, placed))

    item = (F.col("_number") + F.col("_first")).alias("_item")
    # The few first numbers are hashed, so that items with long columns need no sorting.
    return rows.join(firsts.hint("shuffle_hash"), [length, "_task"]).select(*kept.columns, item).mapInArrow(place, placed)


def _named(batch: pa.RecordBatch, schema: T.StructType) -> pa.Schema:
    """Arrow fields of ``batch`` followed by the 32- or 64-bit ones added."""
    known = {f.name: f.type for f in batch.schema}
    added = {T.IntegerType(): pa.int32(), T.LongType(): pa.int64()}
    return pa.schema([(f.name, known.get(f.name) or added[f.dataType]) for f in schema.fields])
