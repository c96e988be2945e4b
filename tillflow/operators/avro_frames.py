"""Encode and decode framed Avro records as DataFrame operators.

Records carry a 5-byte frame (magic byte 0, 4-byte big-endian schema id)
before the Avro body.  Decoding looks the id up among the schemas of one
registry subject, decodes with that writer schema and resolves the result
to the reader schema (the subject's latest version) by field name, so
records of several schema versions decode side by side.  Records that
cannot be decoded are kept with a ``reason`` instead of failing the job.

The codec runs in ``mapInArrow`` tasks on whole columns of an Arrow batch.  The
registry content of one subject (a handful of schema texts) travels to the
tasks inside the function closure; its size is checked when it is read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from tillflow.functions.avro import AvroError, arrow_type, binary_buffers, decode_records, encode_values, parse_schema
from tillflow.operators.partitioning import spread_for_cpu

# Dead-letter reasons, in the order they are checked.
NULL_VALUE = "null_value"
BAD_FRAME = "bad_frame"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"


@dataclass(frozen=True)
class SubjectSchemas:
    """The schema versions registered under one subject."""

    subject: str
    texts: dict[int, str]
    versions: dict[int, int]

    @property
    def latest_id(self) -> int:
        if not self.versions:
            raise LookupError(f"no schema registered under subject {self.subject!r}")
        return max(self.versions, key=lambda i: self.versions[i])


def subject_schemas(registry: DataFrame, subject: str) -> SubjectSchemas:
    """Read the versions of ``subject`` from a registry table (one row a version)."""
    rows = (
        registry.where(F.col("subject") == subject)
        .select("schema_id", "version", "schema_text")
        .collect()
    )
    return SubjectSchemas(
        subject,
        {r.schema_id: r.schema_text for r in rows},
        {r.schema_id: r.version for r in rows},
    )


# --- decoding ---------------------------------------------------------------------------


def decode_frames(
    records: DataFrame, schemas: SubjectSchemas, fields: Sequence[str] | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Decode framed values of ``records`` (topic envelope rows).

    Returns ``topic, partition, offset, schema_id, reason`` plus one column
    per field of the reader schema, or only those named in ``fields``; others
    are stepped over.  ``reason`` is null for decoded rows and otherwise the
    first that applies: ``null_value``, ``bad_frame`` (shorter than 5 bytes or
    first byte not 0), ``unknown_schema`` (id not registered under the
    subject) or ``bad_body`` (the body does not decode completely);
    ``schema_id`` is the frame's id whenever there are 5 bytes.  Columns of
    ``records`` named in ``carry`` follow unchanged.
    """
    reader = parse_schema(schemas.texts[schemas.latest_id])
    if fields is not None:
        reader = {**reader, "fields": [f for f in reader["fields"] if f["name"] in fields]}
    texts = dict(schemas.texts)
    envelope = ["topic string", "partition int", "offset bigint", "schema_id bigint", "reason string"]
    schema = T.StructType.fromDDL(", ".join(envelope))
    types = {f["name"]: arrow_type(f["type"]) for f in reader["fields"]}
    for name, kind in types.items():
        schema.add(name, from_arrow_type(kind))
    for name in carry:
        schema.add(records.schema[name])
    reasons = pa.array([NULL_VALUE, BAD_FRAME, UNKNOWN_SCHEMA, BAD_BODY])

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writers = {}
        for number, text in texts.items():
            try:
                writers[number] = parse_schema(text)
                decode_records(pa.array([], pa.binary()), writers[number], reader)
            except (AvroError, KeyError, TypeError, ValueError):
                writers[number] = None  # only this version's records cannot be read
        for batch in batches:
            values = batch.column(3)
            data, offsets = binary_buffers(values)
            sizes, framed = np.diff(offsets), np.flatnonzero(np.diff(offsets) >= 5)
            numbers = np.zeros(len(batch), np.int64)
            for k in range(1, 5):
                numbers[framed] = numbers[framed] << 8 | data[offsets[framed] + k]
            reason = np.full(len(batch), 2)
            reason[sizes < 5] = 1
            reason[framed[data[offsets[framed]] != 0]] = 1
            reason[values.is_null().to_numpy(zero_copy_only=False)] = 0
            # Rows of each writer schema, one after another, and where each row went.
            parts, place, done = [], np.full(len(batch), -1), 0
            for number, writer in writers.items():
                rows = np.flatnonzero((reason >= 2) & (numbers == number))
                reason[rows] = 3
                if writer is None or not len(rows):
                    continue
                found, sound = decode_records(values.take(pa.array(rows)), writer, reader, skip=5)
                place[rows[sound]] = done + np.flatnonzero(sound)
                reason[rows[sound]] = -1
                parts.append(found)
                done += len(rows)
            order = pa.array(place, mask=place < 0)
            decoded = pa.concat_arrays(parts).take(order) if parts else None
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:3],
                    pa.array(numbers, mask=sizes < 5),
                    reasons.take(pa.array(reason, mask=reason < 0)),
                    *(pc.struct_field(decoded, n) if parts else pa.nulls(len(batch), t) for n, t in types.items()),
                    *batch.columns[4:],
                ],
                names=schema.names,
            )

    carried = [F.col(c).alias(f"carry_{i}") for i, c in enumerate(carry)]
    source = spread_for_cpu(records.select("topic", "partition", "offset", "value", *carried))
    return source.mapInArrow(decode_batches, schema)


def reframe(records: DataFrame, schemas: SubjectSchemas) -> DataFrame:
    """Give each ``value`` the frame that its body calls for.

    A body is what follows the first 5 bytes, whatever they hold.  Of the
    schemas under which it decodes completely, the highest version counts:
    ``schema_id`` is that one's id, and ``value`` begins with its frame.  Where
    there is none, ``schema_id`` is null and ``value`` stays as it is.
    """
    newest = sorted(schemas.versions, key=schemas.versions.__getitem__, reverse=True)
    texts, at = dict(schemas.texts), records.columns.index("value")
    schema = T.StructType([*records.schema.fields, T.StructField("schema_id", T.IntegerType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(at)
            left = np.flatnonzero(pc.binary_length(values).fill_null(0).to_numpy() > 5)
            found = np.full(len(batch), -1, np.int32)
            for number in newest:
                try:
                    writer = parse_schema(texts[number])
                    nothing = {**writer, "fields": []}
                    _, sound = decode_records(values.take(pa.array(left)), writer, nothing, skip=5)
                except (AvroError, KeyError, TypeError, ValueError):
                    continue  # a version that cannot be read fits no body
                found[left[sound]] = number
                left = left[~sound]
            framed = [
                value if number < 0 else frame_header(number) + value[5:]
                for value, number in zip(values.to_pylist(), found.tolist())
            ]
            columns = [*batch.columns, pa.array(found, mask=found < 0)]
            columns[at] = pa.array(framed, pa.binary())
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return records.mapInArrow(find, schema)


# --- encoding ---------------------------------------------------------------------------


def frame_header(schema_id: int) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big")


def encode_frames(
    rows: DataFrame,
    schema_text: str,
    schema_id: int,
    keep: Sequence[str] = ("partition", "offset"),
) -> DataFrame:
    """Encode each row as a framed Avro ``value`` under one writer schema.

    Row columns are matched to schema fields by name; a field the rows lack
    takes its schema default.  Columns in ``keep`` pass through unchanged.
    """
    schema = parse_schema(schema_text)
    names = [f["name"] for f in schema["fields"] if f["name"] in rows.columns]
    kept = len(keep)
    carried = [F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)]
    out_schema = T.StructType([*rows.select(*keep).schema.fields, T.StructField("value", T.BinaryType())])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        header = pa.scalar(frame_header(schema_id))
        for batch in batches:
            records = pa.StructArray.from_arrays(batch.columns[kept:], names=names)
            values = pc.binary_join_element_wise(header, encode_values(records, schema), pa.scalar(b""))
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], values], names=out_schema.names)

    return spread_for_cpu(rows.select(*carried, *names)).mapInArrow(encode_batches, out_schema)
