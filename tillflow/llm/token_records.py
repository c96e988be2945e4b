"""Token sequences in record files that trainers read in any order.

A data file is a chain of records, framed as in TFRecord files, so that
readers of that format open them too:

    length of the content    unsigned 64-bit
    check of the length      unsigned 32-bit
    content                  the sequence's token ids, 2 or 4 bytes each
    check of the content     unsigned 32-bit

Checks are masked CRC-32C values; all numbers are little-endian.  A separate
Parquet index says where each record lies, so a reader can fetch records one
by one in a shuffled order, or all of them from end to end.

The index is also what makes a run whole: each attempt of a task writes a file
of its own, and only files of successful attempts are in the index.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes that frame a record's content before and after.
HEAD, TAIL = 12, 4

# Adjacent records are read together up to this many bytes.
READ_BYTES = 1 << 22

INDEX = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("file_number", T.IntegerType()),
        T.StructField("record", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("id_bytes", T.IntegerType()),
    ]
)

_POLYNOMIAL = 0x82F63B78  # CRC-32C, lowest bit first
_MASK = np.uint32(0xA282EAD8)


# Runs are filled up to whole blocks of this many bytes.
_BLOCK = 64


@lru_cache(maxsize=64)
def _zeros_after(level: int) -> np.ndarray:
    """What four times ``2 ** level`` zero bytes turn the low and the high
    half of a CRC into."""
    if level:
        half = _zeros_after(level - 1)
        return _advanced(half.reshape(-1), half).reshape(2, 1 << 16)
    table = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(_POLYNOMIAL), np.uint32(0))
    # The low half of a word is followed by its high half.
    return np.stack([table[table & 0xFFFF] ^ (table >> 16), table])


def _advanced(states: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][states & 0xFFFF] ^ table[1][states >> 16]


def crc32c(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """CRC-32C of each run of bytes ``content[bounds[i]:bounds[i + 1]]``.

    A CRC is linear, so that of two halves is the first one's, moved past as
    many zeros as the second has bytes, plus the second one's.  All runs are
    halved together until one number is left of each.
    """
    sizes = np.diff(bounds)
    # Zeros in front of a run do not change its value.
    blocks = np.maximum(-(-sizes // _BLOCK), 1)
    zeros, raw = bytes(_BLOCK), content.tobytes()
    parts = zip((_BLOCK * blocks - sizes).tolist(), bounds[:-1].tolist(), bounds[1:].tolist())
    filled = np.frombuffer(bytearray().join(p for n, a, b in parts for p in (zeros[:n], raw[a:b])), np.uint8)
    ends = _BLOCK * np.cumsum(blocks)
    for k in range(4):  # a CRC starts from all ones
        filled[(ends - sizes + k)[sizes > k]] ^= 0xFF
    states, counts = _advanced(filled.view("<u4"), _zeros_after(0)), blocks * (_BLOCK // 4)
    level = 0
    while len(states) > len(counts):
        odd = counts & 1
        if odd.any():
            even = np.zeros(int((counts + odd).sum()), np.uint32)
            even[np.arange(len(states)) + np.repeat(np.cumsum(odd), counts)] = states
            states = even
        states = _advanced(states[0::2], _zeros_after(level)) ^ states[1::2]
        counts, level = (counts + odd) // 2, level + 1
    # What is left of the ones where a run has fewer than four bytes.
    short = np.uint32(0xFFFFFFFF) >> np.minimum(8 * sizes, 31).astype(np.uint32)
    return ~(states ^ np.where(sizes < 4, short, np.uint32(0)))


def masked(checks: np.ndarray) -> np.ndarray:
    """Checks as they are stored, so that a CRC over CRCs stays meaningful."""
    return ((checks >> np.uint32(15)) | (checks << np.uint32(17))) + _MASK


def record_heads(sizes: np.ndarray) -> bytes:
    """The lengths of records with their checks."""
    heads = np.zeros(len(sizes), np.dtype([("length", "<u8"), ("check", "<u4")]))
    heads["length"] = sizes
    heads["check"] = masked(crc32c(sizes.astype("<u8").view(np.uint8), 8 * np.arange(len(sizes) + 1)))
    return heads.tobytes()


def framed(content: np.ndarray, bounds: np.ndarray) -> Iterator[bytes]:
    """The parts of a data file that hold the given contents."""
    heads = record_heads(np.diff(bounds))
    tails = masked(crc32c(content, bounds)).astype("<u4").tobytes()
    raw = content.tobytes()
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        yield heads[HEAD * i : HEAD * (i + 1)]
        yield raw[a:b]
        yield tails[TAIL * i : TAIL * (i + 1)]


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.fill_null(b"").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content[bounds[0] : bounds[-1]], bounds - bounds[0]


def write_token_records(sequences: DataFrame, folder: str, ids: str = "ids", id_bytes: int = 4) -> None:
    """Write each row's token ids as a record under the new ``folder``.

    ``ids`` holds little-endian unsigned 32-bit integers; null counts as no
    ids.  With ``id_bytes`` of 2 each id takes two bytes, and one above 65,535
    stops the job.  Records keep the order of the rows: sort them before.
    Every row gives a record, repeated rows too.

    All other columns go to the index, next to those of ``INDEX``, which
    replace columns of the same names.  ``folder`` lies on storage that all
    executors reach and that pyarrow can write.
    """
    if id_bytes not in (2, 4):
        raise ValueError("ids take 2 or 4 bytes")
    kept = sequences.select(*(c for c in sequences.columns if c not in (*INDEX.names, ids)), ids)
    schema = T.StructType([*kept.drop(ids).schema.fields, *INDEX.fields])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        name = f"{number:06d}-{uuid.uuid4().hex}.records"
        store, base = fs.FileSystem.from_uri(folder)
        file, record, offset = None, 0, 0
        try:
            for batch in batches:
                for start in range(0, len(batch), 1000):
                    part = batch.slice(start, 1000)
                    content, bounds = _binary(part.column(part.num_columns - 1))
                    if id_bytes == 2:
                        wide = content.view("<u4")
                        if len(wide) and wide.max() > 0xFFFF:
                            raise ValueError(f"token id {wide.max()} does not fit into 2 bytes")
                        content, bounds = wide.astype("<u2").view(np.uint8), bounds // 2
                    if file is None:
                        store.create_dir(f"{base}/data")
                        file = store.open_output_stream(f"{base}/data/{name}")
                    file.write(b"".join(framed(content, bounds)))
                    places = np.arange(len(part))
                    columns = [
                        pa.array([name] * len(part)),
                        pa.array(np.full(len(part), number, np.int32)),
                        pa.array(record + places),
                        pa.array(offset + bounds[:-1] + (HEAD + TAIL) * places),
                        pa.array(np.diff(bounds) // id_bytes),
                        pa.array(np.full(len(part), id_bytes, np.int32)),
                    ]
                    record += len(part)
                    offset += int(bounds[-1]) + (HEAD + TAIL) * len(part)
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], names=schema.names)
        finally:
            if file is not None:
                file.close()

    kept.mapInArrow(write, schema).write.parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str, seed: int | None = None) -> DataFrame:
    """The index of ``folder`` with each record's token ids in column ``ids``.

    Ids are little-endian unsigned 32-bit integers again, whatever they take
    in the files.  With a ``seed``, rows come in an order shuffled by it, over
    all files; only the index is shuffled for that.  Otherwise neighbouring
    records are read together.  A record whose length or check is wrong stops
    the job.  ``start`` is the number of ids in all records before it.
    """
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("file_number").agg(F.sum("n_tokens").alias("n")).orderBy("file_number").collect()
    firsts = dict(zip((f.file_number for f in files), np.cumsum([0, *(f.n for f in files)]).tolist()))
    order = ["file_number", "record"] if seed is None else [F.xxhash64("file_number", "record", F.lit(seed)), "file"]
    placed = index.repartitionByRange(max(len(files), 1), *order).sortWithinPartitions(*order)
    at = {name: index.columns.index(name) for name in INDEX.names}
    schema = T.StructType([*index.schema.fields, T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            names = batch.column(at["file"]).to_pylist()
            number, record, offset, tokens, width = (
                batch.column(at[c]).to_numpy(zero_copy_only=False) for c in INDEX.names[1:]
            )
            sizes = tokens * width
            ends = offset + sizes + HEAD + TAIL
            row = 0
            while row < len(batch):
                end = row + 1
                while (
                    end < len(batch)
                    and names[end] == names[row]
                    and offset[end] == ends[end - 1]
                    and ends[end] - offset[row] <= READ_BYTES
                ):
                    end += 1
                if names[row] != name:
                    name, file = names[row], store.open_input_file(f"{base}/data/{names[row]}")
                raw = file.read_at(int(ends[end - 1] - offset[row]), int(offset[row]))
                ids = _checked(raw, offset[row:end] - offset[row], sizes[row:end], name)
                wide = ids.view(f"<u{width[row]}").astype("<u4")
                bounds = np.concatenate([[0], np.cumsum(4 * tokens[row:end])]).astype(np.int32)
                values = pa.Array.from_buffers(pa.binary(), end - row, [None, pa.py_buffer(bounds), pa.py_buffer(wide)])
                before = (offset[row:end] - (HEAD + TAIL) * record[row:end]) // width[row:end]
                start = before + np.array([firsts[n] for n in number[row:end].tolist()])
                others = [c.slice(row, end - row) for c in batch.columns]
                yield pa.RecordBatch.from_arrays([*others, pa.array(start), values], names=schema.names)
                row = end

    return placed.mapInArrow(read, schema)


def _checked(raw: bytes, offsets: np.ndarray, sizes: np.ndarray, name: str) -> np.ndarray:
    """The contents of framed records that follow each other in ``raw``."""
    places = list(zip(offsets.tolist(), sizes.tolist()))
    heads = b"".join(raw[a : a + HEAD] for a, _ in places)
    tails = b"".join(raw[a + HEAD + n : a + HEAD + n + TAIL] for a, n in places)
    content = np.frombuffer(b"".join(raw[a + HEAD : a + HEAD + n] for a, n in places), np.uint8)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    if heads != record_heads(sizes) or tails != masked(crc32c(content, bounds)).astype("<u4").tobytes():
        raise ValueError(f"a record of {name} is damaged")
    return content
