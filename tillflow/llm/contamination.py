"""Benchmark passages in documents, by a prefix-filtered set join.

An item's windows are its runs of ``window`` words.  A document holds a
window only if it holds every shingle of it, so looking for the window's
rarest shingle is enough to find all places where it may occur:

1. one pass over the documents keeps the stretches made of shingles that some
   item has, as a fixed-size bit table tells;
2. shingles are counted in those stretches, and each window is joined on its
   rarest one;
3. a match must leave room for the whole window around the shingle, whose
   words are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.stored import stored
from tillflow.llm.words import folded_text, shingles, split_words, text_slices

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
# Bytes of the table of shingles that items have (8 places each).
TABLE_BYTES = 1 << 24

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"
_STRETCHES = T.ArrayType(
    T.StructType([T.StructField("start", T.IntegerType()), T.StructField("words", T.ArrayType(T.StringType()))])
)


def words_of(text: str) -> Column:
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(_WORD), F.lit(1))


def _bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte and bit of each shingle in a table of ``size`` bytes."""
    place = hashes % np.uint64(size * 8)
    return (place >> np.uint64(3)).astype(np.int64), (1 << (place & np.uint64(7)).astype(np.int64)).astype(np.uint8)


def shingle_table(items: DataFrame, text: str, size: int) -> np.ndarray:
    """A bit table of all shingles of ``items``: ``size`` bytes, however many."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, np.uint8)
        for batch in batches:
            for _, _, content, bounds in text_slices(batch.column(0)):
                words = split_words(content, bounds)
                for n in range(1, SHINGLE_WORDS + 1):
                    hashes, first = shingles(words, n)
                    if n < SHINGLE_WORDS:  # only items of exactly n words are shingles of n
                        counts = np.diff(words.offsets)
                        alone = words.offsets[:-1][counts == n]
                        hashes = hashes[np.isin(first, alone)]
                    np.bitwise_or.at(table, *_bits(hashes, size))
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(table[used].astype(np.int64))], names=["at", "bits"])

    table = np.zeros(size, np.uint8)
    used = items.select(text).mapInArrow(fill, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits"))
    found = used.toPandas()
    table[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.uint8)
    return table


def _shingle(words: Column, at: Column, n: Column) -> Column:
    return F.array_join(F.slice(words, at, n), " ")


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    carry: tuple[str, ...] = ("doc_id",),
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """How much of each document lies in windows of benchmark items.

    Returns, for every row of ``docs``, its columns ``carry`` and

    * ``n_words`` -- words of the whole text;
    * ``n_hit``   -- words inside any occurrence of a window;
    * ``items``   -- sorted ids, as text, of the items with an occurring window.

    Windows are ``window`` words in a row, or a whole item that has fewer.
    Texts and items that are null or have no words match nothing, an item
    without an id counts only towards ``n_hit``, and repeated rows of either
    table change nothing for others.  Carried columns must not be named as
    the added ones.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(shingle_table(items, item_text, TABLE_BYTES))
    carried, at = [docs.schema[c] for c in carry], [*dict.fromkeys([*carry, text])].index(text)
    schema = T.StructType([*carried, T.StructField("n_words", T.LongType()), T.StructField("_stretches", _STRETCHES)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, content, bounds in text_slices(batch.column(at)):
                words = split_words(content, bounds)
                found = _stretches(words, folded_text(content), bounds, table.value)
                part = batch.slice(row, end - row)
                counts = pa.array(np.diff(words.offsets))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(carry)], counts, pa.array(found, _ARROW_STRETCHES)], names=schema.names
                )

    read = docs.select(*dict.fromkeys([*carry, text])).mapInArrow(scan, schema)
    rows = stored(read.withColumn("_row", F.monotonically_increasing_id()), "contamination")

    size = F.size("_words")
    span = F.least(size, F.lit(window))
    windows = (
        items.select(F.col(item_id).cast("string").alias("_item"), words_of(item_text).alias("_words"))
        .filter(size > 0)
        .select("_item", span.alias("_span"), F.explode(F.sequence(F.lit(1), size - span + 1)).alias("_at"), "_words")
        .select("_item", F.slice("_words", F.col("_at"), F.col("_span")).alias("_window"))
        .distinct()
    )
    length = F.size("_window")
    n = F.least(length, F.lit(SHINGLE_WORDS))
    parts = windows.select("_window").distinct().select(
        "_window", n.alias("_n"), F.posexplode(F.sequence(F.lit(1), length - n + 1)).alias("_before", "_at")
    ).select("_window", "_before", _shingle(F.col("_window"), F.col("_at"), F.col("_n")).alias("_shingle"))

    # Every shingle of the stretches, with the words a window around it may need.
    stretch = rows.filter(F.size("_stretches") > 0).select("_row", F.explode("_stretches").alias("_s"))
    total, reach = F.size("_s.words"), window - 1
    lengths = [r[0] for r in windows.select(n).distinct().collect()]  # at most SHINGLE_WORDS values
    places = stretch.select(
        "_row", "_s", F.explode(F.array(*map(F.lit, lengths)) if lengths else F.array().cast("array<int>")).alias("_n")
    ).filter(total >= F.col("_n")).select(
        "_row", "_s", "_n", F.explode(F.sequence(F.lit(1), total - F.col("_n") + 1)).alias("_at")
    )
    first = F.greatest(F.col("_at") - reach, F.lit(1))
    places = places.select(
        "_row",
        (F.col("_s.start") + F.col("_at") - 1).alias("_place"),
        _shingle(F.col("_s.words"), F.col("_at"), F.col("_n")).alias("_shingle"),
        F.slice("_s.words", first, F.lit(2 * window)).alias("_near"),
        (F.col("_at") - first).alias("_led"),
    )

    common = places.groupBy("_shingle").agg(F.count("*").alias("_seen"))
    rarest = (
        parts.join(common, "_shingle")  # a window with a shingle found nowhere cannot occur
        .groupBy("_window")
        .agg(F.min(F.struct("_seen", "_shingle", "_before")).alias("_rarest"))
        .select("_window", "_rarest._shingle", "_rarest._before")
    )
    begin = F.col("_led") - F.col("_before")
    hits = (
        places.join(rarest, "_shingle")
        .filter((begin >= 0) & (begin + length <= F.size("_near")))
        .filter(F.slice("_near", begin + 1, length) == F.col("_window"))
        .select("_row", (F.col("_place") - F.col("_before")).alias("_start"), "_window")
    )
    covered = F.array_distinct(
        F.flatten(F.transform(F.collect_set(F.struct("_start", "_end")), lambda x: F.sequence(x["_start"], x["_end"])))
    )
    hit = (
        hits.select("_row", "_start", (F.col("_start") + length - 1).alias("_end"))
        .groupBy("_row")
        .agg(F.size(covered).cast("long").alias("n_hit"))
    )
    named = (
        hits.select("_row", "_window")
        .distinct()
        .join(windows, "_window")
        .groupBy("_row")
        .agg(F.sort_array(F.collect_set("_item")).alias("items"))
    )
    return rows.join(hit.join(named, "_row"), "_row", "left").select(
        *carry,
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


_ARROW_STRETCHES = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.list_(pa.string()))]))


def _stretches(words, folded: bytes, bounds: np.ndarray, table: np.ndarray) -> list[list[dict]]:
    """For each text, its longest runs of words made of shingles in ``table``."""
    covered = np.zeros(len(words.hashes) + 1, dtype=bool)
    for n in range(1, SHINGLE_WORDS + 1):
        hashes, first = shingles(words, n)
        at, bit = _bits(hashes, len(table))
        found = first[table[at] & bit != 0]
        for k in range(n):
            covered[found + k] = True
    result: list[list[dict]] = [[] for _ in range(len(bounds) - 1)]
    index = np.flatnonzero(covered)
    if not len(index):
        return result
    owner = np.searchsorted(words.offsets, index, side="right") - 1
    breaks = np.flatnonzero((np.diff(index) > 1) | (np.diff(owner) > 0)) + 1
    for run, text in zip(np.split(index, breaks), owner[np.concatenate([[0], breaks])].tolist()):
        base = int(bounds[text])
        spans = zip(words.starts[run].tolist(), words.ends[run].tolist())
        found = [folded[base + a : base + b].decode() for a, b in spans]
        result[text].append({"start": int(run[0] - words.offsets[text]), "words": found})
    return result
