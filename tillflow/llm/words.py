"""Words of a text column as numpy arrays, hashed without leaving Arrow.

A word is a run of ASCII letters, digits and non-ASCII characters; every
other ASCII character separates words, and A-Z count as a-z.  All of these
rules hold on single UTF-8 bytes, so a whole batch of texts is split and
hashed with a few array operations over its byte buffer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes hashed at a time: bounds the temporary arrays to some 20 MB.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 1_000

_random = np.random.default_rng(20240101)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _folded_bytes() -> np.ndarray:
    """Byte -> itself in lower case if it belongs to a word, else 0."""
    table = np.zeros(256, dtype=np.uint8)
    for low, high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[low : high + 1] = np.arange(low, high + 1)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


_FOLDED = _folded_bytes()


class Words(NamedTuple):
    """Words of consecutive texts: ``hashes[offsets[i]:offsets[i + 1]]``
    belong to text ``i``; ``starts`` and ``ends`` are byte positions in it."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit ``values`` over the whole result."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def hash_runs(content: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Hash of each run of bytes; runs follow each other from ``firsts``."""
    lengths = np.diff(firsts, append=len(content))
    place = np.arange(len(content)) - np.repeat(firsts, lengths)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
        return mixed(np.add.reduceat(_BYTE_VALUES[content] * powers[place], firsts))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes, offsets) of a string column, null read as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    content = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``size`` bytes:
    (first row, end row, bytes, offsets).  A longer text is a run of its own."""
    for start in range(0, len(column), SLICE_ROWS):
        part = column.slice(start, SLICE_ROWS)
        content, bounds = text_buffer(part)
        row = 0
        while row < len(part):
            end = int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1
            end = min(max(end, row + 1), len(part))
            yield start + row, start + end, content[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
            row = end
        pa.default_memory_pool().release_unused()


def folded_text(content: np.ndarray) -> bytes:
    """The bytes with A-Z in lower case and those outside words as 0."""
    return _FOLDED[content].tobytes()


def split_words(content: np.ndarray, bounds: np.ndarray) -> Words:
    """Words of the texts ``content[bounds[i]:bounds[i + 1]]``."""
    folded = _FOLDED[content]
    inside = folded != 0
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # A text's first byte starts a word even where the text before ended in one.
    edges = np.unique(bounds[(bounds > 0) & (bounds < len(content))])
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), none, none)
    lengths = ends - starts
    hashes = hash_runs(folded[inside], np.cumsum(lengths) - lengths)
    offsets = np.searchsorted(starts, bounds)
    base = np.repeat(bounds[:-1], np.diff(offsets))
    return Words(hashes, offsets, starts - base, ends - base)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words of one text, and the index of
    each one's first word in ``words.hashes``."""
    count = len(words.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    combined = np.full(count, n, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(n):
            combined = combined * _STEP + words.hashes[k : k + count]
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    first = np.flatnonzero(text[:count] == text[n - 1 :])
    return mixed(combined[first]), first
