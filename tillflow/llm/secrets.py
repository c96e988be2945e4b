"""Finding credentials in text: known shapes and unusually random strings.

Four kinds of span are reported, with code-point positions:

* ``assign`` -- a value given to a name such as ``password`` or ``api_key``;
* ``access`` -- a cloud access key id;
* ``hex``    -- a long run of lower-case hexadecimal digits;
* ``entropy`` -- a candidate string with a window whose Shannon entropy is
  above the limit of its character class.

The entropy of each window follows from the one before it: one character
enters, one leaves, and only their two counts change.  Strings on the allow
list (identifiers that are random but public) are not reported as entropy.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(
    r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Strings that may be keys: long runs of the characters keys are written in.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Least entropy, in bits a character, of a window of 20 characters that looks
# drawn at random from each character class.  Of random keys of 20 characters
# under one in a hundred lies below the first three; the last two are for
# strings that may be names in code or paths.
ENTROPY_LIMITS = {"hex": 2.75, "varied": 3.54, "one case": 3.38, "alphanumeric": 3.7, "base64": 3.9}

# Random-looking strings that are public by nature: UUIDs, and digests and
# keys that documentation marks as examples.
ALLOWED = (
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    r".*(?i:example|placeholder|changeme).*",
    r"(?:sha256|sha384|sha512|md5)[-=_].*",
)


def character_class(text: str) -> str | None:
    """The class whose entropy limit ``text`` has to reach; None for words and
    numbers.

    ``varied`` strings change between upper and lower case as by chance.
    Without a digit, only those can be keys.  Strings of one case with marks
    between their parts are dates, paths and names.
    """
    upper, lower = sum(map(str.isupper, text)), sum(map(str.islower, text))
    rarer = min(upper, lower)
    if not any(map(str.isdigit, text)):
        return "varied" if 10 * rarer >= 3 * len(text) else None
    if not upper + lower:
        return None
    if not text.strip("0123456789abcdef") or not text.strip("0123456789ABCDEF"):
        return "hex"
    if 5 * rarer >= len(text):
        return "varied"
    if text.rstrip("=").isalnum():
        return "alphanumeric" if rarer else "one case"
    return "base64" if rarer else None


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """Largest Shannon entropy, in bits, of any ``window`` characters in a row
    (of the whole text if it is shorter)."""
    size = min(window, len(text))
    if not size:
        return 0.0
    cost = [0.0, *(n * log2(n) for n in range(1, size + 1))]
    counts: dict[str, int] = {}
    total = 0.0  # sum of n * log2(n) over the characters' counts
    lowest = None
    for place, entering in enumerate(text):
        n = counts.get(entering, 0)
        if place >= size:
            leaving = text[place - size]
            m = counts[leaving]
            total += cost[m - 1] - cost[m]
            counts[leaving] = m - 1
            n = counts.get(entering, 0)
        counts[entering] = n + 1
        total += cost[n + 1] - cost[n]
        if place >= size - 1 and (lowest is None or total < lowest):
            lowest = total
    return log2(size) - lowest / size


def find_secrets(text: str, allowed: re.Pattern[str], limits: dict[str, float]) -> list[tuple[int, int, int]]:
    """Spans of ``text`` as (start, kind index, end), in that order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for m in _CANDIDATE.finditer(text):
        kind = character_class(m[0])
        if kind and not allowed.fullmatch(m[0]) and highest_entropy(m[0]) >= limits[kind]:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


_SPANS = "array<struct<start: int, kind: string, end: int>>"


def scan_secrets(
    docs: DataFrame,
    text: str = "text",
    into: str = "secrets",
    allowed: Iterable[str] = ALLOWED,
    limits: dict[str, float] | None = None,
    redact: str | None = None,
) -> DataFrame:
    """Add column ``into``: the secrets in each row's whole ``text``, by start.

    A null or empty text has none.  With ``redact``, ``text`` is replaced as
    well: each stretch covered by secrets becomes that marker.  Every row stays, repeated
    rows included, and other columns are untouched; a column named ``into``
    is replaced.  Rows never leave their partition.
    """
    pattern = re.compile("|".join(f"(?:{x})" for x in allowed) or r"(?!)", re.DOTALL)
    bounds = {**ENTROPY_LIMITS, **(limits or {})}
    kept = docs.drop(into)
    place = kept.columns.index(text)
    schema = kept.withColumn(into, F.lit(None).cast(_SPANS)).schema
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            found = [find_secrets(x, pattern, bounds) if x else [] for x in texts]
            columns = batch.columns
            if redact is not None:
                columns[place] = pa.array(
                    [redacted(x, s, redact) if s else x for x, s in zip(texts, found)], batch.column(place).type
                )
            spans = [[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in s] for s in found]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, kind)], names=[*batch.schema.names, into])

    return kept.mapInArrow(scan, schema)


def redacted(text: str, spans: list[tuple[int, int, int]], marker: str) -> str:
    """``text`` with every stretch covered by ``spans`` replaced by ``marker``."""
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], marker]
        done = max(done, end)
    return "".join([*parts, text[done:]])
