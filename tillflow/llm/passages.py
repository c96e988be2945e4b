"""Passages that documents share, exactly or with small changes.

1. Texts with the same words become one.  Each text gives *seeds*: 5-word
   shingles with the smallest hash of a sliding window, so any two texts with
   20 words in a row in common share a seed.
2. A text is first compared, for each seed, with one other text that has it:
   the first in a fixed order, or the last if it is the first itself.
3. All seeds that the two texts share are chained: both positions must rise,
   and gaps cost.  A Fenwick tree finds the best chain to go on from.
4. The words between a chain's seeds, and as many as a passage has on either
   side, are aligned.  Stretches of the alignment that are long and agree well
   enough are passages of both texts.  Most chains are one chance seed; a byte
   of each word around it shows that no passage can be there.
5. Then each seed of three texts or more is looked at in all of them.  Where a
   text's words around it are not yet in passages, the other texts that have
   the seed are held against them, the most similar first, until none can add
   a passage.  Those with a passage there go through steps 3 and 4 as well.  A passage that would add less than ten words to the
   ends of known ones is left to step 6.
6. Each stretch as long as a passage that is still left, and whose seeds all
   stand in other texts, is looked up by a hash of all its words.  So every
   word of a passage that two texts share word for word is found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.stored import discard, stored, stored_by
from tillflow.llm.words import mixed, shingles, split_words, text_slices

SEED_WORDS = 5
SEED_WINDOW = 16
PASSAGE_WORDS = 50
SIMILARITY = 0.8
# Words from seed to seed that end a passage, and what a word costs a chain, in seeds.
LONGEST_GAP = 40
GAP_COST = 0.01
# A key with more than one in this many rows is joined by broadcast.
COMMON_SHARE = 1_000
# Places of one seed that a task compares with as many others.
BLOCK_ROWS = 8_192
PAIRS_AT_ONCE = 4_096
# Texts of a seed that are aligned with another before the rest is looked at.
FIRST_TEXTS = 64

_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)


def sampled_seeds(hashes: np.ndarray, window: int = SEED_WINDOW) -> np.ndarray:
    """Places of the smallest hash of every ``window`` in a row.

    Where words go round in a circle, a hash is the smallest again and again;
    then only as many of its places stay as give every window one.
    """
    if len(hashes) <= window:
        return np.array([hashes.argmin()]) if len(hashes) else np.zeros(0, np.int64)
    rows = np.lib.stride_tricks.sliding_window_view(hashes, window)
    places = rows.argmin(axis=1) + np.arange(len(rows))  # never falls
    places = places[np.concatenate([[True], places[1:] != places[:-1]])]
    same = hashes[places[1:]] == hashes[places[:-1]]
    if not same.any():
        return places
    kept, at, listed, same = [0], 0, places.tolist(), [*same.tolist(), False]
    while at + 1 < len(listed):
        start, at = at, at + 1
        while same[start] and same[at] and listed[at + 1] - listed[start] <= window:
            at += 1
        kept.append(at)
    return places[kept]


def best_chains(places: np.ndarray, others: np.ndarray) -> list[list[tuple[int, int]]]:
    """Chains of shared seeds, as their places in both texts.

    Seeds are sorted by ``places``.  Every seed is in one chain at most.
    """
    count = len(places)
    ranks = np.searchsorted(np.unique(others), others) + 1
    size = int(ranks.max())
    tree = [(-np.inf, -1)] * (size + 1)  # best (score + cost so far, seed) by place in the other text
    score, before = [0.0] * count, [-1] * count
    a, b, r = places.tolist(), others.tolist(), ranks.tolist()
    start = 0
    while start < count:
        end = start
        while end < count and a[end] == a[start]:
            end += 1
        for i in range(start, end):
            best, at = (-np.inf, -1), r[i] - 1
            while at:
                best = max(best, tree[at])
                at &= at - 1
            gain = best[0] - GAP_COST * (a[i] + b[i])
            score[i] = 1 + max(gain, 0)
            if gain > 0:
                before[i] = best[1]
        for i in range(start, end):  # seeds at one place do not follow each other
            entry, at = (score[i] + GAP_COST * (a[i] + b[i]), i), r[i]
            while at <= size:
                tree[at] = max(tree[at], entry)
                at += at & -at
        start = end
    chains, used = [], [False] * count
    for last in sorted(range(count), key=lambda i: -score[i]):
        if used[last]:
            continue
        chain, i = [], last
        while i >= 0 and not used[i]:
            if chain and max(chain[-1][0] - a[i], chain[-1][1] - b[i]) > LONGEST_GAP:
                chains.append(chain[::-1])
                chain = []
            chain.append((a[i], b[i]))
            used[i], i = True, before[i]
        chains.append(chain[::-1])
    return chains


def matching_runs(one: list[int], other: list[int], seeds: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Equal runs of words, as (place in one, place in the other, length),
    of two texts in which the seeds of a chain stand at the same places."""
    (p, q), (x, y) = seeds[0], seeds[-1]
    while p and q and one[p - 1] == other[q - 1]:
        p, q = p - 1, q - 1
    while x < len(one) and y < len(other) and one[x] == other[y]:
        x, y = x + 1, y + 1
    places = [(0, 0), (p, q), *seeds[1:], (x, y), (len(one), len(other))]
    for (p, q), (a, b) in zip(places, places[1:]):
        if one[p:a] == other[q:b]:
            if a > p:
                yield p, q, a - p
        else:
            for i, j, n in SequenceMatcher(None, one[p:a], other[q:b], autojunk=False).get_matching_blocks():
                if n:
                    yield p + i, q + j, n


def alike_stretches(
    runs: Iterable[tuple[int, int, int]], least: int, similarity: float
) -> Iterator[tuple[int, int, int, int]]:
    """Stretches of an alignment as (start, end) in either text, of ``least``
    words or more, of which the share ``similarity`` agrees.

    A stretch goes on at its ends over changed words that as many equal ones
    follow, while its share stays high enough.
    """
    runs = list(runs)

    def gap(i: int) -> int:
        """Words between run ``i`` and the next."""
        (a, b, n), (c, d, _) = runs[i], runs[i + 1]
        return max(c - a, d - b) - n

    start = free = 0  # the run to look on from, and the first in no stretch yet
    while start < len(runs):
        score = best = (1 - similarity) * runs[start][2]
        first = last = end = start
        while end + 1 < len(runs):
            score -= similarity * gap(end)
            if score <= 0:
                break
            end += 1
            score += (1 - similarity) * runs[end][2]
            if score >= best:
                best, last = score, end
        start = last + 1
        while True:
            ways = []
            if first > free:
                ways.append((runs[first - 1][2], gap(first - 1), first - 1, last))
            if last + 1 < len(runs):
                ways.append((runs[last + 1][2], gap(last), first, last + 1))
            ways = [
                (best + (1 - similarity) * n - similarity * lost, i, j) for n, lost, i, j in ways if n >= lost
            ]
            if not ways or max(ways)[0] < 0:
                break
            best, first, last = max(ways)
        (a, b, _), (c, d, n) = runs[first], runs[last]
        if min(c + n - a, d + n - b) >= least:
            yield a, c + n, b, d + n
            start = free = last + 1


def agreeing(one: np.ndarray, other: np.ndarray, shift: int) -> np.ndarray:
    """Words of ``one`` that stand in ``other`` too, ``shift`` places away at
    most, for each row of two arrays with a number for each word, 0 for none."""
    width = one.shape[1]
    one, other = np.ascontiguousarray(one.T), np.ascontiguousarray(other.T)  # rows side by side compare faster
    equal = np.zeros(one.shape, bool)
    for k in range(-min(shift, width - 1), min(shift, width - 1) + 1):
        a, b = max(0, -k), width - max(0, k)
        equal[a:b] |= one[a:b] == other[a + k : b + k]
    return (equal & (one != 0)).T


def may_hold_passage(equal: np.ndarray, least: int, similarity: float) -> np.ndarray:
    """Whether enough of ``least`` words in a row or more agree, the first and
    the last among them, for each row of ``equal``."""
    count, width = equal.shape
    if width < least:
        return np.zeros(count, bool)
    score = np.zeros((width + 1, count), np.float32).T
    np.cumsum(equal - np.float32(similarity), axis=1, out=score[:, 1:])
    start = np.minimum.accumulate(np.where(equal, score[:, :-1], np.inf)[:, : width - least + 1], axis=1)
    return (equal[:, least - 1 :] & (score[:, least:] >= start - 0.01)).any(axis=1)


def _lists(column: pa.Array) -> list[np.ndarray]:
    """The lists of a column as arrays, those of structs with a row for each
    field.  Null is read as an empty list."""
    inner = column.flatten()
    fields = inner.flatten() if pa.types.is_struct(inner.type) else [inner]
    values = np.stack([f.to_numpy(zero_copy_only=False) for f in fields])
    ends = np.cumsum([0, *column.value_lengths().fill_null(0).to_pylist()])
    rows = [values[:, a:b] for a, b in zip(ends, ends[1:])]
    return rows if pa.types.is_struct(inner.type) else [row[0] for row in rows]


def _binary(rows: np.ndarray) -> pa.Array:
    """The bytes of each row."""
    width = rows.shape[1] * rows.itemsize
    data = pa.py_buffer(np.ascontiguousarray(rows))
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, data]).cast(pa.binary())


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, content, bounds in text_slices(batch.columns[-1]):
            words = split_words(content, bounds)
            hashes, first = shingles(words, SEED_WORDS)
            cuts = np.searchsorted(first, words.offsets)
            texts = list(zip(cuts, cuts[1:]))
            at = [sampled_seeds(hashes[a:b]) for a, b in texts]
            seeds = np.concatenate([hashes[a:b][p] for (a, b), p in zip(texts, at)]).view(np.int64)
            ends = pa.array(np.cumsum([0, *map(len, at)]), pa.int32())
            lengths = np.diff(words.offsets)
            place = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], lengths)
            with np.errstate(over="ignore"):
                sums = np.cumsum(words.hashes * (2 * place + 1).astype(np.uint64), dtype=np.uint64)
                sums = np.concatenate([np.zeros(1, np.uint64), sums])[words.offsets]
                keys = mixed(sums[1:] - sums[:-1]).view(np.int64)
            numbers = words.hashes.astype("<u4")
            kept = [numbers[a:b].tobytes() for a, b in zip(words.offsets, words.offsets[1:])]
            part = batch.slice(row, end - row)
            seeds = pa.StructArray.from_arrays([pa.array(seeds), pa.array(np.concatenate(at), pa.int32())], names=["seed", "at"])
            seeds = pa.ListArray.from_arrays(ends, seeds)
            found = [pa.array(keys, mask=lengths == 0), pa.array(lengths), seeds, pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *found], names=["id", "_key", "n_words", "_seeds", "_words"])


def _chain_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of rows sorted by text, other text and place; a text's rows for
    one other text may span batches."""
    names = ["_key", "_other", "a", "b"]
    rest: list[np.ndarray] | None = None

    def chains(columns: list[np.ndarray], cuts: np.ndarray) -> pa.RecordBatch:
        found = []
        for a, b in zip(cuts, cuts[1:]):
            for chain in best_chains(columns[2][a:b], columns[3][a:b]):
                found.append((columns[0][a], columns[1][a], *zip(*chain)))
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        values = zip(*found) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names=names)

    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns)]
        fresh = np.ones(len(columns[0]), bool)
        fresh[1:] = np.any([np.diff(c) != 0 for c in columns], axis=0)
        columns = [c[fresh] for c in columns]
        new = np.flatnonzero((np.diff(columns[0]) != 0) | (np.diff(columns[1]) != 0)) + 1
        last = new[-1] if len(new) else 0
        if last:
            yield chains(columns, np.concatenate([[0], new]))
        rest = [c[last:] for c in columns]
    if rest is not None and len(rest[0]):
        yield chains(rest, np.array([0, len(rest[0])]))


def open_stretches(
    seeds: np.ndarray, places: np.ndarray, shared: np.ndarray, spans: np.ndarray, words: int, least: int
) -> np.ndarray:
    """Starts of the stretches of ``least`` words that another text may have
    too and that lie in none of ``spans`` (rows of start and end).

    Two texts with the same stretch choose the same seeds from the windows
    inside it, so a seed that is not ``shared`` rules out every stretch that
    holds a window it was chosen from.
    """
    count = words - least + 1
    inside = least - SEED_WORDS + 1 - SEED_WINDOW  # windows in a stretch, less one
    if count <= 0:
        return np.zeros(0, np.int64)
    low, high = spans[:, 0], spans[:, 1] - least
    if inside >= 0 and len(places):
        # The first window that each seed was chosen from: a smaller hash
        # counts as soon as it enters, a larger one when the last has left.
        first = np.where(seeds[:-1] <= seeds[1:], places[:-1] + 1, places[1:] - SEED_WINDOW + 1)
        begin, end = np.concatenate([[0], first]), np.concatenate([first - 1, [words]])
        low, high = np.concatenate([low, begin[~shared] - inside]), np.concatenate([high, end[~shared]])
    low, high = np.clip(low, 0, count), np.clip(high + 1, 0, count)
    real = low < high
    closed = np.bincount(low[real], minlength=count + 1) - np.bincount(high[real], minlength=count + 1)
    return np.flatnonzero(np.cumsum(closed)[:count] == 0)


def stretch_hashes(words: np.ndarray, starts: np.ndarray, least: int) -> np.ndarray:
    """Hash of the ``least`` words from each of ``starts``."""
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(len(words), _ODD, np.uint64))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(words.astype(np.uint64) + np.uint64(1)) * powers)])
        back = np.cumprod(np.full(len(words), _ODD_INVERSE, np.uint64))
        return mixed((sums[starts + least] - sums[starts]) * back[starts])


def with_partner(rows: DataFrame, key: str, place: list[str]) -> DataFrame:
    """Rows whose ``key`` another text has as well, with one such text.

    Adds ``_rows``, the number of rows with the key, and ``_partner``: the text
    and ``place`` that come first of all that have it, or last for rows of the
    first text.  Keys with more than a thousandth of all rows, under a thousand in
    number, are broadcast, so that no task receives all rows of one of them.
    """
    ends = F.struct("_key", *place)
    groups = rows.groupBy(key).agg(F.min(ends).alias("_low"), F.max(ends).alias("_high"), F.count("*").alias("_rows"))
    groups = stored(groups.filter("_low._key != _high._key"), "shared-keys")
    common = F.col("_rows") > F.lit(rows.count() / COMMON_SHARE)
    few = F.broadcast(groups.filter(common))
    rest = rows.join(F.broadcast(groups.filter(common).select(key)), key, "left_anti")
    met = rows.join(few, key).unionByName(rest.join(groups.filter(~common), key))
    partner = F.when(F.col("_key") == F.col("_low._key"), F.col("_high")).otherwise(F.col("_low"))
    return met.withColumn("_partner", partner).drop("_low", "_high")


def aligned_passages(texts: DataFrame, places: DataFrame, pairs: DataFrame, least: int, similarity: float) -> DataFrame:
    """Passages that two texts share around ``pairs`` of places with the same seed.

    The other seeds that both have are chained with those, the first place of
    one text with the first of the other, and so on.
    """
    ends = F.struct("_key", "at").alias("a"), F.struct(F.col("_other").alias("_key"), F.col("_at").alias("at")).alias("b")
    pairs = pairs.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))
    pairs = pairs.select("a.*", F.col("b._key").alias("_other"), F.col("b.at").alias("_at"))
    own = places.select("_key", "seed", "_nth", "at")
    other = places.select(F.col("_key").alias("_other"), "seed", "_nth", F.col("at").alias("_at"))
    met = pairs.select("_key", "_other").distinct().join(own, "_key").join(other, ["_other", "seed", "_nth"])
    met = met.select("_key", "_other", "at", "_at").unionAll(pairs.select("_key", "_other", "at", "_at"))
    chains = (
        met.repartition("_key", "_other")
        .sortWithinPartitions("_key", "_other", "at", "_at")
        .mapInArrow(_chain_texts, "_key long, _other long, a array<long>, b array<long>")
    )
    chains = stored(chains, "chains")
    # A passage may reach past its outer seeds by all its words but a seed's.
    wide = max(least - SEED_WORDS, 0)
    shift = least - int(similarity * least)

    def word_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = bytes(wide)
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                key, text = batch.slice(at, 1_000).columns
                found = [none + np.maximum(np.frombuffer(t, "u1")[::4], 1).tobytes() + none for t in text.to_pylist()]
                yield pa.RecordBatch.from_arrays([key, pa.array(found, pa.binary())], names=["_key", "_bytes"])

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 10_000):
                part = batch.slice(at, 10_000)
                one, other = (
                    np.frombuffer(b"".join(c.to_pylist()), "u1").reshape(len(part), -1) for c in part.columns[-2:]
                )
                kept = pa.array(may_hold_passage(agreeing(one, other, shift), least, similarity))
                yield pa.RecordBatch.from_arrays(part.columns[:-2], names=part.schema.names[:-2]).filter(kept)

    single = F.size("a") == 1
    marks = texts.select("_key", "_words").mapInArrow(word_bytes, "_key long, _bytes binary")
    around = [F.col("_bytes").substr((F.col(s)[0] + 1).cast("int"), F.lit(2 * wide + SEED_WORDS)) for s in "ab"]
    lone = chains.filter(single).join(marks, "_key").select(*chains.columns, around[0].alias("one"))
    lone = lone.join(marks.withColumnRenamed("_key", "_other"), "_other").select(*lone.columns, around[1].alias("two"))
    lone = stored(lone.mapInArrow(likely, chains.schema), "lone-seeds")
    joined = chains.filter(~single).unionAll(lone)

    def words(seeds: str) -> list[Column]:
        begin = F.greatest(F.col(seeds)[0] - wide, F.lit(0))
        size = F.element_at(seeds, -1) + SEED_WORDS + wide - begin
        return [F.expr("_words").substr((4 * begin + 1).cast("int"), (4 * size).cast("int")), begin]

    one, begin_one = words("a")
    two, begin_two = words("b")
    full = texts.select("_key", "_words")
    cut = joined.join(full, "_key").select(*chains.columns, one.alias("one"), begin_one.alias("p"))
    cut = cut.join(full.withColumnRenamed("_key", "_other"), "_other").select(
        *cut.columns, two.alias("two"), begin_two.alias("q")
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                a, b = np.frombuffer(r["one"], "<u4").tolist(), np.frombuffer(r["two"], "<u4").tolist()
                p, q = r["p"], r["q"]
                runs = matching_runs(a, b, [(i - p, j - q) for i, j in zip(r["a"], r["b"])])
                for a0, a1, b0, b1 in alike_stretches(runs, least, similarity):
                    found.append((r["_key"], p + a0, p + a1, r["_other"]))
                    found.append((r["_other"], q + b0, q + b1, r["_key"]))
            values = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["_key", "start", "end", "_other"])

    spans = stored(cut.mapInArrow(align, "_key long, start long, end long, _other long").distinct(), "aligned")
    discard(chains, lone)
    return spans


def new_partners(
    texts: np.ndarray,
    words: np.ndarray,
    known: np.ndarray,
    others: np.ndarray,
    context: np.ndarray,
    least: int,
    similarity: float,
) -> Iterator[tuple[int, int]]:
    """Rows of texts that share a passage around a seed, where not yet ``known``.

    ``words`` holds the words around the seed in each of ``texts``, ``context``
    those in each of ``others``; the seed is in the middle.  Each of ``texts``
    is held against all ``others``.  A passage may lack few of its words in the
    other text, so most of its rare ones must be there: an index of the rare
    words finds the texts worth aligning, and leaves out no other passage.
    Of many, those with most words in the same places are aligned first; the
    others only where their rare words may add to the passages found.
    """
    lost = least - int(similarity * least)  # words of a passage that may differ
    middle = words.shape[1] // 2
    open = ~known & (words != 0)
    worth = np.flatnonzero((open.sum(axis=1) >= lost) & ((words != 0).sum(axis=1) >= least))

    def sides(row: np.ndarray) -> list[np.ndarray]:
        """Places of open words from the seed outwards, either way."""
        at = np.flatnonzero(row)
        ways = at[at >= middle - SEED_WORDS // 2], at[at <= middle + SEED_WORDS // 2][::-1]
        return [way for way in ways if len(way) >= lost]

    def alike(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Those pairs of rows that may share a passage, and which words agree."""
        parts = [(one[:0], other[:0], np.zeros((0, words.shape[1]), bool))]
        for at in range(0, len(one), PAIRS_AT_ONCE):
            i, j = one[at : at + PAIRS_AT_ONCE], other[at : at + PAIRS_AT_ONCE]
            same = agreeing(words[i], context[j], lost)
            kept = np.flatnonzero(may_hold_passage(same, least, similarity))
            kept = kept[may_hold_passage(agreeing(context[j[kept]], words[i[kept]], lost), least, similarity)]
            parts.append((i[kept], j[kept], same[kept]))
        one, other, same = (np.concatenate(c) for c in zip(*parts))
        return one, other, same

    def adding(text: int, left: np.ndarray, equal: np.ndarray, still: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of ``text`` and those of ``left`` that have passages with words
        in ``still``, which loses these words."""
        own = np.where(words[text] == 0, -1, words[text].astype(np.int64)).tolist()
        while True:
            if (still != (words[text] != 0)).any():
                adds = np.zeros(len(left), bool)
                for way in sides(still):
                    share = np.cumsum(equal[:, way], axis=1) >= similarity * np.arange(1, len(way) + 1)
                    adds |= share[:, lost - 1 :].any(axis=1)
                left, equal = left[adds], equal[adds]
            if not len(left):
                break
            best = left[(equal & still).sum(axis=1).argmax()]
            runs = matching_runs(own, context[best].tolist(), [(middle - SEED_WORDS // 2,) * 2])
            before = still.sum()
            for a, b, _, _ in alike_stretches(runs, least, similarity):
                still[a:b] = False
            if still.sum() < before:
                yield int(text), int(best)
            different = (context[left] != context[best]).any(axis=1)
            left, equal = left[different], equal[different]

    if len(worth) * len(others) <= PAIRS_AT_ONCE:
        one, other = np.nonzero(texts[worth][:, None] != others)
        one, other, same = alike(worth[one], other)
        cuts = [0, *(np.flatnonzero(np.diff(one)) + 1).tolist(), len(one)] if len(one) else []
        for begin, end in zip(cuts, cuts[1:]):
            yield from adding(one[begin], other[begin:end], same[begin:end], open[one[begin]].copy())
        return

    order = np.argsort(context, axis=None, kind="stable")
    values, holders = context.ravel()[order], order // context.shape[1]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (np.diff(values) != 0) | (np.diff(holders) != 0)
    values, holders = values[fresh], holders[fresh]
    begin, end = np.searchsorted(values, words[worth]), np.searchsorted(values, words[worth], "right")
    rare = (end - begin <= max(8, len(others) // 8)) & (words[worth] != 0)
    sums = np.zeros((len(worth), words.shape[1] + 1), np.int64)
    np.cumsum(rare + (words[worth] == 0) * (least + 1), axis=1, out=sums[:, 1:])
    needed = (sums[:, least:] - sums[:, :-least]).min(axis=1) - lost
    columns = np.ascontiguousarray(context.T)

    def holding(row: int, places: np.ndarray) -> np.ndarray:
        """How many of the rare words at ``places`` each other text has."""
        found = [holders[a:b] for a, b, r in zip(begin[row, places], end[row, places], rare[row, places]) if r]
        return np.bincount(np.concatenate([holders[:0], *found]), minlength=len(others))

    def may_add(row: int, still: np.ndarray) -> np.ndarray:
        """Whether the rare words let each other text add to what is known."""
        more = np.zeros(len(others), bool)
        for way in sides(still):
            missing = np.cumsum(rare[row, way]) - (1 - similarity) * np.arange(1, len(way) + 1)
            more |= holding(row, way) >= missing[lost - 1 :].min()
        return more

    for row, text in enumerate(worth):
        chosen, still = others != texts[text], open[text].copy()
        if needed[row] > 0:
            chosen &= holding(row, np.arange(words.shape[1])) >= needed[row]
        if known[text].any() and chosen.any():
            chosen &= may_add(row, still)
        left = np.flatnonzero(chosen)
        if len(left) > FIRST_TEXTS:
            # Those most like it go first: what they cover need not be looked for in the rest.
            score = (columns[still] == words[text][still][:, None]).sum(axis=0, dtype=np.uint16)
            left = left[np.argsort(~score[left], kind="stable")]
        size = FIRST_TEXTS
        while len(left):
            part, left = left[:size], left[size:]
            _, other, same = alike(np.full(len(part), text), part)
            before = still.sum()
            yield from adding(text, other, same, still)
            if still.sum() < before:
                left = left[may_add(row, still)[left]] if len(left) else left
            else:
                size = PAIRS_AT_ONCE


def further_partners(texts: DataFrame, places: DataFrame, spans: DataFrame, least: int, similarity: float) -> DataFrame:
    """Pairs of places around which texts share passages that ``spans`` lack a part of.

    All texts of a seed are compared.  Those of a common one are dealt into
    blocks, and every two blocks meet in a group of their own.
    """
    wide = max(least - SEED_WORDS, 0)
    width = 2 * wide + SEED_WORDS

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 1_000):
                part = batch.slice(row, 1_000)
                found = []
                columns = part["_key"].to_pylist(), part["_words"].to_pylist(), _lists(part["_places"]), _lists(part["_spans"])
                for key, text, (seed, at, rows), spans in zip(*columns):
                    words = np.zeros(len(text) // 4 + 2 * wide, "<u2")
                    words[wide : len(words) - wide] = np.maximum(np.frombuffer(text, "<u2")[::2], 1)
                    known = np.zeros(len(words), bool)
                    for start, end in spans.T:
                        known[wide + start : wide + end] = True
                    window = at[:, None] + np.arange(width)
                    near, covered = words[window], known[window]
                    open = (~covered & (near != 0)).any(axis=1)
                    found.append((seed, rows, np.full(len(at), key), at, open, near, np.packbits(covered, axis=1)))
                *numbers, near, covered = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, numbers), _binary(near), _binary(covered)],
                    names=["seed", "_rows", "_key", "at", "_open", "_around", "_known"],
                )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def partners(rows: pa.Table) -> Iterator[tuple[int, ...]]:
            """Of the rows of one group."""
            keys, at, own = (rows[c].to_numpy() for c in ("_key", "at", "_own"))
            if own.any() and not own.all():
                around = np.frombuffer(b"".join(rows["_around"].to_pylist()), "<u2").reshape(len(rows), -1)
                known = np.frombuffer(b"".join(rows["_known"].filter(rows["_own"]).to_pylist()), "u1")
                known = np.unpackbits(known.reshape(own.sum(), -1), axis=1, count=width).astype(bool)
                for i, j in new_partners(keys[own], around[own], known, keys[~own], around[~own], least, similarity):
                    yield keys[own][i], at[own][i], keys[~own][j], at[~own][j]

        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            group = np.stack([batch[c].to_numpy() for c in ("seed", "_i", "_j")])
            cuts = [0, *(np.flatnonzero((np.diff(group) != 0).any(axis=0)) + 1).tolist(), len(batch)]
            found = []
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                if rest and any(rest[0][c][0] != part[c][0] for c in ("seed", "_i", "_j")):
                    found += partners(pa.Table.from_batches(rest))
                    rest = []
                rest.append(part)
            yield pairs(found)
        if rest:
            yield pairs(list(partners(pa.Table.from_batches(rest))))

    def pairs(found: list[tuple[int, ...]]) -> pa.RecordBatch:
        values = np.array(found, np.int64).reshape(-1, 4).T
        return pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["_key", "at", "_other", "_at"])

    # Two texts with a seed of their own have been compared.
    seeds = places.filter("_rows > 2").groupBy("_key").agg(F.collect_list(F.struct("seed", "at", "_rows")).alias("_places"))
    known = spans.groupBy("_key").agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    around = texts.select("_key", "_words").join(seeds, "_key").join(known, "_key", "left").mapInArrow(
        surroundings, "seed long, _rows long, _key long, at long, _open boolean, _around binary, _known binary"
    )
    around = stored(around, "surroundings")
    blocks = F.ceil(F.col("_rows") / BLOCK_ROWS).cast("int")
    block = F.pmod(F.xxhash64("_key"), blocks).cast("int")
    every = F.explode(F.sequence(F.lit(0), blocks - 1))
    own = around.filter("_open").select("seed", block.alias("_i"), every.alias("_j"), F.lit(True).alias("_own"), "_key", "at", "_around", "_known")
    other = around.join(around.filter("_open").select("seed").distinct(), "seed", "left_semi").select(
        "seed", every.alias("_i"), block.alias("_j"), F.lit(False).alias("_own"), "_key", "at", "_around", F.lit(b"").alias("_known")
    )
    # A given number of tasks, since little data makes much work here.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = own.unionAll(other).repartition(tasks, "seed", "_i", "_j").sortWithinPartitions("seed", "_i", "_j")
    met = stored(met.mapInArrow(compared, "_key long, at long, _other long, _at long"), "further-pairs")
    discard(around)
    return met


def unmatched_stretches(texts: DataFrame, places: DataFrame, spans: DataFrame, least: int) -> DataFrame:
    """Passages that texts share word for word and that are not in ``spans``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 1_000):
                found = [(np.zeros(0, np.int64),) * 3]
                part = batch.slice(row, 1_000)
                lists = (_lists(part[c]) for c in ("_seed", "_at", "_shared", "_spans"))
                for key, text, seeds, at, shared, spans in zip(part["_key"].to_pylist(), part["_words"].to_pylist(), *lists):
                    words = np.frombuffer(text, "<u4")
                    common = np.isin(at, shared)
                    starts = open_stretches(seeds.view(np.uint64), at.astype(np.int64), common, spans.T, len(words), least)
                    if len(starts):
                        hashes = stretch_hashes(words, starts, least).view(np.int64)
                        found.append((hashes, np.full(len(starts), key), starts))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, names=["stretch", "_key", "at"])

    shared = places.groupBy("_key").agg(F.collect_set("at").alias("_shared"))
    known = spans.groupBy("_key").agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    seeds = [F.col("_seeds.seed").alias("_seed"), F.col("_seeds.at").alias("_at")]
    long = texts.filter(F.col("n_words") >= least).select("_key", "_words", *seeds)
    open = long.join(shared, "_key").join(known, "_key", "left")
    stretches = stored(open.mapInArrow(hashed, "stretch long, _key long, at long"), "stretches")
    met = with_partner(stretches, "stretch", ["at"]).select(
        "_key", "at", F.col("_partner._key").alias("_other"), (F.col("at") - F.col("_partner.at")).alias("_shift")
    )
    # Stretches that start one after the other in both texts are one passage.
    order = Window.partitionBy("_key", "_other", "_shift").orderBy("at")
    runs = met.withColumn("_run", F.col("at") - F.row_number().over(order))
    return runs.groupBy("_key", "_other", "_shift", "_run").agg(
        F.min("at").alias("start"), (F.max("at") + least).alias("end")
    ).select("_key", "start", "end", "_other")


def repeated_passages(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    least: int = PASSAGE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Passages of each document that stand in others too.

    Returns one row for each row of ``docs``: ``id``, ``n_words``,
    ``n_repeated`` (words in such passages) and ``passages``, a sorted array
    of ``start``, ``end`` (words, end exclusive) and ``other``, the id of a
    document that has it.  Passages have ``least`` words or more, of which the
    share ``similarity`` agrees in order; every word of those that agree word for
    word is found, if need be in two that overlap.  A document with exact copies is one
    passage.  Texts that are null or without words have none.
    """
    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id].dataType),
            T.StructField("_key", T.LongType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("_seeds", T.ArrayType(T.StructType([T.StructField("seed", T.LongType()), T.StructField("at", T.IntegerType())]))),
            T.StructField("_words", T.BinaryType()),
        ]
    )
    read = stored(docs.select(F.col(id).alias("id"), text).mapInArrow(_read_words, schema), "text-words")
    rows = stored(read.select("id", "_key", "n_words"), "text-keys")
    known = rows.filter("_key is not null")
    texts = stored_by(
        read.filter("_key is not null").groupBy("_key").agg(
            F.min("id").alias("_first"),
            F.max("id").alias("_last"),
            F.count("*").alias("_copies"),
            F.max("n_words").alias("n_words"),
            F.first(F.struct("_seeds", "_words")).alias("_t"),
        ).select("_key", "_first", "_last", "_copies", "n_words", "_t.*"),
        "texts",
        "_key",
    )
    discard(read)
    seeds = texts.select("_key", F.explode("_seeds").alias("_s")).select("_key", "_s.*")
    places = stored(
        with_partner(seeds, "seed", ["at"]).select(
            "_key",
            "at",
            "seed",
            "_rows",
            F.row_number().over(Window.partitionBy("_key", "seed").orderBy("at")).alias("_nth"),
            F.col("_partner._key").alias("_other"),
            F.col("_partner.at").alias("_at"),
        ),
        "seeds",
    )
    spans = aligned_passages(texts, places, places, least, similarity)
    further = further_partners(texts, places, spans, least, similarity)
    spans = spans.unionAll(aligned_passages(texts, places, further, least, similarity))
    discard(further)
    spans = spans.unionAll(unmatched_stretches(texts, places, spans, least))
    # A text that many others repeat gets each of its spans once.
    spans = spans.groupBy("_key", "start", "end").agg(F.min("_other").alias("_other"))
    names = texts.select(F.col("_key").alias("_other"), F.col("_first").alias("other"))
    spans = spans.join(names, "_other").select("_key", F.struct("start", "end", "other").alias("_span"))
    covered = F.aggregate(
        F.sort_array(F.collect_set("_span")),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(s["end"] - F.greatest(s["start"], done["end"]), F.lit(0))).alias("n"),
            F.greatest(done["end"], s["end"]).alias("end"),
        ),
    )
    found = spans.groupBy("_key").agg(F.sort_array(F.collect_set("_span")).alias("_spans"), covered["n"].alias("_n"))
    whole = (F.col("_copies") > 1) & (F.col("n_words") >= least)
    by_text = stored(
        texts.select("_key", "_first", "_last", whole.alias("_whole")).join(found, "_key", "left").filter("_whole or _n > 0"),
        "repeated",
    )
    discard(texts, places)
    copy = F.when(F.col("id") == F.col("_first"), F.col("_last")).otherwise(F.col("_first"))
    itself = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end"), copy.alias("other")))
    none = F.filter(itself, lambda s: F.lit(False))
    repeated = known.select("id", "_key", "n_words").join(by_text, "_key", "left").select(
        "id",
        "n_words",
        F.when(F.col("_whole"), F.col("n_words")).otherwise(F.coalesce("_n", F.lit(0).cast("long"))).alias("n_repeated"),
        F.when(F.col("_whole"), itself).otherwise(F.coalesce("_spans", none)).alias("passages"),
    )
    empty = rows.filter("_key is null").select(
        "id", "n_words", F.lit(0).cast("long").alias("n_repeated"), F.filter(F.array(F.struct(F.col("n_words").alias("start"), F.col("n_words").alias("end"), F.col("id").alias("other"))), lambda s: F.lit(False)).alias("passages")
    )
    return repeated.unionAll(empty)
