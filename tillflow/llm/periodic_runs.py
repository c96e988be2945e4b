"""Stretches of a text that repeat themselves: "a b c a b c a b c ...".

A *run* is a stretch of words with a smallest period ``p`` (words ``p`` apart
are equal) and at least two periods long, which no neighbouring word extends.
By the runs theorem every run holds a *Lyndon root*: the longest Lyndon word
that begins at some place, for the order of words or for its reverse.  So two
candidates for each place are enough:

1. Suffix trees of the words and of their reversal are built by Ukkonen's
   algorithm.
2. A walk through a tree keeps the shallowest node between neighbouring
   leaves; a table of minima over it gives the lowest common ancestor of two
   leaves, and so how far two places agree, in constant time.
3. The longest Lyndon word at a place ends where the next smaller suffix
   begins.  Each is extended to both sides as far as its period holds.

Every run lies within words whose neighbourhood occurs twice in the text, so
trees are built for those stretches only.  A distinct word after each stretch
lets many of them share a tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillflow.llm.words import mixed, text_slices

# Words that share a suffix tree; a longer stretch has one of its own.
TREE_WORDS = 20_000

RUNS = T.ArrayType(
    T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")]), False
)


class SuffixTree:
    """The suffix tree of ``text``, numbers whose last one occurs once."""

    def __init__(self, text: list[int]) -> None:
        self.text = text
        self.alphabet = max(text) + 1
        self.starts, self.ends, self.suffixes = [0], [0], [-1]  # by node; 0 is the root
        self.children: dict[int, int] = {}  # node * alphabet + first number -> node
        self._build()

    def _build(self) -> None:
        text, alphabet, children = self.text, self.alphabet, self.children
        starts, ends, suffixes, links = self.starts, self.ends, self.suffixes, [0]
        size = len(text)
        node = edge = length = pending = 0
        for i, symbol in enumerate(text):
            unlinked = 0
            pending += 1
            while pending:
                if not length:
                    edge = i
                key = node * alphabet + text[edge]
                child = children.get(key)
                if child is None:
                    children[key] = len(starts)
                    starts.append(i)
                    ends.append(size)
                    suffixes.append(i - pending + 1)
                    links.append(0)
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    begin = starts[child]
                    span = ends[child] - begin
                    if length >= span:
                        node = child
                        edge += span
                        length -= span
                        continue
                    if text[begin + length] == symbol:
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    inner = len(starts)
                    children[key] = inner
                    children[inner * alphabet + text[begin + length]] = child
                    children[inner * alphabet + symbol] = inner + 1
                    starts[child] = begin + length
                    starts += (begin, i)
                    ends += (begin + length, size)
                    suffixes += (-1, i - pending + 1)
                    links += (0, 0)
                    if unlinked:
                        links[unlinked] = inner
                    unlinked = inner
                pending -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - pending + 1

    def walk(self, ends: int, reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(suffixes in order, depth of the node where each leaves the one before).

        Numbers below ``ends`` are the smallest; ``reverse`` turns the order
        of the others round.
        """
        keys = np.fromiter(self.children.keys(), np.int64, len(self.children))
        nodes = np.fromiter(self.children.values(), np.int64, len(self.children))
        parents, first = np.divmod(keys, self.alphabet)
        if reverse:
            first = np.where(first < ends, first, self.alphabet + ends - first)
        order = np.lexsort((-first, parents))  # taken from the end of a stack
        listed = nodes[order].tolist()
        bounds = np.searchsorted(parents[order], np.arange(len(self.starts) + 1)).tolist()
        eldest = np.zeros(len(self.starts), bool)
        filled = np.flatnonzero(np.diff(bounds))
        eldest[nodes[order[np.array(bounds)[filled + 1] - 1]]] = True
        parent = np.zeros(len(self.starts), np.int64)
        parent[nodes] = parents
        parent, eldest = parent.tolist(), eldest.tolist()

        starts, stops, suffixes = self.starts, self.ends, self.suffixes
        depths = [0] * len(starts)
        found, shared, turn, stack = [], [], 0, listed[bounds[0] : bounds[1]]
        while stack:
            node = stack.pop()
            depth = depths[parent[node]]
            if not eldest[node]:
                turn = depth
            suffix = suffixes[node]
            if suffix < 0:
                depths[node] = depth + stops[node] - starts[node]
                stack += listed[bounds[node] : bounds[node + 1]]
            else:
                found.append(suffix)
                shared.append(turn)
        return np.array(found), np.array(shared)


class CommonPrefixes:
    """How many numbers two suffixes share at their beginnings."""

    def __init__(self, order: np.ndarray, shared: np.ndarray) -> None:
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.minima = [shared.astype(np.int32)]
        step = 1
        while 2 * step <= len(shared):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different suffixes."""
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp((high - low).astype(float))[1] - 1
        result = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            result[at] = np.minimum(self.minima[k][low[at] + 1], self.minima[k][high[at] - (1 << k) + 1])
        return result


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """The next place with a smaller rank; the last place has none."""
    ranks, size = rank.tolist(), len(rank)
    found = [size] * size
    for i in range(size - 2, -1, -1):
        j, own = i + 1, ranks[i]
        while j < size and ranks[j] > own:
            j = found[j]
        found[i] = j
    return np.array(found)


def runs_of(text: list[int], ends: int, shortest: int) -> np.ndarray:
    """Runs of ``text`` as rows of (start, length, period), by start and period.

    Numbers below ``ends`` occur once each and the last number is one of them.
    """
    tree = SuffixTree(text)
    order, shared = tree.walk(ends)
    ahead = CommonPrefixes(order, shared)
    turned = np.empty(len(text), np.int64)
    turned[tree.walk(ends, reverse=True)[0]] = np.arange(len(text))
    # The reversal ends in a number of its own, so that its last suffix has a leaf.
    behind = CommonPrefixes(*SuffixTree([*text[-2::-1], text[-1]]).walk(ends))

    size = len(text)
    place = np.arange(size)
    start = np.concatenate([place, place])
    period = np.concatenate([next_smaller(ahead.rank), next_smaller(turned)]) - start
    inside = start + period < size
    start, period = start[inside], period[inside]
    after = ahead.of(start, start + period)
    before = np.zeros(len(start), np.int64)
    inner = start > 0
    # Place i of the text is place size - 2 - i of the reversal.
    before[inner] = behind.of(size - 1 - start[inner], size - 1 - start[inner] - period[inner])
    length = before + period + after
    long = length >= np.maximum(2 * period, shortest)
    return np.unique(np.stack([start - before, length, period], axis=1)[long], axis=0)


def repeating_stretches(hashes: np.ndarray, owner: np.ndarray, gram: int) -> np.ndarray:
    """Which words lie in ``gram`` words in a row that their text has twice."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    count = len(hashes) - gram + 1
    if count > 1:
        combined = owner[:count].astype(np.uint64)
        with np.errstate(over="ignore"):
            for k in range(gram):
                combined = mixed(combined + hashes[k : k + count])
        first = np.flatnonzero(owner[:count] == owner[gram - 1 :])
        order = first[np.argsort(combined[first])]
        equal = combined[order[1:]] == combined[order[:-1]]
        twice = np.zeros(len(hashes) + 1, bool)
        twice[order[1:][equal]] = twice[order[:-1][equal]] = True
        at = np.flatnonzero(twice)
        covered[at] += 1
        covered[at + gram] -= 1
    return np.cumsum(covered)[:-1] > 0


def text_runs(texts: list[list[bytes]], shortest: int) -> Iterator[tuple[int, np.ndarray]]:
    """(number of a text, its runs) for each text with runs."""
    sizes = np.array([len(t) for t in texts])
    words = list(chain.from_iterable(texts))
    owner = np.repeat(np.arange(len(texts)), sizes)
    # Equal hashes only choose the stretches; trees compare the words themselves.
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    inside = repeating_stretches(hashes, owner, max(shortest // 2, 1))
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False) | np.append(np.diff(owner, prepend=-1) > 0, True))
    stretches = [(a, b) for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()) if inside[a] and b - a >= shortest]

    found: list[np.ndarray] = []
    while stretches:
        taken = total = 0
        while taken < len(stretches) and (not taken or total < TREE_WORDS):
            total += stretches[taken][1] - stretches[taken][0]
            taken += 1
        group, stretches = stretches[:taken], stretches[taken:]
        numbers: dict[bytes, int] = {}
        text: list[int] = []
        for k, (a, b) in enumerate(group):
            text += [numbers.setdefault(w, taken + len(numbers)) for w in words[a:b]]
            text.append(k)
        runs = runs_of(text, taken, shortest)
        begins = np.cumsum([0] + [b - a + 1 for a, b in group[:-1]])
        own = np.searchsorted(begins, runs[:, 0], side="right") - 1
        runs[:, 0] += np.array([a for a, _ in group])[own] - begins[own]
        found.append(runs)
    if found:
        runs = np.concatenate(found)
        texts_of = owner[runs[:, 0]]
        runs[:, 0] -= (np.cumsum(sizes) - sizes)[texts_of]
        cuts = np.flatnonzero(np.diff(texts_of, prepend=-1))
        yield from zip(texts_of[cuts].tolist(), np.split(runs, cuts[1:]))


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words less those that any run holds after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def periodic_runs(docs: DataFrame, text: str = "text", shortest: int = 12) -> DataFrame:
    """Find all runs of at least ``shortest`` words in each row's whole ``text``.

    Words are what ASCII white space separates, compared exactly.  Adds
    ``runs``, an array of (start, length, period) in words from 0, by start
    and then period, and ``collapsed``: the text's words joined by one space,
    less those that some run holds after its first period.  A null, empty or
    blank text has no runs and an empty ``collapsed``.

    ``text`` is dropped; all other columns and rows are kept, repeated rows
    too.  Columns named as the added ones are replaced.  Each row is worked on
    alone, so nothing is shuffled.
    """
    if shortest < 2:
        raise ValueError("a run has at least two words")
    kept = docs.select(*(c for c in docs.columns if c not in ("runs", "collapsed", text)), text)
    schema = T.StructType(
        [*kept.drop(text).schema.fields, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, content, bounds in text_slices(batch.column(batch.num_columns - 1), 1 << 20):
                raw = content.tobytes()
                texts = [raw[a:b].split() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                sizes, runs = np.zeros(len(texts) + 1, np.int32), [np.zeros((0, 3), np.int64)]
                for i, own in text_runs(texts, shortest):
                    texts[i] = without_repeats(texts[i], own)
                    sizes[i + 1] = len(own)
                    runs.append(own)
                fields = [pa.array(column) for column in np.concatenate(runs).T.copy()]
                spans = pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
                spans = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), spans)
                collapsed = pa.array([b" ".join(words) for words in texts], pa.binary()).view(pa.string())
                others = [c.slice(row, end - row) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*others, spans, collapsed], names=schema.names)

    return kept.mapInArrow(find, schema)
