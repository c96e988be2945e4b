"""Runs of repeating words against a search through all periods."""

from __future__ import annotations

import random
import re

import pytest

from tillflow.llm.periodic_runs import SuffixTree, periodic_runs


def runs_by_hand(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            # A shorter period that spans the same words was found before.
            known = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in found)
            if length >= max(shortest, 2 * period) and not known:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def collapsed_by_hand(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_of_random_words(spark, shortest):
    rng = random.Random(shortest)
    texts: list[str | None] = [None, "", " \n", "a", "a " * 40, "a\x0ba\x0ca\ra a " * 9, "  x y\tx y " * 8]
    for letters in (1, 2, 3, 9):
        for _ in range(60):
            words = rng.choices("abcdefghi"[:letters], k=rng.randint(1, 50))
            cut = rng.randint(0, len(words))
            texts.append(" ".join(words[:cut] + words[cut:] * rng.randint(1, 4)))
    texts.append(" ".join(rng.choices("ab", k=50) + [str(i) for i in range(30_000)] + ["end", "of", "it"] * 7))
    rows = [(i, t, "own", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[4:6], "id int, text string, runs string, start int").repartition(3)
    found = periodic_runs(docs, shortest=shortest).collect()
    assert len(found) == len(rows) + 2 and found[0].start == found[0].id
    for row in found:
        words = re.findall("[^\x20\x09-\x0d]+", texts[row.id] or "")
        if len(words) < 1_000:
            runs = runs_by_hand(words, shortest)
            assert [tuple(r) for r in row.runs] == runs
            assert row.collapsed == collapsed_by_hand(words, runs)
        else:
            assert (30_050, 21, 3) in [tuple(r) for r in row.runs]
    assert periodic_runs(docs.limit(0)).count() == 0


def test_suffixes_come_in_order():
    rng = random.Random(3)
    for _ in range(200):
        text = [*rng.choices(range(1, 4), k=rng.randint(0, 30)), 0]
        order, shared = SuffixTree(text).walk(1)
        want = sorted(range(len(text)), key=lambda i: text[i:])
        assert order.tolist() == want
        for a, b, n in zip(want, want[1:], shared.tolist()[1:]):
            assert text[a : a + n] == text[b : b + n] and text[a + n] != text[b + n]
