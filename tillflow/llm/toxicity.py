"""Toxic documents by the insults in them, however they are spelled.

A support vector machine learns from labelled sentences by a string kernel:
two sentences are alike as far as their words share subsequences of four
letters, with gaps counting less.  So an insult is still known with letters put
in, left out or set apart.  The machine works on kernel values to landmark
sentences (Nystrom's method); being linear in them, it folds into one table
with a weight for each subsequence, which can rate single words too.  A document
is judged by its three worst words: one word that merely resembles an insult is
not enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.labelled import labelled_texts
from tillflow.llm.stored import stored
from tillflow.llm.words import text_slices

# Labelled texts of each class, and sentences of each, that a model is fitted on.
LABELLED_TEXTS = 3_000
TRAINING_SENTENCES = 2_000
LANDMARKS = 400
# Times that the machine chooses its sentences anew.
TURNS = 4
# Words after which a text without full stops is cut.
SENTENCE_WORDS = 50

# Different words of a text that count.
WORST_WORDS = 3

# Distances between the four letters of a subsequence, and its weight.
_GAP = 0.6
_SHAPES = [(1, 1, 1, 1.0)]
_SHAPES += [(2, 1, 1, _GAP), (1, 2, 1, _GAP), (1, 1, 2, _GAP)]
_SHAPES += [(2, 2, 1, _GAP**2), (2, 1, 2, _GAP**2), (1, 2, 2, _GAP**2), (2, 2, 2, _GAP**3)]
# Places for the weights of subsequences, which are found by a hash.
_TABLE = 1 << 20
_BEGIN = 63  # stands before the first letter of each word


def _letters() -> np.ndarray:
    """Byte -> letter code 1 to 58; 0 for what is no letter or digit."""
    codes = np.zeros(256, np.uint8)
    codes[0x61:0x7B] = codes[0x41:0x5B] = np.arange(1, 27)
    codes[0x80:] = 27 + np.arange(128) % 32
    for digit, letter in zip(b"0123456789", b"oizeasbtbg"):  # digits used for letters
        codes[digit] = codes[letter]
    return codes


_LETTER = _letters()


class Spelling(NamedTuple):
    """Letter codes of words in turn: word ``i`` begins at ``firsts[i]``, with
    a mark, and the words of text ``t`` are ``offsets[t]`` to ``offsets[t + 1]``."""

    letters: np.ndarray
    firsts: np.ndarray
    offsets: np.ndarray


def spell(content: np.ndarray, bounds: np.ndarray) -> Spelling:
    """Words between white space, without marks; single letters set apart by
    white space are one word."""
    codes = _LETTER[content]
    at = np.flatnonzero(codes)
    if not len(at):
        return Spelling(codes[:0], at, np.zeros(len(bounds), np.int64))
    gap = np.cumsum(content <= 0x20)[at]
    text = np.searchsorted(bounds, at, side="right")
    firsts = np.flatnonzero(np.append(True, (np.diff(gap) > 0) | (np.diff(text) > 0)))
    single = np.diff(firsts, append=len(at)) == 1
    owner = text[firsts]
    apart = np.append(True, ~(single[1:] & single[:-1] & (owner[1:] == owner[:-1])))
    firsts = firsts[apart]
    offsets = np.searchsorted(at[firsts], bounds)
    return Spelling(np.insert(codes[at], firsts, _BEGIN), firsts + np.arange(len(firsts)), offsets)


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a word's vector of subsequences, as if all were different."""
    squares = sum(w * w * np.maximum(lengths - a - b - c, 0) for a, b, c, w in _SHAPES)
    return np.sqrt(np.maximum(squares, 1e-9))


def _subsequences(letters: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(first letters' places, subsequence codes, weight) for each shape."""
    word = np.repeat(np.arange(len(firsts), dtype=np.int32), np.diff(firsts, append=len(letters)))
    codes = letters.astype(np.uint32)
    for a, b, c, weight in _SHAPES:
        span = a + b + c
        size = len(codes) - span
        if size > 0:
            parts = (codes[:size] << 18) | (codes[a : a + size] << 12) | (codes[a + b : a + b + size] << 6) | codes[span:]
            inside = np.flatnonzero(word[:size] == word[span:])
            yield inside, (parts[inside] * np.uint32(2654435761)) >> np.uint32(12), weight


def word_scores(letters: np.ndarray, firsts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Kernel product of each word with the subsequence weights in ``table``."""
    if not len(firsts):
        return np.zeros(0)
    total = np.zeros(len(letters))
    for place, code, weight in _subsequences(letters, firsts):
        total[place] += weight * table[code]
    return np.add.reduceat(total, firsts) / _norms(np.diff(firsts, append=len(letters)))


class Model(NamedTuple):
    """Subsequence weights, and the logistic curve from the products of the
    worst words to a score: a weight for each, and the shift."""

    table: np.ndarray
    curve: np.ndarray


def sentences(column: pa.Array) -> Iterator[tuple[int, bytes]]:
    """(row, letter codes) of each sentence that has words.

    A sentence ends with a line, or with a full stop, question or exclamation
    mark before white space.
    """
    for row, _, content, bounds in text_slices(column):
        if not len(content):
            continue
        closing = np.isin(content[:-1], np.frombuffer(b".?!", np.uint8)) & (content[1:] <= 0x20)
        ends = np.flatnonzero(closing | (content[:-1] == 0x0A)) + 1
        cuts = np.unique(np.concatenate([bounds, ends]))
        letters, firsts, offsets = spell(content, cuts)
        owner = row + np.searchsorted(bounds, cuts[:-1], side="right") - 1
        places, raw = np.append(firsts, len(letters)), letters.tobytes()
        for i in np.flatnonzero(np.diff(offsets)):
            for first in range(offsets[i], offsets[i + 1], SENTENCE_WORDS):
                last = min(first + SENTENCE_WORDS, offsets[i + 1])
                yield int(owner[i]), raw[places[first] : places[last]]


class Features(NamedTuple):
    """Subsequences of sentences in turn, as vectors of length 1."""

    sentence: np.ndarray
    code: np.ndarray
    weight: np.ndarray


def _norm_of_each(letters: np.ndarray, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Length of each sentence's vector, as if all subsequences were different."""
    squares = np.add.reduceat(_norms(np.diff(words, append=len(letters))) ** 2, np.searchsorted(words, firsts))
    return np.sqrt(squares)


def sentence_features(spelled: list[bytes]) -> Features:
    letters = np.frombuffer(b"".join(spelled), np.uint8)
    lengths = np.array(list(map(len, spelled)))
    words, owner = np.flatnonzero(letters == _BEGIN), np.repeat(np.arange(len(spelled), dtype=np.int32), lengths)
    norms = _norm_of_each(letters, words, np.cumsum(lengths) - lengths).astype(np.float32)
    parts = [(owner[place], code, weight / norms[owner[place]]) for place, code, weight in _subsequences(letters, words)]
    if not parts:
        return Features(np.zeros(0, np.int32), np.zeros(0, np.uint32), np.zeros(0, np.float32))
    sentence, code, weight = map(np.concatenate, zip(*parts))
    order = np.argsort(sentence, kind="stable")
    return Features(sentence[order], code[order], weight[order])


def sentence_scores(spelled: list[bytes], table: np.ndarray) -> np.ndarray:
    """Kernel product of each sentence with the subsequence weights in ``table``."""
    if not spelled:
        return np.zeros(0)
    letters = np.frombuffer(b"".join(spelled), np.uint8)
    lengths = np.array(list(map(len, spelled)))
    words, firsts = np.flatnonzero(letters == _BEGIN), np.cumsum(lengths) - lengths
    total = np.zeros(len(letters))
    for place, code, weight in _subsequences(letters, words):
        total[place] += weight * table[code]
    return np.add.reduceat(total, firsts) / _norm_of_each(letters, words, firsts)


def kernel_to(marks: np.ndarray, found: Features, count: int) -> np.ndarray:
    """Kernel values of ``count`` sentences to those numbered ``marks``."""
    values = np.zeros((count, len(marks)), np.float32)
    for start in range(0, len(marks), 50):
        column = np.full(count, -1)
        column[marks[start : start + 50]] = np.arange(len(marks[start : start + 50]))
        own = column[found.sentence] >= 0
        codes, place = np.unique(found.code[own], return_inverse=True)
        width = column.max() + 1
        flat = np.bincount(place * width + column[found.sentence[own]], found.weight[own], len(codes) * width)
        weights = flat.reshape(-1, width).astype(np.float32)
        row = np.full(_TABLE, -1, np.int32)
        row[codes] = np.arange(len(codes))
        shared = np.flatnonzero(row[found.code] >= 0)
        for part in np.array_split(shared, len(shared) // 200_000 + 1):
            if len(part):
                sentence = found.sentence[part]
                firsts = np.flatnonzero(np.append(True, np.diff(sentence) > 0))
                products = weights[row[found.code[part]]] * found.weight[part, None]
                values[sentence[firsts], start : start + 50] += np.add.reduceat(products, firsts, axis=0)
    return values


def fit_sentences(toxic: list[bytes], clean: list[bytes], landmarks: int) -> np.ndarray:
    """Subsequence weights that tell toxic sentences from clean ones.

    Landmarks are taken from the heads of both lists.
    """
    count, sign = len(toxic) + len(clean), np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    found = sentence_features(toxic + clean)
    half = landmarks // 2
    marks = np.append(np.arange(min(half, len(toxic))), len(toxic) + np.arange(min(half, len(clean))))
    kernel = kernel_to(marks, found, count)
    values, axes = np.linalg.eigh(kernel[marks].astype(np.float64))
    kept = values > 1e-4 * values.max()
    whiten = axes[:, kept] / np.sqrt(values[kept])
    points = np.column_stack([kernel @ whiten, np.ones(count)])
    weight = np.repeat([1_000 / max(1, len(toxic)), 1_000 / max(1, len(clean))], [len(toxic), len(clean)])
    beta = np.zeros(points.shape[1])
    for _ in range(30):  # Newton steps on the squared hinge loss
        inside = sign * (points @ beta) < 1
        near, w = points[inside], weight[inside]
        step = np.linalg.solve(near.T @ (near * w[:, None]) + np.eye(len(beta)), near.T @ (w * sign[inside]))
        if np.allclose(step, beta, atol=1e-8):
            break
        beta = step
    share = np.zeros(count)
    share[marks] = whiten @ beta[:-1]
    return np.bincount(found.code, found.weight * share[found.sentence], _TABLE).astype(np.float32)


def fit_curve(values: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights and shift of the logistic curve from values to chances, with
    smoothed targets so that classes apart do not make it infinitely steep."""
    up, down = (toxic == 1).sum(), (toxic == 0).sum()
    target = np.where(toxic == 1, (up + 1) / (up + 2), 1 / (down + 2))
    weight = np.where(toxic == 1, 0.5 / max(up, 1), 0.5 / max(down, 1))
    points = np.column_stack([values, np.ones(len(values))])
    curve, ridge = np.zeros(points.shape[1]), 1e-5
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(points @ curve, -30, 30)))
        slope = points.T @ (weight * (target - chance)) - ridge * curve
        bend = points.T @ (points * (weight * chance * (1 - chance))[:, None]) + ridge * np.eye(len(curve))
        step = np.linalg.solve(bend, slope)
        curve = curve + step * min(1.0, 3 / max(np.abs(step).max(), 1e-9))
    return curve


def worst_words(column: pa.Array, table: np.ndarray) -> np.ndarray:
    """The largest products of different words of each text, largest first;
    0 where a text has fewer words."""
    worst = np.zeros((len(column), WORST_WORDS))
    for row, _, content, bounds in text_slices(column):
        letters, firsts, offsets = spell(content, bounds)
        some = np.flatnonzero(np.diff(offsets))
        if not len(some):
            continue
        scores = np.maximum(word_scores(letters, firsts, table), 0)
        for k in range(WORST_WORDS):
            highest = np.maximum.reduceat(scores, offsets[:-1][some])
            worst[row + some, k] = highest
            scores[scores == np.repeat(highest, np.diff(offsets)[some])] = 0  # the same word again
    return worst


def _labelled_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            found = list(sentences(part.column(0)))
            rows = pa.array([row for row, _ in found], pa.int64())
            spelled = pa.array([letters for _, letters in found], pa.binary())
            labels, texts = part.column(1).cast(pa.int32()).take(rows), part.column(2).take(rows)
            yield pa.RecordBatch.from_arrays([spelled, labels, texts], names=["sentence", "label", "text"])


def _rated(found: DataFrame, table: np.ndarray) -> DataFrame:
    """Add each sentence's ``value`` by the machine."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                values = pa.array(sentence_scores(part.column(0).to_pylist(), table))
                yield pa.RecordBatch.from_arrays([*part.columns, values], names=[*part.schema.names, "value"])

    return found.mapInArrow(rate, "sentence binary, label int, text long, value double")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", id: str = "doc_id", text: str = "text"
) -> Model:
    """Learn insults from the sentences of labelled documents that are not held out.

    Every sentence of a clean text is clean.  A toxic text has one toxic
    sentence at least, but its label does not say which.  So the machine first
    takes all of them for toxic; then it learns anew from the sentence of each
    toxic text that it finds worst, and from the clean ones that it takes for
    toxic.  Without labels of both kinds every score is near 0.
    """
    texts = stored(labelled_texts(docs, labels, label, LABELLED_TEXTS, id, text), "labelled")
    found = stored(
        texts.select("text", "label", F.xxhash64("text").alias("_id")).mapInArrow(
            _labelled_sentences, "sentence binary, label int, text long"
        ),
        "sentences",
    )

    def chosen(rows: DataFrame, most: int, *order: Column) -> list[bytes]:
        return [bytes(r.sentence) for r in rows.orderBy(*order, "sentence").limit(most).select("sentence").collect()]

    mixed = F.xxhash64("sentence")
    toxic, clean = (
        chosen(found.filter(F.col("label") == k).select("sentence").distinct(), TRAINING_SENTENCES, mixed) for k in (1, 0)
    )
    if not toxic or not clean:
        return Model(np.zeros(_TABLE, np.float32), np.array([0.0] * WORST_WORDS + [-10.0]))
    table = fit_sentences(toxic, clean, LANDMARKS)
    clean = []
    for _ in range(TURNS):
        rated = _rated(found, table)
        worst = F.max(F.struct("value", "sentence")).alias("worst")
        toxic = chosen(
            rated.filter("label = 1").groupBy("text").agg(worst).select("worst.*"), TRAINING_SENTENCES, F.desc("value")
        )
        mistaken = rated.filter("label = 0").select("sentence", "value").distinct()
        clean += chosen(mistaken, TRAINING_SENTENCES // (4 if clean else 2), F.desc("value"))
        clean = list(dict.fromkeys(clean))
        clean = [clean[i] for i in np.argsort(-sentence_scores(clean, table), kind="stable")]
        table = fit_sentences(toxic, clean, LANDMARKS)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(list(worst_words(batch.column(0), table)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([values, batch.column(1).cast(pa.int32())], names=["values", "label"])

    rated = texts.select("text", "label").mapInArrow(rate, "values array<double>, label int").toPandas()
    return Model(table, fit_curve(np.stack(rated["values"]), rated["label"].to_numpy()))


def score_toxicity(
    docs: DataFrame, model: Model, text: str = "text", into: str = "score", keep_text: bool = False
) -> DataFrame:
    """Replace column ``text`` by ``into``: how likely the whole text is toxic.

    Scores run from 0 to 1.  A text that is null or has no words scores as
    one without insults.  Every row stays, with its other columns and, if
    ``keep_text`` is set, the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*(c for c in docs.columns if c not in (text, into)), text)
    left = len(kept.columns) - (not keep_text)
    schema = T.StructType([*kept.schema.fields[:left], T.StructField(into, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, curve = shared.value
        for batch in batches:
            value = worst_words(batch.columns[-1], table) @ curve[:-1] + curve[-1]
            chance = pa.array(1 / (1 + np.exp(-np.clip(value, -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:left], chance], names=schema.names)

    return kept.mapInArrow(score, schema)
