"""Text quality by a vote of the most similar labelled texts.

A text becomes counts of its three-byte sequences, weighted by rarity, and the
share of words that repeat the one before.  A singular value decomposition of
the labelled texts brings that to a few latent dimensions.  Those texts are few
and are sent to every task, which compares whole blocks of documents with all
of them; the nearest ones vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.labelled import held_out, labelled_texts
from tillflow.llm.words import split_words, text_slices

# Labelled texts of each class that may vote: bounds what is broadcast.
LABELLED_TEXTS = 3_000
FEATURES = 2_048
DIMENSIONS = 64
VOTERS = 15
# Power of the similarity that a vote weighs: near texts count far more.
VOTE_POWER = 8


class Model(NamedTuple):
    """Feature weights, latent axes, the labelled texts' unit vectors, and the
    share of label 1 among all labels learned from."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    share: float


def text_features(column: pa.Array) -> np.ndarray:
    """How often each hashed three-byte sequence is in each text, and last the
    share of its words that repeat the word before."""
    found = np.zeros((len(column), FEATURES + 1), np.float32)
    for row, end, content, bounds in text_slices(column):
        if len(content) < 3:
            continue
        c = content.astype(np.uint32)
        codes = (((c[:-2] << 16) | (c[1:-1] << 8) | c[2:]) * np.uint32(2654435761)) >> np.uint32(21)
        for text in range(end - row):
            part = codes[bounds[text] : max(bounds[text + 1] - 2, bounds[text])]
            found[row + text, :-1] = np.bincount(part, minlength=FEATURES)
        words = split_words(content, bounds)
        again = np.append(0, np.cumsum(words.hashes[1:] == words.hashes[:-1]))
        first, last = words.offsets[:-1], np.maximum(words.offsets[1:] - 1, 0)
        some = last > first
        found[row:end, -1][some] = (again[last[some]] - again[first[some]]) / (last - first)[some]
    return found


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def weighted(features: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return np.column_stack([_unit(np.log1p(features[:, :-1]) * rarity), features[:, -1]])


def latent_vectors(features: np.ndarray, rarity: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return _unit(weighted(features, rarity) @ axes)


def latent_axes(rows: np.ndarray, dimensions: int) -> np.ndarray:
    """Leading right singular vectors of ``rows``, by repeated projection."""
    guess = np.random.default_rng(9).standard_normal((rows.shape[1], dimensions + 16)).astype(np.float32)
    for _ in range(5):
        guess, _ = np.linalg.qr(rows.T @ (rows @ guess))
    _, _, turned = np.linalg.svd(rows @ guess, full_matrices=False)
    return (guess @ turned.T)[:, :dimensions].astype(np.float32)


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", id: str = "doc_id", text: str = "text"
) -> Model:
    """The voters: up to ``LABELLED_TEXTS`` texts of each label, none held out."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.tobytes() for r in text_features(batch.column(0)).astype(np.float16)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.binary()), batch.column(1).cast(pa.int32())], names=["counts", "label"]
            )

    sample = labelled_texts(docs, labels, label, LABELLED_TEXTS, id, text)
    found = sample.select("text", "label").mapInArrow(read, "counts binary, label int").toPandas()
    # In a fixed order, so that equally near voters are the same in every run.
    found = found.sort_values(["counts", "label"], ignore_index=True)
    counts = np.frombuffer(b"".join(found["counts"]), np.float16).reshape(-1, FEATURES + 1).astype(np.float32)
    counts = np.minimum(counts, np.finfo(np.float16).max)
    rarity = np.log((len(counts) + 1) / ((counts[:, :-1] > 0).sum(axis=0) + 1)).astype(np.float32) + 1
    axes = latent_axes(weighted(counts, rarity), DIMENSIONS) if len(counts) else np.zeros((FEATURES + 1, 1))
    known = labels.filter(~held_out(id) & F.col(id).isNotNull() & F.col(label).isin(0, 1))
    share = known.agg(F.avg(label)).first()[0]
    voters = latent_vectors(counts, rarity, axes)
    return Model(rarity, axes, voters, found["label"].to_numpy(np.float32), 0.5 if share is None else float(share))


def vote(vectors: np.ndarray, model: Model) -> np.ndarray:
    """Share of the nearest voters' weight that is for label 1; the share of all
    labels for texts that are like none."""
    if not len(model.labels):
        return np.full(len(vectors), model.share)
    near = np.maximum(vectors @ model.vectors.T, 0)
    count = min(VOTERS, near.shape[1])
    best = np.argpartition(-near, count - 1, axis=1)[:, :count]
    weight = np.take_along_axis(near, best, axis=1) ** VOTE_POWER + 1e-9
    chance = np.clip((weight * model.labels[best]).sum(axis=1) / weight.sum(axis=1), 0, 1)
    return np.where(near.any(axis=1), chance.astype(np.float64), model.share)


def score_quality(docs: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """Replace column ``text`` by ``into``: how likely the whole text is good.

    Scores run from 0 to 1.  Texts that are null or under three bytes have no
    similar ones and score the share of label 1 among all labels.  Every row
    stays, with its other columns.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*(c for c in docs.columns if c not in (text, into)), text)
    schema = T.StructType([*kept.drop(text).schema.fields, T.StructField(into, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                vectors = latent_vectors(text_features(part.columns[-1]), known.rarity, known.axes)
                chance = pa.array(vote(vectors, known).astype(np.float64))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], chance], names=[*part.schema.names[:-1], into])

    return kept.mapInArrow(score, schema)
