"""Token counts by looking words up instead of encoding whole texts.

In a SentencePiece vocabulary whose pieces never continue past the start of
the next word, a text's tokens are those of its words, one after another.
So its count is a sum of word counts:

1. a compact table of the corpus's frequent words and their token counts is
   broadcast to every task;
2. other words are encoded once per Python worker and remembered there.

No word is ever shuffled.  The table and the memory only save time: counts
are the same whatever they hold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The mark that pieces carry in place of a space.
_SPACE = "▁"

# Words in the broadcast table, documents it is learned from, and words a
# worker remembers before it starts afresh (about 40 MB).
FREQUENT_WORDS = 50_000
SAMPLED_DOCUMENTS = 5_000
REMEMBERED_WORDS = 300_000


def words_are_separable(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether a text's tokens are exactly those of its words in turn."""
    across = re.compile(f"[^{_SPACE}]{_SPACE}")
    if any(across.search(model.id_to_piece(i)) for i in range(model.get_piece_size())):
        return False
    probe = "  a  b\n c  "  # fails if the model trims or merges white space
    return len(model.encode(probe)) == sum(len(model.encode(w)) for w in spaced_words(probe) if w)


def spaced_words(text: str) -> list[str]:
    """``text`` cut before each run of spaces, less the one space that the
    tokenizer puts before whatever it encodes.

    The mark for a space counts as one.  Where a single space ends the text,
    the last word is empty; it is one token.
    """
    text = text.replace(_SPACE, " ")
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
    return text.split(" ")


class _WordCounts(dict):
    """Token counts by word: the frequent ones, then those met so far."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, frequent: dict[str, int]) -> None:
        super().__init__(frequent)
        self.model, self.frequent = model, frequent

    def __missing__(self, word: str) -> int:
        count = len(self.model.encode(word)) if word else 1
        if len(word) <= 64:  # long strings rarely come again
            self[word] = count
        return count

    def trim(self) -> None:
        if len(self) > len(self.frequent) + REMEMBERED_WORDS:
            self.clear()
            self.update(self.frequent)


def frequent_word_counts(
    docs: DataFrame, model: sentencepiece.SentencePieceProcessor, text: str, documents: int, words: int
) -> dict[str, int]:
    """Token counts of the most frequent words in about ``documents`` rows.

    Tasks count words in their share of the sample and pass on the heads of
    their lists, which are shorter the more tasks there are, so the driver
    gets about ``8 * words`` rows at most.
    """
    total = docs.count()
    sample = docs.select(text).sample(fraction=min(1.0, documents / max(total, 1)), seed=7)
    share = 100 + 8 * words // max(sample.rdd.getNumPartitions(), 1)

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                seen.update(w for w in spaced_words(value or "") if 0 < len(w) <= 64)
        common = [(w, n) for w, n in seen.most_common(share) if n > 1]
        yield pa.RecordBatch.from_pydict({"word": [w for w, _ in common], "n": [n for _, n in common]}, schema=_HEADS)

    found: Counter[str] = Counter()
    for word, n in sample.mapInArrow(heads, "word string, n long").collect():
        found[word] += n
    return {word: len(model.encode(word)) for word, _ in found.most_common(words)}


_HEADS = pa.schema([("word", pa.string()), ("n", pa.int64())])


def count_tokens(
    docs: DataFrame,
    model_path: str,
    text: str = "text",
    into: str = "n_tokens",
    frequent_words: int = FREQUENT_WORDS,
    sampled_documents: int = SAMPLED_DOCUMENTS,
) -> DataFrame:
    """Add column ``into``: the tokens of each row's whole ``text``.

    Counts are those of the SentencePiece model file at ``model_path``, which
    is shipped to the tasks, without begin or end tokens.  A null or empty
    text has 0.  ``text`` itself is dropped from the result, which keeps all
    other columns and rows; a column named ``into`` is replaced.  A model
    whose words are not separable is applied to whole texts.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as file:
        content = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    by_word = words_are_separable(model)
    frequent = frequent_word_counts(docs, model, text, sampled_documents, frequent_words) if by_word else {}
    shared = spark.sparkContext.broadcast((content, frequent))

    kept = docs.select(*(c for c in docs.columns if c not in (into, text)), text)
    schema = T.StructType([*kept.drop(text).schema.fields, T.StructField(into, T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proto, table = shared.value
        own = sentencepiece.SentencePieceProcessor(model_proto=proto)
        counts = _WordCounts(own, table)
        for batch in batches:
            found = []
            for value in batch.column(batch.num_columns - 1):
                value = value.as_py() or ""
                found.append(sum(map(counts.__getitem__, spaced_words(value))) if by_word else len(own.encode(value)))
                counts.trim()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, pa.int64())], names=[*batch.schema.names[:-1], into]
            )

    return kept.mapInArrow(count, schema)
