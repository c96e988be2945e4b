"""Token ids of whole texts, encoding each distinct word once per worker.

Byte-level BPE starts a new word at every space that stands before a visible
character, so the ids of a text are those of such words in turn.  Words are
cut and hashed for a whole batch of texts at a time; only words that a worker
has not met yet reach the tokenizer.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tillflow.llm.words import hash_runs, text_slices

# The split pattern of byte-level BPE tokenizer files that name none.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words a worker remembers before it starts afresh (about 50 MB).
REMEMBERED_WORDS = 1_000_000

# Bytes that cannot begin a white-space character in UTF-8.
_VISIBLE = np.ones(256, dtype=bool)
_VISIBLE[:0x21] = _VISIBLE[0x7F] = False
_VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_level_words(description: str) -> tiktoken.Encoding | None:
    """An encoder of single words with the ids of a tokenizer file, or None if
    the file is not plain byte-level BPE whose ids follow its merge order."""
    spec = json.loads(description)
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = (
        split.get("type") == "ByteLevel"
        and not split.get("add_prefix_space")
        and split.get("use_regex", True)
        and not spec.get("normalizer")
        and model.get("type", "BPE") == "BPE"
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    )
    if not plain:
        return None
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        return None
    added, letters = {t["content"] for t in spec.get("added_tokens", [])}, byte_characters()
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in added}
    return tiktoken.Encoding("words", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})


class WordTokens:
    """The token ids of every word met so far, found by the word's hash."""

    def __init__(self, words: tiktoken.Encoding) -> None:
        self.encoder = words
        self.sizes = np.zeros(words.n_vocab, np.int64)  # bytes of each token
        for token in words.token_byte_values():
            self.sizes[words.encode_single_token(token)] = len(token)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Add words by their hashes, which are sorted and new."""
        # Words that begin with a space keep their ids when put one after
        # another; those that begin a text go last, one by one.
        order = sorted(range(len(words)), key=lambda i: not words[i].startswith(b" "))
        spaced = sum(w.startswith(b" ") for w in words)
        found = self.encoder.encode_ordinary(b"".join(words[i] for i in order[:spaced]).decode())
        for i in order[spaced:]:
            found += self.encoder.encode_ordinary(words[i].decode())
        ids = np.array(found, np.uint32)
        ends = np.cumsum([len(words[i]) for i in order])
        cuts = np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1
        counts, starts = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        counts[order] = np.diff(cuts, prepend=0)
        starts[order] = len(self.ids) + cuts - np.diff(cuts, prepend=0)
        self.ids = np.concatenate([self.ids, ids])
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.starts = np.insert(self.starts, place, starts)
        self.counts = np.insert(self.counts, place, counts)

    def of_texts(self, content: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in turn, where each text's ids begin and end)."""
        if not len(content):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        begins = np.zeros(len(content), dtype=bool)
        begins[:-1] = (content[:-1] == 0x20) & _VISIBLE[content[1:]]
        inner = bounds[(bounds > 0) & (bounds < len(content))]
        begins[inner - 1] = False  # the next byte is another text's
        begins[inner] = begins[0] = True
        first = np.flatnonzero(begins)
        ends = np.append(first[1:], len(content))
        hashes, sample, word = np.unique(hash_runs(content, first), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        place = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), dtype=bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != hashes[inside]
        if new.any():
            raw = content.tobytes()
            self.learn(hashes[new], [raw[a:b] for a, b in zip(first[sample[new]].tolist(), ends[sample[new]].tolist())])
            place = np.searchsorted(self.hashes, hashes)
        counts = self.counts[place][word]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.starts[place][word] - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[np.searchsorted(first, bounds)]


@lru_cache(maxsize=1)
def worker_tokenizer(description: str) -> tuple[Tokenizer, WordTokens | None]:
    """The tokenizer and the words it has met, kept by a worker between tasks."""
    words = byte_level_words(description)
    return Tokenizer.from_str(description), WordTokens(words) if words else None


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Token ids of each row's whole ``text``, in pieces of at most ``capacity``.

    Returns ``id``, ``piece`` (from 0), ``start`` (ids of the text before the
    piece), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    ``end_id`` follows each text's last token; a null or empty text is that id
    alone.  Only a text longer than ``capacity`` is cut; its first piece takes
    what its full pieces leave.  Repeated rows each get their pieces.

    Ids are those of the tokenizers library for the file at
    ``tokenizer_path``, without tokens added around a text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        description = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(description)
    schema = T.StructType(
        [
            T.StructField(id, docs.schema[id].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, known = worker_tokenizer(shared.value)
        special = [t.content.encode() for t in whole.get_added_tokens_decoder().values()]
        for batch in batches:
            names = batch.column(0)
            for row, end, content, bounds in text_slices(batch.column(1)):
                raw = content.tobytes()
                if known and not any(s in raw for s in special):
                    ids, cuts = known.of_texts(content, bounds)
                else:
                    texts = [raw[a:b].decode() for a, b in zip(bounds[:-1], bounds[1:])]
                    found = [whole.encode(t, add_special_tokens=False).ids for t in texts]
                    cuts = np.cumsum([0, *map(len, found)])
                    ids = np.array([i for f in found for i in f], np.uint32)
                ids = np.insert(ids, cuts[1:], end_id).astype("<u4", copy=False)
                cuts = cuts + np.arange(len(cuts))
                yield _pieces(names.slice(row, end - row), ids, cuts, capacity, id)

    return docs.select(id, text).mapInArrow(cut, schema)


def _pieces(names: pa.Array, ids: np.ndarray, cuts: np.ndarray, capacity: int, id: str) -> pa.RecordBatch:
    sizes = np.diff(cuts)
    pieces = -(-sizes // capacity)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    spare = (pieces * capacity - sizes)[owner]  # by which the first piece is shorter
    start = np.maximum(number * capacity - spare, 0)
    length = np.where(number == 0, capacity - spare, capacity)
    # Pieces follow each other in the ids, so their ends are all the offsets needed.
    ends = np.concatenate([[0], np.cumsum(length)]) * 4
    values = pa.Array.from_buffers(
        pa.binary(), len(owner), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(ids.tobytes())]
    )
    columns = [names.take(pa.array(owner)), pa.array(number, pa.int32()), pa.array(start), pa.array(length), values]
    return pa.RecordBatch.from_arrays(columns, names=[id, "piece", "start", "length", "ids"])
