"""How the tokens of two tokenizers correspond in the same texts.

Both tokenizers cut a text into pieces of bytes.  Where a token of each ends
at the same byte, the two are *linked*, and these places cut the text into
groups of tokens that cover the same bytes.  Counted over a corpus, the links
say which token of one vocabulary stands for which of the other, as needed to
carry a model's token scores or embeddings over to another vocabulary.

The work is done on Arrow columns, for many texts at a time:

1. Lists of token ids are flattened; parent indices say whose they are.
2. A cumulative sum of token lengths, begun afresh in each text, gives the
   byte where each token ends.
3. A hash join on (text, end) finds the links.
4. Links are counted by ``group_by`` in each task; Spark adds the counts up.

Linked tokens end alike and have the same bytes as far as both reach, so one
of them ends with the other.  Hence a corpus has at most as many different
links as both vocabularies have bytes, and their counts fit into any task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.stored import stored
from tillflow.llm.token_ids import byte_level_words
from tillflow.llm.words import hash_runs, text_slices

# Words a worker remembers before it starts afresh (about 100 MB).
REMEMBERED_WORDS = 500_000

# Bytes of text aligned, and links counted or rated, at a time.
ALIGNED_BYTES = 1 << 19
LINKS_AT_ONCE = 1 << 19

# Bytes that cannot begin a white-space character in UTF-8.
_VISIBLE = np.ones(256, dtype=bool)
_VISIBLE[:0x21] = _VISIBLE[0x7F] = False
_VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False

_SPACE = "▁"  # stands for a space in SentencePiece vocabularies


def byte_tokens(words: tiktoken.Encoding) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary."""
    found = [b""] * words.n_vocab
    for token in words.token_byte_values():
        found[words.encode_single_token(token)] = token
    return found


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a SentencePiece vocabulary."""
    return [
        bytes([int(model.id_to_piece(i)[3:5], 16)])
        if model.is_byte(i)
        else model.id_to_piece(i).replace(_SPACE, " ").encode()
        for i in range(model.get_piece_size())
    ]


class _Lists:
    """Lists of ids, one after another."""

    def __init__(self) -> None:
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, lists: list[list[int]]) -> None:
        counts = np.array([len(found) for found in lists], np.int64)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, np.array([i for found in lists for i in found], np.int32)])

    def of(self, numbers: np.ndarray, texts: np.ndarray) -> pa.ListArray:
        """The lists of these numbers, joined between the bounds ``texts``."""
        counts = self.counts[numbers]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.starts[numbers] - total[:-1], counts) + np.arange(total[-1])]
        return pa.ListArray.from_arrays(pa.array(total[texts].astype(np.int32)), pa.array(ids))


class TokenPairs:
    """Token ids of texts by both tokenizers, encoding each word once.

    Neither tokenizer has a token that goes on past a space between a visible
    character and the next, so both cut a text there.
    """

    def __init__(self, vocabulary: str, model: bytes) -> None:
        words = byte_level_words(vocabulary)
        if words is None:
            raise ValueError("the first tokenizer is not plain byte-level BPE")
        self.words, self.pieces = words, sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = byte_tokens(self.words), piece_tokens(self.pieces)
        if any(b" " in token.lstrip(b" ") for token in self.bytes[1]):
            raise ValueError("the second tokenizer has pieces of several words")
        self.forget()

    def forget(self) -> None:
        self.hashes, self.numbers, self.lists = np.zeros(0, np.uint64), np.zeros(0, np.int64), (_Lists(), _Lists())
        self.exact = np.zeros(0, bool)

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Add words by their hashes, which are sorted and new."""
        texts = [w.decode() for w in words]
        first = [self.words.encode_ordinary(t) for t in texts]
        # This library puts a space before what it encodes, except for nothing.
        second = self.pieces.encode([t[1:] for t in texts], num_threads=1)
        second = [found or [self.pieces.piece_to_id(_SPACE)] for found in second]
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.numbers = np.insert(self.numbers, place, len(self.exact) + np.arange(len(words)))
        for lists, found in zip(self.lists, (first, second)):
            lists.add(found)
        same = [
            all(b"".join(map(token.__getitem__, ids)) == word for token, ids in zip(self.bytes, found))
            for word, *found in zip(words, first, second)
        ]
        self.exact = np.concatenate([self.exact, np.array(same, bool)])

    def of_texts(self, content: np.ndarray, bounds: np.ndarray) -> tuple[pa.ListArray, pa.ListArray]:
        """The ids of each text that begins with a space.

        A text that a tokenizer does not give back byte for byte, or that is
        empty, has none.
        """
        begins = np.zeros(len(content), dtype=bool)
        begins[1:-1] = (content[1:-1] == 0x20) & _VISIBLE[content[2:]] & (content[:-2] != 0x20)
        inner = bounds[bounds < len(content)]
        begins[inner[inner > 0] - 1] = False  # the next byte is another text's
        begins[inner] = True
        first = np.flatnonzero(begins)
        if not len(first):
            none = pa.array([[]] * (len(bounds) - 1), pa.list_(pa.int32()))
            return none, none
        ends = np.append(first[1:], len(content))
        hashes, sample, word = np.unique(hash_runs(content, first), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if new.any():
            raw = content.tobytes()
            self.learn(hashes[new], [raw[a:b] for a, b in zip(first[sample[new]].tolist(), ends[sample[new]].tolist())])
        numbers = self.numbers[np.searchsorted(self.hashes, hashes)][word]
        texts = np.searchsorted(first, bounds)
        if not self.exact[numbers].all():
            good = np.logical_and.reduceat(np.append(self.exact[numbers], True), texts[:-1]) | (np.diff(texts) == 0)
            numbers = numbers[np.repeat(good, np.diff(texts))]
            texts = np.concatenate([[0], np.cumsum(np.where(good, np.diff(texts), 0))])
        return self.lists[0].of(numbers, texts), self.lists[1].of(numbers, texts)


def token_ends(tokens: pa.ListArray, lengths: pa.Array, names: str) -> pa.Table:
    """Each token with its text, and the byte of that text where it ends."""
    ids, text = tokens.flatten(), pc.list_parent_indices(tokens)
    total = pc.cumulative_sum(lengths.take(ids))
    before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(tokens.offsets[:-1])
    ends = pc.subtract(total, before.take(text))
    return pa.table({"text": text, "end": ends, names: ids, f"{names}_at": pa.array(np.arange(len(ids), dtype=np.int32))})


def group_texts(links: pa.Table, first: pa.ListArray, second: pa.ListArray, digits: pa.Array) -> pa.Array:
    """For each text its groups, as ``a1,a2|b1;a3|b2,b3`` with decimal ids."""

    def side(tokens: pa.ListArray, at: str) -> pa.Array:
        ends = np.concatenate([[0], links[at].to_numpy() + 1]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), digits.take(tokens.flatten())), ",")

    groups = pc.binary_join_element_wise(side(first, "a_at"), side(second, "b_at"), "|")
    bounds = np.searchsorted(links["text"].to_numpy(), np.arange(len(first) + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), groups), ";")


def align_tokens(
    docs: DataFrame, vocabulary_path: str, model_path: str, text: str = "text", keep_groups: bool = False
) -> DataFrame:
    """Link the tokens of a byte-level BPE file (a) and a SentencePiece one (b).

    Both encode a space and then each row's whole ``text``, without special
    tokens; their strings inside a text are plain text.  Adds

    * ``n_a``, ``n_b``, ``n_groups``: numbers of tokens and groups;
    * ``links``: for each link, a's id times 2^32 plus b's id, in text order;
    * ``groups_sha256``: a digest of all groups, written with decimal ids as
      ``a1,a2|b1;a3|b2,b3``; with ``keep_groups`` also that text in ``groups``.

    A text that is null, empty or not given back byte for byte by both has no
    tokens, no links and an empty ``groups_sha256``.  ``text`` is dropped; all
    other columns and rows are kept, and columns named as new ones replaced.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((vocabulary, file.read()))
    added = [
        T.StructField("n_a", T.LongType()),
        T.StructField("n_b", T.LongType()),
        T.StructField("n_groups", T.LongType()),
        T.StructField("links", T.ArrayType(T.LongType())),
        T.StructField("groups_sha256", T.StringType()),
        *([T.StructField("groups", T.StringType())] if keep_groups else []),
    ]
    others = [c for c in docs.columns if c not in {f.name for f in added} | {text}]
    schema = T.StructType([*docs.select(*others).schema.fields, *added])
    spaced = F.when(F.col(text) != "", F.concat(F.lit(" "), F.col(text)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = TokenPairs(*shared.value)
        lengths = [pa.array([len(t) for t in tokens], pa.int64()) for tokens in pairs.bytes]
        digits = pa.array([str(i) for i in range(max(map(len, lengths)))])
        for batch in batches:
            for row, end, content, bounds in text_slices(batch.column(batch.num_columns - 1), ALIGNED_BYTES):
                first, second = pairs.of_texts(content, bounds)
                a, b = token_ends(first, lengths[0], "a"), token_ends(second, lengths[1], "b")
                links = a.join(b, ["text", "end"], join_type="inner", use_threads=False).sort_by("a_at")
                groups = group_texts(links, first, second, digits)
                found = np.searchsorted(links["text"].to_numpy(), np.arange(end - row + 1))
                ids = links["a"].to_numpy().astype(np.int64) << 32 | links["b"].to_numpy()
                columns = [
                    first.value_lengths().cast(pa.int64()),
                    second.value_lengths().cast(pa.int64()),
                    pa.array(np.diff(found)),
                    pa.ListArray.from_arrays(pa.array(found.astype(np.int32)), pa.array(ids)),
                    pa.array([hashlib.sha256(g.as_buffer()).hexdigest() if g.as_buffer().size else "" for g in groups]),
                    *([groups] if keep_groups else []),
                ]
                rest = [c.slice(row, end - row) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*rest, *columns], names=schema.names)

    return docs.select(*others, spaced.alias("_spaced")).mapInArrow(align, schema)


def link_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch, whose last column holds links, into rows with about
    ``LINKS_AT_ONCE`` of them."""
    ends = np.cumsum(batch.column(batch.num_columns - 1).value_lengths().to_numpy(zero_copy_only=False))
    row = 0
    while row < len(batch):
        before = ends[row - 1] if row else 0
        end = max(int(np.searchsorted(ends, before + LINKS_AT_ONCE, side="right")), row + 1)
        yield batch.slice(row, end - row)
        row = end
        pa.default_memory_pool().release_unused()


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all rows: ``link`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pa.table({"link": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        for batch in (part for whole in batches for part in link_slices(whole)):
            links = pc.list_flatten(batch.column(0))
            ones = pa.table({"link": links, "n": pa.array(np.ones(len(links), np.int64))})
            total = pa.concat_tables([total, ones]).group_by("link", use_threads=False).aggregate([("n", "sum")])
            total = total.select(["link", "n_sum"]).rename_columns(["link", "n"])
        yield from total.to_batches()

    partial = aligned.select("links").mapInArrow(count, "link long, n long")
    return partial.groupBy("link").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replace the ``links`` of ``align_tokens`` by what the corpus says of them.

    ``n_links`` is their number, ``n_best`` how many link an id of b with the
    id that it is linked with most often in all rows, ties included, and
    ``count_sum`` the sum of how often each link's pair occurs in all rows.
    Columns named as these are replaced.
    """
    rows = stored(aligned, "aligned")
    # No more pairs than bytes in both vocabularies, see above.
    counts = link_counts(rows).toArrow()
    second = pc.bit_wise_and(counts["link"], (1 << 32) - 1)
    most = pa.table({"b": second, "n": counts["n"]}).group_by("b").aggregate([("n", "max")])
    rated = counts.append_column("b", second).join(most, "b")
    best = pc.equal(rated["n"], rated["n_max"]).cast(pa.int64())
    rated = pa.table({"link": rated["link"], "count": rated["n"], "best": best}).combine_chunks()
    shared = rows.sparkSession.sparkContext.broadcast(rated)

    added = [T.StructField(name, T.LongType()) for name in ("n_links", "n_best", "count_sum")]
    kept = rows.select(*(c for c in rows.columns if c not in ("links", "n_links", "n_best", "count_sum")), "links")
    schema = T.StructType([*kept.drop("links").schema.fields, *added])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in link_slices(whole)):
            lists = batch.column(batch.num_columns - 1)
            links = pa.table({"row": pc.list_parent_indices(lists), "link": pc.list_flatten(lists)})
            known = links.join(shared.value, "link", join_type="inner", use_threads=False)
            sums = known.group_by("row", use_threads=False).aggregate([("best", "sum"), ("count", "sum")])
            found = np.zeros((2, len(batch)), np.int64)
            found[:, sums["row"].to_numpy()] = sums["best_sum"].to_numpy(), sums["count_sum"].to_numpy()
            sizes = lists.value_lengths().cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sizes, *map(pa.array, found)], names=schema.names)

    return kept.mapInArrow(rate, schema)
