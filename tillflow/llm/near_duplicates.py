"""Near-duplicate documents: a Jaccard join of word shingles by an LSH forest.

1. Documents with the same set of shingles become one *text*.
2. Each text has a MinHash signature in every one of ``TREES`` trees.  Cut to
   a number of hashes, equal signatures of a tree share a node of its prefix
   trie, and texts that share a node in any tree are candidates.
3. Candidates are compared by their whole shingle sets: first every text of a
   node with one text of it, another in each tree, which joins most of a large
   group; then those texts of a node that are still in different classes.
4. The links found tell how many more there must be, since the chance to meet
   in some tree follows from the similarity.  While that estimate is below
   the target recall, the prefixes are shortened by one hash.
5. Linked texts form classes (connected components).  The links inside a class
   are counted block by block, without a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.components import component_roots
from tillflow.llm.stored import discard, stored, stored_by
from tillflow.llm.words import mixed, shingles, split_words, text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 20
DEPTH = 6  # hashes of a whole signature, two bytes each
TARGET_RECALL = 0.999
BLOCK_TEXTS = 500  # texts of a class that are compared with as many others at a time

_FACTORS = np.random.default_rng(5).integers(1, 1 << 62, (TREES, DEPTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signatures(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Two bytes of each MinHash: one row a text, ``TREES * DEPTH`` values."""
    found = np.empty((len(firsts), TREES * DEPTH), ">u2")
    with np.errstate(over="ignore"):
        for i, factor in enumerate(_FACTORS.ravel()):
            found[:, i] = mixed(np.minimum.reduceat(hashes * factor, firsts)) >> np.uint64(48)
    return found


def _text_sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row, end, content, bounds in text_slices(batch.columns[-1]):
        words = split_words(content, bounds)
        counts = np.diff(words.offsets)
        hashes, first = shingles(words, SHINGLE_WORDS)
        owner = np.searchsorted(words.offsets, first, side="right") - 1
        for n in range(1, SHINGLE_WORDS):  # a shorter text is one shingle
            some, at = shingles(words, n)
            whole = np.isin(at, words.offsets[:-1][counts == n])
            hashes = np.concatenate([hashes, some[whole]])
            owner = np.concatenate([owner, np.searchsorted(words.offsets, at[whole], side="right") - 1])
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        if len(hashes):
            new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))
            hashes, owner = hashes[new], owner[new]
        texts, firsts = np.unique(owner, return_index=True)
        size = np.zeros(end - row, np.int32)
        key: list[int | None] = [None] * (end - row)
        trees: list[list[bytes] | None] = [None] * (end - row)
        sets: list[bytes | None] = [None] * (end - row)
        if len(texts):
            signed = _signatures(hashes, firsts)
            with np.errstate(over="ignore"):
                keys = mixed(np.add.reduceat(mixed(hashes), firsts)).view(np.int64).tolist()
            short = hashes.astype("<u4")  # the low half of each hash
            width = 2 * DEPTH
            for i, text in enumerate(texts.tolist()):
                last = firsts[i + 1] if i + 1 < len(firsts) else len(hashes)
                raw = signed[i].tobytes()
                size[text], key[text] = last - firsts[i], keys[i]
                trees[text] = [raw[t : t + width] for t in range(0, len(raw), width)]
                sets[text] = np.unique(short[firsts[i] : last]).tobytes()
        part = batch.slice(row, end - row)
        found = [pa.array(key, pa.int64()), pa.array(size), pa.array(trees, pa.list_(pa.binary())), pa.array(sets, pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [*part.columns[:-1], *found], names=[*part.schema.names[:-1], "_key", "_size", "_trees", "_set"]
        )


def _similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            one, other = np.frombuffer(a.as_buffer(), "<u4"), np.frombuffer(b.as_buffer(), "<u4")
            place = np.minimum(np.searchsorted(other, one), len(other) - 1)
            common = int((other[place] == one).sum())
            found.append(common / (len(one) + len(other) - common))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], names=["a", "b", "similarity"])


def _meeting_chance(similarity, depth: int):
    """Chance that two texts share a node at ``depth`` of some tree."""
    return 1 - (1 - similarity**depth) ** TREES


def _shared_nodes(signatures: DataFrame, depth: int) -> DataFrame:
    """Texts of every node at ``depth`` that holds two or more, with their number ``n``."""
    node = F.xxhash64("_tree", F.substring("_signature", 1, 2 * depth)).alias("node")
    members = signatures.select(node, F.col("_key").alias("key"), F.col("_size").alias("size"))
    shared = members.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1")
    return stored(members.join(shared, "node"), "members")


def _apart(members: DataFrame, links: DataFrame | None) -> DataFrame:
    """Members of nodes whose texts are not all in one class, with their class."""
    if links is None:
        return members.withColumn("root", F.col("key"))
    roots = component_roots(links, "a", "b").withColumnRenamed("node", "key")
    classed = members.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    mixed_nodes = classed.groupBy("node").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    return stored(classed.join(mixed_nodes.select("node"), "node", "left_semi"), "apart")


def _with_one_of_the_node(apart: DataFrame) -> DataFrame:
    """Each member beside one text of its node, picked by a hash of both."""
    pick = F.min_by(F.struct("key", "size", "root"), F.xxhash64("node", "key"))
    hubs = stored(apart.groupBy("node").agg(pick.alias("other")), "hubs")
    return apart.join(hubs, "node").select("key", "size", "root", "other")


def _common_shingles(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many shingles each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    distinct, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, len(distinct), columns):
        low, high = np.searchsorted(column, [start, start + columns])
        holds = np.zeros((len(sets), min(columns, len(distinct) - start)), np.float32)
        holds[owner[low:high], column[low:high] - start] = 1
        common += holds @ holds.T
    return common


def _similarity_matrix(group: pa.Table) -> np.ndarray:
    """Similarities of the texts of a group; 0 where another group has the pair."""
    sets = [np.frombuffer(s.as_buffer(), "<u4") for s in group.column("_set").combine_chunks()]
    sizes, common = np.array([len(s) for s in sets]), _common_shingles(sets)
    found = common / (sizes[:, None] + sizes - common)
    if group.column("_low")[0] != group.column("_high")[0]:
        block = group.column("_block").to_numpy()
        found[block[:, None] == block] = 0
    np.fill_diagonal(found, 0)
    return found


def _block_pairs(members: DataFrame, group: str) -> DataFrame:
    """Cut the texts of each group into blocks of about ``BLOCK_TEXTS``, and
    repeat each text for every block that its own is compared with."""
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("_blocks"))
    facing = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_facing")
    return (
        members.join(sizes, group)
        .select(*members.columns, F.pmod(F.xxhash64("_key"), "_blocks").alias("_block"), facing)
        .withColumns({"_low": F.least("_block", "_facing"), "_high": F.greatest("_block", "_facing")})
        .drop("_facing")
    )


def _links_between_classes(apart: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """A link for every two classes that have similar texts in one node.

    The texts of a node of two have met before: one was the other's partner.
    """

    def links(group: pa.Table) -> pa.Table:
        root, key = group.column("root").to_numpy(), group.column("_key").to_numpy()
        similar = _similarity_matrix(group)
        one, other = np.nonzero((similar >= threshold) & (root[:, None] < root))
        _, first = np.unique(np.column_stack([root[one], root[other]]), axis=0, return_index=True)
        one, other = one[first], other[first]
        a, b = np.minimum(key[one], key[other]), np.maximum(key[one], key[other])
        return pa.table({"a": a, "b": b, "similarity": similar[one, other]})

    members = apart.filter("n > 2").select("node", F.col("key").alias("_key"), "root")
    found = (
        _block_pairs(members, "node")
        .join(sets, "_key")
        .groupBy("node", "_low", "_high")
        .applyInArrow(links, "a long, b long, similarity double")
    )
    return found.dropDuplicates(["a", "b"])


def similar_texts(texts: DataFrame, threshold: float, target_recall: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of the keys of similar texts, with ``similarity``:
    enough of them to join all texts of each class."""
    signatures = texts.select("_key", "_size", F.posexplode("_trees").alias("_tree", "_signature"))
    sets = texts.select("_key", "_set")
    near = F.least("size", "other.size") >= threshold * F.greatest("size", "other.size")
    links = None
    for depth in range(DEPTH, 0, -1):
        members = _shared_nodes(signatures, depth)
        pairs = (
            _with_one_of_the_node(_apart(members, links))
            .filter((F.col("root") != F.col("other.root")) & near)
            .select(F.least("key", "other.key").alias("a"), F.greatest("key", "other.key").alias("b"))
            .distinct()
        )
        compared = (
            pairs.join(sets.toDF("a", "set_a"), "a")
            .join(sets.toDF("b", "set_b"), "b")
            .mapInArrow(_similarities, "a long, b long, similarity double")
            .filter(F.col("similarity") >= threshold)
        )
        new = stored(compared, "links")
        links = new if links is None else links.unionAll(new)
        links = links.unionAll(stored(_links_between_classes(_apart(members, links), sets, threshold), "links"))
        chance = _meeting_chance(F.col("similarity"), depth)
        found, expected = links.agg(F.count("*"), F.sum(1 / chance)).first()
        recall = found / expected if found else _meeting_chance(threshold, depth)
        if recall >= target_recall:
            break
    return links


def link_counts(texts: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """Documents that each text of a class is linked to: ``_key``, ``_linked``."""

    def count(group: pa.Table) -> pa.Table:
        linked = _similarity_matrix(group) >= threshold
        return pa.table({"_key": group.column("_key"), "_linked": linked @ group.column("_copies").to_numpy()})

    members = roots.unionAll(roots.select("_root", "_root").distinct())
    return (
        _block_pairs(members, "_root")
        .join(texts.select("_key", "_set", "_copies"), "_key")
        .groupBy("_root", "_low", "_high")
        .applyInArrow(count, "_key long, _linked long")
        .groupBy("_key")
        .agg(F.sum("_linked").alias("_linked"))
    )


def near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    threshold: float = SIMILARITY,
    target_recall: float = TARGET_RECALL,
    count_links: bool = True,
) -> DataFrame:
    """Class and number of links of every document.

    Two documents are linked if the Jaccard similarity of their sets of
    5-word shingles is ``threshold`` or more; a text of fewer words is one
    shingle.  Returns one row for each row of ``docs``:

    * ``id`` and ``text_hash`` (``xxhash64`` of the text), which find the row;
    * ``class_id`` -- the smallest ``id`` among all documents it is linked
      to, directly or through others, and itself;
    * ``n_links``  -- documents it is linked to directly, copies included;
      left out without ``count_links``, which spares comparing all texts of a
      class with each other;
    * ``first``    -- whether the row stands for its class; rows that repeat
      both id and text all do.

    A text that is null or has no words is in a class of its own.
    """
    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id].dataType),
            T.StructField("text_hash", T.LongType()),
            T.StructField("_key", T.LongType()),
            T.StructField("_size", T.IntegerType()),
            T.StructField("_trees", T.ArrayType(T.BinaryType())),
            T.StructField("_set", T.BinaryType()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _text_sets(batch)

    named = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("text_hash"), text)
    sets = stored(named.mapInArrow(read, schema), "text-sets")
    rows = stored(sets.select("id", "text_hash", "_key"), "text-keys")
    known = rows.filter("_key is not null")
    # The smallest (id, text_hash) stands for a text, and later for its class.
    texts = stored_by(
        sets.filter("_key is not null").groupBy("_key").agg(
            F.min(F.struct("id", "text_hash")).alias("_first"),
            F.count("*").alias("_copies"),
            F.first(F.struct("_size", "_trees", "_set")).alias("_t"),
        ).select("_key", "_first", "_copies", "_t.*"),
        "texts",
        "_key",
    )
    discard(sets)
    links = similar_texts(texts, threshold, target_recall)
    roots = component_roots(links, "a", "b").select(F.col("root").alias("_root"), F.col("node").alias("_key"))
    joined = (
        texts.select("_key", "_first", "_copies")
        .join(roots, "_key", "left")
        .withColumn("_root", F.coalesce("_root", "_key"))
    )
    counts = []
    if count_links:
        joined = joined.join(link_counts(texts, roots, threshold), "_key", "left")
        counts = [(F.col("_copies") - 1 + F.coalesce("_linked", F.lit(0))).alias("n_links")]
    heads = joined.groupBy("_root").agg(F.min("_first").alias("_head"))
    classes = stored(joined.join(heads, "_root").select("_key", "_head", *counts), "classes")
    discard(texts)
    same = F.struct("id", "text_hash").eqNullSafe(F.col("_head"))
    placed = known.join(classes, "_key").select(
        "id", "text_hash", F.col("_head.id").alias("class_id"), *(["n_links"] if count_links else []), same.alias("first")
    )
    none = [F.lit(0).cast("long").alias("n_links")] if count_links else []
    alone = rows.filter("_key is null").select(
        "id", "text_hash", F.col("id").alias("class_id"), *none, F.lit(True).alias("first")
    )
    return placed.unionAll(alone)
