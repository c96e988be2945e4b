"""The operators applied to whole tables of documents, pages and vectors.

Each query takes ``(spark, sf_dir)``, reads the tables under ``sf_dir`` and
returns one row per document, page, piece or match, with digests in place of
long texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.contamination import mark_contamination
from tillflow.llm.labelled import held_out
from tillflow.llm.main_text import extract_main_text
from tillflow.llm.near_duplicates import near_duplicates
from tillflow.llm.neighbours import nearest_neighbours
from tillflow.llm.packing import pack
from tillflow.llm.passages import repeated_passages
from tillflow.llm.periodic_runs import periodic_runs
from tillflow.llm.quality import fit_quality, score_quality
from tillflow.llm.secrets import KINDS, scan_secrets
from tillflow.llm.token_alignment import align_tokens, rate_links
from tillflow.llm.token_counts import count_tokens
from tillflow.llm.token_ids import token_pieces
from tillflow.llm.token_records import read_token_records, write_token_records
from tillflow.llm.toxicity import fit_toxicity, score_toxicity
from tillflow.session import bound_text_batches, checkpoint_root

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
LONG_DOCUMENT_TOKENS = 4096

# Ends each document in record files.
END_OF_RECORD = 2


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return bound_text_batches(spark).read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_main_text(table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as token pieces, and the training sequence of each piece."""
    docs = table(spark, sf_dir, "documents")
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds 4096 of them."""
    docs = table(spark, sf_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = count_tokens(docs.select("doc_id", size, "text"), tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LONG_DOCUMENT_TOKENS)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known shape, and all spans."""
    found = scan_secrets(table(spark, sf_dir, "documents").select("doc_id", "text"))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    known = F.filter("secrets", lambda s: s.kind.isin(*KINDS[:3]))
    return found.select(
        "doc_id",
        *(number(k) for k in KINDS[:3]),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def is_contaminated() -> Column:
    """Whether a twentieth of a document's words or more lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document, and whether they make up too much of it."""
    marked = mark_contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    found = near_duplicates(table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "n_links", F.col("first").alias("stays"))


TOXIC_SCORE = 0.7


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones."""
    docs = table(spark, sf_dir, "documents")
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"))
    scored = score_toxicity(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is of good quality, by its labelled neighbours."""
    docs = table(spark, sf_dir, "documents")
    model = fit_quality(docs, table(spark, sf_dir, "labels"))
    scored = score_quality(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all vectors."""
    vectors = table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, 5)


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of fifty words or more that every document shares with others."""
    return repeated_passages(table(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return rate_links(aligned).select(*columns)


def document_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens, written to record files and read back."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The vocabulary's ids fit into two bytes; no document reaches this many.
    whole = token_pieces(ordered, tokenizer_file("byte_bpe_50k.json"), 1 << 40, END_OF_RECORD)
    folder = f"{checkpoint_root(spark).rstrip('/')}/token-records-{uuid.uuid4().hex}"
    write_token_records(whole.select("doc_id", "ids"), folder, id_bytes=2)
    return read_token_records(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the runs of repeating words, the longest of them, and
    digests of all runs and of the text without the repeats."""
    found = periodic_runs(docs.select("doc_id", "text"))
    # Largest length first; of equal ones the smallest start, then period.
    ranked = F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period))
    longest = F.array_max(ranked)
    start, length, period = -longest["col2"], longest["length"], -longest["col3"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
