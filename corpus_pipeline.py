"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on every document the stage
before kept, and reads what else it needs from the tables under ``sf_dir``.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.contamination import mark_contamination
from tillflow.llm.near_duplicates import near_duplicates
from tillflow.llm.packing import pack
from tillflow.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, TOXIC_SCORE, is_contaminated, table, tokenizer_file
from tillflow.llm.secrets import scan_secrets
from tillflow.llm.stored import discard, stored
from tillflow.llm.token_ids import token_pieces
from tillflow.llm.toxicity import fit_toxicity, score_toxicity
from tillflow.session import bound_text_batches, checkpoint_root

REDACTED = "[SECRET]"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model of labelled insults does not reject."""
    model = fit_toxicity(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    scored = score_toxicity(docs, model, into="_score", keep_text=True)
    return scored.filter(F.col("_score") < TOXIC_SCORE).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each class of near-duplicates.

    Rows that repeat both id and text count as one document.
    """
    bound_text_batches(spark)
    first = near_duplicates(docs, count_links=False).filter("first").select("id", "text_hash").distinct()
    known = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    same = known["_hash"].eqNullSafe(first["text_hash"]) & known["_id"].eqNullSafe(first["id"])
    return known.join(first, same, "left_semi").dropDuplicates(["_hash", "_id"]).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    # Numbered names, so that no column is taken for one of the marks.
    names = {c: "text" if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)}
    marked = mark_contamination(
        docs.toDF(*names.values()), table(spark, sf_dir, "benchmark"), carry=tuple(names.values())
    )
    return marked.filter(~is_contaminated()).select(*(F.col(n).alias(c) for c, n in names.items()))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a marker in place of each secret."""
    clean = scan_secrets(docs, into="_secrets", redact=REDACTED)
    size = F.when(F.size("_secrets") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, END_OF_DOCUMENT)
    # Stored first: else each task has two Python workers at once, and each may hold a tokenizer.
    pieces = stored(pieces, "token-pieces")
    packed = pack(pieces, SEQUENCE_TOKENS)
    discard(pieces)
    return packed


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
