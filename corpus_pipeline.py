"""Prepares a table of documents for language-model training, stage by stage.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from a
folder of Parquet tables, drops toxic documents, copies, near copies and
documents with benchmark passages, and encodes what is left. Each stage is
written to the shared folder and read again, so a lost executor never repeats
an earlier stage.

A stage takes ``(spark, docs, folder)`` and works on all documents that the one
before it kept. Tables may be empty; null texts count as empty and stay, except
that they are copies of each other. Extra columns pass through the filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromov.llm import bpe, decontamination, exact_dedup, jaccard_join, jobs, toxicity
from aeromov.session import new_run_dir

COVERAGE = 0.5  # of a document's words that may lie in passages of benchmark items


def _set_aside(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns in one, where an operator's own columns can't clash with them."""
    return docs.select("text", F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c != "text")).alias("document"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select([F.col("text") if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = jobs.toxicity_model(spark, docs, folder)
    return _restored(toxicity.score_toxicity(_set_aside(docs), model).where(F.col("score") < jobs.TOXIC_SCORE), docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones.

    Rows that share an id stay or go together; rows without an id stay.
    """
    groups = jaccard_join.similar_groups(docs)
    dropped = new_run_dir(spark, "near-copies")
    # written out, so that Spark knows its size when it chooses the join
    groups.where("doc_id != component_id").select("doc_id").distinct().write.parquet(dropped)
    return docs.join(spark.read.parquet(dropped), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a whole window of benchmark words, and not mostly made of benchmark items.

    An item shorter than the window can be an everyday phrase, so it alone drops no longer document.
    """
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    marked = decontamination.find_benchmark_passages(_set_aside(docs), benchmark)
    long = F.exists("hit_spans", lambda span: span[1] - span[0] >= decontamination.WINDOW)
    hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda total, span: total + span[1] - span[0])
    return _restored(marked.where(~long & (hit <= COVERAGE * F.col("n_words"))), docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit integers) of each document, checked by decoding them."""
    encoded = bpe.encode_texts(docs.select("doc_id", "text"), bpe.default_ranks_path())
    changed = F.raise_error(F.lit("decoding the token ids doesn't give the text back")).cast("binary")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.when(same, F.col("token_ids")).otherwise(changed).alias("token_ids"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; gives the last one's result."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
