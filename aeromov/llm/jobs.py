"""One function per operator over the tables of a folder, with production settings.

Each function takes ``(spark, folder)``, reads ``documents``, ``pages``,
``benchmark``, ``labels`` or ``unigram_vocabulary`` from the folder's Parquet tables and returns one row
per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromov.functions.running import with_running_totals
from aeromov.llm import (
    bpe,
    collocations,
    decontamination,
    exact_dedup,
    html_text,
    jaccard_join,
    mixing,
    substring_dedup,
    token_counts,
    toxicity,
    url_filter,
    web_archive,
)
from aeromov.session import new_run_dir

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, white space aside, and which one stays."""
    found = exact_dedup.find_exact_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    found = decontamination.find_benchmark_passages(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark")
    )
    hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda total, span: total + span[1] - span[0])
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's URL judged by the allow and block rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels no model is fitted to."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, documents: DataFrame, folder: str) -> toxicity.Chain:
    """A model fitted to ``documents`` and the folder's labels, without the held-out quarter."""
    labels = _table(spark, folder, "labels")
    return toxicity.fit_toxicity(documents, labels.where(~is_held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, by a model that never saw a quarter of the labels."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, toxicity_model(spark, documents, folder))
    held_out = is_held_out(F.col("doc_id"))
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted, "toxic_spans")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the pages into a web archive and reads its records back."""
    archive = new_run_dir(spark, "archive")
    web_archive.write_archive(_table(spark, folder, "pages"), archive)
    return web_archive.read_captures(spark, archive)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents"), size=3, percent=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier document has."""
    left = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens of the folder's unigram vocabulary each document has."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    pieces = token_counts.pieces_of(_table(spark, folder, "unigram_vocabulary"))
    return token_counts.count_tokens(documents, pieces).select("doc_id", "n_tokens")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's token ids and of the text decoded from them."""
    encoded = bpe.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), bpe.default_ranks_path())
    return encoded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes of each document, repeats counted.

    In code-point order, null last, the sources weigh 1, 2, 3, 1, 2, 3 and so on.
    """
    documents = _table(spark, folder, "documents")
    sources = with_running_totals(documents.select("source").distinct(), [F.asc_nulls_last("source")], before=F.lit(1))
    mix = mixing.mix_sources(documents, sources.select("source", (F.col("before") % 3 + 1).alias("weight")))
    taken = mix.runs.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return mix.documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return collocations.find_collocations(_table(spark, folder, "documents"))
