"""Exact duplicates found by a stateful stream over text digests.

A document's identity is its text without white space. The stream keeps one
entry per digest, for good and on disk (RocksDB): the stable id of the document
that stays, where its content lies (file and row), and how many documents share
it. A run over further files continues from the same state. Every document whose
digest was already known is then compared with the content at that place, byte
by byte, before it counts as a duplicate.

Equal texts are combined within each task before they reach the state, so a text
with very many copies costs one row a task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromov.session import new_run_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
PLACE = ("file", "row")


def without_white_space(text: Column) -> Column:
    """The text with all of space, tab, line feed, vertical tab, form feed and carriage return deleted."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def place_columns() -> list[Column]:
    """The ``file`` and ``row`` of each row of a table that is read from Parquet files."""
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]


def on_files(documents: DataFrame) -> DataFrame:
    """``documents``, written to the shared folder first if it isn't read straight from files."""
    try:
        documents.select(*place_columns())
        return documents
    except AnalysisException:
        spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "content")
        documents.write.parquet(folder)
        return spark.read.parquet(folder)


def stream_session(spark: SparkSession) -> SparkSession:
    """A session whose streams keep their state in RocksDB, with the same number of partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # without this, each of many small partitions reserves megabytes of disk
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    return session


def update_index(spark: SparkSession, fingerprints: str, index: str, files_per_batch: int = 10_000) -> DataFrame:
    """Stream new files of ``fingerprints`` into the ``index`` folder; gives each digest's current entry.

    The state and the entries that changed in each batch lie in ``index``; a batch that
    is repeated after a failure replaces its own entries.
    """
    session = stream_session(spark)
    schema = spark.read.parquet(fingerprints).schema
    rows = session.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(fingerprints)
    # longest text first, then the smallest id; nulls last; repeated rows by their place
    order = F.struct((-F.col("points")).alias("points"), F.col("doc_id").isNull().alias("no_id"), "doc_id", *PLACE)
    entries = rows.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("size"))

    def keep_changes(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{index}/entries/batch={batch}")

    stream = entries.writeStream.outputMode("update").option("checkpointLocation", f"{index}/state")
    query = stream.foreachBatch(keep_changes).trigger(availableNow=True).start()
    query.awaitTermination()
    latest = spark.read.parquet(f"{index}/entries").groupBy("digest").agg(F.max(F.struct("batch", "first", "size")).alias("entry"))
    return latest.select("digest", "entry.first", "entry.size")


def find_exact_duplicates(documents: DataFrame, digest_bits: int = 256, files_per_batch: int = 10_000) -> DataFrame:
    """One row per row of ``documents`` (``doc_id``, ``text``), saying whether it stays.

    Of texts that are equal without white space, the one with the most code points
    stays, then the smallest ``doc_id`` (null last), then the first row. Columns:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and the
    row's ``file`` and ``row``. Null texts count as empty. Should two different
    texts have the same digest, the job fails rather than drop one of them.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "exact-duplicates")
    content = on_files(documents).select("doc_id", "text", *place_columns())
    bare = content.select("doc_id", *PLACE, F.coalesce(F.length("text"), F.lit(0)).alias("points"), without_white_space(F.col("text")).alias("text"))
    bare.select("doc_id", *PLACE, "points", F.sha2("text", digest_bits).alias("digest")).write.parquet(f"{folder}/fingerprints")
    entries = update_index(spark, f"{folder}/fingerprints", f"{folder}/index", files_per_batch)

    first = [F.col(f"first.{name}").alias(f"first_{name}") for name in PLACE]
    known = spark.read.parquet(f"{folder}/fingerprints").join(entries, "digest").select(
        "doc_id", *PLACE, "digest", F.col("first.doc_id").alias("keep_id"), F.col("size").alias("group_size"), *first
    )
    known.write.parquet(f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known")
    stays = (F.col("file") == F.col("first_file")) & (F.col("row") == F.col("first_row"))
    texts = bare.select(*PLACE, "text")
    hits = known.where(~stays).join(texts, [*PLACE])
    firsts = known.where(stays & (F.col("group_size") > 1)).join(texts, [*PLACE]).select("first_file", "first_row", F.col("text").alias("first_text"))
    different = F.raise_error(F.concat(F.lit("different texts have the digest "), F.col("digest"))).cast("boolean")
    columns = ["doc_id", "keep_id", "group_size"]
    compared = hits.join(firsts, ["first_file", "first_row"]).select(
        *columns, F.when(F.col("text") == F.col("first_text"), F.lit(False)).otherwise(different).alias("kept"), "digest", *PLACE
    )
    known.where(stays).select(*columns, F.lit(True).alias("kept"), "digest", *PLACE).unionByName(compared).withColumnRenamed(
        "digest", "text_sha256"
    ).write.parquet(f"{folder}/verdicts")
    return spark.read.parquet(f"{folder}/verdicts")


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` without the rows that repeat another row's text; see ``find_exact_duplicates``."""
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "dropped")
    documents = on_files(documents)
    # written out, so that Spark knows its size when it chooses the join
    find_exact_duplicates(documents).where(~F.col("kept")).select(*PLACE).write.parquet(folder)
    whole = documents.select(F.struct("*").alias("document"), *place_columns())
    return whole.join(spark.read.parquet(folder), [*PLACE], "left_anti").select("document.*")
