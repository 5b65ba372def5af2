"""Publish tables so that readers never see a half-written one.

Each write goes to a fresh folder ``<root>/<name>/run=<run_id>`` that no
reader looks at. Only after the writes have succeeded are rows appended to
the commit log ``<root>/_commits`` (name, path, rows, run, time), in one
small append. Readers resolve a table through the log, taking its latest
commit, so a table is replaced whole or not at all, tables committed together
switch together, and a failed or interrupted write leaves the previous
version in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
    T.StructField("run_id", T.StringType(), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
])

# Partitions that one task writes at a time; the rows of any further ones are sorted first.
OPEN_PARTITIONS = 50
CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession):
    """Let tasks write several partitions at a time, where Spark would sort all rows of a task by partition."""
    before = spark.conf.get(CONCURRENT_WRITERS)
    spark.conf.set(CONCURRENT_WRITERS, str(max(int(before), OPEN_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(CONCURRENT_WRITERS, before)


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def write_version(df: DataFrame, root: str, name: str, run_id: str, partition_by=None) -> tuple[str, int]:
    """Write ``df`` as this run's version of table ``name`` (not yet visible); returns (path, rows).

    The row count is observed while writing, so it costs no extra pass.
    """
    path = f"{root.rstrip('/')}/{name}/run={run_id}"
    observed = Observation(f"rows_{name}")
    writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_writes(df.sparkSession):
        writer.parquet(path)
    return path, int(observed.get["rows"])


def commit(spark: SparkSession, root: str, run_id: str, entries) -> None:
    """Make written versions visible: one append of (name, path, rows) entries to the log."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(name, path, int(n), run_id, now) for name, path, n in entries]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root.rstrip('/')}/{COMMITS}"
    )


def publish(df: DataFrame, root: str, name: str, run_id: str, partition_by=None) -> tuple[str, int]:
    """Write and commit one table; returns (path, rows)."""
    path, rows = write_version(df, root, name, run_id, partition_by)
    commit(df.sparkSession, root, run_id, [(name, path, rows)])
    return path, rows


def commits(spark: SparkSession, root: str) -> DataFrame:
    """The commit log: one row per published table version."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(f"{root.rstrip('/')}/{COMMITS}")


def current_path(spark: SparkSession, root: str, name: str, run_id: str | None = None) -> str | None:
    """Path of the latest committed version of ``name`` (that of a run, if given), or None if never published."""
    found = commits(spark, root).where(F.col("name") == name)
    latest = (
        (found if run_id is None else found.where(F.col("run_id") == run_id))
        .orderBy(F.desc("committed_at"), F.desc("run_id")).select("path").limit(1).collect()
    )
    return latest[0]["path"] if latest else None


def read_published(spark: SparkSession, root: str, name: str, text_columns=(), run_id: str | None = None) -> DataFrame:
    """The latest committed version of table ``name``, or the one that a run committed.

    Spark reads the values of partition columns from folder names and takes digits for
    numbers; those in ``text_columns`` stay text.
    """
    path = current_path(spark, root, name, run_id)
    if path is None:
        by = f" by run {run_id}" if run_id else ""
        raise FileNotFoundError(f"table {name!r} has never been published under {root}{by}")
    table = spark.read.parquet(path)
    if not text_columns:
        return table
    fields = [T.StructField(f.name, T.StringType() if f.name in text_columns else f.dataType) for f in table.schema]
    return spark.read.schema(T.StructType(fields)).parquet(path)
