"""Rebuild every conformed and page table from the raw delivery tables.

The run validates the delivered files, writes the load status, conforms the
movements (partitioned by dataset) and the directory, then reads those
written tables back so that every page table starts from Parquet instead of
re-parsing raw lines: the written tables cut the lineage and are shared by
all page tables. Page aggregates roll up from one daily grain of the
movements instead of each scanning them. The conformed tables are committed
first (the page tables
read them); the page tables of the run are committed together at the end, so
readers switch to a consistent set at once (see ``tables``). A report file
that fails validation only loses its own rows; the run goes on.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aeromov.operators import quality
from aeromov.plans import pages, tables
from aeromov.plans.catalog import Catalog
from aeromov.session import shared_dir

RESULT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
])


def publish_quarantine(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Publish the rows with unreadable dates as table ``invalid_dates`` next to the conformed ones, and return it."""
    tables.publish(quality.invalid_dates(Catalog.open(spark, base_dir).movements_raw), out_dir, "invalid_dates", tables.new_run_id())
    return tables.read_published(spark, out_dir, "invalid_dates")


def publish_airline_selection(spark: SparkSession, base_dir: str, out_dir: str, airlines=None) -> DataFrame:
    """Publish the airline page's detail table for a choice of airlines as ``airline_selection``, and return it.

    It reads the movements that a refresh published in ``out_dir``.
    """
    detail = pages.airline_selection(Catalog.published(spark, base_dir, out_dir), airlines)
    tables.publish(detail, out_dir, "airline_selection", tables.new_run_id())
    return tables.read_published(spark, out_dir, "airline_selection")


def publish_conformed(spark: SparkSession, raw_catalog: Catalog, root: str, run_id: str) -> list[tuple[str, str, int]]:
    """Write the load status, the movements and the directory and commit them together: (name, path, rows) of each."""
    # The per-file status (one row per delivered file) feeds both the load
    # status and the conformance; keeping it saves a second pass over the lines.
    status = raw_catalog.file_status.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = (("load_status", raw_catalog.load_status, None), ("conform_reports", raw_catalog.movements, ["dataset"]),
                 ("conform_airport_directory", raw_catalog.directory, None))
        written = [(name, *tables.write_version(df, root, name, run_id, by)) for name, df, by in parts]
    finally:
        status.unpersist()
    tables.commit(spark, root, run_id, written)
    return written


def refresh_all_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Rebuild all tables with default parameters; returns one (name, rows) row per table written.

    ``out_dir`` defaults to ``<spark.checkpoint.dir>/aeromov-tables``.
    """
    root = out_dir or f"{shared_dir(spark)}/aeromov-tables"
    run_id = run_id or tables.new_run_id()
    raw_catalog = Catalog.open(spark, base_dir, discover_extras=True)
    written = publish_conformed(spark, raw_catalog, root, run_id)
    committed = len(written)
    _, movements_path, directory_path = (path for _, path, _ in written)

    movements = spark.read.schema(raw_catalog.movements.schema).parquet(movements_path).select(
        *raw_catalog.movements.columns
    )
    directory = spark.read.parquet(directory_path)
    # Page aggregates roll up from the daily grain, computed once from the
    # written movements; detail tables are filtered copies of the movements.
    catalog = Catalog(raw_catalog.raw, movements=movements, directory=directory, use_grain=True)
    try:
        for page in pages.ALL_PAGES:
            for name, df in page(catalog).items():
                written.append((name, *tables.write_version(df, root, name, run_id)))
    finally:
        catalog.release()
    tables.commit(spark, root, run_id, written[committed:])
    return spark.createDataFrame([(name, rows) for name, _, rows in written], RESULT_SCHEMA)
