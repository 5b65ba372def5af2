"""Every number on the dashboard's pages, from one publication of the conformed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from aeromov.plans import jobs, tables
from aeromov.plans.catalog import Catalog
from aeromov.plans.refresh import publish_conformed
from aeromov.session import shared_dir

# The tables that hold the pages' figures, each with the column that tells its rows apart.
PAGES = {
    "dataset_counts": (jobs.dataset_counts, "dataset"),
    "total_rows": (jobs.total_rows, None),
    "general_overview": (jobs.general_overview, None),
    "year_overview": (jobs.year_overview, "dataset"),
    "airline_overview": (jobs.airline_overview, "airline"),
    "airport_overview": (jobs.airport_overview, "code"),
    "passenger_overview": (jobs.passenger_overview, None),
}


def page_figures(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """``page``, ``item``, ``figure`` and ``value`` of every number in the pages' tables.

    ``item`` is the row's dataset, airline or airport code, null in tables of one row.
    """
    parts = []
    for page, (job, key) in PAGES.items():
        table = job(spark, catalog)
        numbers = [field.name for field in table.schema if isinstance(field.dataType, NumericType) and field.name != key]
        figures = F.array(*(F.struct(F.lit(name).alias("figure"), F.col(name).cast("double").alias("value")) for name in numbers))
        item = (F.col(key) if key else F.lit(None)).cast("string")
        parts.append(table.select(F.lit(page).alias("page"), item.alias("item"), F.inline(figures)))
    return reduce(DataFrame.unionByName, parts)


def dashboard_figures(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the conformed tables of a delivery folder, and give all pages' figures from them.

    The figures keep to the tables of this run, also if another run publishes newer ones
    meanwhile, so all pages agree. ``out_dir`` defaults to ``<spark.checkpoint.dir>/aeromov-tables``.
    """
    root, run_id = out_dir or f"{shared_dir(spark)}/aeromov-tables", tables.new_run_id()
    publish_conformed(spark, Catalog.open(spark, base_dir, discover_extras=True), root, run_id)
    return page_figures(spark, Catalog.of_run(spark, root, run_id))
