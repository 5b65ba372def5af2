"""Analyses on published tables equal those on the raw lines, and don't read these."""

import pytest
from pyspark.sql import DataFrameWriter

from aeromov.plans import jobs, pages, refresh, tables
from aeromov.plans.catalog import Catalog

from result_rows import rows_of


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    raw, written = str(data_root / "sf0.001"), str(tmp_path_factory.mktemp("published"))
    refresh.refresh_all_reports(spark, raw, out_dir=written)
    return raw, written


@pytest.mark.parametrize("job", [jobs.top_routes, jobs.airline_overview, jobs.year_airline_flights, jobs.airport_overview])
def test_equal_results_without_raw_lines(spark, folders, job):
    raw, written = folders
    result = job(spark, Catalog.published(spark, *folders))
    assert rows_of(result) == rows_of(job(spark, raw))
    assert not [f for f in result.inputFiles() if "report_lines" in f]


def test_quarantine_is_published_beside_them(spark, folders):
    assert rows_of(refresh.publish_quarantine(spark, *folders)) == rows_of(jobs.invalid_dates(spark, folders[0]))


def test_airline_selection_has_a_table_of_its_own(spark, folders):
    catalog = Catalog.published(spark, *folders)
    chosen = catalog.movements.where("dataset = '2024' and airline is not null").first()["airline"]
    detail = refresh.publish_airline_selection(spark, *folders, [chosen])
    assert detail.select("dataset", "airline").distinct().collect() == [("2024", chosen)] and "month" in detail.columns
    assert refresh.publish_airline_selection(spark, *folders).count() == catalog.movements.where("dataset = '2024'").count()
    assert pages.airline_page(catalog, [chosen])["flight_detail"].count() == catalog.movements.count()


def test_partitions_are_written_without_sorting_their_rows(spark, tmp_path, monkeypatch):
    during, write = [], DataFrameWriter.parquet

    def parquet(writer, path, **options):
        during.append(int(spark.conf.get(tables.CONCURRENT_WRITERS)))
        write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before, rows = spark.conf.get(tables.CONCURRENT_WRITERS), spark.range(200).selectExpr("id", "id % 70 AS part")
    # more partitions than a task keeps open
    path, n = tables.write_version(rows.coalesce(1), str(tmp_path), "rows", "first", ["part"])
    assert during == [tables.OPEN_PARTITIONS] and spark.conf.get(tables.CONCURRENT_WRITERS) == before
    assert n == 200 and rows_of(spark.read.parquet(path)) == rows_of(rows)
