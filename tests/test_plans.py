"""Plan shape: where work runs, what is broadcast, and that no row-at-a-time Python runs."""

import pytest

from aeromov.operators import routes
from aeromov.plans.catalog import Catalog


@pytest.fixture(scope="module")
def catalog(spark, data_root):
    return Catalog.open(spark, str(data_root / "sf0.001"))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_conform_has_no_python_and_broadcasts_the_file_table(catalog):
    plan = plan_of(catalog.movements)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_top_routes_limits_groups_before_the_shuffle(catalog):
    text = routes.top_routes(catalog.recent)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_directory_lookups_are_broadcast(catalog):
    destinations = routes.route_destinations(routes.top_routes(catalog.recent), catalog.first_airports)
    assert "BroadcastHashJoin" in plan_of(destinations)


def test_written_table_scan_is_pruned_and_filtered(catalog, spark, tmp_path):
    from aeromov.operators import traffic
    path = str(tmp_path / "movements")
    catalog.movements.write.partitionBy("dataset").parquet(path)
    written = Catalog(catalog.raw, movements=spark.read.parquet(path))
    plan = plan_of(traffic.pax_by_month(written.recent))
    assert "ReadSchema: struct<flight_date:date,pax:double>" in plan
    assert "GreaterThanOrEqual(flight_date," in plan
    year_plan = plan_of(traffic.airline_overview(written.movements))
    assert "PartitionFilters: [isnotnull(dataset" in year_plan and "(dataset#" in year_plan
