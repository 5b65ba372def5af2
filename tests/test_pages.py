"""Page tables rolled up from the daily grain equal those computed from the movements."""

import pytest

from aeromov.plans import pages
from aeromov.plans.catalog import Catalog

from result_rows import rows_of


@pytest.fixture(scope="module")
def catalogs(spark, data_root):
    folder = str(data_root / "sf0.001")
    return Catalog.open(spark, folder), Catalog.open(spark, folder, use_grain=True)


@pytest.mark.parametrize("page", pages.ALL_PAGES, ids=lambda p: p.__name__)
def test_grain_roll_up_equals_movement_aggregates(catalogs, page):
    from_movements, from_grain = (page(c) for c in catalogs)
    assert list(from_movements) == list(from_grain)
    for name in from_movements:
        assert from_movements[name].columns == from_grain[name].columns, name
        assert from_movements[name].schema == from_grain[name].schema, name
        assert rows_of(from_movements[name]) == rows_of(from_grain[name]), name


def test_route_markers_use_what_other_tables_keep(spark, data_root):
    catalog = Catalog.open(spark, str(data_root / "sf0.001"), use_grain=True)
    markers = pages.airport_page(catalog)["route_markers"]
    leaves = markers._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert not [i for i in range(leaves.size()) if "file_id#" in leaves.apply(i).output().toString()]
    assert markers.where("role = 'route'").count() > 0
    catalog.release()
    assert not catalog.grain.is_cached
