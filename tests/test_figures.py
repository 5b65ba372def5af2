"""The pages' figures equal each table alone, and keep to one publication."""

from aeromov.plans import figures, tables
from aeromov.plans.catalog import Catalog
from aeromov.plans.refresh import publish_conformed


def test_figures_equal_each_table_while_another_run_publishes(spark, data_root, tmp_path):
    root, first = str(tmp_path), str(data_root / "sf0.001")
    got = figures.dashboard_figures(spark, first, out_dir=root)
    assert not [name for name in got.inputFiles() if not name.removeprefix("file://").startswith(root)]
    # newer tables of another folder, published before the figures are read
    publish_conformed(spark, Catalog.open(spark, str(data_root / "sf0.01")), root, tables.new_run_id())
    values = {(r.page, r.item, r.figure): r.value for r in got.collect()}
    expected = {}
    for page, (job, key) in figures.PAGES.items():
        for row in job(spark, first).collect():
            numbers = {name: v for name, v in row.asDict().items() if name != key and not isinstance(v, str) and not hasattr(v, "year")}
            expected |= {(page, row[key] if key else None, name): v for name, v in numbers.items()}
    assert {name: v for name, v in values.items() if v is not None} == {name: v for name, v in expected.items() if v is not None}
    assert ("general_overview", None, "flights") in values and ("airport_overview", None, "airports") not in values
