"""Sketch-based queries against exact brute-force answers, and name folding on made-up names."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aeromov.operators import airports, quality, scopes, sketches
from aeromov.plans.catalog import Catalog


@pytest.fixture(scope="module")
def recent(spark, data_root):
    return Catalog.open(spark, str(data_root / "sf0.01")).recent.cache()


def test_distinct_airline_estimates_within_five_percent(recent):
    exact = {r["airport"]: r["n"] for r in recent.where("airport IS NOT NULL").groupBy("airport")
             .agg(F.count_distinct("airline").alias("n")).collect()}
    estimates = {r["airport"]: r["airlines_estimate"] for r in sketches.approx_airport_airlines(recent).collect()}
    assert set(estimates) == set(exact)
    for airport, n in exact.items():
        assert abs(estimates[airport] - n) <= 0.05 * n


def test_top_route_estimates_within_bounds(recent):
    counts = {}
    for r in recent.where("airport IS NOT NULL AND other_airport IS NOT NULL").groupBy(
            "airport", "other_airport").count().collect():
        counts.setdefault(r["airport"], {})[r["other_airport"]] = r["count"]
    got = {}
    for r in sketches.approx_top_routes(recent, k=10).collect():
        got.setdefault(r["airport"], {})[r["other_airport"]] = r["estimated_flights"]
    assert set(got) == set(counts)
    for airport, ends in counts.items():
        ranked = sorted(ends.values(), reverse=True)
        kth = ranked[min(10, len(ranked)) - 1]
        chosen = got[airport]
        assert len(chosen) <= 10
        for end, estimate in chosen.items():
            assert abs(estimate - ends[end]) <= 0.02 * ends[end]
            assert ends[end] >= 0.98 * kth
        for end, n in ends.items():
            if n > 1.02 * kth:
                assert end in chosen


def test_name_variants_fold_case_space_and_unicode_form(spark):
    # made-up airline names: case, padding, composed/decomposed accents and a dotless i
    names = ["Aero Sur", "AERO SUR", " aero  sur ", "Aéreo Sur", "Aéreo Sur", "Aerolıneas Sur",
             "Aerolineas Sur", "Straße", "STRASSE", None]
    df = spark.createDataFrame([(n,) for n in names] + [("Aero Sur",)], "airline string")
    got = {r["norm"]: (list(r["variants"]), r["flights"]) for r in quality.airline_name_variants(df).collect()}
    expected = {}
    for n in [x for x in names if x is not None] + ["Aero Sur"]:
        expected.setdefault(quality.fold_name(n), []).append(n)
    expected = {k: (sorted(set(v)), len(v)) for k, v in expected.items() if len(set(v)) > 1}
    assert got == expected
    assert "aero sur" in got and "aéreo sur" in got and "strasse" in got
    assert "aerolıneas sur" not in got and "aerolineas sur" not in got


def bubbles_one_by_one(points, zoom, radius):
    """Sizes of the bubbles by centre, from a plain loop over the points of one zoom."""
    squares = airports.TILE_PIXELS * airports.STEPS / radius * 2**zoom
    counts = Counter()
    for lat, lon in points:
        lat = math.radians(max(min(lat, 85.05112878), -85.05112878))
        y = (1 - math.log(math.tan(lat) + 1 / math.cos(lat)) / math.pi) / 2 * squares
        counts[math.floor((lon + 180.0) / 360.0 * squares), math.floor(y)] += 1
    centres, sizes = [], Counter()
    turn = lambda p: (-counts[p], (p[0] * 40503 + p[1] * 30011) % 65537, p)
    order = sorted(counts, key=turn)
    for point in order:
        if all(math.dist(point, c) > airports.STEPS for c in centres):
            centres.append(point)
    for point in order:
        sizes[min(centres, key=lambda c: (math.dist(point, c), turn(c)))] += counts[point]
    return {(zoom, *centre): n for centre, n in sizes.items()}


def test_marker_bubbles_match_a_plain_loop(spark, data_root):
    located = scopes.located_airports(Catalog.open(spark, str(data_root / "sf0.001")).directory)
    points = [(r["lat"], r["lon"]) for r in located.collect()]
    expected = {}
    for zoom in airports.DEFAULT_ZOOMS:
        expected |= bubbles_one_by_one(points, zoom, airports.DEFAULT_RADIUS_PX)
    got = {(r["zoom"], r["x"], r["y"]): r["airports"] for r in airports.airport_marker_clusters(located).collect()}
    assert got == expected


def test_markers_a_pixel_apart_share_a_bubble_anywhere(spark):
    pixel = 360 / (airports.TILE_PIXELS * 2**5)
    edge = -180 + 40 * airports.DEFAULT_RADIUS_PX * pixel
    rows = [("A", 0.0, edge - pixel / 2), ("B", 0.0, edge + pixel / 2), ("C", 0.0, edge + 200 * pixel), (None, 0.0, edge)]
    located = spark.createDataFrame(rows, "code string, lat double, lon double")
    got = airports.airport_marker_clusters(located, zooms=(5,)).collect()
    assert sorted((r["airports"], r["codes"]) for r in got) == [(1, ["C"]), (3, ["A", "B"])]
    assert airports.airport_marker_clusters(located.limit(0)).collect() == []
