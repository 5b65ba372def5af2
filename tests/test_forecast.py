"""Monthly forecasts: a hand-worked season, and their error on months held back."""

import datetime as dt

from pyspark.sql import functions as F

from aeromov.operators import forecast
from aeromov.plans import jobs


def test_level_times_season(spark):
    # January has twice the traffic of other months; B stopped long ago, C is new
    months = [dt.date(2021 + m // 12, m % 12 + 1, 1) for m in range(36)]
    rows = [("A", m, 24 if m.month == 1 else 12) for m in months]
    rows += [("B", dt.date(2021, 1, 1), 5), ("C", months[-1], 13)]
    got = forecast.monthly_traffic_forecast(spark.createDataFrame(rows, "airport string, month date, flights bigint"), 1)
    by_key = {(r.airport, r.month): (r.actual, r.year_before, round(r.forecast, 6)) for r in got.collect()}
    held, ahead = dt.date(2023, 12, 1), dt.date(2024, 1, 1)
    season = 24 / ((13 * 12 + 13) / 12)  # of January 2023 in the whole network
    assert by_key == {
        ("A", held): (12, 12, 12.0), ("A", ahead): (None, 24, round(13 * season, 6)),
        ("B", held): (0, 0, 0.0), ("B", ahead): (None, 0, 0.0),
        ("C", held): (13, 0, 0.0), ("C", ahead): (None, 0, round(13 / 12 * season, 6)),
    }


def test_no_movements_give_no_forecast(spark):
    assert forecast.monthly_traffic_forecast(spark.createDataFrame([], "airport string, month date, flights bigint")).collect() == []


def test_held_back_months_are_closer_than_the_year_before(spark, data_root):
    got = jobs.monthly_traffic_forecast(spark, str(data_root / "sf0.01")).persist()
    assert got.count() == 12 * got.select("airport").distinct().count()
    assert got.where("forecast is null or forecast < 0 or isnan(forecast)").isEmpty()
    error = lambda guess: F.sum(F.abs(F.col(guess) - F.col("actual"))).alias(guess)
    errors = got.agg(error("forecast"), error("year_before")).first()
    assert errors.forecast < errors.year_before
