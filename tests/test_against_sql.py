"""Every query whose result plain SQL can state, compared with the DuckDB statement beside its code.

The statements derive the conformed tables from the raw tables independently
of the Spark code (see aeromov/sources/conformed_tables.sql).
"""

import duckdb
import pytest

from aeromov.operators import airports, flights, options, quality, routes, scopes, traffic
from aeromov.plans import jobs
from aeromov.sources import directory, reference_statement, reports

from result_rows import normalize, rows_of

CASES = {
    "load_status": (jobs.load_status, reports.LOAD_STATUS_SQL),
    "conform_reports": (jobs.conform_reports, reports.CONFORM_REPORTS_SQL),
    "conform_airport_directory": (jobs.conform_airport_directory, directory.CONFORM_AIRPORT_DIRECTORY_SQL),
    "first_airport_per_code": (jobs.first_airport_per_code, directory.FIRST_AIRPORT_PER_CODE_SQL),
    "report_header_map": (jobs.report_header_map, reports.REPORT_HEADER_MAP_SQL),
    "dataset_flights": (jobs.dataset_flights, scopes.DATASET_FLIGHTS_SQL),
    "recent_flights": (jobs.recent_flights, scopes.RECENT_FLIGHTS_SQL),
    "flights_in_date_range": (jobs.flights_in_date_range, scopes.FLIGHTS_IN_DATE_RANGE_SQL),
    "airport_flights": (jobs.airport_flights, scopes.AIRPORT_FLIGHTS_SQL),
    "general_filter": (jobs.general_filter, scopes.GENERAL_FILTER_SQL),
    "airline_filter": (jobs.airline_filter, scopes.AIRLINE_FILTER_SQL),
    "year_filter": (jobs.year_filter, scopes.YEAR_FILTER_SQL),
    "passenger_filter": (jobs.passenger_filter, scopes.PASSENGER_FILTER_SQL),
    "located_airports": (jobs.located_airports, scopes.LOCATED_AIRPORTS_SQL),
    "passenger_detail": (jobs.passenger_detail, scopes.PASSENGER_DETAIL_SQL),
    "flight_detail": (jobs.flight_detail, scopes.FLIGHT_DETAIL_SQL),
    "flights_by_airline": (jobs.flights_by_airline, traffic.FLIGHTS_BY_AIRLINE_SQL),
    "year_airline_flights": (jobs.year_airline_flights, traffic.YEAR_AIRLINE_FLIGHTS_SQL),
    "airport_airlines": (jobs.airport_airlines, traffic.AIRPORT_AIRLINES_SQL),
    "movement_distribution": (jobs.movement_distribution, traffic.MOVEMENT_DISTRIBUTION_SQL),
    "movement_share": (jobs.movement_share, traffic.MOVEMENT_SHARE_SQL),
    "pax_by_airline": (jobs.pax_by_airline, traffic.PAX_BY_AIRLINE_SQL),
    "pax_by_airline_movement": (jobs.pax_by_airline_movement, traffic.PAX_BY_AIRLINE_MOVEMENT_SQL),
    "airline_movement_ranking": (jobs.airline_movement_ranking, traffic.AIRLINE_MOVEMENT_RANKING_SQL),
    "flights_by_month": (jobs.flights_by_month, traffic.FLIGHTS_BY_MONTH_SQL),
    "airline_flights_by_month": (jobs.airline_flights_by_month, traffic.AIRLINE_FLIGHTS_BY_MONTH_SQL),
    "airport_flights_by_month": (jobs.airport_flights_by_month, traffic.AIRPORT_FLIGHTS_BY_MONTH_SQL),
    "flights_by_month_number": (jobs.flights_by_month_number, traffic.FLIGHTS_BY_MONTH_NUMBER_SQL),
    "pax_by_month": (jobs.pax_by_month, traffic.PAX_BY_MONTH_SQL),
    "avg_pax_by_day_airline": (jobs.avg_pax_by_day_airline, traffic.AVG_PAX_BY_DAY_AIRLINE_SQL),
    "passengers_by_day": (jobs.passengers_by_day, traffic.PASSENGERS_BY_DAY_SQL),
    "daily_airport_traffic": (jobs.daily_airport_traffic, traffic.DAILY_AIRPORT_TRAFFIC_SQL),
    "hourly_movement_profile": (jobs.hourly_movement_profile, traffic.HOURLY_MOVEMENT_PROFILE_SQL),
    "airline_month_traffic": (jobs.airline_month_traffic, traffic.AIRLINE_MONTH_TRAFFIC_SQL),
    "airport_month_airline_traffic": (jobs.airport_month_airline_traffic, traffic.AIRPORT_MONTH_AIRLINE_TRAFFIC_SQL),
    "monthly_flights_year_over_year": (jobs.monthly_flights_year_over_year,
                                       traffic.MONTHLY_FLIGHTS_YEAR_OVER_YEAR_SQL),
    "movement_balance_by_airport": (jobs.movement_balance_by_airport, traffic.MOVEMENT_BALANCE_BY_AIRPORT_SQL),
    "airline_share_by_year": (jobs.airline_share_by_year, traffic.AIRLINE_SHARE_BY_YEAR_SQL),
    "report_summary": (jobs.report_summary, traffic.REPORT_SUMMARY_SQL),
    "dataset_year_alignment": (jobs.dataset_year_alignment, traffic.DATASET_YEAR_ALIGNMENT_SQL),
    "measure_disagreement": (jobs.measure_disagreement, traffic.MEASURE_DISAGREEMENT_SQL),
    "date_bounds": (jobs.date_bounds, traffic.DATE_BOUNDS_SQL),
    "airline_kpis": (jobs.airline_kpis, traffic.AIRLINE_KPIS_SQL),
    "dataset_counts": (jobs.dataset_counts, traffic.DATASET_COUNTS_SQL),
    "total_rows": (jobs.total_rows, traffic.TOTAL_ROWS_SQL),
    "option_lists": (jobs.option_lists, options.OPTION_LISTS_SQL),
    "top_routes": (jobs.top_routes, routes.TOP_ROUTES_SQL),
    "airport_rank_by_month": (jobs.airport_rank_by_month, routes.AIRPORT_RANK_BY_MONTH_SQL),
    "route_destinations": (jobs.route_destinations, routes.ROUTE_DESTINATIONS_SQL),
    "route_markers": (jobs.route_markers, routes.ROUTE_MARKERS_SQL),
    "route_pair_traffic": (jobs.route_pair_traffic, routes.ROUTE_PAIR_TRAFFIC_SQL),
    "flights_with_airport_name": (jobs.flights_with_airport_name, airports.FLIGHTS_WITH_AIRPORT_NAME_SQL),
    "airport_activity_summary": (jobs.airport_activity_summary, airports.AIRPORT_ACTIVITY_SUMMARY_SQL),
    "airport_map_layer": (jobs.airport_map_layer, airports.AIRPORT_MAP_LAYER_SQL),
    "airport_grid_clusters": (jobs.airport_grid_clusters, airports.AIRPORT_GRID_CLUSTERS_SQL),
    "general_overview": (jobs.general_overview, traffic.GENERAL_OVERVIEW_SQL),
    "year_overview": (jobs.year_overview, traffic.YEAR_OVERVIEW_SQL),
    "airline_overview": (jobs.airline_overview, traffic.AIRLINE_OVERVIEW_SQL),
    "airport_overview": (jobs.airport_overview, airports.AIRPORT_OVERVIEW_SQL),
    "passenger_overview": (jobs.passenger_overview, traffic.PASSENGER_OVERVIEW_SQL),
    "invalid_dates": (jobs.invalid_dates, quality.INVALID_DATES_SQL),
    "pax_coercion_failures": (jobs.pax_coercion_failures, quality.PAX_COERCION_FAILURES_SQL),
    "duplicate_lines": (jobs.duplicate_lines, quality.DUPLICATE_LINES_SQL),
    "unknown_airport_codes": (jobs.unknown_airport_codes, quality.UNKNOWN_AIRPORT_CODES_SQL),
    "restatement_diff": (jobs.restatement_diff, quality.RESTATEMENT_DIFF_SQL),
    "data_quality_profile": (jobs.data_quality_profile, quality.DATA_QUALITY_PROFILE_SQL),
    "transfer_opportunities": (jobs.transfer_opportunities, flights.TRANSFER_OPPORTUNITIES_SQL),
}

# Queries that read the directory are also run on the copy of the tables with
# nulls and repeated keys in the directory.
DIRECTORY_CASES = [
    "conform_airport_directory", "first_airport_per_code", "located_airports", "route_destinations",
    "route_markers", "route_pair_traffic", "flights_with_airport_name", "airport_activity_summary",
    "airport_map_layer", "airport_grid_clusters", "airport_overview", "unknown_airport_codes",
    "general_overview", "airport_flights", "option_lists",
]


def duckdb_rows(folder, statement):
    con = duckdb.connect()
    for table in ("report_files", "report_lines", "airport_directory"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    result = con.execute(statement)
    names = [d[0] for d in result.description]
    return names, sorted((tuple(normalize(v) for v in row) for row in result.fetchall()), key=repr)


def check(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, str(folder))
    names, expected = duckdb_rows(folder, reference_statement(sql))
    assert df.columns == names
    assert rows_of(df) == expected


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_smallest_sample(spark, data_root, name):
    check(spark, data_root / "sf0.001", name)


@pytest.mark.parametrize("name", DIRECTORY_CASES)
def test_matches_sql_on_odd_copy(spark, data_root, name):
    check(spark, data_root / "odd", name)
