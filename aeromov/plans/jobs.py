"""Job entry points: one function per analysis, taking a session and a delivery folder.

Each function reads the raw tables of ``base_dir`` (``report_files``,
``report_lines``, ``airport_directory`` as Parquet), builds the conformed
tables lazily and returns the analysis as a DataFrame; nothing is collected.
Parameters default to what the dashboard shows first. In place of the folder, a
``Catalog`` can be given, such as one on the tables that a refresh published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeromov.operators import airports, deliveries, flights, forecast, options, quality, routes, scopes, sketches, traffic
from aeromov.plans import pages
from aeromov.plans.catalog import Catalog
from aeromov.session import new_run_dir
from aeromov.sources import reports
from aeromov.sources.dashboard_files import write_dashboard_files


def _catalog(spark: SparkSession, base_dir: str | Catalog) -> Catalog:
    return base_dir if isinstance(base_dir, Catalog) else Catalog.open(spark, base_dir)


# --- sources --------------------------------------------------------------

def load_status(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Per delivered file: current or superseded, ok / empty / error and why, rows it gives."""
    return _catalog(spark, base_dir).load_status


def conform_reports(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """The conformed movement table M."""
    return _catalog(spark, base_dir).movements


def conform_by_date_order(spark: SparkSession, base_dir: str | Catalog, date_order: str = "by_file") -> DataFrame:
    """M from files that write their dates in different orders; by default each file's lines settle its own."""
    return _catalog(spark, base_dir).movements_by_date_order(date_order)


def load_report_folder(spark: SparkSession, root: str, date_order: str = "day_first", layout: dict | None = None) -> DataFrame:
    """The movements in the report files below ``root``, as the folder is now.

    Files that don't load are left out; ``load_status`` on ``Catalog.of_report_folder`` says why.
    """
    return Catalog.of_report_folder(spark, root, layout).movements_by_date_order(date_order).drop("file_id", "line_no")


def conform_airport_directory(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """The conformed airport directory D."""
    return _catalog(spark, base_dir).directory


def first_airport_per_code(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """The first directory row per code (the lookup table for joins)."""
    return _catalog(spark, base_dir).first_airports


def report_header_map(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Raw header names, their normalized form and the conformed column they feed."""
    return reports.report_header_map(_catalog(spark, base_dir).raw.report_files)


# --- scopes and detail tables -----------------------------------------------

def dataset_flights(spark: SparkSession, base_dir: str | Catalog, y: str = scopes.YEAR_PAGE_DATASET) -> DataFrame:
    """Movements of one report as a file (dataset == y), late and undated rows included."""
    return scopes.dataset_flights(_catalog(spark, base_dir).movements, y)


def recent_flights(spark: SparkSession, base_dir: str | Catalog, floor: str = scopes.RECENT_FLOOR) -> DataFrame:
    """Movements dated on or after a floor date (default 2019-01-01)."""
    return scopes.recent_flights(_catalog(spark, base_dir).movements, floor)


def flights_in_date_range(spark: SparkSession, base_dir: str | Catalog, start=None, end=None) -> DataFrame:
    """Dated movements in a closed date range (default: every dated movement)."""
    return scopes.flights_in_date_range(_catalog(spark, base_dir).movements, start, end)


def airport_flights(spark: SparkSession, base_dir: str | Catalog, code=None) -> DataFrame:
    """Recent movements reported by one airport (default: the directory's first code)."""
    c = _catalog(spark, base_dir)
    return scopes.airport_flights(c.recent, code, c.first_code)


def general_filter(spark: SparkSession, base_dir: str | Catalog, start=None, end=None, airport=None, airline=None,
                   movement_type=None) -> DataFrame:
    """General page detail: dated movements in a range, optionally one airport, airline and movement type."""
    return scopes.general_filter(_catalog(spark, base_dir).movements, start, end, airport, airline, movement_type)


def airline_filter(spark: SparkSession, base_dir: str | Catalog, airlines=None) -> DataFrame:
    """Airline page selection: the 2024 report's movements for a list of airlines ('Todas' keeps all)."""
    return scopes.airline_filter(_catalog(spark, base_dir).movements, airlines)


def year_filter(spark: SparkSession, base_dir: str | Catalog, y=scopes.YEAR_PAGE_DATASET, airlines=(), airports=()) -> DataFrame:
    """Year page detail: one report narrowed by airline and airport lists (empty list = no condition)."""
    return scopes.year_filter(_catalog(spark, base_dir).movements, y, airlines, airports)


def passenger_filter(spark: SparkSession, base_dir: str | Catalog, airlines=None, start=None, end=None) -> DataFrame:
    """Passengers page detail: recent movements for chosen airlines within a date range."""
    return scopes.passenger_filter(_catalog(spark, base_dir).recent, airlines, start, end)


def located_airports(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Directory rows with both coordinates."""
    return scopes.located_airports(_catalog(spark, base_dir).directory)


def passenger_detail(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Per-movement date, time, airline, aircraft and PAX of recent movements."""
    return scopes.passenger_detail(_catalog(spark, base_dir).recent)


def flight_detail(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Every movement with its yyyy-MM month label."""
    return scopes.flight_detail(_catalog(spark, base_dir).movements)


# --- aggregates -------------------------------------------------------------

def flights_by_airline(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Movements per airline over all reports, most frequent first."""
    return traffic.flights_by_airline(_catalog(spark, base_dir).movements)


def year_airline_flights(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Movements per airline within each report."""
    return traffic.year_airline_flights(_catalog(spark, base_dir).movements)


def airport_airlines(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Movements per airline at each reporting airport since the floor date."""
    return traffic.airport_airlines(_catalog(spark, base_dir).recent)


def movement_distribution(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Movements per movement type, most frequent first."""
    return traffic.movement_distribution(_catalog(spark, base_dir).movements)


def movement_share(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Each movement type's share of all typed movements."""
    return traffic.movement_share(traffic.movement_distribution(_catalog(spark, base_dir).movements))


def pax_by_airline(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Total PAX per airline since the floor date."""
    return traffic.pax_by_airline(_catalog(spark, base_dir).recent)


def pax_by_airline_movement(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Total PAX per airline and movement type over all reports."""
    return traffic.pax_by_airline_movement(_catalog(spark, base_dir).movements)


def airline_movement_ranking(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Airline and movement-type PAX totals ordered by each airline's overall total."""
    return traffic.airline_movement_ranking(traffic.pax_by_airline_movement(_catalog(spark, base_dir).movements))


def flights_by_month(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Movements per calendar month over all reports (undated rows left out)."""
    return traffic.flights_by_month(_catalog(spark, base_dir).movements)


def airline_flights_by_month(spark: SparkSession, base_dir: str | Catalog, airlines=None) -> DataFrame:
    """Movements per month of an airline selection (undated rows as a null month)."""
    return traffic.airline_flights_by_month(scopes.airline_filter(_catalog(spark, base_dir).movements, airlines))


def airport_flights_by_month(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Movements per reporting airport and month since the floor date."""
    return traffic.airport_flights_by_month(_catalog(spark, base_dir).recent)


def flights_by_month_number(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Movements per report and month number 1-12."""
    return traffic.flights_by_month_number(_catalog(spark, base_dir).movements)


def pax_by_month(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Total PAX per month since the floor date."""
    return traffic.pax_by_month(_catalog(spark, base_dir).recent)


def avg_pax_by_day_airline(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Mean PAX per day and airline since the floor date."""
    return traffic.avg_pax_by_day_airline(_catalog(spark, base_dir).recent)


def passengers_by_day(spark: SparkSession, base_dir: str | Catalog, airlines=None) -> DataFrame:
    """Total Pasajeros per day of an airline selection in the 2024 report."""
    return traffic.passengers_by_day(scopes.airline_filter(_catalog(spark, base_dir).movements, airlines))


def hourly_movement_profile(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Movements per reporting airport and hour of day since the floor date."""
    return traffic.hourly_movement_profile(_catalog(spark, base_dir).recent)


def daily_airport_traffic(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Daily movements, landings, take-offs and passengers per reporting airport."""
    return traffic.daily_airport_traffic(_catalog(spark, base_dir).recent)


def airline_month_traffic(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Monthly movements and passengers per airline since the floor date."""
    return traffic.airline_month_traffic(_catalog(spark, base_dir).recent)


def airport_month_airline_traffic(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Movements and PAX per airport, month and airline since the floor date."""
    return traffic.airport_month_airline_traffic(_catalog(spark, base_dir).recent)


def monthly_flights_year_over_year(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Monthly movements next to the same month a year earlier."""
    return traffic.monthly_flights_year_over_year(traffic.flights_by_month(_catalog(spark, base_dir).movements))


def movement_balance_by_airport(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Landings against take-offs per report and reporting airport."""
    return traffic.movement_balance_by_airport(_catalog(spark, base_dir).movements)


def airline_share_by_year(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Each airline's share of its report's movements and Pasajeros."""
    return traffic.airline_share_by_year(_catalog(spark, base_dir).movements)


def report_summary(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """One line per report: rows, dated rows, date span, distinct airlines and airports, totals."""
    return traffic.report_summary(_catalog(spark, base_dir).movements)


def dataset_year_alignment(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Report against the year its rows are dated in."""
    return traffic.dataset_year_alignment(_catalog(spark, base_dir).movements)


def measure_disagreement(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Per report, how often PAX and Pasajeros are missing or disagree."""
    return traffic.measure_disagreement(_catalog(spark, base_dir).movements)


def date_bounds(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """First and last movement date of all data and of the recent scope."""
    return traffic.date_bounds(_catalog(spark, base_dir).movements)


def airline_kpis(spark: SparkSession, base_dir: str | Catalog, airlines=None) -> DataFrame:
    """Flights, Pasajeros total and rounded mean of an airline selection in the 2024 report."""
    return traffic.airline_kpis(scopes.airline_filter(_catalog(spark, base_dir).movements, airlines))


def dataset_counts(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Rows loaded per report dataset and for the airport directory."""
    c = _catalog(spark, base_dir)
    return traffic.dataset_counts(c.raw.report_files, c.movements, c.raw.airport_directory)


def total_rows(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """All rows loaded: movements plus directory rows."""
    return traffic.total_rows(dataset_counts(spark, base_dir))


def option_lists(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """The pages' filter option lists, keeping null as an option."""
    c = _catalog(spark, base_dir)
    return options.option_lists(c.movements, c.directory)


# --- routes and directory joins ---------------------------------------------

def top_routes(spark: SparkSession, base_dir: str | Catalog, k: int = routes.DEFAULT_K) -> DataFrame:
    """The k busiest route ends of every reporting airport since the floor date."""
    return routes.top_routes(_catalog(spark, base_dir).recent, k)


def airport_rank_by_month(spark: SparkSession, base_dir: str | Catalog, k: int = routes.DEFAULT_K) -> DataFrame:
    """The k busiest reporting airports of every month since the floor date."""
    return routes.airport_rank_by_month(_catalog(spark, base_dir).recent, k)


def route_destinations(spark: SparkSession, base_dir: str | Catalog, k: int = routes.DEFAULT_K) -> DataFrame:
    """Name and position of each top route end (unknown ends kept)."""
    c = _catalog(spark, base_dir)
    return routes.route_destinations(routes.top_routes(c.recent, k), c.first_airports)


def route_markers(spark: SparkSession, base_dir: str | Catalog, k: int = routes.DEFAULT_K) -> DataFrame:
    """Map points per airport: the airport itself and its top route ends."""
    c = _catalog(spark, base_dir)
    destinations = routes.route_destinations(routes.top_routes(c.recent, k), c.first_airports)
    return routes.route_markers(c.recent, c.first_airports, destinations)


def route_pair_traffic(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Movements, landings, take-offs and PAX per route with both display names."""
    c = _catalog(spark, base_dir)
    return routes.route_pair_traffic(c.recent, c.first_airports)


def flights_with_airport_name(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Every movement with the display names of both route ends."""
    c = _catalog(spark, base_dir)
    return airports.flights_with_airport_name(c.movements, c.first_airports)


def airport_activity_summary(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Per directory code: mappable, traffic as reporter and as route end, duplicates."""
    c = _catalog(spark, base_dir)
    return airports.airport_activity_summary(c.recent, c.directory, c.first_airports)


def airport_map_layer(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """One labelled map marker per located directory row, with its pop-up text."""
    return airports.airport_map_layer(_catalog(spark, base_dir).directory)


def airport_grid_clusters(spark: SparkSession, base_dir: str | Catalog, cell_deg: float = 1.0) -> DataFrame:
    """Located airports grouped into square degree cells."""
    return airports.airport_grid_clusters(scopes.located_airports(_catalog(spark, base_dir).directory), cell_deg)


def airport_marker_clusters(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Zoom-level proximity bubbles of located airports on a web map."""
    return airports.airport_marker_clusters(scopes.located_airports(_catalog(spark, base_dir).directory))


# --- pages -------------------------------------------------------------------

def general_overview(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """General page headline figures."""
    return pages.general_page(_catalog(spark, base_dir))["general_overview"]


def year_overview(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Flights, Pasajeros, landings and take-offs of every report."""
    return pages.year_page(_catalog(spark, base_dir))["year_overview"]


def airline_overview(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Flights, Pasajeros total and rounded mean per airline of the 2024 report."""
    return pages.airline_page(_catalog(spark, base_dir))["airline_overview"]


def airport_overview(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Name, movements, PAX and airlines of every directory code since the floor date."""
    return pages.airport_page(_catalog(spark, base_dir))["airport_overview"]


def passenger_overview(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """PAX total and mean since the floor date, as numbers and display texts."""
    return pages.passenger_page(_catalog(spark, base_dir))["passenger_overview"]


# --- data quality ---------------------------------------------------------------

def invalid_dates(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Conformed rows whose date text is present but does not parse."""
    return quality.invalid_dates(_catalog(spark, base_dir).movements_raw)


def pax_coercion_failures(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Conformed rows whose PAX or Pasajeros text is present but not a number."""
    return quality.pax_coercion_failures(_catalog(spark, base_dir).movements_raw)


def duplicate_lines(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Lines repeated within a current, loadable file."""
    c = _catalog(spark, base_dir)
    return quality.duplicate_lines(c.file_status, c.raw.report_lines, c.small_files)


def unknown_airport_codes(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Airport and route-end codes the directory does not know, with their traffic."""
    c = _catalog(spark, base_dir)
    return quality.unknown_airport_codes(c.movements, c.first_airports)


def restatement_diff(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Lines kept, added and removed by each restated delivery."""
    c = _catalog(spark, base_dir)
    return quality.restatement_diff(c.file_status, c.raw.report_lines, c.small_files)


def data_quality_profile(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Rows, nulls and distinct values of each conformed column per report."""
    return quality.data_quality_profile(_catalog(spark, base_dir).movements)


def airline_name_variants(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Airline names that differ only in case, spacing or Unicode form."""
    return quality.airline_name_variants(_catalog(spark, base_dir).movements)


# --- sketches -------------------------------------------------------------------

def approx_airport_airlines(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Estimated distinct airlines per reporting airport (HyperLogLog++)."""
    return sketches.approx_airport_airlines(_catalog(spark, base_dir).recent)


def approx_top_routes(spark: SparkSession, base_dir: str | Catalog, k: int = sketches.DEFAULT_K) -> DataFrame:
    """Estimated busiest route ends per airport from a frequent-items sketch."""
    return sketches.approx_top_routes(_catalog(spark, base_dir).recent, k)


# --- deliveries -------------------------------------------------------------

def late_row_report(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Per delivery: rows dated before the report's year or over a month before the delivery."""
    c = _catalog(spark, base_dir)
    return deliveries.late_row_report(c.raw.report_files, c.delivered_rows)


def date_order_by_file(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Per loadable delivery: whether its dates read day first, month first or both ways."""
    return deliveries.date_order_by_file(_catalog(spark, base_dir).delivered_rows)


def dashboard_history(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """The General page's headline figures as they stood after each delivery."""
    c = _catalog(spark, base_dir)
    return deliveries.dashboard_history(c.raw.report_files, c.delivered_rows)


def reporting_gaps(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Runs of days on which a reporting airport fell silent."""
    return deliveries.reporting_gaps(_catalog(spark, base_dir).recent)


# --- flights ----------------------------------------------------------------

def flight_legs(spark: SparkSession, base_dir: str | Catalog, max_hours: int = 6) -> DataFrame:
    """Each flight once: its take-off joined with its landing at the other end."""
    return flights.flight_legs(_catalog(spark, base_dir).movements, max_hours)


def transfer_opportunities(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Changes from a landing to an onward flight, per airport and month since the floor date."""
    return flights.transfer_opportunities(_catalog(spark, base_dir).recent)


def passenger_kilometres(spark: SparkSession, base_dir: str | Catalog) -> DataFrame:
    """Flights, kilometres and passenger-kilometres per airline and month since the floor date."""
    c = _catalog(spark, base_dir)
    return flights.passenger_kilometres(c.recent, c.first_airports)


# --- forecasts and files ----------------------------------------------------

def monthly_traffic_forecast(spark: SparkSession, base_dir: str | Catalog, months: int = 6) -> DataFrame:
    """Expected movements per airport and month, also for the last months as a test."""
    return forecast.monthly_traffic_forecast(traffic.airport_flights_by_month(_catalog(spark, base_dir).recent), months)


def dashboard_files(spark: SparkSession, base_dir: str | Catalog, root: str | None = None) -> DataFrame:
    """Clean report files and the airport file, written to ``root`` or a new shared folder; gives the reports' lines."""
    c = _catalog(spark, base_dir)
    return write_dashboard_files(c.movements, c.directory, root or new_run_dir(spark, "dashboard-files"))
