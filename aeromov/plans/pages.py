"""The dashboard pages as sets of tables.

Each page function takes a ``Catalog`` and the page's parameters and returns
its tables by name, headline table first. On the General, Year and Passengers
pages the user's row filters change only the detail table; the headline
figures and charts are computed before them. On the Airline and Airport pages
the selection comes first and feeds every table.

Aggregates read ``catalog.traffic`` (the daily grain when the catalog rolls
up, else the movements); detail tables and route rankings read movements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from aeromov.operators import airports, routes, scopes, traffic
from aeromov.plans.catalog import Catalog


def general_page(c: Catalog, start=None, end=None, airport=None, airline=None, movement_type=None) -> dict[str, DataFrame]:
    t = c.traffic
    return {
        "general_overview": traffic.general_kpis(t, c.directory),
        "flights_by_month": traffic.flights_by_month(t),
        "flights_by_airline": traffic.flights_by_airline(t),
        "airline_movement_ranking": traffic.airline_movement_ranking(traffic.pax_by_airline_movement(t)),
        "movement_share": traffic.movement_share(traffic.movement_distribution(t)),
        "general_filter": scopes.general_filter(c.movements, start, end, airport, airline, movement_type),
    }


def year_page(c: Catalog, y=scopes.YEAR_PAGE_DATASET, airlines=(), airports=()) -> dict[str, DataFrame]:
    t = c.traffic
    return {
        "year_overview": traffic.year_overview(t, c.raw.report_files),
        "flights_by_month_number": traffic.flights_by_month_number(t),
        "year_airline_flights": traffic.year_airline_flights(t),
        "year_filter": scopes.year_filter(c.movements, y, airlines, airports),
    }


def airline_page(c: Catalog, airlines=None) -> dict[str, DataFrame]:
    """The airline page's figures and charts, and the detail table over all reports; see ``airline_selection``."""
    t = c.traffic
    selection = scopes.airline_filter(t, airlines)
    return {
        "airline_overview": traffic.airline_overview(t),
        "airline_flights_by_month": traffic.airline_flights_by_month(selection),
        "passengers_by_day": traffic.passengers_by_day(selection),
        "flight_detail": scopes.flight_detail(c.movements),
    }


def airline_selection(c: Catalog, airlines=None) -> DataFrame:
    """The airline page's own detail table: the chosen airlines' movements of the 2024 report, with their month."""
    return scopes.flight_detail(scopes.airline_filter(c.movements, airlines))


def airport_page(c: Catalog, code=None, k: int = routes.DEFAULT_K) -> dict[str, DataFrame]:
    r = c.recent
    top = c.shared(routes.top_routes(r, k))
    destinations = routes.route_destinations(top, c.first_airports)
    rt = c.recent_traffic
    return {
        "airport_overview": airports.airport_overview(rt, c.directory, c.first_airports),
        "airport_flights_by_month": traffic.airport_flights_by_month(rt),
        "airport_airlines": traffic.airport_airlines(rt),
        "route_destinations": destinations,
        "route_markers": routes.route_markers(rt, c.first_airports, destinations),
        "airport_flights": scopes.airport_flights(r, code, c.first_code),
    }


def passenger_page(c: Catalog, airlines=None, start=None, end=None) -> dict[str, DataFrame]:
    rt = c.recent_traffic
    return {
        "passenger_overview": traffic.passenger_kpis(rt),
        "pax_by_month": traffic.pax_by_month(rt),
        "pax_by_airline": traffic.pax_by_airline(rt),
        "avg_pax_by_day_airline": traffic.avg_pax_by_day_airline(rt),
        "passenger_filter": scopes.passenger_filter(c.recent, airlines, start, end),
    }


def map_page(c: Catalog, cell_deg: float = 1.0) -> dict[str, DataFrame]:
    return {
        "airport_map_layer": airports.airport_map_layer(c.directory),
        "airport_grid_clusters": airports.airport_grid_clusters(scopes.located_airports(c.directory), cell_deg),
    }


ALL_PAGES = (general_page, year_page, airline_page, airport_page, passenger_page, map_page)
