"""Traffic and passenger aggregates.

All are exact, plain ``groupBy`` aggregates: each map task pre-aggregates its
rows (partial aggregation) before the shuffle, so a hot airport, airline or
report costs one row per task and key, never a whole group in one task. The
page aggregates read either movements or the daily grain (see
``functions.measures``), so a refresh can roll them all up from one pass.
Grouping keys compare text exactly: case, padding and accents make different
values. Null keys are dropped where a breakdown shows named groups only.

The ``*_SQL`` constants state the same results in DuckDB SQL over the
reference definitions of the conformed tables (``M``, ``R``, ``D``); tests
compare them with the Spark operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromov.functions import measures as M
from aeromov.functions.formatting import count_where, month_label, month_start, round2, sum0, sum0_double
from aeromov.functions.running import with_running_totals

LANDING = "Aterrizaje"
TAKEOFF = "Despegue"


def _flights():
    return F.count(F.lit(1)).alias("flights")


# --- breakdowns by airline and movement type --------------------------------

def flights_by_airline(movements: DataFrame) -> DataFrame:
    """Movements per non-null airline, most frequent first, ties by name."""
    return (
        movements.where(F.col("airline").isNotNull())
        .groupBy("airline").agg(M.flights(movements).alias("flights"))
        .orderBy(F.desc("flights"), F.asc("airline"))
    )


FLIGHTS_BY_AIRLINE_SQL = """
SELECT airline, count(*) AS flights FROM M WHERE airline IS NOT NULL GROUP BY airline
"""


def year_airline_flights(movements: DataFrame) -> DataFrame:
    """Movements per (dataset, airline) for each report as a file, most frequent first within a report."""
    return (
        movements.where(F.col("airline").isNotNull())
        .groupBy("dataset", "airline").agg(M.flights(movements).alias("flights"))
        .orderBy("dataset", F.desc("flights"), F.asc("airline"))
    )


YEAR_AIRLINE_FLIGHTS_SQL = """
SELECT dataset, airline, count(*) AS flights FROM M WHERE airline IS NOT NULL GROUP BY dataset, airline
"""


def airport_airlines(recent: DataFrame) -> DataFrame:
    """Movements per (reporting airport, airline), both non-null, in name order within an airport."""
    return (
        recent.where(F.col("airport").isNotNull() & F.col("airline").isNotNull())
        .groupBy("airport", "airline").agg(M.flights(recent).alias("flights"))
        .orderBy("airport", "airline")
    )


AIRPORT_AIRLINES_SQL = """
SELECT airport, airline, count(*) AS flights FROM R
WHERE airport IS NOT NULL AND airline IS NOT NULL GROUP BY airport, airline
"""


def movement_distribution(movements: DataFrame) -> DataFrame:
    """Movements per non-null movement type (exact text), most frequent first."""
    return (
        movements.where(F.col("movement_type").isNotNull())
        .groupBy("movement_type").agg(M.flights(movements).alias("flights"))
        .orderBy(F.desc("flights"), F.asc("movement_type"))
    )


MOVEMENT_DISTRIBUTION_SQL = """
SELECT movement_type, count(*) AS flights FROM M WHERE movement_type IS NOT NULL GROUP BY movement_type
"""


def movement_share(distribution: DataFrame) -> DataFrame:
    """Each movement type's fraction of all typed movements.

    The grand total is a scalar subquery over the (small) distribution.
    """
    total = distribution.agg(F.sum("flights")).scalar()
    return (
        distribution.select("movement_type", "flights", (F.col("flights") / total).alias("share"))
        .orderBy(F.desc("flights"), F.asc("movement_type"))
    )


MOVEMENT_SHARE_SQL = """
SELECT movement_type, count(*) AS flights, count(*) / sum(count(*)) OVER () AS share
FROM M WHERE movement_type IS NOT NULL GROUP BY movement_type
"""


def pax_by_airline(recent: DataFrame) -> DataFrame:
    """Total PAX per non-null airline (0 for an airline that never reports PAX)."""
    return recent.where(F.col("airline").isNotNull()).groupBy("airline").agg(M.pax_total(recent).alias("total_pax"))


PAX_BY_AIRLINE_SQL = """
SELECT airline, coalesce(sum(pax), 0.0) AS total_pax FROM R WHERE airline IS NOT NULL GROUP BY airline
"""


def pax_by_airline_movement(movements: DataFrame) -> DataFrame:
    """Total PAX per (airline, movement type), both non-null."""
    return (
        movements.where(F.col("airline").isNotNull() & F.col("movement_type").isNotNull())
        .groupBy("airline", "movement_type").agg(M.pax_total(movements).alias("total_pax"))
    )


PAX_BY_AIRLINE_MOVEMENT_SQL = """
SELECT airline, movement_type, coalesce(sum(pax), 0.0) AS total_pax FROM M
WHERE airline IS NOT NULL AND movement_type IS NOT NULL GROUP BY airline, movement_type
"""


def airline_movement_ranking(pairs: DataFrame) -> DataFrame:
    """Order (airline, movement type) PAX totals by each airline's overall total.

    ``airline_pax`` is the airline's total over its movement types and
    ``position`` the 1-based place ordered by airline_pax descending, airline,
    movement type. Places are counted range by range, so no task numbers all rows.
    """
    per_airline = pairs.groupBy("airline").agg(F.sum("total_pax").alias("airline_pax"))
    order = [F.desc("airline_pax"), F.asc("airline"), F.asc("movement_type")]
    placed = with_running_totals(pairs.join(per_airline, "airline"), order, earlier=F.lit(1))
    return placed.select(
        "airline", "movement_type", "total_pax", "airline_pax", (F.col("earlier") + 1).cast("int").alias("position")
    ).orderBy("position")


AIRLINE_MOVEMENT_RANKING_SQL = """
WITH p AS (
  SELECT airline, movement_type, coalesce(sum(pax), 0.0) AS total_pax FROM M
  WHERE airline IS NOT NULL AND movement_type IS NOT NULL GROUP BY airline, movement_type
), a AS (SELECT *, sum(total_pax) OVER (PARTITION BY airline) AS airline_pax FROM p)
SELECT airline, movement_type, total_pax, airline_pax,
       CAST(row_number() OVER (ORDER BY airline_pax DESC, airline, movement_type) AS INTEGER) AS position
FROM a
"""


# --- monthly and daily series ------------------------------------------------

def flights_by_month(movements: DataFrame) -> DataFrame:
    """Movements per ``yyyy-MM`` month over all reports; undated rows are left out."""
    return (
        movements.where(F.col("flight_date").isNotNull())
        .groupBy(month_label("flight_date").alias("month")).agg(M.flights(movements).alias("flights"))
        .orderBy("month")
    )


FLIGHTS_BY_MONTH_SQL = """
SELECT strftime(flight_date, '%Y-%m') AS month, count(*) AS flights FROM M
WHERE flight_date IS NOT NULL GROUP BY 1
"""


def airline_flights_by_month(selection: DataFrame) -> DataFrame:
    """Movements per month label for one airline selection; undated rows form a null-month group."""
    return selection.groupBy(month_label("flight_date").alias("month")).agg(
        M.flights(selection).alias("flights")
    ).orderBy("month")


AIRLINE_FLIGHTS_BY_MONTH_SQL = """
SELECT strftime(flight_date, '%Y-%m') AS month, count(*) AS flights FROM M WHERE dataset = '2024' GROUP BY 1
"""


def airport_flights_by_month(recent: DataFrame) -> DataFrame:
    """Movements per (reporting airport, first day of month), non-null airport."""
    return (
        recent.where(F.col("airport").isNotNull())
        .groupBy("airport", month_start("flight_date").alias("month")).agg(M.flights(recent).alias("flights"))
    )


AIRPORT_FLIGHTS_BY_MONTH_SQL = """
SELECT airport, CAST(date_trunc('month', flight_date) AS DATE) AS month, count(*) AS flights
FROM R WHERE airport IS NOT NULL GROUP BY 1, 2
"""


def flights_by_month_number(movements: DataFrame) -> DataFrame:
    """Movements per (dataset, month number 1-12), whatever the year; undated rows left out."""
    return (
        movements.where(F.col("flight_date").isNotNull())
        .groupBy("dataset", F.month("flight_date").alias("month")).agg(M.flights(movements).alias("flights"))
        .orderBy("dataset", "month")
    )


FLIGHTS_BY_MONTH_NUMBER_SQL = """
SELECT dataset, CAST(month(flight_date) AS INTEGER) AS month, count(*) AS flights FROM M
WHERE flight_date IS NOT NULL GROUP BY 1, 2
"""


def pax_by_month(recent: DataFrame) -> DataFrame:
    """Total PAX per month (first day of the month)."""
    return recent.groupBy(month_start("flight_date").alias("month")).agg(M.pax_total(recent).alias("total_pax"))


PAX_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month, coalesce(sum(pax), 0.0) AS total_pax FROM R GROUP BY 1
"""


def avg_pax_by_day_airline(recent: DataFrame) -> DataFrame:
    """Unrounded mean PAX per (day, non-null airline); null when the group has no PAX."""
    return (
        recent.where(F.col("airline").isNotNull())
        .groupBy("flight_date", "airline").agg(M.pax_mean(recent).alias("avg_pax"))
    )


AVG_PAX_BY_DAY_AIRLINE_SQL = """
SELECT flight_date, airline, avg(pax) AS avg_pax FROM R WHERE airline IS NOT NULL GROUP BY 1, 2
"""


def passengers_by_day(selection: DataFrame) -> DataFrame:
    """Total Pasajeros per day of an airline selection; undated rows left out."""
    return (
        selection.where(F.col("flight_date").isNotNull())
        .groupBy("flight_date").agg(M.passengers_total(selection).alias("total_passengers"))
    )


PASSENGERS_BY_DAY_SQL = """
SELECT flight_date, CAST(coalesce(sum(passengers), 0) AS BIGINT) AS total_passengers FROM M
WHERE dataset = '2024' AND flight_date IS NOT NULL GROUP BY 1
"""


def daily_airport_traffic(recent: DataFrame) -> DataFrame:
    """Per (reporting airport, day): movements, landings, take-offs, PAX and Pasajeros totals."""
    return (
        recent.where(F.col("airport").isNotNull())
        .groupBy("airport", "flight_date")
        .agg(
            M.flights(recent).alias("flights"),
            M.flights_where(recent, F.col("movement_type") == LANDING).alias("landings"),
            M.flights_where(recent, F.col("movement_type") == TAKEOFF).alias("takeoffs"),
            M.pax_total(recent).alias("total_pax"),
            M.passengers_total(recent).alias("total_passengers"),
        )
    )


DAILY_AIRPORT_TRAFFIC_SQL = """
SELECT airport, flight_date, count(*) AS flights,
       count(*) FILTER (WHERE movement_type = 'Aterrizaje') AS landings,
       count(*) FILTER (WHERE movement_type = 'Despegue') AS takeoffs,
       coalesce(sum(pax), 0.0) AS total_pax,
       CAST(coalesce(sum(passengers), 0) AS BIGINT) AS total_passengers
FROM R WHERE airport IS NOT NULL GROUP BY 1, 2
"""


def airline_month_traffic(recent: DataFrame) -> DataFrame:
    """Per (non-null airline, ``yyyy-MM`` month): movements, PAX and Pasajeros totals."""
    return (
        recent.where(F.col("airline").isNotNull())
        .groupBy("airline", month_label("flight_date").alias("month"))
        .agg(M.flights(recent).alias("flights"), M.pax_total(recent).alias("total_pax"),
             M.passengers_total(recent).alias("total_passengers"))
    )


AIRLINE_MONTH_TRAFFIC_SQL = """
SELECT airline, strftime(flight_date, '%Y-%m') AS month, count(*) AS flights,
       coalesce(sum(pax), 0.0) AS total_pax, CAST(coalesce(sum(passengers), 0) AS BIGINT) AS total_passengers
FROM R WHERE airline IS NOT NULL GROUP BY 1, 2
"""


def airport_month_airline_traffic(recent: DataFrame) -> DataFrame:
    """The (airport, month, airline) cube of movements and PAX; null keys form their own groups."""
    return recent.groupBy("airport", month_start("flight_date").alias("month"), "airline").agg(
        M.flights(recent).alias("flights"), M.pax_total(recent).alias("total_pax")
    )


AIRPORT_MONTH_AIRLINE_TRAFFIC_SQL = """
SELECT airport, CAST(date_trunc('month', flight_date) AS DATE) AS month, airline, count(*) AS flights,
       coalesce(sum(pax), 0.0) AS total_pax
FROM R GROUP BY 1, 2, 3
"""


def monthly_flights_year_over_year(by_month: DataFrame) -> DataFrame:
    """Each month's movements next to the same month a year earlier, with the change and ratio.

    A self-join on the month twelve months back (not a positional lag), so
    months without rows are handled exactly.
    """
    prior = by_month.select(
        F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), 12), "yyyy-MM").alias("month"),
        F.col("flights").alias("prior_flights"),
    )
    joined = by_month.join(prior, "month", "left")
    return joined.select(
        "month", "flights", "prior_flights",
        (F.col("flights") - F.col("prior_flights")).alias("change"),
        (F.col("flights") / F.col("prior_flights")).alias("ratio"),
    ).orderBy("month")


MONTHLY_FLIGHTS_YEAR_OVER_YEAR_SQL = """
WITH b AS (
  SELECT strftime(flight_date, '%Y-%m') AS month, count(*) AS flights FROM M
  WHERE flight_date IS NOT NULL GROUP BY 1
)
SELECT b.month, b.flights, p.flights AS prior_flights, b.flights - p.flights AS change,
       b.flights / p.flights AS ratio
FROM b LEFT JOIN b p ON p.month = strftime(CAST(b.month || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m')
"""


def hour_of_day(time_text) -> Column:
    """Hour 0-23 of a time written H:mm or HH:mm; null for any other text."""
    t = F.col(time_text) if isinstance(time_text, str) else time_text
    shaped = F.when(t.rlike(r"^[0-9]{1,2}:[0-5][0-9]\z"), t)
    hour = F.get(F.split(shaped, ":"), 0).try_cast("int")
    return F.when(hour.between(0, 23), hour)


def minute_of_day(time_text: str) -> Column:
    """Minute 0-1439 of a time written H:mm or HH:mm; null for any other text."""
    return hour_of_day(time_text) * 60 + F.substring_index(time_text, ":", -1).try_cast("int")


def hourly_movement_profile(recent: DataFrame) -> DataFrame:
    """Movements per (reporting airport, hour of day): the daily peak profile of each airport.

    The hour comes from the movement's time text; rows whose time is missing
    or not a valid H:mm time form a null-hour row, so an airport's hours sum
    to its movements.
    """
    return (
        recent.where(F.col("airport").isNotNull())
        .groupBy("airport", hour_of_day("flight_time").alias("hour"))
        .agg(
            _flights(),
            count_where(F.col("movement_type") == LANDING).alias("landings"),
            count_where(F.col("movement_type") == TAKEOFF).alias("takeoffs"),
        )
    )


HOURLY_MOVEMENT_PROFILE_SQL = """
SELECT airport, hour, count(*) AS flights,
       count(*) FILTER (WHERE movement_type = 'Aterrizaje') AS landings,
       count(*) FILTER (WHERE movement_type = 'Despegue') AS takeoffs
FROM (
  SELECT airport, movement_type,
         CASE WHEN regexp_full_match(flight_time, '[0-9]{1,2}:[0-5][0-9]')
                   AND CAST(split_part(flight_time, ':', 1) AS INTEGER) BETWEEN 0 AND 23
              THEN CAST(split_part(flight_time, ':', 1) AS INTEGER) END AS hour
  FROM R WHERE airport IS NOT NULL
) GROUP BY 1, 2
"""


# --- per-report comparisons ---------------------------------------------------

def movement_balance_by_airport(movements: DataFrame) -> DataFrame:
    """Landings against take-offs per (dataset, non-null reporting airport)."""
    landings = count_where(F.col("movement_type") == LANDING)
    takeoffs = count_where(F.col("movement_type") == TAKEOFF)
    agg = (
        movements.where(F.col("airport").isNotNull())
        .groupBy("dataset", "airport")
        .agg(landings.alias("landings"), takeoffs.alias("takeoffs"), _flights())
    )
    return agg.select(
        "dataset", "airport", "landings", "takeoffs",
        (F.col("flights") - F.col("landings") - F.col("takeoffs")).alias("other_types"),
        (F.col("landings") - F.col("takeoffs")).alias("balance"),
    )


MOVEMENT_BALANCE_BY_AIRPORT_SQL = """
SELECT dataset, airport,
       count(*) FILTER (WHERE movement_type = 'Aterrizaje') AS landings,
       count(*) FILTER (WHERE movement_type = 'Despegue') AS takeoffs,
       count(*) - count(*) FILTER (WHERE movement_type = 'Aterrizaje')
                - count(*) FILTER (WHERE movement_type = 'Despegue') AS other_types,
       count(*) FILTER (WHERE movement_type = 'Aterrizaje')
         - count(*) FILTER (WHERE movement_type = 'Despegue') AS balance
FROM M WHERE airport IS NOT NULL GROUP BY 1, 2
"""


def airline_share_by_year(movements: DataFrame) -> DataFrame:
    """Each airline's share of its report's movements and Pasajeros (non-null airlines)."""
    per_airline = (
        movements.where(F.col("airline").isNotNull())
        .groupBy("dataset", "airline")
        .agg(_flights(), sum0("passengers").alias("total_passengers"))
    )
    per_dataset = per_airline.groupBy("dataset").agg(
        F.sum("flights").alias("_flights"), F.sum("total_passengers").alias("_passengers")
    )
    joined = per_airline.join(per_dataset, "dataset")
    return joined.select(
        "dataset", "airline", "flights",
        (F.col("flights") / F.col("_flights")).alias("flight_share"),
        "total_passengers",
        F.when(F.col("_passengers") != 0, F.col("total_passengers") / F.col("_passengers")).alias("passenger_share"),
    )


AIRLINE_SHARE_BY_YEAR_SQL = """
WITH a AS (
  SELECT dataset, airline, count(*) AS flights, CAST(coalesce(sum(passengers), 0) AS BIGINT) AS total_passengers
  FROM M WHERE airline IS NOT NULL GROUP BY 1, 2
)
SELECT dataset, airline, flights, flights / sum(flights) OVER (PARTITION BY dataset) AS flight_share,
       total_passengers,
       CASE WHEN sum(total_passengers) OVER (PARTITION BY dataset) <> 0
            THEN total_passengers / sum(total_passengers) OVER (PARTITION BY dataset) END AS passenger_share
FROM a
"""


def report_summary(movements: DataFrame) -> DataFrame:
    """One line per report: rows, dated rows, date span, distinct airlines and airports, both totals."""
    return movements.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("flight_date").alias("dated_rows"),
        F.min("flight_date").alias("min_date"),
        F.max("flight_date").alias("max_date"),
        F.count_distinct("airline").alias("airlines"),
        F.count_distinct("airport").alias("airports"),
        sum0_double("pax").alias("total_pax"),
        sum0("passengers").alias("total_passengers"),
    )


REPORT_SUMMARY_SQL = """
SELECT dataset, count(*) AS rows, count(flight_date) AS dated_rows, min(flight_date) AS min_date,
       max(flight_date) AS max_date, count(DISTINCT airline) AS airlines, count(DISTINCT airport) AS airports,
       coalesce(sum(pax), 0.0) AS total_pax, CAST(coalesce(sum(passengers), 0) AS BIGINT) AS total_passengers
FROM M GROUP BY dataset
"""


def dataset_year_alignment(movements: DataFrame) -> DataFrame:
    """Cross-tab of report against the year its rows are dated in (null year for undated rows)."""
    agg = movements.groupBy("dataset", F.year("flight_date").alias("date_year")).agg(_flights())
    return agg.withColumn("before_2019", F.col("date_year") < 2019)


DATASET_YEAR_ALIGNMENT_SQL = """
SELECT dataset, date_year, count(*) AS flights, date_year < 2019 AS before_2019
FROM (SELECT dataset, CAST(year(flight_date) AS INTEGER) AS date_year FROM M) GROUP BY 1, 2
"""


def measure_disagreement(movements: DataFrame) -> DataFrame:
    """Per report: how often PAX and Pasajeros are both present, differ, or are missing."""
    pax, passengers = F.col("pax").isNotNull(), F.col("passengers").isNotNull()
    return movements.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(pax & passengers).alias("both"),
        count_where(pax & passengers & (F.col("pax") != F.col("passengers").cast("double"))).alias("differ"),
        count_where(pax & ~passengers).alias("pax_only"),
        count_where(~pax & passengers).alias("passengers_only"),
        count_where(~pax & ~passengers).alias("neither"),
    )


MEASURE_DISAGREEMENT_SQL = """
SELECT dataset, count(*) AS rows,
       count(*) FILTER (WHERE pax IS NOT NULL AND passengers IS NOT NULL) AS both,
       count(*) FILTER (WHERE pax IS NOT NULL AND passengers IS NOT NULL AND pax <> CAST(passengers AS DOUBLE)) AS differ,
       count(*) FILTER (WHERE pax IS NOT NULL AND passengers IS NULL) AS pax_only,
       count(*) FILTER (WHERE pax IS NULL AND passengers IS NOT NULL) AS passengers_only,
       count(*) FILTER (WHERE pax IS NULL AND passengers IS NULL) AS neither
FROM M GROUP BY dataset
"""


def date_bounds(movements: DataFrame, floor: str = "2019-01-01") -> DataFrame:
    """First and last movement date of all data ('all') and of the recent scope ('recent')."""
    recent = F.col("flight_date") >= F.to_date(F.lit(floor))
    bounds = movements.agg(
        F.min("flight_date").alias("all_min"), F.max("flight_date").alias("all_max"),
        F.min(F.when(recent, F.col("flight_date"))).alias("recent_min"),
        F.max(F.when(recent, F.col("flight_date"))).alias("recent_max"),
    )
    return bounds.select(
        F.inline(F.array(
            F.struct(F.lit("all").alias("scope"), F.col("all_min").alias("min_date"), F.col("all_max").alias("max_date")),
            F.struct(F.lit("recent").alias("scope"), F.col("recent_min").alias("min_date"),
                     F.col("recent_max").alias("max_date")),
        ))
    )


DATE_BOUNDS_SQL = """
SELECT 'all' AS scope, min(flight_date) AS min_date, max(flight_date) AS max_date FROM M
UNION ALL
SELECT 'recent', min(flight_date), max(flight_date) FROM R
"""


def general_kpis(movements: DataFrame, directory: DataFrame) -> DataFrame:
    """Headline figures: dated movements, PAX total and rounded mean, directory codes, date span."""
    kpis = movements.agg(
        M.flights_where(movements, F.col("flight_date").isNotNull()).alias("flights"),
        M.pax_total(movements).alias("total_pax"),
        round2(M.pax_mean(movements)).alias("avg_pax"),
        F.min("flight_date").alias("min_date"),
        F.max("flight_date").alias("max_date"),
    )
    codes = directory.agg(F.count_distinct("code")).scalar()
    return kpis.select("flights", "total_pax", "avg_pax", codes.alias("airports"), "min_date", "max_date")


GENERAL_OVERVIEW_SQL = """
SELECT (SELECT count(flight_date) FROM M) AS flights,
       (SELECT coalesce(sum(pax), 0.0) FROM M) AS total_pax,
       (SELECT round_even(avg(pax) * 100, 0) / 100 FROM M) AS avg_pax,
       (SELECT count(DISTINCT code) FROM D) AS airports,
       (SELECT min(flight_date) FROM M) AS min_date,
       (SELECT max(flight_date) FROM M) AS max_date
"""


def airline_kpis(selection: DataFrame) -> DataFrame:
    """Flights, Pasajeros total and rounded mean Pasajeros per flight of an airline selection."""
    return selection.agg(
        M.flights(selection).alias("flights"),
        M.passengers_total(selection).alias("total_passengers"),
        round2(M.passengers_mean(selection)).alias("avg_passengers"),
    )


AIRLINE_KPIS_SQL = """
SELECT count(*) AS flights, CAST(coalesce(sum(passengers), 0) AS BIGINT) AS total_passengers,
       round_even(avg(passengers) * 100, 0) / 100 AS avg_passengers
FROM M WHERE dataset = '2024'
"""


def airline_overview(movements: DataFrame, dataset: str = "2024") -> DataFrame:
    """Per airline of one report (null airline as its own row): flights, Pasajeros total, rounded mean."""
    return (
        movements.where(F.col("dataset") == dataset)
        .groupBy("airline")
        .agg(
            M.flights(movements).alias("flights"),
            M.passengers_total(movements).alias("total_passengers"),
            round2(M.passengers_mean(movements)).alias("avg_passengers"),
        )
    )


AIRLINE_OVERVIEW_SQL = """
SELECT airline, count(*) AS flights, CAST(coalesce(sum(passengers), 0) AS BIGINT) AS total_passengers,
       round_even(avg(passengers) * 100, 0) / 100 AS avg_passengers
FROM M WHERE dataset = '2024' GROUP BY airline
"""


def year_overview(movements: DataFrame, report_files: DataFrame) -> DataFrame:
    """Per report dataset (every dataset delivered, also with no loaded rows): flights, Pasajeros, landings, take-offs."""
    per_dataset = movements.groupBy("dataset").agg(
        M.flights(movements).alias("flights"),
        M.passengers_total(movements).alias("total_passengers"),
        M.flights_where(movements, F.col("movement_type") == LANDING).alias("landings"),
        M.flights_where(movements, F.col("movement_type") == TAKEOFF).alias("takeoffs"),
    )
    datasets = report_files.select("dataset").distinct()
    zero = F.lit(0).cast("bigint")
    return datasets.join(per_dataset, "dataset", "left").select(
        "dataset",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("flights", "total_passengers", "landings", "takeoffs")],
    )


YEAR_OVERVIEW_SQL = """
SELECT f.dataset, coalesce(m.flights, 0) AS flights, coalesce(m.total_passengers, 0) AS total_passengers,
       coalesce(m.landings, 0) AS landings, coalesce(m.takeoffs, 0) AS takeoffs
FROM (SELECT DISTINCT dataset FROM report_files) f
LEFT JOIN (
  SELECT dataset, count(*) AS flights, CAST(coalesce(sum(passengers), 0) AS BIGINT) AS total_passengers,
         count(*) FILTER (WHERE movement_type = 'Aterrizaje') AS landings,
         count(*) FILTER (WHERE movement_type = 'Despegue') AS takeoffs
  FROM M GROUP BY dataset
) m USING (dataset)
"""


def passenger_kpis(recent: DataFrame) -> DataFrame:
    """PAX total and unrounded mean of the recent scope, as numbers and as display texts."""
    from aeromov.functions.formatting import format_total, format_two_decimals

    kpis = recent.agg(M.pax_total(recent).alias("total_pax"), M.pax_mean(recent).alias("avg_pax"))
    return kpis.select(
        "total_pax", "avg_pax",
        format_total("total_pax").alias("total_text"),
        format_two_decimals("avg_pax").alias("avg_text"),
    )


PASSENGER_OVERVIEW_SQL = """
SELECT total_pax, avg_pax,
       format('{:,}', CAST(trunc(total_pax) AS BIGINT)) || '.' || split_part(CAST(total_pax AS VARCHAR), '.', 2)
         AS total_text,
       CASE WHEN avg_pax IS NOT NULL THEN printf('%.2f', avg_pax) END AS avg_text
FROM (SELECT coalesce(sum(pax), 0.0) AS total_pax, avg(pax) AS avg_pax FROM R)
"""


def dataset_counts(report_files: DataFrame, movements: DataFrame, airport_directory: DataFrame,
                   directory_name: str = "aeropuertos") -> DataFrame:
    """Rows loaded per catalog entry: each report dataset (0 when nothing loaded) and the directory."""
    datasets = report_files.select("dataset").distinct()
    loaded = movements.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rows"))
    reports = datasets.join(loaded, "dataset", "left").select(
        "dataset", F.coalesce(F.col("n_rows"), F.lit(0).cast("bigint")).alias("n_rows")
    )
    directory = airport_directory.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(directory_name).alias("dataset"), "n_rows"
    )
    return reports.unionByName(directory)


DATASET_COUNTS_SQL = """
SELECT f.dataset, coalesce(m.n, 0) AS n_rows
FROM (SELECT DISTINCT dataset FROM report_files) f
LEFT JOIN (SELECT dataset, count(*) AS n FROM M GROUP BY dataset) m USING (dataset)
UNION ALL
SELECT 'aeropuertos', count(*) FROM airport_directory
"""


def total_rows(counts: DataFrame) -> DataFrame:
    """Grand total of rows loaded: movements plus directory rows."""
    return counts.agg(F.coalesce(F.sum("n_rows"), F.lit(0).cast("bigint")).alias("n_rows"))


TOTAL_ROWS_SQL = """
SELECT (SELECT count(*) FROM M) + (SELECT count(*) FROM airport_directory) AS n_rows
"""
