"""Aviation jobs over a folder of tables (``airports``, ``planes``, ``flights``).

Each job takes the Spark session and the folder holding the raw tables.
Stage outputs (flagged tables, cleansed tables, the star) are written to the
stage store and read back by later stages, so a report never recomputes the
cleansing and the star is built once for all reports. A stage is built again
when its input has changed or with ``rebuild=True``. Each report job runs
the report of the same name in ``reports`` over the stored star (or, for the
issue reports, over the flag star built from the stored audits).
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.operators.profile import column_listing
from flagstone.plans.aviation import reports
from flagstone.plans.aviation.cleanse import cleanse_airports, cleanse_flights, cleanse_planes
from flagstone.plans.aviation.quality import (
    flag_airports,
    flag_flights,
    flag_flights_route,
    flag_flights_time,
    flag_planes,
)
from flagstone.plans.aviation.repair_audit import class_domains, planes_repair_audit, repair_audit
from flagstone.plans.aviation.rotations import delay_chain
from flagstone.plans.aviation.star import build_quality_star, build_star, key_integrity
from flagstone.sources.store import published, stage, stored
from flagstone.sources.views import sql_view
from flagstone.sources.tables import scan_text_table, spread, table_path

log = logging.getLogger(__name__)


def raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` with every column read as text."""
    return scan_text_table(spark, table_path(tables_dir, name))


def raw_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw flights, spread over all cores for the row-wise rule and repair work."""
    return spread(raw_table(spark, tables_dir, "flights"))


# --- quality audit -------------------------------------------------------

def airports_quality_audit(spark: SparkSession, tables_dir: str, rebuild: bool = False) -> DataFrame:
    """Flag the raw airports and store the flagged table."""
    return stored(spark, stage(spark, tables_dir, "airports_flagged", "airports"),
                  lambda: flag_airports(raw_table(spark, tables_dir, "airports")), rebuild)


def planes_quality_audit(spark: SparkSession, tables_dir: str, rebuild: bool = False) -> DataFrame:
    """Flag the raw planes and store the flagged table."""
    return stored(spark, stage(spark, tables_dir, "planes_flagged", "planes"),
                  lambda: flag_planes(raw_table(spark, tables_dir, "planes")), rebuild)


def flights_quality_audit(spark: SparkSession, tables_dir: str, rebuild: bool = False) -> DataFrame:
    """Flag the raw flights with the eleven time and route flags and store them."""
    return stored(spark, stage(spark, tables_dir, "flights_flagged", "flights"),
                  lambda: flag_flights(raw_flights(spark, tables_dir)), rebuild)


def flights_time_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, clock and delay flags of every raw flight."""
    return flag_flights_time(raw_flights(spark, tables_dir))


def flights_route_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier, aircraft, flight, route, air-time and distance flags of every raw flight."""
    return flag_flights_route(raw_flights(spark, tables_dir))


def quality_flags_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 34 flags of every flight, its plane and both airports, from the stored audits."""
    return build_quality_star(
        flights_quality_audit(spark, tables_dir, rebuild=False),
        planes_quality_audit(spark, tables_dir, rebuild=False),
        airports_quality_audit(spark, tables_dir, rebuild=False),
    )


def issue_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.issue_families(quality_flags_star(spark, tables_dir))


def missing_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.missing_issues(quality_flags_star(spark, tables_dir))


def format_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.format_issues(quality_flags_star(spark, tables_dir))


def interval_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.interval_issues(quality_flags_star(spark, tables_dir))


# --- cleansing and the star ----------------------------------------------

def airports_cleanse(spark: SparkSession, tables_dir: str, rebuild: bool = False) -> DataFrame:
    """Cleanse the raw airports and store the result."""
    return stored(spark, stage(spark, tables_dir, "airports_clean", "airports"),
                  lambda: cleanse_airports(raw_table(spark, tables_dir, "airports")), rebuild)


def planes_cleanse(spark: SparkSession, tables_dir: str, rebuild: bool = False, as_of_year: int | None = None) -> DataFrame:
    """Cleanse the raw planes and store the result (ages against ``as_of_year``, default this year)."""
    name = "planes_clean" if as_of_year is None else f"planes_clean_as_of_{as_of_year}"
    return stored(spark, stage(spark, tables_dir, name, "planes"),
                  lambda: cleanse_planes(raw_table(spark, tables_dir, "planes"), as_of_year), rebuild)


def flights_cleanse(spark: SparkSession, tables_dir: str, rebuild: bool = False) -> DataFrame:
    """Cleanse the raw flights and store the result."""
    return stored(spark, stage(spark, tables_dir, "flights_clean", "flights"),
                  lambda: cleanse_flights(raw_table(spark, tables_dir, "flights"), spread_rows=True), rebuild)


def flight_star(spark: SparkSession, tables_dir: str, rebuild: bool = False) -> DataFrame:
    """The stored flight star, built from the stored cleansed tables when absent."""
    def build() -> DataFrame:
        return build_star(
            flights_cleanse(spark, tables_dir, rebuild=False),
            planes_cleanse(spark, tables_dir, rebuild=False),
            airports_cleanse(spark, tables_dir, rebuild=False),
        )
    return stored(spark, stage(spark, tables_dir, "flight_star", "flights", "planes", "airports"), build, rebuild)


def flight_star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the flight star once for all flight reports (if not yet built); logs its shape."""
    star = flight_star(spark, tables_dir)
    log.info("flight star: %d rows, %d columns", star.count(), len(star.columns))
    return star


def flights_repair_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights violating each repaired condition before and after cleansing."""
    return repair_audit(raw_table(spark, tables_dir, "flights"), flights_cleanse(spark, tables_dir, rebuild=False))


def planes_repair_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planes with a zero or missing year, a missing speed or a parenthesised model, before and after cleansing."""
    return planes_repair_audit(raw_table(spark, tables_dir, "planes"), planes_cleanse(spark, tables_dir, rebuild=False))


def derived_class_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per value of every derived class column of the cleansed aviation tables."""
    return class_domains({
        "airports": airports_cleanse(spark, tables_dir, rebuild=False),
        "planes": planes_cleanse(spark, tables_dir, rebuild=False),
        "flights": flights_cleanse(spark, tables_dir, rebuild=False),
    })


def aircraft_delay_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleansed flight with the delay its aircraft came in with and the part of it that it passed on."""
    return delay_chain(flights_cleanse(spark, tables_dir))


def star_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, unmatched and repeated keys per join role of the star, on the raw keys."""
    return key_integrity(
        raw_table(spark, tables_dir, "flights"),
        raw_table(spark, tables_dir, "planes"),
        raw_table(spark, tables_dir, "airports"),
    )


# Stages that later programs read, by the name of the job that builds each: its place in the store.
PUBLISHED = {
    "airports_quality_audit": "airports_flagged",
    "planes_quality_audit": "planes_flagged",
    "flights_quality_audit": "flights_flagged",
    "airports_cleanse": "airports_clean",
    "planes_cleanse": "planes_clean",
    "flights_cleanse": "flights_clean",
}


def publish_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the flagged and cleansed tables up to date and list their columns as a later program reads them.

    Such a program gets a table by its stage with ``published_stage``. Columns:
    stage, column, position, type, rows of the table and nulls among them.
    """
    builders = (airports_quality_audit, planes_quality_audit, flights_quality_audit, airports_cleanse, planes_cleanse, flights_cleanse)
    listed = []
    for build in builders:
        build(spark, tables_dir)
        listed.append(column_listing(published_stage(spark, tables_dir, build.__name__)).select(F.lit(build.__name__).alias("stage"), "*"))
    return reduce(DataFrame.unionByName, listed)


def published_stage(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The current table of a published stage, built by this program or an earlier one."""
    return published(spark, tables_dir, PUBLISHED[name])


# --- flight reports --------------------------------------------------------

def airports_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airports_by_region(flight_star(spark, tables_dir))


def airports_by_region_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airports_by_region_approx(flight_star(spark, tables_dir))


def max_alt_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.max_alt_difference(flight_star(spark, tables_dir))


def mean_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mean_delay(flight_star(spark, tables_dir))


def mean_delay_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mean_delay_by_region(flight_star(spark, tables_dir))


def delay_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_by_year(flight_star(spark, tables_dir))


def delay_by_region_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_by_region_year(flight_star(spark, tables_dir))


def mean_air_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mean_air_time(flight_star(spark, tables_dir))


def mean_air_time_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mean_air_time_by_region(flight_star(spark, tables_dir))


def mean_air_time_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mean_air_time_by_route(flight_star(spark, tables_dir))


def total_air_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.total_air_time(flight_star(spark, tables_dir))


def air_time_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.air_time_by_region(flight_star(spark, tables_dir))


def mean_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mean_distance(flight_star(spark, tables_dir))


def mean_distance_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mean_distance_by_region(flight_star(spark, tables_dir))


def mean_distance_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mean_distance_by_route(flight_star(spark, tables_dir))


def distance_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distance_by_year(flight_star(spark, tables_dir))


def distance_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distance_by_region(flight_star(spark, tables_dir))


def mean_seats_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mean_seats_by_route(flight_star(spark, tables_dir))


def seats_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.seats_by_year(flight_star(spark, tables_dir))


def destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.destinations(flight_star(spark, tables_dir))


def origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.origins(flight_star(spark, tables_dir))


def longest_at_airport(spark: SparkSession, tables_dir: str, airport: str = "PDX") -> DataFrame:
    return reports.longest_at_airport(flight_star(spark, tables_dir), airport)


def destinations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.destinations_by_month(flight_star(spark, tables_dir))


def models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.models(flight_star(spark, tables_dir))


def models_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.models_by_destination(flight_star(spark, tables_dir))


def engines_by_haul(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.engines_by_haul(flight_star(spark, tables_dir))


def seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.seasons(flight_star(spark, tables_dir))


def destinations_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.destinations_by_season(flight_star(spark, tables_dir))


def delay_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_categories(flight_star(spark, tables_dir))


def categorised_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.categorised_routes(flight_star(spark, tables_dir))


CARRIER_DELAYS = """
SELECT carrier,
       count(*) AS flights,
       count_if(dep_delay > 0 OR arr_delay > 0) AS late,
       avg(CAST(dep_delay AS bigint) + arr_delay) FILTER (WHERE dep_delay > 0 OR arr_delay > 0) AS mean_delay
FROM flights
GROUP BY carrier
"""


def sql_over_clean_tables(spark: SparkSession, tables_dir: str, query: str = CARRIER_DELAYS) -> DataFrame:
    """Answer a SQL question over the cleansed tables airports, planes and flights; by default each carrier's delays.

    The tables become temporary views of these names in the session.
    """
    airports_cleanse(spark, tables_dir).createOrReplaceTempView("airports")
    planes_cleanse(spark, tables_dir).createOrReplaceTempView("planes")
    return sql_view(flights_cleanse(spark, tables_dir), "flights", query)
