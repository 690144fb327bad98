"""Reports over the flight star and over the quality-flag star.

Every report reads only the star columns it needs (Parquet column pruning)
and is one grouped aggregate with partial aggregation, so the shuffle
carries one row per group and task whatever the skew of the flights.
"Late" means a positive departure or arrival delay; "region" is the
destination's; year and month come from the departure timestamp. Ranked
reports sort by count descending, then by their keys (NULLs last) so that
equal counts always come out in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.operators.quality import family_counts, family_rows

ISSUE_FAMILIES = ["M", "F", "I", "S", "T"]


def _late(star: DataFrame) -> DataFrame:
    return star.where((F.col("fl_dep_delay") > 0) | (F.col("fl_arr_delay") > 0))


def _year() -> Column:
    return F.year("fl_dep_datetime").alias("year")


def _month() -> Column:
    return F.month("fl_dep_datetime").alias("month")


def _ranked_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("flights"))
    return counted.orderBy(F.col("flights").desc(), *[F.col(k).asc_nulls_last() for k in keys])


def airports_by_region(star: DataFrame) -> DataFrame:
    """Distinct destination airport names per destination region (NULL region included)."""
    return star.groupBy("air2_region").agg(F.count_distinct("air2_name").cast("bigint").alias("airports"))


def airports_by_region_approx(star: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Like ``airports_by_region`` with a HyperLogLog++ sketch per region.

    The sketch has a fixed size per group, so its partial aggregates stay
    small however many flights a region has; ``relative_sd`` 0.01 keeps the
    estimates well inside 5% of the exact counts.
    """
    return star.groupBy("air2_region").agg(
        F.approx_count_distinct("air2_name", relative_sd).cast("bigint").alias("airports")
    )


def max_alt_difference(star: DataFrame) -> DataFrame:
    """Largest origin-minus-destination altitude over flights with both altitudes known."""
    return star.agg(F.max(F.col("air_alt") - F.col("air2_alt")).cast("int").alias("max_alt_difference"))


def mean_delay(star: DataFrame) -> DataFrame:
    """Mean of departure plus arrival delay over late flights."""
    return _late(star).agg(F.avg(F.col("fl_dep_delay") + F.col("fl_arr_delay")).alias("mean_delay"))


def mean_delay_by_region(star: DataFrame) -> DataFrame:
    """Mean arrival and mean departure delay per destination region, all flights."""
    return star.groupBy("air2_region").agg(
        F.avg("fl_arr_delay").alias("mean_arr_delay"), F.avg("fl_dep_delay").alias("mean_dep_delay")
    )


def delay_by_year(star: DataFrame) -> DataFrame:
    """Total departure plus arrival delay per departure year, late flights."""
    return _late(star).groupBy(_year()).agg(
        F.sum(F.col("fl_dep_delay") + F.col("fl_arr_delay")).cast("bigint").alias("delay")
    )


def delay_by_region_year(star: DataFrame) -> DataFrame:
    """Total departure and total arrival delay per destination region and year, late flights."""
    return _late(star).groupBy("air2_region", _year()).agg(
        F.sum("fl_dep_delay").cast("bigint").alias("dep_delay"),
        F.sum("fl_arr_delay").cast("bigint").alias("arr_delay"),
    )


def mean_air_time(star: DataFrame) -> DataFrame:
    """Mean air time over all flights with a known air time."""
    return star.agg(F.avg("fl_air_time").alias("mean_air_time"))


def mean_air_time_by_region(star: DataFrame) -> DataFrame:
    """Mean air time per destination region."""
    return star.groupBy("air2_region").agg(F.avg("fl_air_time").alias("mean_air_time"))


def mean_air_time_by_route(star: DataFrame) -> DataFrame:
    """Mean air time per route as written on the flight (origin, destination codes)."""
    return star.groupBy("fl_origin", "fl_dest").agg(F.avg("fl_air_time").alias("mean_air_time"))


def total_air_time(star: DataFrame) -> DataFrame:
    """Total air time over all flights."""
    return star.agg(F.sum("fl_air_time").cast("bigint").alias("total_air_time"))


def air_time_by_region(star: DataFrame) -> DataFrame:
    """Total air time per destination region."""
    return star.groupBy("air2_region").agg(F.sum("fl_air_time").cast("bigint").alias("air_time"))


def mean_distance(star: DataFrame) -> DataFrame:
    """Mean distance over all flights with a known distance."""
    return star.agg(F.avg("fl_distance").alias("mean_distance"))


def mean_distance_by_region(star: DataFrame) -> DataFrame:
    """Mean distance per destination region."""
    return star.groupBy("air2_region").agg(F.avg("fl_distance").alias("mean_distance"))


def mean_distance_by_route(star: DataFrame) -> DataFrame:
    """Mean distance per route of joined airports (unmatched airports group as NULL)."""
    return star.groupBy("air_faa", "air2_faa").agg(F.avg("fl_distance").alias("mean_distance"))


def distance_by_year(star: DataFrame) -> DataFrame:
    """Total distance per departure year."""
    return star.groupBy(_year()).agg(F.sum("fl_distance").cast("bigint").alias("distance"))


def distance_by_region(star: DataFrame) -> DataFrame:
    """Total distance per destination region."""
    return star.groupBy("air2_region").agg(F.sum("fl_distance").cast("bigint").alias("distance"))


def mean_seats_by_route(star: DataFrame) -> DataFrame:
    """Ceiling of the mean seat count of the planes flown per route of joined airports."""
    return star.groupBy("air_faa", "air2_faa").agg(F.ceil(F.avg("pl_seats")).cast("bigint").alias("mean_seats"))


def seats_by_year(star: DataFrame) -> DataFrame:
    """Total seats flown per departure year."""
    return star.groupBy(_year()).agg(F.sum("pl_seats").cast("bigint").alias("seats"))


def destinations(star: DataFrame) -> DataFrame:
    """Flights per joined destination airport, busiest first."""
    return _ranked_counts(star, ["air2_faa"])


def origins(star: DataFrame) -> DataFrame:
    """Flights per joined origin airport, busiest first."""
    return _ranked_counts(star, ["air_faa"])


def longest_at_airport(star: DataFrame, airport: str = "PDX") -> DataFrame:
    """Every flight from or to ``airport`` with its distance, longest first.

    Nothing is capped: this is a full sort of a possibly large share of the
    flights. Equal distances are ordered by the airport keys, and a final
    row-position key spreads runs of identical rows over the sort's range
    partitions instead of piling a busy route into one task.
    """
    picked = star.where((F.col("air_faa") == F.lit(airport)) | (F.col("air2_faa") == F.lit(airport)))
    return (
        picked.select("air_faa", "air2_faa", "fl_distance", F.monotonically_increasing_id().alias("__pos"))
        .orderBy(F.col("fl_distance").desc_nulls_last(), F.col("air_faa").asc_nulls_last(),
                 F.col("air2_faa").asc_nulls_last(), "__pos")
        .drop("__pos")
    )


def destinations_by_month(star: DataFrame) -> DataFrame:
    """Flights per departure month (years merged) and destination airport, busiest first."""
    return _ranked_counts(star.select(_month(), "air2_faa"), ["month", "air2_faa"])


def models(star: DataFrame) -> DataFrame:
    """Flights per plane model (NULL for flights without a known plane), busiest first."""
    return _ranked_counts(star, ["pl_model"])


def models_by_destination(star: DataFrame) -> DataFrame:
    """Flights per known plane model and destination airport, busiest first."""
    return _ranked_counts(star.where(F.col("pl_model").isNotNull()), ["pl_model", "air2_faa"])


def engines_by_haul(star: DataFrame) -> DataFrame:
    """Ceiling of the mean engine count of the planes flown per haul class."""
    return star.groupBy("fl_haul_duration").agg(F.ceil(F.avg("pl_engines")).cast("bigint").alias("mean_engines"))


def seasons(star: DataFrame) -> DataFrame:
    """Flights per departure season, busiest first."""
    return _ranked_counts(star, ["fl_dep_season"])


def destinations_by_season(star: DataFrame) -> DataFrame:
    """Flights per departure season and destination airport, busiest first."""
    return _ranked_counts(star, ["fl_dep_season", "air2_faa"])


def delay_categories(star: DataFrame) -> DataFrame:
    """Flights per departure-delay category, busiest first."""
    return _ranked_counts(star, ["fl_dep_delay_category"])


def categorised_routes(star: DataFrame) -> DataFrame:
    """Flights with a delay category per route of joined airports, busiest first."""
    return _ranked_counts(star.where(F.col("fl_dep_delay_category").isNotNull()), ["air_faa", "air2_faa"])


def issue_families(quality_star: DataFrame) -> DataFrame:
    """Rows per (flag, family) for the families missing, format, interval, size, time."""
    return family_counts(quality_star, quality_star.columns, ISSUE_FAMILIES)


def missing_issues(quality_star: DataFrame) -> DataFrame:
    """Rows per flag column whose code marks a missing value."""
    return family_rows(quality_star, quality_star.columns, "M")


def format_issues(quality_star: DataFrame) -> DataFrame:
    """Rows per flag column whose code marks a format problem."""
    return family_rows(quality_star, quality_star.columns, "F")


def interval_issues(quality_star: DataFrame) -> DataFrame:
    """Rows per flag column whose code marks a value out of its interval."""
    return family_rows(quality_star, quality_star.columns, "I")
