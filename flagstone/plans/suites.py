"""Entry points that run a dataset's whole chain of stages and reports in sequence.

Each suite persists its shared input once per application (the flight
star, the cleansed lines, the recoded census, the typed communities; an
input already built by an earlier job is reused), then runs every report
against that stored table and writes each result as Parquet under
``reports/<suite>/<report>`` in the stage store (``lasting_path``). It returns
one row per report: ``report string, rows bigint, columns int``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flagstone.operators.profile import null_profile, sentinel_profile
from flagstone.operators.quality import code_counts, family_letters
from flagstone.plans.aviation import jobs as aviation
from flagstone.plans.aviation import reports as flight_reports
from flagstone.plans.aviation.star import build_quality_star, key_integrity
from flagstone.plans.census import jobs as census_jobs
from flagstone.plans.census import reports as census_reports
from flagstone.plans.communities import jobs as community_jobs
from flagstone.plans.communities import reports as community_reports
from flagstone.plans.retail import jobs as retail_jobs
from flagstone.plans.retail import reports as retail_reports
from flagstone.plans.retail.lines import retail_rules, typed_lines
from flagstone.plans.shape import table_shapes
from flagstone.sources.store import lasting_path, stage, stored, write_table

SUMMARY_SCHEMA = "report string, rows bigint, columns int"


def _run(spark: SparkSession, tables_dir: str, suite: str, reports: list[tuple[str, Callable[[], DataFrame]]]) -> DataFrame:
    summary = []
    for name, make in reports:
        path = lasting_path(spark, tables_dir, f"reports/{suite}/{name}")
        write_table(make(), path, replace=True)
        written = spark.read.parquet(path)
        summary.append((name, written.count(), len(written.columns)))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def flight_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit and cleanse the aviation tables, build the star once, run every report."""
    flagged = (
        aviation.flights_quality_audit(spark, tables_dir),
        aviation.planes_quality_audit(spark, tables_dir),
        aviation.airports_quality_audit(spark, tables_dir),
    )
    aviation.flights_cleanse(spark, tables_dir)
    aviation.planes_cleanse(spark, tables_dir)
    aviation.airports_cleanse(spark, tables_dir)
    star = aviation.flight_star(spark, tables_dir)
    qstar = build_quality_star(*flagged)
    # The four issue reports start from this count. Persisted, it joins the flags of all flights once, not once for each.
    letters = family_letters(qstar, qstar.columns).persist()
    raw = [aviation.raw_table(spark, tables_dir, t) for t in ("flights", "planes", "airports")]
    reports: list[tuple[str, Callable[[], DataFrame]]] = [
        ("star_integrity", lambda: key_integrity(*raw)),
        ("issue_families", lambda: flight_reports.issue_families(qstar)),
        ("missing_issues", lambda: flight_reports.missing_issues(qstar)),
        ("format_issues", lambda: flight_reports.format_issues(qstar)),
        ("interval_issues", lambda: flight_reports.interval_issues(qstar)),
    ]
    for name in [
        "airports_by_region", "airports_by_region_approx", "max_alt_difference", "mean_delay",
        "mean_delay_by_region", "delay_by_year", "delay_by_region_year", "mean_air_time",
        "mean_air_time_by_region", "mean_air_time_by_route", "total_air_time", "air_time_by_region",
        "mean_distance", "mean_distance_by_region", "mean_distance_by_route", "distance_by_year",
        "distance_by_region", "mean_seats_by_route", "seats_by_year", "destinations", "origins",
        "longest_at_airport", "destinations_by_month", "models", "models_by_destination",
        "engines_by_haul", "seasons", "destinations_by_season", "delay_categories", "categorised_routes",
    ]:
        reports.append((name, (lambda f: lambda: f(star))(getattr(flight_reports, name))))
    try:
        return _run(spark, tables_dir, "flights", reports)
    finally:
        letters.unpersist()


def retail_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integrity checks, rule flags, cleansing and the thirteen sales reports."""
    raw = retail_jobs.raw_lines(spark, tables_dir)
    flagged = retail_jobs.flagged_lines(spark, tables_dir)
    retail_jobs.retail_cleanse(spark, tables_dir)
    # The typed lines are persisted once and every sales report reads them.
    lines = stored(spark, stage(spark, tables_dir, "invoice_lines_typed", "invoice_lines"), lambda: typed_lines(raw))
    reports: list[tuple[str, Callable[[], DataFrame]]] = [
        ("shape", lambda: table_shapes(spark, tables_dir, ["invoice_lines"])),
        ("null_profile", lambda: null_profile(raw)),
        ("rule_codes", lambda: code_counts(flagged, retail_rules())),
    ]
    for name in [
        "gift_total", "gift_by_month", "sample_total", "top_product", "top_product_by_month", "top_hour",
        "top_month", "top_product_year_by_month", "top_country", "top_manual_country", "top_invoice_value",
        "top_invoice_items", "top_customer",
    ]:
        reports.append((name, (lambda f: lambda: f(lines))(getattr(retail_reports, name))))
    return _run(spark, tables_dir, "retail", reports)


def census_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recode the census once, store it, and answer the fifteen questions."""
    census = census_jobs.census_cleanse(spark, tables_dir)
    reports: list[tuple[str, Callable[[], DataFrame]]] = []
    for name in [
        "workclass_income", "hours_by_race", "sex_share", "hours_by_occupation", "occupation_by_education",
        "occupation_by_sex", "education_by_race", "self_employed", "marital_share", "unmarried_race",
        "income_by_married", "income_by_sex", "income_by_country", "white_share",
    ]:
        reports.append((name, (lambda f: lambda: f(census))(getattr(census_reports, name))))
    return _run(spark, tables_dir, "census", reports)


def crime_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentinel profile of the raw communities, then the twelve community reports."""
    raw = community_jobs.raw_communities(spark, tables_dir)
    typed = stored(spark, stage(spark, tables_dir, "communities_typed", "communities"),
                   lambda: community_reports.type_communities(raw))
    reports: list[tuple[str, Callable[[], DataFrame]]] = [
        ("sentinel_profile", lambda: sentinel_profile(raw, community_jobs.SENTINEL)),
    ]
    for name in [
        "police_budget", "violent_crime", "population", "black_share", "wage_share", "youngest",
        "corr_budget_crime", "corr_white_police_budget", "corr_population_budget", "corr_population_crime",
        "corr_income_crime", "most_violent",
    ]:
        reports.append((name, (lambda f: lambda: f(typed))(getattr(community_reports, name))))
    return _run(spark, tables_dir, "communities", reports)
