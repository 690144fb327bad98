"""Every query against its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import diff
from flagstone.plans import shape
from flagstone.plans.aviation import jobs as av
from flagstone.plans.aviation import reports as av_reports
from flagstone.plans.aviation import sql as av_sql
from flagstone.plans.census import jobs as ce
from flagstone.plans.census import sql as ce_sql
from flagstone.plans.communities import jobs as co
from flagstone.plans.communities import sql as co_sql
from flagstone.plans.retail import jobs as re_
from flagstone.plans.retail import sql as re_sql
from flagstone.plans.aviation.rotations import DELAY_CHAIN_SQL
from flagstone.plans.retail.baskets import BOUGHT_TOGETHER_SQL
from flagstone.streaming import flights_quality

CASES = [
    (av.airports_quality_audit, av_sql.AIRPORTS_FLAGGED),
    (av.planes_quality_audit, av_sql.PLANES_FLAGGED),
    (av.flights_quality_audit, av_sql.FLIGHTS_FLAGGED),
    (av.flights_time_flags, av_sql.FLIGHTS_TIME_FLAGS),
    (av.flights_route_flags, av_sql.FLIGHTS_ROUTE_FLAGS),
    (flights_quality.flights_quality_stream, av_sql.FLIGHTS_FLAGGED),
    (av.quality_flags_star, av_sql.QUALITY_FLAGS_STAR),
    (av.issue_families, av_sql.ISSUE_FAMILIES),
    (av.missing_issues, av_sql.MISSING_ISSUES),
    (av.format_issues, av_sql.FORMAT_ISSUES),
    (av.interval_issues, av_sql.INTERVAL_ISSUES),
    (av.airports_cleanse, av_sql.AIRPORTS_CLEAN),
    (av.planes_cleanse, av_sql.PLANES_CLEAN),
    (av.flights_cleanse, av_sql.FLIGHTS_CLEAN),
    (av.flight_star_build, av_sql.FLIGHT_STAR),
    (av.star_integrity_check, av_sql.STAR_INTEGRITY),
    (av.flights_repair_audit, av_sql.REPAIR_AUDIT),
    (av.planes_repair_check, av_sql.PLANES_REPAIR_AUDIT),
    (av.derived_class_domains, av_sql.DERIVED_CLASS_DOMAINS),
    (av.aircraft_delay_chain, DELAY_CHAIN_SQL),
    (re_.bought_together, BOUGHT_TOGETHER_SQL),
    (av.airports_by_region, av_sql.AIRPORTS_BY_REGION),
    (av.max_alt_difference, av_sql.MAX_ALT_DIFFERENCE),
    (av.mean_delay, av_sql.MEAN_DELAY),
    (av.mean_delay_by_region, av_sql.MEAN_DELAY_BY_REGION),
    (av.delay_by_year, av_sql.DELAY_BY_YEAR),
    (av.delay_by_region_year, av_sql.DELAY_BY_REGION_YEAR),
    (av.mean_air_time, av_sql.MEAN_AIR_TIME),
    (av.mean_air_time_by_region, av_sql.MEAN_AIR_TIME_BY_REGION),
    (av.mean_air_time_by_route, av_sql.MEAN_AIR_TIME_BY_ROUTE),
    (av.total_air_time, av_sql.TOTAL_AIR_TIME),
    (av.air_time_by_region, av_sql.AIR_TIME_BY_REGION),
    (av.mean_distance, av_sql.MEAN_DISTANCE),
    (av.mean_distance_by_region, av_sql.MEAN_DISTANCE_BY_REGION),
    (av.mean_distance_by_route, av_sql.MEAN_DISTANCE_BY_ROUTE),
    (av.distance_by_year, av_sql.DISTANCE_BY_YEAR),
    (av.distance_by_region, av_sql.DISTANCE_BY_REGION),
    (av.mean_seats_by_route, av_sql.MEAN_SEATS_BY_ROUTE),
    (av.seats_by_year, av_sql.SEATS_BY_YEAR),
    (av.destinations, av_sql.DESTINATIONS),
    (av.origins, av_sql.ORIGINS),
    (av.longest_at_airport, av_sql.LONGEST_AT_AIRPORT),
    (av.destinations_by_month, av_sql.DESTINATIONS_BY_MONTH),
    (av.models, av_sql.MODELS),
    (av.models_by_destination, av_sql.MODELS_BY_DESTINATION),
    (av.engines_by_haul, av_sql.ENGINES_BY_HAUL),
    (av.seasons, av_sql.SEASONS),
    (av.destinations_by_season, av_sql.DESTINATIONS_BY_SEASON),
    (av.delay_categories, av_sql.DELAY_CATEGORIES),
    (av.categorised_routes, av_sql.CATEGORISED_ROUTES),
    (re_.retail_quality_audit, re_sql.RULE_CODES),
    (re_.retail_null_profile, re_sql.NULL_PROFILE),
    (re_.retail_cleanse, re_sql.CLEANSED_LINES),
    (re_.gift_total, re_sql.GIFT_TOTAL),
    (re_.gift_by_month, re_sql.GIFT_BY_MONTH),
    (re_.sample_total, re_sql.SAMPLE_TOTAL),
    (re_.top_product, re_sql.TOP_PRODUCT),
    (re_.top_product_by_month, re_sql.TOP_PRODUCT_BY_MONTH),
    (re_.top_hour, re_sql.TOP_HOUR),
    (re_.top_month, re_sql.TOP_MONTH),
    (re_.top_product_year_by_month, re_sql.TOP_PRODUCT_YEAR_BY_MONTH),
    (re_.top_country, re_sql.TOP_COUNTRY),
    (re_.top_manual_country, re_sql.TOP_MANUAL_COUNTRY),
    (re_.top_invoice_value, re_sql.TOP_INVOICE_VALUE),
    (re_.top_invoice_items, re_sql.TOP_INVOICE_ITEMS),
    (re_.top_customer, re_sql.TOP_CUSTOMER),
    (ce.census_cleanse, ce_sql.CENSUS_CLEAN),
    (ce.workclass_income, ce_sql.WORKCLASS_INCOME),
    (ce.hours_by_race, ce_sql.HOURS_BY_RACE),
    (ce.sex_share, ce_sql.SEX_SHARE),
    (ce.hours_by_occupation, ce_sql.HOURS_BY_OCCUPATION),
    (ce.occupation_by_education, ce_sql.OCCUPATION_BY_EDUCATION),
    (ce.occupation_by_sex, ce_sql.OCCUPATION_BY_SEX),
    (ce.education_by_race, ce_sql.EDUCATION_BY_RACE),
    (ce.self_employed, ce_sql.SELF_EMPLOYED),
    (ce.marital_share, ce_sql.MARITAL_SHARE),
    (ce.unmarried_race, ce_sql.UNMARRIED_RACE),
    (ce.income_by_married, ce_sql.INCOME_BY_MARRIED),
    (ce.income_by_sex, ce_sql.INCOME_BY_SEX),
    (ce.income_by_country, ce_sql.INCOME_BY_COUNTRY),
    (ce.white_share, ce_sql.WHITE_SHARE),
    (co.sentinel_counts, co_sql.SENTINEL_PROFILE),
    (co.police_budget, co_sql.POLICE_BUDGET),
    (co.violent_crime, co_sql.VIOLENT_CRIME),
    (co.population, co_sql.POPULATION),
    (co.black_share, co_sql.BLACK_SHARE),
    (co.wage_share, co_sql.WAGE_SHARE),
    (co.youngest, co_sql.YOUNGEST),
    (co.corr_budget_crime, co_sql.CORR_BUDGET_CRIME),
    (co.corr_white_police_budget, co_sql.CORR_WHITE_POLICE_BUDGET),
    (co.corr_population_budget, co_sql.CORR_POPULATION_BUDGET),
    (co.corr_population_crime, co_sql.CORR_POPULATION_CRIME),
    (co.corr_income_crime, co_sql.CORR_INCOME_CRIME),
    (co.most_violent, co_sql.MOST_VIOLENT),
    (shape.table_shapes, shape.TABLE_SHAPES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.split('.')[-2]}.{q.__name__}" for q, _ in CASES])
def test_matches_reference_sql(spark, duck, sf001, query, sql):
    problems = diff(query(spark, sf001), duck, sql)
    assert not problems, "\n".join(problems)


def test_approximate_distinct_within_tolerance(spark, duck, sf001):
    approx = {r[0]: r[1] for r in av.airports_by_region_approx(spark, sf001).collect()}
    exact = dict(duck.execute(av_sql.AIRPORTS_BY_REGION).fetchall())
    assert set(approx) == set(exact)
    for region, n in exact.items():
        if n == 0:
            assert approx[region] == 0
        else:
            assert abs(approx[region] - n) <= av_sql.APPROX_TOLERANCE * n


@pytest.mark.parametrize("report", ["destinations", "origins", "models", "seasons", "delay_categories",
                                    "destinations_by_month", "categorised_routes"])
def test_ranked_reports_are_ordered(spark, sf001, report):
    counts = [r["flights"] for r in getattr(av, report)(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)
    assert getattr(av_reports, report)


def test_longest_at_airport_is_ordered(spark, sf001):
    rows = av.longest_at_airport(spark, sf001).collect()
    distances = [r["fl_distance"] for r in rows]
    known = [d for d in distances if d is not None]
    assert known == sorted(known, reverse=True)
    assert distances[: len(known)] == known
