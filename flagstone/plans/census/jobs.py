"""Census jobs over a folder holding the ``census`` table.

Each report job runs the question of the same name in ``reports`` over the
recoded census, computed lazily from the typed table in one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagstone.plans.census import income_model, reports
from flagstone.plans.census.cleanse import CENSUS_SCHEMA, cleanse_census
from flagstone.sources.store import stage, stored
from flagstone.sources.tables import cast_by_name, scan_parquet, table_path


def typed_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The census under its fixed schema, bound by name; cells that do not parse are NULL."""
    return cast_by_name(scan_parquet(spark, table_path(tables_dir, "census")), CENSUS_SCHEMA)


def census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recoded census (lazy)."""
    return cleanse_census(typed_census(spark, tables_dir))


def census_cleanse(spark: SparkSession, tables_dir: str, rebuild: bool = False) -> DataFrame:
    """Recode the census and store the result."""
    return stored(spark, stage(spark, tables_dir, "census_clean", "census"), lambda: census(spark, tables_dir), rebuild)


def predicted_incomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test part of the census with the predicted chance of earning over 50K."""
    return income_model.predicted_incomes(typed_census(spark, tables_dir))


def income_predictions_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the test part whose income is predicted right, beside the share of its commonest class."""
    return income_model.right_predictions(predicted_incomes(spark, tables_dir))


def workclass_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.workclass_income(census(spark, tables_dir))


def hours_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hours_by_race(census(spark, tables_dir))


def sex_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sex_share(census(spark, tables_dir))


def hours_by_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hours_by_occupation(census(spark, tables_dir))


def occupation_by_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.occupation_by_education(census(spark, tables_dir))


def occupation_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.occupation_by_sex(census(spark, tables_dir))


def education_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.education_by_race(census(spark, tables_dir))


def self_employed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.self_employed(census(spark, tables_dir))


def marital_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.marital_share(census(spark, tables_dir))


def unmarried_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unmarried_race(census(spark, tables_dir))


def income_by_married(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.income_by_married(census(spark, tables_dir))


def income_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.income_by_sex(census(spark, tables_dir))


def income_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.income_by_country(census(spark, tables_dir))


def white_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.white_share(census(spark, tables_dir))
