"""Community jobs over a folder holding the ``communities`` table.

Each report job types only the columns its report reads and runs the report
of the same name in ``reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagstone.operators.profile import sentinel_profile
from flagstone.plans.communities import rate_model, reports
from flagstone.plans.communities.reports import type_communities
from flagstone.sources.tables import scan_csv_lines, scan_text_table, table_path

SENTINEL = "?"


def raw_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw communities with every column read as text, so the sentinel stays visible."""
    return scan_text_table(spark, table_path(tables_dir, "communities"))


def communities(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The typed communities, or only ``columns`` of them (lazy).

    Typing is one parse per cell; a report that reads three of the 128
    columns types just those three.
    """
    raw = raw_communities(spark, tables_dir)
    return type_communities(raw.select(columns) if columns else raw)


def predicted_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every community with the violent crime rate that a model of the other folds predicts."""
    return rate_model.predicted_rates(communities(spark, tables_dir))


def rate_prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the predicted rates, for each fold and overall, beside that of predicting the mean."""
    return rate_model.prediction_errors(predicted_rates(spark, tables_dir))


def communities_from_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The typed communities of a CSV export, and apart from them its malformed lines."""
    rows, broken = scan_csv_lines(spark, path)
    return type_communities(rows), broken


KEYS = ["state", "communityname"]


def sentinel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells holding the missing-value sentinel, per column of the raw table."""
    return sentinel_profile(raw_communities(spark, tables_dir), SENTINEL)


def police_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.police_budget(communities(spark, tables_dir, KEYS + ['PolicOperBudg']))


def violent_crime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.violent_crime(communities(spark, tables_dir, KEYS + ['ViolentCrimesPerPop']))


def population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.population(communities(spark, tables_dir, KEYS + ['population']))


def black_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.black_share(communities(spark, tables_dir, KEYS + ['racepctblack']))


def wage_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.wage_share(communities(spark, tables_dir, KEYS + ['pctWWage']))


def youngest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.youngest(communities(spark, tables_dir, KEYS + ['agePct12t21']))


def corr_budget_crime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.corr_budget_crime(communities(spark, tables_dir, ['PolicOperBudg', 'ViolentCrimesPerPop']))


def corr_white_police_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.corr_white_police_budget(communities(spark, tables_dir, ['PctPolicWhite', 'PolicOperBudg']))


def corr_population_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.corr_population_budget(communities(spark, tables_dir, ['population', 'PolicOperBudg']))


def corr_population_crime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.corr_population_crime(communities(spark, tables_dir, ['population', 'ViolentCrimesPerPop']))


def corr_income_crime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.corr_income_crime(communities(spark, tables_dir, ['medIncome', 'ViolentCrimesPerPop']))


def most_violent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_violent(communities(spark, tables_dir, KEYS + ['racepctblack', 'racePctWhite', 'racePctAsian', 'racePctHisp', 'ViolentCrimesPerPop']))
