"""Typing the raw community table and the community reports.

The raw table writes every value as text and marks a missing value with
``?``. Typed by name: ``state``, ``county``, ``community`` and ``fold`` are
integers, ``communityname`` stays text, every other column is a double;
``?`` and any other non-number become NULL.

Rankings merge repeated (state, communityname) pairs, count NULL as 0 and
sum in exact decimal arithmetic before rounding half up to two places, so
a total never depends on how rows were partitioned. Correlations use the
unfilled columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.functions.numeric import exact_sum_round
from flagstone.functions.text import integer, number
from flagstone.operators.aggregate import pearson, top_k

INTEGER_COLUMNS = ["state", "county", "community", "fold"]
TEXT_COLUMNS = ["communityname"]
RACE_SHARES = ["racepctblack", "racePctWhite", "racePctAsian", "racePctHisp"]


def type_communities(raw: DataFrame) -> DataFrame:
    """Type the raw text table by name; non-numbers become NULL."""
    return raw.select([
        integer(c).alias(c) if c in INTEGER_COLUMNS
        else F.col(c) if c in TEXT_COLUMNS
        else number(c).alias(c)
        for c in raw.columns
    ])


def rank_by(communities: DataFrame, measure: str, name: str) -> DataFrame:
    """Per (state, communityname): the rounded total of ``measure``, NULL as 0, descending."""
    grouped = communities.groupBy("state", "communityname").agg(
        exact_sum_round(F.coalesce(F.col(measure), F.lit(0.0))).alias(name)
    )
    return grouped.orderBy(F.col(name).desc(), F.col("state").asc_nulls_last(), F.col("communityname").asc_nulls_last())


def police_budget(c: DataFrame) -> DataFrame:
    """Communities ranked by total police operating budget."""
    return rank_by(c, "PolicOperBudg", "police_budget")


def violent_crime(c: DataFrame) -> DataFrame:
    """Communities ranked by total violent crimes per population."""
    return rank_by(c, "ViolentCrimesPerPop", "violent_crimes")


def population(c: DataFrame) -> DataFrame:
    """Communities ranked by total population."""
    return rank_by(c, "population", "population")


def black_share(c: DataFrame) -> DataFrame:
    """Communities ranked by total share of black residents."""
    return rank_by(c, "racepctblack", "black_share")


def wage_share(c: DataFrame) -> DataFrame:
    """Communities ranked by total share of households with wage income."""
    return rank_by(c, "pctWWage", "wage_share")


def youngest(c: DataFrame) -> DataFrame:
    """The community with the largest total share of residents aged 12 to 21."""
    grouped = c.groupBy("state", "communityname").agg(
        exact_sum_round(F.coalesce(F.col("agePct12t21"), F.lit(0.0))).alias("young")
    )
    return top_k(grouped, [F.col("young").desc(), F.col("state").asc_nulls_last(), F.col("communityname").asc_nulls_last()], 1)


def correlation(c: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson correlation of ``x`` and ``y``, rounded to two places, as one row."""
    return c.agg(pearson(x, y, 2).alias("corr"))


def corr_budget_crime(c: DataFrame) -> DataFrame:
    """Correlation of police budget and violent crime."""
    return correlation(c, "PolicOperBudg", "ViolentCrimesPerPop")


def corr_white_police_budget(c: DataFrame) -> DataFrame:
    """Correlation of the share of white police officers and police budget."""
    return correlation(c, "PctPolicWhite", "PolicOperBudg")


def corr_population_budget(c: DataFrame) -> DataFrame:
    """Correlation of population and police budget."""
    return correlation(c, "population", "PolicOperBudg")


def corr_population_crime(c: DataFrame) -> DataFrame:
    """Correlation of population and violent crime."""
    return correlation(c, "population", "ViolentCrimesPerPop")


def corr_income_crime(c: DataFrame) -> DataFrame:
    """Correlation of median income and violent crime."""
    return correlation(c, "medIncome", "ViolentCrimesPerPop")


def most_violent(c: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest violent-crime rate, with their race shares."""
    cols = ["state", "communityname", *RACE_SHARES, "ViolentCrimesPerPop"]
    order = [F.col("ViolentCrimesPerPop").desc_nulls_last()] + [
        F.col(x).asc_nulls_last() for x in ["state", "communityname", *RACE_SHARES]
    ]
    return top_k(c.select(cols), order, k)
