"""The census questions, over the recoded table.

Counts are rows (the ``fnlwgt`` sampling weight is not applied); values
compare exactly as written and NULL is a group. "Commonest" picks the value
with the most rows, ties to the smallest value with NULLs last, through a
partially aggregated per-group minimum (no window, no sort of the table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.operators.aggregate import commonest_per_group, share


def workclass_income(census: DataFrame) -> DataFrame:
    """People per (work class, income class), by income then count, both descending."""
    counted = census.groupBy("workclass", "income").agg(F.count(F.lit(1)).alias("count"))
    return counted.orderBy(F.col("income").desc(), F.col("count").desc(), F.col("workclass").asc_nulls_last())


def hours_by(census: DataFrame, key: str) -> DataFrame:
    """Mean weekly hours per value of ``key``, rounded half up to two places."""
    return census.groupBy(key).agg(F.round(F.avg("hours_per_week"), 2).alias("mean_hours"))


def hours_by_race(census: DataFrame) -> DataFrame:
    """Mean weekly hours per race."""
    return hours_by(census, "race")


def hours_by_occupation(census: DataFrame) -> DataFrame:
    """Mean weekly hours per occupation (Unknown included)."""
    return hours_by(census, "occupation")


def sex_share(census: DataFrame) -> DataFrame:
    """People and their share per sex."""
    return share(census, "sex")


def marital_share(census: DataFrame) -> DataFrame:
    """People and their share per marital status as written."""
    return share(census, "marital_status")


def white_share(census: DataFrame) -> DataFrame:
    """People and their share per white / no-white label."""
    return share(census, "white_ratio")


def occupation_by_education(census: DataFrame) -> DataFrame:
    """Commonest occupation per education level, with its count."""
    return commonest_per_group(census, ["education"], ["occupation"])


def occupation_by_sex(census: DataFrame) -> DataFrame:
    """Commonest occupation per sex, with its count."""
    return commonest_per_group(census, ["sex"], ["occupation"])


def education_by_race(census: DataFrame) -> DataFrame:
    """Commonest (not highest) education level per race, with its count."""
    return commonest_per_group(census, ["race"], ["education"])


def self_employed(census: DataFrame) -> DataFrame:
    """Per self-employed work class, the commonest (education, sex, race), with its count."""
    rows = census.where(F.col("workclass").contains("Self-emp"))
    return commonest_per_group(rows, ["workclass"], ["education", "sex", "race"])


def unmarried_race(census: DataFrame) -> DataFrame:
    """Commonest race among people who are not married, with its count."""
    rows = census.where(F.col("married_status") == F.lit("no-married"))
    return commonest_per_group(rows, ["married_status"], ["race"])


def income_by_married(census: DataFrame) -> DataFrame:
    """Commonest income class per married label, with its count."""
    return commonest_per_group(census, ["married_status"], ["income"])


def income_by_sex(census: DataFrame) -> DataFrame:
    """Commonest income class per sex, with its count."""
    return commonest_per_group(census, ["sex"], ["income"])


def income_by_country(census: DataFrame) -> DataFrame:
    """Commonest income class per known native country."""
    rows = census.where(F.col("native_country").isNotNull())
    return commonest_per_group(rows, ["native_country"], ["income"]).select("native_country", "income")
