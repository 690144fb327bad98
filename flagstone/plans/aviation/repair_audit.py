"""How well the repairs worked, and which classes they produced.

For each repair target, counts the rows that violate it in the raw table
(typed as the cleansing types it) and in the cleansed table. One scan of
each table; the two single-row counts are unpivoted, tagged with their
stage and merged with a grouped sum, so no join of the two is needed.
The class listing counts the rows of every value of the derived class
columns of the three cleansed tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.plans.aviation.cleanse import type_flights, type_planes

# Derived class columns of each cleansed table.
CLASS_COLUMNS = {
    "airports": ["region", "type", "military", "administration"],
    "planes": ["type", "manufacturer", "engine_type"],
    "flights": ["haul_duration", "dep_season", "dep_delay_category"],
}


def _flight_checks() -> dict[str, Column]:
    return {
        "dep_time_na": F.col("dep_time") == "NA",
        "arr_time_na": F.col("arr_time") == "NA",
        "dep_delay_null": F.col("dep_delay").isNull(),
        "arr_delay_null": F.col("arr_delay").isNull(),
        "air_time_null": F.col("air_time").isNull(),
    }


def _plane_checks() -> dict[str, Column]:
    return {
        "year_zero": F.col("year") == 0,
        "year_null": F.col("year").isNull(),
        "speed_null": F.col("speed").isNull(),
        "model_parenthesised": F.col("model").rlike(r"\([^()]*\)"),
    }


def _counts(df: DataFrame, checks: dict[str, Column], stage: str) -> DataFrame:
    agg = df.agg(*[F.count_if(c).alias(n) for n, c in checks.items()])
    rows = F.array(*[F.struct(F.lit(n).alias("check"), F.lit(stage).alias("stage"), F.col(n).alias("n")) for n in checks])
    return agg.select(F.inline(rows))


def _before_after(before: DataFrame, after: DataFrame, checks: dict[str, Column]) -> DataFrame:
    both = _counts(before, checks, "before").unionByName(_counts(after, checks, "after"))
    return both.groupBy("check").agg(
        F.sum(F.when(F.col("stage") == "before", F.col("n"))).cast("bigint").alias("before"),
        F.sum(F.when(F.col("stage") == "after", F.col("n"))).cast("bigint").alias("after"),
    )


def repair_audit(raw_flights: DataFrame, cleansed_flights: DataFrame) -> DataFrame:
    """``check string, before bigint, after bigint`` for each repaired flights condition."""
    return _before_after(type_flights(raw_flights), cleansed_flights, _flight_checks())


def planes_repair_audit(raw_planes: DataFrame, cleansed_planes: DataFrame) -> DataFrame:
    """``check string, before bigint, after bigint`` for each repaired planes condition."""
    return _before_after(type_planes(raw_planes), cleansed_planes, _plane_checks())


def class_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column, value, rows`` for every value of the derived class columns.

    Each table is unpivoted into (column, value) pairs and counted with a
    grouped aggregate; values are shown as text, NULL included.
    """
    out = None
    for name, df in tables.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                          for c in CLASS_COLUMNS[name]])
        counted = (df.select(F.inline(pairs)).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("table_name"), "column", "value", "rows"))
        out = counted if out is None else out.unionByName(counted)
    return out
