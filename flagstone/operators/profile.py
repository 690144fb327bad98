"""Table profiles: shape, missing cells, sentinel tokens.

Every profile reads the table once and has one output row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flagstone.functions.text import is_blank


def shape(df: DataFrame, name: str) -> DataFrame:
    """One row: ``table_name, rows, columns, non_empty``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name.lower()).alias("table_name"),
        F.col("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        (F.col("rows") > 0).alias("non_empty"),
    )


def _per_column(agg_row: DataFrame, columns: list[str], measures: list[str]) -> DataFrame:
    rows = [
        F.struct(F.lit(c).alias("column"), *[F.col(f"{m}_{i}").alias(m) for m in measures])
        for i, c in enumerate(columns)
    ]
    return agg_row.select(F.inline(F.array(*rows)))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: ``nulls`` (NULL, or NaN in float columns) and ``blanks``.

    Blanks are NULL, empty, or only spaces and tabs; only text columns can be
    blank without being NULL.
    """
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            null_test = c.isNull() | F.isnan(c)
        else:
            null_test = c.isNull()
        blank_test = is_blank(c) if isinstance(f.dataType, T.StringType) else null_test
        aggs += [F.count_if(null_test).alias(f"nulls_{i}"), F.count_if(blank_test).alias(f"blanks_{i}")]
    return _per_column(df.agg(*aggs), df.columns, ["nulls", "blanks"])


def sentinel_profile(df: DataFrame, token: str = "?") -> DataFrame:
    """Per column: ``missing``, the cells exactly equal to ``token`` (text read).

    Cells with the token are listed by column and counted, so the plan does not grow into
    one wide aggregate for tables with very many columns.
    """
    cells = F.array(*[F.when(F.col(f"`{c}`").cast("string") == F.lit(token), F.lit(i)) for i, c in enumerate(df.columns)])
    counts = df.select(F.explode(F.array_compact(cells)).alias("place")).groupBy("place").agg(F.count("*").alias("n"))
    names = df.sparkSession.createDataFrame([*enumerate(df.columns)], "place int, column string")
    return names.join(counts, "place", "left").select("column", F.coalesce("n", F.lit(0)).alias("missing"))


def column_listing(df: DataFrame) -> DataFrame:
    """Per column: ``column, position`` (from 1), ``type``, ``rows`` of the table and ``nulls`` among them."""
    counts = df.agg(F.count("*").alias("rows"), *[F.count(F.col(f"`{c}`")).alias(f"n_{i}") for i, c in enumerate(df.columns)])
    lines = [
        F.struct(
            F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"), F.lit(f.dataType.simpleString()).alias("type"),
            F.col("rows").alias("rows"), (F.col("rows") - F.col(f"n_{i}")).alias("nulls"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*lines)))
