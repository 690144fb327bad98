"""SQL over a DataFrame through a temporary view."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run ``sql`` against it.

    Register the view on the output of the stage you want to query: a view
    captures the plan it was created from, not later repairs.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
