"""Shape of every input table: row count, column count, non-empty flag."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from flagstone.operators.profile import shape
from flagstone.sources.tables import scan_parquet, table_path

INPUT_TABLES = ["airports", "planes", "flights", "invoice_lines", "census", "communities"]
# Column counts of the stored input tables, for the reference SQL below.
STORED_COLUMNS = {"airports": 7, "planes": 9, "flights": 16, "invoice_lines": 8, "census": 15, "communities": 128}

# Reference SQL (DuckDB) over the tables registered as views under their names.
TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, {n}::INTEGER AS columns, count(*) > 0 AS non_empty FROM {t}"
    for t, n in STORED_COLUMNS.items()
)


def table_shapes(spark: SparkSession, tables_dir: str, tables: list[str] | None = None) -> DataFrame:
    """One row per table: ``table_name, rows, columns, non_empty``.

    Row counts need no column of the table, so Spark answers them from the
    Parquet footers without reading data pages.
    """
    frames = [shape(scan_parquet(spark, table_path(tables_dir, t)), t) for t in (tables or INPUT_TABLES)]
    return reduce(DataFrame.unionByName, frames)
