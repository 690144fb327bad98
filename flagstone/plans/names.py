"""Aircraft makers and product descriptions that are written in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.operators.spellings import variants
from flagstone.sources.tables import scan_text_table, table_path


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One spelling for each maker and product with several, to be reviewed before names are replaced.

    Makers are also alike if one name continues the other, as company names often do.
    """
    read = lambda table, column, source: scan_text_table(spark, table_path(tables_dir, table)).select(
        F.lit(source).alias("source"), F.col(column).alias("name"), F.lit(source == "maker").alias("continued"))
    return variants(read("planes", "manufacturer", "maker").unionByName(read("invoice_lines", "description", "product")))
