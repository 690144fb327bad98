"""Retail jobs over a folder holding the ``invoice_lines`` table.

Each report job runs the report of the same name in ``reports`` over the raw
lines with their typed price, quantity and date (``lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagstone.operators.profile import null_profile
from flagstone.operators.quality import apply_rules, code_counts
from flagstone.plans.retail import baskets, reports
from flagstone.plans.retail.lines import LINE_COLUMNS, cleanse_lines, retail_rules, typed_lines
from flagstone.sources.store import stage, stored
from flagstone.sources.tables import scan_text_table, spread, table_path


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw invoice lines with every column read as text."""
    return scan_text_table(spark, table_path(tables_dir, "invoice_lines")).select(LINE_COLUMNS)


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with typed price, quantity and date columns added (lazy)."""
    return typed_lines(spread(raw_lines(spark, tables_dir)))


def flagged_lines(spark: SparkSession, tables_dir: str, rebuild: bool = False) -> DataFrame:
    """Raw lines with the six rule flags, stored for later stages."""
    return stored(spark, stage(spark, tables_dir, "invoice_lines_flagged", "invoice_lines"),
                  lambda: apply_rules(raw_lines(spark, tables_dir), retail_rules()), rebuild)


def retail_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag every line, store the flagged lines, and count lines per (flag, code)."""
    return code_counts(flagged_lines(spark, tables_dir), retail_rules())


def retail_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and blank cells per column of the raw lines."""
    return null_profile(raw_lines(spark, tables_dir))


def retail_cleanse(spark: SparkSession, tables_dir: str, rebuild: bool = False) -> DataFrame:
    """Typed, filled lines with sale value, stored."""
    return stored(spark, stage(spark, tables_dir, "invoice_lines_clean", "invoice_lines"),
                  lambda: cleanse_lines(spread(raw_lines(spark, tables_dir))), rebuild)


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product the five products most often sold on the same invoices."""
    return baskets.bought_together(raw_lines(spark, tables_dir))


def gift_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.gift_total(lines(spark, tables_dir))


def gift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.gift_by_month(lines(spark, tables_dir))


def sample_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sample_total(lines(spark, tables_dir))


def top_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_product(lines(spark, tables_dir))


def top_product_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_product_by_month(lines(spark, tables_dir))


def top_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_hour(lines(spark, tables_dir))


def top_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_month(lines(spark, tables_dir))


def top_product_year_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_product_year_by_month(lines(spark, tables_dir))


def top_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_country(lines(spark, tables_dir))


def top_manual_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_manual_country(lines(spark, tables_dir))


def top_invoice_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_invoice_value(lines(spark, tables_dir))


def top_invoice_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_invoice_items(lines(spark, tables_dir))


def top_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customer(lines(spark, tables_dir))
