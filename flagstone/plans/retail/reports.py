"""Sales reports over typed invoice lines (see ``lines.typed_lines``).

Revenue is ``round(sum(price_pos x qty_pos), 2)``. Totals are exact
decimals. The single-answer reports rank their groups and keep the first:
Spark runs that as a per-task top-k followed by one merge, and grouping is
partially aggregated inside each task, so a hot product or country never
concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.operators.aggregate import best_per_group, top_k
from flagstone.plans.retail.lines import kept

MONEY = "decimal(38,2)"
# Stock codes: gift vouchers contain this text; samples and manual lines are exactly these.
GIFT_CODE_TEXT = "gift_0001"
SAMPLE_CODE = "S"
MANUAL_CODE = "M"


def _revenue() -> Column:
    return F.round(F.sum("line_value"), 2).cast(MONEY).alias("revenue")


def _quantity() -> Column:
    return F.sum("qty_pos").cast("bigint").alias("quantity")


def _top_one(grouped: DataFrame, measure: str, key: str) -> DataFrame:
    return top_k(grouped, [F.col(measure).desc(), F.col(key).asc_nulls_last()], 1)


def gift_total(lines: DataFrame) -> DataFrame:
    """Signed total value (price x quantity) of gift-voucher lines."""
    gifts = lines.where(F.col("stock_code").contains(GIFT_CODE_TEXT))
    return gifts.agg(F.round(F.sum(F.col("price") * F.col("qty")), 2).cast(MONEY).alias("total_gift"))


def gift_by_month(lines: DataFrame) -> DataFrame:
    """Sum of gift-voucher prices per month number (years merged)."""
    gifts = lines.where(F.col("stock_code").contains(GIFT_CODE_TEXT))
    return gifts.groupBy(F.month("ts").alias("month")).agg(F.round(F.sum("price"), 2).cast(MONEY).alias("gift_price"))


def sample_total(lines: DataFrame) -> DataFrame:
    """Sum of sample-line prices, cancelled invoices counting zero."""
    samples = lines.where(F.col("stock_code") == F.lit(SAMPLE_CODE))
    value = F.when(F.col("invoice_no").startswith("C"), F.lit(0)).otherwise(F.col("price"))
    return samples.agg(F.round(F.sum(value), 2).cast(MONEY).alias("total_samples"))


def top_product(lines: DataFrame) -> DataFrame:
    """Description with the largest total non-negative quantity on kept lines."""
    grouped = kept(lines).groupBy("description").agg(_quantity())
    return _top_one(grouped, "quantity", "description")


def top_product_by_month(lines: DataFrame) -> DataFrame:
    """Per month number, the description with the largest total non-negative quantity."""
    grouped = kept(lines).groupBy(F.month("ts").alias("month"), "description").agg(_quantity())
    return best_per_group(grouped, ["month"], "quantity", ["description"])


def top_hour(lines: DataFrame) -> DataFrame:
    """Hour of day with the largest revenue on kept lines."""
    grouped = kept(lines).groupBy(F.hour("ts").alias("hour")).agg(_revenue())
    return _top_one(grouped, "revenue", "hour")


def top_month(lines: DataFrame) -> DataFrame:
    """Month number with the largest revenue on kept lines."""
    grouped = kept(lines).groupBy(F.month("ts").alias("month")).agg(_revenue())
    return _top_one(grouped, "revenue", "month")


def top_product_year_by_month(lines: DataFrame) -> DataFrame:
    """Per month number, the (description, year) with the largest revenue."""
    grouped = kept(lines).groupBy("description", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(_revenue())
    best = best_per_group(grouped, ["month"], "revenue", ["description", "year"])
    return best.select("month", "description", "year", "revenue")


def top_country(lines: DataFrame) -> DataFrame:
    """Country with the largest revenue on kept lines."""
    grouped = kept(lines).groupBy("country").agg(_revenue())
    return _top_one(grouped, "revenue", "country")


def top_manual_country(lines: DataFrame) -> DataFrame:
    """Country with the largest revenue on manual lines; no row without manual lines."""
    grouped = lines.where(F.col("stock_code") == F.lit(MANUAL_CODE)).groupBy("country").agg(_revenue())
    return _top_one(grouped, "revenue", "country")


def top_invoice_value(lines: DataFrame) -> DataFrame:
    """Invoice with the largest revenue on kept lines."""
    grouped = kept(lines).groupBy("invoice_no").agg(_revenue())
    return _top_one(grouped, "revenue", "invoice_no")


def top_invoice_items(lines: DataFrame) -> DataFrame:
    """Invoice with the largest total non-negative quantity on kept lines."""
    grouped = kept(lines).groupBy("invoice_no").agg(_quantity())
    return _top_one(grouped, "quantity", "invoice_no")


def top_customer(lines: DataFrame) -> DataFrame:
    """Known customer with the most invoice lines."""
    grouped = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return _top_one(grouped, "lines", "customer_id")
