"""Products that are sold on the same invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagstone.plans.retail.lines import kept

COMPANIONS = 5
#: Products of a very large invoice that one task pairs with its others.
PRODUCTS_AT_ONCE = 500


def bought_together(lines: DataFrame, companions: int = COMPANIONS, products_at_once: int = PRODUCTS_AT_ONCE) -> DataFrame:
    """For each product its most frequent companions: ``stock_code, rank, other_code, invoices, share``.

    A product counts once per invoice. ``share`` is the part of the product's invoices
    that also hold the companion. Ties rank by code. Every pair of an invoice is counted once
    and mirrored after the counts are complete; the pairs of a large invoice are dealt out over several tasks.
    """
    sold = kept(lines).where(~F.col("invoice_no").startswith("C")).select("invoice_no", "stock_code").distinct()
    parts = sold.groupBy("invoice_no").agg(F.count("*").alias("n")).where("n > 1")
    parts = parts.select("invoice_no", F.ceil(F.col("n") / products_at_once).cast("int").alias("parts"))
    baskets = sold.join(parts, "invoice_no")
    ones = baskets.select("invoice_no", F.pmod(F.xxhash64("stock_code"), "parts").cast("int").alias("part"), "stock_code")
    others = baskets.select("invoice_no", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("stock_code").alias("other_code"))
    pairs = ones.join(others, ["invoice_no", "part"]).where("stock_code < other_code")
    pairs = pairs.groupBy("stock_code", "other_code").agg(F.count("*").alias("invoices"))
    way = lambda a, b: F.struct(F.col(a).alias("stock_code"), F.col(b).alias("other_code"), "invoices")
    both = pairs.select(F.inline(F.array(way("stock_code", "other_code"), way("other_code", "stock_code"))))
    order = Window.partitionBy("stock_code").orderBy(F.desc("invoices"), "other_code")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= companions)
    totals = sold.groupBy("stock_code").agg(F.count("*").alias("total"))
    return best.join(totals, "stock_code").select("stock_code", "rank", "other_code", "invoices", (F.col("invoices") / F.col("total")).alias("share"))


BOUGHT_TOGETHER_SQL = """
WITH sold AS (
  SELECT DISTINCT invoice_no, stock_code FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND stock_code IS NOT NULL AND NOT contains(stock_code, 'C')
), pairs AS (
  SELECT a.stock_code, b.stock_code AS other_code, count(*) AS invoices
  FROM sold a JOIN sold b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY invoices DESC, other_code)::INTEGER AS rank FROM pairs
)
SELECT stock_code, rank, other_code, invoices, invoices / (SELECT count(*) FROM sold s WHERE s.stock_code = r.stock_code) AS share
FROM ranked r WHERE rank <= 5
"""
