"""Reading invoice lines: rules on the raw text and typed values.

Raw lines hold every value as text: quantities may be empty or ``?``,
prices use a decimal comma (``2,55``), dates are ``d/M/yyyy H:mm``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.functions.rules import Rule
from flagstone.functions.text import decimal_comma, has_run, integer, is_missing

LINE_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"]
# Day/month/year hour:minute with one- or two-digit day, month, hour and minute.
INVOICE_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})\z"


# Precision and scale of prices in reports: wide enough to keep every digit of fractions of a cent.
PRICE = (27, 10)


def retail_rules() -> list[Rule]:
    """The six line rules; codes C cancelled, F format, M missing, N not numeric, else OK."""
    inv = F.col("invoice_no")
    return [
        Rule("qa_invoice_no", [("C", inv.startswith("C")), ("OK", inv.rlike(r"^[0-9]*\z"))], default="F"),
        Rule("qa_stock_code", [("F", ~has_run("stock_code", 5))], default="OK"),
        Rule("qa_description", [("M", is_missing("description"))], default="OK"),
        Rule("qa_quantity", [("N", ~F.col("quantity").rlike("[0-9]"))], default="OK"),
        Rule("qa_customer_id", [("F", ~has_run("customer_id", 5))], default="OK"),
        Rule("qa_country", [("M", is_missing("country"))], default="OK"),
    ]


def parse_invoice_date(c: str | Column) -> Column:
    """``d/M/yyyy H:m`` text as a timestamp without zone; anything else, or an invalid date, is NULL."""
    c = F.col(c) if isinstance(c, str) else c

    def part(i: int) -> Column:
        return F.regexp_extract(c, INVOICE_DATE_PATTERN, i).cast("int")

    return F.when(
        c.rlike(INVOICE_DATE_PATTERN),
        F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), F.lit(0)),
    )


def typed_lines(raw: DataFrame) -> DataFrame:
    """Raw lines plus typed ``price``, ``qty``, ``ts`` and their non-negative copies.

    ``price`` is the exact decimal price (NULL if not a number), ``qty`` the
    integer quantity (NULL if not an integer), ``qty_pos``/``price_pos`` the
    same with NULL or negative as 0, ``line_value`` = price_pos x qty_pos.
    """
    price = decimal_comma("unit_price", *PRICE)
    qty = integer("quantity")
    df = raw.withColumns({"price": price, "qty": qty, "ts": parse_invoice_date("invoice_date")})
    df = df.withColumns({
        "qty_pos": F.greatest(F.coalesce(F.col("qty"), F.lit(0)), F.lit(0)),
        "price_pos": F.greatest(F.coalesce(F.col("price"), F.lit(0)), F.lit(0)).cast("decimal({},{})".format(*PRICE)),
    })
    return df.withColumn("line_value", F.col("price_pos") * F.col("qty_pos"))


def kept(df: DataFrame) -> DataFrame:
    """Lines counted by the sales reports: a stock code that contains no upper-case C."""
    return df.where(F.col("stock_code").isNotNull() & ~F.col("stock_code").contains("C"))


def cleanse_lines(raw: DataFrame) -> DataFrame:
    """Typed invoice lines with sale value and non-negative copies.

    Quantity that is NULL or not an integer becomes 0; the date is parsed;
    the price is read as an exact decimal (NULL when not a number);
    ``sale_value`` = price x quantity.
    """
    df = raw.select(LINE_COLUMNS)
    quantity = F.coalesce(integer("quantity"), F.lit(0))
    price = decimal_comma("unit_price", 18, 3)
    df = df.withColumns({"quantity": quantity, "invoice_date": parse_invoice_date("invoice_date"), "unit_price": price})
    df = df.withColumn("sale_value", F.col("unit_price") * F.col("quantity"))
    df = df.withColumns({
        "quantity_pos": F.greatest(F.col("quantity"), F.lit(0)),
        "unit_price_pos": F.greatest(F.coalesce(F.col("unit_price"), F.lit(0)), F.lit(0)).cast("decimal(18,3)"),
    })
    return df.select(*LINE_COLUMNS, "sale_value", "quantity_pos", "unit_price_pos")
