"""Clock times written as ``HMM`` or ``HHMM`` text, and timestamp parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagstone.functions.text import as_col

CLOCK_DIGITS = r"^[0-9]{3,4}\z"


def clock_hour_text(c: str | Column) -> Column:
    """Hour part of a clock text: first character of three, first two of four."""
    c = as_col(c)
    return F.substring(c, 1, F.length(c) - 2)


def clock_minute_text(c: str | Column) -> Column:
    """Last two characters of a clock text."""
    c = as_col(c)
    return F.substring(c, -2, 2)


def clock_minutes(c: str | Column) -> Column:
    """Minutes since midnight of a 3-4 digit clock text; NULL for anything else."""
    c = as_col(c)
    return F.when(
        c.rlike(CLOCK_DIGITS),
        clock_hour_text(c).cast("int") * 60 + clock_minute_text(c).cast("int"),
    )


def format_clock(minutes: str | Column) -> Column:
    """Minutes (any integer) as clock text: hour then two-digit minute, modulo a day."""
    m = F.pmod(as_col(minutes), F.lit(1440))
    return F.concat((m / 60).cast("int").cast("string"), F.lpad((m % 60).cast("string"), 2, "0"))


def month_day_time_code(ts: str | Column) -> Column:
    """A timestamp's position within its own year as the integer MMDDhhmmss."""
    ts = as_col(ts)
    return (
        F.month(ts).cast("long") * 100000000
        + F.dayofmonth(ts) * 1000000
        + F.hour(ts) * 10000
        + F.minute(ts) * 100
        + F.second(ts)
    )
