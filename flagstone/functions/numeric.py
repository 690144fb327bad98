"""Rounding and exact sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagstone.functions.text import as_col


def exact_sum_round(c: str | Column, scale: int = 2) -> Column:
    """Sum of a double column done in exact decimal arithmetic, rounded half up.

    Summing doubles depends on the order rows are combined, so a total like
    2.675 may come out as 2.67 or 2.68 from one partitioning to the next.
    Each value is widened to a decimal first, which makes the total exact and
    independent of partitioning; the rounded result is returned as a double.
    If a value or the total is too large for that, doubles are summed instead.
    """
    c = as_col(c)
    exact = c.try_cast("decimal(38,10)")
    total = F.when(F.count(c) == F.count(exact), F.try_sum(exact))
    return F.coalesce(F.round(total, scale).cast("double"), F.round(F.sum(c.cast("double")), scale))
