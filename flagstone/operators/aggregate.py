"""Grouped measures: shares, top-k, best row per group, guarded correlation.

The best row per group is found with an aggregate rather than a window:
``min`` over a struct of (negated measure, tie-break keys) is computed
partially inside every task and merged per group, so even a group holding
a third of all rows is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagstone.functions.text import as_col


def share(df: DataFrame, key: str | list[str], scale: int = 2) -> DataFrame:
    """Rows per key value (NULL is a group) and their share of all rows.

    Returns the key columns, ``count`` and ``share`` = count / total rounded
    half up. The total is counted first, as one number (a plain count of a
    Parquet scan is answered from the file footers), so no task ever has to
    see every group, however many values the key has.
    """
    keys = [key] if isinstance(key, str) else key
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    total = df.count()
    return counted.withColumn("share", F.round(F.col("count") / F.lit(total), scale))


def _order_struct(measure: Column, tie_keys: list[str], descending: bool) -> Column:
    fields = [(-measure if descending else measure).alias("m")]
    for i, k in enumerate(tie_keys):
        fields += [F.col(k).isNull().alias(f"z{i}"), F.col(k).alias(f"k{i}")]
    return F.struct(*fields)


def best_per_group(
    df: DataFrame,
    group: list[str],
    measure: str,
    tie_keys: list[str],
    carry: list[str] | None = None,
    descending: bool = True,
) -> DataFrame:
    """For each ``group``, the row with the largest (or smallest) ``measure``.

    Ties go to the smallest ``tie_keys`` in order, NULLs last. Returns the
    group columns, the tie keys, ``carry`` columns and the measure.
    ``measure`` must be numeric and never NULL.
    """
    carry = carry or []
    best = F.min(F.struct(_order_struct(F.col(measure), tie_keys, descending).alias("o"),
                          *[F.col(c).alias(f"c_{c}") for c in carry],
                          F.col(measure).alias("m_value")))
    out = df.groupBy(*group).agg(best.alias("__best"))
    return out.select(
        *group,
        *[F.col(f"__best.o.k{i}").alias(k) for i, k in enumerate(tie_keys)],
        *[F.col(f"__best.c_{c}").alias(c) for c in carry],
        F.col("__best.m_value").alias(measure),
    )


def commonest_per_group(df: DataFrame, group: list[str], values: list[str], count_name: str = "count") -> DataFrame:
    """Per ``group``, the combination of ``values`` with the most rows.

    Rows are counted per (group, values) with partial aggregation; the best
    combination is then chosen per group, ties to the smallest values in
    order, NULLs last. Returns group, values and the count.
    """
    counted = df.groupBy(*group, *values).agg(F.count(F.lit(1)).alias(count_name))
    return best_per_group(counted, group, count_name, values)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (a per-task top-k, then one merge)."""
    return df.orderBy(*order).limit(k)


def top_per_group(df: DataFrame, partition: list[str], order: list[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows of every ``partition`` group under ``order``.

    Spark plans a filtered ``row_number`` with a group limit before the
    shuffle, so each task forwards at most ``n`` rows per group. Give
    ``order`` enough keys to make the choice deterministic.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


def pearson(x: str | Column, y: str | Column, scale: int | None = 2) -> Column:
    """Pearson correlation over rows where both are non-NULL, as an aggregate.

    NULL when fewer than two complete pairs exist or either side is constant
    over them (the plain ``corr`` fails on a zero variance under ANSI mode).
    """
    x, y = as_col(x), as_col(y)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.round(r, scale) if scale is not None else r


def ranked(df: DataFrame, measure: str, tie_keys: list[str] | None = None) -> DataFrame:
    """Sorted by ``measure`` descending, then ``tie_keys`` ascending with NULLs last."""
    return df.orderBy(F.col(measure).desc(), *[F.col(k).asc_nulls_last() for k in (tie_keys or [])])
