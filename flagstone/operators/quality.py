"""Applying rule sets and counting the codes they give.

Flags are added in one projection. Counting unpivots the flag columns of
each row into (flag, code) pairs and counts them with a grouped aggregate:
Spark combines the pairs inside every task before the shuffle, so each
task sends at most one row per (flag, code) whatever the skew of the data,
and the final merge is tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.functions.rules import Rule


def apply_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add one flag column per rule, after the existing columns."""
    return df.withColumns({r.name: r.column() for r in rules})


def _pairs(df: DataFrame, flag_cols: list[str], value) -> DataFrame:
    """One (flag, value) row per flag column of every input row."""
    pairs = F.array(*[F.struct(F.lit(c).alias("flag"), value(F.col(c)).alias("value")) for c in flag_cols])
    return df.select(F.inline(pairs))


def code_counts(df: DataFrame, rules: list[Rule], include_null: bool = False) -> DataFrame:
    """Rows per (flag, code) that occurs, from flag columns already on ``df``.

    Returns ``flag string, code string, rows bigint``. NULL flags are counted
    as a code only when ``include_null`` is set.
    """
    pairs = _pairs(df, [r.name for r in rules], lambda c: c)
    if not include_null:
        pairs = pairs.where(F.col("value").isNotNull())
    return pairs.groupBy("flag", F.col("value").alias("code")).agg(F.count(F.lit(1)).alias("rows"))


def family_letters(df: DataFrame, flag_cols: list[str]) -> DataFrame:
    """Rows per combination of the first letters of all flags, of which there are few: ``letters string, rows bigint``.

    A NULL or empty code counts as ``-``.
    """
    letter = lambda c: F.rpad(F.coalesce(F.substring(c, 1, 1), F.lit("")), 1, "-")
    return df.groupBy(F.concat(*map(letter, flag_cols)).alias("letters")).agg(F.count(F.lit(1)).alias("rows"))


def family_counts(df: DataFrame, flag_cols: list[str], families: list[str]) -> DataFrame:
    """Rows per (flag, family) that occurs; a code's family is its first letter.

    Codes whose first letter is not in ``families``, and NULL codes, are left
    out. Returns ``flag string, family string, rows bigint``. Several counts over one ``df``
    read it once while its ``family_letters`` are persisted.
    """
    rows = family_letters(df, flag_cols)
    flags = [F.struct(F.lit(c).alias("flag"), F.substring("letters", i, 1).alias("family")) for i, c in enumerate(flag_cols, 1)]
    pairs = rows.select("rows", F.inline(F.array(*flags))).where(F.col("family").isin(families))
    return pairs.groupBy("flag", "family").agg(F.sum("rows").alias("rows"))


def family_rows(df: DataFrame, flag_cols: list[str], family: str) -> DataFrame:
    """Rows per flag column whose code starts with ``family``; ``flag, rows``."""
    return family_counts(df, flag_cols, [family]).select("flag", "rows")
