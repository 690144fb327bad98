"""Column expressions for texts that stay inside Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Runs of characters other than white space. Null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def windows(tokens: Column, size: int, step: Callable[[Column], Column] = lambda x: x) -> Column:
    """Hashes of all runs of `size` tokens; of the whole list if it is shorter but not empty."""

    def at(first: Column, i: Column) -> Column:
        return step(F.xxhash64(first, *[F.get(tokens, i + k) for k in range(1, size)]))

    return F.transform(F.slice(tokens, 1, F.greatest(F.size(tokens) - size + 1, F.lit(1))), at)
