"""Reading text cells: missing values, character classes and numbers.

Raw tables arrive with every value as text. These builders decide what a
cell means without ever raising: text that is not a number reads as NULL,
so a numeric check on it simply does not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, as $ would also match before a final line end.
# Whole value made of ASCII letters (the empty string included).
LETTERS = r"^[a-zA-Z]*\z"
# A decimal number without exponent, as money is written.
PLAIN_DECIMAL = r"^[ \t]*[+-]?(\d+(\.\d*)?|\.\d+)[ \t]*\z"
# A decimal number (optional sign, digits with an optional fraction, optional exponent),
# or infinity written out, which range checks treat as a number.
NUMBER = r"^[ \t]*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))[ \t]*\z"
# An integer: optional sign and digits.
INTEGER = r"^[ \t]*[+-]?\d+[ \t]*\z"
# NULL-free blank: empty, or only spaces and tabs from start to end.
BLANK = r"^[ \t]*\z"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """NULL or the empty string."""
    c = as_col(c)
    return c.isNull() | (c == F.lit(""))


def is_blank(c: str | Column) -> Column:
    """NULL, empty, or only spaces and tabs."""
    c = as_col(c)
    return c.isNull() | c.rlike(BLANK)


def is_letters(c: str | Column) -> Column:
    """The whole value is ASCII letters."""
    return as_col(c).rlike(LETTERS)


def has_run(c: str | Column, n: int, chars: str = "a-zA-Z0-9") -> Column:
    """The value contains a run of ``n`` characters from the class ``chars``."""
    return as_col(c).rlike(f"[{chars}]{{{n}}}")


def number(c: str | Column) -> Column:
    """Text read as a double; NULL unless it is a decimal number (or infinity)."""
    c = as_col(c)
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def integer(c: str | Column, type_name: str = "int") -> Column:
    """Text read as an integer type; NULL unless it is written as an integer that fits."""
    c = as_col(c)
    return F.when(c.rlike(INTEGER), c.try_cast(type_name))


def decimal_comma(c: str | Column, precision: int = 18, scale: int = 3) -> Column:
    """Money written with a decimal comma (``2,55``) or point, as an exact decimal."""
    t = F.translate(as_col(c), ",", ".")
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def empty_as_null(c: str | Column) -> Column:
    c = as_col(c)
    return F.when(c != F.lit(""), c)


def contains_any(c: str | Column, words: list[str]) -> Column:
    """Case-sensitive substring test against any of ``words``; NULL text gives NULL."""
    c = as_col(c)
    out = None
    for w in words:
        t = c.contains(w)
        out = t if out is None else (out | t)
    return out
