"""Ordered first-match rules.

A rule is a flag column name and an ordered list of (code, predicate)
checks. The first check whose predicate is true gives the flag its code;
a predicate that is NULL (for instance a numeric check on text that is not
a number) does not match and the next check is tried. Without a match the
flag is the rule's default, NULL unless stated.

Compiling a rule set gives one ``CASE WHEN`` expression per flag, so a
whole rule set is a single projection over the table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    checks: list[tuple[str, Column]] = field(default_factory=list)
    default: str | None = None

    @property
    def codes(self) -> list[str]:
        """Every code the rule can produce, in check order, default last."""
        seen: list[str] = []
        for code, _ in self.checks:
            if code not in seen:
                seen.append(code)
        if self.default is not None and self.default not in seen:
            seen.append(self.default)
        return seen

    def column(self) -> Column:
        return first_match(self.checks, self.default)


def first_match(checks: list[tuple[str, Column]], default: str | None = None) -> Column:
    """``CASE WHEN p1 THEN c1 WHEN p2 THEN c2 ... ELSE default END`` as a string column."""
    expr = None
    for code, predicate in checks:
        expr = F.when(predicate, F.lit(code)) if expr is None else expr.when(predicate, F.lit(code))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))
