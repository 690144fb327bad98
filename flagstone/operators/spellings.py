"""Names that are written in several ways, found without comparing all pairs.

Names are compared by their form: upper case, with one space for whatever stands
between letters and digits. Every form names the strings that it shares with those one
change away, so that a plain grouping or join brings alike forms together:

- without the character at a place, for forms that differ in that character only;
- with two neighbours in order, for forms in which they are swapped;
- without any one character, which is the other form itself.

Forms that share a string of the first two kinds are all alike, and are at most as many as there are letters.
Digits are never changed, as they tell sizes and models apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.operators.links import components

#: Shorter forms are not alike by a changed character.
SHORTEST = 5


def form(name: Column) -> Column:
    return F.trim(F.regexp_replace(F.upper(name), r"[^\p{L}\p{Nd}]+", " "))


def _each(first: int, last: Column, make) -> Column:
    """What `make` gives for every place from `first` to `last`, NULLs left out."""
    places = F.when(last >= first, F.sequence(F.lit(first), last)).otherwise(F.array().cast("array<int>"))
    return F.filter(F.transform(places, make), lambda x: x.isNotNull())


def _alike(forms: DataFrame) -> DataFrame:
    """Links (a, b) between forms (source, form, continued) one change apart, or of which one continues the other."""
    text, size = F.col("form"), F.length("form")
    part = lambda start, length: F.substring(text, start, length)
    digit = lambda c: c.rlike(r"\p{Nd}")
    without = lambda i: F.when(~digit(part(i, F.lit(1))), F.concat(part(F.lit(1), i - 1), part(i + 1, size)))

    def ordered(i: Column) -> Column:
        x, y = part(i, F.lit(1)), part(i + 1, F.lit(1))
        return F.when((x != y) & ~(digit(x) & digit(y)), F.concat(part(F.lit(1), i - 1), F.least(x, y), F.greatest(x, y), part(i + 2, size)))

    keyed = lambda kind, make: lambda i: F.when(make(i).isNotNull(), F.struct(F.lit(kind).alias("kind"), i.alias("place"), make(i).alias("rest")))
    keys = F.concat(_each(1, size, keyed("changed", without)), _each(1, size - 1, keyed("swapped", ordered)))
    shared = forms.where(size >= SHORTEST).select("source", "form", F.explode(keys).alias("key"))
    shared = shared.groupBy("source", "key").agg(F.collect_list("form").alias("forms")).where(F.size("forms") > 1)
    same_place = shared.select("source", F.array_min("forms").alias("a"), F.explode("forms").alias("b"))

    starts = _each(1, size, lambda i: F.when(F.col("continued") & (part(i, F.lit(1)) == " "), part(F.lit(1), i - 1)))
    removed = F.when(size > SHORTEST, _each(1, size, without)).otherwise(F.array().cast("array<string>"))
    shorter = forms.select("source", F.col("form").alias("a"), F.explode(F.array_distinct(F.concat(starts, removed))).alias("b"))
    return same_place.unionByName(shorter.join(forms.select("source", F.col("form").alias("b")), ["source", "b"], "left_semi"))


def variants(names: DataFrame) -> DataFrame:
    """Names written in several ways, each with the commonest spelling of its group: source, name, rows, proposed.

    names: source, name, and continued, true where a name also stands for itself with further words
    (AIRBUS, AIRBUS INDUSTRIE); the same for all names of a source. Names of different sources are never alike. NULL and
    names without a letter or digit are left out. Of equally common spellings the first in code-point order is proposed.
    """
    counted = names.groupBy("source", "name", "continued").agg(F.count("*").alias("rows")).withColumn("form", form(F.col("name"))).where("form <> ''")
    node = lambda c: F.concat_ws(":", "source", c)
    links = _alike(counted.select("source", "form", "continued").distinct())
    roots = components(links.select(node("a").alias("a"), node("b").alias("b")))
    grouped = counted.withColumn("node", node("form")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    best = F.min(F.struct((-F.col("rows")).alias("fewer"), "name")).getField("name").alias("proposed")
    groups = grouped.groupBy("root").agg(F.count("*").alias("names"), best).where("names > 1")
    return grouped.join(groups, "root").select("source", "name", "rows", "proposed")
