"""Quality rules from a threshold table, compiled into one projection.

Each rule bounds one measure of a text. All measures are Spark column
expressions over the whole text; no user function runs. A null text counts as
one without words. Ratios of a text without words are 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.llm.text_columns import let, words

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with a in is for "
    "der die das und ist von zu mit den ein eine nicht "
    "le la les de des et est un une que dans pour "
    "el los las y en por con para del una se no"
).split()

# Measure, lowest value allowed, highest value allowed. The first two stand for every text; see BASE.
THRESHOLDS: list[tuple[str, float | None, float | None]] = [
    ("n_words", 50, None),
    ("repeat_words_percent", None, 50),
    ("symbols_per_word", None, 0.1),
    ("word_length", 2, 15),
    ("stop_words", 2, None),
    ("dup_line_ratio", None, 0.5),
    ("exclamations_per_word", None, 0.5),
]
BASE = ("n_words", "repeat_words_percent")


def _repeat_words(tokens: Column, window: int = 3) -> Column:
    """Words in windows of `window` words that occur twice or more.

    Sorting the hashes of the windows, each with its place, brings equal windows together.
    """
    starts = F.slice(tokens, 1, F.greatest(F.size(tokens) - window + 1, F.lit(0)))
    hashes = F.transform(starts, lambda w, i: F.struct(F.xxhash64(w, *[F.get(tokens, i + k) for k in range(1, window)]).alias("hash"), i.alias("place")))
    same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
    repeated = lambda keys: F.filter(keys, lambda x, i: same(x, F.get(keys, i - 1)) | same(x, F.get(keys, i + 1)))
    at = lambda keys: F.sort_array(F.transform(repeated(keys), lambda x: x["place"]))
    covered = lambda places: F.aggregate(
        F.transform(places, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(places, i + 1) - p, F.lit(window)))), F.lit(0).cast("bigint"), lambda a, b: a + b
    )
    return let(F.sort_array(hashes), lambda keys: let(at(keys), covered))


def measures(text: Column) -> Column:
    """All measures of a text, as one struct."""
    text = F.coalesce(text, F.lit(""))

    def of(tokens: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        counts = {
            "n_words": F.size(tokens).cast("bigint"),
            "word_chars": F.aggregate(tokens, F.lit(0).cast("bigint"), lambda n, w: n + F.length(w)),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint"),
            "n_exclamations": F.length(F.regexp_replace(text, r"[^!]+", "")).cast("bigint"),
            "n_stop_words": F.size(F.filter(tokens, lambda w: F.lower(w).isin(STOP_WORDS))).cast("bigint"),
            "n_repeat_words": _repeat_words(tokens),
        }
        repeats = lambda lines: F.struct(F.size(lines).cast("bigint").alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"))
        return F.struct(*[c.alias(n) for n, c in counts.items()], let(lines, repeats).alias("lines"))

    return let(words(text), of)


def _ratios(m: Column) -> dict[str, Column]:
    per_word = lambda n: F.coalesce(F.try_divide(m[n], m["n_words"]), F.lit(0.0))
    return {
        "n_words": m["n_words"],
        "repeat_words_percent": 100 * per_word("n_repeat_words"),
        "symbols_per_word": per_word("n_symbols"),
        "word_length": per_word("word_chars"),
        "stop_words": m["n_stop_words"],
        "dup_line_ratio": F.coalesce(F.try_divide(m["lines"]["n_dup_lines"], m["lines"]["n_lines"]), F.lit(0.0)),
        "exclamations_per_word": per_word("n_exclamations"),
    }


def judge(df: DataFrame, keep: list[str], text: str = "text", thresholds: list[tuple[str, float | None, float | None]] = THRESHOLDS) -> DataFrame:
    """The columns `keep` of each row with its counts, `base_failed`, `kept` and the names of the rules it broke."""

    def verdict(m: Column) -> Column:
        ratios = _ratios(m)
        broken = [
            F.when((ratios[name] < low if low is not None else F.lit(False)) | (ratios[name] > high if high is not None else F.lit(False)), F.lit(name))
            for name, low, high in thresholds
        ]
        return F.struct(m.alias("m"), F.filter(F.array(*broken), lambda name: name.isNotNull()).alias("broken"))

    r = F.col("_rules")
    counts = [r["m"][n].alias(n) for n in ("n_words", "word_chars", "n_symbols")]
    counts += [r["m"]["lines"]["n_dup_lines"].alias("n_dup_lines"), r["m"]["n_repeat_words"].alias("n_repeat_words")]
    base = F.arrays_overlap(r["broken"], F.array(*map(F.lit, BASE)))
    return df.select(*keep, let(measures(F.col(text)), verdict).alias("_rules")).select(
        *keep, *counts, base.alias("base_failed"), (F.size(r["broken"]) == 0).alias("kept"), r["broken"].alias("broken_rules")
    )
