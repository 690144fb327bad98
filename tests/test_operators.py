"""Generic operators: best row per group, shares, correlation, profiles, joins.

All rows are invented for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from flagstone.operators.aggregate import commonest_per_group, pearson, share
from flagstone.operators.joins import attach_group_stat, join_roles
from flagstone.operators.profile import null_profile, sentinel_profile, shape
from flagstone.operators.quality import family_counts, family_letters, family_rows


def test_commonest_breaks_ties_on_smallest_value_nulls_last(spark):
    rows = [("g", "b"), ("g", "b"), ("g", None), ("g", None), ("g", "a"), ("g", "a"), ("h", None)]
    df = spark.createDataFrame(rows, "k string, v string")
    got = {r["k"]: (r["v"], r["count"]) for r in commonest_per_group(df, ["k"], ["v"]).collect()}
    assert got == {"g": ("a", 2), "h": (None, 1)}


def test_commonest_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), (F.col("id") % 13).cast("string").alias("v"))
    one = sorted(commonest_per_group(df.coalesce(1), ["k"], ["v"]).collect())
    many = sorted(commonest_per_group(df.repartition(17), ["k"], ["v"]).collect())
    assert one == many


def test_share_rounds_half_up(spark):
    df = spark.createDataFrame([("a",)] * 1 + [("b",)] * 7, "k string")
    got = {r["k"]: (r["count"], r["share"]) for r in share(df, "k").collect()}
    assert got == {"a": (1, 0.13), "b": (7, 0.88)}


def test_pearson_guards(spark):
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    assert const.agg(pearson("x", "y").alias("r")).first()["r"] is None
    one = spark.createDataFrame([(1.0, 2.0), (None, 3.0), (2.0, None)], "x double, y double")
    assert one.agg(pearson("x", "y").alias("r")).first()["r"] is None
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.5), (None, 100.0)], "x double, y double")
    assert line.agg(pearson("x", "y").alias("r")).first()["r"] == 1.0


def test_profiles(spark):
    df = spark.createDataFrame([("a", " \t", 1.0), (None, "", float("nan")), ("?", "x ", None)], "s string, t string, d double")
    nulls = {r["column"]: (r["nulls"], r["blanks"]) for r in null_profile(df).collect()}
    assert nulls == {"s": (1, 1), "t": (0, 2), "d": (2, 2)}
    assert {r["column"]: r["missing"] for r in sentinel_profile(df).collect()} == {"s": 1, "t": 0, "d": 0}
    assert tuple(shape(df, "Things").first()) == ("things", 3, 3, True)


def test_family_counts_skip_other_letters_and_nulls(spark):
    df = spark.createDataFrame([("M", "TR"), ("MY", None), ("A", "FD"), (None, "C")], "a string, b string")
    got = {(r["flag"], r["family"]): r["rows"] for r in family_counts(df, ["a", "b"], ["M", "F", "T"]).collect()}
    assert got == {("a", "M"): 2, ("b", "T"): 1, ("b", "F"): 1}


def test_role_join_keeps_fact_rows_and_skips_empty_keys(spark):
    fact = spark.createDataFrame([("x", "y"), ("", "x"), (None, "z")], "o string, d string")
    dim = spark.createDataFrame([("x", 1), ("", 2), ("y", 3)], "k string, v int")
    out = join_roles(fact, dim, "k", {"a_": "o", "b_": "d"})
    got = {(r["o"], r["d"]): (r["a_v"], r["b_v"]) for r in out.collect()}
    assert got == {("x", "y"): (1, 3), ("", "x"): (None, 1), (None, "z"): (None, None)}
    assert out.count() == 3


def test_group_stat_null_keys_get_null(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), (None, 5), ("b", None)], "k string, v int")
    out = attach_group_stat(df, ["k"], {"m": F.avg("v")})
    got = sorted((r["k"] or "-", r["m"]) for r in out.collect())
    assert got == [("-", None), ("a", 2.0), ("a", 2.0), ("b", None)]


def test_hot_key_results_match_brute_force(spark):
    # A third of the rows share one key; results must equal a plain-Python count.
    n = 6000
    df = spark.range(0, n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("k"),
        (F.col("id") % 5).cast("string").alias("v"),
    )
    rows = [(r["k"], r["v"]) for r in df.collect()]
    counts: dict[str, dict[str, int]] = {}
    for k, v in rows:
        counts.setdefault(k, {}).setdefault(v, 0)
        counts[k][v] += 1
    expected = {k: min(vs.items(), key=lambda kv: (-kv[1], kv[0])) for k, vs in counts.items()}
    got = {r["k"]: (r["v"], r["count"]) for r in commonest_per_group(df.repartition(13), ["k"], ["v"]).collect()}
    assert got == expected
    shares = {r["k"]: r["count"] for r in share(df, "k").collect()}
    assert shares["hot"] == n // 3 and sum(shares.values()) == n


def test_counts_of_families_share_persisted_letters(spark):
    df = spark.createDataFrame([("MA", None), ("FB", "MX"), ("MA", "")], "a string, b string")
    letters = family_letters(df, df.columns).persist()
    try:
        missing = family_rows(df, df.columns, "M")
        assert "InMemoryTableScan" in missing._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in missing.collect()} == {("a", 2), ("b", 1)}
    finally:
        letters.unpersist()
