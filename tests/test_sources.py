"""Scans, sinks, views and the window form of top-per-group.

All rows are invented for the tests.
"""

from __future__ import annotations

import glob

from pyspark.sql import functions as F
from pyspark.sql import types as T

from flagstone.operators.aggregate import ranked, top_per_group
from flagstone.plans.communities.jobs import communities_from_csv
from flagstone.sources.store import is_complete, stored, write_table
from flagstone.sources.tables import cast_by_name, scan_csv_raw, scan_csv_typed, spread
from flagstone.sources.views import sql_view


def test_typed_csv_binds_by_name_and_nulls_bad_cells(spark, scratch):
    path = f"{scratch}/people.csv"
    with open(path, "w") as f:
        f.write("name,age,score\nann,31,1.5\nbob,x,2\n,40,abc\n")
    schema = T.StructType([T.StructField("age", T.IntegerType()), T.StructField("score", T.DoubleType()),
                           T.StructField("name", T.StringType()), T.StructField("city", T.StringType())])
    rows = [tuple(r) for r in scan_csv_typed(spark, path, schema).orderBy(F.col("age").asc_nulls_first()).collect()]
    assert rows == [(None, 2.0, "bob", None), (31, 1.5, "ann", None), (40, None, None, None)]
    raw = scan_csv_raw(spark, path)
    assert raw.schema == T.StructType([T.StructField(c, T.StringType()) for c in ["name", "age", "score"]])


def test_cast_by_name_uses_given_parsers(spark):
    df = spark.createDataFrame([("1.5",), ("7",)], "n string")
    schema = T.StructType([T.StructField("n", T.IntegerType())])
    strict = {"int": lambda c: F.when(c.rlike(r"^\d+$"), c.try_cast("int"))}
    assert [r[0] for r in cast_by_name(df, schema, strict).collect()] == [None, 7]


def test_malformed_csv_lines_are_kept_apart(spark, scratch):
    header, good = "state,communityname,fold,population", "9,\"Port, view\",3,0.2"
    for name, lines in {"a": [header, good, "9,Short,3", "?,Odd,x,?"], "b": [header, "9,Long,3,0.1,7", good]}.items():
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write("\n".join(lines) + "\n")
    rows, broken = communities_from_csv(spark, scratch)
    assert [f.dataType.simpleString() for f in rows.schema] == ["int", "string", "int", "double"]
    assert sorted(map(tuple, rows.collect()), key=str) == [(9, "Port, view", 3, 0.2)] * 2 + [(None, "Odd", None, None)]
    assert {r["line"] for r in broken.collect()} == {"9,Short,3", "9,Long,3,0.1,7"}
    assert rows.count() == 3 and broken.count() == 2


def test_single_file_sink_and_stored_rebuild(spark, scratch):
    path = f"{scratch}/one"
    write_table(spark.range(0, 50).repartition(4), path, files=1)
    assert len(glob.glob(f"{path}/part-*.parquet")) == 1 and is_complete(spark, path)
    calls = []

    def build():
        calls.append(1)
        return spark.range(0, 5)

    target = f"{scratch}/stage"
    assert stored(spark, target, build).count() == 5
    assert stored(spark, target, build).count() == 5 and len(calls) == 1
    assert stored(spark, target, build, rebuild=True).count() == 5 and len(calls) == 2


def test_sql_view_sees_the_frame_it_was_given(spark):
    df = spark.createDataFrame([("U", -6.0), ("A", -5.0), ("N", 3.0)], "dst string, tz double")
    repaired = df.withColumn("dst", F.when(F.col("tz").between(-7, -5), F.lit("A")).otherwise(F.col("dst")))
    out = sql_view(repaired, "airports_view", "SELECT DISTINCT dst FROM airports_view WHERE tz BETWEEN -7 AND -5 ORDER BY dst")
    assert [r[0] for r in out.collect()] == ["A"]


def test_window_top_per_group_and_ranking(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 3, "w"), ("a", 1, "z"), ("b", 2, "y")], "g string, n int, v string")
    top = top_per_group(df, ["g"], [F.col("n").desc(), F.col("v").asc()], n=1)
    assert sorted(tuple(r) for r in top.collect()) == [("a", 3, "w"), ("b", 2, "y")]
    assert [r["v"] for r in ranked(df, "n", ["v"]).collect()] == ["w", "x", "y", "z"]


def test_spread_leaves_many_partition_inputs_alone(spark):
    wide = spark.range(0, 1000).repartition(64)
    assert spread(wide, 8).rdd.getNumPartitions() == 64
    narrow = spark.range(0, 1000).coalesce(1)
    assert spread(narrow, 8).rdd.getNumPartitions() == 8
    assert sorted(r[0] for r in spread(narrow, 8).collect()) == list(range(1000))


def test_stage_build_releases_helper_frames(spark, scratch):
    from pyspark import StorageLevel

    from flagstone.sources.store import hold_until_written

    helper = spark.range(0, 10).persist(StorageLevel.MEMORY_AND_DISK)

    def build():
        hold_until_written(helper)
        helper.count()
        return spark.range(0, 3)

    assert stored(spark, f"{scratch}/with_helper", build).count() == 3
    assert helper.storageLevel == StorageLevel.NONE
    outside = hold_until_written(spark.range(0, 5).persist(StorageLevel.MEMORY_AND_DISK))
    assert outside.storageLevel != StorageLevel.NONE
    outside.unpersist()
