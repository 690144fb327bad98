"""Values that must not be cut, overflow or slip past a pattern."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flagstone.functions.numeric import exact_sum_round
from flagstone.functions.text import integer, is_blank, is_letters, number
from flagstone.plans.aviation import jobs
from flagstone.plans.aviation.cleanse import cleanse_flights, cleanse_planes
from flagstone.plans.aviation.schemas import FLIGHTS_COLUMNS, PLANES_COLUMNS
from flagstone.plans.retail.lines import LINE_COLUMNS, parse_invoice_date, typed_lines
from flagstone.sources import store
from flagstone.sources.store import published, stage, stored
from flagstone.streaming.flights_quality import flights_quality_stream


def test_fractions_of_a_cent_add_up(spark):
    line = ("536365", "gift_0001_10", "voucher", "1", "1/12/2010 8:26", "0,0014", "12345", "France")
    lines = typed_lines(spark.createDataFrame([line] * 4, LINE_COLUMNS))
    assert float(lines.agg(F.round(F.sum("line_value"), 2)).first()[0]) == 0.01


def test_final_line_end_is_not_ignored(spark):
    cells = spark.createDataFrame([("\n", "abc\n", "12\n", "1/12/2010 8:26\n"), ("\r", "abc\r", "12\r", "1/12/2010 8:26\r")], "a string, b string, c string, d string")
    found = cells.select(is_blank("a"), is_letters("b"), number("c"), integer("c"), parse_invoice_date("d")).collect()
    assert [tuple(r) for r in found] == [(False, False, None, None, None)] * 2


def test_maker_names_are_matched_from_their_start(spark):
    wanted = {"MCDONNELL DOUGLAS CORPORATION": "MCDONNELL DOUGLAS", "OLD MCDONNELL DOUGLAS CO": None, "ROBINSON HELICOPTER CO": "ROBINSON HELICOPTER", "J ROBINSON HELICOPTERS": None}
    rows = [(f"N{i}", name, *["1"] * (len(PLANES_COLUMNS) - 2)) for i, name in enumerate(wanted)]
    names = ["tailnum", "manufacturer", *[c for c in PLANES_COLUMNS if c not in ("tailnum", "manufacturer")]]
    found = {r["tailnum"]: r["manufacturer"] for r in cleanse_planes(spark.createDataFrame(rows, names), 2014).collect()}
    assert found == {f"N{i}": clean or name for i, (name, clean) in enumerate(wanted.items())}


def test_extreme_flights_do_not_end_the_job(spark):
    usual = dict(year="2013", month="1", day="2", dep_time="NA", arr_time="NA", dep_delay="0", arr_delay="0", carrier="AA", tailnum="N1", flight="1", origin="PDX", dest="SEA", air_time="50", distance="100", hour="9", minute="5")
    rows = [usual, usual | {"minute": "100"}, usual | {"distance": "2147483647", "air_time": "2147483600"}]
    flights = spark.createDataFrame([tuple(r[c] for c in FLIGHTS_COLUMNS) for r in rows], FLIGHTS_COLUMNS)
    found = {(r["dep_time"], r["air_time_projected"]) for r in cleanse_flights(flights).collect()}
    assert found == {("905", 30), ("9100", 30), ("905", 214748384)}


def test_sums_of_huge_values_fall_back_to_doubles(spark):
    sums = spark.createDataFrame([("a", 1e30), ("a", 1.0), ("b", 0.125), ("b", 2.55), ("c", None)], "k string, x double")
    assert dict(sums.groupBy("k").agg(exact_sum_round("x")).collect()) == {"a": 1e30, "b": 2.68, "c": None}


def test_only_changed_input_replaces_a_stage(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t.parquet")
    builds = []
    build = lambda: builds.append(1) or spark.read.parquet(f"{scratch}/t.parquet")
    copy = lambda: stored(spark, stage(spark, scratch, "copy", "t"), build)
    first = copy()
    spark.range(9).write.parquet(f"{scratch}/other.parquet")
    assert copy().count() == 3 and len(builds) == 1
    assert spark.sparkContext.applicationId not in stage(spark, scratch, "copy", "t").path
    for rows in (5, 7, 9):
        spark.range(2).write.mode("append").parquet(f"{scratch}/t.parquet")
        assert copy().count() == published(spark, scratch, "copy").count() == rows
        if rows == 5:
            assert first.count() == 3  # readers of the version before are not disturbed


def test_a_stopped_build_leaves_the_earlier_table(spark, scratch):
    where = stage(spark, scratch, "copy")
    stored(spark, where, lambda: spark.range(3))
    stops = lambda: spark.range(8).select(F.assert_true(F.col("id") < 6).isNull().alias("id"))
    for _ in range(2):
        with pytest.raises(Exception):
            stored(spark, where, stops, rebuild=True)
        store._read.clear()  # as another program starts
        assert published(spark, scratch, "copy").count() == 3
    assert stored(spark, where, lambda: spark.range(4), rebuild=True).count() == 4
    store._read.clear()
    assert published(spark, scratch, "copy").count() == 4


def test_stream_reads_its_own_table_once(spark, scratch):
    row = spark.createDataFrame([tuple("1" for _ in FLIGHTS_COLUMNS)], FLIGHTS_COLUMNS)
    row.write.parquet(f"{scratch}/flights.parquet")
    row.write.parquet(f"{scratch}/flights.parquet_old")
    assert flights_quality_stream(spark, scratch).count() == 1
    row.write.mode("append").parquet(f"{scratch}/flights.parquet")
    assert flights_quality_stream(spark, scratch).count() == 2


def test_stream_reads_a_replaced_table_anew(spark, scratch):
    for rows in (2, 3):
        pq.write_table(pa.table({c: ["1"] * rows for c in FLIGHTS_COLUMNS}), f"{scratch}/flights.parquet")
        assert flights_quality_stream(spark, scratch).count() == rows


def test_sql_over_the_cleansed_tables(spark, data_root):
    tables = f"{data_root}/sf0.001"
    expected = {}
    for r in jobs.flights_cleanse(spark, tables).collect():
        late = r["dep_delay"] > 0 or r["arr_delay"] > 0
        expected.setdefault(r["carrier"], []).append(r["dep_delay"] + r["arr_delay"] if late else None)
    for carrier, flights, late, mean in jobs.sql_over_clean_tables(spark, tables).collect():
        delays = [d for d in expected.pop(carrier) if d is not None]
        if mean is not None:
            assert abs(mean - sum(delays) / len(delays)) < 1e-9
        assert late == len(delays) <= flights and (mean is None) == (not delays)
    assert not expected
    names = jobs.sql_over_clean_tables(spark, tables, "SELECT count(DISTINCT p.tailnum) FROM flights f JOIN planes p ON f.tailnum = p.tailnum")
    assert names.first()[0] > 0
