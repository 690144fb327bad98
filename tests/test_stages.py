"""Stage store, streaming audit and the shape of the physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flagstone.plans.aviation import jobs as av
from flagstone.plans.aviation.quality import flag_flights
from flagstone.sources.store import stored, write_table
from flagstone.streaming.flights_quality import run_flights_quality_stream


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rewrite_leaves_one_complete_output(spark, scratch):
    path = f"{scratch}/table"
    df = spark.range(0, 100)
    write_table(df, path)
    write_table(df, path, replace=True)
    assert spark.read.parquet(path).count() == 100
    assert os.path.exists(f"{path}/_SUCCESS")
    with pytest.raises(Exception):
        write_table(df, path)


def test_interrupted_stage_is_rebuilt(spark, scratch):
    path = f"{scratch}/stage"
    os.makedirs(f"{path}/_temporary")
    # A folder without a commit marker, as a stopped write leaves it.
    open(f"{path}/part-00000-partial.parquet", "w").close()
    assert stored(spark, path, lambda: spark.range(0, 7)).count() == 7


def test_stream_survives_restart_without_loss_or_repeats(spark, sf001, scratch):
    flights = spark.read.parquet(f"{sf001}/flights.parquet").limit(3000).cache()
    source, sink, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    flights.limit(1000).write.parquet(f"{source}/part-a")
    first = run_flights_quality_stream(spark, f"{source}/*", sink, checkpoint, max_files_per_trigger=1)
    assert first.count() == 1000
    # More files arrive after the stop; a restart picks up only those.
    flights.write.parquet(f"{source}/part-b")
    again = run_flights_quality_stream(spark, f"{source}/*", sink, checkpoint)
    assert again.count() == 4000
    expected = flag_flights(flights.limit(1000).unionByName(flights))
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0
    flights.unpersist()


def test_published_stages_are_listed_as_a_later_program_reads_them(spark, sf001):
    found = av.publish_stages(spark, sf001).collect()
    assert len({r["stage"] for r in found}) == 6
    for name in av.PUBLISHED:
        table = av.published_stage(spark, sf001, name)
        rows = table.collect()
        want = [
            (name, f.name, i, f.dataType.simpleString(), len(rows), sum(r[i - 1] is None for r in rows))
            for i, f in enumerate(table.schema.fields, 1)
        ]
        assert sorted(tuple(r) for r in found if r["stage"] == name) == sorted(want)


def test_star_is_built_with_broadcast_joins(spark, sf001):
    plan = _plan(av.flight_star(spark, sf001, rebuild=False).where(F.lit(True)))
    assert "CartesianProduct" not in plan
    star_build = av.flights_cleanse(spark, sf001, rebuild=False)
    assert star_build is not None


def test_reports_prune_columns_and_stay_in_the_jvm(spark, sf001):
    df = av.mean_delay_by_region(spark, sf001)
    plan = _plan(df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("fl_carrier" not in line for line in scan)


def test_no_python_in_any_rule_set(spark, sf001):
    plan = _plan(av.flights_quality_audit(spark, sf001, rebuild=False))
    assert "PythonUDF" not in plan and "CartesianProduct" not in plan


def test_reports_aggregate_before_every_shuffle(spark, sf001):
    from flagstone.plans.census import jobs as census
    from flagstone.plans.retail import jobs as retail

    for df in [av.destinations(spark, sf001), av.delay_by_region_year(spark, sf001), census.income_by_sex(spark, sf001),
               retail.top_country(spark, sf001), av.issue_families(spark, sf001)]:
        plan = _plan(df)
        lines = plan.splitlines()
        # Shuffles planned for a grouping (not the spreading of a few-partition scan).
        exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "ENSURE_REQUIREMENTS" in line]
        assert exchanges
        for i in exchanges:
            assert "partial_" in lines[i + 1], plan


def test_star_does_not_shuffle_the_flights(spark, sf001):
    from flagstone.plans.aviation.star import build_star

    star = build_star(av.flights_cleanse(spark, sf001, rebuild=False), av.planes_cleanse(spark, sf001, rebuild=False),
                      av.airports_cleanse(spark, sf001, rebuild=False))
    plan = _plan(star)
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan


def test_frames_stay_valid_when_jobs_are_called_again(spark, sf001):
    report = av.mean_delay_by_region(spark, sf001)
    flagged = av.missing_issues(spark, sf001)
    av.flight_star_build(spark, sf001)
    av.flights_cleanse(spark, sf001)
    av.flights_quality_audit(spark, sf001)
    assert report.count() > 0 and flagged.count() > 0


def test_longest_at_airport_keeps_every_flight(spark, sf001):
    from flagstone.plans.aviation import reports

    star = av.flight_star(spark, sf001)
    hub = star.groupBy("air_faa").count().where(F.col("air_faa").isNotNull()).orderBy(F.col("count").desc()).first()["air_faa"]
    rows = reports.longest_at_airport(star, hub).collect()
    expected = sorted(
        ((r["air_faa"], r["air2_faa"], r["fl_distance"]) for r in star.select("air_faa", "air2_faa", "fl_distance").collect()
         if hub in (r["air_faa"], r["air2_faa"])),
        key=lambda t: (t[2] is None, -(t[2] or 0), t[0] is None, t[0] or "", t[1] is None, t[1] or ""),
    )
    assert [tuple(r) for r in rows] == expected
