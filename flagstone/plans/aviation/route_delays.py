"""Arrival delays that most flights of a route stay within, kept current as months of flights arrive.

Delays are whole minutes, so the number of flights for each route and minute is a small summary that gives
exact quantiles and adds up. Each run counts only the files that came since the last one and
stores their counts as a further part; the quantiles come from the parts alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagstone.functions.text import integer
from flagstone.sources.store import input_files, is_complete, lasting_path, write_table
from flagstone.sources.tables import table_path

PERCENTS = (50, 90, 99)


def delay_counts(flights: DataFrame) -> DataFrame:
    """Flights per route and arrival delay: origin, dest, delay, flights. Flights without a whole number as delay are left out."""
    delay = integer(F.col("arr_delay").cast("string")).alias("delay")
    return flights.select("origin", "dest", delay).where("delay IS NOT NULL").groupBy("origin", "dest", "delay").agg(F.count("*").alias("flights"))


def delay_quantiles(counts: DataFrame) -> DataFrame:
    """For each route its flights and the smallest delays that 50, 90 and 99 percent of them don't exceed.

    counts: those of any number of months, one below the other.
    """
    counts = counts.groupBy("origin", "dest", "delay").agg(F.sum("flights").alias("flights"))
    route = Window.partitionBy("origin", "dest")
    up_to = F.sum("flights").over(route.orderBy("delay"))
    counts = counts.select("*", up_to.alias("up_to"), F.sum("flights").over(route).alias("all"))
    within = [F.min(F.when(F.col("up_to") * 100 >= F.col("all") * p, F.col("delay"))).alias(f"p{p}") for p in PERCENTS]
    return counts.groupBy("origin", "dest").agg(F.sum("flights").alias("flights"), *within)


def _count_where(done) -> int:
    """How many numbers from 0 on `done` holds for."""
    n = 0
    while done(n):
        n += 1
    return n


def current_counts(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Delay counts of the flights at `path`, of which only files not yet counted under `root` are read.

    A part is valid once the list of its files is written, which comes last; a part that a stopped run left
    unfinished is written again. When a counted file has changed or gone, a new series of parts starts with all files.
    """
    files = input_files(spark, path)
    series = max(_count_where(lambda n: is_complete(spark, f"{root}/{n}/0/files")) - 1, 0)
    parts = _count_where(lambda n: is_complete(spark, f"{root}/{series}/{n}/files"))
    if parts:
        counted = spark.read.text([f"{root}/{series}/{n}/files" for n in range(parts)]).toDF("file")
        if counted.join(files, "file", "left_anti").isEmpty():
            files = files.join(counted, "file", "left_anti")
        else:
            series, parts = series + 1, 0
    # The list is fixed before the flights are read, so that a file that comes meanwhile is left to the next run.
    new = [r["file"] for r in files.collect()]
    if new:
        flights = spark.read.parquet(*[f.rsplit(":", 2)[0] for f in new])
        write_table(delay_counts(flights), f"{root}/{series}/{parts}/counts", replace=True)
        spark.createDataFrame([(f,) for f in new], "file string").write.mode("overwrite").text(f"{root}/{series}/{parts}/files")
        parts += 1
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{root}/{series}/{n}/counts") for n in range(parts)])


def route_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay quantiles of every route over all flights, of which only new files are read."""
    return delay_quantiles(current_counts(spark, table_path(tables_dir, "flights"), lasting_path(spark, tables_dir, "route_delays")))


ROUTE_DELAYS_SQL = r"""
WITH arrived AS (
  SELECT origin, dest, TRY_CAST(trim(arr_delay, ' ' || chr(9)) AS INTEGER) AS delay FROM flights
  WHERE regexp_full_match(arr_delay, '[ \t]*[+-]?[0-9]+[ \t]*')
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY origin, dest ORDER BY delay) AS place, count(*) OVER (PARTITION BY origin, dest) AS n
  FROM arrived WHERE delay IS NOT NULL
)
SELECT origin, dest, count(*) AS flights,
       min(delay) FILTER (WHERE place * 100 >= n * 50) AS p50,
       min(delay) FILTER (WHERE place * 100 >= n * 90) AS p90,
       min(delay) FILTER (WHERE place * 100 >= n * 99) AS p99
FROM placed GROUP BY origin, dest
"""
