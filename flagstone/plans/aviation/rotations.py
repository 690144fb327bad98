"""How delays travel with an aircraft from one flight to its next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.operators.sequence import previous_moments
from flagstone.plans.aviation.sql import FLIGHTS_CLEAN


def delay_chain(flights: DataFrame) -> DataFrame:
    """Every cleansed flight with the arrival delay of its aircraft's flight before, and the share it passed on.

    Flights of an aircraft that leave at the same time have the same flight before; of
    several flights before, the latest arrival counts. A delay is passed on within one day only.
    Flights without a tail number or departure time are left out.
    """
    known = flights.where("tailnum IS NOT NULL AND dep_datetime IS NOT NULL")
    month = F.year("dep_datetime") * 12 + F.month("dep_datetime")
    before = previous_moments(known, "tailnum", "dep_datetime", F.max("arr_delay"), month)
    found = known.join(before, ["tailnum", "dep_datetime"])
    late = (F.col("dep_delay") > 0) & (F.col("previous_value") > 0)
    same_day = F.to_date("dep_datetime") == F.to_date("previous_time")
    return found.select(
        "tailnum", "dep_datetime", "flight", "origin", "dest", "dep_delay",
        F.col("previous_time").alias("previous_dep_datetime"),
        F.col("previous_value").alias("previous_arr_delay"),
        F.when(late & same_day, F.least("dep_delay", "previous_value")).otherwise(0).alias("inherited_delay"),
    )


DELAY_CHAIN_SQL = f"""
WITH clean AS ({FLIGHTS_CLEAN}),
known AS (SELECT * FROM clean WHERE tailnum IS NOT NULL AND dep_datetime IS NOT NULL),
moments AS (SELECT tailnum, dep_datetime, max(arr_delay) AS arr_delay FROM known GROUP BY ALL),
chain AS (
  SELECT tailnum, dep_datetime, lag(dep_datetime) OVER w AS previous_dep_datetime, lag(arr_delay) OVER w AS previous_arr_delay
  FROM moments WINDOW w AS (PARTITION BY tailnum ORDER BY dep_datetime)
)
SELECT tailnum, dep_datetime, flight, origin, dest, dep_delay, previous_dep_datetime, previous_arr_delay,
  CASE WHEN dep_delay > 0 AND previous_arr_delay > 0 AND dep_datetime::DATE = previous_dep_datetime::DATE
       THEN least(dep_delay, previous_arr_delay) ELSE 0 END AS inherited_delay
FROM known JOIN chain USING (tailnum, dep_datetime)
"""
