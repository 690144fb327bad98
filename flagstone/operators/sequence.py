"""Looking back along the time line of each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_moments(events: DataFrame, key: str, time: str, value: Column, stretch: Column) -> DataFrame:
    """For every moment of a key with events: the moment before it and the value then.

    ``value`` aggregates the events of one moment. ``stretch`` cuts time lines into
    consecutive parts, so that the history of a key with very many events is ordered by several tasks; it is
    an expression over ``time`` that never falls as time goes on. Returns
    ``key, time, previous_time, previous_value``, NULL at a key's first moment.
    """
    moments = events.groupBy(key, time).agg(value.alias("value")).withColumn("stretch", stretch)
    moment = F.struct(F.col(time).alias("time"), "value")
    inside = moments.withColumn("before", F.lag(moment).over(Window.partitionBy(key, "stretch").orderBy(time)))
    # The first moment of a stretch follows the last one of the stretch before.
    ends = moments.groupBy(key, "stretch").agg(F.max(moment).alias("last"))
    ends = ends.select(key, "stretch", F.lag("last").over(Window.partitionBy(key).orderBy("stretch")).alias("carried"))
    before = F.coalesce("before", "carried")
    return inside.join(ends, [key, "stretch"]).select(key, time, before["time"].alias("previous_time"), before["value"].alias("previous_value"))
