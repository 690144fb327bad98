"""The flight star: flights as the fact, planes and airports (twice) as dimensions.

Every flight column is prefixed ``fl_``, the plane's ``pl_``, the origin
airport's ``air_`` and the destination airport's ``air2_``. Keys compare
exactly as written; NULL, empty or unmatched keys leave that role's columns
NULL. The dimensions are small and broadcast after a size check, so the
fact table is never shuffled to build the star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast, join_left, prefixed

FLAG_PREFIXES = ["fl_", "pl_", "air_", "air2_"]


def build_star(
    flights: DataFrame,
    planes: DataFrame,
    airports: DataFrame,
    max_dim_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """One wide row per flight (repeats kept) with its plane and both airports."""
    fact = prefixed(flights, "fl_")
    pl = bounded_broadcast(prefixed(planes, "pl_"), max_dim_rows)
    origin = bounded_broadcast(prefixed(airports, "air_"), max_dim_rows)
    dest = bounded_broadcast(prefixed(airports, "air2_"), max_dim_rows)
    out = join_left(fact, pl, "fl_tailnum", "pl_tailnum")
    out = join_left(out, origin, "fl_origin", "air_faa")
    return join_left(out, dest, "fl_dest", "air2_faa")


def build_quality_star(
    flagged_flights: DataFrame,
    flagged_planes: DataFrame,
    flagged_airports: DataFrame,
    max_dim_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Every flagged flight with the flags of its plane and airports; only flag columns.

    A bad airport therefore counts once for every flight that uses it.
    """
    def flags(df: DataFrame, key: str) -> DataFrame:
        return df.select(key, *[c for c in df.columns if c.startswith("qa_")])

    pl = flags(flagged_planes, "tailnum")
    ap = flags(flagged_airports, "faa")
    fact = prefixed(
        flagged_flights.select("tailnum", "origin", "dest", *[c for c in flagged_flights.columns if c.startswith("qa_")]),
        "fl_",
    )
    out = join_left(fact, bounded_broadcast(prefixed(pl, "pl_"), max_dim_rows), "fl_tailnum", "pl_tailnum")
    out = join_left(out, bounded_broadcast(prefixed(ap, "air_"), max_dim_rows), "fl_origin", "air_faa")
    out = join_left(out, bounded_broadcast(prefixed(ap, "air2_"), max_dim_rows), "fl_dest", "air2_faa")
    return out.select([c for c in out.columns if any(c.startswith(p + "qa_") for p in FLAG_PREFIXES)])


def key_integrity(
    flights: DataFrame,
    planes: DataFrame,
    airports: DataFrame,
    max_dim_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Per join role (plane, origin, dest): missing, unmatched and repeated keys.

    One scan of the flights unpivots the three keys, counts rows per
    (role, key) with partial aggregation (so a hot key is combined inside
    each task), and matches the distinct keys against the dimension keys.
    Returns ``role, missing_key, unmatched_rows, unmatched_keys, repeated_dim_keys``.
    """
    keyed = flights.select(
        F.inline(F.array(
            F.struct(F.lit("plane").alias("role"), F.col("tailnum").alias("key")),
            F.struct(F.lit("origin").alias("role"), F.col("origin").alias("key")),
            F.struct(F.lit("dest").alias("role"), F.col("dest").alias("key")),
        ))
    )
    per_key = keyed.groupBy("role", "key").agg(F.count(F.lit(1)).alias("n"))
    dim_counts = (
        planes.select(F.lit("plane").alias("role"), F.col("tailnum").alias("key"))
        .unionByName(airports.select(F.lit("origin").alias("role"), F.col("faa").alias("key")))
        .unionByName(airports.select(F.lit("dest").alias("role"), F.col("faa").alias("key")))
        .where(F.col("key").isNotNull() & (F.col("key") != ""))
        .groupBy("role", "key")
        .agg(F.count(F.lit(1)).alias("dim_n"))
    )
    dim_counts = bounded_broadcast(dim_counts, max_dim_rows)
    joined = per_key.join(dim_counts, ["role", "key"], "left")
    missing = F.col("key").isNull() | (F.col("key") == "")
    unmatched = ~missing & F.col("dim_n").isNull()
    flight_side = joined.groupBy("role").agg(
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("bigint").alias("missing_key"),
        F.coalesce(F.sum(F.when(unmatched, F.col("n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.count_if(unmatched).cast("bigint").alias("unmatched_keys"),
    )
    dim_side = dim_counts.groupBy("role").agg(F.count_if(F.col("dim_n") > 1).cast("bigint").alias("repeated_dim_keys"))
    roles = flights.sparkSession.createDataFrame([("plane",), ("origin",), ("dest",)], "role string")
    return (
        roles.join(flight_side, "role", "left")
        .join(dim_side, "role", "left")
        .select(
            "role",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ["missing_key", "unmatched_rows", "unmatched_keys", "repeated_dim_keys"]],
        )
    )
