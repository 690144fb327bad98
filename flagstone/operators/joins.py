"""Joins of a fact table to dimensions and to group statistics.

Dimensions are broadcast only after their size is checked; a dimension
above the limit is left to Spark's planner (a sort-merge join whose skewed
partitions adaptive execution splits). Group statistics are aggregated with
partial aggregation first, so a hot key is combined inside each task before
anything is shuffled.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.sources.store import ensure_checkpoint_dir, hold_until_written

# Largest dimension, in rows, that is sent to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, materialise: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    With ``materialise`` the frame is persisted before it is counted, so the
    count and the later join use the same computed rows instead of running
    the aggregate twice; a block lost with an executor is recomputed from
    its (short) lineage. Inside a stage build the frame is released once the
    stage is written. Above the limit the frame is checkpointed to the
    shared checkpoint folder instead, and Spark plans a sort-merge join.
    """
    if not materialise:
        return F.broadcast(df) if df.count() <= max_rows else df
    kept = hold_until_written(df.persist(StorageLevel.MEMORY_AND_DISK))
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    ensure_checkpoint_dir(df.sparkSession)
    stored = kept.checkpoint(eager=True)
    kept.unpersist()
    return stored


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """Every column renamed to ``prefix`` + name."""
    return df.select([F.col(c).alias(prefix + c) for c in df.columns])


def join_left(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, skip_empty: bool = True) -> DataFrame:
    """Left join on ``fact_key == dim_key``; unmatched and NULL keys keep the fact row.

    With ``skip_empty`` the empty string matches nothing, even an empty
    dimension key.
    """
    if skip_empty:
        dim = dim.where(F.col(dim_key) != F.lit(""))
    return fact.join(dim, fact[fact_key] == dim[dim_key], "left")


def join_roles(
    fact: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: dict[str, str],
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``dim`` once per role; ``roles`` maps a column prefix to the fact's key.

    Each role's copy of the dimension has every column prefixed, so the
    same dimension can appear as, say, origin and destination.
    """
    out = fact
    for prefix, fact_key in roles.items():
        d = bounded_broadcast(prefixed(dim, prefix), max_rows)
        out = join_left(out, d, fact_key, prefix + dim_key)
    return out


def attach_group_stat(
    df: DataFrame,
    keys: list[str],
    stats: dict[str, Column],
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Add per-group aggregates to every row; a NULL in any key gives NULL stats.

    The statistics are aggregated (partial, then final), materialised and
    joined back; the join is a broadcast when the number of groups is within
    ``max_rows``, and a sort-merge join on the checkpointed statistics
    beyond it.
    """
    prefix = "__g_"
    grouped = (
        df.where(_all_not_null(keys))
        .groupBy(*keys)
        .agg(*[c.alias(n) for n, c in stats.items()])
        .select(*[F.col(k).alias(prefix + k) for k in keys], *stats.keys())
    )
    grouped = bounded_broadcast(grouped, max_rows, materialise=True)
    cond = None
    for k in keys:
        t = df[k] == grouped[prefix + k]
        cond = t if cond is None else cond & t
    return df.join(grouped, cond, "left").drop(*[prefix + k for k in keys])


def _all_not_null(keys: list[str]) -> Column:
    cond = None
    for k in keys:
        t = F.col(k).isNotNull()
        cond = t if cond is None else cond & t
    return cond
