"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.sources.store import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """Smallest node of the connected component of each linked node, from links (a, b): node, root.

    Each pass links every node to the smallest of its neighbours, first for larger neighbours and then
    for smaller ones, until nothing changes. Links of a node to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    state = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    turned = lambda df: df.select(F.col("b").alias("a"), F.col("a").alias("b"))
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before, now = None, state(links)
    while now != before:
        both = links.unionByName(turned(links))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        near = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = near.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        before, now = now, state(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
