"""Groups of texts whose 64-bit similarity hashes differ in few bits.

A bit of a text's hash is set if it is set in over half the hashes of its word
shingles, so that texts with most shingles in common get close hashes. Hashes
that differ in at most RADIUS bits are linked.

If the bits are cut into RADIUS + 1 fields, two linked hashes are equal in one of
them. So every distinct hash goes to one shard for each field, with all hashes that
share the field's value; a crowded shard is cut again by fields of the other bits.
The hashes of a shard form a BK-tree: a child's key is its distance to the parent,
and a search follows only keys within the radius of the distance it finds. The tree
of a large shard is sent to several tasks, each of which looks up a part of the
shard. Only the links that join a shard's hashes into groups leave the task, never
all pairs.

Words are lower-cased in A-Z alone. A text with fewer words than a shingle is one
shingle; null and blank texts have hash 0, which is linked like any other. Equal
hashes are one before any comparison, however many texts have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.llm import pieces
from flagstone.llm.arrow import checkpointed, text_udf
from flagstone.llm.near_duplicates import components

WORDS = 3
SEED = 42
RADIUS = 2
#: Hashes of a shard that is not cut again, and those of them that one task looks up.
SHARD, LOOKUPS = 1 << 15, 1 << 12
#: Times that a shard is cut again. With 3 fields, at most 2^19 hashes can then have all cut bits in common.
CUTS = 2
SHINGLES_AT_ONCE = 1 << 16
VISITS_AT_ONCE = 1 << 15
HASHES_AT_ONCE = 1 << 16


def _hash(text: bytes, words: int) -> np.uint64:
    """Similarity hash of a text in UTF-8. bytes.lower and bytes.split know ASCII letters and white space only."""
    found = text.lower().split()
    if not found:
        return np.uint64(0)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(words, len(found)) - 1 :].tolist()
    joined = b" ".join(found)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        pairs = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE])
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in pairs])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return np.packbits(2 * ones > len(ends)).view(">u8")[0].astype(np.uint64)


def similarity_hash(text: Column, words: int = WORDS) -> Column:
    """The similarity hash of a text as a signed 64-bit number."""

    def hashes(texts: pa.Array) -> pa.Array:
        found = [_hash((t.as_py() or "").encode(), words) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return text_udf(hashes, "bigint")(text)


class Forest:
    """BK-trees over 64-bit hashes, one for each group; all trees grow and are searched level by level."""

    def __init__(self, hashes: np.ndarray, groups: np.ndarray):
        """groups: ascending numbers from 0. Hashes of a group are distinct."""
        self.hashes = hashes
        first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        self.roots = first[groups]
        keys, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        waiting = np.delete(np.arange(len(hashes)), first)
        parent = self.roots[waiting]
        while len(waiting):
            key = parent * 65 + np.bitwise_count(hashes[waiting] ^ hashes[parent])
            order = np.argsort(key, kind="stable")
            key, waiting = key[order], waiting[order]
            fresh = np.append(True, key[1:] != key[:-1])
            keys.append(key[fresh])
            nodes.append(waiting[fresh])
            parent, waiting = waiting[fresh][np.cumsum(fresh) - 1][~fresh], waiting[~fresh]
        keys, nodes = np.concatenate(keys), np.concatenate(nodes)
        order = np.argsort(keys)
        self.keys, self.children = keys[order], nodes[order]

    def near(self, asked: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (asked, other) of places in `hashes` that differ in 1 to `radius` bits, some at a time."""
        stack = [(asked, self.roots[asked])]
        while stack:
            mine, node = stack.pop()
            if len(mine) > VISITS_AT_ONCE:
                stack.append((mine[VISITS_AT_ONCE:], node[VISITS_AT_ONCE:]))
                mine, node = mine[:VISITS_AT_ONCE], node[:VISITS_AT_ONCE]
            apart = np.bitwise_count(self.hashes[mine] ^ self.hashes[node]).astype(np.int64)
            hit = (apart <= radius) & (mine != node)
            if hit.any():
                yield mine[hit], node[hit]
            low = np.searchsorted(self.keys, node * 65 + np.maximum(apart - radius, 0))
            count = np.searchsorted(self.keys, node * 65 + np.minimum(apart + radius, 64), side="right") - low
            if count.any():
                stack.append((np.repeat(mine, count), self.children[pieces.gather(low, count)]))


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels in which a and b are in one group; a group's label is its smallest member."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (further := labels[labels]).tobytes() != labels.tobytes():
            labels = further


def _links(radius: int):
    """Links (a, b) that join the hashes of each shard; rows arrive ordered by shard."""

    def settle(table: pa.Table) -> pa.RecordBatch:
        shard = table["shard"].to_numpy()
        hashes = table["hash"].to_numpy().view(np.uint64)
        forest = Forest(hashes, np.cumsum(np.append(False, shard[1:] != shard[:-1])))
        labels = np.arange(len(hashes))
        for a, b in forest.near(np.flatnonzero(table["asks"].to_numpy()), radius):
            labels = unite(labels, a, b)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        signed = hashes.view(np.int64)
        return pa.RecordBatch.from_pydict({"a": signed[linked], "b": signed[labels[linked]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= HASHES_AT_ONCE:
                table = pa.Table.from_batches(waiting)
                shard = table["shard"].to_numpy()
                last = int(np.flatnonzero(shard == shard[-1])[0])
                if last:
                    yield settle(table.slice(0, last))
                waiting = table.slice(last).to_batches()
        if waiting:
            yield settle(pa.Table.from_batches(waiting))

    return run


def _fields(bits: list[int], count: int, cuts: int) -> tuple[dict[int, list[int]], list[int]]:
    """Masks of `count` fields of the bits; and for each mask those that cut it again, with its own bits kept."""
    signed = lambda value: value - (1 << 64) if value >> 63 else value
    below: dict[int, list[int]] = {}

    def cut(free: list[int], kept: int, depth: int) -> list[int]:
        masks = []
        for i in range(count):
            mine = free[i::count]
            mask = kept | sum(1 << b for b in mine)
            masks.append(signed(mask))
            if depth:
                below[signed(mask)] = cut([b for b in free if b not in mine], mask, depth - 1)
        return masks

    top = cut(bits, 0, cuts)
    return below, top


def links(hashes: DataFrame, radius: int = RADIUS, shard_size: int = SHARD, lookups: int = LOOKUPS) -> DataFrame:
    """Pairs (a, b) of distinct hashes (column hash) that join all those within `radius` bits of each other."""
    below, top = _fields(list(range(64)), radius + 1, CUTS)
    longs = lambda masks: F.array(*[F.lit(m).cast("bigint") for m in masks])
    dealt = hashes.select("hash", F.explode(longs(top)).alias("mask"))
    found = []
    for depth in range(CUTS + 1):
        dealt = dealt.withColumn("value", F.col("hash").bitwiseAND(F.col("mask")))
        sizes = dealt.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1")
        dealt = checkpointed(dealt.join(sizes, ["mask", "value"]))
        crowded = dealt.where(F.col("n") > shard_size)
        last = depth == CUTS or crowded.isEmpty()
        found.append(dealt if last else dealt.where(F.col("n") <= shard_size))
        if last:
            break
        again = F.create_map(*[c for mask, masks in below.items() for c in (F.lit(mask).cast("bigint"), longs(masks))])
        dealt = crowded.select("hash", F.explode(F.element_at(again, F.col("mask"))).alias("mask"))
    shards = found[0]
    for more in found[1:]:
        shards = shards.unionByName(more)
    parts = F.ceil(F.col("n") / lookups).cast("int")
    sent = shards.select("mask", "value", "hash", parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    sent = sent.select(F.xxhash64("mask", "value", "part").alias("shard"), "hash", (F.pmod(F.xxhash64("hash"), "parts") == F.col("part")).alias("asks"))
    return sent.repartition("shard").sortWithinPartitions("shard").mapInArrow(_links(radius), "a bigint, b bigint")


def groups(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """doc_id, hash and group_id of every row of docs (doc_id, text): the smallest doc_id that links lead to."""
    hashed = checkpointed(docs.select("doc_id", similarity_hash(F.col("text")).alias("hash")))
    distinct = checkpointed(hashed.groupBy("hash").agg(F.min("doc_id").alias("first")))
    roots = components(links(distinct, radius)).withColumnRenamed("node", "hash")
    rooted = distinct.join(roots, "hash", "left").select("hash", F.coalesce("root", "hash").alias("root"), "first")
    least = rooted.groupBy("root").agg(F.min("first").alias("group_id"))
    return hashed.join(rooted.join(least, "root").select("hash", "group_id"), "hash").select("doc_id", "hash", "group_id")
