"""Best-fit packing of token runs into sequences of a fixed capacity.

The plan is made from the number of items of each length, of which there are
no more than the capacity, so it costs the same for any number of documents.
Items above a third of the capacity are large: no three of them fit together, so
each sequence gets at most two, matched greedily, the longest with the longest
partner that fits. Smaller items then go, longest first, into the tightest gaps.
Items are numbered within their length over the cluster and look up their place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagstone.llm import token_ids
from flagstone.llm.arrow import by_block, checkpointed

ROWS_PER_BUCKET = 100_000


def cut(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise each text, append `end_id`, and cut runs over the capacity into pieces.

    Returns doc_id, piece, start, length, ids_crc32. All pieces but a document's first are full.
    Null texts are empty: one piece that holds the end id.
    """

    def work(block: pa.RecordBatch) -> pa.RecordBatch:
        ids, starts = token_ids.library_ids(block.column("text"), vocabulary, spaced=True)
        ids = np.insert(ids, starts[1:], end_id)
        sizes = np.diff(starts) + 1
        begin = np.cumsum(sizes) - sizes
        count = -(-sizes // capacity)
        row = np.repeat(np.arange(len(sizes)), count)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        stop = sizes[row] - (count[row] - 1 - piece) * capacity
        start = np.maximum(stop - capacity, 0)
        sums = [zlib.crc32(ids[a:b]) for a, b in zip((begin[row] + start).tolist(), (begin[row] + stop).tolist())]
        return pa.RecordBatch.from_arrays([block.column("doc_id").take(pa.array(row)), *map(pa.array, (piece.astype(np.int32), start, stop - start)), pa.array(sums, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return by_block(docs.select(F.col("doc_id").cast("bigint"), "text"), work, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the items of each length go: (length, first item, first sequence, items per sequence, offset).

    Item i of a run with n items per sequence goes to sequence first + (i - first item) // n, behind
    offset + ((i - first item) % n) * length tokens.
    """
    left = {length: count for length, count in counts.items() if count}
    used: dict[int, int] = defaultdict(int)
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: ranges of sequences (first, count)
    sequences = 0

    def put(length: int, count: int, first: int, each: int, offset: int) -> None:
        runs.append((length, used[length], first, each, offset))
        used[length] += count
        left[length] -= count

    large = sorted(x for x in left if 3 * x > capacity)
    while large:
        length = large[-1]
        fit = next((x for x in reversed(large) if x <= capacity - length and (x != length or left[x] > 1)), None)
        pairs = 0 if fit is None else left[length] // 2 if fit == length else min(left[length], left[fit])
        count = pairs or left[length]
        put(length, count, sequences, 1, 0)
        if pairs:
            put(fit, pairs, sequences, 1, length)
        gaps[capacity - length - (fit if pairs else 0)].append((sequences, count))
        sequences += count
        large = [x for x in large if left[x]]

    sizes = sorted(gap for gap in gaps if gap)
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                each = capacity // length
                ranges, gap = [(sequences, -(-left[length] // each))], capacity
                sequences += ranges[0][1]
            else:
                gap = sizes.pop(at)
                ranges, each = gaps.pop(gap), gap // length
            while ranges and left[length]:
                first, count = ranges.pop()
                full = min(count, left[length] // each)
                some = 0 if full == count else left[length] % each
                for n, per in ((full, each), (1, some)):
                    if n and per:
                        put(length, n * per, first, per, capacity - gap)
                        rest = gap - per * length
                        if rest:
                            if not gaps.get(rest):
                                insort(sizes, rest)
                            gaps[rest].append((first, n))
                        first, count = first + n, count - n
                if count:
                    ranges.append((first, count))
            if ranges:
                if not gaps.get(gap):
                    insort(sizes, gap)
                gaps[gap] += ranges
    return runs


def pack(items: DataFrame, capacity: int, keys: list[str]) -> DataFrame:
    """Add sequence_id and offset to `items`, which have a `length` from 1 to the capacity.

    `items` is read several times, so hand over a stored or checkpointed frame; `keys` name an item.
    """
    buckets = items.count() // ROWS_PER_BUCKET + 1
    items = items.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    counts = items.groupBy("_bucket", "length").agg(F.count("*").alias("_n"))
    runs = plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}, capacity)
    runs.sort()
    table = np.array(runs, np.int64).reshape(-1, 5)
    lengths = table[:, 0] << 44

    def place(batches):
        for batch in batches:
            length, number = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("length", "_number"))
            run = table[np.searchsorted(lengths + table[:, 1], (length << 44) + number, side="right") - 1]
            step = number - run[:, 1]
            kept = [i for i, name in enumerate(batch.schema.names) if name != "_number"]
            added = [pa.array(run[:, 2] + step // run[:, 3]), pa.array(run[:, 4] + step % run[:, 3] * length)]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *added], [*(batch.schema.names[i] for i in kept), "sequence_id", "offset"])

    before = counts.select("_bucket", "length", (F.sum("_n").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("_n")).alias("_before"))
    order = Window.partitionBy("_bucket", "length").orderBy(*keys)
    numbered = items.join(before, ["_bucket", "length"]).withColumn("_number", F.row_number().over(order) - 1 + F.col("_before"))
    numbered = numbered.select(*[c for c in items.columns if c != "_bucket"], "_number")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema if f.name != "_number")
    return numbered.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def packed_documents(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Cut the tokens of every document into pieces and pack them into as few sequences as possible."""
    return pack(checkpointed(cut(docs, vocabulary, capacity, end_id)), capacity, ["doc_id", "piece"])
