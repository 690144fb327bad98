"""Token-id shards stored as wavelet matrices.

Documents are sorted by id over the cluster and tokenised; each task writes its
ids as shards of bounded length. A shard holds one bit-plane per bit of the
largest id, highest bit first; after each plane the ids are parted by that bit,
zeros first. With running counts of the set bits this supports access to any
token, counting a token in a range and finding its occurrences without
unpacking the ids. Shards are rows of a Parquet table, so one file can be read
from any store that Spark reaches.

Null texts are empty; a document without tokens still has its end id. Documents
without an id come first, equal ids in any order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagstone.llm import pieces, token_ids

SHARD_SCHEMA = "part int, shard int, before bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, width int, zeros array<bigint>, planes binary"
STEP = 512


class WaveletMatrix:
    """Bit-planes of a list of ids, with rank support every STEP bits."""

    def __init__(self, size: int, zeros: list[int], planes: bytes):
        self.size, self.zeros = size, zeros
        self.planes = np.frombuffer(planes, np.uint8).reshape(len(zeros), -1)
        ones = np.bitwise_count(self.planes).reshape(len(zeros), -1, STEP // 8).sum(2, dtype=np.int64)
        self.ones = np.concatenate([np.zeros((len(zeros), 1), np.int64), ones.cumsum(1)], 1)

    @staticmethod
    def planes_of(ids: np.ndarray) -> tuple[list[int], bytes]:
        """The number of zeros of each plane, and the planes, each filled up to whole steps."""
        width = max(1, int(ids.max(initial=0)).bit_length())
        planes = np.zeros((width, -(-max(1, len(ids)) // STEP) * STEP // 8), np.uint8)
        zeros = []
        for level in range(width):
            bits = (ids >> np.uint32(width - 1 - level)) & np.uint32(1) == 1
            packed = np.packbits(bits, bitorder="little")
            planes[level, : len(packed)] = packed
            low = ids[~bits]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[bits]])
        return zeros, planes.tobytes()

    def _rank(self, level: int, at: int) -> int:
        """Set bits before a position of a plane."""
        start = at // STEP * (STEP // 8)
        bits = np.unpackbits(self.planes[level, start : at // 8 + 1], bitorder="little")
        return int(self.ones[level, at // STEP]) + int(bits[: at - start * 8].sum())

    def _select(self, level: int, bit: int, count: int) -> int:
        """Position of the `count`-th (from 0) bit of that value in a plane."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > count:
                high = middle
            else:
                low = middle + 1
        return low

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level, at // 8]) >> at % 8 & 1
            ones = self._rank(level, at)
            at = zeros + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        if token >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank(level, start), self._rank(level, stop)
            start, stop = (zeros + a, zeros + b) if token >> (len(self.zeros) - 1 - level) & 1 else (start - a, stop - b)
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often a token occurs in [start, stop)."""
        first, last = self._range(token, start, self.size if stop is None else stop)
        return last - first

    def locate(self, token: int) -> list[int]:
        """All positions of a token, ascending."""
        found = []
        for at in range(*self._range(token, 0, self.size)):
            for level in range(len(self.zeros) - 1, -1, -1):
                bit = token >> (len(self.zeros) - 1 - level) & 1
                at = self._select(level, bit, at - self.zeros[level] if bit else at)
            found.append(at)
        return found

    def unpack(self) -> np.ndarray:
        """All ids, rebuilt from the lowest plane up."""
        ids = np.zeros(self.size, np.uint32)
        for level in range(len(self.zeros) - 1, -1, -1):
            bits = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[~bits] = ids[: self.zeros[level]]
            above[bits] = ids[self.zeros[level] :] | np.uint32(1 << (len(self.zeros) - 1 - level))
            ids = above
        return ids


def write(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Write the tokens of `docs` (doc_id, text) as a new table of shards at `path`, in ascending order of doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for block in pieces.blocks(batch, size=16 * pieces.BLOCK_BYTES):
                ids, starts = token_ids.library_ids(block.column("text"), vocabulary, spaced=False)
                ids = np.insert(ids, starts[1:], end_id)
                zeros, planes = WaveletMatrix.planes_of(ids)
                row = (part, shard, before, len(ids), block.column("doc_id").to_pylist(), np.diff(starts) + 1, len(zeros), zeros, planes)
                yield pa.RecordBatch.from_pydict({n: [x] for n, x in zip(SHARDS.names, row)}, SHARDS)
                shard, before = shard + 1, before + len(ids)

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


SHARDS = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("width", pa.int32()), ("zeros", pa.list_(pa.int64())), ("planes", pa.binary())])


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the shards at `path`: doc_id, start, n_tokens, ids_crc32.

    start counts the ids of all documents before it, and ids_crc32 is taken over the document's
    ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                offset, size, doc_ids, lengths, zeros, planes = (batch.column(n)[row] for n in ("start", "n_tokens", "doc_ids", "lengths", "zeros", "planes"))
                ids = WaveletMatrix(size.as_py(), zeros.as_py(), planes.as_buffer()).unpack()
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[b - n : b]) for b, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(offset.as_py() + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = spark.read.parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # a row for each task that wrote
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    placed = shards.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("before"))
    columns = placed.select("start", "n_tokens", "doc_ids", "lengths", "zeros", "planes")
    return columns.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
