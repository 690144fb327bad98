"""Byte-level BPE encoding and decoding with a two-tier lookup.

A minimal perfect hash over the vocabulary resolves every pre-token that is
itself a vocabulary entry with one probe. Any other pre-token is merged with a
heap of candidate pairs over its linked bytes. Each worker does this once per
distinct pre-token and keeps the ids.

Null texts are empty and have no ids. Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from flagstone.llm import pieces
from flagstone.llm.token_ids import PieceIds


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary entries and their ranks from a file of `base64 rank` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """Minimal perfect hash from the keys to their values: hash, displace, compare."""

    def __init__(self, values: dict[bytes, int]):
        size = len(values)
        self.size, self.buckets = size, size // 2 + 1
        self.keys: list[bytes | None] = [None] * size
        self.values = [0] * size
        self.shift = [0] * self.buckets
        members: dict[int, list[bytes]] = {}
        for key in values:
            members.setdefault(xxhash.xxh3_64_intdigest(key) % self.buckets, []).append(key)
        free = None
        for bucket, keys in sorted(members.items(), key=lambda x: -len(x[1])):
            if len(keys) == 1:  # only single keys are left: each takes a free slot, noted as a negative shift
                free = free or iter([slot for slot, key in enumerate(self.keys) if key is None])
                slots = [next(free)]
                shift = -slots[0] - 1
            else:
                shift = 1
                while True:
                    slots = [xxhash.xxh3_64_intdigest(key, shift) % size for key in keys]
                    if len({*slots}) == len(slots) and all(self.keys[i] is None for i in slots):
                        break
                    shift += 1
            self.shift[bucket] = shift
            for slot, key in zip(slots, keys):
                self.keys[slot], self.values[slot] = key, values[key]

    def get(self, key: bytes) -> int | None:
        shift = self.shift[xxhash.xxh3_64_intdigest(key) % self.buckets]
        slot = -shift - 1 if shift < 0 else xxhash.xxh3_64_intdigest(key, shift) % self.size
        return self.values[slot] if self.keys[slot] == key else None


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: always merge the adjacent pair of lowest rank, the leftmost of equals.

    Parts are linked by their ends. The heap holds (rank, start, end) of pairs; an entry whose
    bytes no longer are two adjacent parts is out of date and is skipped.
    """
    n = len(piece)
    end, before = [*range(1, n + 1)], [*range(-1, n)]
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        if not start < middle < stop or end[middle] != stop:
            continue
        end[start], end[middle] = stop, 0
        if stop < n:
            before[stop] = start
            if (rank := ranks.get(piece[start : end[stop]])) is not None:
                heapq.heappush(heap, (rank, start, end[stop]))
        if (left := before[start]) >= 0 and (rank := ranks.get(piece[left:stop])) is not None:
            heapq.heappush(heap, (rank, left, stop))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : end[start]]])
        start = end[start]
    return ids


class Codec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.whole = PerfectHash(self.ranks)
        self.tokens = dict(zip(self.ranks.values(), self.ranks))
        self.block_ids = PieceIds(lambda texts: [*map(self.piece_ids, texts)], spaced=True)

    def piece_ids(self, text: str) -> list[int]:
        piece = text.encode("utf-8", "surrogatepass")
        whole = self.whole.get(piece)
        return merge(piece, self.ranks) if whole is None else [whole]

    def encode(self, column: pa.Array) -> pa.ListArray:
        ids, starts = self.block_ids(*pieces.code_points(column))
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.astype(np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens, starts = [*map(self.tokens.__getitem__, ids.flatten().tolist())], _starts(ids)
        return pa.array([b"".join(tokens[a:b]) for a, b in zip(starts, starts[1:])], pa.binary())


def _starts(ids: pa.ListArray) -> list[int]:
    return [0, *np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()]


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def encode_batches(batches: Iterator[pa.RecordBatch], path: str, text: str = "text", ids: str = "ids") -> Iterator[pa.RecordBatch]:
    """Replace the text column of each batch by the list of its ids, in blocks of bounded size."""
    for batch in batches:
        for block in pieces.blocks(batch, text, 4 * pieces.BLOCK_BYTES):
            yield block.set_column(block.schema.get_field_index(text), ids, codec(path).encode(block.column(text)))


def decode_batches(batches: Iterator[pa.RecordBatch], path: str, ids: str = "ids", to: str = "bytes") -> Iterator[pa.RecordBatch]:
    """Append the bytes that the ids stand for. A null list is empty."""
    for batch in batches:
        yield batch.append_column(to, codec(path).decode(batch.column(ids)))


def encode(df: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """`df` with its text column replaced by the array of token ids. All other columns stay."""
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" if f.name != text else f"`{ids}` array<int>" for f in df.schema)
    return df.mapInArrow(lambda batches: encode_batches(batches, path, text, ids), schema)


def decode(df: DataFrame, path: str, ids: str = "ids", to: str = "bytes") -> DataFrame:
    """`df` with a column of the bytes that its ids stand for."""
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(lambda batches: decode_batches(batches, path, ids, to), f"{schema}, `{to}` binary")
