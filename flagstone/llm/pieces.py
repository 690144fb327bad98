"""Vectorised splitting of document blocks into words and pre-tokens.

A block is a few hundred whole documents held as one array of code points.
Character classes, piece boundaries and piece hashes are computed for the
whole block at once, so that per-piece Python work is only done for pieces
that a worker has not met before.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3
BLOCK_BYTES = 1 << 18
MULTIPLIER = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other."""
    classes = np.full(0x110000, OTHER, np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):  # surrogates are other
        every = "".join(map(chr, range(first, last)))
        for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
            for run in regex.finditer(pattern, every):
                classes[first + run.start() : first + run.end()] = kind
    return classes


def blocks(batch: pa.RecordBatch, text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about `size` bytes of text each; a longer text is a slice of its own."""
    lengths = pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in a row, and where each text starts (one more entry than texts; null is empty)."""
    texts = column.fill_null("").to_pylist()
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=starts[1:])
    return points, starts


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return table(MULTIPLIER), table(pow(MULTIPLIER, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTES = mix(np.arange(1, 257))


class Hashes:
    """64-bit hashes of stretches of an integer array; equal stretches have equal hashes anywhere."""

    def __init__(self, symbols: np.ndarray):
        size = 1 << max(16, int(len(symbols)).bit_length())
        powers, self.inverses = _powers(size)
        values = _BYTES[symbols] if symbols.dtype == np.uint8 else mix(symbols + np.uint64(1))
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(values * powers[: len(symbols)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the spans [start, end)."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))

    def runs(self, length: int) -> np.ndarray:
        """Cheaper hashes, of the run of `length` symbols at every place; not to be compared with `spans`."""
        found = self.sums[length:] - self.sums[:-length]
        found *= self.inverses[: len(found)]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0x94D049BB133111EB)
        return found


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return Hashes(symbols).spans(starts, ends)


def _contractions(points: np.ndarray, first: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apostrophes that start a piece and carry s, t, m, d, re, ve or ll; and the length after the apostrophe."""
    at = np.flatnonzero(first & (points == ord("'")))
    if not len(at):
        return at, at
    room = limit[at] - at
    one = np.where(room > 1, points[np.minimum(at + 1, len(points) - 1)], 0)
    two = np.where(room > 2, points[np.minimum(at + 2, len(points) - 1)], 0)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    keep = short | long
    return at[keep], np.where(short, 1, 2)[keep]


def pieces(points: np.ndarray, starts: np.ndarray, spaced: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every pre-token.

    spaced: the split of byte-level vocabularies, `'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+|
    ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+`, which covers every character. Otherwise white space
    belongs to no piece, every number character is a piece of its own and contractions may be upper case. Pieces never cross texts.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kinds = character_classes()[points]
    fresh = np.zeros(n + 1, bool)
    fresh[starts] = True
    cut = fresh.copy()
    cut[1:n] |= kinds[1:] != kinds[:-1]
    after_space = np.flatnonzero((kinds[1:] != SPACE) & (kinds[:-1] == SPACE) & ~fresh[1:n]) + 1
    if spaced:
        cut[after_space - 1] = True
        cut[after_space[points[after_space - 1] == 32]] = False
    else:
        cut[:n] |= kinds == NUMBER
    plain = points if spaced else np.where((points >= ord("A")) & (points <= ord("Z")), points + 32, points)
    apostrophes, length = _contractions(plain, cut[:n], np.repeat(starts[1:], np.diff(starts)))
    cut[apostrophes + 1] = False
    cut[apostrophes[length == 2] + 2] = False
    cut[apostrophes + 1 + length] = True
    edges = np.flatnonzero(cut)
    begin, end = edges[:-1], edges[1:]
    if not spaced:
        keep = kinds[begin] != SPACE
        begin, end = begin[keep], end[keep]
    return begin, end


def words(points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of characters other than white space; runs never cross texts."""
    n = len(points)
    solid = np.zeros(n + 1, bool)
    solid[:n] = character_classes()[points] != SPACE
    before = np.zeros(n + 1, bool)
    before[1:] = solid[:-1]
    before[starts] = False
    begin = np.flatnonzero(solid & ~before)
    stop = np.zeros(n + 1, bool)
    stop[1:] = solid[:-1] & ~solid[1:]
    stop[starts[1:]] |= np.concatenate([[False], solid[:n]])[starts[1:]]
    return begin, np.flatnonzero(stop)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each value's class, the classes' values, and an index of a member of each class."""
    codes, values = pd.factorize(hashes)
    first = np.zeros(len(values), np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return codes, values, first


def gather(offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices offset, offset + 1, ... for count entries each, one list after the other."""
    total = np.cumsum(counts)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(offsets - (total - counts), counts)


def spans(points: np.ndarray, begin: np.ndarray, end: np.ndarray) -> list[str]:
    """The texts of the spans [begin, end)."""
    stops = np.cumsum(end - begin).tolist()
    text = points[gather(begin, end - begin)].tobytes().decode("utf-32-le", "surrogatepass")
    return [text[a:b] for a, b in zip([0, *stops], stops)]
