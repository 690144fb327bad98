"""Token ids of whole document blocks, encoding each distinct pre-token once per worker."""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from flagstone.llm import pieces

CACHE_ENTRIES = 3_000_000


class PieceIds:
    """Ids of pre-tokens, kept between blocks. Emptied when full, so that memory stays bounded."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], spaced: bool, entries: int = CACHE_ENTRIES):
        self.encode, self.spaced, self.entries = encode, spaced, entries
        self.clear()

    def clear(self) -> None:
        self.keys, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.offsets = array("I"), array("q", [0])

    def __call__(self, points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start."""
        begin, end = pieces.pieces(points, starts, self.spaced)
        codes, values, first = pieces.distinct(pieces.span_hashes(points, begin, end))
        if len(self.keys) + len(values) > self.entries:
            self.clear()
        new = np.flatnonzero(~self._known(values))
        if len(new):
            self._add(values[new], pieces.spans(points, begin[first[new]], end[first[new]]))
        place = self.places[np.searchsorted(self.keys, values)][codes]
        offsets = np.asarray(self.offsets)  # a view, which must not outlive this call, as arrays in use can't grow
        counts = offsets[place + 1] - offsets[place]
        ids = np.asarray(self.ids)[pieces.gather(offsets[place], counts)]
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids, total[np.searchsorted(begin, starts)]

    def _known(self, values: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(values), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, values), len(self.keys) - 1)] == values

    def _add(self, values: np.ndarray, texts: list[str]) -> None:
        encoded = self.encode(texts)
        places = len(self.offsets) - 1 + np.arange(len(values), dtype=np.int32)
        self.ids.extend(chain.from_iterable(encoded))
        self.offsets.extend((self.offsets[-1] + np.cumsum([len(ids) for ids in encoded])).tolist())
        order = np.argsort(values)
        at = np.searchsorted(self.keys, values[order])
        self.keys = np.insert(self.keys, at, values[order])
        self.places = np.insert(self.places, at, places[order])


@lru_cache(maxsize=1)
def _unstable() -> np.ndarray:
    """Code points whose composed or lower-case form may change a text's split: they need the whole text."""
    odd = np.zeros(0x110000, bool)
    kinds = pieces.character_classes()
    for c in range(0x80, 0x110000):
        if 0xAC00 <= c < 0xD7A4 or 0x3400 <= c < 0x9FFF or 0x20000 <= c < 0x2F800 or 0xD800 <= c < 0xE000:
            continue
        low = chr(c).lower()
        odd[c] = len(low) > 1 or kinds[ord(low)] != kinds[c] or unicodedata.combining(chr(c)) or not unicodedata.is_normalized("NFC", chr(c))
    odd[0x1100:0x1200] = True
    return odd


@lru_cache(maxsize=4)
def _library(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(texts: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return encode


@lru_cache(maxsize=4)
def _piece_ids(path: str, spaced: bool) -> PieceIds:
    return PieceIds(_library(path), spaced)


def library_ids(column: pa.Array, path: str, spaced: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ids that the tokenizers library gives each text, and where each text's ids start.

    spaced: the vocabulary splits text into pre-tokens with their leading space and leaves characters
    alone. Otherwise it composes and lower-cases characters and drops white space; texts with characters
    for which that could move a split are encoded whole.
    """
    points, starts = pieces.code_points(column)
    ids, at = _piece_ids(path, spaced)(points, starts)
    if spaced or not (hit := _unstable()[points]).any():
        return ids, at
    odd = np.unique(np.searchsorted(starts, np.flatnonzero(hit), side="right") - 1)
    parts = [ids[a:b] for a, b in zip(at, at[1:])]
    for i in odd.tolist():
        parts[i] = np.array(_library(path)([column[i].as_py()])[0], np.uint32)
    return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
