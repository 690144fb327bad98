"""Encoding, token shards and packing against the tokenizer libraries."""

from __future__ import annotations

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from flagstone.llm import byte_bpe, packing, wavelet

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def library(path: str) -> Tokenizer:
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    return found


def test_byte_bpe_equals_the_library_and_round_trips(docs, nothing, texts, tokenizers):
    path = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    known = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == {i: known.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert all(bytes(r["bytes"]).decode() == (texts[r["doc_id"]] or "") and r["score"] for r in rows)
    assert byte_bpe.encode(nothing, path).count() == 0


def test_shards_hold_all_ids_in_order(spark, docs, nothing, texts, tokenizers, scratch):
    path = f"{tokenizers}/word_bpe_49k.json"
    wavelet.write(docs, f"{scratch}/shards", path, 1)
    start = 0
    for row, text in zip(wavelet.read(spark, f"{scratch}/shards").orderBy("doc_id").collect(), texts, strict=True):
        size = len(library(path).encode(text or "", add_special_tokens=False).ids) + 1
        assert (row["start"], row["n_tokens"]) == (start, size)
        start += size
    wavelet.write(nothing, f"{scratch}/none", path, 1)
    assert wavelet.read(spark, f"{scratch}/none").count() == 0


def test_wavelet_matrix_answers_without_unpacking():
    ids = np.random.default_rng(1).integers(0, 900, 2000).astype(np.uint32)
    matrix = wavelet.WaveletMatrix(len(ids), *wavelet.WaveletMatrix.planes_of(ids))
    assert (matrix.unpack() == ids).all() and all(matrix.access(i) == ids[i] for i in range(0, 2000, 61))
    assert matrix.count(7, 10, 1500) == (ids[10:1500] == 7).sum() and matrix.locate(7) == np.flatnonzero(ids == 7).tolist()
    assert matrix.count(5000) == 0


def test_packing_keeps_every_token_once(docs, nothing, texts, tokenizers):
    path, capacity = f"{tokenizers}/byte_bpe_50k.json", 64
    rows = packing.packed_documents(docs, path, capacity, 0).orderBy("doc_id", "piece").collect()
    sizes, filled = {}, {}
    for r in rows:
        assert r["start"] == sizes.get(r["doc_id"], 0) and (r["piece"] == 0 or r["length"] == capacity)
        sizes[r["doc_id"]] = r["start"] + r["length"]
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sizes == {i: len(library(path).encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    for parts in filled.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(filled) <= sum(sizes.values()) / capacity + 2
    assert packing.packed_documents(nothing, path, capacity, 0).count() == 0


def test_plan_pairs_large_items():
    runs = packing.plan({6: 2, 4: 2, 5: 3, 2: 1}, 10)
    assert max(first for _, _, first, _, _ in runs) == 3  # 6+4, 6+4, 5+5, 5+2
