"""Near-duplicate classes, repeated passages and fingerprints against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from flagstone.llm import fingerprints, near_duplicates, repeated_passages


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a or b else 1.0


def test_copies_and_near_copies_share_a_class(docs, nothing, texts):
    found = dict(near_duplicates.classes(docs).collect())
    sets = [*map(shingles, texts)]
    for i, mine in enumerate(sets):
        assert found[i] == min(j for j, other in enumerate(sets) if j == i or (mine and jaccard(mine, other) >= 0.8))
    kept = near_duplicates.without_copies(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {*found.values()}
    assert near_duplicates.classes(nothing).count() == 0


def test_pairs_in_a_large_group_of_templated_texts_are_found(spark):
    # 0.87 alike within a pair, 0.79 to all others.
    words = lambda name, n: " ".join(f"{name}x{k}" for k in range(n))
    rows = [(i, f"{words('page', 404)} {words(f'pair{i // 2}', 21)} {words(f'own{i}', 32)}") for i in range(600)]
    found = near_duplicates.classes(spark.createDataFrame(rows, "doc_id int, text string").repartition(8))
    assert {tuple(r) for r in found.collect()} == {(i, i - i % 2) for i in range(600)}


def test_one_row_stays_of_repeated_rows_and_of_copies_without_an_id(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, "g h i"), (None, "g h i"), (3, "k"), (4, None), (4, None)]
    kept = near_duplicates.without_copies(spark.createDataFrame(rows, "doc_id int, text string").repartition(3))
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[4], rows[6], rows[7], rows[8]])


def test_signatures_estimate_weighted_similarity():
    a, b = np.arange(1, 301, dtype=np.uint64), np.arange(101, 401, dtype=np.uint64)
    weights = np.concatenate([np.full(300, 2.0), np.full(300, 1.5)])
    found = near_duplicates.signatures(np.concatenate([a, b]), np.repeat([0, 1], 300), weights, 2, 2048)
    assert abs((found[0] == found[1]).mean() - 200 * 1.5 / (200 * 2 + 100 * 2 + 100 * 1.5)) < 0.05


def test_long_chain_of_links_is_one_component(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in near_duplicates.components(links).collect()} == {(i, 0) for i in range(41)}


def test_common_strings_are_dealt_out_by_longer_ones(docs, nothing, texts, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CONTEXTS_OF_GRAM", 1)
    test_repeated_strings_go_byte_by_byte(docs, nothing, texts)


def test_repeated_strings_go_byte_by_byte(docs, nothing, texts):
    size = repeated_passages.LENGTH
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    for r in repeated_passages.without_repeats(docs, "r").collect():
        mine = data[r["doc_id"]]
        gone = {j for i in range(len(mine) - size + 1) if seen[mine[i : i + size]] > 1 for j in range(i, i + size)}
        assert bytes(r["r"]["kept"]) == bytes(b for j, b in enumerate(mine) if j not in gone) and r["r"]["n_removed"] == len(gone)
        assert r["r"]["n_spans"] == sum(j - 1 not in gone for j in gone) and r["score"]
    assert repeated_passages.without_repeats(nothing).count() == 0


def test_fingerprints_estimate_likeness(docs, nothing, texts):
    rows = fingerprints.edited_likeness(docs).orderBy("doc_id").collect()
    for i, r in enumerate(rows):
        text, after = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        assert abs(r["near_edited"] - jaccard(shingles(text), shingles(text[: len(text) - half] + after[:half]))) < 0.12
        assert abs(r["near_next"] - jaccard(shingles(text), shingles(after))) < 0.12
    assert fingerprints.edited_likeness(nothing).count() == 0
