"""Ranked search against scores worked out for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from flagstone.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(texts: dict[int, str | None], items: dict[int, str | None]) -> dict[int, list[tuple[int, int, int]]]:
    counts = {i: Counter(terms(t)) for i, t in texts.items() if terms(t)}
    total, length = len(counts), sum(c.total() for c in counts.values())
    found = {}
    for item, text in items.items():
        scores = []
        for i, mine in counts.items():
            m, score = 75 + 25 * mine.total() * total // length, 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(t in c for c in counts.values()) + 1)))
                score += weight * (10**9 * mine[t] // (1000 * mine[t] + 12 * m))
            scores.append((-score, i))
        found[item] = [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:20], 1) if score < 0]
    return found


@pytest.mark.parametrize("at_once", [200, 3])
def test_the_best_documents_are_found(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "CELLS", 1 << 14)
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdeé1", k=rng.randint(1, 6))) for _ in range(300)]
    text = lambda low, high: " ".join(vocabulary[min(int(rng.expovariate(0.03)), 299)] for _ in range(rng.randint(low, high)))
    texts = dict(enumerate([None, "", "?! -", "AB_c,ÉÉ 日本", *(text(1, 80) for _ in range(700))]))
    texts |= {800 + i: texts[9] for i in range(30)}  # ties
    items = {1: texts[9], 2: text(5, 5), 3: None, 4: "?", 5: "nowhere", 6: "ab ab É", **{10 + i: texts[20 + i] for i in range(6)}}
    docs = spark.createDataFrame([*texts.items()], "doc_id bigint, text string").repartition(3)
    found = lexical_search.search(docs, spark.createDataFrame([*items.items()], "item_id bigint, text string"))
    rows = {i: [] for i in items}
    for r in found.orderBy("item_id", "rank").collect():
        rows[r["item_id"]].append(tuple(r)[1:])
    assert rows == expected(texts, items)


def test_nothing_is_found_in_no_documents(spark, docs, nothing):
    items = spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    assert lexical_search.search(nothing, items).count() == 0
    assert lexical_search.search(docs, items.where("false")).count() == 0
