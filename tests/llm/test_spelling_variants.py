"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from flagstone.llm import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    rows = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None)
    return rows


def test_words_are_counted_by_their_letters(docs, nothing, texts):
    want = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            want["".join(c.lower() if "A" <= c <= "Z" else c for c in run)] += 1
    assert dict(spelling_variants.word_counts(docs).collect()) == want
    assert spelling_variants.variants(spelling_variants.word_counts(nothing)).count() == 0


@pytest.mark.parametrize(("cell", "part"), [(1 << 14, 1 << 16), (20, 15)])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, cell, part):
    monkeypatch.setattr(spelling_variants.near_pairs, "__defaults__", (cell, part))
    rng = random.Random(3)
    words = {"".join(rng.choices("abcé", k=rng.randint(5, 7))): rng.randint(1, 60) for _ in range(500)}
    words |= {"aaaaa": 9, "bbbbbb": 4, "abcde" * 300: 8, "abcde" * 299 + "abcd": 3, "Ünder": 3, "ünder": 7, "abcd": 99}
    words |= {"q" * 8 + "z" * i + "q" * (9 - i): 3 * 2**i for i in range(9)}  # a long way to the root
    found = spelling_variants.variants(spark.createDataFrame([*words.items()], "word string, n bigint"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected(words)
