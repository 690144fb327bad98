"""Groups of close similarity hashes against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash

from flagstone.llm import similar_hashes


def expected_hash(text: str | None) -> int:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        text = text.replace(space, " ")
    words = [w for w in text.split(" ") if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_groups(hashes: list[int], radius: int = 2) -> list[int]:
    """Smallest place that links lead to, for each hash."""
    roots = [*range(len(hashes))]
    for i in range(len(hashes)):
        for j in range(i):
            if (hashes[i] ^ hashes[j]).bit_count() <= radius and roots[i] != roots[j]:
                low, high = sorted((roots[i], roots[j]))
                roots = [low if r == high else r for r in roots]
    return roots


def test_documents_are_grouped_by_their_hashes(docs, nothing, texts):
    hashes = [*map(expected_hash, texts)]
    rows = {r["doc_id"]: r for r in similar_hashes.groups(docs).collect()}
    assert [rows[i]["hash"] % (1 << 64) for i in range(len(texts))] == hashes
    assert [rows[i]["group_id"] for i in range(len(texts))] == expected_groups(hashes)
    assert similar_hashes.groups(nothing).count() == 0


@pytest.mark.parametrize(("shard", "lookups"), [(1 << 15, 1 << 12), (40, 7)])
def test_links_join_what_lies_within_the_radius(spark, shard, lookups):
    # Random hashes, a chain of single changes, and a crowd around one hash.
    rng = random.Random(5)
    hashes = [0, *(rng.getrandbits(64) for _ in range(150))]
    hashes += [hashes[1] ^ ((1 << k) - 1) for k in range(0, 60, 2)]
    hashes += [hashes[2] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(20)) for _ in range(300)]
    hashes = [*dict.fromkeys(hashes)]
    signed = [h - (1 << 64) if h >> 63 else h for h in hashes]
    place = {h: i for i, h in enumerate(signed)}
    found = similar_hashes.links(spark.createDataFrame([(h,) for h in signed], "hash bigint"), shard_size=shard, lookups=lookups)
    roots = [*range(len(hashes))]
    for a, b in found.collect():
        assert (a ^ b) != 0
        low, high = sorted((roots[place[a]], roots[place[b]]))
        roots = [low if r == high else r for r in roots]
    assert roots == expected_groups(hashes)
