"""Small made-up documents, odd ones among them."""

from __future__ import annotations

import os
import random

import pytest

ODD = [None, "", " \n\t", "one", "a b c", "don't 12 3,5 É ß", "日本語 テスト", "x" * 3000, "ab " * 700]


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeilnorstu", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Odd texts, an exact copy, a near copy and a shared passage."""
    base = prose(1)
    return [*ODD, base, base, base.replace(" ", " new ", 1), prose(2) + " " + prose(3, 60), prose(4, 30) + " " + prose(3, 60), prose(5)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, f"mine {i}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string").repartition(3)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.where("false")


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
