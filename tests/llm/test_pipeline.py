"""The steps from raw documents to sequences, each on what the one before kept."""

from __future__ import annotations

import random

import corpus_pipeline
import pyarrow as pa
import pyarrow.parquet as pq

from conftest import prose


def test_every_step_takes_effect(spark, scratch):
    # All texts are made up: prose, junk, copies, a shared passage and an address.
    rng = random.Random(1)
    texts = {i: prose(i, 150).capitalize() + "." for i in range(60)}
    texts |= {100 + i: " ".join(rng.choices(["#$%", "WIN!!!", "0000", "x"], k=60)) for i in range(60)}
    passage = prose(999, 60)
    texts[200], texts[201] = texts[3], texts[4].replace(" ", " new ", 1)
    texts[202], texts[203] = f"{prose(500)} {passage} {prose(501)}", f"{prose(502)} {passage} {prose(503)}"
    texts[204] = f"{prose(504)} write to ann.b@mail.example.com soon {prose(505)}"
    texts |= {300: None, 301: ""}
    names = ["_row", "_key", "_spans", "_repeats", "_found", "Score"]
    rows = [{"doc_id": i, "text": t, "n_chars": len(t or ""), **dict.fromkeys(names, str(i))} for i, t in texts.items()]
    pq.write_table(pa.Table.from_pylist(rows), f"{scratch}/documents.parquet")
    labels = [{"doc_id": i, "quality": int(i < 100), "toxic": 0} for i in [*range(50), *range(100, 150)]]
    pq.write_table(pa.Table.from_pylist(labels), f"{scratch}/labels.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, step in corpus_pipeline.STAGES:
        step(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
        if name != "packing":
            assert set(docs.columns) == {"doc_id", "text", "n_chars", *names}
            assert all(r[n] == str(i) for i, r in kept[name].items() for n in names)
    good = {*range(60), *range(200, 205)}
    assert good <= {*kept["quality"]} and not {*range(100, 160)} & {*kept["quality"]}
    assert {*kept["near_duplicates"]} & good == good - {200, 201}
    left = kept["repeated_passages"]
    assert passage not in left[202]["text"] and left[202]["text"].startswith(prose(500))
    assert passage not in left[203]["text"] and left[5]["text"] == texts[5]
    assert "<EMAIL>" in kept["personal_data"][204]["text"] and kept["personal_data"][5]["text"] == texts[5]
    assert {*kept["packing"]} == {*kept["personal_data"]}
    run = corpus_pipeline.run(spark, scratch)
    assert run.count() == docs.count() and run.agg({"length": "sum"}).first() == docs.agg({"length": "sum"}).first()
