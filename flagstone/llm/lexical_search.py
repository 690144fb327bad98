"""Finds the documents that match a set of query texts best, by weighted common terms.

Documents are first cut down to the terms that some query has. A task then indexes
its documents some hundreds at a time. It deals the documents of each term's posting list
into blocks of similar ones and keeps a summary for every block: the highest
value that any of its documents reaches for each term. A query's score for the summary is a
bound on its scores in the block. Blocks are read from the highest bound down, and the
rest is left out once its bounds fall below the scores of the best documents found so
far. So the result is exact.

A term is a run of digits, letters and all characters beyond ASCII; only A-Z are
lower-cased. Null and blank texts have none, match nothing and are not counted, nor are
documents without an id. Rare terms weigh more, and repeats in one document count less
and less, the more so in long documents. All scores are whole numbers. Equal scores rank
by ascending doc_id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagstone.llm import pieces
from flagstone.llm.arrow import checkpointed

BEST = 20
#: Queries answered in one pass over the documents.
QUERIES_AT_ONCE = 200
#: Documents of a posting list in one block, about; lists up to the second size have no blocks and are always read.
BLOCK, SHORT = 64, 16
#: Documents times terms of one index.
CELLS = 1 << 22
#: A score's unit, weight of a document's length in percent, and how fast repeats of a term saturate.
UNIT, LENGTH_PERCENT, SATURATION = 1000, 25, 12
#: Parts that the results of all tasks are ranked in before they come together.
MERGES = 64

_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


def _matches(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (number of its terms), and those of the vocabulary with their counts, for documents with terms."""
    lists = pa.list_(pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in pieces.blocks(batch):
                keep, sizes, found, counts = [], [], [], []
                for i, text in enumerate(block.column("text")):
                    if mine := terms(text.as_py()):
                        known = Counter(map(vocabulary.get, mine))
                        known.pop(None, None)
                        keep.append(i)
                        sizes.append(len(mine))
                        found.append([*known])
                        counts.append([*known.values()])
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(keep, pa.int64())), pa.array(sizes, pa.int64()), pa.array(found, lists), pa.array(counts, lists)], ["doc_id", "n", "terms", "counts"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n bigint, terms array<int>, counts array<int>")


class BlockedIndex:
    """Posting lists of some documents in blocks of similar ones, with a summary for each block."""

    def __init__(self, values: np.ndarray):
        """values: a row for each document, with what every term adds to its score before the term's weight."""
        self.values = values
        rounded = (values + 15 >> 4).astype(np.uint16)  # never too low
        sketch = rounded.astype(np.float32) @ np.random.default_rng(0).standard_normal((values.shape[1], 32), np.float32)
        sketch /= np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-6)
        term, row = np.nonzero(values.T)
        edges = np.searchsorted(term, np.arange(values.shape[1] + 1))
        self.short: dict[int, np.ndarray] = {}
        self.of_term: dict[int, range] = {}
        self.blocks: list[np.ndarray] = []
        for t in np.flatnonzero(np.diff(edges)).tolist():
            rows = row[edges[t] : edges[t + 1]]
            if len(rows) <= SHORT:
                self.short[t] = rows
                continue
            nearest = (sketch[rows] @ sketch[rows[:: BLOCK]].T).argmax(1)
            order = np.argsort(nearest, kind="stable")
            cuts = np.flatnonzero(np.diff(nearest[order])) + 1
            first = len(self.blocks)
            self.blocks += np.split(rows[order], cuts)
            self.of_term[t] = range(first, len(self.blocks))
        self.summaries = np.array([rounded[b].max(0) for b in self.blocks], np.uint16).reshape(-1, values.shape[1])

    def search(self, asked: np.ndarray, weights: np.ndarray, least: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of documents, among them all of the best `count` with a score of at least `least`."""
        blocks = np.array([b for t in asked.tolist() for b in self.of_term.get(t, ())], np.int64)
        bounds = self.summaries[blocks[:, None], asked].astype(np.int64) @ weights * 16
        order = np.argsort(-bounds)
        blocks, bounds = blocks[order], bounds[order]
        seen = np.zeros(len(self.values), bool)
        rows, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

        def read(lists: list[np.ndarray]) -> None:
            nonlocal least
            hit = np.zeros(len(seen), bool)
            for rows_ in lists:
                hit[rows_] = True
            new = np.flatnonzero(hit & ~seen)
            seen[new] = True
            rows.append(new)
            scores.append(self.values[new[:, None], asked].astype(np.int64) @ weights)
            every = np.concatenate(scores)
            if len(every) >= count:
                least = max(least, int(np.partition(every, len(every) - count)[len(every) - count]))

        read([self.short[t] for t in asked.tolist() if t in self.short])
        at, step = 0, 4
        while at < len(blocks) and bounds[at] >= least:
            to = min(at + step, int(np.searchsorted(-bounds, -least, side="right")))
            read([self.blocks[b] for b in blocks[at:to].tolist()])
            at, step = to, 2 * step
        rows, scores = np.concatenate(rows), np.concatenate(scores)
        return rows[scores >= least], scores[scores >= least]


def _best(queries: list[tuple], weights: np.ndarray, total: int, length: int, count: int, kind: pa.DataType):
    """The best documents of each task for every query (id, terms, their counts)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]  # scores and ids
        size = max(BLOCK, CELLS // len(weights))
        for whole in batches:
            for batch in (whole.slice(at, size) for at in range(0, whole.num_rows, size)):
                lists = batch.column("terms")
                row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                times = batch.column("counts").flatten().to_numpy().astype(np.int64)
                long = 100 - LENGTH_PERCENT + LENGTH_PERCENT * batch.column("n").to_numpy() * total // length
                values = np.zeros((len(lists), len(weights)), np.int32)
                values[row, lists.flatten().to_numpy()] = UNIT**3 * times // (UNIT * times + SATURATION * long[row])
                index = BlockedIndex(values)
                ids = batch.column("doc_id").to_numpy()
                for i, (_, asked, repeats) in enumerate(queries):
                    scores, names = best[i]
                    least = int(scores[-1]) if len(scores) == count else 1
                    rows, new = index.search(asked, repeats * weights[asked], least, count)
                    if len(rows):
                        scores, names = np.append(scores, new), np.append(names, ids[rows])
                        order = np.lexsort((names, -scores))[:count]
                        best[i] = scores[order], names[order]
        found = [len(scores) for scores, _ in best]
        if sum(found):
            yield pa.RecordBatch.from_pydict({
                "item_id": pa.array([q[0] for q in queries], kind).take(pa.array(np.repeat(np.arange(len(queries)), found))),
                "doc_id": np.concatenate([names for _, names in best]),
                "score": np.concatenate([scores for scores, _ in best]),
            })

    return run


def _answers(docs: DataFrame, items: list[tuple], item_kind: str, count: int) -> DataFrame:
    """The best documents of each task for the items (id, text)."""
    asked = [(item_id, Counter(terms(text))) for item_id, text in items]
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, mine in asked for t in mine}))}
    docs = docs.where("doc_id is not null")
    matches = checkpointed(_matches(docs, vocabulary))
    total, length = matches.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the queries' terms
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    queries = [(i, np.array([vocabulary[t] for t in mine], np.int64), np.array([*mine.values()], np.int64)) for i, mine in asked if mine]
    kind = {"bigint": pa.int64(), "int": pa.int32()}.get(item_kind, pa.string())
    if not queries or not total:
        return matches.where("false").select(F.lit(None).cast(item_kind).alias("item_id"), F.col("doc_id").cast("bigint"), F.col("n").alias("score"))
    return matches.select(F.col("doc_id").cast("bigint"), "n", "terms", "counts").mapInArrow(_best(queries, weights, total, length, count, kind), f"item_id {item_kind}, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, count: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the best `count` documents of docs (doc_id, text) for each of items (item_id, text)."""
    items = items.select("item_id", "text").distinct()
    turns = max(1, math.ceil(items.count() / QUERIES_AT_ONCE))
    turn = F.pmod(F.xxhash64("item_id", "text"), F.lit(turns))
    kind = items.schema["item_id"].dataType.simpleString()
    found = [_answers(docs, [*map(tuple, items.where(turn == i).collect())], kind, count) for i in range(turns)]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    every = every.withColumn("part", F.spark_partition_id() % MERGES)
    for keys in (["item_id", "part"], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        every = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return every.select("item_id", "rank", "doc_id", "score")
