"""Groups of near-duplicate texts by weighted minwise hashing with darts.

A text is the set of its five-word shingles. Every element owns a region as
high as its weight, at which darts are thrown by hashing; the region is opened
from low ranks up, only as far as a text of that total weight needs. Each dart
hits one coordinate of the signature, and the lowest-ranked dart of a coordinate
is kept. Two texts agree in a coordinate with a probability of their weighted
Jaccard similarity. Texts that agree in all coordinates of a band are compared
exactly with the most central texts of that band's group, which joins the obvious
copies into classes. What is left in different classes of a group is compared in
full, in blocks that are dealt out over all tasks: the shingles that two texts share
are counted for a whole block at once, by a matrix product.

Texts of one to four words have themselves as their only shingle. Null or blank
texts are alike to nothing. Texts with the same shingles are one before any
comparison, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagstone.llm import pieces
from flagstone.llm.arrow import checkpointed, free_name, give_back_memory, text_udf

WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 16, 4
#: Texts of each bucket that all its others are compared with first.
CENTRES = 3
#: Shingles on each side of a block of comparisons, about; each text counts as TEXT_COST more.
BLOCK = 1 << 17
TEXT_COST = 128
#: Different shingles of a block that are counted at once.
COLUMNS = 4096
LOWEST_STRIPE = -6


def shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, and the text of each; sorted by text, then hash."""
    points, starts = pieces.code_points(texts)
    begin, end = pieces.words(points, starts)
    owner = np.searchsorted(starts, begin, side="right") - 1
    hashes = pieces.span_hashes(points, begin, end)
    last = np.searchsorted(owner, owner, side="right")
    at = np.arange(len(owner))
    whole = (at + words <= last) | (np.append(-1, owner[:-1]) != owner)
    found = pieces.span_hashes(hashes, at[whole], np.minimum(at[whole] + words, last[whole]))
    order = np.lexsort((found, owner[whole]))
    found, owner = found[order], owner[whole][order]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[fresh], owner[fresh]


@lru_cache(maxsize=64)
def _dart_counts(area: float) -> np.ndarray:
    """Chances of at most 0, 1, 2, ... darts in a region of that area (Poisson)."""
    n = np.arange(int(area + 12 * area**0.5 + 12))
    return np.cumsum(np.exp(n * np.log(area) - area - np.append(0, np.cumsum(np.log(n[1:])))))


def _unit(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)) * 2.0**-53


def signatures(elements: np.ndarray, owner: np.ndarray, weights: np.ndarray, rows: int, size: int) -> np.ndarray:
    """Signature of each weighted set, a row of `size` dart hashes; 0 where no dart fell.

    elements, owner and weights (above 0) list the members of all sets.
    """
    total = np.bincount(owner, weights, rows)
    top = np.ceil(np.log2(size * (np.log(size) + 5) / np.maximum(total, 1e-9)))
    cells = np.ceil(weights).astype(np.int64)
    member = np.repeat(np.arange(len(elements)), cells)
    level = np.arange(len(member)) - np.repeat(np.cumsum(cells) - cells, cells)
    cell, room, owner = pieces.mix(elements[member] + pieces.mix(level)), weights[member] - level, owner[member]
    slots, ranks, darts = [], [], []
    stripe = LOWEST_STRIPE
    while len(cell):
        low = 0.0 if stripe == LOWEST_STRIPE else 2.0 ** (stripe - 1)
        high = 2.0**stripe
        keyed = pieces.mix(cell + np.uint64(1000 + stripe))
        count = np.searchsorted(_dart_counts(high - low), _unit(keyed))
        hit = np.repeat(np.flatnonzero(count), count[count > 0])
        number = np.arange(len(hit)) - np.repeat(np.cumsum(count[count > 0]) - count[count > 0], count[count > 0])
        dart = pieces.mix(keyed[hit] + pieces.mix(number + 1))
        inside = _unit(pieces.mix(dart + np.uint64(1))) < room[hit]
        dart, hit = dart[inside], hit[inside]
        slots.append(owner[hit] * size + (dart % np.uint64(size)).astype(np.int64))
        ranks.append(low + (high - low) * _unit(pieces.mix(dart + np.uint64(2))))
        darts.append(dart)
        open_ = top[owner] > stripe
        cell, room, owner, stripe = cell[open_], room[open_], owner[open_], stripe + 1
    slot, rank, dart = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (slots, ranks, darts))
    order = np.argsort(-rank)
    found = np.zeros(rows * size, np.uint64)
    found[slot[order]] = dart[order]  # of equal places the last, lowest rank stays
    return found.reshape(rows, size)


def marks(texts: pa.Array) -> pa.StructArray:
    """Hash of each text's shingle set, and one for each band of its signature; nulls without words."""
    found, owner = shingles(texts)
    rows = len(texts)
    counts = np.bincount(owner, minlength=rows)
    edges = np.append(0, np.cumsum(counts))
    same = pieces.span_hashes(found, edges[:-1], edges[1:]).view(np.int64)
    signature = signatures(found, owner, np.ones(len(found)), rows, BANDS * BAND_ROWS).ravel()
    at = np.arange(0, len(signature), BAND_ROWS)
    bands = pieces.mix(pieces.span_hashes(signature, at, at + BAND_ROWS) + (at // BAND_ROWS % BANDS).astype(np.uint64)).view(np.int64)
    blank = counts == 0
    lists = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * BANDS), pa.array(bands))
    return pa.StructArray.from_arrays([pa.array(same, mask=blank), lists], ["same", "bands"])


def shingle_lists(texts: pa.Array) -> pa.ListArray:
    found, owner = shingles(texts)
    edges = np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(found.astype(np.uint32).view(np.int32)))


def components(links: DataFrame) -> DataFrame:
    """Smallest node of the connected component of each linked node, from links (a, b): node, root.

    Each pass links every node to the smallest of its neighbours, first for larger neighbours and then
    for smaller ones, until nothing changes.
    """
    state = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before, now = None, state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        near = links.join(least, "a")
        links = near.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        links = checkpointed(links.distinct())
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _row() -> Column:
    """Key of a row of documents, equal only for rows with the same id and text; rows without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"))


def _shared(columns: np.ndarray, owner: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Number of shingles that each text of the left side shares with each one of the right.

    columns and owner: number of each shingle and its text; left: whether a text is on the left.
    """
    place = np.where(left, np.cumsum(left), np.cumsum(~left)) - 1
    on_left = left[owner]
    total = np.zeros((left.sum(), (~left).sum()), np.float32)
    both = np.intersect1d(columns[on_left], columns[~on_left])
    for start in range(0, len(both), COLUMNS):
        some = both[start : start + COLUMNS]
        at = np.minimum(np.searchsorted(some, columns), len(some) - 1)
        sides = []
        for side, rows in ((on_left, total.shape[0]), (~on_left, total.shape[1])):
            hit = side & (some[at] == columns)
            table = np.zeros((rows, len(some)), np.float32)
            table[place[owner[hit]], at[hit]] = 1
            sides.append(table)
        total += sides[0] @ sides[1].T
    return total


def _alike(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the sides of each block, of different classes; rows arrive ordered by block."""

    def settle(block: pa.Table) -> pa.RecordBatch:
        left, same, root = (block[c].to_numpy() for c in ("left", "same", "root"))
        lists = block["s"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        both = _shared(lists.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes), left).astype(np.float64)
        enough = both >= similarity * (sizes[left][:, None] + sizes[~left] - both)
        a, b = np.nonzero(enough & (root[left][:, None] != root[~left]))
        a, b = same[left][a], same[~left][b]
        return pa.RecordBatch.from_pydict({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*waiting, batch])
            place = np.stack([table[c].to_numpy() for c in ("band", "i", "j")])
            edges = np.append(0, np.flatnonzero((place[:, 1:] != place[:, :-1]).any(0)) + 1)
            for start, stop in zip(edges, edges[1:]):
                yield settle(table.slice(start, stop - start))
            waiting = table.slice(edges[-1]).to_batches()
        if waiting:
            yield settle(pa.Table.from_batches(waiting))
        give_back_memory()

    return run


def _remaining(members: DataFrame, listed: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between texts in one bucket but in different classes.

    All texts of a bucket meet those outside its largest class, in blocks of bounded size.
    """
    known = listed.select("same", (F.size("s") + TEXT_COST).alias("cost")).join(roots, "same", "left").withColumn("root", F.coalesce("root", "same"))
    members = checkpointed(members.where(F.col("n") > CENTRES + 1).select("band", "same").join(known, "same"))
    sizes = members.groupBy("band", "root").agg(F.sum("cost").alias("cost"))
    sizes = sizes.groupBy("band").agg(F.sum("cost").alias("cost"), F.max(F.struct("cost", "root")).alias("largest"))
    blocks = lambda cost: F.ceil(cost / BLOCK).cast("int")
    sizes = sizes.where("cost > largest.cost").select("band", F.col("largest.root").alias("main"), blocks(F.col("cost")).alias("high"), blocks(F.col("cost") - F.col("largest.cost")).alias("wide"))
    dealt = members.drop("cost").join(sizes, "band").join(listed, "same")
    place = lambda count: F.pmod(F.xxhash64("same"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = dealt.where("root <> main").select("band", every("high").alias("i"), place(F.col("wide")).alias("j"), F.lit(True).alias("left"), "same", "root", "s")
    right = dealt.select("band", place(F.col("high")).alias("i"), every("wide").alias("j"), F.lit(False).alias("left"), "same", "root", "s")
    met = left.unionByName(right).repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
    return met.mapInArrow(_alike(similarity), "a bigint, b bigint").distinct()


def _shingles_of(docs: DataFrame, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """same and s, the shingles, of the wanted shingle sets."""
    texts = docs.select(_row().alias("row"), "text").join(sets.select("same", "row").join(wanted, "same", "left_semi"), "row")
    listed = texts.select("same", text_udf(shingle_lists, "array<int>")("text").alias("s"))
    return checkpointed(listed.groupBy("same").agg(F.first("s").alias("s")))


def _links(listed: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) of shingle sets that have at least the similarity."""
    near = pairs.join(listed.select(F.col("same").alias("b"), F.col("s").alias("t")), "b").join(listed.withColumnRenamed("same", "a"), "a")
    both = F.size(F.array_intersect("s", "t"))
    return checkpointed(near.where(both >= similarity * (F.size("s") + F.size("t") - both)).select("a", "b"))


def _grouped(docs: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Row key, id and shingle set of all docs; and the class of each shingle set: same, root."""
    marked = docs.select(_row().alias("row"), text_udf(marks, "same bigint, bands array<bigint>")("text").alias("m"))
    marked = checkpointed(marked.select("row", "m.*"))
    sets = marked.where("same is not null").groupBy("same").agg(F.min("row").alias("row"), F.first("bands").alias("bands"))
    sets = checkpointed(sets)
    banded = sets.select("same", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = checkpointed(banded.join(shared, "band"))
    weight = members.groupBy("same").agg(F.sum("n").alias("weight"))  # the central text of a group is in its largest buckets
    weighted = members.select("band", "same").join(weight, "same")
    order = Window.partitionBy("band").orderBy(F.desc("weight"), "same")
    centres = weighted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= CENTRES).select("band", F.col("same").alias("centre"))
    pairs = members.join(centres, "band").where("same <> centre")
    pairs = checkpointed(pairs.select(F.greatest("same", "centre").alias("a"), F.least("same", "centre").alias("b")).distinct())
    listed = _shingles_of(docs, sets, members.select("same").distinct())
    links = _links(listed, pairs, similarity)
    roots = components(links).withColumnRenamed("node", "same")
    rest = checkpointed(_remaining(members, listed, roots, similarity))
    if not rest.isEmpty():
        roots = components(links.unionByName(rest)).withColumnRenamed("node", "same")
    return marked.select("row", "same"), sets.select("same").join(roots, "same", "left").select("same", F.coalesce("root", "same").alias("root"))


def classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id, the smallest doc_id of its near-duplicates, for every row of docs (doc_id, text)."""
    rows, roots = _grouped(docs, similarity)
    rows = rows.select("row.doc_id", "same").join(roots, "same", "left")
    smallest = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rows.join(smallest, "root", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def without_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`docs` with one row of each class, that of the smallest id. Texts without words all stay."""
    rows, roots = _grouped(docs, similarity)
    rows = rows.where("same is not null").groupBy("row", "same").agg(F.count("*").alias("n")).join(roots, "same")
    first = rows.groupBy("root").agg(F.min("row").alias("first"))
    rows = rows.join(first, "root").select("row", (F.col("row") == F.col("first")).alias("kept"), "n")
    rows = checkpointed(rows.where("n > 1 or not kept"))
    key = free_name(docs, "_row")
    keyed = docs.withColumn(key, _row())
    others = keyed.join(rows.select(F.col("row").alias(key)), key, "left_anti")
    repeated = keyed.join(rows.where("kept").select(F.col("row").alias(key)), key, "left_semi").dropDuplicates([key])
    return others.unionByName(repeated).select(docs.columns)
