"""Groups words with their misspellings: words that one inserted, deleted or replaced letter makes equal.

Such words have nearly the same letters: their letter counts differ by at most two in
all. So the words of a length stand in a k-d tree over their letter counts, and a word
searches the trees of its own length and of the next one. A branch is left out if the box
around its words is more than the allowed difference away. The order of the letters is
compared only for what remains.

The upper levels of the trees are cut in Spark: cells of words with the same few
letters go to different tasks, and a word visits the cells that one edit can lead to.

A letter's count enters as two bits, for one and for two or more, and letters share
places beyond 32. This can bring words closer together but never further apart, so no
pair is lost.

Words are runs of letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.
Null texts have none.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.llm import pieces
from flagstone.llm.arrow import checkpointed

LETTERS = 5
OCCURRENCES = 3
#: A form occurs at least so many times as often as its misspelling.
MORE_OFTEN = 2
#: Words of a length in one cell, about, and in one part of a crowded cell.
CELL, PART = 1 << 14, 1 << 16
LEAF = 16
WORDS_HELD = 300_000
VISITS_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 18

#: Latin-1 to lower-case words separated by spaces.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n, its occurrences in the texts of docs (text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def full() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": [w.decode("latin-1") for w in held], "n": pa.array(held.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                held.update((text.as_py() or "").encode("latin-1", "replace").translate(_WORD_BYTES).split())
                if len(held) > WORDS_HELD:
                    yield full()
                    held.clear()
        if held:
            yield full()

    counted = docs.select("text").mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def letter_bits(words: np.ndarray) -> np.ndarray:
    """Letter counts of words of one length, a row of Latin-1 codes each: bit 2i for a letter, bit 2i + 1 for another of it."""
    once, twice = np.zeros(len(words), np.uint64), np.zeros(len(words), np.uint64)
    for column in words.T:
        letter = np.uint64(1) << (2 * (column & 31).astype(np.uint64))
        twice |= once & letter
        once |= letter
    return once | twice << np.uint64(1)


def _codes(words: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8).reshape(-1, length)


class LetterTree:
    """K-d tree over letter counts. A node is a range of `order` with the box around its words."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.order = bits, np.arange(len(bits))
        nodes: list[list[int]] = []
        stack = [(0, len(bits), -1)]
        while stack:
            start, stop, parent = stack.pop()
            mine = bits[self.order[start:stop]]
            low, high = int(np.bitwise_and.reduce(mine)), int(np.bitwise_or.reduce(mine))
            if parent >= 0:
                nodes[parent][4 if nodes[parent][4] < 0 else 5] = len(nodes)
            nodes.append([low, high, start, stop, -1, -1])
            if stop - start <= LEAF or low == high:
                continue
            differs = [b for b in range(64) if (low ^ high) >> b & 1]
            sets = mine[:: max(1, len(mine) // 512)][:, None] >> np.array(differs, np.uint64) & np.uint64(1)
            bit = np.uint64(differs[int(np.abs(sets.mean(0) - 0.5).argmin())])
            upper = (mine >> bit & np.uint64(1)).astype(bool)
            part = self.order[start:stop]
            self.order[start:stop] = np.concatenate([part[~upper], part[upper]])
            middle = stop - int(upper.sum())
            stack += [(start, middle, len(nodes) - 1), (middle, stop, len(nodes) - 1)]
        columns = [*zip(*nodes)] or [()] * 6
        self.low, self.high = (np.array(c, np.uint64) for c in columns[:2])
        self.start, self.stop, self.left, self.right = (np.array(c, np.int64) for c in columns[2:])

    def near(self, asked: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (place in `asked`, place in the tree) whose letter counts differ by at most `most`, some at a time."""
        stack = [(np.arange(len(asked)), np.zeros(len(asked), np.int64))] if len(self.low) else []
        while stack:
            mine, node = stack.pop()
            if len(mine) > VISITS_AT_ONCE:
                stack.append((mine[VISITS_AT_ONCE:], node[VISITS_AT_ONCE:]))
                mine, node = mine[:VISITS_AT_ONCE], node[:VISITS_AT_ONCE]
            wanted = asked[mine]
            outside = np.bitwise_count(self.low[node] & ~wanted) + np.bitwise_count(wanted & ~self.high[node])
            mine, node = mine[outside <= most], node[outside <= most]
            leaf = self.left[node] < 0
            counts = (self.stop - self.start)[node[leaf]]
            places, ends = mine[leaf], np.cumsum(counts)
            at = 0
            while at < len(places):  # leaves of words with the same letters may be large
                to = max(at + 1, int(np.searchsorted(ends, ends[at] - counts[at] + PAIRS_AT_ONCE, side="right")))
                a = np.repeat(places[at:to], counts[at:to])
                b = self.order[pieces.gather(self.start[node[leaf][at:to]], counts[at:to])]
                close = np.bitwise_count(asked[a] ^ self.bits[b]) <= most
                yield a[close], b[close]
                at = to
            mine, node = mine[~leaf], node[~leaf]
            if len(mine):
                stack.append((np.append(mine, mine), np.append(self.left[node], self.right[node])))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of codes differ by one replaced letter or, if b is longer by one, by one inserted letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    size = a.shape[1]
    ahead, behind = a != b[:, :size], a != b[:, 1:]
    first = np.where(ahead.any(1), ahead.argmax(1), size)  # equal up to there
    last = np.where(behind.any(1), size - behind[:, ::-1].argmax(1), 0)  # equal from there, one place on
    return last <= first


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each cell, both ways round; rows arrive ordered by cell."""

    def settle(table: pa.Table) -> Iterator[pa.RecordBatch]:
        length = table["length"][0].as_py()
        table = table.combine_chunks()
        own = table.filter(table["stands"])
        codes = _codes(own["word"], length)
        tree = LetterTree(letter_bits(codes))
        sizes = pc.utf8_length(table["word"]).to_numpy()
        for size, most in ((length, 2), (length - 1, 1)):
            asked = table.filter(pa.array(sizes == size))
            if not len(asked):
                continue
            theirs = _codes(asked["word"], size)
            for a, b in tree.near(letter_bits(theirs), most):
                for at in range(0, len(a), max(1, (1 << 24) // length)):
                    x, y = a[at : at + max(1, (1 << 24) // length)], b[at : at + max(1, (1 << 24) // length)]
                    near = one_edit(theirs[x], codes[y])
                    left, right = asked.take(pa.array(x[near])), own.take(pa.array(y[near]))
                    names = ["word", "near", "near_n"]
                    if len(left):
                        yield from pa.table([left["word"], right["word"], right["n"]], names).to_batches()
                    if len(left) and size < length:
                        yield from pa.table([right["word"], left["word"], left["n"]], names).to_batches()

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("length", "cell", "part")], 1)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        for start, stop in zip(edges, edges[1:]):
            if stop > start:
                key = keys[start].tolist()
                if waiting and key != here:
                    yield from settle(pa.Table.from_batches(waiting))
                    waiting = []
                waiting.append(batch.slice(start, stop - start))
                here = key
    if waiting:
        yield from settle(pa.Table.from_batches(waiting))


def _cuts(words: DataFrame, size: int) -> dict[int, list[int]]:
    """For each length with more than `size` words, the letter bits that cut its words into cells most evenly."""

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.utf8_length(batch.column("word")).to_numpy()
            for length in np.unique(lengths).tolist():
                bits = letter_bits(_codes(batch.column("word").filter(pa.array(lengths == length)), length))
                counts = [int((bits >> np.uint64(b) & np.uint64(1)).sum()) for b in range(64)]
                yield pa.RecordBatch.from_pydict({"length": pa.array([length], pa.int32()), "n": [len(bits)], "sets": [counts]})

    counted = words.select("word").mapInArrow(shares, "length int, n bigint, sets array<bigint>")
    sums = [F.sum(F.col("sets")[b]).alias(f"s{b}") for b in range(64)]
    many = counted.groupBy("length").agg(F.sum("n").alias("n"), *sums).where(F.col("n") > size)
    cuts = {}
    for r in many.collect():
        order = sorted(range(64), key=lambda b: abs(r[f"s{b}"] / r["n"] - 0.5))
        cuts[r["length"]] = order[: int(np.ceil(np.log2(r["n"] / size)))]
    return cuts


def _visits(cuts: dict[int, list[int]]):
    """Each word with every cell where it stands or that one edit can lead to from its own."""

    def reached(bits: np.ndarray, cut: list[int], longer: bool) -> tuple[np.ndarray, np.ndarray]:
        """Places in `bits` and the cells they reach, their own first."""
        has = lambda b: (bits >> np.uint64(b) & np.uint64(1)).astype(bool)
        every = np.arange(len(bits))
        home = sum((has(b).astype(np.int64) << i for i, b in enumerate(cut)), np.zeros(len(bits), np.int64))
        # One more of a letter sets its second bit only if the first is set; one less clears the first only if the second is not.
        up = [(every[~has(b) & (has(b - 1) if b % 2 else True)], 1 << i) for i, b in enumerate(cut)]
        down = [] if longer else [(every[has(b) & (True if b % 2 else ~has(b + 1))], 1 << i) for i, b in enumerate(cut)]
        moves = [(every, 0), *up, *((p, -x) for p, x in down)]
        moves += [(np.intersect1d(p, q, assume_unique=True), x - y) for p, x in up for q, y in down]
        return np.concatenate([p for p, _ in moves]), np.concatenate([home[p] + x for p, x in moves])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.utf8_length(batch.column("word")).to_numpy()
            for size in np.unique(lengths).tolist():
                mine = batch.filter(pa.array(lengths == size))
                bits = letter_bits(_codes(mine.column("word"), size))
                for length in (size, size + 1):
                    place, cell = reached(bits, cuts.get(length, []), length > size)
                    stands = np.zeros(len(place), bool)
                    stands[: len(bits)] = length == size
                    rows = mine.take(pa.array(place))
                    yield pa.RecordBatch.from_pydict({
                        "length": pa.array(np.full(len(place), length, np.int32)), "cell": pa.array(cell), "stands": pa.array(stands), "word": rows.column("word"), "n": rows.column("n"),
                    })

    return run


def near_pairs(words: DataFrame, cell: int = CELL, part: int = PART) -> DataFrame:
    """word, near, near_n: every word of words (word, n) with each word that one edit makes equal to it."""
    visits = words.mapInArrow(_visits(_cuts(words, cell)), "length int, cell bigint, stands boolean, word string, n bigint")
    visits = checkpointed(visits)
    standing = visits.where("stands").groupBy("length", "cell").agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))
    dealt = visits.join(standing, ["length", "cell"])  # nothing is found in cells where no word stands
    dealt = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    here = F.pmod(F.xxhash64("word"), "parts") == F.col("part")
    dealt = dealt.select("length", "cell", "part", (F.col("stands") & here).alias("stands"), "word", "n")
    return dealt.repartition("length", "cell", "part").sortWithinPartitions("length", "cell", "part").mapInArrow(_pairs, "word string, near string, near_n bigint")


def variants(counts: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES, more_often: int = MORE_OFTEN) -> DataFrame:
    """For each frequent word of counts (word, n): form, its most frequent near word if that is much more frequent; and root, the last form of forms.

    Columns: word, form, root, n, n_near (number of near words), form_n.
    """
    words = checkpointed(counts.where((F.length("word") >= letters) & (F.col("n") >= occurrences)))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left")
    often = -F.col("best.n") >= more_often * F.col("n")
    found = checkpointed(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("best.form")).alias("form"), F.when(often, -F.col("best.n")).alias("form_n")))
    steps = checkpointed(found.where("form is not null").select("word", F.col("form").alias("root")))
    while True:  # each pass doubles the distance that a word looks ahead
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = checkpointed(steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
