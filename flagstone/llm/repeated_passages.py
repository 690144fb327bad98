"""Removal of byte strings of a fixed length that occur more than once in a corpus.

Every window of LENGTH bytes picks an anchor, the smallest hash among its
k-grams. Equal windows pick equal anchors at the same place, so windows only
have to be compared among those whose anchor occurs again. Consecutive windows
with one anchor form a context. Equal contexts are settled by counting. Of the
others one copy each is sorted as suffixes: a multikey quicksort on 8-byte
characters down to a shallow depth, after which blind tries order the groups that
still share a prefix. They skip what a group has in common and branch at the
first character that differs. Suffixes that end in one leaf are equal windows.
A k-gram with too many contexts for one sort, such as a common footer, has their
windows dealt out anew by longer k-grams, at last by the whole window.

Null texts are empty. Windows never cross texts. Two rows with the same id and
text are copies of each other like any other two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.llm import pieces
from flagstone.llm.arrow import checkpointed, free_name, text_or_empty, text_udf

LENGTH = 200
#: Lengths of k-grams, each for the contexts that are too many under the one before; the last is a whole window.
GRAMS = (32, 128, LENGTH)
SHALLOW = 4
CONTEXTS_AT_ONCE = 2000
#: Different contexts of one k-gram that are sorted together at most.
CONTEXTS_OF_GRAM = 2000
ANCHOR = "array<struct<gram:bigint, context:bigint, first:int, windows:int>>"


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as UTF-8, or binary values as they are, in a row, and where each starts."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    joined = b"".join(texts.fill_null(b"").to_pylist()) if pa.types.is_binary(texts.type) else "".join(texts.fill_null("").to_pylist()).encode()
    return np.frombuffer(joined, np.uint8), np.append(0, np.cumsum(sizes, dtype=np.int64))


def anchors(texts: pa.Array, size: int = GRAMS[0]) -> pa.ListArray:
    """For each text its anchors: hash of the k-gram, hash of the context, first window, number of windows."""
    data, starts = _bytes(texts)
    kind = pa.struct([("gram", pa.int64()), ("context", pa.int64()), ("first", pa.int32()), ("windows", pa.int32())])
    span = LENGTH - size + 1
    if len(data) < LENGTH:
        return pa.ListArray.from_arrays(pa.array(np.zeros(len(starts), np.int32)), pa.array([], kind))
    count = len(data) - size + 1
    hashes = pieces.Hashes(data)
    bits = np.uint64(int(len(data)).bit_length())
    low = hashes.runs(size)
    low >>= bits
    low <<= bits
    low |= np.arange(count, dtype=np.uint64)  # the leftmost of equals
    width = 1
    while width < span:
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    chosen = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))[: len(chosen)]
    valid = np.arange(len(chosen)) + LENGTH <= starts[owner + 1]
    fresh = valid.copy()
    fresh[1:] &= (chosen[1:] != chosen[:-1]) | ~valid[:-1] | (owner[1:] != owner[:-1])
    first = np.flatnonzero(fresh)
    total = np.append(0, np.cumsum(valid))
    windows = np.diff(np.append(total[first], total[-1]))
    anchor, row = chosen[first], owner[first]
    gram = hashes.spans(anchor, anchor + size)
    context = pieces.mix(hashes.spans(first, first + windows + LENGTH - 1) + (anchor - first).astype(np.uint64))
    columns = [gram.view(np.int64), context.view(np.int64), (first - starts[row]).astype(np.int32), windows.astype(np.int32)]
    edges = np.append(0, np.cumsum(np.bincount(row, minlength=len(texts)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(edges), pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(kind)))


def equal_strings(data: np.ndarray, places: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Which of the strings of LENGTH bytes at `places` equal another one of their group.

    Deep-shallow sorting of the strings, eight bytes at a time.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    depths = [*range(0, LENGTH - 7, 8)] + ([LENGTH - 8] if LENGTH % 8 else [])
    repeated = np.zeros(len(places), bool)

    def word(which: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(padded, 8)[places[which] + depth].copy().view(">u8").ravel().astype(np.uint64)

    def split(which: np.ndarray, group: np.ndarray, depth: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Sort each group by its next character; groups of one are done."""
        key = word(which, depth)
        order = np.lexsort((key, group))
        which, group, key = which[order], group[order], key[order]
        fresh = np.append(True, (group[1:] != group[:-1]) | (key[1:] != key[:-1]))
        number = np.cumsum(fresh) - 1
        many = np.bincount(number)[number] > 1
        return which[many], number[many]

    which, group = np.arange(len(places)), groups
    for depth in depths[:SHALLOW]:
        if len(which):
            which, group = split(which, group, depth)
    while len(which):
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        counts = np.diff(np.append(starts, len(group)))
        branch = np.full(len(starts), -1)  # the first character in which a group differs
        open_ = np.arange(len(starts))
        for depth in depths:
            member = pieces.gather(starts[open_], counts[open_])
            key = word(which[member], depth)
            edges = np.append(0, np.cumsum(counts[open_]))[:-1]
            differs = np.maximum.reduceat(key, edges) != np.minimum.reduceat(key, edges)
            branch[open_[differs]] = depth
            open_ = open_[~differs]
            if not len(open_):
                break
        at = np.repeat(branch, counts)
        repeated[which[at < 0]] = True
        keep = at >= 0
        which, group = split(which[keep], group[keep], at[keep]) if keep.any() else (which[:0], group[:0])
    return repeated


def _runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    gap = np.diff(places) > 1
    return places[np.append(True, gap)], places[np.append(gap, True)]


def _sorted_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of contexts that arrive ordered by gram, a few whole grams at a time."""

    def settle(table: pa.Table) -> pa.RecordBatch:
        size = table["windows"].to_numpy()
        data = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
        begin = np.append(0, np.cumsum(size + LENGTH - 1))[:-1]
        owner = np.repeat(np.arange(len(size)), size)
        places = pieces.gather(begin, size)
        hit = np.flatnonzero(equal_strings(data, places, np.unique(table["gram"].to_numpy(), return_inverse=True)[1][owner]) & (table["n"].to_numpy() == 1)[owner])
        if not len(hit):
            return pa.RecordBatch.from_pydict({"key": table["key"].combine_chunks().slice(0, 0), "start": pa.array([], pa.int32()), "stop": pa.array([], pa.int32())})
        start, last = _runs(places[hit])
        row = owner[np.searchsorted(places, start)]
        shift = table["first"].to_numpy()[row] - begin[row]
        return pa.RecordBatch.from_pydict({"key": table["key"].combine_chunks().take(pa.array(row)), "start": (start + shift).astype(np.int32), "stop": (last + shift + LENGTH).astype(np.int32)})

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= CONTEXTS_AT_ONCE:
            table = pa.Table.from_batches(waiting)
            gram = table["gram"].to_numpy()
            whole = int(np.searchsorted(gram, gram[-1]))
            for cut in _cuts(gram[:whole]):
                yield settle(table.slice(*cut))
            waiting = table.slice(whole).to_batches()
    if waiting:
        table = pa.Table.from_batches(waiting)
        for cut in _cuts(table["gram"].to_numpy()):
            yield settle(table.slice(*cut))


def _cuts(gram: np.ndarray) -> Iterator[tuple[int, int]]:
    """Offset and length of slices of whole grams with about CONTEXTS_AT_ONCE rows."""
    start = 0
    while start < len(gram):
        stop = int(np.searchsorted(gram, gram[min(start + CONTEXTS_AT_ONCE, len(gram)) - 1], side="right"))
        yield start, stop - start
        start = stop


def repeated_spans(docs: DataFrame, sizes: tuple[int, ...] = GRAMS) -> DataFrame:
    """key, start and stop of repeated stretches of docs (key, text), in bytes; they may overlap.

    sizes: lengths of k-grams to go by, one after the other.
    """
    size = sizes[0]
    found = docs.select("key", F.explode(text_udf(lambda texts: anchors(texts, size), ANCHOR)("text")).alias("a")).select("key", "a.*")
    grams = found.groupBy("gram").agg(F.count("*").alias("n"), (F.min("context") == F.max("context")).alias("alike")).where("n > 1").drop("n")
    again = checkpointed(found.join(grams, "gram"))
    alike = again.where("alike").select("key", "first", "windows")
    mixed = again.where("not alike")
    one = F.min(F.struct("key", "first", "windows")).alias("one")
    contexts = checkpointed(mixed.groupBy("gram", "context").agg(F.count("*").alias("n"), one).select("gram", "context", "n", "one.*"))
    copied = mixed.join(contexts.where("n > 1").select("gram", "context"), ["gram", "context"]).select("key", "first", "windows")

    def cut(contexts: DataFrame) -> DataFrame:
        """The contexts with their bytes."""
        asked = contexts.groupBy("key").agg(F.collect_list(F.struct("gram", "n", "first", "windows")).alias("asked"))
        data = F.encode("text", "UTF-8") if docs.schema["text"].dataType.typeName() == "string" else F.col("text")
        rows = docs.select("key", data.alias("data")).join(asked, "key").select("key", "data", F.explode("asked").alias("a"))
        return rows.select("a.gram", "a.n", "key", "a.first", "a.windows", F.substring("data", F.col("a.first") + 1, F.col("a.windows") + LENGTH - 1).alias("bytes"))

    whole = alike.unionByName(copied).select("key", F.col("first").alias("start"), (F.col("first") + F.col("windows") + LENGTH - 1).alias("stop"))
    if len(sizes) == 1:
        return whole  # a k-gram as long as a window has equal contexts only
    many = checkpointed(contexts.groupBy("gram").agg(F.count("*").alias("of")).where(F.col("of") > CONTEXTS_OF_GRAM).select("gram"))
    few = contexts
    if not many.isEmpty():
        few = contexts.join(many, "gram", "left_anti")
        parts = checkpointed(cut(contexts.join(many, "gram", "left_semi")).select(F.struct("key", "first").alias("key"), F.col("bytes").alias("text")))
        inner = repeated_spans(parts, sizes[1:])
        whole = whole.unionByName(inner.select("key.key", (F.col("key.first") + F.col("start")).alias("start"), (F.col("key.first") + F.col("stop")).alias("stop")))
    kind = docs.schema["key"].dataType.simpleString()
    sorted_ = cut(few).repartition("gram").sortWithinPartitions("gram").mapInArrow(_sorted_spans, f"key {kind}, start int, stop int")
    return whole.unionByName(sorted_)


def _kept(text: pa.Array, spans: pa.Array, readable: bool) -> pa.Array:
    rows = []
    for t, spans_ in zip(text, spans):
        data = (t.as_py() or "").encode()
        kept, at, n = [], 0, 0
        for start, stop in sorted((s["start"], s["stop"]) for s in spans_.as_py() or ()):
            if start > at or not n:
                kept.append(data[at:start])
                n += 1
            at = max(at, stop)
        kept.append(data[at:])
        kept = b"".join(kept)
        rows.append((len(data), len(data) - len(kept), n, kept.decode("utf-8", "ignore") if readable else kept))
    columns = [*zip(*rows)] or [()] * 4
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string() if readable else pa.binary())
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, name: str = "_repeats", readable: bool = False) -> DataFrame:
    """`docs` with a struct column: n_bytes, n_removed, n_spans and the kept bytes of its text.

    readable: keep text instead of bytes; characters of which only some bytes are left go.
    """
    key, found = free_name(docs, "_key"), free_name(docs, "_spans")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    spans = repeated_spans(keyed.select(F.col(key).alias("key"), text_or_empty()))
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias(found)).withColumnRenamed("key", key)

    @F.arrow_udf(returnType=f"n_bytes bigint, n_removed bigint, n_spans bigint, kept {'string' if readable else 'binary'}")
    def kept(text: pa.Array, spans: pa.Array) -> pa.Array:
        return _kept(text, spans, readable)

    return keyed.join(spans, key, "left").withColumn(name, kept("text", found)).drop(key, found)
