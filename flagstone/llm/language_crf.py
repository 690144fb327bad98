"""Language of every word of code-switched texts by a linear-chain conditional random field.

A word scores each language by learned weights of its affixes (n-grams that touch
a word's edge), its inner n-grams and the word itself, which acts as a lexicon;
learned transitions say how likely the language changes from one word to the
next. Forward-backward gives each word's probabilities; a document's language is
the one with the largest mean probability. Long texts are cut into chunks whose
transfer matrices link up exactly, so that all chunks of a block advance at once.

Words are runs of letters, without regard to case. A null text or one without
letters is `und` with a score of 0, as is every text if there is nothing to learn from.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.llm import pieces
from flagstone.llm.arrow import text_udf

UNDETERMINED = "und"
#: Texts per language to learn from, and the longest text used for that.
FIT_TEXTS = 200
FIT_TEXT_CHARS = 20_000
BUCKETS = 1 << 17
CHUNK = 64
EPOCHS = 15


@lru_cache(maxsize=1)
def _lower() -> np.ndarray:
    """Lower-case form of each code point that has a single one."""
    table = np.arange(0x110000, dtype=np.uint32)
    for c in [*range(0xD800), *range(0x10400, 0x10500)]:
        if len(low := chr(c).lower()) == 1:
            table[c] = ord(low)
    return table


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case code points; start, end and text number of each run of letters."""
    points, starts = pieces.code_points(texts)
    letters = np.append(pieces.character_classes()[points] == pieces.LETTER, False)
    before = np.concatenate([[False], letters[:-1]])
    fresh = np.zeros(len(letters), bool)
    fresh[starts] = True
    begin = np.flatnonzero(letters & (~before | fresh))
    end = np.flatnonzero(before & (~letters | fresh))
    return _lower()[points], begin, end, np.searchsorted(starts, begin, side="right") - 1


def word_features(points: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words' features in a row, and each feature's word."""
    size = end - begin + 2
    edges = np.concatenate([[0], np.cumsum(size)])
    text = np.zeros(edges[-1], np.uint32)  # a 0 marks each edge of a word
    inner = pieces.gather(edges[:-1] + 1, size - 2)
    text[inner] = points[pieces.gather(begin, size - 2)]
    word = np.repeat(np.arange(len(size)), size)
    found, owners = [pieces.span_hashes(text, edges[:-1], edges[1:])], [np.arange(len(size))]
    for n in (2, 3, 4):
        at = np.flatnonzero(np.arange(len(text)) + n <= edges[1:][word])
        found.append(pieces.span_hashes(text, at, at + n))
        owners.append(word[at])
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


def forward_backward(scores: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and the expected number of each transition within sequences.

    scores: a row of log scores per word, all sequences in a row; sizes: words of each sequence, at
    least 1; moves: log scores of transitions. All labels are equally likely before the first word.
    """
    k = scores.shape[1]
    step = np.exp(moves - moves.max())
    weight = np.exp(scores - scores.max(1, keepdims=True))
    chunks = -(-sizes // CHUNK)
    first = np.cumsum(chunks) - chunks
    last = first + chunks - 1
    order = np.arange(chunks.sum()) - np.repeat(first, chunks)
    start = np.repeat(np.cumsum(sizes) - sizes, chunks) + order * CHUNK
    length = np.full(len(start), CHUNK)
    length[last] = sizes - (chunks - 1) * CHUNK
    place = start + np.arange(CHUNK)[:, None]
    inside = np.arange(CHUNK)[:, None] < length
    local = weight[np.where(inside, place, 0)]  # by position in the chunk, chunk and label

    def backward(chosen: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Scaled likelihood of all that follows each position of the chosen chunks."""
        beta = np.empty((CHUNK + 1, len(chosen), k))
        beta[CHUNK] = ends
        for t in range(CHUNK - 1, -1, -1):
            moved = (beta[t + 1] * local[t, chosen]) @ step.T
            beta[t] = np.where(inside[t, chosen, None], moved / moved.sum(1, keepdims=True), ends)
        return beta

    ahead, behind = np.full((2, len(start), k), 1 / k)
    full = np.setdiff1d(np.arange(len(start)), last)
    if len(full):
        transfer = np.zeros((len(start), k, k))
        run = np.tile(np.eye(k), (len(full), 1, 1))
        for t in range(CHUNK):
            run = (run.reshape(-1, k) @ step).reshape(-1, k, k) * local[t, full, None]
            if t % 4 == 3:
                run /= run.sum((1, 2), keepdims=True)
        transfer[full] = run
        longer = np.flatnonzero(chunks > 1)
        behind[last[longer] - 1] = backward(last[longer], behind[last[longer]])[0]
        for c in range(1, int(chunks.max())):
            at = first[chunks > c] + c
            moved = np.einsum("ni,nij->nj", ahead[at - 1], transfer[at - 1])
            ahead[at] = moved / moved.sum(1, keepdims=True)
            at = last[chunks > c + 1] - c
            moved = np.einsum("nij,nj->ni", transfer[at], behind[at])
            behind[at - 1] = moved / moved.sum(1, keepdims=True)

    alpha = np.empty((CHUNK + 1, len(start), k))
    alpha[0] = ahead
    for t in range(CHUNK):
        moved = alpha[t] @ step * local[t]
        alpha[t + 1] = moved / moved.sum(1, keepdims=True)
    beta = backward(np.arange(len(start)), behind)[1:]
    linked = inside & ((order > 0) | (np.arange(CHUNK)[:, None] > 0))
    a, b = alpha[:-1][linked], (beta * local)[linked]
    expected = (a / ((a @ step) * b).sum(1, keepdims=True)).T @ b * step
    both = np.empty_like(weight)
    both[place[inside]] = (alpha[1:] * beta)[inside]
    return both / both.sum(1, keepdims=True), expected


@dataclass
class Tagger:
    """Languages, feature weights and transition scores."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def word_probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A row of language probabilities for each word, and each word's text."""
        points, begin, end, owner = letter_words(texts)
        if not len(begin) or not self.languages:
            return np.zeros((0, len(self.languages))), owner
        codes, _, first = pieces.distinct(pieces.span_hashes(points, begin, end))
        buckets, word = word_features(points, begin[first], end[first])
        scores = np.column_stack([np.bincount(word, w[buckets], len(first)) for w in self.weights])
        _, sizes = np.unique(owner, return_counts=True)
        return forward_backward(scores[codes], sizes, self.moves)[0], owner

    def detect(self, texts: pa.Array) -> pa.StructArray:
        found, owner = self.word_probabilities(texts)
        total = np.column_stack([np.bincount(owner, p, len(texts)) for p in found.T]) if len(found) else np.zeros((len(texts), max(1, len(self.languages))))
        share = total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)[:, None]
        names = np.array([*self.languages, UNDETERMINED], object)
        best = np.where(share.any(1), share.argmax(1), len(self.languages))
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(np.clip(share.max(1), 0, 1))], ["lang_pred", "score"])


def fit(texts: list[str], languages: list[str], seed: int = 5) -> Tagger:
    """Learn from texts in one language each.

    To show changes of language, the texts are cut into runs of a few dozen words and shuffled into
    mixed sequences.
    """
    names = sorted({*languages})
    points, begin, end, owner = letter_words(pa.array(texts, pa.string()))
    if not len(begin):
        return Tagger([], np.zeros((0, BUCKETS)), np.zeros((0, 0)))
    rng = np.random.default_rng(seed)
    cuts = np.flatnonzero((rng.random(len(owner)) < 1 / 25) | np.append(True, owner[1:] != owner[:-1]))
    runs = rng.permutation(len(cuts))
    order = pieces.gather(cuts[runs], np.diff(np.append(cuts, len(owner)))[runs])
    label = np.array([names.index(x) for x in languages])[owner[order]]
    sizes = np.diff(np.append(np.arange(0, len(order), 40 * CHUNK), len(order)))
    codes, _, first = pieces.distinct(pieces.span_hashes(points, begin, end))
    codes = codes[order]
    buckets, word = word_features(points, begin[first], end[first])
    k = len(names)
    truth = np.eye(k)[label]
    linked = np.setdiff1d(np.arange(1, len(order)), np.cumsum(sizes))
    seen = np.bincount(label[linked - 1] * k + label[linked], minlength=k * k).reshape(k, k)
    weights, moves = np.zeros((k, BUCKETS)), np.zeros((k, k))
    steps, move_steps = np.full((k, BUCKETS), 1e-6), np.full((k, k), 1e-6)
    for _ in range(EPOCHS):
        scores = np.column_stack([np.bincount(word, w[buckets], len(first)) for w in weights])
        found, expected = forward_backward(scores[codes], sizes, moves)
        for i in range(k):
            miss = np.bincount(codes, truth[:, i] - found[:, i], len(first))
            slope = np.bincount(buckets, miss[word], BUCKETS)
            steps[i] += slope**2
            weights[i] += 0.3 * slope / np.sqrt(steps[i])
        slope = seen - expected
        move_steps += slope**2
        moves += slope / np.sqrt(move_steps)
    return Tagger(names, weights, moves)


def fit_on(docs: DataFrame, text: str = "text", language: str = "lang", per_language: int = FIT_TEXTS) -> Tagger:
    """Learn from about `per_language` different labelled texts of each language, at least one, picked by a hash of the text.

    A language that has only texts too long for fitting is learned from the start of one.
    """
    t, hashed = F.col(text), F.xxhash64(text)
    usable = docs.where(F.col(language).isNotNull() & t.isNotNull()).select(
        F.col(language).alias("l"), hashed.alias("h"), (F.length(t) > FIT_TEXT_CHARS).alias("long"), (F.pmod(hashed, F.lit(1_000_000)) / 1_000_000).alias("draw"), F.substring(t, 1, FIT_TEXT_CHARS).alias("t")
    )
    counts = usable.select("l", "h", "long", "draw").distinct().groupBy("l").agg(F.count_if(~F.col("long")).alias("n"), F.min(F.struct("long", "draw", "h")).alias("least"))
    drawn = ~F.col("long") & (F.col("draw") * F.col("n") < per_language) | (F.col("h") == F.col("least.h"))
    rows = usable.join(F.broadcast(counts), "l").where(drawn).groupBy("l", "h").agg(F.first("t").alias("t")).select("t", "l").collect()
    rows.sort()
    return fit([r["t"] for r in rows], [r["l"] for r in rows])


def detect(tagger: Tagger, text: Column) -> Column:
    """Struct of lang_pred and score for a text column."""
    return text_udf(tagger.detect, "lang_pred string, score double")(text)
