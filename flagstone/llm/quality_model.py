"""Quality scores: kernel ridge regression on document statistics, then isotonic calibration.

Every text is reduced to a dozen statistics. Random Fourier features of the
scaled statistics approximate a Gaussian kernel, each task sums its part of the
normal equations, and the summed system gives the ridge weights. Labelled rows
that were left out of the sums calibrate the scores to the share of good
documents. Statistics see whole texts and nothing but the text; a null or blank
text has a length of 0 and is scored like any other. Without labels, or with
labels of one kind only, every score is the share of good labels (0.5 for none).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.llm import pieces
from flagstone.llm.arrow import checkpointed, text_udf

FEATURES = 256
#: Labelled rows used for fitting at most; a larger table is thinned by a hash of doc_id.
FIT_ROWS = 200_000
FIT_TASKS = 16
RIDGE = 1e-3
CALIBRATION_STEPS = 1000
SYMBOLS = [ord(c) for c in "#*$%&|<>"]


def _share_distinct(symbols: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    """Distinct symbols of each text over its number of symbols; 1 without any."""
    _, _, first = pieces.distinct(pieces.mix(symbols + pieces.mix(owner)))
    return np.bincount(owner[first], minlength=rows) / np.maximum(np.bincount(owner, minlength=rows), 1) + (np.bincount(owner, minlength=rows) == 0)


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text: sizes, shares of character kinds, and how much of it is said once."""
    points, starts = pieces.code_points(texts)
    rows = len(texts)
    row_of = np.repeat(np.arange(rows), np.diff(starts))
    begin, end = pieces.words(points, starts)
    owner = row_of[begin]
    n_words = np.bincount(owner, minlength=rows)
    hashes = pieces.span_hashes(points, begin, end)
    pairs = np.flatnonzero(owner[1:] == owner[:-1])
    lines = np.unique(np.concatenate([starts[:-1], np.flatnonzero(points == 10) + 1]))
    lines = lines[lines < len(points)]
    line_ends = np.minimum(np.append(lines[1:], len(points)), starts[np.minimum(row_of[lines] + 1, rows)]) if len(lines) else lines
    kinds = pieces.character_classes()[points]
    size = np.maximum(np.diff(starts), 1)
    share = lambda hit: np.bincount(row_of[hit], minlength=rows) / size
    return np.column_stack([
        np.log1p(n_words),
        np.bincount(owner, end - begin, rows) / np.maximum(n_words, 1),
        share((points >= 65) & (points <= 90)) ** 0.5,
        share(kinds == pieces.NUMBER) ** 0.5,
        share(np.isin(points, SYMBOLS)) ** 0.5,
        share(points == ord("!")) ** 0.5,
        share(kinds == pieces.OTHER) ** 0.5,
        share(points == 10) ** 0.5,
        _share_distinct(hashes, owner, rows),
        _share_distinct(hashes[pairs] * np.uint64(3) + hashes[pairs + 1], owner[pairs], rows),
        _share_distinct(pieces.span_hashes(points, lines, line_ends), row_of[lines], rows),
    ])


@dataclass
class Model:
    """Scale of the statistics, random features, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        waves = np.cos((x - self.mean) / self.scale @ self.directions + self.phases) * (2 / len(self.phases)) ** 0.5
        return np.column_stack([waves, np.ones(len(x))])

    def ridge(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.ridge(x), self.raw, self.calibrated), 0, 1)


def isotonic(x: np.ndarray, total: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres and means of the non-decreasing step function closest to total / n at ascending x."""
    pools: list[list[float]] = []
    for a, t, k in zip(x, total, n):
        pools.append([a * k, t, k])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [p + q for p, q in zip(pools[-1], last)]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit(labelled: DataFrame, fit_rows: int = FIT_ROWS, seed: int = 7) -> Model:
    """Fit on rows of (doc_id, statistics, label 0 or 1). A fifth of them, picked by hash, only calibrates."""
    labelled = labelled.withColumn("_draw", F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)))
    parts = statistics(pa.array([""])).shape[1]
    moments = [g(F.col("statistics")[i]).alias(f"{n}{i}") for i in range(parts) for n, g in (("m", F.avg), ("s", F.stddev_pop))]
    seen = labelled.agg(F.count("*").alias("n"), F.avg("label").alias("good"), *moments).first()
    rng = np.random.default_rng(seed)
    mean, scale = (np.array([seen[f"{c}{i}"] or 0.0 for i in range(parts)]) for c in "ms")
    model = Model(mean, np.maximum(scale, 1e-6), rng.normal(0, parts**-0.5, (parts, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.array([0.5 if seen["good"] is None else seen["good"]]))
    if seen["good"] in (None, 0, 1):
        return model
    used = labelled.where(F.col("_draw") < 1_000_000 * min(1.0, fit_rows / seen["n"])).select("statistics", "label", (F.col("_draw") % 5 == 0).alias("aside")).coalesce(FIT_TASKS)

    def sums(batches):
        both = np.zeros((FEATURES + 2, FEATURES + 1))
        for batch in batches:
            mine = ~batch.column("aside").to_numpy(zero_copy_only=False)
            phi = model.features(_matrix(batch.column("statistics"))[mine])
            both[:-1] += phi.T @ phi
            both[-1] += batch.column("label").to_numpy(zero_copy_only=False)[mine] @ phi
        yield pa.RecordBatch.from_pydict({"sums": pa.array([both.tobytes()], pa.binary())})

    both = sum(np.frombuffer(r["sums"]).reshape(FEATURES + 2, -1) for r in used.mapInArrow(sums, "sums binary").collect())
    penalty = RIDGE * both[-2, -1] * np.eye(FEATURES + 1) / FEATURES
    penalty[-1, -1] = 1e-9
    model.weights = np.linalg.solve(both[:-1] + penalty, both[-1])

    ridge = F.arrow_udf(lambda x: pa.array(model.ridge(_matrix(x))), "double")
    steps = used.where("aside").select(F.round(ridge("statistics") * CALIBRATION_STEPS).alias("step"), "label")
    curve = steps.where(F.abs("step") <= 3 * CALIBRATION_STEPS).groupBy("step").agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("step").collect()
    if curve:
        step, good, n = np.array([tuple(r) for r in curve], float).T
        model.raw, model.calibrated = isotonic(step / CALIBRATION_STEPS, good, n)
    else:
        model.raw, model.calibrated = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def statistics_column(text: Column) -> Column:
    return text_udf(lambda x: pa.FixedSizeListArray.from_arrays(pa.array((s := statistics(x)).ravel()), s.shape[1]).cast(pa.list_(pa.float64())), "array<double>")(text)


def score_statistics(model: Model, column: Column) -> Column:
    return F.arrow_udf(lambda x: pa.array(model.score(_matrix(x))), "double")(column)


def score_text(model: Model, text: Column) -> Column:
    """Calibrated score of a text column, 0 to 1."""
    return text_udf(lambda x: pa.array(model.score(statistics(x))), "double")(text)


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and statistics of every document, kept in the checkpoint folder so that texts are read once."""
    return checkpointed(docs.select("doc_id", statistics_column(F.col("text")).alias("statistics")))


def with_labels(measured_docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """The measured documents that have a label of 0 or 1; of several labels the largest counts."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    return measured_docs.join(known, "doc_id")
