"""A model of the violent crime rate of communities, cross-validated over the given folds.

A ridge regression needs only the sums of products of its columns. These are kept for
each fold, so one pass over the table serves the models of all folds: each adds up the sums
of the other folds. Missing measures count as 0, together with the share of measures that
a community lacks, which is a measure of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.plans.communities.reports import INTEGER_COLUMNS, TEXT_COLUMNS

RATE = "ViolentCrimesPerPop"
RIDGE = 1.0
#: Values beyond this are no measures and count as missing.
LARGEST = 1e6


def _features(communities: DataFrame) -> Column:
    """1, the measures, and the share of them that is missing."""
    measures = [c for c in communities.columns if c not in (*INTEGER_COLUMNS, *TEXT_COLUMNS, RATE)]
    known = F.array(*[F.when(F.abs(c) <= LARGEST, F.col(c)) for c in measures])
    missing = F.size(F.filter(known, F.isnull)) / len(measures)
    return F.concat(F.array(F.lit(1.0)), F.transform(known, lambda x: F.coalesce(x, F.lit(0.0))), F.array(missing))


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of all pairs of columns, the rate last, for each fold."""
    sums: dict[int | None, np.ndarray] = {}
    for batch in batches:
        fold, x, rate = batch.columns
        table = np.column_stack([x.flatten().to_numpy().reshape(len(x), -1), rate.to_numpy()])
        for value in fold.unique().to_pylist():
            mine = table[(pa.compute.is_null(fold) if value is None else pa.compute.equal(fold, value).fill_null(False)).to_numpy(zero_copy_only=False)]
            sums[value] = sums.get(value, 0) + mine.T @ mine
    for value, total in sums.items():
        upper = total[np.triu_indices(len(total))]
        yield pa.RecordBatch.from_pydict({"fold": pa.array([value], pa.int32()), "sums": pa.array([upper], pa.list_(pa.float64()))})


def fold_weights(communities: DataFrame, ridge: float = RIDGE) -> dict[int | None, list[float] | None]:
    """Weights of the model for every fold, learned from the rates of the others; None if those have no rate."""
    rows = communities.select("fold", _features(communities).alias("x"), F.when(F.abs(RATE) <= LARGEST, F.col(RATE)).alias("rate"))
    sums = rows.where("rate IS NOT NULL").mapInArrow(_products, "fold int, sums array<double>")
    added = sums.select("fold", F.posexplode("sums").alias("place", "s")).groupBy("fold", "place").agg(F.sum("s").alias("s"))
    found: dict[int | None, dict[int, float]] = {}
    for fold, place, s in added.collect():  # some thousand numbers for each fold
        found.setdefault(fold, {})[place] = s
    weights = {}
    for (fold,) in communities.select("fold").distinct().collect():
        others = [found[g] for g in sorted(found, key=lambda g: (g is None, g)) if g != fold]
        if not others:
            weights[fold] = None
            continue
        upper = sum(np.array([o[i] for i in range(len(o))]) for o in others)
        size = int((2 * len(upper)) ** 0.5)
        total = np.zeros((size, size))
        total[np.triu_indices(size)] = upper
        total = total + np.triu(total, 1).T
        damping = ridge * np.eye(size - 1)
        damping[0, 0] = 1e-9  # the level is free
        weights[fold] = np.linalg.solve(total[:-1, :-1] + damping, total[:-1, -1]).tolist()
    return weights


def predicted_rates(communities: DataFrame) -> DataFrame:
    """Every community with the rate that a model of the other folds predicts: ``state, communityname, fold``, the rate and ``prediction``."""
    weights = fold_weights(communities)
    models = communities.sparkSession.createDataFrame([*weights.items()], "model_fold int, weights array<double>")
    rows = communities.select("state", "communityname", "fold", RATE, _features(communities).alias("x"))
    rows = rows.join(F.broadcast(models), F.col("fold").eqNullSafe(F.col("model_fold")), "left")
    terms = F.zip_with("x", "weights", lambda x, w: x * w)
    # Sums may differ in the last digits from run to run.
    prediction = F.round(F.when(F.col("weights").isNotNull(), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)), 9)
    return rows.select("state", "communityname", "fold", RATE, prediction.alias("prediction"))


def prediction_errors(predicted: DataFrame) -> DataFrame:
    """Root mean squared error of each fold, and of all rows in a row with ``overall`` set.

    Columns: ``overall, fold, rows`` with a rate and a prediction, ``error``, and ``mean_error``, that of always
    predicting the mean rate of the other folds.
    """
    rated = predicted.where(F.col(RATE).isNotNull() & F.col("prediction").isNotNull())
    rate, missed = F.col(RATE), F.col(RATE) - F.col("prediction")
    folds = rated.groupBy("fold").agg(F.count("*").alias("n"), F.sum(rate).alias("s"), F.sum(rate * rate).alias("q"), F.sum(missed * missed).alias("e"))
    total = folds.agg(F.sum("n").alias("all_n"), F.sum("s").alias("all_s"))
    mean = (F.col("all_s") - F.col("s")) / F.nullif(F.col("all_n") - F.col("n"), F.lit(0))
    folds = folds.join(F.broadcast(total)).withColumn("m", F.col("q") - 2 * mean * F.col("s") + F.col("n") * mean * mean)
    root = lambda c: F.sqrt(F.sum(c) / F.sum("n"))
    measures = [F.sum("n").alias("rows"), root("e").alias("error"), root("m").alias("mean_error")]
    by_fold = folds.groupBy("fold").agg(*measures).select(F.lit(False).alias("overall"), "*")
    return by_fold.unionByName(folds.agg(*measures).select(F.lit(True).alias("overall"), F.lit(None).cast("int").alias("fold"), "*"))
