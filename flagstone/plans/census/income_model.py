"""Predicting from the census who earns over 50K, learned on the training part and tried on the test part.

The census marks its test part with a dot after the income. Every value counts as a
category, numbers in ranges, and is hashed to a place in a vector of fixed size. So
nothing has to be collected beforehand, and a category that the training part lacks, or a
missing value, just has no weight of its own.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.plans.census.cleanse import CENSUS_SCHEMA

LOW, HIGH = "<=50K", ">50K"
CATEGORIES = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country"]
#: Width of the ranges that a number counts in.
RANGES = {"age": 5, "education_num": 1, "hours_per_week": 5, "capital_gain": 2500, "capital_loss": 500}
PLACES = 1 << 12
PENALTY = 1e-4


def _with_features(census: DataFrame) -> DataFrame:
    """The census with a vector ``features`` of everything but the income and the sampling weight."""
    values = {f"_{c}": F.trim(c) for c in CATEGORIES}
    values |= {f"_{c}": F.floor(F.col(c) / width).cast("string") for c, width in RANGES.items()}
    values["_family"] = F.concat_ws("|", F.trim("relationship"), F.trim("education"))
    hasher = FeatureHasher(inputCols=[*values], outputCol="features", numFeatures=PLACES)
    return hasher.transform(census.withColumns(values)).drop(*values)


def fit(census: DataFrame) -> LogisticRegressionModel | None:
    """The model of the training part; None if that has only one income class or none."""
    training = census.where(F.col("income").isin(LOW, HIGH)).withColumn("label", (F.col("income") == HIGH).cast("double"))
    if training.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=PENALTY, maxIter=60).fit(_with_features(training).select("label", "features"))


def predicted_incomes(census: DataFrame) -> DataFrame:
    """The test part with ``probability`` of earning over 50K and ``prediction``.

    If the training part has one income class only, that is predicted; without any, the lower one.
    """
    model = fit(census)
    test = census.where(F.col("income").isin(f"{LOW}.", f"{HIGH}.")).select(CENSUS_SCHEMA.fieldNames())
    if model is None:
        chance = F.lit(float(not census.where(F.col("income") == HIGH).isEmpty()))
        scored = test.withColumn("chance", chance)
    else:
        model.setProbabilityCol("scores").setRawPredictionCol("").setPredictionCol("")
        scored = model.transform(_with_features(test)).withColumn("chance", vector_to_array("scores")[1])
    return scored.select(*test.columns, F.col("chance").alias("probability"), F.when(F.col("chance") > 0.5, HIGH).otherwise(LOW).alias("prediction"))


def right_predictions(predicted: DataFrame) -> DataFrame:
    """One row: ``rows`` of the test part, ``right``, the share predicted right, and ``commonest``, the share of its commonest class."""
    right = F.avg((F.rtrim(F.col("income"), F.lit(".")) == F.col("prediction")).cast("double"))
    high = F.avg((F.col("income") == f"{HIGH}.").cast("double"))
    return predicted.agg(F.count("*").alias("rows"), right.alias("right"), F.greatest(high, 1 - high).alias("commonest"))
