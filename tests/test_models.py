"""The models keep to their training rows and beat the plain guess."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from flagstone.plans.census import income_model
from flagstone.plans.census import jobs as census
from flagstone.plans.communities import jobs as communities
from flagstone.plans.communities import rate_model


@pytest.fixture(scope="module")
def rated(spark, data_root):
    return communities.communities(spark, f"{data_root}/sf0.1").cache()


def test_crime_rates_are_predicted_well(rated):
    predicted = rate_model.predicted_rates(rated).collect()
    assert len(predicted) == rated.count() >= 1000 and all(math.isfinite(r["prediction"]) for r in predicted)
    errors = {r["fold"] if not r["overall"] else "all": r for r in communities.rate_model.prediction_errors(rate_model.predicted_rates(rated)).collect()}
    by_fold: dict[int, list] = {}
    for r in predicted:
        by_fold.setdefault(r["fold"], []).append(r)
    missed = plain = 0.0
    for fold, rows in by_fold.items():
        others = [r["ViolentCrimesPerPop"] for g, rs in by_fold.items() if g != fold for r in rs]
        mean = sum(others) / len(others)
        mine = sum((r["ViolentCrimesPerPop"] - r["prediction"]) ** 2 for r in rows)
        missed, plain = missed + mine, plain + sum((r["ViolentCrimesPerPop"] - mean) ** 2 for r in rows)
        assert errors[fold]["error"] == pytest.approx((mine / len(rows)) ** 0.5)
    assert errors["all"]["error"] == pytest.approx((missed / len(predicted)) ** 0.5)
    assert errors["all"]["mean_error"] == pytest.approx((plain / len(predicted)) ** 0.5)
    assert errors["all"]["error"] <= 0.75 * errors["all"]["mean_error"]


def test_a_folds_own_rates_do_not_change_its_predictions(spark, rated):
    few = rated.where("state < 12")
    # NULL is a fold of its own; one row lacks most measures, and one measure is no number.
    odd = few.limit(3).withColumns({"fold": F.lit(None).cast("int"), "population": F.lit(float("inf")), "pctUrban": F.lit(float("nan")), "medIncome": F.lit(None).cast("double")})
    few = few.unionByName(odd)
    other = F.when(F.coalesce("fold", F.lit(-1)).isin(3, -1), F.lit(9.0)).otherwise(F.col("ViolentCrimesPerPop"))
    predict = lambda df: [r["prediction"] for r in rate_model.predicted_rates(df).where("fold = 3 OR fold IS NULL").orderBy("fold", "state", "communityname", "prediction").collect()]
    before, after = predict(few.where("fold = 3 OR fold BETWEEN 5 AND 6")), predict(few.where("fold = 3 OR fold BETWEEN 5 AND 6").withColumn("ViolentCrimesPerPop", other))
    assert before == after and len(before) > 3
    assert all(math.isfinite(p) for p in predict(few))
    alone = rate_model.predicted_rates(few.where("fold = 3"))
    assert alone.where("prediction IS NOT NULL").isEmpty() and alone.count() > 0
    assert rate_model.predicted_rates(few.where("false")).count() == 0


def test_incomes_are_predicted_from_the_training_part(spark, data_root):
    people = census.typed_census(spark, f"{data_root}/sf0.1")
    predicted = income_model.predicted_incomes(people)
    assert predicted.columns == [*people.columns, "probability", "prediction"]
    checked = income_model.right_predictions(predicted).first()
    rows = predicted.select("income", "prediction").collect()
    assert checked["rows"] == len(rows) == people.where("income LIKE '%K.'").count() >= 1000
    assert checked["right"] == pytest.approx(sum(r["income"] == r["prediction"] + "." for r in rows) / len(rows))
    assert checked["right"] >= checked["commonest"] + 0.03


def test_incomes_of_the_test_part_change_nothing(spark, data_root):
    people = census.typed_census(spark, f"{data_root}/sf0.01")
    odd = people.where("income = '<=50K.'").limit(2)
    odd = odd.withColumns({"workclass": F.lit("Astronaut"), "age": F.lit(None).cast("int"), "sex": F.lit(None).cast("string"), "occupation": F.lit("?")})
    people = people.unionByName(odd)
    swapped = people.withColumn("income", F.when(F.col("income") == "<=50K.", ">50K.").when(F.col("income") == ">50K.", "<=50K.").otherwise(F.col("income")))
    rows = lambda df: sorted(map(str, income_model.predicted_incomes(df).drop("income").collect()))
    found = rows(people)
    assert found == rows(swapped) and not any("probability=None" in r or "prediction=None" in r for r in found)
    assert income_model.predicted_incomes(people.where("income LIKE '%K.'")).where("prediction <> '<=50K'").isEmpty()
