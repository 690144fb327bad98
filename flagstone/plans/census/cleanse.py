"""The fixed census schema and its recoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CENSUS_SCHEMA = T.StructType([
    T.StructField("age", T.IntegerType()),
    T.StructField("workclass", T.StringType()),
    T.StructField("fnlwgt", T.DoubleType()),
    T.StructField("education", T.StringType()),
    T.StructField("education_num", T.IntegerType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("relationship", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("capital_gain", T.DoubleType()),
    T.StructField("capital_loss", T.DoubleType()),
    T.StructField("hours_per_week", T.IntegerType()),
    T.StructField("native_country", T.StringType()),
    T.StructField("income", T.StringType()),
])
# Categories where an unknown value is written with a question mark.
UNKNOWN_MARKED = ["workclass", "occupation", "native_country"]


def cleanse_census(typed: DataFrame) -> DataFrame:
    """Unknown categories become ``Unknown``; add ``married_status`` and ``white_ratio``.

    Values containing ``?`` anywhere are unknown; NULL stays NULL. A person
    is married when the marital status starts with ``Married`` and white
    when the race contains ``White``; NULL gives the negative label.
    """
    df = typed.withColumns({
        c: F.when(F.col(c).contains("?"), F.lit("Unknown")).otherwise(F.col(c)) for c in UNKNOWN_MARKED
    })
    return df.withColumns({
        "married_status": F.when(F.col("marital_status").startswith("Married"), F.lit("married")).otherwise(F.lit("no-married")),
        "white_ratio": F.when(F.col("race").contains("White"), F.lit("white")).otherwise(F.lit("no-white")),
    })
