"""From a table of raw documents to packed training sequences.

STAGES lists the steps in order. `run` applies them to the documents table of a
folder and hands each stage's result on as a Parquet table in the shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flagstone.llm import stages
from flagstone.llm.arrow import documents
from flagstone.sources.store import workspace

STAGES = [
    ("quality", stages.keep_good_documents),
    ("near_duplicates", stages.keep_one_of_each),
    ("repeated_passages", stages.drop_repeated_passages),
    ("personal_data", stages.redact_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents that remain: see the last stage."""
    folder = f"{workspace(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
