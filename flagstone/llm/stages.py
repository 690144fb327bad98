"""Steps that turn a documents table into training sequences.

Each takes the session, the documents that the step before kept, and the folder
of the other tables. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.llm import near_duplicates, packing, personal_data, quality_model, repeated_passages
from flagstone.llm.arrow import free_name
from flagstone.llm.queries import GOOD_ENOUGH, SEQUENCE_TOKENS, vocabulary
from flagstone.sources.tables import table_path


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """`docs` with another text and, where it has one, the length of that text."""
    docs = docs.withColumn("text", text)
    return (docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else docs).select(columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labels table, scores as poor."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = quality_model.fit(quality_model.with_labels(quality_model.measured(docs), labels, "quality"))
    return docs.where(quality_model.score_text(model, F.col("text")) >= GOOD_ENOUGH)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.without_copies(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once in the corpus from every text."""
    name = free_name(docs, "_repeats")
    found = repeated_passages.without_repeats(docs, name, readable=True)
    text = F.when(F.col(f"{name}.n_removed") > 0, F.col(f"{name}.kept")).otherwise(F.col("text"))
    return _with_text(found, text, docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    judge = personal_data.fit(docs)
    name = free_name(docs, "_found")
    found = docs.withColumn(name, personal_data.find(F.col("text"), judge))
    return _with_text(found, personal_data.redact(F.col("text"), F.concat(f"{name}.base", f"{name}.added")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.packed_documents(docs, vocabulary("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0)
