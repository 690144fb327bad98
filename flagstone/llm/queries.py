"""Ready-made runs of the operators over the `documents` table of a folder.

Vocabulary files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.llm import byte_bpe, fingerprints, language_crf, lexical_search, near_duplicates, packing, personal_data, quality_model, quality_rules, repeated_passages, similar_hashes, wavelet
from flagstone.llm.arrow import documents
from flagstone.sources.store import workspace
from flagstone.sources.tables import table_path

SEQUENCE_TOKENS = 2048
GOOD_ENOUGH = 0.3


def fold(count: int) -> Column:
    """The fold of a document, 0 to count - 1, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, ids_sha256 (of the ids joined by commas), decoded_sha256."""
    path = vocabulary("byte_bpe_multi_50k.tiktoken")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_bpe.decode_batches(byte_bpe.encode_batches(batches, path), path):
            ids = batch.column("ids")
            counts = ids.value_lengths().to_numpy(zero_copy_only=False)
            ends = np.cumsum(counts).tolist()
            names = [*map(DECIMALS.__getitem__, ids.flatten().tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": [hashlib.sha256(",".join(names[end - n : end]).encode()).hexdigest() for end, n in zip(ends, counts.tolist())],
                "decoded_sha256": [hashlib.sha256(text.as_buffer()).hexdigest() for text in batch.column("bytes")],
            })

    docs = documents(spark, tables_dir, "doc_id", "text")
    return docs.mapInArrow(digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


DECIMALS = [str(i) for i in range(1 << 16)]


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the tokens of all documents as wavelet shards in the shared folder, and list the documents read back."""
    path = f"{workspace(spark)}/token-shards-{uuid.uuid4().hex}"
    wavelet.write(documents(spark, tables_dir, "doc_id", "text"), path, vocabulary("word_bpe_49k.json"), end_id=1)
    return wavelet.read(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most 2048."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    return packing.packed_documents(docs, vocabulary("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge(documents(spark, tables_dir, "doc_id", "text"), ["doc_id"])


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document, of its edited text, and how alike they are."""
    return fingerprints.edited_likeness(documents(spark, tables_dir, "doc_id", "text"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside fold 0 of 5."""
    docs = quality_model.measured(documents(spark, tables_dir, "doc_id", "text"))
    labelled = quality_model.with_labels(docs.where(fold(5) != 0), spark.read.parquet(table_path(tables_dir, "labels")), "quality")
    scored = docs.withColumn("score", quality_model.score_statistics(quality_model.fit(labelled), F.col("statistics")))
    return scored.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the texts and languages outside fold 1 of 3."""
    docs = documents(spark, tables_dir, "doc_id", "text", "lang")
    tagger = language_crf.fit_on(docs.where(fold(3) != 1))
    found = docs.select("doc_id", language_crf.detect(tagger, F.col("text")).alias("found"))
    return found.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "found.lang_pred", "found.score")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among its near-duplicates."""
    return near_duplicates.classes(documents(spark, tables_dir, "doc_id", "text"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 200-byte strings that occur again."""
    found = repeated_passages.without_repeats(documents(spark, tables_dir, "doc_id", "text"), "r")
    return found.select("doc_id", "r.n_bytes", "r.n_removed", "r.n_spans", F.sha2("r.kept", 256).alias("kept_sha256"))


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the confirmed spans, and all spans."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    found = docs.select("doc_id", personal_data.find(F.col("text"), personal_data.fit(docs)).alias("f"))
    count = lambda kind: F.size(F.filter("f.base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base, every = personal_data.as_text(F.col("f.base")), personal_data.as_text(F.concat("f.base", "f.added"))
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(base, 256).alias("base_sha256"), every.alias("spans"))


def similar_hash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity hash of every document and the smallest id among those that close hashes link it to."""
    found = similar_hashes.groups(documents(spark, tables_dir, "doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("hash")), 16, "0").alias("fingerprint"), F.col("group_id").alias("component_id"))


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return lexical_search.search(documents(spark, tables_dir, "doc_id", "text"), items)
