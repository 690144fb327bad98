"""Small helpers for operators that work on Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.llm import pieces
from flagstone.sources.store import ensure_checkpoint_dir
from flagstone.sources.tables import table_path


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The documents table, or only some of its columns."""
    table = spark.read.parquet(table_path(tables_dir, "documents"))
    return table.select(*columns) if columns else table


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores before it until no column of `df` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back_memory() -> None:
    """Return freed memory to the system. Python workers live on between tasks and would keep over 100 MB each."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def by_block(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, text: str = "text") -> DataFrame:
    """Apply `work` to blocks of whole rows with a bounded amount of text each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in pieces.blocks(batch, text):
                yield work(block)
            give_back_memory()

    return df.mapInArrow(run, schema)


def checkpointed(df: DataFrame) -> DataFrame:
    """The frame, computed once and kept in the shared checkpoint folder, so that lost executors lose nothing."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def text_or_empty(name: str = "text"):
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def text_udf(work: Callable[[pa.Array], pa.Array], kind: str):
    """A column function of a text column that runs `work` on blocks with a bounded amount of text."""

    @F.arrow_udf(returnType=kind)
    def run(text: pa.Array) -> pa.Array:
        done = [work(block.column(0)) for block in pieces.blocks(pa.RecordBatch.from_arrays([text], ["text"]))]
        give_back_memory()
        return pa.concat_arrays(done) if done else work(text)

    return run
