"""Scans of raw and typed tables.

Raw tables keep every value as text so that quality rules can see malformed
cells. Typed reads bind columns **by name** and turn cells that do not parse
into NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_text_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table with every column read as text (non-text columns are cast)."""
    df = spark.read.parquet(path)
    return df.select(
        [
            F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast("string").alias(f.name)
            for f in df.schema.fields
        ]
    )


def scan_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header row; every column is text, nothing is inferred."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header row read under a fixed schema; unparseable cells become NULL.

    The CSV reader binds a schema by position, so the header is read raw first
    and then cast by name, which keeps a reordered file correct.
    """
    return cast_by_name(scan_csv_raw(spark, path), schema)


def scan_csv_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """A CSV with a header row, as text: the rows, and apart from them the lines with too few or too many cells.

    Such a line would otherwise give rows with shifted or missing cells. It is returned as written, in a column ``line``.
    """
    names = scan_csv_raw(spark, path).columns
    schema = all_text_schema([*names, "line"])
    # Spark counts the cells of a line only if it reads all of its columns.
    read = spark.read.schema(schema).option("header", True).option("columnNameOfCorruptRecord", "line").option("columnPruning", False)
    # Nor does it allow a query of malformed lines alone, such as a count; so another column is always looked at.
    lines = read.csv(path).where(F.length(F.concat_ws("", "line", F.col(f"`{names[0]}`"))) >= 0)
    return lines.where("line IS NULL").select([F.col(f"`{n}`") for n in names]), lines.where("line IS NOT NULL").select("line")


def cast_by_name(
    df: DataFrame,
    schema: T.StructType,
    parsers: dict[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Project ``df`` onto ``schema`` by column name.

    Text columns are parsed with ``parsers[type]`` when given (for instance a
    strict integer reader), otherwise with ``try_cast``; a column absent from
    ``df`` becomes a NULL of its type. Values that do not parse become NULL.
    """
    parsers = parsers or {}
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif present[f.name] == f.dataType:
            cols.append(F.col(f.name))
        elif isinstance(present[f.name], T.StringType) and f.dataType.simpleString() in parsers:
            cols.append(parsers[f.dataType.simpleString()](F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(cols)


def all_text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over the cluster's parallelism when the scan yields fewer partitions.

    A table stored as a few large row groups scans as a few tasks, and
    CPU-heavy row-wise work (rule sets, parsing) then runs on a few cores.
    A large table already scans as many partitions and is returned as it is,
    so this adds no shuffle at scale. Rows are placed by a hash of their
    position in the scan, which needs no sort (unlike a round-robin
    repartition) and references no column, so column pruning still reaches
    the scan below it.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, F.monotonically_increasing_id())
