"""The flights audit over flights arriving as a stream of Parquet files.

Every flag depends on its own row only, so the stream needs no state,
watermark or ordering: each micro-batch is flagged and appended to a
Parquet sink. The file sink records committed batches in its metadata log
and the checkpoint records which input files were consumed, so a restart
after a stop neither loses nor repeats rows, and readers of the sink only
see committed files. Repeated input rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flagstone.plans.aviation.quality import flag_flights
from flagstone.plans.aviation.schemas import FLIGHTS_COLUMNS
from flagstone.sources.store import input_files, is_complete, lasting_path
from flagstone.sources.tables import all_text_schema, table_path

# Files per micro-batch: a large backlog is consumed in bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def start_flights_quality_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    available_now: bool = True,
    spread_to: int | None = None,
) -> StreamingQuery:
    """Start flagging flight files that arrive under ``source`` (a folder or glob).

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and picks up new files as they land.
    ``spread_to`` hashes each micro-batch over that many partitions before
    flagging, for sources whose files hold few row groups.
    """
    reader = spark.readStream.schema(all_text_schema(FLIGHTS_COLUMNS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    if spread_to:
        rows = rows.repartition(spread_to, F.xxhash64(*FLIGHTS_COLUMNS))
    flagged = flag_flights(rows)
    writer = (
        flagged.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def run_flights_quality_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
                               spread_to: int | None = None) -> DataFrame:
    """Process every flight file available now and return the sink's committed rows."""
    query = start_flights_quality_stream(spark, source, sink, checkpoint, max_files_per_trigger,
                                         spread_to=spread_to)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(sink)


def _progress_folder(spark: SparkSession, root: str, files: DataFrame) -> tuple[str, DataFrame]:
    """Folder of the progress to go on with, and those of the files that are not noted there yet.

    A stream knows files by their path alone. Once a noted file has changed or gone, a new folder starts.
    """
    number = 0
    while is_complete(spark, f"{root}/{number + 1}/files"):
        number += 1
    if number:
        noted = spark.read.text(f"{root}/{number}/files").toDF("file")
        if noted.join(files, "file", "left_anti").isEmpty():
            return f"{root}/{number}", files.join(noted, "file", "left_anti")
    return f"{root}/{number + 1}", files


def flights_quality_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the flights table of ``tables_dir`` through the audit into the stage store."""
    # A pattern that only the table's own path matches reads it whether it is a file or a folder of files.
    path = table_path(tables_dir, "flights")
    source = f"{path[:-1]}[{path[-1]}]"
    # Spread micro-batches only when the files scan as fewer partitions than there are cores.
    cores = spark.sparkContext.defaultParallelism
    spread_to = cores if spark.read.parquet(source).rdd.getNumPartitions() < cores else None
    root = lasting_path(spark, tables_dir, "flights_flagged_streams")
    folder, new = _progress_folder(spark, root, input_files(spark, path))
    if not new.isEmpty():
        new.write.mode("append").text(f"{folder}/files")
    flagged = run_flights_quality_stream(spark, source, f"{folder}/flagged", f"{folder}/checkpoint", spread_to=spread_to)
    # Files that came or changed while the stream ran may have been read in either state.
    again, more = _progress_folder(spark, root, input_files(spark, path))
    if again == folder and not more.isEmpty():
        more.write.mode("append").text(f"{folder}/files")
    return flagged
