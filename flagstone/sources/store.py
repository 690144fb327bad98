"""The stage store: where jobs persist the tables they hand to later stages and programs.

Every stage has one lasting place in the shared folder that the cluster names in
``spark.checkpoint.dir``, so that each executor and every later program finds it.
A place holds up to two versions of its table, side by side. A new version is written
where the older of the two was and becomes the current one when Spark commits it.
Until then, and if the run stops midway, readers get the version before.

A version notes the state of the input tables it was made from. Stages are built
again only when one of their own input tables has changed.
"""

from __future__ import annotations

import hashlib
import re
import threading
from datetime import date
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.sources.tables import table_path


class StoreNotConfigured(RuntimeError):
    pass


def workspace(spark: SparkSession) -> str:
    """The shared folder for stage outputs, from ``spark.checkpoint.dir``.

    Falls back to the checkpoint folder set on the SparkContext.
    """
    location = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not location:
        raise StoreNotConfigured(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "stage outputs and checkpoints are written there"
        )
    return location.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the session's shared folder when it has none yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{workspace(spark)}/checkpoints")


class Stage(NamedTuple):
    """Where a stage's table lies, and the state of the input it is to be made from."""

    path: str
    state: str


def input_files(spark: SparkSession, path: str) -> DataFrame:
    """file: path, size and time of every file that Spark reads under ``path``. Spark lists large folders in parallel."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(F.concat_ws(":", "path", "length", F.unix_micros("modificationTime")).alias("file"))


def _table_state(spark: SparkSession, path: str) -> str:
    """What changes when a file of the table at ``path`` does."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place)
    if status.isFile():
        return f"{status.getLen()}:{status.getModificationTime()}"
    digest = F.sum(F.xxhash64("file").cast("decimal(38,0)"))
    return ":".join(map(str, input_files(spark, path).agg(F.count("*"), digest).first()))


def lasting_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Path of an output that stays the same for every state of the tables in ``tables_dir``."""
    norm = tables_dir.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", norm.split("/")[-1] or "tables")
    digest = hashlib.sha1(norm.encode()).hexdigest()[:12]
    return f"{workspace(spark)}/flagstone/{tag}-{digest}/{name}"


def stage(spark: SparkSession, tables_dir: str, name: str, *tables: str) -> Stage:
    """The stage ``name`` made from those ``tables`` as they are now, and from the year, which ages count from."""
    states = [f"{t}:{_table_state(spark, table_path(tables_dir, t))}" for t in tables]
    digest = hashlib.sha1("\n".join([str(date.today().year), *states]).encode()).hexdigest()[:16]
    return Stage(lasting_path(spark, tables_dir, name), digest)


def write_table(
    df: DataFrame,
    path: str,
    files: int | None = None,
    partition_by: list[str] | None = None,
    replace: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``.

    An existing table at ``path`` is an error unless ``replace`` is set; the
    stage store sets it for its own outputs. ``files`` deals the output out to that many files
    (the default keeps the parallel write: one file per task).
    """
    if files is not None:
        df = df.repartition(files)
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a committed Parquet output exists at ``path``."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


_held = threading.local()


def hold_until_written(df: DataFrame) -> DataFrame:
    """Register a persisted helper frame to release once the stage being built is written.

    Outside a stage build the frame stays persisted; its owner releases it.
    """
    frames = getattr(_held, "frames", None)
    if frames is not None:
        frames.append(df)
    return df


_locks: dict[str, threading.RLock] = {}
_locks_guard = threading.Lock()
# Current versions already read in this application, by path: version and table.
_read: dict[str, tuple[dict, DataFrame]] = {}

SLOTS = ("a", "b")


def _lock_for(path: str) -> threading.RLock:
    with _locks_guard:
        return _locks.setdefault(path, threading.RLock())


def _current(spark: SparkSession, path: str) -> tuple[dict, DataFrame] | None:
    """The newest complete version at ``path``: its slot, number and input state; and its table."""
    versions = []
    for slot in SLOTS:
        if is_complete(spark, f"{path}/{slot}"):
            table = spark.read.parquet(f"{path}/{slot}")
            versions.append((table.schema.fields[0].metadata | {"slot": slot}, table))
    return max(versions, key=lambda v: v[0]["version"], default=None)


def stored(spark: SparkSession, where: Stage | str, build, rebuild: bool = False) -> DataFrame:
    """Read the table of a stage, building it with ``build()`` first if needed.

    ``build`` returns the DataFrame to persist; it runs when there is no complete
    version, when the one there is was made from another state of the input, or when
    ``rebuild`` is set. A frame read before stays readable until the version after
    the next is written. A plain path stands for an input that does not change.
    Callers on several threads of one application build a given stage one at a time.
    Helper frames persisted while building (group statistics) are released after the write.
    """
    path, state = (where, "") if isinstance(where, str) else where
    with _lock_for(path):
        now = _read.get(path) or _current(spark, path)
        if rebuild or now is None or now[0]["state"] != state:
            slot = SLOTS[now is not None and now[0]["slot"] == SLOTS[0]]
            note = {"version": now[0]["version"] + 1 if now else 1, "state": state}
            outer = getattr(_held, "frames", None)
            _held.frames = []
            try:
                table = build()
                first = table.columns[0]
                write_table(table.withMetadata(first, table.schema[first].metadata | note), f"{path}/{slot}", replace=True)
            finally:
                for frame in _held.frames:
                    frame.unpersist()
                _held.frames = outer
            now = note | {"slot": slot}, spark.read.parquet(f"{path}/{slot}")
        _read[path] = now
        return now[1]


def published(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The current version of the stage ``name`` over ``tables_dir``, as any program with the same shared folder finds it."""
    found = _current(spark, lasting_path(spark, tables_dir, name))
    if found is None:
        raise FileNotFoundError(f"no complete version of {name} for {tables_dir}")
    return found[1]
