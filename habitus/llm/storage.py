"""Intermediate tables and input tables of the corpus jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitus.session import CHECKPOINT_DIR_KEY, scratch_path

#: Folders that this run has made.
_made: set[str] = set()
_recording: ContextVar[list[str] | None] = ContextVar("recording", default=None)


def shared_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder of the cluster.

    Only a local session may leave ``spark.checkpoint.dir`` unset; it then
    gets a temporary folder of its own.
    """
    local = spark.sparkContext.master.split("[")[0] == "local"
    if local and not spark.conf.get(CHECKPOINT_DIR_KEY, None) and not spark.sparkContext.getCheckpointDir():
        spark.conf.set(CHECKPOINT_DIR_KEY, tempfile.mkdtemp(prefix="shared-"))
    path = scratch_path(spark, name)
    _made.add(path)
    if (recording := _recording.get()) is not None:
        recording.append(path)
    return path


@contextmanager
def recorded() -> Iterator[list[str]]:
    """Lists the folders that :func:`shared_path` makes inside the block."""
    paths: list[str] = []
    token = _recording.set(paths)
    try:
        yield paths
    finally:
        _recording.reset(token)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a table that is no longer read. Only folders from :func:`shared_path` of this run can be deleted."""
    if path not in _made:
        raise ValueError(f"{path} was not made here")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _made.remove(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, kept as Parquet in the shared folder and read back.

    What is built on the result re-reads these files after an executor is
    lost, instead of computing ``df`` again.
    """
    path = shared_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """``docs`` as ``doc`` with a different number ``row`` for each, kept in the shared folder.

    Jobs that match rows by number must all read this table: Spark may cut the
    same input into other partitions when executors come or go, and numbers
    made again would then belong to other rows.
    """
    return written(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-rows")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
