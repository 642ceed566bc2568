"""The context history store: a Parquet table partitioned by day and import.

Layout below one root folder::

    <root>/contexts/day=.../import_id=.../*.parquet
    <root>/quarantine/import_id=.../*.parquet
    <root>/imported_files/import_id=.../*.parquet
    <root>/batches/<import id>/*.parquet
    <root>/rewrite/day=.../import_id=.../*.parquet

Appends never deduplicate. A reset overwrites the whole table in static
mode, so no partition of an earlier load survives. Batches of incremental
imports overwrite only their own ``import_id`` partitions (dynamic mode),
which makes a replayed batch store nothing twice.

Days can be rewritten, to merge files or drop rows. Their new contents are
first written beside the old ones, to ``rewrite``, and then replace them day by
day. Once complete, the new contents count, so a job that is stopped in between
loses nothing: readers see them, and the next writer finishes the work.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitus import schemas
from habitus.functions.columns import utc_day


#: Days that are replaced at a time; each is a job of its own.
REWRITTEN_AT_ONCE = 8


@dataclass(frozen=True)
class HistoryStore:
    """Paths of the tables that make up one context history."""

    root: str

    @property
    def contexts(self) -> str:
        return f"{self.root}/contexts"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def imported_files(self) -> str:
        return f"{self.root}/imported_files"

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def rewrite(self) -> str:
        return f"{self.root}/rewrite"


def with_partitions(contexts: DataFrame, import_id: str | None = None) -> DataFrame:
    """Add ``day`` (UTC date of ``time``) and, when given, a constant ``import_id``."""
    out = contexts.withColumn("day", utc_day("time"))
    if import_id is not None:
        out = out.withColumn("import_id", F.lit(import_id))
    return out.select(*schemas.HISTORY.fieldNames())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def by_day(contexts: DataFrame) -> DataFrame:
    """Rows of a day brought together, so that files follow the data and not tasks times days; large days are split."""
    return contexts.hint("rebalance", "day")


def append_history(contexts: DataFrame, store: HistoryStore, import_id: str) -> None:
    """Append contexts under ``import_id``, partitioned by day and import. No deduplication."""
    finish_rewrite(contexts.sparkSession, store)
    (
        by_day(with_partitions(contexts, import_id))
        .write.mode("append")
        .partitionBy(*schemas.HISTORY_PARTITIONS)
        .parquet(store.contexts)
    )


def replace_history(contexts: DataFrame, store: HistoryStore, import_id: str) -> None:
    """Replace everything stored with ``contexts``; an empty input clears the store."""
    finish_rewrite(contexts.sparkSession, store)
    (
        by_day(with_partitions(contexts, import_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*schemas.HISTORY_PARTITIONS)
        .parquet(store.contexts)
    )


def overwrite_batch(contexts: DataFrame, store: HistoryStore) -> None:
    """Write contexts that already carry their batch's ``import_id``, replacing only its partitions."""
    finish_rewrite(contexts.sparkSession, store)
    (
        by_day(contexts.select(*schemas.HISTORY.fieldNames()))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*schemas.HISTORY_PARTITIONS)
        .parquet(store.contexts)
    )


def read_history(spark: SparkSession, store: HistoryStore) -> DataFrame:
    """Every stored context with the declared schema, unfiltered and unordered.

    Filters on ``day`` prune partitions; other filters reach the Parquet scan.
    """
    stored = _read_table(spark, store.contexts, schemas.HISTORY)
    days = _rewritten_days(spark, store)
    if not days:
        return stored
    return stored.where(~F.col("day").isin(days)).union(_read_table(spark, store.rewrite, schemas.HISTORY))


def _rewritten_days(spark: SparkSession, store: HistoryStore) -> list[dt.date]:
    """Days whose new contents are complete but may not have replaced the old ones yet."""
    if not path_exists(spark, f"{store.rewrite}/_SUCCESS"):
        return []
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store.rewrite}/day=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(dt.date.fromisoformat(status.getPath().getName().removeprefix("day=")) for status in found or [])


def _replace_days(spark: SparkSession, store: HistoryStore, days: list[dt.date]) -> None:
    """Put the contents of ``days`` in ``store.rewrite``, which may be none, in place of the stored ones."""
    new = _read_table(spark, store.rewrite, schemas.HISTORY)

    def replace(day: dt.date) -> None:
        rows = new.where(F.col("day") == F.lit(day)).drop("day")
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("import_id").parquet(f"{store.contexts}/day={day.isoformat()}")

    with ThreadPoolExecutor(REWRITTEN_AT_ONCE) as pool:
        list(pool.map(replace, days))
    spark.createDataFrame([], schemas.HISTORY).coalesce(1).write.mode("overwrite").parquet(store.rewrite)


def finish_rewrite(spark: SparkSession, store: HistoryStore) -> None:
    """Complete a rewrite that was stopped after its new contents were written."""
    days = _rewritten_days(spark, store)
    if days:
        _replace_days(spark, store, days)


def rewrite_days(spark: SparkSession, store: HistoryStore, days: list[dt.date], change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the stored contexts of ``days`` by what ``change`` makes of them; other days are not touched.

    One job prepares all days; each is then replaced as a whole, with whatever
    else its folder holds.
    """
    finish_rewrite(spark, store)
    if not days:
        return
    changed = change(read_history(spark, store).where(F.col("day").isin(days)))
    by_day(changed.select(*schemas.HISTORY.fieldNames())).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*schemas.HISTORY_PARTITIONS).parquet(store.rewrite)
    _replace_days(spark, store, days)


def append_quarantine(refused: DataFrame, store: HistoryStore, import_id: str, mode: str = "append") -> None:
    """Record refused input rows (source, record_id, reason) under ``import_id``."""
    writer = refused.select(*schemas.QUARANTINE.fieldNames()).withColumn("import_id", F.lit(import_id)).write
    if mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.partitionBy("import_id").parquet(store.quarantine)


def read_quarantine(spark: SparkSession, store: HistoryStore) -> DataFrame:
    schema = T.StructType(schemas.QUARANTINE.fields + [T.StructField("import_id", T.StringType())])
    return _read_table(spark, store.quarantine, schema)


def export_documents(contexts: DataFrame) -> DataFrame:
    """One JSON document per context, as a document store holds it.

    ``entity.name`` is written as null when null, the time as ISO-8601 UTC
    with six fractional digits, and a NULL map is left out. Null map values
    are written as null.
    """
    ignore_nulls = {"ignoreNullFields": "false"}
    entity = F.to_json(F.col("entity"), ignore_nulls)
    time = F.date_format(F.to_utc_timestamp("time", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")

    def member(name: str, value):
        return F.concat(F.lit(f'"{name}":'), value)

    def optional_map(name: str):
        return F.when(F.col(name).isNotNull(), member(name, F.to_json(F.col(name), ignore_nulls)))

    doc = F.concat(
        F.lit("{"),
        F.concat_ws(
            ",",
            member("context_id", F.col("context_id").cast("string")),
            member("entity", entity),
            member("time", F.concat(F.lit('"'), time, F.lit('"'))),
            optional_map("location"),
            optional_map("situation"),
        ),
        F.lit("}"),
    )
    return contexts.select(doc.alias("document"))


def write_documents(contexts: DataFrame, path: str) -> None:
    """Write contexts to a new ``path`` as UTF-8 JSON-lines files, one document per line."""
    export_documents(contexts).write.text(path)


def write_pattern_run(snapshot: DataFrame, path: str, run: str) -> None:
    """Store one run's (pattern, frequency, discovered_in) rows in the run's own folder
    ``<path>/run=<run>``.

    Rerunning a run replaces only its folder, so it leaves one row per
    pattern for that run and other runs untouched; runs written at the same
    time never share a commit folder.
    """
    (
        snapshot.select(*schemas.PATTERN_HISTORY.fieldNames())
        .write.mode("overwrite")
        .parquet(f"{path.rstrip('/')}/run={run}")
    )


def read_pattern_history(spark: SparkSession, path: str) -> DataFrame:
    """Every stored pattern snapshot (pattern, frequency, discovered_in)."""
    schema = T.StructType(schemas.PATTERN_HISTORY.fields + [T.StructField("run", T.StringType())])
    return _read_table(spark, path, schema).select(*schemas.PATTERN_HISTORY.fieldNames())


IMPORTED_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("stored", T.LongType()),
        T.StructField("refused", T.LongType()),
        T.StructField("import_id", T.StringType()),
    ]
)


def batch_as_of(spark: SparkSession, store: HistoryStore, import_id: str, as_of: dt.datetime | str) -> str:
    """The ``as_of`` that a batch was first imported with; ``as_of`` itself for a new batch.

    It is recorded before the batch stores anything, so a replay gives untimed
    contexts the same time and replaces the same days.
    """
    path = f"{store.batches}/{import_id}"
    known = _read_table(spark, path, "as_of string").first()
    if known is not None:
        return known["as_of"]
    text = as_of if isinstance(as_of, str) else as_of.isoformat()
    spark.createDataFrame([(text,)], "as_of string").coalesce(1).write.mode("overwrite").parquet(path)
    return text


def write_imported_files(files: DataFrame, store: HistoryStore, import_id: str) -> None:
    """Record the files an import took and how many of their lines it stored and refused,
    replacing only ``import_id``'s partition."""
    (
        files.select("file_name", "file_path", "lines", "stored", "refused")
        .withColumn("import_id", F.lit(import_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("import_id")
        .parquet(store.imported_files)
    )


def read_imported_files(spark: SparkSession, store: HistoryStore) -> DataFrame:
    return _read_table(spark, store.imported_files, IMPORTED_FILES)
