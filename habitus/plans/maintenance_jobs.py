"""Maintenance of stored tables: merging and erasing contexts, and keeping day sequences current."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitus.functions.columns import utc_day
from habitus.operators.contexts import compose_contexts, refused_records, timestamp_literal
from habitus.operators.pattern_history import run_id
from habitus.operators.sequences import DAY_MS, build_sequences, fuse_itemsets
from habitus.plans.import_jobs import import_records
from habitus.plans.routines import routine_itemsets
from habitus.plans.tables import read_table
from habitus.session import scratch_path
from habitus.sources.history import (
    HistoryStore,
    append_quarantine,
    overwrite_batch,
    path_exists,
    read_history,
    with_partitions,
)
from habitus.sources.maintenance import compact_history, erase_entities

FIRST_ROUND = dt.datetime(2025, 9, 8, tzinfo=dt.timezone.utc)
ROUND = dt.timedelta(days=7)
SEQUENCES = "entity_id string, window_start timestamp, sequence array<array<string>>, refreshed_at timestamp, day date"


def compact_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A history that imported everything twice, compacted to one row per context and few files per day."""
    store = HistoryStore(scratch_path(spark, "history"))
    records = read_table(spark, tables_dir, "context_log")
    import_records(records, store, "a")
    import_records(records, store, "b")
    compact_history(spark, store)
    return read_history(spark, store)


def erase_entities_job(spark: SparkSession, tables_dir: str, entity_ids: Iterable[str] = ("hub-5e2a91c07d3b",)) -> DataFrame:
    """The imported history after all contexts of some entities, by default one faulty hub, have been erased."""
    store = HistoryStore(scratch_path(spark, "history"))
    import_records(read_table(spark, tables_dir, "context_log"), store, "import-1")
    erase_entities(spark, store, entity_ids)
    return read_history(spark, store)


def import_round(records: DataFrame, store: HistoryStore, start: dt.datetime | None, end: dt.datetime) -> None:
    """Store the records uploaded from ``start`` until before ``end``, which is the time of those without one.

    The import is named after ``end``; repeating it replaces what it stored.
    """
    taken = records.where(F.col("uploaded_at") < timestamp_literal(end))
    if start is not None:
        taken = taken.where(F.col("uploaded_at") >= timestamp_literal(start))
    append_quarantine(refused_records(taken, "context_log"), store, run_id(end), mode="overwrite")
    overwrite_batch(with_partitions(compose_contexts(taken, as_of=end), run_id(end)), store)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """The sequences that :func:`refresh_sequences` keeps below ``path``."""
    stored = f"{path}/sequences"
    if not path_exists(spark, stored):
        return spark.createDataFrame([], SEQUENCES).drop("day")
    return spark.read.schema(SEQUENCES).parquet(stored).drop("day")


def refresh_sequences(spark: SparkSession, store: HistoryStore, path: str) -> None:
    """Bring the stored day sequences below ``path`` up to date with a history filled by :func:`import_round`.

    A list of the imports already taken in is kept beside the sequences. Days
    to which other imports have added contexts are built again from the
    history's partitions of those days; all others stay as they are. The list
    grows last, so a refresh that was stopped is made up for by the next one.
    ``refreshed_at`` is the end of the last round that brought the entity a
    step on that day.
    """
    stored = read_history(spark, store)
    imports = stored.select("day", "import_id").distinct()
    if path_exists(spark, f"{path}/imports"):
        imports = imports.join(spark.read.schema("import_id string").parquet(f"{path}/imports"), "import_id", "left_anti")
    new = imports.collect()  # a row per new import and day
    if not new:
        return
    itemsets = routine_itemsets(stored.where(F.col("day").isin(sorted({r.day for r in new}))), keep=["import_id"])
    round_end = F.to_timestamp(F.max("import_id"), "yyyyMMdd'T'HHmmssSSSSSSX").alias("refreshed_at")
    sequences = fuse_itemsets(build_sequences(itemsets, DAY_MS, round_end)).withColumn("day", utc_day("window_start"))
    (
        sequences.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(f"{path}/sequences")
    )
    spark.createDataFrame([(i,) for i in sorted({r.import_id for r in new})], "import_id string").coalesce(1).write.mode("append").parquet(f"{path}/imports")


def round_ends(records: DataFrame, first: dt.datetime = FIRST_ROUND) -> Iterator[dt.datetime]:
    """Weekly ends from ``first`` until every record has been uploaded before one."""
    last = records.agg(F.unix_micros(F.max("uploaded_at"))).first()[0]
    end = first
    yield end
    while last is not None and last >= int(end.timestamp()) * 1_000_000:
        end += ROUND
        yield end


def refresh_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day sequences refreshed after each week's uploads, late records included."""
    records = read_table(spark, tables_dir, "context_log")
    store = HistoryStore(scratch_path(spark, "history"))
    start = None
    for end in round_ends(records):
        import_round(records, store, start, end)
        refresh_sequences(spark, store, f"{store.root}/days")
        start = end
    return read_sequences(spark, f"{store.root}/days")
