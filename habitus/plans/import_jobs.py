"""Import jobs: typed records, JSON-lines feeds and databases into the context history.

Every import composes contexts, sets refused rows aside in the store's
quarantine table with their reason, and appends the rest to the history,
partitioned by UTC day and import id. Nothing is deduplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitus.operators.contexts import DEFAULT_AS_OF, compose_contexts, refused_records
from habitus.plans.routines import in_period
from habitus.plans.tables import read_table
from habitus.session import many_small_files, scratch_path
from habitus.sources import feed as feed_source
from habitus.sources.documents import parse_documents
from habitus.sources.history import (
    HistoryStore,
    append_history,
    append_quarantine,
    overwrite_batch,
    read_history,
    replace_history,
    with_partitions,
    write_documents,
)
from habitus.sources.records import read_database, read_records

NOVEMBER = (dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc))


def import_records(
    records: DataFrame,
    store: HistoryStore,
    import_id: str,
    source: str = "context_log",
    as_of: dt.datetime | str = DEFAULT_AS_OF,
) -> None:
    """Quarantine records without an entity id and append the composed rest under ``import_id``."""
    append_quarantine(refused_records(records, source), store, import_id)
    append_history(compose_contexts(records, as_of), store, import_id)


def import_json_lines(
    lines: DataFrame,
    store: HistoryStore,
    import_id: str,
    source: str = "context_feed",
    as_of: dt.datetime | str = DEFAULT_AS_OF,
) -> None:
    """Validate and parse JSON context lines (record_id, payload); quarantine refused
    lines with their reason and append the accepted contexts under ``import_id``.

    Lines are parsed once and the parsed rows are written twice (quarantine
    and history), so the parse is cached for the two writes.
    """
    parsed = feed_source.parse_context_lines(lines, as_of).cache()
    try:
        append_quarantine(feed_source.refused_lines(parsed, source), store, import_id)
        append_history(feed_source.accepted_contexts(parsed), store, import_id)
    finally:
        parsed.unpersist()


def with_line_ids(lines: DataFrame, line_ids: DataFrame | None = None) -> DataFrame:
    """Lines with a ``record_id``: from ``line_ids`` (file_name, line_no, record_id) when given,
    else from a hash of the file name and line number."""
    if line_ids is not None:
        return feed_source.attach_line_ids(lines, line_ids)
    return lines.withColumn("record_id", F.xxhash64("file_name", "line_no"))


def import_context_parquet_job(
    spark: SparkSession, tables_dir: str, import_id: str = "import-1", as_of: dt.datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """Import the typed context files into an empty history store and scan it back."""
    store = HistoryStore(scratch_path(spark, "history"))
    import_records(read_records(spark, f"{tables_dir.rstrip('/')}/context_log.parquet"), store, import_id, as_of=as_of)
    return read_history(spark, store)


def import_json_files(
    spark: SparkSession,
    files_path: str,
    store: HistoryStore,
    import_id: str,
    line_ids: DataFrame | None = None,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
) -> None:
    """Import every JSON-lines file under ``files_path``.

    When a name was delivered more than once, the earliest file counts (by
    modification time, then path).
    """
    first = feed_source.earliest_deliveries(feed_source.delivery_files(spark, files_path)).select("file_path")
    # Numbering needs the lines twice, and opening many small files again would take longer than keeping them.
    read = feed_source.read_delivered_lines(spark, files_path).persist()
    try:
        lines = feed_source.number_lines(read).join(first, "file_path", "left_semi")
        with many_small_files(spark):
            import_json_lines(with_line_ids(lines, line_ids), store, import_id, as_of=as_of)
    finally:
        read.unpersist()


def import_database(
    spark: SparkSession,
    url: str,
    table: str,
    store: HistoryStore,
    import_id: str,
    num_partitions: int | None = None,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    options: dict[str, str] | None = None,
) -> None:
    """Import typed context records read over JDBC in ``num_partitions`` id ranges, by default one per core."""
    records = read_database(spark, url, table, num_partitions=num_partitions, options=options)
    import_records(records, store, import_id, as_of=as_of)


def migrate_documents(
    spark: SparkSession, path: str, store: HistoryStore, import_id: str = "migration-1", source: str = "document_store"
) -> None:
    """Move the documents exported to ``path`` into the history, and those that cannot be stored to quarantine.

    A run replaces what an earlier one, finished or not, has stored under
    ``import_id``, and nothing else. The same documents fall on the same days,
    so the history ends with one row for each, however often it runs.
    """
    documents = parse_documents(spark.read.option("lineSep", "\n").text(path))
    refused = documents.where("reason IS NOT NULL").select(F.lit(source).alias("source"), F.col("context_id").alias("record_id"), "reason")
    append_quarantine(refused, store, import_id, mode="overwrite")
    overwrite_batch(with_partitions(documents.where("reason IS NULL"), import_id), store)


def replace_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import everything, then replace the whole store with November 2025's contexts."""
    store = HistoryStore(scratch_path(spark, "history"))
    records = read_records(spark, f"{tables_dir.rstrip('/')}/context_log.parquet")
    import_records(records, store, "import-1")
    lo, hi = NOVEMBER
    contexts = compose_contexts(records)
    replace_history(in_period(contexts, lo, hi), store, "reload-1")
    return read_history(spark, store)


def scan_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the typed context files twice (imports a and b) and scan every stored row."""
    store = HistoryStore(scratch_path(spark, "history"))
    records = read_records(spark, f"{tables_dir.rstrip('/')}/context_log.parquet")
    import_records(records, store, "a")
    import_records(records, store, "b")
    return read_history(spark, store)


def export_history_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the composed contexts as JSON-lines files and read the documents back."""
    path = scratch_path(spark, "documents")
    write_documents(compose_contexts(read_table(spark, tables_dir, "context_log")), path)
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("document"))
