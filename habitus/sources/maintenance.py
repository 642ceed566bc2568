"""Keeping a stored context history small and clean."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitus import schemas
from habitus.sources.history import HistoryStore, finish_rewrite, path_exists, read_history, rewrite_days

#: Several files of one import and day are merged if they are smaller than this on average.
SMALL_FILE = 4 << 20


def one_row_per_context(contexts: DataFrame) -> DataFrame:
    """Of stored copies of a context, the one with the smallest import id; contexts without an id all stay.

    Copies are combined before the shuffle, however many there are.
    """
    rest = [c for c in schemas.HISTORY.fieldNames() if c not in ("context_id", "day")]
    kept = contexts.where("context_id IS NOT NULL").groupBy("context_id", "day").agg(F.min_by(F.struct(*rest), "import_id").alias("kept"))
    return kept.select("context_id", "day", "kept.*").unionByName(contexts.where("context_id IS NULL"))


def _days(rows: DataFrame) -> list:
    return sorted(r.day for r in rows.select("day").distinct().collect())


def compact_history(spark: SparkSession, store: HistoryStore, small_file: int = SMALL_FILE) -> None:
    """Keep each context once and merge the small files of each day.

    Copies of a context differ at most in their import id, and so lie on the
    same day. Only days that hold copies, or several small files of an import,
    are rewritten; an import keeps at least one file on each day where it has
    contexts left. Compacting again changes nothing.
    """
    finish_rewrite(spark, store)
    stored = read_history(spark, store)
    copied = stored.where("context_id IS NOT NULL").groupBy("day", "context_id").count().where("count > 1")
    files = stored.select("day", "import_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).distinct()
    sizes = files.groupBy("day", "import_id").agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))
    scattered = sizes.where((F.col("files") > 1) & (F.col("bytes") < F.col("files") * small_file))
    rewrite_days(spark, store, _days(copied.select("day").union(scattered.select("day"))), one_row_per_context)


def erase_entities(spark: SparkSession, store: HistoryStore, entity_ids: Iterable[str]) -> None:
    """Remove all contexts of the given entities from the files of a history; everything else stays as it is.

    Ids compare exactly. Only days that hold such a context are rewritten,
    each as a whole, so nothing of it remains in files that readers skip.
    Erasing again changes nothing. While a write to the history is under way,
    or has left its temporary files after it was stopped, this raises an error:
    those files may hold the same entities.
    """
    ids = list(entity_ids)
    if not ids:
        return
    temporary = f"{store.contexts}/_temporary"
    if path_exists(spark, temporary):
        raise RuntimeError(f"{temporary} belongs to another write; let it end, or remove what it left, before erasing")
    finish_rewrite(spark, store)
    erased = F.col("entity.id").isin(ids)
    days = _days(read_history(spark, store).where(erased))
    rewrite_days(spark, store, days, lambda contexts: contexts.where(F.col("entity.id").isNull() | ~erased))
