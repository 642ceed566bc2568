"""Exact deduplication over an extendible-hash index kept as shared files.

The index maps the 64-bit hash of a normalised text to the document that
represents it. Its directory starts as one bucket of all keys and doubles
where a bucket holds more keys than its capacity, so buckets are key ranges of
bounded size. One task owns a range: it chains the different texts that share
a key. A document finds its group by bucket and key, then by its text in the
chain. Texts are told apart by their bytes, never by the short hash alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitus.llm.storage import table, with_row_numbers, written

BUCKET_CAPACITY = 1000
MAX_DEPTH = 16


def normalised(text: str | Column) -> Column:
    """The text without spaces, tabs and line breaks; null counts as empty.

    Plain replacements take half the time of a regular expression here.
    """
    body = F.coalesce(text, F.lit(""))
    for space in " \n\t\r\v\f":
        body = F.replace(body, F.lit(space), F.lit(""))
    return body


def directory(keys: DataFrame, capacity: int, max_depth: int) -> DataFrame:
    """The bucket of each directory slot, from a table with one row per ``key``.

    A slot is the first ``max_depth`` bits of a key. A bucket spans all slots
    that share a shorter prefix: the shortest one whose keys fit the capacity.
    At most ``2 ** max_depth`` rows: (slot, bucket), where the bucket's number
    is its first slot.
    """
    slots = keys.groupBy(F.shiftrightunsigned("key", 64 - max_depth).alias("slot")).agg(F.count("*").alias("n"))
    prefixes = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth"))
    first_slot = F.expr(f"shiftleft(shiftright(slot, {max_depth} - depth), {max_depth} - depth)")
    buckets = prefixes.groupBy("depth", first_slot.alias("bucket")).agg(
        F.sum("n").alias("n"), F.collect_list("slot").alias("slots")
    )
    fitting = buckets.where((F.col("n") <= capacity) | (F.col("depth") == max_depth))
    return (
        fitting.select("depth", "bucket", F.explode("slots").alias("slot"))
        .groupBy("slot")
        .agg(F.min_by("bucket", "depth").alias("bucket"))
    )


def with_buckets(keyed: DataFrame, slots: DataFrame, max_depth: int) -> DataFrame:
    """``keyed`` with the ``bucket`` of each ``key``; the directory has at most ``2 ** max_depth`` small rows, whatever the corpus."""
    slot = F.shiftrightunsigned("key", 64 - max_depth)
    return keyed.withColumn("slot", slot).join(F.broadcast(slots), "slot").drop("slot")


def build_index(texts: DataFrame, capacity: int = BUCKET_CAPACITY, max_depth: int = MAX_DEPTH) -> tuple[DataFrame, DataFrame]:
    """The directory and the buckets of ``texts`` (key, body, rank), both written to the shared folder.

    Rows with equal bodies form a group, represented by the smallest ``rank``.
    Copies are combined before the shuffle, so a text that fills a third of the
    corpus costs one row per task. Buckets hold (bucket, key, chain), where
    ``chain`` lists the groups whose texts share the key: sha256, head and
    group_size. With 64-bit keys hardly any chain has a second link.
    """
    groups = written(
        texts.groupBy("key", "body")
        .agg(F.min("rank").alias("head"), F.count("*").alias("group_size"))
        .select("key", F.sha2("body", 256).alias("sha256"), "head", "group_size"),
        "text-groups",
    )
    slots = written(directory(groups.select("key").distinct(), capacity, max_depth), "text-directory")
    owned = with_buckets(groups, slots, max_depth).repartitionByRange("bucket", "key")
    chain = F.sort_array(F.collect_list(F.struct("sha256", "head", "group_size")))
    return slots, written(owned.groupBy("bucket", "key").agg(chain.alias("chain")), "text-index")


def with_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    key_of: Callable[[Column], Column] = F.xxhash64,
    capacity: int = BUCKET_CAPACITY,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """``docs`` as ``doc``, with the group of each document as one struct column ``copies``.

    Of equal texts the row with the most characters stays, then the smallest
    id, then the first row: repeated rows leave one. A null id loses to any
    other. ``copies`` holds keep_id, group_size, kept and text_sha256 (of the
    normalised text). An empty table gives an empty result. ``key_of`` makes
    the 64-bit key of a text; a poor one costs time, not right groups.
    """
    rows = with_row_numbers(docs)
    text, row_id = F.col("doc")[text_col], F.col("doc")[id_col]
    rank = F.struct(
        (-F.length(F.coalesce(text, F.lit("")))).alias("shortness"),
        row_id.isNull().alias("no_id"),
        row_id.alias("id"),
        "row",
    )
    texts = rows.select(normalised(text).alias("body"), rank.alias("rank")).withColumn("key", key_of(F.col("body")))
    slots, buckets = build_index(texts, capacity, max_depth)
    keyed = rows.select("doc", "row", normalised(text).alias("body")).select(
        "doc", "row", key_of(F.col("body")).alias("key"), F.sha2("body", 256).alias("text_sha256")
    )
    links = buckets.select("bucket", "key", F.inline("chain")).withColumnRenamed("sha256", "text_sha256")
    copies = F.struct(
        F.col("head.id").alias("keep_id"), "group_size", (F.col("row") == F.col("head.row")).alias("kept"), "text_sha256"
    )
    return with_buckets(keyed, slots, max_depth).join(links, ["bucket", "key", "text_sha256"]).select("doc", copies.alias("copies"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of ``docs`` that stay, with all their columns."""
    return with_groups(docs, id_col, text_col).where("copies.kept").select("doc.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which text each document repeats, and whether the document stays."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_groups(docs).select("doc.doc_id", "copies.*")
