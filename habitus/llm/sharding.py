"""Sharding by fixed virtual slots and a versioned slot-to-shard map.

A record's id decides its slot, once and for all. Slots, thousands of them,
are dealt to shards by their bytes, and the map from slot to shard is stored
with a version. Growing the set of shards edits the map: some slots move to
the new shard and every other record stays where it is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitus.llm.storage import shared_path, table

SLOTS = 4096
ROW_OVERHEAD = 16


def slot_of(id_col: str, slots: int = SLOTS):
    """The virtual slot of an id; ids that are null share one slot."""
    return F.pmod(F.xxhash64(id_col), F.lit(slots)).cast("int")


def slot_bytes(sized: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes in each slot, by slot number: ``slots`` numbers, whatever the data."""
    found = sized.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()
    by_slot = {r["virtual_slot"]: r["bytes"] for r in found}
    return [by_slot.get(slot, 0) for slot in range(slots)]


def balanced_map(weights: list[int], shards: int) -> list[int]:
    """The shard of each slot: the largest slots first, each to the lightest shard."""
    loads = [(0, shard) for shard in range(shards)]
    shard_of = [0] * len(weights)
    for slot in sorted(range(len(weights)), key=lambda s: (-weights[s], s)):
        load, shard = loads[0]
        shard_of[slot] = shard
        heapq.heapreplace(loads, (load + weights[slot], shard))
    return shard_of


def grown_map(weights: list[int], shard_of: list[int]) -> list[int]:
    """``shard_of`` with one more shard, which takes slots from the fullest shards.

    The new shard fills up to the mean load; no slot moves between old shards.
    """
    new = max(shard_of) + 1
    target = sum(weights) / (new + 1)
    slots_in: dict[int, list[int]] = {}
    loads = [0] * new
    for slot in sorted(range(len(weights)), key=lambda s: (weights[s], s)):
        slots_in.setdefault(shard_of[slot], []).append(slot)
        loads[shard_of[slot]] += weights[slot]
    fullest = [(-load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(fullest)
    grown, moved = list(shard_of), 0
    while fullest:
        load, shard = heapq.heappop(fullest)
        while slots_in.get(shard) and moved + weights[slots_in[shard][-1]] > target:
            slots_in[shard].pop()
        if not slots_in.get(shard) or -load <= target:
            continue
        slot = slots_in[shard].pop()
        grown[slot], moved = new, moved + weights[slot]
        heapq.heappush(fullest, (load + weights[slot], shard))
    return grown


def save_map(spark: SparkSession, shard_of: Iterable[int], root: str, version: int) -> DataFrame:
    """Store a map (virtual_slot, shard) as ``<root>/version=<version>`` and read it back."""
    listed = F.split(F.lit(",".join(map(str, shard_of))), ",")
    rows = spark.range(1).select(F.posexplode(listed).alias("virtual_slot", "shard"))
    path = f"{root}/version={version}"
    rows.select("virtual_slot", F.col("shard").cast("int")).write.parquet(path)
    return load_map(spark, root, version)


def load_map(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The stored map of one version."""
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{root}/version={version}")


def add_shard(sized: DataFrame, root: str, version: int) -> DataFrame:
    """Grow the stored map of ``version`` by one shard, by the present bytes of its slots, and save it as the next version.

    ``sized`` has the ``virtual_slot`` and ``size`` of every record.
    """
    spark = sized.sparkSession
    # One row per slot of the map.
    shard_of = [r["shard"] for r in load_map(spark, root, version).orderBy("virtual_slot").collect()]
    return save_map(spark, grown_map(slot_bytes(sized, len(shard_of)), shard_of), root, version + 1)


def numbered(sized: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """``sized`` with its ``shard`` and ``slot``: the place in the shard, gapless from 0.

    Records are numbered within their virtual slot, and the rows of the
    shard's earlier slots are added, so no task orders a whole shard.
    """
    in_slot = Window.partitionBy("virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = sized.groupBy("virtual_slot").agg(F.count("*").alias("n"))
    # One row per slot of the map.
    starts = F.broadcast(
        counts.join(F.broadcast(slot_map), "virtual_slot").select(
            "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
        )
    )
    place = F.row_number().over(in_slot.orderBy(*order)) - 1
    return sized.withColumn("place", place).join(starts, "virtual_slot").withColumn("slot", F.col("start") + F.col("place"))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """The shard of every document, with near-equal bytes in all shards.

    A null text has no bytes, and every row counts 16 bytes more. Equal rows
    get places of their own; an empty table gives an empty result.
    """
    docs = table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        slot_of("doc_id").alias("virtual_slot"),
    )
    shard_of = balanced_map(slot_bytes(sized), shards)
    slot_map = save_map(spark, shard_of, shared_path(spark, "shard-map"), version=1)
    return numbered(sized, slot_map, ["doc_id", "text_crc32", "size"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
