"""Near-duplicate documents by circulant MinHash with exact verification.

A document is its set of five-word shingles. Two permutations make the whole
MinHash signature: the first scatters the shingles on a circle, the second is
shifted by one place for each further coordinate. Documents that agree in a
band of the signature share a bucket and become candidates.

Large groups of copies stay cheap, and no link is lost for it:

- documents with the same shingle set are one node;
- a node whose shingles are mostly its own cannot reach the threshold and leaves;
- each bucket is first compared with one hub only, the node that meets most others;
- by then most of a bucket is usually connected. Only the nodes outside its
  largest component are paired with the others, and only compared if set sizes,
  shared shingles, distances to the hub and signatures allow a link.
"""
from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, ByteType, IntegerType, LongType, StructField, StructType

from habitus.llm.components import connected_components
from habitus.llm.storage import table, with_row_numbers, written
from habitus.llm.words import lists, mixed, run_hashes, utf8, word_hashes

SHINGLE = 5
#: Documents are linked if they share this many of a hundred shingles.
SIMILARITY = 75
#: With 32 bands of 4 coordinates, a pair at the threshold is missed once in 200,000.
BANDS = 32
ROWS = 4
#: Coordinates that two documents over the threshold have in common; fewer has a chance of one in a million.
AGREEING = 72


def shingles(text: np.ndarray) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of five words; of all words if there are fewer."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, list(range(min(SHINGLE, len(words)))))) if len(words) else words


def permuted(values: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers: each step can be undone."""
    values = (values ^ (values >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    values = (values ^ (values >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return values ^ (values >> np.uint32(16))


def signature(found: np.ndarray) -> np.ndarray:
    """``BANDS * ROWS`` minima of one permutation, shifted by one place for each of them.

    The shingle hashes are already permuted once, so their places on the
    circle of 32-bit integers do not depend on the words.
    """
    places = (found >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
    lowest = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(places), 4096):
        np.minimum(lowest, permuted(places[start : start + 4096] + shifts).min(axis=1), out=lowest)
    return lowest


@F.arrow_udf(
    StructType(
        [
            StructField("n_shingles", LongType()),
            StructField("set_hash", BinaryType()),
            StructField("bands", ArrayType(LongType())),
            StructField("marks", ArrayType(ByteType())),
        ]
    )
)
def _sketch(texts: pa.Array) -> pa.Array:
    """Of each text: size and 128-bit hash of its shingle set, band hashes, and a byte of each coordinate.

    A text without words has no hash and no bands.
    """
    sizes, sets, bands, marks = [], [], [], []
    numbers = np.arange(1, BANDS + 1, dtype=np.uint64)
    for text in utf8(texts):
        found = shingles(text)
        lowest = signature(found)
        band = numbers
        for row in lowest.reshape(BANDS, ROWS).astype(np.uint64).T:
            band = mixed(band * np.uint64(0x9E3779B97F4A7C15) + row)
        sizes.append(len(found))
        sums = np.array([mixed(found).sum(), mixed(found + np.uint64(1)).sum()], np.uint64)
        sets.append(sums.tobytes() if len(found) else None)
        bands.append(band.view(np.int64) if len(found) else np.empty(0, np.int64))
        marks.append((lowest & 0xFF).astype(np.uint8).view(np.int8))
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), lists(bands, pa.int64()), lists(marks, pa.int8())],
        ["n_shingles", "set_hash", "bands", "marks"],
    )


@F.arrow_udf(ArrayType(LongType()))
def _shingle_list(texts: pa.Array) -> pa.Array:
    return lists([shingles(text).view(np.int64) for text in utf8(texts)], pa.int64())


@F.arrow_udf(IntegerType())
def _shared(lefts: pa.Array, rights: pa.Array) -> pa.Array:
    """How many shingles two texts have in common. The same text may follow itself on the right."""
    counts, before, others = [], None, None
    for left, right in zip(utf8(lefts), utf8(rights)):
        if before is None or not np.array_equal(before, right):
            before, others = right, shingles(right)
        found = shingles(left)
        at = np.minimum(np.searchsorted(others, found), len(others) - 1)
        counts.append(int((others[at] == found).sum()))
    return pa.array(counts, pa.int32())


def _compared(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``shared`` shingles, ``union`` and whether they are ``linked``, on full texts."""
    sides = [nodes.select(F.col("node").alias(k), F.col("text").alias(f"text_{k}"), F.col("n").alias(f"n_{k}")) for k in "ab"]
    counted = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "n_a", "n_b", _shared("text_a", "text_b").alias("shared"))
    union = F.col("n_a") + F.col("n_b") - F.col("shared")
    return written(
        counted.select("a", "b", "shared", union.alias("union"), (100 * F.col("shared") >= SIMILARITY * union).alias("linked")),
        "compared",
    )


def _linkable(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """The nodes of ``placed`` (node, bucket) that may have a link at all, with their ``text``.

    ``common`` counts the shingles that other nodes have too. ``meetings``
    adds up how many others a node meets in its buckets.
    """
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    nodes = placed.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("meetings"))
    held = written(nodes.join(texts, "node"), "candidate-texts")
    own = (
        held.select("node", F.explode(_shingle_list("text")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .where("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    common = F.col("n") - F.coalesce("own", F.lit(0))
    return written(
        held.join(own, "node", "left").withColumn("common", common).drop("own").where(100 * common >= SIMILARITY * F.col("n")),
        "linkable",
    )


def _links(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """The component of every linked node, from nodes in buckets and their texts."""
    nodes = _linkable(placed, texts)
    members = placed.join(nodes.select("node", "n", "common", "meetings", "marks", "bands"), "node")
    hubs = members.groupBy("bucket").agg(F.max(F.struct("meetings", "node"))["node"].alias("hub"), F.count("*").alias("size"))
    members = written(members.join(hubs.where("size > 1").drop("size"), "bucket").where("node <> hub"), "bucket-members")

    to_hub = _compared(members.select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct(), nodes)
    components = connected_components(to_hub.where("linked"))

    distance = (1 - F.col("shared") / F.col("union")).alias("distance")
    apart = (
        members.join(to_hub.select(F.col("a").alias("node"), F.col("b").alias("hub"), "shared", distance), ["node", "hub"])
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    rest = (F.col("common") - F.col("shared")).alias("rest")
    apart = written(apart.select("bucket", "node", "n", "shared", rest, "marks", "bands", "distance", "component"), "apart")
    parts = apart.groupBy("bucket", "component").agg(F.count("*").alias("size")).groupBy("bucket")
    main = parts.agg(F.max(F.struct("size", "component"))["component"].alias("main"), F.count("*").alias("parts")).where("parts > 1")
    first, second = apart.join(main, "bucket").where("component <> main").alias("x"), apart.alias("y")
    possible = (
        (F.col("x.bucket") == F.col("y.bucket"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("x.main")) | (F.col("x.node") < F.col("y.node")))
        # Jaccard distance obeys the triangle inequality.
        & (100 * F.abs(F.col("x.distance") - F.col("y.distance")) <= 100.001 - SIMILARITY)
        # What two sets have in common lies in the hub, or in the rest that other nodes have too.
        & (
            (100 + SIMILARITY) * (F.least("x.shared", "y.shared") + F.least("x.rest", "y.rest"))
            >= SIMILARITY * (F.col("x.n") + F.col("y.n"))
        )
        & (F.size(F.filter(F.zip_with("x.marks", "y.marks", lambda p, q: p == q), lambda same: same)) >= AGREEING)
        # A pair counts in the first bucket that it shares; if one of them is the hub there, they have been compared.
        & (F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.bucket"))
    )
    pairs = first.join(second, possible).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    late = _compared(pairs, nodes).where("linked").select("a", "b")
    if late.isEmpty():
        return components
    # The late links join whole components, so only those are walked again.
    of = {k: components.select(F.col("node").alias(k), F.col("component").alias(f"component_{k}")) for k in "ab"}
    joined = late.join(of["a"], "a", "left").join(of["b"], "b", "left").select(
        F.coalesce("component_a", "a").alias("a"), F.coalesce("component_b", "b").alias("b")
    )
    merged = connected_components(joined).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    again = components.join(merged, "component", "left").select("node", F.coalesce("merged", "component").alias("component"))
    return again.union(merged.select(F.col("component").alias("node"), F.col("merged").alias("component"))).groupBy("node").agg(
        F.min("component").alias("component")
    )


def with_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as ``doc``, with the group of near copies that each belongs to.

    Further columns: n_shingles, component_id (the smallest id reachable over
    links, a null id only where there is no other) and ``kept``, true for one
    row of each group. Null and empty texts and texts without words are linked
    with nothing and stay; repeated rows are copies of each other.
    """
    rows = with_row_numbers(docs)
    texts = rows.select("row", F.col("doc")[id_col].alias("id"), F.col("doc")[text_col].alias("text"))
    sketches = written(texts.select("row", "id", _sketch("text").alias("sketch")).select("row", "id", "sketch.*"), "sketches")
    keeper = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    sets = written(
        sketches.where("n_shingles > 0")
        .groupBy("set_hash")
        .agg(
            F.min("row").alias("node"),
            F.min(keeper).alias("keeper"),
            F.any_value("n_shingles").alias("n"),
            F.any_value("bands").alias("bands"),
            F.any_value("marks").alias("marks"),
        ),
        "shingle-sets",
    )
    placed = sets.select("node", F.explode("bands").alias("bucket"))
    set_texts = sets.select("node", "n", "marks", "bands").join(texts.select(F.col("row").alias("node"), "text"), "node")
    grouped = sets.select("set_hash", "node", "keeper").join(_links(placed, set_texts), "node", "left")
    grouped = written(grouped.withColumn("component", F.coalesce("component", "node")).drop("node"), "grouped")
    keepers = grouped.groupBy("component").agg(F.min("keeper").alias("keeper"))
    found = grouped.select("set_hash", "component").join(keepers, "component").select("set_hash", "keeper")
    judged = sketches.select("row", "id", "set_hash", "n_shingles").join(found, "set_hash", "left")
    judged = judged.select(
        "row",
        "n_shingles",
        F.when(F.col("keeper").isNull(), F.col("id")).otherwise(F.col("keeper.id")).alias("component_id"),
        F.coalesce(F.col("keeper.row") == F.col("row"), F.lit(True)).alias("kept"),
    )
    return rows.join(judged, "row").drop("row")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near copies, with all its columns."""
    return with_near_copies(docs, id_col, text_col).where("kept").select("doc.*")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document, and whether the document stays."""
    found = with_near_copies(table(spark, tables_dir, "documents").select("doc_id", "text"))
    stays = F.col("doc.doc_id").eqNullSafe(F.col("component_id"))
    return found.select("doc.doc_id", "n_shingles", "component_id", stays.alias("kept"))
