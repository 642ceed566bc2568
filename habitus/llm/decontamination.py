"""Finding benchmark passages in documents with spaced seeds.

A seed is a hash of some words of a window, chosen by a fixed mask; the words
at the mask's zeros may differ. Seeds of the benchmark and of the documents
are joined, and around every hit the two texts are compared word by word, so
a copied passage is found although words in it were replaced. Benchmark items
shorter than a window have one seed of all their words, and are found when
copied whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from habitus.llm.storage import table, with_row_numbers, written
from habitus.llm.words import lists, run_hashes, utf8, word_hashes

#: Windows of 12 words of which 8 count.
MASKS = ("111011010011", "110100111011", "101111001101")
WINDOW = len(MASKS[0])
#: Equal words that make an overlap, and what one replaced word in it costs.
MIN_WORDS = 12
MISMATCH = 3
#: Equal words below which an overlap, then with a short item, is no sign of copying.
LEAST_WORDS = 8
#: Benchmark items compared with a text in one go.
ITEMS_AT_ONCE = 500
#: Bits of the filter that keeps most seeds of clean texts out of the join.
FILTER_BITS = 24

_PICKED = [[i for i, bit in enumerate(mask) if bit == "1"] for mask in MASKS]


def _text_seeds(text: np.ndarray, short: list[int] | None) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of one text and the places where their windows begin.

    Runs of ``short`` lengths have seeds too, each at its first place only;
    with None, a text shorter than a window has the seed of all its words.
    """
    words = word_hashes(text)
    if short is None:
        short = [len(words)] if 0 < len(words) < WINDOW else []
    by_mask = [run_hashes(words, picked) + np.uint64(m) for m, picked in enumerate(_PICKED)]
    places = [np.arange(len(s), dtype=np.int32) for s in by_mask]
    for n in short:
        runs, first = np.unique(run_hashes(words, list(range(n))) + np.uint64(len(MASKS) + n), return_index=True)
        by_mask.append(runs)
        places.append(first.astype(np.int32))
    return np.concatenate(by_mask), np.concatenate(places)


@F.arrow_udf(IntegerType())
def _n_words(texts: pa.Array) -> pa.Array:
    return pa.array([len(word_hashes(text)) for text in utf8(texts)], pa.int32())


def _seed_column(text: str, seen: np.ndarray | None = None, short: list[int] | None = None):
    """(seed, pos) of every window of a text and of runs of ``short`` lengths; with ``seen``, only of seeds in that filter."""

    @F.arrow_udf("struct<seeds: array<bigint>, places: array<int>>")
    def find(texts: pa.Array) -> pa.Array:
        seeds, places = [], []
        for data in utf8(texts):
            seed, place = _text_seeds(data, short)
            if seen is not None:
                bit = seed >> np.uint64(64 - FILTER_BITS)
                known = (seen[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                seed, place = seed[known], place[known]
            seeds.append(seed.view(np.int64))
            places.append(place)
        return pa.StructArray.from_arrays([lists(seeds, pa.int64()), lists(places, pa.int32())], ["seeds", "places"])

    return find(text)


def _exploded(found: DataFrame, *keys: str) -> DataFrame:
    both = F.inline(F.arrays_zip(F.col("found.seeds").alias("seed"), F.col("found.places").alias("place")))
    return found.select(*keys, both.alias("seed", "place"))


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bitmap of the first ``FILTER_BITS`` bits of all seeds: 2 MB, whatever the benchmark."""
    bit = F.shiftrightunsigned("seed", 64 - FILTER_BITS) + 1
    parts = (
        seeds.groupBy(F.bitmap_bucket_number(bit).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        .collect()
    )
    whole = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for r in parts:
        size = len(r["bits"])
        whole[(r["part"] - 1) * size : r["part"] * size] = np.frombuffer(bytes(r["bits"]), np.uint8)
    return whole


def overlap(text: np.ndarray, item: np.ndarray, diagonal: int) -> int:
    """Equal words in the best-matching stretch of two hashed texts, ``diagonal`` words apart."""
    start, end = max(0, -diagonal), min(len(item), len(text) - diagonal)
    if end <= start:
        return 0
    same = item[start:end] == text[start + diagonal : end + diagonal]
    score = np.r_[0, np.cumsum(np.where(same, 1, -MISMATCH))]
    gain = score - np.minimum.accumulate(score)
    last = int(gain.argmax())
    first = int(score[: last + 1].argmin())
    return int(same[first:last].sum())


@F.arrow_udf(ArrayType(IntegerType()))
def _overlaps(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """For every hit of a text, (item_text, diagonals), the equal words of its best overlap."""
    found = []
    for text, items in zip(utf8(texts), hits):
        words = word_hashes(text)
        item_words = [word_hashes(item) for item in utf8(items.values.field("item_text"))]
        diagonals = items.values.field("diagonals").to_pylist()
        found.append(np.array([max(overlap(words, item, d) for d in at) for item, at in zip(item_words, diagonals)], np.int32))
    return lists(found, pa.int32())


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Overlaps of ``docs`` (row, text) with ``benchmark`` (item_id, text): (row, item_id, n_words).

    An overlap has ``min_words`` equal words or more, at most one in four of
    its words replaced. An item with fewer words is found when copied whole, be
    it a single word. Of items with the same text the smallest id stands for
    all. Null and empty texts have none.

    The hits of a document are gathered before they meet its text, which then
    travels once for every ``ITEMS_AT_ONCE`` items.
    """
    items = benchmark.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = written(items.select("item_id", F.col("text").alias("item_text"), _n_words("text").alias("item_words")), "benchmark-items")
    short = [r["item_words"] for r in items.where(F.col("item_words").between(1, WINDOW - 1)).select("item_words").distinct().collect()]
    item_seeds = written(_exploded(items.select("item_id", _seed_column("item_text").alias("found")), "item_id"), "benchmark-seeds")
    near = docs.select("row", _seed_column("text", seed_filter(item_seeds), short).alias("found"))
    hits = (
        _exploded(near, "row")
        .withColumnRenamed("place", "text_place")
        .join(item_seeds, "seed")
        .groupBy("row", "item_id")
        .agg(F.collect_set(F.col("text_place") - F.col("place")).alias("diagonals"))
    )
    part = F.floor((F.row_number().over(Window.partitionBy("row").orderBy("item_id")) - 1) / ITEMS_AT_ONCE)
    hit = F.struct("item_id", "item_words", "item_text", "diagonals")
    gathered = written(hits, "seed-hits").join(items, "item_id").withColumn("part", part).groupBy("row", "part").agg(F.collect_list(hit).alias("hits"))
    checked = gathered.join(docs, "row").select("row", "hits", _overlaps("text", "hits").alias("n_words"))
    pairs = checked.select("row", F.inline(F.arrays_zip("hits.item_id", "hits.item_words", "n_words")).alias("item_id", "item_words", "n_words"))
    return pairs.where(F.col("n_words") >= F.least(F.lit(min_words), "item_words")).select("row", "item_id", "n_words")


def with_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` (with a ``text``) as ``doc``, and their ``items``: item_id and n_words.

    ``items`` is null for a document that overlaps no benchmark item. Every
    row is judged by itself, so repeated rows and null ids need no care.
    """
    rows = with_row_numbers(docs)
    found = benchmark_overlaps(rows.select("row", F.col("doc.text").alias("text")), benchmark, min_words)
    items = F.sort_array(F.collect_list(F.struct("item_id", "n_words"))).alias("items")
    return rows.join(written(found, "overlaps").groupBy("row").agg(items), "row", "left").select("doc", "items")


def telling(least_words: int) -> Column:
    """Those of a document's ``items`` that share at least ``least_words`` words with it; never null."""
    return F.coalesce(F.filter("items", lambda item: item["n_words"] >= least_words), F.array())


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents without a benchmark passage, with all their columns.

    Items of fewer than ``least_words`` words turn up in clean text by chance
    and drop no document.
    """
    return with_overlaps(docs, benchmark, min_words).where(F.size(telling(least_words)) == 0).select("doc.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark items it holds passages of.

    Items too short to prove anything are listed apart, in ``short_item_ids``.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_overlaps(docs, table(spark, tables_dir, "benchmark")).withColumn("passages", telling(LEAST_WORDS))
    ids = F.col("items.item_id")
    return found.select(
        "doc.doc_id",
        (F.size("passages") > 0).alias("contaminated"),
        F.coalesce(F.array_max("passages.n_words"), F.lit(0)).alias("n_words"),
        F.when(F.size("passages") > 0, F.col("passages.item_id")).alias("item_ids"),
        F.when(F.size("items") > F.size("passages"), F.array_except(ids, F.col("passages.item_id"))).alias("short_item_ids"),
    )
