"""Sequential patterns: mining, filtering, ranking and matching."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitus.functions.columns import contains_pattern, sort_itemsets
from habitus.session import materialize


def _clean_sequences(sequences: DataFrame) -> DataFrame:
    """Drop null sequences, null items and repeated items inside a step."""
    steps = F.transform(
        "sequence", lambda s: F.array_distinct(F.filter(s, lambda x: x.isNotNull()))
    )
    return sequences.where(F.col("sequence").isNotNull()).select(steps.alias("sequence"))


def least_count(n: int, min_support: float) -> int:
    """``ceil(n * min_support)`` for the support as written: 7 for 0.07 of 100."""
    return math.ceil(n * Fraction(repr(float(min_support))))


def _long_enough(sequences: DataFrame, least: int, min_steps: int) -> DataFrame:
    """Sequences that still have ``min_steps`` steps without the items that fewer than ``least`` of them hold."""
    long = sequences.where(F.size("sequence") >= min_steps)
    items = long.select(F.explode(F.array_distinct(F.flatten("sequence"))).alias("item"))
    # At most 1 / min_support times the items of an average sequence.
    frequent = [r["item"] for r in items.groupBy("item").count().where(F.col("count") >= least).collect()]
    steps = F.transform("sequence", lambda step: F.filter(step, lambda item: item.isin(frequent)))
    kept = long.select(F.filter(steps, lambda step: F.size(step) > 0).alias("sequence"))
    return kept.where(F.size("sequence") >= min_steps)


def mine_patterns(
    sequences: DataFrame,
    min_support: float,
    max_length: int,
    max_local_proj_db_size: int = 32_000_000,
    min_steps: int = 1,
) -> DataFrame:
    """Every pattern of at least ``min_steps`` itemsets in at least ``ceil(N * min_support)`` sequences.

    Uses Spark ML's PrefixSpan: frequency counts the sequences that contain
    the pattern, with gaps allowed and each step holding a whole pattern
    itemset. ``max_length`` bounds the number of items, not itemsets. Items
    inside each result itemset are sorted by code point.

    Only sequences of ``min_steps`` steps with frequent items can hold such a
    pattern, so the others count towards N but are not searched.

    PrefixSpan reads its input several times, so the cleaned sequences are
    persisted while mining and the result is checkpointed before they are
    released.
    """
    if not 0.0 <= min_support <= 1.0:
        raise ValueError("min_support must lie in [0, 1]")
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    clean = _clean_sequences(sequences).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = clean.count()
        least = least_count(n, min_support)
        searched, size = clean, n
        if min_steps > 1:
            searched = _long_enough(clean, least, min_steps).persist(StorageLevel.MEMORY_AND_DISK)
            size = searched.count()
            if size < least:  # no pattern can be frequent, so there is nothing to search
                searched, size = searched.limit(0), 0
        miner = PrefixSpan(
            # Half a sequence below the exact threshold: rounding cannot reach the next count.
            minSupport=max(0.0, (least - 0.5) / size) if size else float(min_support),
            maxPatternLength=min(int(max_length), 2**31 - 1),
            maxLocalProjDBSize=int(max_local_proj_db_size),
            sequenceCol="sequence",
        )
        found = miner.findFrequentSequentialPatterns(searched)
        if min_steps > 1:
            found = found.where((F.size("sequence") >= min_steps) & (F.col("freq") >= least))
        result = materialize(
            found.select(
                sort_itemsets("sequence").alias("pattern"), F.col("freq").cast("long").alias("frequency")
            )
        )
        searched.unpersist()
    finally:
        clean.unpersist()
    return result


def filter_patterns(patterns: DataFrame, min_steps: int = 6, distinct_steps: bool = True) -> DataFrame:
    """Keep patterns of at least ``min_steps`` itemsets; with ``distinct_steps`` no itemset may repeat.

    Itemsets compare as ordered lists. Frequency is passed through.
    """
    keep = F.size("pattern") >= min_steps
    if distinct_steps:
        keep = keep & (F.size(F.array_distinct("pattern")) == F.size("pattern"))
    return patterns.where(keep)


def top_patterns(patterns: DataFrame, k: int = 20) -> DataFrame:
    """Patterns ranked by frequency, ties kept: rank is 1 + the number strictly more frequent.

    Only the distinct frequencies are ranked, and at most ``k`` of them can
    reach a rank of ``k`` or less, so the ranking step is bounded by ``k``
    whatever the number of patterns.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    per_frequency = patterns.groupBy("frequency").agg(F.count(F.lit(1)).alias("n"))
    top = per_frequency.orderBy(F.desc("frequency")).limit(k)
    higher = Window.orderBy(F.desc("frequency")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = top.select(
        "frequency", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).cast("long").alias("rank")
    ).where(F.col("rank") <= k)
    return patterns.join(F.broadcast(ranks), "frequency").select("pattern", "frequency", "rank")


def match_patterns(sequences: DataFrame, patterns: DataFrame, itemsets: bool = False) -> DataFrame:
    """One row per sequence and pattern it contains (steps in order, gaps allowed).

    Each sequence is paired only with patterns whose first step it holds: the
    sequence travels with each of its distinct steps into an equi-join on the
    pattern's first step, and the subsequence test is a JVM fold. With
    ``itemsets`` a pattern step matches a step that holds all its items (the
    join then keys on the first item of the first itemset). When the pattern
    side measures below the broadcast threshold, adaptive execution
    broadcasts it and the sequences are not shuffled at all.
    """
    key = ["entity_id", "window_start"]
    if itemsets:
        firsts = F.array_distinct(F.flatten("sequence"))
        pat_first = F.element_at(F.element_at("pattern", 1), 1)
    else:
        firsts = F.array_distinct("sequence")
        pat_first = F.element_at("pattern", 1)
    seq_steps = sequences.select(*key, "sequence", F.explode(firsts).alias("first"))
    pat = patterns.select("pattern", pat_first.alias("first"))
    return (
        seq_steps.join(pat, "first")
        .where(contains_pattern("sequence", "pattern", itemsets=itemsets))
        .select(*key, "pattern")
    )


def entity_pattern_days(matches: DataFrame) -> DataFrame:
    """For each entity and pattern, the number of its sequences containing the pattern."""
    return matches.groupBy("entity_id", "pattern").agg(F.count(F.lit(1)).alias("days"))


def item_support(itemsets: DataFrame, interval_col: str = "window_start") -> DataFrame:
    """Per distinct item, the number of sequences holding it at least once, and its share.

    Works on itemset rows that carry their sequence key (entity_id and
    ``interval_col``), so no sequence arrays are built: the distinct
    (item, sequence) pairs are counted per item with map-side combining.
    """
    pairs = itemsets.select("entity_id", interval_col, F.explode(F.array_distinct("items")).alias("item"))
    n = itemsets.select("entity_id", interval_col).distinct().count()
    counts = pairs.groupBy("item").agg(F.count_distinct("entity_id", interval_col).alias("sequences"))
    return counts.select(
        "item",
        F.col("sequences").cast("long").alias("sequences"),
        (F.col("sequences") / F.lit(float(n)) if n else F.lit(None).cast("double")).alias("share"),
    )


def approx_item_support(itemsets: DataFrame, interval_col: str = "window_start", rsd: float = 0.01) -> DataFrame:
    """Item support estimated with HyperLogLog sketches.

    Each task merges sketches of the sequence keys per item before the
    shuffle. A sketch starts as a short list of keys, so rare items stay small,
    and a hot item costs one full sketch per task. ``rsd`` is the relative
    standard error of large counts; small counts are exact. ``share`` divides
    by the exact number of sequences.
    """
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    key = F.xxhash64("entity_id", interval_col)
    pairs = itemsets.select(key.alias("seq"), F.explode(F.array_distinct("items")).alias("item"))
    n = itemsets.select("entity_id", interval_col).distinct().count()
    counts = pairs.groupBy("item").agg(F.hll_sketch_estimate(F.hll_sketch_agg("seq", registers)).alias("sequences"))
    return counts.select(
        "item",
        F.col("sequences").cast("long").alias("sequences"),
        (F.col("sequences") / F.lit(float(n)) if n else F.lit(None).cast("double")).alias("share"),
    )
