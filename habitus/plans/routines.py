"""Routine mining jobs: contexts to day sequences to frequent step patterns.

The chain is compose → itemsets → drop ``Door`` records → sequences per
entity and window → (fusion) → PrefixSpan → pattern filter. The pre-mining
filter runs before sequences are built, so it changes N, the number of
sequences that the support threshold is a share of.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitus.functions.columns import utc_day
from habitus.operators.contexts import (
    ROUTINE_ATTRIBUTES,
    context_itemsets,
    exclude_contexts,
    exclude_itemsets,
    timestamp_literal,
)
from habitus.operators.patterns import filter_patterns, mine_patterns
from habitus.operators.sequences import DAY_MS, build_sequences, fuse_itemsets

ROUTINE_STEPS = 6
ROUTINE_SUPPORT = 0.03


def routine_itemsets(
    contexts: DataFrame,
    attributes: Mapping[str, Iterable[str]] | None = ROUTINE_ATTRIBUTES,
    needle: str | None = "Door",
    keep: Iterable[str] = (),
) -> DataFrame:
    """Itemsets of the chosen attribute keys, without records holding ``needle``.

    Where the needle allows it, records are dropped on their maps before the
    items are built, which gives the same rows for less work. ``keep`` names
    further columns of ``contexts`` to pass on.
    """
    if needle is None:
        return context_itemsets(contexts, attributes, keep=keep)
    if exclude_contexts(contexts, needle, attributes) is not None:
        return context_itemsets(contexts, attributes, exclude=needle, keep=keep)
    return exclude_itemsets(context_itemsets(contexts, attributes, keep=keep), needle)


def routine_sequences(
    contexts: DataFrame,
    attributes: Mapping[str, Iterable[str]] | None = ROUTINE_ATTRIBUTES,
    needle: str | None = "Door",
    interval_ms: int | None = DAY_MS,
    fuse: bool = True,
) -> DataFrame:
    """One sequence per entity and window (UTC days by default), steps optionally fused."""
    sequences = build_sequences(routine_itemsets(contexts, attributes, needle), interval_ms)
    return fuse_itemsets(sequences) if fuse else sequences


def mine_routines(
    sequences: DataFrame,
    min_support: float = ROUTINE_SUPPORT,
    max_length: int = ROUTINE_STEPS,
    min_steps: int = ROUTINE_STEPS,
) -> DataFrame:
    """Patterns of at least ``min_steps`` pairwise different steps and at most
    ``max_length`` items, found in at least ``ceil(N * min_support)`` sequences."""
    mined = mine_patterns(sequences, min_support, max_length, min_steps=min_steps)
    return filter_patterns(mined, min_steps=min_steps, distinct_steps=True)


def mine_daily_routines(
    contexts: DataFrame,
    min_support: float = ROUTINE_SUPPORT,
    steps: int = ROUTINE_STEPS,
    attributes: Mapping[str, Iterable[str]] | None = ROUTINE_ATTRIBUTES,
    fuse: bool = True,
) -> DataFrame:
    """Daily routines: patterns of exactly ``steps`` different steps over entity-day sequences.

    With fusion each step is one context (its room and activity joined by a
    comma). Without it a pattern itemset may match part of a context and
    ``steps`` bounds the items, so only patterns of single items remain.
    """
    sequences = routine_sequences(contexts, attributes, interval_ms=DAY_MS, fuse=fuse)
    return mine_routines(sequences, min_support, max_length=steps, min_steps=steps)


def in_period(contexts: DataFrame, start: dt.datetime | str, end: dt.datetime | str) -> DataFrame:
    """Contexts with ``start <= time < end``; on a stored history the filter on
    ``day`` prunes partitions before the time filter runs."""
    lo, hi = timestamp_literal(start), timestamp_literal(end)
    out = contexts
    if "day" in contexts.columns:
        out = out.where((F.col("day") >= utc_day(lo)) & (F.col("day") <= utc_day(hi)))
    return out.where((F.col("time") >= lo) & (F.col("time") < hi))


def write_patterns(patterns: DataFrame, path: str) -> DataFrame:
    """Store a patterns table at a new ``path`` and return it as read back."""
    patterns.select("pattern", F.col("frequency").cast("long")).write.parquet(path)
    return patterns.sparkSession.read.parquet(path)
