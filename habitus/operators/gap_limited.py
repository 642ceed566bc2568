"""Routines done in one go: a limit on the time between their steps.

PrefixSpan knows no times. This search goes level by level instead and knows
every moment at which a pattern can end in a sequence, because a later one may
be the one that the next step is close enough to. Ends that follow each other
within the limit are kept as one run: whatever comes after its first end, and
not too long after its last, continues the pattern. So a sequence is read about
once for each pattern in it, however many steps it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitus.functions.columns import fuse_step, window_start
from habitus.operators.patterns import least_count
from habitus.operators.sequences import DAY_MS
from habitus.session import materialize

#: Steps that are looked at in one go, which bounds a task's memory.
STEPS_AT_ONCE = 2_000_000


class _Timeline:
    """The steps of several sequences, one after the other, as numbers; ``reach`` is where each one's time limit ends."""

    def __init__(self, lengths: np.ndarray, steps: np.ndarray, at: np.ndarray, max_gap: int):
        self.steps, self.owner = steps, np.repeat(np.arange(len(lengths)), lengths)
        since = at - np.repeat(at[np.cumsum(lengths) - lengths], lengths)
        width = int(since.max()) + 1
        moment = since + self.owner * (2 * width + 1)  # further apart between sequences than any limit
        self.reach = np.searchsorted(moment, moment + min(max_gap, width), side="right")

    def runs(self, patterns: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per pattern, its ends joined to runs: the pattern, the first end and where the reach of the last one stops."""
        order = np.lexsort((ends, patterns))
        patterns, ends = patterns[order], ends[order]
        first = np.ones(len(ends), bool)
        first[1:] = (patterns[1:] != patterns[:-1]) | (ends[1:] >= self.reach[ends[:-1]])
        last = np.r_[first[1:], np.ones(min(1, len(ends)), bool)]
        return patterns[first], ends[first], self.reach[ends[last]]

    def following(self, runs: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Patterns and the places of all steps that can follow them; those of a pattern in a sequence come together."""
        patterns, starts, stops = runs
        if not len(patterns):
            return
        sizes = stops - starts - 1
        new = np.flatnonzero(np.r_[True, (patterns[1:] != patterns[:-1]) | (self.owner[starts[1:]] != self.owner[starts[:-1]])])
        part = (np.cumsum(sizes) - sizes)[new] // STEPS_AT_ONCE
        cuts = [0, *new[1:][part[1:] != part[:-1]], len(patterns)]
        for low, high in zip(cuts, cuts[1:]):
            size = sizes[low:high]
            place = np.arange(size.sum()) + np.repeat(starts[low:high] + 1 - (np.cumsum(size) - size), size)
            yield np.repeat(patterns[low:high], size), place


def _holders(timeline: _Timeline, levels: list[np.ndarray], members: list[np.ndarray], kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns one step longer than the last of ``levels``, as numbers, and how many sequences hold each.

    A pattern's number is the place of its beginning in the level before, times
    ``kinds``, plus its last step.
    """
    runs = timeline.runs(timeline.steps, np.arange(len(timeline.steps)))
    for known, level in zip(members, [*levels[1:], None]):
        found = []
        for patterns, places in timeline.following(runs):
            steps = timeline.steps[places]
            fresh = (known[patterns] != steps[:, None]).all(axis=1)
            longer, places = patterns[fresh] * kinds + steps[fresh], places[fresh]
            if level is None:
                held = np.unique(longer * (timeline.owner[-1] + 1) + timeline.owner[places])
                found.append(np.unique(held // (timeline.owner[-1] + 1), return_counts=True))
            else:
                number = np.minimum(np.searchsorted(level, longer), len(level) - 1)
                usual = level[number] == longer
                found.append(timeline.runs(number[usual], places[usual]))
        if not found:
            break
        runs = tuple(np.concatenate(column) for column in zip(*found))
    else:
        return runs
    return np.array([], np.int64), np.array([], np.int64)


def mine_gap_limited(itemsets: DataFrame, max_gap_ms: int, min_support: float, steps: int, interval_ms: int = DAY_MS) -> DataFrame:
    """Patterns of exactly ``steps`` different fused steps, each at most ``max_gap_ms`` after the one before.

    Sequences are those of ``build_sequences``. A pattern counts once for each
    sequence where some choice of steps fits, and is returned if at least
    ``ceil(N * min_support)`` of all N sequences hold it: (pattern, frequency).

    The patterns that enough sequences hold go from level to level through the
    driver, as PrefixSpan's do; sequences stay where they are.
    """
    if steps < 1 or max_gap_ms < 0:
        raise ValueError("steps must be at least 1 and max_gap_ms not negative")
    spark = itemsets.sparkSession
    key = ["entity_id", "window_start"]
    placed = itemsets.select("entity_id", window_start("time", interval_ms).alias("window_start"), "time", "context_id", fuse_step(F.col("items")).alias("step"))
    need = max(1, least_count(placed.select(*key).distinct().count(), min_support))
    holders = placed.select(*key, "step").distinct().groupBy("step").agg(F.count("*").alias("frequency"))
    usual = sorted(holders.where(F.col("frequency") >= need).collect())
    names, counts = [row["step"] for row in usual], np.array([row["frequency"] for row in usual], np.int64)
    kinds = len(names)
    levels, members = [np.arange(kinds)], [np.arange(kinds)[:, None]]
    if steps > 1 and kinds:
        numbers = spark.createDataFrame(list(enumerate(names)), "number int, step string")
        moment = F.struct("time", "context_id", "step", "number")
        sequences = placed.join(F.broadcast(numbers), "step").groupBy(*key).agg(F.sort_array(F.collect_list(moment)).alias("s"))
        sequences = materialize(sequences.select(F.col("s.number").alias("steps"), F.transform("s.time", F.unix_micros).alias("at")))
    for _ in range(1, steps):
        if not len(levels[-1]):
            break

        def count(batches: Iterator[pa.RecordBatch], levels=tuple(levels), members=tuple(members)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    numbers, at = batch.column("steps"), batch.column("at")
                    lengths = numbers.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                    timeline = _Timeline(lengths, numbers.flatten().to_numpy().astype(np.int64), at.flatten().to_numpy(), max_gap_ms * 1000)
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in _holders(timeline, levels, members, kinds)], ["number", "held"])

        held = sequences.mapInArrow(count, "number long, held long").groupBy("number").agg(F.sum("held").alias("frequency"))
        rows = sorted(held.where(F.col("frequency") >= need).collect())
        level, counts = (np.array([row[i] for row in rows], np.int64) for i in range(2))
        members.append(np.column_stack([members[-1][level // max(1, kinds)], level % max(1, kinds)]))
        levels.append(level)
    found = [([[names[i]] for i in pattern], int(n)) for pattern, n in zip(members[-1], counts)] if len(members) == steps else []
    return spark.createDataFrame(found, "pattern array<array<string>>, frequency long")
