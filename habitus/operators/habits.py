"""Per-entity habits: step patterns frequent within one entity's own sequences.

PrefixSpan applies one threshold to all sequences, while a habit is frequent
relative to its own entity's number of days. A pattern is therefore counted per
entity, from two places in each day: where the pattern without its last step
ends at the earliest, and where the last step occurs for the last time. No pair
of steps and no occurrence of a pattern becomes a row.

An entity's patterns are dealt into groups by their first step. A group needs
few steps of a day, however long the day is (see :func:`_needed`), so a busy
entity spreads over tasks and its groups stay small. Steps are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitus.session import materialize

#: First steps that share a group.
FIRST_STEPS = 16
#: Comparisons made at a time.
CELLS = 4_000_000


class _Days:
    """The steps of several days, as numbers, to look up where a step comes next."""

    def __init__(self, days: list[np.ndarray], known: int):
        sizes = np.array([len(day) for day in days])
        flat = np.concatenate(days).astype(np.int64)
        self.never = len(flat) + 1
        self.stops = np.cumsum(sizes)
        self.before = self.stops - sizes - 1
        places = np.arange(len(flat))
        self.places = np.append(np.sort(flat * self.never + places), np.iinfo(np.int64).max)
        #: Last place of each known step in each day, -1 without one.
        self.last = np.full((known, len(days)), -1)
        self.last[flat, np.repeat(np.arange(len(days)), sizes)] = places

    def after(self, ends: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """The first places of ``steps`` behind ``ends``, which has a column per day; ``never`` where there is none."""
        start = steps[:, None] * self.never
        found = self.places[np.searchsorted(self.places, start + ends, side="right")] - start
        return np.where(found < self.stops, found, self.never)


def _needed(day: np.ndarray, firsts: np.ndarray, known: int, longest: int) -> np.ndarray:
    """The steps of a day that decide which patterns of up to ``longest`` steps it contains, if they begin with ``firsts``.

    These are the earliest ends of all such patterns but the longest, and every step's last occurrence.
    """
    steps = _Days([day], known)
    ends = steps.after(np.full((len(firsts), 1), -1), firsts)
    needed = [steps.last.ravel(), ends.ravel()]
    for _ in range(longest - 2):
        ends = np.unique(ends[ends < steps.never])
        ends = steps.after(np.repeat(ends, known)[:, None], np.tile(np.arange(known), len(ends)))
        needed.append(ends.ravel())
    places = np.unique(np.concatenate(needed))
    return day[places[(places >= 0) & (places < len(day))]]


def _lists(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The values of all lists, and where each list starts among them."""
    starts = column.offsets.to_numpy()
    return column.flatten(), starts - starts[0]


def _list_array(lists: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    starts = np.cumsum([0, *map(len, lists)])
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.concatenate(lists), kind))


def _dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each day once for every group of its entity, with its known steps numbered and reduced to what the group needs."""
    for batch in batches:
        (steps, at), (codes, known_at) = _lists(batch["steps"]), _lists(batch["known"])
        steps, codes = steps.to_numpy(), codes.to_numpy()
        rows, groups, days = [], [], []
        for row, longest in enumerate(batch["longest"].to_numpy()):
            known = codes[known_at[row] : known_at[row + 1]]
            day = steps[at[row] : at[row + 1]]
            number = np.minimum(np.searchsorted(known, day), len(known) - 1)
            day = number[known[number] == day]
            parts = -(-len(known) // FIRST_STEPS)
            for part in range(parts):
                rows.append(row)
                groups.append(part)
                short = parts == 1 and len(day) <= 4 * FIRST_STEPS
                days.append(day if short else _needed(day, np.arange(part, len(known), parts), len(known), longest))
        if rows:
            dealt = {name: batch[name].take(pa.array(rows)) for name in ("entity_id", "window_start")}
            yield pa.RecordBatch.from_pydict({**dealt, "part": pa.array(groups, pa.int32()), "steps": _list_array(days, pa.int32())})


def _longer(days: _Days, patterns: np.ndarray, ends: np.ndarray, need: int, more: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """What continues ``patterns`` by up to ``more`` steps on at least ``need`` days, with the numbers of days."""
    at_once = max(1, CELLS // days.last.size)
    for i in range(0, len(patterns), at_once):
        here = ends[i : i + at_once]
        counts = np.count_nonzero(days.last > here[:, None, :], axis=2)
        pattern, step = np.nonzero(counts >= need)
        if len(pattern):
            found = np.column_stack([patterns[i + pattern], step])
            yield found, counts[pattern, step]
            if more > 1:
                yield from _longer(days, found, days.after(here[pattern], step), need, more - 1)


def _mined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The habits of each group of days."""
    for batch in batches:
        steps, steps_at = _lists(batch["known_steps"])
        days, days_at = _lists(batch["days"])
        flat, at = _lists(days)
        flat = flat.to_numpy()
        needs, parts, longest = (batch[name].to_numpy() for name in ("need", "part", "longest"))
        rows, patterns, counts, held = [], [], [], 0

        def habits() -> pa.RecordBatch:
            owner = pa.array(np.repeat(rows, [len(c) for c in counts]))
            sizes = np.concatenate([np.full(len(p), p.shape[1]) for p in patterns])
            taken = steps.take(pa.array(np.concatenate([p.ravel() for p in patterns])))
            pattern = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), taken)
            frequency = pa.array(np.concatenate(counts), pa.int64())
            return pa.RecordBatch.from_pydict(
                {"entity_id": batch["entity_id"].take(owner), "pattern": pattern, "frequency": frequency, "sequences": batch["sequences"].take(owner)}
            )

        for row in range(len(batch)):
            known = steps_at[row + 1] - steps_at[row]
            own = _Days([flat[at[d] : at[d + 1]] for d in range(days_at[row], days_at[row + 1])], known)
            need = max(1, needs[row])
            firsts = np.arange(parts[row], known, -(-known // FIRST_STEPS))
            ends = own.after(np.tile(own.before, (len(firsts), 1)), firsts)
            single = [(firsts[:, None], np.count_nonzero(ends < own.never, axis=1))]
            for levels in (single, _longer(own, firsts[:, None], ends, need, longest[row] - 1) if longest[row] > 1 else ()):
                for found, count in levels:
                    rows.append(row)
                    patterns.append(found + steps_at[row])
                    counts.append(count)
                    held += len(count)
                    if held >= 100_000:
                        yield habits()
                        rows, patterns, counts, held = [], [], [], 0
        if rows:
            yield habits()


def _kept(days: _Days, habits: np.ndarray) -> np.ndarray:
    """How many of ``habits``, all of one length, each day contains."""
    beginnings, beginning = np.unique(habits[:, :-1], axis=0, return_inverse=True)
    beginning, kept = beginning.ravel(), np.zeros(len(days.stops), np.int64)
    ends = np.tile(days.before, (len(beginnings), 1))
    for step in beginnings.T:
        ends = days.after(ends, step)
    at_once = max(1, CELLS // len(kept))
    for i in range(0, len(habits), at_once):
        here = slice(i, i + at_once)
        kept += np.count_nonzero(days.last[habits[here, -1]] > ends[beginning[here]], axis=0)
    return kept


def _scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many habits of its group each day keeps."""
    for batch in batches:
        codes, known_at = _lists(batch["known"])
        days, days_at = _lists(batch["days"])
        flat, at = _lists(days)
        habits, habits_at = _lists(batch["patterns"])
        habit_steps, steps_at = _lists(habits)
        codes, flat, habit_steps = codes.to_numpy(), flat.to_numpy(), habit_steps.to_numpy()
        kept = [np.zeros(0, np.int64)]
        for row in range(len(batch)):
            known = codes[known_at[row] : known_at[row + 1]]
            own = _Days([flat[at[d] : at[d + 1]] for d in range(days_at[row], days_at[row + 1])], len(known))
            starts = steps_at[habits_at[row] : habits_at[row + 1] + 1]
            sizes = np.diff(starts)
            total = np.zeros(len(own.stops), np.int64)
            for size in np.unique(sizes):
                places = starts[:-1][sizes == size][:, None] + np.arange(size)
                total += _kept(own, np.searchsorted(known, habit_steps[places]))
            kept.append(total)
        owner = pa.array(np.repeat(np.arange(len(batch)), np.diff(days_at)))
        yield pa.RecordBatch.from_pydict(
            {"entity_id": batch["entity_id"].take(owner), "window_start": batch["windows"].flatten(), "kept": pa.array(np.concatenate(kept), pa.int64())}
        )


def _code(step: Column) -> Column:
    return F.xxhash64(step, F.size(step))


def _groups(sequences: DataFrame, own: DataFrame) -> DataFrame:
    """The days of each group of patterns: entity_id, part, days and their ``windows``.

    ``own`` holds, per entity, the codes of the steps that matter in ascending
    order (known) and the length of the longest pattern (longest).
    """
    days = sequences.select("entity_id", "window_start", F.transform("sequence", _code).alias("steps"))
    kinds = f"entity_id {sequences.schema['entity_id'].dataType.simpleString()}, window_start timestamp, part int, steps array<int>"
    dealt = days.join(own.select("entity_id", "known", "longest"), "entity_id").mapInArrow(_dealt, kinds)
    collected = dealt.groupBy("entity_id", "part").agg(F.collect_list(F.struct("window_start", "steps")).alias("all"))
    return collected.select("entity_id", "part", F.col("all.steps").alias("days"), F.col("all.window_start").alias("windows"))


def mine_entity_patterns(sequences: DataFrame, min_share: float = 0.5, max_steps: int = 3) -> DataFrame:
    """Per entity, every pattern of 1 to ``max_steps`` steps contained in at
    least ``ceil(N_e * min_share)`` of its sequences (N_e its number of sequences).

    Containment allows gaps; steps may repeat within a pattern. Output:
    entity_id, pattern, frequency, sequences (N_e).
    """
    if max_steps < 1:
        raise ValueError("max_steps must be at least 1")
    needs = sequences.groupBy("entity_id").agg(F.count(F.lit(1)).cast("long").alias("sequences"))
    needs = needs.withColumn("need", F.ceil(F.col("sequences") * F.lit(float(min_share))).cast("long"))
    codes = sequences.select("entity_id", "sequence", F.transform("sequence", _code).alias("codes"))
    first_of = lambda code: F.struct(code.alias("code"), F.element_at("sequence", F.array_position("codes", code).cast("int")).alias("step"))
    held = codes.select("entity_id", F.explode(F.transform(F.array_distinct("codes"), first_of)).alias("s"))
    counts = held.groupBy("entity_id", "s.code").agg(F.count(F.lit(1)).alias("days"), F.first("s.step").alias("step"))
    frequent = counts.join(needs, "entity_id").where(F.col("days") >= F.col("need"))
    steps = F.sort_array(F.collect_list(F.struct("code", "step")))
    own = frequent.groupBy("entity_id", "need", "sequences").agg(steps.alias("own"))
    own = materialize(
        own.select(
            "entity_id", "need", "sequences", F.lit(max_steps).alias("longest"), F.col("own.code").alias("known"), F.col("own.step").alias("known_steps")
        )
    )
    step = sequences.schema["sequence"].dataType.simpleString()
    kinds = f"entity_id {sequences.schema['entity_id'].dataType.simpleString()}, pattern {step}, frequency long, sequences long"
    return materialize(_groups(sequences, own).drop("windows").join(own.drop("known"), "entity_id").mapInArrow(_mined, kinds))


def habit_adherence(sequences: DataFrame, habits: DataFrame) -> DataFrame:
    """How many of its entity's habits each sequence keeps: entity_id, window_start, habits, kept, share.

    Habits are dealt into groups by their first step, and a beginning that several
    habits share is looked up once. Sequences of entities without a habit give no
    row. Summed over an entity's sequences, ``kept`` equals the frequencies of its habits.
    """
    coded = habits.select("entity_id", F.transform("pattern", _code).alias("codes"))
    steps = coded.select("entity_id", F.explode("codes").alias("code")).distinct()
    sizes = coded.groupBy("entity_id").agg(F.count(F.lit(1)).alias("habits"), F.max(F.size("codes")).alias("longest"))
    own = steps.groupBy("entity_id").agg(F.sort_array(F.collect_list("code")).alias("known")).join(sizes, "entity_id")
    own = materialize(own)
    parts = F.ceil(F.size("known") / FIRST_STEPS)
    part = F.pmod(F.array_position("known", F.element_at("codes", 1)) - 1, parts).cast("int")
    patterns = coded.join(own, "entity_id").groupBy("entity_id", part.alias("part")).agg(F.collect_list("codes").alias("patterns"))
    groups = _groups(sequences, own).join(patterns, ["entity_id", "part"]).join(own.select("entity_id", "known"), "entity_id")
    kinds = f"entity_id {sequences.schema['entity_id'].dataType.simpleString()}, window_start timestamp, kept long"
    kept = groups.mapInArrow(_scored, kinds).groupBy("entity_id", "window_start").agg(F.sum("kept").alias("kept"))
    counted = kept.join(own.select("entity_id", "habits"), "entity_id").select("entity_id", "window_start", "habits", "kept")
    return counted.withColumn("share", F.col("kept") / F.col("habits"))


def closed_patterns(habits: DataFrame) -> DataFrame:
    """``habits`` without those that a longer one of the same entity and frequency implies.

    ``habits`` must hold every frequent pattern, as :func:`mine_entity_patterns`
    returns them. A pattern between two of equal frequency then has that
    frequency too, so it is enough to look one step further: every pattern
    drops what is left of it without one step, and no two patterns are compared.
    """
    without_one = F.transform(
        F.sequence(F.lit(1), F.size("pattern")),
        lambda i: F.concat(F.slice("pattern", F.lit(1), i - 1), F.slice("pattern", i + 1, F.size("pattern"))),
    )
    implied = habits.where(F.size("pattern") > 1).select("entity_id", "frequency", F.explode(without_one).alias("pattern"))
    return habits.join(implied, ["entity_id", "pattern", "frequency"], "left_anti").select(*habits.columns)
