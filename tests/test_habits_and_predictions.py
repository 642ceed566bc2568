"""Keeping to habits, and predicting the next step of a day."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from habitus.operators.gap_limited import _Timeline, mine_gap_limited
from habitus.operators.habits import _needed, closed_patterns, habit_adherence, mine_entity_patterns
from habitus.operators.prediction import following_steps, predict_next_steps, train_next_steps
from habitus.operators.sequences import DAY_MS
from habitus.plans.mining_jobs import contexts_from_log, daily_routines_job, gap_limited_routines_job, predict_next_step_job
from habitus.plans.routines import routine_sequences


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_kept_habits_add_up_to_their_frequencies(spark, data_dir, tables):
    sequences = routine_sequences(contexts_from_log(spark, str(data_dir / tables))).persist()
    habits = mine_entity_patterns(sequences, 0.5, 3)
    want: Counter = Counter()
    for r in habits.collect():
        want[r.entity_id] += r.frequency
    got: Counter = Counter()
    for r in habit_adherence(sequences, habits).collect():
        got[r.entity_id] += r.kept
        assert 0 <= r.kept <= r.habits and r.share == r.kept / r.habits
    assert got == want


def _busy_days(kinds: int, days: int, steps: int) -> list[list[int]]:
    """Days made up for the tests, with a few steps that are much more common than others."""
    rng = np.random.default_rng(3)
    return [(kinds * rng.random(steps) ** 3).astype(int).tolist() for _ in range(days)]


def test_habits_of_a_busy_entity_equal_counting_every_pattern(spark):
    days = _busy_days(40, 4, 150)
    held = []
    for day in days:
        ends = {(a,): i for i, a in reversed(list(enumerate(day)))}
        for _ in range(2):
            ends |= {(*p, a): i for p, end in ends.items() for i, a in reversed(list(enumerate(day))) if i > end}
        held.append(set(ends))
    counts = Counter(p for patterns in held for p in patterns)
    habits = {p for p, n in counts.items() if n >= 2}
    rows = [("hub", dt.datetime(2025, 1, d + 1), [[str(s)] for s in day]) for d, day in enumerate(days)]
    sequences = spark.createDataFrame(rows, "entity_id string, window_start timestamp, sequence array<array<string>>")
    found = mine_entity_patterns(sequences, 0.5, 3)
    assert {tuple(int(s[0]) for s in r.pattern): r.frequency for r in found.collect()} == {p: counts[p] for p in habits}
    kept = {r.window_start.day: (r.habits, r.kept) for r in habit_adherence(sequences, found).collect()}
    assert kept == {d + 1: (len(habits), len(habits & patterns)) for d, patterns in enumerate(held)}


def test_long_days_are_reduced_to_a_size_that_does_not_grow_with_them():
    firsts = np.arange(4)
    for steps in (2_000, 50_000):
        day = np.array(_busy_days(40, 1, steps)[0])
        assert len(_needed(day, firsts, 40, 3)) <= 40 + 4 + 4 * 40


def test_predictions_beat_the_most_common_successor(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    days = defaultdict(list)
    for r in routine_sequences(contexts_from_log(spark, folder)).collect():
        days[r.entity_id, r.window_start] = [step[0] for step in r.sequence]
    first, last = dt.datetime(2025, 11, 1), dt.datetime(2025, 12, 1)
    after, all_steps = defaultdict(Counter), Counter()
    for (_, day), steps in days.items():
        if day < first:
            all_steps.update(steps)
            for a, b in zip(steps, steps[1:]):
                after[a][b] += 1
    usual = lambda counts: min(counts, key=lambda s: (-counts[s], s))
    found = {(r.entity_id, r.window_start, r.position): r.prediction for r in predict_next_step_job(spark, folder).collect()}
    held_out = {(e, day, i + 1): (steps[i - 1], steps[i]) for (e, day), steps in days.items() if first <= day < last for i in range(1, len(steps))}
    assert found.keys() == held_out.keys() and set(found.values()) <= all_steps.keys()
    simple = sum(usual(after.get(before) or all_steps) == step for before, step in held_out.values())
    right = sum(found[k] == step for k, (_, step) in held_out.items())
    assert right / len(found) >= simple / len(found) + 0.1


def test_a_prediction_uses_earlier_steps_only(spark):
    def steps_of(days):
        rows = [(e, dt.datetime(2025, 1, d, 7, i), i, [s]) for e, d, steps in days for i, s in enumerate(steps)]
        return following_steps(spark.createDataFrame(rows, "entity_id string, time timestamp, context_id long, items array<string>"))

    model = train_next_steps(steps_of([("a", d, "wxyz") for d in range(1, 8)] + [("a", 9, "xw")]))
    for day, want in [("xyz", "yz"), ("xqq", "y-"), ("w", ""), ("wxyw", "xyz")]:
        found = predict_next_steps(steps_of([("b", 20, day)]), model, "-").orderBy("position").collect()
        assert [(r.position, r.prediction) for r in found] == list(enumerate(want, 2)), day


def test_closed_habits_equal_comparing_all_pairs(spark, data_dir):
    sequences = routine_sequences(contexts_from_log(spark, str(data_dir / "sf0.001")))
    habits = mine_entity_patterns(sequences, 0.5, 3).persist()
    own = defaultdict(list)
    for r in habits.collect():
        own[r.entity_id, r.frequency].append(tuple(step for (step,) in r.pattern))

    def inside(short, long):
        left = iter(long)
        return len(short) < len(long) and all(step in left for step in short)

    want = {(e, p, n) for (e, n), patterns in own.items() for p in patterns if not any(inside(p, q) for q in patterns)}
    closed = closed_patterns(habits)
    got = {(r.entity_id, tuple(step for (step,) in r.pattern), r.frequency) for r in closed.collect()}
    assert got == want and len(got) < habits.count()
    assert closed.columns == habits.columns and closed_patterns(closed).count() == closed.count()


@pytest.mark.parametrize("gap_minutes", [0, 10, 25, 24 * 60])
def test_gap_limited_routines_equal_trying_every_choice(spark, gap_minutes):
    rng = random.Random(gap_minutes)
    start = dt.datetime(2025, 1, 1)
    days = {(e, d): sorted((rng.randrange(0, 90, 5), i, rng.choice("abcde")) for i in range(9)) for e in "xy" for d in range(6)}
    rows = [(e, start + dt.timedelta(days=d, minutes=m), i, [s]) for (e, d), steps in days.items() for m, i, s in steps]
    want: Counter = Counter()
    for steps in days.values():
        held = set()
        for chosen in itertools.combinations(steps, 3):
            names = tuple(s for *_, s in chosen)
            if len(set(names)) == 3 and all(b[0] - a[0] <= gap_minutes for a, b in zip(chosen, chosen[1:])):
                held.add(names)
        want.update(held)
    itemsets = spark.createDataFrame(rows, "entity_id string, time timestamp, context_id long, items array<string>")
    found = mine_gap_limited(itemsets, gap_minutes * 60_000, 0.2, 3).collect()
    assert {tuple(s for (s,) in r.pattern): r.frequency for r in found} == {p: n for p, n in want.items() if n >= 3}


def test_a_gap_of_a_day_gives_the_daily_routines(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    rows = lambda df: sorted((r.pattern, r.frequency) for r in df.collect())
    assert rows(gap_limited_routines_job(spark, folder, DAY_MS, 0.03)) == rows(daily_routines_job(spark, folder))


def test_a_busy_day_is_read_once_for_each_pattern():
    day = 5000
    steps, at = np.arange(day) % 10, np.arange(day) * 1000
    timeline = _Timeline(np.array([day]), steps, at, max_gap=3_600_000)
    looked_at = sum(len(places) for _, places in timeline.following(timeline.runs(steps, np.arange(day))))
    assert looked_at < 10 * day
