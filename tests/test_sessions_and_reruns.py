"""Sessions, habit drift, estimated support, and imports and runs that are repeated."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from habitus.operators.patterns import approx_item_support, item_support
from habitus.operators.sequences import session_sequences
from habitus.plans.mining_jobs import routine_drift

HOUR = dt.timedelta(hours=1)
STEPS = "entity_id string, time timestamp, context_id long, items array<string>"


def test_sessions_end_after_a_silence(spark):
    rng = random.Random(5)
    rows = []
    for entity in "abc":
        t = dt.datetime(2024, 3, 1, 20)
        for i in range(60):
            # An hour exactly still belongs to the session; some sessions pass midnight, some silences take days.
            t += rng.choice([dt.timedelta(0), HOUR / 2, HOUR, HOUR + dt.timedelta(microseconds=1), 9 * HOUR, 60 * HOUR])
            rows.append((entity, t, i, [f"s{i}"]))
    rows.append(rows[7])
    want, before = {}, {}
    for entity, t, _, items in sorted(rows):
        last, start = before.get(entity, (None, None))
        start = t if last is None or t - last > HOUR else start
        before[entity] = (t, start)
        want.setdefault((entity, start), []).append(items)
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), STEPS).repartition(5)
    assert {(r.entity_id, r.window_start): r.sequence for r in session_sequences(shuffled).collect()} == want


def test_drift_counts_weeks_without_the_routine(spark):
    days = [dt.datetime(2024, 3, d) for d in (3, 4, 5, 12)]  # a Sunday, then two days of the next week, then one of the week after
    sequences = spark.createDataFrame([("e", d, [["a"]]) for d in days] + [("f", days[0], [["b"]])], "entity_id string, window_start timestamp, sequence array<array<string>>")
    matches = spark.createDataFrame([("e", days[1], [["a"]])], "entity_id string, window_start timestamp, pattern array<array<string>>")
    got = {(r.entity_id, str(r.week_start)): (r.sequences, r.days, r.share) for r in routine_drift(sequences, matches).collect()}
    assert got == {("e", "2024-02-26"): (1, 0, 0.0), ("e", "2024-03-04"): (2, 1, 0.5), ("e", "2024-03-11"): (1, 0, 0.0)}


def test_estimated_support_has_all_items_and_a_small_error(spark):
    itemsets = spark.range(20_000).selectExpr(
        "cast(id AS string) AS entity_id", "timestamp'2024-03-01' AS window_start", "array('all', concat('n', id % 7), concat('rare', id)) AS items"
    )
    exact = {r["item"]: r.sequences for r in item_support(itemsets).collect()}
    got = {r["item"]: r.sequences for r in approx_item_support(itemsets).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[i] - n) <= 0.05 * n for i, n in exact.items())
