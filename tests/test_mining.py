"""Pattern mining: the hand-made cases, brute-force equality and the morning routines."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from habitus import schemas
from habitus.operators.contexts import compose_contexts
from habitus.operators.habits import mine_entity_patterns
from habitus.operators.patterns import match_patterns, mine_patterns, top_patterns
from habitus.plans.mining_jobs import stored_routines
from habitus.plans.routines import mine_daily_routines, routine_itemsets, routine_sequences


def _patterns(df):
    return {tuple(tuple(s) for s in r.pattern): r.frequency for r in df.collect()}


def test_unfused_itemsets_hand_case(spark):
    seqs = [[["a", "b"], ["c"]], [["a"], ["b"], ["c"]], [["a"], ["a"]], [["d"]]]
    df = spark.createDataFrame([(s,) for s in seqs], "sequence array<array<string>>")
    got = _patterns(mine_patterns(df, 0.5, 3))
    assert got == {(("a",),): 3, (("b",),): 2, (("c",),): 2, (("a",), ("c",)): 2, (("b",), ("c",)): 2}


def _contains(sequence, pattern):
    pos = 0
    for step in sequence:
        if pos < len(pattern) and set(pattern[pos]) <= set(step):
            pos += 1
    return pos == len(pattern)


def _brute_force(sequences, min_support, max_length):
    need = math.ceil(len(sequences) * min_support)
    items = sorted({x for s in sequences for step in s for x in step})
    itemsets = [tuple(c) for k in range(1, max_length + 1) for c in itertools.combinations(items, k)]
    found = {}
    frontier = [()]
    while frontier:
        nxt = []
        for p in frontier:
            used = sum(len(s) for s in p)
            for itemset in itemsets:
                if used + len(itemset) > max_length:
                    continue
                cand = p + (itemset,)
                freq = sum(_contains(s, cand) for s in sequences)
                if freq >= need and freq > 0:
                    found[cand] = freq
                    nxt.append(cand)
        frontier = nxt
    return found


step_strategy = st.lists(st.sampled_from(["a", "b", "c"]), min_size=1, max_size=2, unique=True)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.lists(step_strategy, min_size=0, max_size=4), min_size=1, max_size=6),
    st.sampled_from([0.3, 0.5, 0.7]),
)
def test_mining_equals_brute_force(spark, sequences, min_support):
    df = spark.createDataFrame([(s,) for s in sequences], "sequence array<array<string>>")
    got = _patterns(mine_patterns(df, min_support, 3))
    assert got == _brute_force(sequences, min_support, 3)


def test_raising_support_only_removes_patterns(spark):
    seqs = [[["a"], ["b"], ["c"]], [["a"], ["c"]], [["b"], ["c"]], [["a"], ["b"]]]
    df = spark.createDataFrame([(s,) for s in seqs], "sequence array<array<string>>")
    low, high = _patterns(mine_patterns(df, 0.25, 3)), _patterns(mine_patterns(df, 0.5, 3))
    assert set(high) <= set(low) and all(low[p] == f for p, f in high.items())


# Each letter is one context: (room, activity).
STEPS = {
    "A": ("Bedroom", "Wake"),
    "B": ("Bath", "Wash"),
    "C": ("Kitchen", "Cook"),
    "D": ("Kitchen", "Eat"),
    "E": ("Study", "Work"),
    "F": ("Hall", "Leave"),
    "X": ("Hall", "FrontDoor"),
}
DAYS = {
    "e1": ["ABXCDEF", "ABCDEF"],
    "e2": ["ABCDEXF", "ACD"],
    "e3": ["ABAC", "X"],
}


def _morning_records(spark, days=2):
    rows = []
    cid = 0
    for entity, routines in DAYS.items():
        for d, letters in enumerate(routines[:days]):
            for i, letter in enumerate(letters):
                room, act = STEPS[letter]
                cid += 1
                t = dt.datetime(2024, 3, 1 + d, 7, i)
                rows.append((cid, entity, None, t, {"room": room}, {"act": act}, "f", t))
    return spark.createDataFrame(rows, schemas.CONTEXT_RECORD)


def test_morning_routines_end_to_end(spark):
    contexts = compose_contexts(_morning_records(spark))
    assert contexts.count() == 28
    assert routine_itemsets(contexts).count() == 25
    sequences = routine_sequences(contexts)
    assert sequences.count() == 5
    mined = mine_patterns(sequences, 0.5, 6)
    assert mined.count() == 63
    routines = _patterns(mine_daily_routines(contexts, min_support=0.5))
    abcdef = tuple((f"location.room={STEPS[x][0]},situation.act={STEPS[x][1]}",) for x in "ABCDEF")
    assert routines == {abcdef: 3}


def test_match_patterns_allows_gaps_and_keeps_order(spark):
    seqs = spark.createDataFrame(
        [("e", dt.datetime(2024, 3, 1), [["a"], ["x"], ["b"]]), ("e", dt.datetime(2024, 3, 2), [["b"], ["a"]])],
        "entity_id string, window_start timestamp, sequence array<array<string>>",
    )
    pats = spark.createDataFrame([([["a"], ["b"]], 1)], schemas.PATTERNS)
    got = match_patterns(seqs, pats).collect()
    assert [r.window_start for r in got] == [dt.datetime(2024, 3, 1)]


def test_top_patterns_keeps_ties(spark):
    rows = [([[str(i)]], f) for i, f in enumerate([5, 4, 4, 3, 3, 3, 1])]
    df = spark.createDataFrame(rows, schemas.PATTERNS)
    got = sorted((r.frequency, r.rank) for r in top_patterns(df, 3).collect())
    assert got == [(4, 2), (4, 2), (5, 1)]
    got = sorted((r.frequency, r.rank) for r in top_patterns(df, 4).collect())
    assert got == [(3, 4), (3, 4), (3, 4), (4, 2), (4, 2), (5, 1)]


def test_entity_habits_with_one_day_hold_every_short_pattern(spark):
    seqs = spark.createDataFrame(
        [("e", dt.datetime(2024, 3, 1), [["a"], ["b"], ["a"]])],
        "entity_id string, window_start timestamp, sequence array<array<string>>",
    )
    got = {tuple(x[0] for x in r.pattern) for r in mine_entity_patterns(seqs, 0.5, 3).collect()}
    want = {p for k in (1, 2, 3) for p in itertools.product("ab", repeat=k) if _contains([["a"], ["b"], ["a"]], [[x] for x in p])}
    assert got == want


def test_entity_habits_do_not_depend_on_other_entities(spark):
    base = [("e", dt.datetime(2024, 3, d), s) for d, s in [(1, [["a"], ["b"]]), (2, [["a"]])]]
    other = [("f", dt.datetime(2024, 3, d), [["z"], ["a"]]) for d in (1, 2, 3)]
    schema = "entity_id string, window_start timestamp, sequence array<array<string>>"
    alone = mine_entity_patterns(spark.createDataFrame(base, schema), 0.5, 3)
    mixed = mine_entity_patterns(spark.createDataFrame(base + other, schema), 0.5, 3).where(F.col("entity_id") == "e")
    assert _patterns(alone) == _patterns(mixed)


def test_the_size_of_the_routines_is_known_before_they_are_matched(spark):
    day = [[step] for step in "abcdef"]
    sequences = spark.createDataFrame([("e", day)], "entity_id string, sequence array<array<string>>")
    routines = stored_routines(sequences)
    assert [row.pattern for row in routines.collect()] == [day]
    size = routines._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert size < 100_000


def test_short_sequences_count_for_the_support_but_are_not_searched(spark):
    rng = random.Random(5)  # sequences made up for the test
    days = [[sorted({rng.choice("abcd"), rng.choice("abcd")}) for _ in range(rng.randint(1, 6))] for _ in range(60)]
    sequences = spark.createDataFrame([(day,) for day in days], "sequence array<array<string>>")
    found = mine_patterns(sequences, 0.2, 4, min_steps=3)
    everything = mine_patterns(sequences, 0.2, 4).where(F.size("pattern") >= 3)
    assert _patterns(found) == _patterns(everything) and found.count() > 0
    one_long = spark.createDataFrame([([[str(i)] for i in range(300)],)] + [([["0"]],)] * 40, "sequence array<array<string>>")
    assert mine_patterns(one_long, 0.05, 6, min_steps=6).isEmpty()
