"""Composition, itemsets, the pre-mining filter, fusion and the post-mining filter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from habitus import schemas
from habitus.operators.contexts import compose_contexts, context_itemsets, exclude_itemsets
from habitus.operators.patterns import filter_patterns
from habitus.operators.sequences import build_sequences, fuse_itemsets

T0 = dt.datetime(2024, 3, 1, 7, 0)


def _records(spark, rows):
    full = [
        (i, entity, None, time, loc, sit, "f", T0)
        for i, (entity, time, loc, sit) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schemas.CONTEXT_RECORD)


def test_compose_stores_empty_maps_as_null_and_keeps_null_values(spark):
    rows = [
        ("e", T0, {"room": "Bath"}, {"act": "Wash"}),
        ("e", T0, {}, {"act": "Leave"}),
        ("e", T0, {"id": "1"}, {"id": "2"}),
        ("e", T0, {"room": None}, {"act": "Eat"}),
        ("e", T0, None, {}),
    ]
    got = compose_contexts(_records(spark, rows)).orderBy("context_id").collect()
    assert [r.location for r in got] == [{"room": "Bath"}, None, {"id": "1"}, {"room": None}, None]
    assert [r.situation for r in got] == [{"act": "Wash"}, {"act": "Leave"}, {"id": "2"}, {"act": "Eat"}, None]
    assert all(r.entity.id == "e" and r.entity.name is None for r in got)
    items = context_itemsets(compose_contexts(_records(spark, rows))).orderBy("context_id").collect()
    assert [r.items for r in items] == [
        ["location.room=Bath", "situation.act=Wash"],
        ["situation.act=Leave"],
        ["location.id=1", "situation.id=2"],
        ["situation.act=Eat"],
    ]


def test_compose_defaults_missing_time_and_drops_missing_entity(spark):
    rows = [("e", None, {"room": "Bath"}, None), (None, T0, {"room": "Bath"}, None)]
    got = compose_contexts(_records(spark, rows), as_of="2025-12-01T00:00:00Z").collect()
    assert len(got) == 1
    assert got[0].time == dt.datetime(2025, 12, 1)


def test_exclude_itemsets_is_a_case_sensitive_substring_test(spark):
    cases = [
        (["Door"], False),
        (["FrontDoorOpen", "x"], False),
        (["door"], True),
        (["Do", "or"], True),
        ([], True),
        ([None], True),
        ([None, "Door"], False),
    ]
    df = spark.createDataFrame([(str(i), c) for i, (c, _) in enumerate(cases)], "entity_id string, items array<string>")
    kept = {r.entity_id for r in exclude_itemsets(df).collect()}
    assert kept == {str(i) for i, (_, keep) in enumerate(cases) if keep}


def test_fusion_follows_the_accumulator_rule(spark):
    cases = [
        ([["b", "a"], ["c"]], [["b,a"], ["c"]]),
        ([["a,b"]], [["a,b"]]),
        ([["", "", "a", "", "b"]], [["a,,b"]]),
        ([["a", ""]], [["a,"]]),
        ([[]], [[""]]),
        ([], []),
    ]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "id int, sequence array<array<string>>")
    got = {r.id: r.sequence for r in fuse_itemsets(df).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}
    twice = {r.id: r.sequence for r in fuse_itemsets(fuse_itemsets(df)).collect()}
    assert twice == got


def test_filter_patterns_needs_six_distinct_steps(spark):
    cases = [
        ([["a"], ["b"], ["c"], ["d"], ["e"], ["f"]], True),
        ([["a"], ["b"], ["c"], ["d"], ["e"]], False),
        ([["a"], ["b"], ["c"], ["d"], ["e"], ["f"], ["a"]], False),
        ([["a", "b"], ["c", "d"], ["e", "f"]], False),
        ([["a", "b"], ["b", "a"], ["c"], ["d"], ["e"], ["f"]], True),
        ([["a"], ["a", "b"], ["c"], ["d"], ["e"], ["f"]], True),
    ]
    df = spark.createDataFrame([(c, i) for i, (c, _) in enumerate(cases)], schemas.PATTERNS)
    kept = {r.frequency for r in filter_patterns(df).collect()}
    assert kept == {i for i, (_, keep) in enumerate(cases) if keep}


def test_sequences_order_by_time_then_id_and_keep_equal_times(spark):
    rows = [
        ("e", dt.datetime(2024, 3, 1, 9), 3, ["c"]),
        ("e", dt.datetime(2024, 3, 1, 8), 2, ["b"]),
        ("e", dt.datetime(2024, 3, 1, 8), 1, ["a"]),
        ("e", dt.datetime(2024, 3, 2, 8), 4, ["d"]),
    ]
    df = spark.createDataFrame(rows, schemas.ITEMSETS)
    got = {r.window_start: r.sequence for r in build_sequences(df).collect()}
    assert got == {dt.datetime(2024, 3, 1): [["a"], ["b"], ["c"]], dt.datetime(2024, 3, 2): [["d"]]}
    whole = build_sequences(df, None).collect()
    assert len(whole) == 1 and whole[0].window_start is None and len(whole[0].sequence) == 4


def test_window_start_uses_utc_days_whatever_the_session_zone(spark):
    rows = [("e", dt.datetime(2024, 3, 1, 23, 30), 1, ["a"])]
    df = spark.createDataFrame(rows, schemas.ITEMSETS)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = build_sequences(df).select(F.unix_micros("window_start").alias("us")).first().us
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
