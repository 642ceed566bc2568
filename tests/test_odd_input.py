"""Unusual lines, settings and values, with the outcome each of them has."""

from __future__ import annotations

import datetime as dt

import pytest
from habitus.functions.columns import window_start
from habitus.operators.patterns import least_count
from habitus.sources.history import HistoryStore, append_history

GOOD = '{"entity": {"id": "e1"}, "time": 1000, "location": {"room": "hall", "floor": 2}}'


def test_thresholds_are_exact():
    assert [least_count(100, s) for s in (0.07, 0.14, 0.28, 0.071)] == [7, 14, 28, 8]


def test_widest_window_starts_at_the_epoch(spark):
    df = spark.sql("SELECT timestamp'2025-09-01 00:00:00' AS ts")
    assert df.select(window_start("ts", 2**63 - 1).cast("long")).first()[0] == 0


def test_history_files_follow_days_not_tasks(spark, workdir):
    rows = spark.range(4000).selectExpr(
        "id AS context_id", "struct('e' AS id, 'n' AS name) AS entity", "timestamp_seconds(1756684800 + id % 5 * 86400) AS time",
        "map('room', 'hall') AS location", "cast(null AS map<string,string>) AS situation",
    )
    store = HistoryStore(f"{workdir}/store")
    append_history(rows.repartition(40), store, "one")
    assert len(spark.read.parquet(store.contexts).inputFiles()) <= 10
