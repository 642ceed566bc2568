"""Compacting and erasing a stored history, and refreshing stored sequences, stopped midway too."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

import compare
from habitus import schemas
from habitus.operators.contexts import compose_contexts
from habitus.plans import import_sql, mining_sql
from habitus.plans.maintenance_jobs import (
    compact_history_job,
    erase_entities_job,
    import_round,
    read_sequences,
    refresh_sequences,
    refresh_sequences_job,
)
from habitus.plans.routines import routine_sequences
from habitus.sources import history
from habitus.sources.history import HistoryStore, append_history, read_history
from habitus.sources.maintenance import compact_history, erase_entities

CASES = [
    (compact_history_job, import_sql.COMPACTED_HISTORY_SQL),
    (erase_entities_job, import_sql.WITHOUT_HUB_SQL),
    (refresh_sequences_job, mining_sql.REFRESHED_SEQUENCES_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_dir, tables, job, sql):
    folder = str(data_dir / tables)
    n_spark, n_duck, only_spark, only_duck = compare.diff(job(spark, folder), compare.duck(folder), sql)
    assert (n_spark, only_spark, only_duck) == (n_duck, [], [])


def records(spark, rows):
    """Context records from (context id, entity, day of September, day of upload, room)."""
    moment = lambda day: day and dt.datetime(2025, 9, day, 8)
    full = [(i, entity, None, moment(day), {"room": room}, {"act": None}, "f", moment(up)) for i, entity, day, up, room in rows]
    return spark.createDataFrame(full, schemas.CONTEXT_RECORD)


ROWS = [(i, f"e{i % 3}", 1 + i % 4, 5, f"r{i}") for i in range(24)] + [(3, "e0", 4, 5, "r3"), (90, "E1", 1, 5, "e1"), (91, " e1", 9, 5, "e1"), (92, "e9", 20, 5, "x")]


@pytest.fixture()
def store(spark, workdir):
    """A history that took the same records in two imports."""
    store = HistoryStore(os.path.join(workdir, "store"))
    for import_id in "ba":
        append_history(compose_contexts(records(spark, ROWS)).repartition(3), store, import_id)
    return store


def rows(spark, store):
    return sorted(str(r) for r in read_history(spark, store).collect())


def files(store):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{store.contexts}/day=*/import_id=*/*.parquet")}


def test_compacting_keeps_each_context_once(spark, store):
    before = [r for r in read_history(spark, store).collect() if r.import_id == "a"]
    compact_history(spark, store)
    assert rows(spark, store) == sorted({str(r) for r in before})
    merged = files(store)
    assert len(merged) == 6  # one for each day
    compact_history(spark, store)
    assert files(store) == merged
    append_history(compose_contexts(records(spark, ROWS[:1])), store, "c")
    compact_history(spark, store)
    assert len(files(store).items() - merged.items()) == 1  # other days are not written again


@pytest.mark.parametrize("after", [0, 2])
def test_a_stopped_compaction_loses_nothing(spark, store, monkeypatch, after):
    ids = {r.context_id for r in read_history(spark, store).collect()}
    replace = history._replace_days

    def stopped(spark_, store_, days):
        if after:  # some days were replaced, and one was emptied when the job stopped
            replaced = history._read_table(spark_, store_.rewrite, schemas.HISTORY)
            for day in days[:after]:
                part = replaced.where(replaced.day == day).drop("day")
                (part.limit(0) if day == days[0] else part).write.mode("overwrite").partitionBy("import_id").parquet(f"{store_.contexts}/day={day}")
        raise RuntimeError("stopped")

    monkeypatch.setattr(history, "_replace_days", stopped)
    with pytest.raises(RuntimeError):
        compact_history(spark, store)
    monkeypatch.setattr(history, "_replace_days", replace)
    found = [r.context_id for r in read_history(spark, store).collect()]
    assert set(found) == ids and len(found) == len(ids)
    append_history(compose_contexts(records(spark, [(100, "e5", 1, 5, "new")])), store, "c")
    compact_history(spark, store)
    found = [r.context_id for r in read_history(spark, store).collect()]
    assert set(found) == ids | {100} and len(found) == len(ids) + 1


def test_erasing_leaves_no_file_with_the_entity(spark, store):
    kept = [r for r in rows(spark, store) if "id='e1'" not in r]
    before = files(store)
    erase_entities(spark, store, [])
    erase_entities(spark, store, ["nobody"])
    assert files(store) == before
    # What a stopped rewrite of a day leaves behind: files that readers skip.
    read_history(spark, store).coalesce(1).write.parquet(os.path.join(store.contexts, "day=2025-09-01", "_temporary"))
    erase_entities(spark, store, ["e1"])
    assert rows(spark, store) == kept
    for file in glob.glob(f"{store.root}/**/*.parquet", recursive=True, include_hidden=True):
        assert "e1" not in {r.entity.id for r in spark.read.parquet("file://" + file).select("entity").collect()}
    untouched = {f for f in before if "2025-09-09" in f or "2025-09-20" in f}
    assert untouched and {f: files(store)[f] for f in untouched} == {f: before[f] for f in untouched}
    erase_entities(spark, store, ["e1"])
    assert rows(spark, store) == kept


def test_nothing_is_erased_beside_an_unfinished_write(spark, store):
    os.makedirs(os.path.join(store.contexts, "_temporary"))
    before = rows(spark, store)
    with pytest.raises(RuntimeError):
        erase_entities(spark, store, ["e1"])
    assert rows(spark, store) == before


def test_refreshing_rebuilds_only_days_with_new_records(spark, workdir):
    # A late record for the 2nd, one without a time, and a repeated row.
    log = records(spark, [(1, "a", 2, 3, "x"), (2, "a", 4, 5, "y"), (3, "b", 4, 5, "z"), (4, "a", 2, 10, "w"), (5, "a", None, 10, "v"), (5, "a", None, 10, "v")])
    store, path = HistoryStore(os.path.join(workdir, "store")), os.path.join(workdir, "days")
    ends = [dt.datetime(2025, 9, d, tzinfo=dt.timezone.utc) for d in (8, 15)]

    def written():
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/sequences/day=*/*.parquet")}

    import_round(log, store, None, ends[0])
    refresh_sequences(spark, store, path)
    first = written()
    refresh_sequences(spark, store, path)
    import_round(log, store, None, ends[0])  # the same round again
    refresh_sequences(spark, store, path)
    assert written() == first and len(first) == 2

    import_round(log, store, ends[0], ends[1])
    refresh_sequences(spark, store, path)
    assert {f for f in first if f in written()} == {f for f in first if "2025-09-04" in f}
    got = {(r.entity_id, r.window_start.day): (r.sequence, r.refreshed_at.day) for r in read_sequences(spark, path).collect()}
    want = {(r.entity_id, r.window_start.day): r.sequence for r in routine_sequences(read_history(spark, store)).collect()}
    assert {k: s for k, (s, _) in got.items()} == want
    assert {k: day for k, (_, day) in got.items()} == {("a", 2): 15, ("a", 4): 8, ("b", 4): 8, ("a", 15): 15}
    assert len(got["a", 15][0]) == 2


def test_a_stopped_refresh_is_made_up_for(spark, workdir, monkeypatch):
    log = records(spark, [(1, "a", 2, 3, "x"), (2, "a", 9, 9, "y")])
    store, path = HistoryStore(os.path.join(workdir, "store")), os.path.join(workdir, "days")
    import_round(log, store, None, dt.datetime(2025, 9, 8, tzinfo=dt.timezone.utc))
    # Stopped before any sequence was written; the next round touches another day.
    import_round(log, store, dt.datetime(2025, 9, 8, tzinfo=dt.timezone.utc), dt.datetime(2025, 9, 15, tzinfo=dt.timezone.utc))
    refresh_sequences(spark, store, path)
    assert {r.window_start.day for r in read_sequences(spark, path).collect()} == {2, 9}
