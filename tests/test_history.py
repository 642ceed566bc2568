"""The context history store, exports, pattern history runs and settings."""

from __future__ import annotations

import datetime as dt
import os
import json

from pyspark.sql import functions as F

from habitus import schemas
from habitus.operators.contexts import compose_contexts
from habitus.sources.history import (
    HistoryStore,
    append_history,
    export_documents,
    read_history,
    replace_history,
)

T0 = dt.datetime(2024, 3, 1, 7, 0, 0, 123456)


def _contexts(spark):
    rows = [
        (1, "e", None, T0, {"room": "Bath"}, {"act": "Wash"}, "f", T0),
        (2, "e", "Ann ", T0, {}, {"act": "Leave"}, "f", T0),
        (3, "e", None, T0, {"id": "1"}, {"id": "2"}, "f", T0),
        (4, "e", None, T0, {"room": None}, {"act": "Eat"}, "f", T0),
        (5, "e", None, T0, None, {}, "f", T0),
    ]
    return compose_contexts(spark.createDataFrame(rows, schemas.CONTEXT_RECORD))


def test_append_twice_stores_twice_and_replace_clears(spark, workdir):
    store = HistoryStore(workdir)
    append_history(_contexts(spark), store, "a")
    append_history(_contexts(spark), store, "b")
    stored = read_history(spark, store)
    assert stored.count() == 10
    assert {r.import_id for r in stored.collect()} == {"a", "b"}
    assert {r.day for r in stored.collect()} == {dt.date(2024, 3, 1)}
    replace_history(_contexts(spark).where(F.col("context_id") == 1), store, "r")
    assert [(r.context_id, r.import_id) for r in read_history(spark, store).collect()] == [(1, "r")]
    replace_history(_contexts(spark).where(F.lit(False)), store, "empty")
    assert read_history(spark, store).count() == 0


def test_export_documents_parse_back(spark):
    docs = [json.loads(r.document) for r in export_documents(_contexts(spark)).collect()]
    by_id = {d["context_id"]: d for d in docs}
    assert by_id[1]["entity"] == {"id": "e", "name": None}
    assert by_id[1]["time"] == "2024-03-01T07:00:00.123456Z"
    assert "location" not in by_id[2] and by_id[2]["entity"]["name"] == "Ann "
    assert by_id[4]["location"] == {"room": None}
    assert "location" not in by_id[5] and "situation" not in by_id[5]
