"""Moving documents without a time into the history, once or several times."""

from __future__ import annotations

import datetime as dt

from habitus.plans.import_jobs import migrate_documents
from habitus.session import scratch_path
from habitus.sources.documents import parse_documents
from habitus.sources.history import HistoryStore, append_history, overwrite_batch, read_history, read_quarantine, with_partitions

# Made-up documents; 68b4e000 seconds are 2025-08-31T23:51:28Z.
DOCUMENTS = [
    '{"_id":{"$oid":"68b4e0000000000000000001"},"entity":{"id":"a","name":null},"location":{"room":"K\\u00fcche","id":null}}',
    '{"_id":{"$oid":"68B5E000000000000000000F"},"entity":{"id":"b","name":"B "},"location":{},"situation":{"act":" Cook"}}',
    '{"_id":{"$oid":"68b4e0000000000000000002"},"entity":{"id":null,"name":"x"}}',
    '{"_id":{"$oid":"68b4e0000000000000000003"}}',
    '{"_id":{"$oid":"68b4"},"entity":{"id":"a","name":null}}',
    "",
    "no document",
]


def test_documents_are_stored_once_however_often_the_migration_runs(spark):
    path = scratch_path(spark, "documents")
    lines = spark.createDataFrame([(d,) for d in DOCUMENTS], "value string")
    lines.write.text(path)
    store = HistoryStore(scratch_path(spark, "history"))
    accepted = with_partitions(parse_documents(lines).where("reason IS NULL"), "migration-1")
    append_history(accepted.limit(1).drop("day", "import_id"), store, "earlier")
    overwrite_batch(accepted.where("context_id = 15"), store)  # a run that was stopped after its first day
    for _ in range(2):
        migrate_documents(spark, path, store)
        rows = sorted(read_history(spark, store).where("import_id = 'migration-1'").collect())
        assert [(r.context_id, r.entity.id, r.entity.name, r.location, r.situation) for r in rows] == [
            (1, "a", None, {"room": "Küche", "id": None}, None),
            (15, "b", "B ", None, {"act": " Cook"}),
        ]
        assert [r.day for r in rows] == [dt.datetime.fromtimestamp(s, dt.timezone.utc).date() for s in (0x68B4E000, 0x68B5E000)]
        refused = [(r.record_id, r.reason) for r in read_quarantine(spark, store).collect()]
        assert sorted(refused, key=str) == [(2, "missing_entity"), (3, "missing_entity"), *[(None, "bad_id")] * 3]
    assert read_history(spark, store).where("import_id = 'earlier'").count() == 1
