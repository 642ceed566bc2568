"""The corpus pipeline from raw documents to token ids, on rows built here."""

from __future__ import annotations

import glob
import hashlib
import random

import corpus_pipeline
from habitus.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the house stands by a quiet river where old trees give shade and birds rest in spring while people walk home".split()
GERMAN = "das Haus steht am ruhigen Fluss wo alte Bäume Schatten geben und Vögel im Frühling ruhen während Leute heimgehen".split()


def prose(words: list[str], seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(words, k=n))


def documents(spark, folder, rows) -> None:
    spark.createDataFrame([(i, text, lang, "made up", len(text or "")) for i, text, lang in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")


def test_copies_and_benchmark_passages_are_dropped(spark, tmp_path):
    rows = [(i, prose(ENGLISH if i % 2 else GERMAN, i), "en" if i % 2 else "de") for i in range(80)]
    item = prose(ENGLISH, 999, 30)
    rows += [
        (100, rows[3][1].replace(" ", "  "), "en"),  # an exact copy but for white space; the longer text stays
        (101, rows[4][1] + " heimgehen", "de"),  # a near copy
        (102, f"{prose(ENGLISH, 500)} {item} {prose(ENGLISH, 501)}", "en"),
        (103, None, "en"), (104, "", None), (105, " 12 !", None),
    ]
    documents(spark, tmp_path, rows)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before = set(glob.glob(f"{checkpoint_root(spark)}/*"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == (set(range(80)) | {100}) - {3}
    texts = {i: text for i, text, _ in rows}
    assert all(r.decoded_sha256 == hashlib.sha256(texts[i].encode()).hexdigest() for i, r in found.items())
    # The tables of each stage but the last are gone; what the stages returned stays.
    left = {path.rsplit("/", 1)[-1].rsplit("-", 1)[0] for path in set(glob.glob(f"{checkpoint_root(spark)}/*")) - before}
    assert left == {name for name, _ in corpus_pipeline.STAGES}


def test_unwritten_results_can_feed_the_next_stage(spark, tmp_path):
    documents(spark, tmp_path, [(i, prose(ENGLISH, i % 5), "en") for i in range(20)])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, str(tmp_path))
    near = corpus_pipeline.drop_near_copies(spark, exact, str(tmp_path))
    assert sorted(r.doc_id for r in near.collect()) == [0, 1, 2, 3, 4]
