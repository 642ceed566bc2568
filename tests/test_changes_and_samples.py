"""Change points, sampled and estimated results, and the whole text jobs, against plain calculations."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from habitus.plans import mining_jobs, text_jobs
from habitus.plans.routines import mine_routines, routine_sequences

MONDAY = dt.date(2025, 9, 1)


def test_quantiles_of_day_lengths(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    lengths = sorted(len(r.sequence) for r in routine_sequences(mining_jobs.contexts_from_log(spark, folder)).collect())
    found = {r.q: r.steps for r in mining_jobs.sequence_length_quantiles_job(spark, folder).collect()}
    assert found == {q: lengths[math.ceil(q * len(lengths)) - 1] for q in (0.5, 0.9, 0.99, 1.0)}


def test_sampled_routines(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    exact = {str(r.pattern): r.frequency for r in mine_routines(routine_sequences(mining_jobs.contexts_from_log(spark, folder))).collect()}
    everything = mining_jobs.sampled_routines_job(spark, folder, fraction=1.0).collect()
    assert {str(r.pattern): r.frequency for r in everything} == exact
    for r in mining_jobs.sampled_routines_job(spark, folder, fraction=0.5).collect():
        assert r.frequency == 2 * r.sample_frequency
        if str(r.pattern) in exact:
            assert abs(r.frequency - exact[str(r.pattern)]) < 6 * math.sqrt(exact[str(r.pattern)])


@pytest.fixture(scope="module")
def counts(spark, data_dir):
    """Bucket counts of each sentence; their hashes have a test of their own."""
    found: dict = defaultdict(dict)
    for r in text_jobs.hashed_term_frequencies_job(spark, str(data_dir / "sf0.001")).collect():
        found[r.sentence_id][r.bucket] = r.tf
    return found


def weights(counts: dict, ids: list, n: int) -> list[float]:
    return [math.log((n + 1) / (sum(k in counts[i] for i in ids) + 1)) for k in range(20)]


def test_features_of_three_sentences(spark, data_dir, counts):
    folder = str(data_dir / "sf0.001")
    sentences = {r.sentence_id: r.label for r in spark.read.parquet(f"{folder}/labelled_sentences.parquet").collect()}
    idf = weights(counts, list(sentences), len(sentences))
    rows = text_jobs.tfidf_features_job(spark, folder).collect()
    assert len(rows) == 3
    for i, row in zip(sorted(sentences)[:3], rows):
        assert row.label == sentences[i]
        assert row.features == pytest.approx([counts[i].get(k, 0) * idf[k] for k in range(20)])


def test_held_out_sentences_take_the_weights_of_the_others(spark, data_dir, counts):
    folder = str(data_dir / "sf0.001")
    ids = [r.sentence_id for r in spark.read.parquet(f"{folder}/labelled_sentences.parquet").collect()]
    training = [i for i in ids if i % 5]
    idf = weights(counts, training, len(training))
    found = {(r.sentence_id, r.bucket): r.weight for r in text_jobs.tfidf_transform_holdout_job(spark, folder).collect()}
    want = {(i, k): n * idf[k] for i in ids if i % 5 == 0 for k, n in counts[i].items()}
    assert found == pytest.approx(want)


def test_the_classifier_is_better_than_the_larger_class(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    labels = {r.sentence_id: r.label for r in spark.read.parquet(f"{folder}/labelled_sentences.parquet").collect() if r.sentence_id % 5 == 0}
    found = {r.sentence_id: r.prediction for r in text_jobs.train_sentence_classifier_job(spark, folder).collect()}
    assert found.keys() == labels.keys()
    right = sum(found[i] == label for i, label in labels.items()) / len(labels)
    share = sum(labels.values()) / len(labels)
    assert right > max(share, 1 - share) + 0.1
