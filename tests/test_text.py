"""Line counts, tokenizing, hashed term frequencies and IDF weighting."""

from __future__ import annotations

import math
import struct

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from habitus.operators.features import (
    bucket_weights,
    fit_idf,
    idf_table,
    require_not_null,
    term_frequencies,
    tokenize,
    vector_entries,
)
from habitus.operators.lines import count_matching_lines, count_matching_lines_by, filter_lines
from habitus.sources.text import read_lines


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, as a signed integer (a plain reading of the published algorithm)."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for (k,) in struct.iter_unpack("<I", data[: n * 4]):
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n * 4 :]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket(word: str, n: int = 20) -> int:
    return murmur3_32(word.encode("utf-8")) % n


LINES = ["banana", "AB", "", "cat", "bob", "salad"]


def test_line_counts_and_filter(spark, workdir):
    path = f"{workdir}/lines.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(LINES) + "\n")
    lines = read_lines(spark, path)
    got = {r.needle: r.lines for r in count_matching_lines(lines).collect()}
    assert got == {"a": 3, "b": 2}
    assert [r.value for r in filter_lines(lines, "a").collect()] == ["banana", "cat", "salad"]


def test_line_counts_per_key_include_zeros(spark):
    df = spark.createDataFrame([("f1", "a"), ("f1", "a"), ("f2", "x")], "file_name string, value string")
    got = {(r.file_name, r.needle): r.lines for r in count_matching_lines_by(df, "file_name").collect()}
    assert got == {("f1", "a"): 2, ("f1", "b"): 0, ("f2", "a"): 0, ("f2", "b"): 0}


def test_tokenizer_edge_cases(spark):
    cases = ["Kettle on kettle off", "Front door on  latch", "", "   ", " a", "a ", "ÄB ß", "a b"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(cases)], "id int, sentence string")
    got = {r.id: r.words for r in tokenize(df).collect()}
    assert got[0] == ["kettle", "on", "kettle", "off"]
    assert got[1] == ["front", "door", "on", "", "latch"]
    assert got[2] == [""]
    assert got[3] == []
    assert got[4] == ["", "a"]
    assert got[5] == ["a"]
    assert got[6] == ["äb", "ß"]
    assert got[7] == ["a b"]


SENTENCES = [(0.0, "Kettle on kettle off"), (0.0, "Lamp on"), (1.0, "Front door on  latch")]


def _tf(spark):
    df = spark.createDataFrame([(i, l, s) for i, (l, s) in enumerate(SENTENCES)], "sentence_id long, label double, sentence string")
    return term_frequencies(tokenize(df))


def test_hashed_buckets_match_murmur3(spark):
    rows = vector_entries(_tf(spark), "raw_features", "tf", ["sentence_id"]).collect()
    got = {}
    for r in rows:
        got.setdefault(r.sentence_id, {})[r.bucket] = r.tf
    assert got[0] == {4: 1.0, 5: 2.0, 16: 1.0}
    assert got[1] == {15: 1.0, 16: 1.0}
    assert got[2] == {4: 1.0, 7: 1.0, 10: 1.0, 12: 1.0, 16: 1.0}
    for _, sentence in SENTENCES:
        for word in sentence.lower().split(" "):
            assert bucket(word) in got[[s for _, s in SENTENCES].index(sentence)]


def test_idf_and_weights(spark):
    tf = _tf(spark)
    model = fit_idf(tf)
    idf = {r.bucket: (r.doc_freq, r.idf) for r in idf_table(model).collect()}
    assert len(idf) == 20
    assert idf[16] == (3, 0.0)
    assert idf[4][1] == pytest.approx(math.log(4 / 3))
    assert idf[7][1] == pytest.approx(math.log(2))
    assert idf[0] == (0, pytest.approx(math.log(4)))
    weights = {(r.sentence_id, r.bucket): r.weight for r in bucket_weights(tf, model, ["sentence_id"]).collect()}
    assert weights[(0, 5)] == pytest.approx(1.386294, abs=1e-6)
    assert weights[(0, 16)] == 0.0
    assert len(weights) == 3 + 2 + 5


def test_nulls_are_rejected(spark):
    df = spark.createDataFrame([(1, None, "a")], "sentence_id long, label double, sentence string")
    with pytest.raises(Exception, match="label must not be null"):
        require_not_null(df, ["label", "sentence"]).collect()


def test_corpus_buckets_agree_with_murmur3(spark, data_dir):
    sentences = spark.read.parquet(str(data_dir / "sf0.001" / "labelled_sentences.parquet"))
    tf = term_frequencies(tokenize(sentences))
    rows = tf.select("sentence", "words", vector_to_array("raw_features").alias("v")).collect()
    for r in rows:
        want = [0.0] * 20
        for w in r.words:
            want[bucket(w)] += 1
        assert list(r.v) == want
    assert sentences.where(F.col("sentence").isNull()).count() == 0
