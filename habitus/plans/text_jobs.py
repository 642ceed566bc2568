"""Text jobs: matching-line counts over text files and TF-IDF over labelled sentences.

Jobs that read files take the folder of files; jobs over the sentence
table take the folder of input tables.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitus.operators.classifier import predict, train_classifier
from habitus.operators.features import (
    bucket_weights,
    first_features,
    fit_idf,
    idf_table,
    require_not_null,
    term_frequencies,
    tokenize,
    vector_entries,
)
from habitus.operators.lines import count_matching_lines, count_matching_lines_by, filter_lines
from habitus.plans.tables import read_table
from habitus.sources.text import read_lines

KEY = ["sentence_id"]


def count_matching_lines_job(spark: SparkSession, files_path: str) -> DataFrame:
    """Lines containing ``a`` and lines containing ``b`` in the text files under ``files_path``."""
    return count_matching_lines(read_lines(spark, files_path))


def filter_lines_job(spark: SparkSession, files_path: str, needle: str = "a") -> DataFrame:
    """The lines of the text files under ``files_path`` that contain ``needle``."""
    return filter_lines(read_lines(spark, files_path), needle).select("value")


def count_matching_lines_per_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file of the line table and needle (a, b): lines containing it, zeros included."""
    return count_matching_lines_by(read_table(spark, tables_dir, "text_lines"), "file_name")


def _sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_sentences")


def tokenize_sentences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sentence lower-cased and split into words at white-space characters."""
    return tokenize(_sentences(spark, tables_dir)).select("sentence_id", "label", "words")


def _term_frequencies(sentences: DataFrame) -> DataFrame:
    return term_frequencies(tokenize(sentences))


def hashed_term_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sentence and occupied bucket of 20, the number of its words in the bucket."""
    tf = _term_frequencies(_sentences(spark, tables_dir))
    return vector_entries(tf, "raw_features", "tf", KEY)


def fit_idf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and IDF weight of each of the 20 buckets over all sentences."""
    return idf_table(fit_idf(_term_frequencies(_sentences(spark, tables_dir))))


def tfidf_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sentence's bucket counts weighted by IDF fitted on the whole corpus."""
    tf = _term_frequencies(_sentences(spark, tables_dir)).cache()
    try:
        model = fit_idf(tf)
    finally:
        tf.unpersist()
    return bucket_weights(tf, model, KEY)


def tfidf_features_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The whole TF-IDF job: features (20 weights) and label of the first ``n`` sentences by id.

    A NULL label or sentence fails the job. IDF is fitted on every row
    before the first ``n`` are taken.
    """
    checked = require_not_null(_sentences(spark, tables_dir), ["label", "sentence"])
    tf = _term_frequencies(checked)
    model = fit_idf(tf)
    weighted = model.setOutputCol("features").transform(tf)
    rows = weighted.select("sentence_id", vector_to_array("features").alias("features"), "label")
    return first_features(rows, "sentence_id", n)


def _holdout(sentences: DataFrame, modulus: int = 5) -> tuple[DataFrame, DataFrame]:
    held = F.pmod(F.col("sentence_id"), F.lit(modulus)) == 0
    return sentences.where(~held), sentences.where(held)


def tfidf_transform_holdout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDF fitted on the training part (id not divisible by 5) applied to the held-out part."""
    training, held_out = _holdout(_sentences(spark, tables_dir))
    model = fit_idf(_term_frequencies(training))
    return bucket_weights(_term_frequencies(held_out), model, KEY)


def train_sentence_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for the held-out sentences from a classifier trained on the others."""
    training, held_out = _holdout(_sentences(spark, tables_dir))
    model = train_classifier(training)
    return predict(model, held_out, KEY)
