"""Text jobs on streams: running matching-line counts and TF-IDF weighting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame

from habitus.operators.features import bucket_weights, term_frequencies, tokenize
from habitus.operators.lines import DEFAULT_NEEDLES, count_matching_lines


def running_line_counts(lines: DataFrame, needles: Sequence[str] = DEFAULT_NEEDLES) -> DataFrame:
    """Running (needle, lines) counts over a stream of lines (complete output mode).

    The state is one count per needle, kept in the checkpoint, so a
    restart resumes the counts and a file already counted is not read again.
    """
    return count_matching_lines(lines, needles)


def stream_tfidf(sentences: DataFrame, model: IDFModel, keys: list[str]) -> DataFrame:
    """(keys, bucket, weight) for each streamed sentence, with weights fitted beforehand.

    The fitted model is fixed while the stream runs; every step is a
    per-row transform, so the stream keeps no state.
    """
    return bucket_weights(term_frequencies(tokenize(sentences)), model, keys)
