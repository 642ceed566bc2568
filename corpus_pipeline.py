"""From raw documents to token ids: the stages of the corpus pipeline.

Each stage takes the documents that the one before kept and is written to the
shared folder before the next one reads it, so a lost executor costs part of
one stage.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from habitus.llm import bpe, decontamination, exact_dedup, language, near_dedup
from habitus.llm.storage import recorded, remove, table, written

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Tables that the stage before has made on its way.
_left: ContextVar[tuple[str, ...]] = ContextVar("left", default=())


def _stage(work: Stage) -> Stage:
    """A stage that first removes what the stage before has left.

    Its result has been written and read again by then. Where it has not,
    ``docs`` still reads those tables, and they stay.
    """

    @functools.wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        read = " ".join(docs.inputFiles())
        kept = [path for path in _left.get() if path.split("/")[-1] in read]
        for path in _left.get():
            if path not in kept:
                remove(spark, path)
        with recorded() as made:
            result = work(spark, docs, sf_dir)
        _left.set((*kept, *made))
        return result

    return run_stage


@_stage
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents are in."""
    return language.drop_unidentified(docs, language.document_model(docs))


@_stage
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that differ in white space only."""
    return exact_dedup.drop_copies(docs)


@_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


@_stage
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


@_stage
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the decoded text."""
    return bpe.tokenized(docs.select("doc_id", "text"), bpe.Vocabulary.load(bpe.vocabulary_file()))


STAGES = [
    ("identify_language", identify_language),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("drop_benchmark_passages", drop_benchmark_passages),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
