"""Ranked search of a set of queries over all documents, with sketches of maxima.

A document's impact for a term is what the term adds to its score. The impacts
of a document fold into a short sketch: every term hashes to a coordinate, and
a coordinate keeps the highest impact. What a query's terms find there can only
be too high, so their sum bounds the score from above. One matrix product gives
the bounds of many documents for many queries. Documents are then scored
exactly in descending order of their bounds, until no bound reaches the score
that the query's list ends with.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from habitus.llm.storage import table, written
from habitus.llm.words import BLOCK, lists, utf8, word_hashes

TOP = 10
#: Queries that are answered in one pass over the documents.
QUERY_BLOCK = 1000
COORDINATES = 2048
#: Impacts held at a time, and documents scored at a time.
CELLS, STEP = 1 << 22, 64

# Every byte that belongs to no term becomes a space; terms are ASCII letters and digits, and all other characters.
_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def term_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each term in the UTF-8 bytes of one text, with A-Z lowered.

    Terms are told apart by their hashes: two of a billion different terms
    share one with a chance of 3 in 100.
    """
    text, parts = _SPACED[text], []
    while len(text) > BLOCK:
        spaces = np.flatnonzero(text[:BLOCK] == 0x20)
        if len(spaces):
            end = int(spaces[-1]) + 1
            parts.append(word_hashes(text[:end]))
        else:  # one term fills the block
            after = np.flatnonzero(text == 0x20)
            end = int(after[0]) if len(after) else len(text)
            digest = hashlib.blake2b(text[:end].tobytes().lower(), digest_size=8).digest()
            parts.append(np.frombuffer(digest, np.uint64))
        text = text[end:]
    return np.concatenate([*parts, word_hashes(text)])


@F.arrow_udf(ArrayType(LongType()))
def _terms(texts: pa.Array) -> pa.Array:
    return lists([np.unique(term_hashes(text)).view(np.int64) for text in utf8(texts)], pa.int64())


def _counted(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Of each document: its length in terms, and how often it holds which of the sorted ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, counts = [], [], []
            for text in utf8(batch.column(1)):
                found = term_hashes(text)
                places = np.searchsorted(shared.value, found)
                places[places == len(shared.value)] = 0
                known, times = np.unique(places[shared.value[places] == found], return_counts=True)
                sizes.append(len(found))
                held.append(known)
                counts.append(times)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), lists(held, pa.int32()), lists(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "counts"])

    return written(docs.select("id", "text").mapInArrow(count, "id bigint, n bigint, terms array<int>, counts array<bigint>"), "term-counts")


class _Scorer:
    """Scores documents for one block of queries.

    ``queries`` holds the places of each query's terms among all ``terms``.
    """

    def __init__(self, terms: np.ndarray, weights: np.ndarray, queries: list[np.ndarray], n_docs: int, n_terms: int, top: int) -> None:
        self.weights, self.queries, self.n_docs, self.n_terms, self.top = weights, queries, n_docs, n_terms, top
        coordinates = (terms % np.uint64(COORDINATES)).astype(np.int64)
        self.by_coordinate = np.argsort(coordinates, kind="stable")
        _, self.starts, places = np.unique(coordinates[self.by_coordinate], return_index=True, return_inverse=True)
        place_of = np.empty(len(terms), np.int64)
        place_of[self.by_coordinate] = places
        self.lookups = np.zeros((len(self.starts), len(queries)), np.float32)
        for k, held in enumerate(queries):
            np.add.at(self.lookups[:, k], place_of[held], 1)
        #: Per query, the best (-score, no id, id) so far.
        self.best: list[list[tuple]] = [[] for _ in queries]

    def impacts(self, sizes: np.ndarray, documents: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What each term adds to each document's score, from the filled cells of that table."""
        length = 10 + 90 * sizes * self.n_docs // self.n_terms
        table = np.zeros((len(sizes), len(self.weights)), np.int64)
        table[documents, terms] = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[documents]))
        return table

    def add(self, ids: list[int | None], impacts: np.ndarray) -> None:
        sketches = np.maximum.reduceat(impacts[:, self.by_coordinate], self.starts, axis=1)
        bounds = (sketches.astype(np.float32) @ self.lookups) * np.float32(1.001)  # room for rounding
        for k, held in enumerate(self.queries):
            order = np.argsort(-bounds[:, k])
            for start in range(0, len(order), STEP):
                some = order[start : start + STEP]
                least = -self.best[k][-1][0] if len(self.best[k]) == self.top else 1
                if bounds[some[0], k] < least:
                    break
                scores = impacts[some[:, None], held].sum(axis=1)
                good = np.flatnonzero(scores >= least)
                if len(good):
                    found = [(-int(scores[i]), ids[some[i]] is None, ids[some[i]] or 0) for i in good]
                    self.best[k] = sorted([*self.best[k], *found])[: self.top]


def _answered(documents: DataFrame, terms: np.ndarray, queries: list[np.ndarray], top: int) -> DataFrame:
    """The best documents of each query (its number): query, id, score; ``top`` from every task."""
    whole = documents.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holders = np.zeros(len(terms), np.int64)
    for row in documents.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row per term of the queries
        holders[row["term"]] = row["count"]
    weights = np.array([int(1000 * math.log((2 * whole.docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    shared = documents.sparkSession.sparkContext.broadcast((terms, weights, queries, whole.docs, whole.terms, top))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(*shared.value)
        step = max(1, CELLS // len(terms))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                held = part.column("terms")
                rows = np.repeat(np.arange(len(part)), held.value_lengths().to_numpy())
                cells = rows, held.flatten().to_numpy(), part.column("counts").flatten().to_numpy()
                scorer.add(part.column("id").to_pylist(), scorer.impacts(part.column("n").to_numpy(), *cells))
        found = [(k, None if no_id else i, -score) for k, best in enumerate(scorer.best) for score, no_id, i in best]
        yield pa.RecordBatch.from_pylist([dict(zip(("query", "id", "score"), row)) for row in found], pa.schema([("query", pa.int32()), ("id", pa.int64()), ("score", pa.int64())]))

    return documents.where("size(terms) > 0").mapInArrow(answer, "query int, id bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` (id, text) for each query of ``queries`` (id, text): query_id, rank, id, score.

    Equal scores rank by ascending id, a null id last. Every row of ``docs``
    counts as a document of its own. Query rows of one id are one query with
    the terms of all of them, each once. Null and empty texts have no terms; a
    query gets only documents that score above 0. Queries are answered in
    blocks of ``QUERY_BLOCK``, each in one pass over all documents.
    """
    spark = docs.sparkSession
    asked = queries.select("id", F.explode(_terms("text")).alias("term")).groupBy("id").agg(F.collect_set("term").alias("terms"))
    results = spark.createDataFrame([], "query_id bigint, id bigint, score bigint")
    for block in batched(written(asked, "queries").toLocalIterator(), QUERY_BLOCK):
        held = [np.array(r.terms, np.int64).view(np.uint64) for r in block]
        terms = np.unique(np.concatenate(held))
        found = _answered(_counted(docs, terms), terms, [np.searchsorted(terms, h) for h in held], top)
        ids = spark.createDataFrame([(k, r.id) for k, r in enumerate(block)], "query int, query_id bigint")
        results = results.union(found.join(F.broadcast(ids), "query").select("query_id", "id", "score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return results.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "id", "score")


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    items = table(spark, tables_dir, "benchmark").select(F.col("item_id").alias("id"), "text")
    return search(docs, items).select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
