"""Document quality from the text and from the site it stands on.

A classifier on the text gives each document a probability of being good. Sites
are judged by their documents: the mean of a host is shrunk toward the mean of
all documents, and the mean of a path toward its host, the more the fewer
documents there are. How strongly to shrink is estimated from the spread between
sites (empirical Bayes). The site's odds then correct the document's own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from habitus.llm.storage import table, written
from habitus.llm.urls import host_and_path
from habitus.llm.words import utf8, word_hashes

#: Labelled documents used for training, about.
TRAINING_ROWS = 20_000
#: Bytes counted at a time, so that a very long text needs no more memory.
BLOCK = 1 << 20


def text_features(text: np.ndarray) -> np.ndarray:
    """What the classifier sees of a text's UTF-8 bytes.

    Square roots of the byte shares, the share of distinct words, the share of
    words that repeat the one before, and the lengths of the text and its words.
    """
    counts = np.zeros(256, np.int64)
    for start in range(0, len(text), BLOCK):
        counts += np.bincount(text[start : start + BLOCK], minlength=256)
    words = word_hashes(text)
    n = max(1, len(words))
    repeated = (words[1:] == words[:-1]).sum() / n
    shape = [len(np.unique(words)) / n, repeated, np.log1p(len(words)) / 10, min(1.0, len(text) / n / 20), 1.0]
    return np.r_[np.sqrt(counts / max(1, len(text))), shape]


@F.arrow_udf(BinaryType())
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(text).astype(np.float32).tobytes() for text in utf8(texts)], pa.binary())


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, steps: int = 2000) -> np.ndarray:
    """Weights of a logistic regression on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality 0 or 1).

    Uses about ``rows`` labelled documents, picked by a hash of their id.
    Labels that are null are left out. Without any label every score is one half.
    """
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = rows / max(1, known.count())
    pick = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)))
    sample = docs.join(F.broadcast(known.where(pick)), "doc_id").select("quality", _features("text").alias("features")).collect()
    if not sample:
        return np.zeros(len(text_features(np.empty(0, np.uint8))))
    x = np.frombuffer(b"".join(r["features"] for r in sample), np.float32).reshape(len(sample), -1).astype(float)
    y = np.array([r["quality"] for r in sample], float)
    weights, moment = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(y) + 1e-5 * weights
        moment = 0.9 * moment + slope
        weights -= moment
    return weights


def _scores(text: str, weights: np.ndarray) -> Column:
    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        logits = np.array([text_features(text) @ weights for text in utf8(texts)])
        return pa.array(np.clip(1 / (1 + np.exp(-logits)), 1e-6, 1 - 1e-6))

    return score(text)


def _strength(groups: DataFrame, expected: str) -> float:
    """How many documents the prior of a site counts as, from (n, total) of all sites and what was expected of them.

    The variance between sites is what the observed spread exceeds the
    spread of chance by. The more sites differ, the less the prior counts.
    """
    mean = F.col("total") / F.col("n")
    chance = F.col(expected) * (1 - F.col(expected))
    r = groups.agg(
        F.count("*").alias("sites"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * (mean - F.col(expected)) ** 2).alias("spread"),
        F.avg(chance).alias("chance"),
    ).first()
    if not r["sites"] or r["n"] <= 1:
        return 1.0
    free = max(r["n"] - r["squares"] / r["n"], 1.0)
    between = max((r["spread"] - (r["sites"] - 1) * r["chance"]) / free, 1e-4)
    return min(max(r["chance"] / between - 1, 1.0), 10_000.0)


def _logit(share: Column) -> Column:
    return F.log(share / (1 - share))


def with_site_evidence(scored: DataFrame) -> DataFrame:
    """``scored`` (with host, path and ``text_score``) with ``site_score`` and ``quality``.

    A document does not count as evidence for itself. Rows without a host share
    one site of their own kind. Host and path statistics are sums, so a host
    with a third of all documents is combined before the shuffle.
    """
    keys = scored.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))})
    paths = written(keys.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_score").alias("total")), "paths")
    everything = paths.agg(F.sum("total") / F.sum("n")).first()[0]
    overall = 0.5 if everything is None else everything
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).withColumn("expected", F.lit(overall))
    host_prior = _strength(hosts, "expected")
    posterior = (F.col("total") + host_prior * overall) / (F.col("n") + host_prior)
    hosts = hosts.select("host", F.col("n").alias("host_n"), F.col("total").alias("host_total"), posterior.alias("expected"))
    sites = written(paths.join(hosts, "host"), "sites")
    path_prior = _strength(sites, "expected")

    own = F.col("text_score")
    host = (F.col("host_total") - own + host_prior * overall) / (F.col("host_n") - 1 + host_prior)
    site = (F.col("total") - own + path_prior * host) / (F.col("n") - 1 + path_prior)
    bounded = F.least(F.greatest(site, F.lit(1e-6)), F.lit(1 - 1e-6))
    odds = _logit(own) + _logit(F.col("site_score")) - float(np.log(overall / (1 - overall)))
    return (
        keys.join(sites, ["host", "path"])
        .withColumn("site_score", bounded)
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .drop("n", "total", "host_n", "host_total", "expected")
    )


def page_sites(pages: DataFrame, doc_id: Column) -> DataFrame:
    """Host and first path segment of the page that each document was taken from: (doc_id, host, path).

    ``doc_id`` says which document a row of ``pages`` (url) belongs to; rows
    where it is null belong to none. Of several pages of a document the first
    host in alphabetical order counts.
    """
    host, path = host_and_path("url")
    site = F.struct(host.alias("host"), F.regexp_extract(path, r"^/[^/]*/", 0).alias("path"))
    found = pages.select(doc_id.alias("doc_id"), site.alias("site")).where("doc_id IS NOT NULL")
    return found.groupBy("doc_id").agg(F.min("site").alias("site")).select("doc_id", "site.*")


def last_number(url: str) -> Column:
    """The last number in the path of a URL, where a site ends the addresses of its pages with their ids; else null."""
    digits = F.regexp_extract(host_and_path(url)[1], r"(\d{1,18})\D*$", 1)
    return F.when(digits != "", digits).cast("long")


def judged(docs: DataFrame, labels: DataFrame, sites: DataFrame) -> DataFrame:
    """The quality of ``docs`` (doc_id, text, source) from their texts and ``sites`` (doc_id, host, path).

    ``labels`` (doc_id, quality) train the text classifier. Documents without a
    site use their source as host, and those without either share one site. A
    null text is judged as an empty one. Every row gets a score of its own,
    repeated rows and null ids included; an empty table gives an empty result.
    """
    weights = train_quality_model(docs.select("doc_id", "text"), labels)
    scored = written(docs.select("doc_id", "source", _scores("text", weights).alias("text_score")), "text-scores")
    placed = scored.join(sites, "doc_id", "left")
    found = with_site_evidence(placed.withColumn("host", F.coalesce("host", "source")).drop("source"))
    return found.select("doc_id", "host", "path", "text_score", "site_score", "quality", (F.col("quality") >= 0.5).alias("keep"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document; the addresses in ``pages`` end with the id of the document taken from them."""
    pages = table(spark, tables_dir, "pages")
    return judged(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), page_sites(pages, last_number("url")))
