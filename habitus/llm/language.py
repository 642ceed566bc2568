"""Language identification with hashed subword embeddings.

A text is the average of the embeddings of its character n-grams, and a linear
softmax turns it into language probabilities. Embeddings and softmax are
trained together by stochastic gradient descent in numpy on a bounded sample.
Further labelled texts set the temperature that makes the probabilities honest
and the score below which a text counts as none of the languages.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from habitus.llm.storage import table

UNKNOWN = "und"
GRAMS = (1, 2, 3)
BUCKETS = 1 << 15
DIMENSIONS = 16
#: Learning rate of the embeddings, relative to the rate of the whole model: an average moves each one little.
STEP = 40
#: About so many texts of each language are used for training, and again for calibration.
SAMPLE_PER_LANGUAGE = 1000
#: Share of texts in a known language that the calibrated threshold may reject.
REJECTED_SHARE = 0.0005
#: Characters scored at a time, so that a very long text needs no more memory.
BLOCK = 1 << 18

_letters: np.ndarray | None = None


def _is_letter() -> np.ndarray:
    """For each code point, whether it is a letter."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
    return _letters


def subwords(text: str) -> np.ndarray:
    """Bucket numbers of the character n-grams of a text.

    Capitals are lowered and every run of other characters than letters counts
    as one space, so digits and symbols tell nothing. Empty without a letter.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[codes]
    if not letter.any():
        return np.empty(0, np.int64)
    codes = np.where(letter, codes, 32).astype(np.uint32)
    codes = np.r_[np.uint32(32), codes[letter | np.r_[True, letter[:-1]]], np.uint32(32)]
    found = []
    for n in GRAMS:
        grams = np.full(max(0, len(codes) - n + 1), n, np.uint32)
        for k in range(n):
            grams = (grams ^ codes[k : k + len(grams)]) * np.uint32(0x01000193)
        found.append(((grams ^ (grams >> np.uint32(15))) % np.uint32(BUCKETS)).astype(np.int64))
    return np.concatenate(found)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` holds each bucket's embedding times the softmax matrix, since only the product is needed."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, text: str) -> np.ndarray | None:
        """Scores of the whole text, or None if it has no letter."""
        total, n = np.zeros(len(self.languages)), 0
        for start in range(0, len(text), BLOCK):
            grams = subwords(text[start : start + BLOCK])
            total += self.weights[grams].sum(axis=0, dtype=np.float64)
            n += len(grams)
        return total / n + self.bias if n else None


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


@F.arrow_udf(StructType([StructField("buckets", BinaryType()), StructField("shares", BinaryType())]))
def _subword_shares(texts: pa.Array) -> pa.Array:
    """The distinct subwords of each text and their shares: a bounded summary of any text."""
    buckets, shares = [], []
    for text in texts.to_pylist():
        counts = np.zeros(BUCKETS, np.int64)
        for start in range(0, len(text), BLOCK):
            counts += np.bincount(subwords(text[start : start + BLOCK]), minlength=BUCKETS)
        present = np.flatnonzero(counts)
        buckets.append(present.astype(np.uint16).tobytes())
        shares.append((counts[present] / max(1, counts.sum())).astype(np.float32).tobytes())
    return pa.StructArray.from_arrays([pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())], ["buckets", "shares"])


def labelled_sample(labelled: DataFrame, per_language: int) -> list:
    """About ``per_language`` different texts of each language from (text, lang), as subword shares.

    Texts are picked by their hash, so the sample is the same on every run and
    does not follow the order of the table. Copies of a text count once.
    """
    labelled = labelled.withColumn("hash", F.xxhash64("text"))
    counts = labelled.select("lang", "hash").distinct().groupBy("lang").count()
    pick = F.pmod("hash", F.lit(1 << 20)) / F.lit(1 << 20)
    picked = labelled.join(F.broadcast(counts), "lang").where(pick < F.lit(per_language) / F.col("count")).dropDuplicates(["lang", "hash"])
    rows = picked.select("lang", _subword_shares("text").alias("subwords")).collect()
    return sorted(rows, key=lambda r: (r["lang"], r["subwords"]["buckets"], r["subwords"]["shares"]))


def train_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, epochs: int = 20) -> LanguageModel:
    """Learn the languages of ``labelled`` (text, lang) from about ``2 * per_language`` texts of each.

    Half of the sample trains the embeddings, the other half calibrates.
    Rows without a text or a language are not used. Where no other row is
    left, the model knows no language and identifies no text.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = labelled_sample(usable.select("text", "lang"), 2 * per_language)
    if not rows:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    languages = tuple(sorted({r["lang"] for r in rows}))
    number = {lang: i for i, lang in enumerate(languages)}
    texts = [
        (np.frombuffer(r["subwords"]["buckets"], np.uint16), np.frombuffer(r["subwords"]["shares"], np.float32), number[r["lang"]])
        for r in rows
    ]
    rng = np.random.default_rng(1)
    texts = [texts[i] for i in rng.permutation(len(texts))]
    training, rest = texts[::2], texts[1::2] or texts

    embeddings = np.zeros((BUCKETS, DIMENSIONS))
    output = rng.normal(0, 1, (DIMENSIONS, len(languages)))
    bias = np.zeros(len(languages))
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for i in rng.permutation(len(training)):
            buckets, shares, lang = training[i]
            average = shares @ embeddings[buckets]
            error = softmax(average @ output + bias)
            error[lang] -= 1
            embeddings[buckets] -= rate * STEP * np.outer(shares, output @ error)
            output -= rate * 0.05 * np.outer(average, error)
            bias -= rate * 0.01 * error

    weights = embeddings @ output
    logits = np.array([shares @ weights[buckets] + bias for buckets, shares, _ in rest])
    truth = np.array([lang for _, _, lang in rest])
    temperature, threshold = calibrate(logits, truth)
    return LanguageModel(languages, weights.astype(np.float32), bias, temperature, threshold)


def calibrate(logits: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """The temperature that makes the true languages likeliest, and the score that nearly all right guesses reach.

    The threshold never exceeds one half: a text that is likelier in one
    language than in all others together is accepted.
    """
    def loss(temperature: float) -> float:
        return -np.log(softmax(logits / temperature)[np.arange(len(truth)), truth] + 1e-12).mean()

    temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    shares = softmax(logits / temperature)
    right = shares.max(axis=1)[shares.argmax(axis=1) == truth]
    return float(temperature), float(min(0.5, np.quantile(right, REJECTED_SHARE))) if len(right) else 0.0


def identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``language``: lang_pred, score and rejected.

    A null text and a text without a letter get ``und`` with score 0 and are
    rejected; so is a text whose best language scores below the threshold,
    which keeps its best guess. A column named ``language`` is replaced.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for text in texts:
            logits = model.logits(text.as_py() or "")
            if logits is None or not model.languages:
                langs.append(UNKNOWN)
                scores.append(0.0)
            else:
                shares = softmax(logits / model.temperature)
                langs.append(model.languages[int(shares.argmax())])
                scores.append(float(shares.max()))
        rejected = [lang == UNKNOWN or score < model.threshold for lang, score in zip(langs, scores)]
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
            ["lang_pred", "score", "rejected"],
        )

    return docs.withColumn("language", identify(text_col))


def held_out():
    """Whether a document is kept from training: one in five, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_model(docs: DataFrame) -> LanguageModel:
    """A model of the languages in ``docs`` (doc_id, text, lang), without its held-out rows."""
    return train_language_model(docs.where(~held_out()).select("text", "lang"))


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents written in one of the model's languages, with all their columns."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("text").alias("text"))
    return identified(rows, model).where(~F.col("language.rejected")).select("doc.*")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, read from its whole text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = identified(docs.select("doc_id", "text"), document_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "language.*")
