"""Text features: tokenizing, hashed term frequencies and IDF weighting.

Built on Spark ML's ``Tokenizer``, ``HashingTF`` and ``IDF``. Hashed
buckets are the 32-bit x86 MurmurHash3 of a word's UTF-8 bytes with seed
42, taken modulo the number of buckets into [0, n). The IDF of a bucket
is ``ln((N + 1) / (df + 1))`` over N documents, with no normalisation.

Vectors are turned into rows of (bucket, value) with JVM-side functions
only (``vector_to_array`` and ``posexplode``), so no Python worker sees a
row.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF, IDFModel, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_BUCKETS = 20


def tokenize(df: DataFrame, column: str = "sentence", output: str = "words") -> DataFrame:
    """Lower-case ``column`` and split it at each white-space character.

    Adjacent separators give empty words between them and leading ones
    leading empty words; trailing empty words are dropped. An empty text
    gives one empty word.
    """
    return Tokenizer(inputCol=column, outputCol=output).transform(df)


def term_frequencies(
    df: DataFrame, words: str = "words", output: str = "raw_features", num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Count each row's words in ``num_buckets`` hash buckets, as a sparse vector."""
    return HashingTF(inputCol=words, outputCol=output, numFeatures=num_buckets).transform(df)


def fit_idf(df: DataFrame, raw: str = "raw_features", output: str = "features") -> IDFModel:
    """Fit IDF weights over every row of ``df`` (one tree aggregate of bucket document counts)."""
    return IDF(inputCol=raw, outputCol=output, minDocFreq=0).fit(df)


def idf_table(model: IDFModel) -> DataFrame:
    """The fitted model as rows (bucket, doc_freq, idf) for every bucket.

    The model holds one number per bucket, so this table is as small as the
    number of buckets.
    """
    spark = SparkSession.active()
    idf = model.idf.toArray().tolist()
    doc_freq = [int(x) for x in model.docFreq]
    rows = [(i, doc_freq[i], float(idf[i])) for i in range(len(idf))]
    return spark.createDataFrame(rows, "bucket int, doc_freq bigint, idf double")


def vector_entries(df: DataFrame, vector: str, value: str, keys: list[str], keep_zero: bool = False) -> DataFrame:
    """One row per key and non-empty vector entry: (keys, bucket, value)."""
    entries = df.select(*keys, F.posexplode(vector_to_array(vector)).alias("bucket", value))
    if not keep_zero:
        entries = entries.where(F.col(value) != 0)
    return entries.select(*keys, F.col("bucket").cast("int"), value)


def bucket_weights(tf: DataFrame, model: IDFModel, keys: list[str]) -> DataFrame:
    """Rows (keys, bucket, weight) for every bucket holding a word; weight is tf × idf.

    Buckets present in every document weigh 0 and are kept. The
    positions come from the counts, so a zero weight never hides an
    occupied bucket.
    """
    weighted = model.setOutputCol("features").transform(tf)
    counts = F.posexplode(vector_to_array("raw_features")).alias("bucket", "tf")
    rows = weighted.select(*keys, vector_to_array("features").alias("w"), counts)
    return rows.where(F.col("tf") != 0).select(
        *keys, F.col("bucket").cast("int"), F.element_at("w", F.col("bucket") + 1).alias("weight")
    )


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the job on the first row holding a NULL in ``columns``.

    The check is an expression inside the same scan, so it costs no extra
    pass over the data.
    """
    checks = [
        F.when(F.col(c).isNull(), F.raise_error(F.lit(f"{c} must not be null"))).otherwise(F.col(c)).alias(c)
        for c in columns
    ]
    others = [c for c in df.columns if c not in columns]
    return df.select(*others, *checks).select(*df.columns)


def first_features(features: DataFrame, order_by: str, n: int = 3) -> DataFrame:
    """The ``n`` rows first in ``order_by`` (a top-n sort, no full shuffle)."""
    return features.orderBy(order_by).limit(n)
