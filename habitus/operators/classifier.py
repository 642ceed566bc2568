"""A sentence classifier: word and word-pair features with logistic regression.

Sentences are normalised (lower case, runs of white space collapsed, ends
trimmed), split into words, extended with adjacent word pairs, hashed into
a wide feature space, IDF-weighted and fed to a logistic regression. The
prediction depends on the text alone, so equal texts get equal
predictions. Training is Spark ML's distributed L-BFGS; scoring is a map
over the rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, SQLTransformer
from pyspark.sql import DataFrame

FEATURE_BUCKETS = 1 << 18

_NORMALISE = """
SELECT *, filter(split(lower(trim(regexp_replace(sentence, '\\\\s+', ' '))), ' '), w -> w != '') AS words
FROM __THIS__
"""


def sentence_classifier(reg_param: float = 0.01, max_iter: int = 100) -> Pipeline:
    """An unfitted pipeline from (sentence, label) to prediction."""
    return Pipeline(
        stages=[
            SQLTransformer(statement=_NORMALISE),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=FEATURE_BUCKETS),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
        ]
    )


def train_classifier(training: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the pipeline on rows with ``sentence`` and ``label``."""
    return sentence_classifier(reg_param).fit(training.select("sentence", "label"))


def predict(model: PipelineModel, rows: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, prediction) for every row; only ``sentence`` is read."""
    return model.transform(rows.select(*keys, "sentence")).select(*keys, "prediction")
