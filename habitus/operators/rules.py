"""Rules over sequences: after these steps, that one usually follows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitus.operators.patterns import mine_patterns


def sequence_rules(
    sequences: DataFrame, min_support: float = 0.03, min_confidence: float = 0.5, max_antecedent: int = 3
) -> DataFrame:
    """Rules (antecedent, consequent, frequency, confidence, lift) of sequences with fused steps.

    ``frequency`` counts the sequences that hold the antecedent's steps in
    order and the consequent after them, gaps allowed; it is at least
    ``ceil(N * min_support)``. ``confidence`` is its share of the sequences that
    hold the antecedent, and ``lift`` compares that with the share of all
    sequences that hold the consequent anywhere.

    Both parts of a frequent pattern are at least as frequent as the pattern,
    so one mining run has every count, and only its result is joined.
    """
    mined = mine_patterns(sequences, min_support, max_antecedent + 1)
    steps = F.flatten("pattern")
    n_steps = F.size("pattern")
    rules = mined.where(n_steps > 1).select(
        F.slice(steps, 1, n_steps - 1).alias("antecedent"), F.element_at(steps, -1).alias("consequent"), "frequency"
    )
    before = mined.select(steps.alias("antecedent"), F.col("frequency").alias("n_antecedent"))
    after = mined.where(n_steps == 1).select(steps[0].alias("consequent"), F.col("frequency").alias("n_consequent"))
    confidence = F.col("frequency") / F.col("n_antecedent")
    lift = confidence * F.lit(sequences.count()) / F.col("n_consequent")
    return (
        rules.join(before, "antecedent")
        .join(after, "consequent")
        .where(confidence >= min_confidence)
        .select("antecedent", "consequent", "frequency", confidence.alias("confidence"), lift.alias("lift"))
    )
