"""Line filters and matching-line counts over text read as lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_NEEDLES = ("a", "b")


def filter_lines(lines: DataFrame, needle: str = "a", column: str = "value") -> DataFrame:
    """Lines containing ``needle`` as a literal, case-sensitive substring.

    No trimming or normalisation; repeated lines stay repeated. The
    predicate is a plain ``contains``, so on a Parquet scan it is pushed
    down as ``StringContains``.
    """
    return lines.where(F.col(column).contains(needle))


def _needle_counts(needles: Sequence[str], column: str) -> list:
    return [F.count_if(F.col(column).contains(n)).alias(f"n{i}") for i, n in enumerate(needles)]


def _unpivot(counts: DataFrame, needles: Sequence[str], keys: Sequence[str]) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(n).alias("needle"), F.col(f"n{i}").cast("long").alias("lines")) for i, n in enumerate(needles)]
    )
    return counts.select(*keys, F.inline(pairs))


def count_matching_lines(
    lines: DataFrame, needles: Sequence[str] = DEFAULT_NEEDLES, column: str = "value"
) -> DataFrame:
    """One row per needle: the number of lines containing it (a line counts once).

    All needles are counted in one aggregate, so the input is scanned once
    and each task sends one partial row per needle to the final count.
    """
    if not needles:
        raise ValueError("at least one needle is needed")
    return _unpivot(lines.agg(*_needle_counts(needles, column)), needles, [])


def count_matching_lines_by(
    lines: DataFrame, key: str, needles: Sequence[str] = DEFAULT_NEEDLES, column: str = "value"
) -> DataFrame:
    """Per value of ``key`` and needle, the number of lines containing the needle, zeros included.

    One grouped aggregate with map-side partial counts; a key with many
    lines costs one partial row per task.
    """
    if not needles:
        raise ValueError("at least one needle is needed")
    counts = lines.groupBy(key).agg(*_needle_counts(needles, column))
    return _unpivot(counts, needles, [key])
