"""Text files read as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """One row per line of the text files under ``path``, as ``value``.

    Lines lose their line break and nothing else. The scan is splittable,
    so large files are read in parallel. With ``with_file`` the source
    file's path comes along as ``file_path``.
    """
    df = spark.read.option("lineSep", "\n").text(path)
    if with_file:
        return df.select("value", F.col("_metadata.file_path").alias("file_path"))
    return df
