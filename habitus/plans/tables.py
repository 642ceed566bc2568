"""Reading the input tables of a job from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitus import schemas

# Declared schemas of the tables that have one; others are read as stored.
DECLARED = {
    "context_log": schemas.CONTEXT_RECORD,
    "context_feed": schemas.FEED_LINE,
    "labelled_sentences": schemas.LABELLED_SENTENCE,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<tables_dir>/<name>.parquet``, with its declared schema if any."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = DECLARED.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
