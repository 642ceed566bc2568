"""Context documents exported from a document store, one JSON object per line::

    {"_id": {"$oid": "..."}, "entity": {"id": ..., "name": ...}, "location": {...}, "situation": {...}}

They carry no time. The 24 hexadecimal digits of their ids do: the first 8 are
the seconds since 1970 when the document was made, the other 16 its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitus import schemas
from habitus.functions.columns import empty_map_as_null

STORED_DOCUMENT = T.StructType(
    [
        T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())])),
        T.StructField("entity", schemas.ENTITY),
        T.StructField("location", schemas.STR_MAP),
        T.StructField("situation", schemas.STR_MAP),
    ]
)


def parse_documents(lines: DataFrame) -> DataFrame:
    """Contexts from exported documents (``value``), with a ``reason`` where one cannot be stored.

    The reason is ``bad_id`` for a line that is no JSON object with an id of 24
    hexadecimal digits, and ``missing_entity`` where the entity or its id is
    absent or null. Empty maps become NULL; all other text stays as it is.
    """
    document = lines.select(F.from_json("value", STORED_DOCUMENT).alias("document")).select("document.*")
    digits = F.col("_id")["$oid"]
    known = F.coalesce(digits.rlike(r"^[0-9a-fA-F]{24}\z"), F.lit(False))
    return document.select(
        F.when(~known, "bad_id").when(F.col("entity.id").isNull(), "missing_entity").alias("reason"),
        F.when(known, F.conv(F.substring(digits, 9, 16), 16, -10).cast("long")).alias("context_id"),
        "entity",
        F.when(known, F.timestamp_seconds(F.conv(F.substring(digits, 1, 8), 16, 10).cast("long"))).alias("time"),
        empty_map_as_null("location").alias("location"),
        empty_map_as_null("situation").alias("situation"),
    )
