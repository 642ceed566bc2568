"""Schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

STR_MAP = T.MapType(T.StringType(), T.StringType(), valueContainsNull=True)

ENTITY = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]
)

# Typed context records as uploaded.
CONTEXT_RECORD = T.StructType(
    [
        T.StructField("context_id", T.LongType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("entity_name", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("location", STR_MAP),
        T.StructField("situation", STR_MAP),
        T.StructField("upload_file", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

# A stored context.
CONTEXT = T.StructType(
    [
        T.StructField("context_id", T.LongType()),
        T.StructField("entity", ENTITY),
        T.StructField("time", T.TimestampType()),
        T.StructField("location", STR_MAP),
        T.StructField("situation", STR_MAP),
    ]
)

# The history store: a context plus its partition columns.
HISTORY = T.StructType(
    CONTEXT.fields
    + [T.StructField("day", T.DateType()), T.StructField("import_id", T.StringType())]
)
HISTORY_PARTITIONS = ["day", "import_id"]

ITEMSETS = T.StructType(
    [
        T.StructField("entity_id", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("context_id", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)

PATTERN = T.ArrayType(T.ArrayType(T.StringType()))

PATTERNS = T.StructType(
    [T.StructField("pattern", PATTERN), T.StructField("frequency", T.LongType())]
)

PATTERN_HISTORY = T.StructType(
    PATTERNS.fields + [T.StructField("discovered_in", T.TimestampType())]
)

# A delivered line of a JSON context feed.
FEED_LINE = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

# One context document of a JSON feed. Attribute maps are read as raw JSON
# text first so that non-string members can be told apart.
CONTEXT_DOCUMENT = T.StructType(
    [
        T.StructField(
            "entity",
            T.StructType(
                [T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]
            ),
        ),
        T.StructField("time", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("situation", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

LABELLED_SENTENCE = T.StructType(
    [
        T.StructField("sentence_id", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("sentence", T.StringType()),
    ]
)

TEXT_LINE = T.StructType([T.StructField("value", T.StringType())])
