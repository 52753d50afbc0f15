"""Declared schemas: the log envelope and the JSON payloads carried in it.

Nothing is inferred: readers apply these schemas, so a malformed file fails loudly
instead of silently changing the types downstream.
"""

from pyspark.sql import types as T

# Columns of a keyed log record, identical to Spark's Kafka source, so a Parquet copy of
# a topic and a live topic are interchangeable inputs.
ENVELOPE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType()),
                        T.StructField("value", T.BinaryType()),
                    ]
                )
            ),
        ),
    ]
)

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# Quote payload: field name -> JSON kind expected in strict decoding, and Spark type.
QUOTE_FIELDS = [
    ("quoteId", "string", T.StringType()),
    ("customerId", "string", T.StringType()),
    ("status", "string", T.StringType()),
    ("productCode", "string", T.StringType()),
    ("basePremium", "number", T.DoubleType()),
    ("finalPremium", "number", T.DoubleType()),
    ("createdAt", "integer", T.LongType()),
    ("updatedAt", "integer", T.LongType()),
]
QUOTE_COLUMNS = [name for name, _, _ in QUOTE_FIELDS]

# The statuses a quote can be in.
QUOTE_STATUSES = ["DRAFT", "VALIDATED", "CANCELLED", "EXPIRED"]

# User activity payload (SQL-side event schema).
ACTIVITY_FIELDS = [
    ("user_id", "integer", T.IntegerType()),
    ("event_type", "string", T.StringType()),
    ("amount", "number", T.DoubleType()),
    ("country", "string", T.StringType()),
    ("event_time", "integer", T.LongType()),
]
ACTIVITY_COLUMNS = [name for name, _, _ in ACTIVITY_FIELDS]

# Product price changelog payload.
PRICING_FIELDS = [
    ("productCode", "string", T.StringType()),
    ("productName", "string", T.StringType()),
    ("basePrice", "number", T.DoubleType()),
    ("taxRate", "number", T.DoubleType()),
]

# User profile changelog payload; userId is carried but the record key is authoritative.
PROFILE_FIELDS = [
    ("userId", "any", T.StringType()),
    ("name", "string", T.StringType()),
    ("country", "string", T.StringType()),
    ("tier", "string", T.StringType()),
]

# Replicated database rows.
SOURCE_ROWS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
SINK_ROWS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
ROW_CHANGES = T.StructType(
    [
        T.StructField("lsn", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("commit_time", T.TimestampType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LABELS = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
)
METRIC_SAMPLES = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("labels", LABELS),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)
BEAN_READINGS = T.StructType(
    [
        T.StructField("bean", T.StringType()),
        T.StructField("attribute", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)
OFFSET_COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

# Declared schema of each named input table.
TABLES = {
    "quote_log": ENVELOPE,
    "pricing_log": ENVELOPE,
    "activity_log": ENVELOPE,
    "profile_log": ENVELOPE,
    "source_rows": SOURCE_ROWS,
    "sink_rows": SINK_ROWS,
    "row_changes": ROW_CHANGES,
    "feed_lines": FEED_LINES,
    "metric_samples": METRIC_SAMPLES,
    "bean_readings": BEAN_READINGS,
    "offset_commits": OFFSET_COMMITS,
}
