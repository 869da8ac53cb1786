"""Schemas and fixed value lists of the marketplace event model."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve business fields of one event, in wire order.
EVENT_FIELDS = [
    "record_id",
    "product_id",
    "product_name",
    "category",
    "price_rub",
    "stock",
    "seller_rating",
    "timestamp",
    "marketplace",
    "session_id",
    "user_region",
    "data_quality",
]

# Fields a corruption may remove: every business field except the id and the label.
REMOVABLE_FIELDS = [
    "product_id",
    "product_name",
    "category",
    "price_rub",
    "stock",
    "seller_rating",
    "timestamp",
    "marketplace",
    "session_id",
    "user_region",
]

# Fields the null_values anomaly sets to explicit JSON null.
NULLED_FIELDS = [
    "product_id",
    "product_name",
    "category",
    "price_rub",
    "stock",
    "seller_rating",
    "marketplace",
    "user_region",
]

# Text fields an injected SQL or script string may be appended to.
INJECTABLE_FIELDS = [
    "product_id",
    "product_name",
    "category",
    "timestamp",
    "marketplace",
    "session_id",
    "user_region",
]

METADATA_TYPE = T.StructType(
    [
        T.StructField("generation_time", T.StringType()),
        T.StructField("version", T.StringType()),
    ]
)

# Fixed schema a topic message value is read with; it is never inferred. The event time is
# read as text here and converted by a strict ISO-8601 parse afterwards; price and stock are
# read as 64-bit integers and narrowed to 32 bits afterwards, so rules can still see the raw
# value of an out-of-range price.
WIRE_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price_rub", T.LongType()),
        T.StructField("stock", T.LongType()),
        T.StructField("seller_rating", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("marketplace", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("user_region", T.StringType()),
        T.StructField("data_quality", T.StringType()),
    ]
)

# ISO-8601 local date-time without zone, with an optional fraction of up to six digits.
ISO_LOCAL_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

# The label of a clean record.
NORMAL = "normal"

# The twelve anomaly kinds, in the draw order of the default profile.
ANOMALY_KINDS = [
    "missing_fields",
    "extra_quotes",
    "negative_price",
    "huge_price",
    "future_timestamp",
    "malformed_json",
    "duplicate",
    "null_values",
    "sql_injection",
    "binary_garbage",
    "encoding_problem",
    "empty_record",
]

# Default anomaly profile: (kind, probability) in draw order; normal takes the rest.
DEFAULT_PROFILE = [
    ("normal", 0.85),
    ("missing_fields", 0.03),
    ("extra_quotes", 0.02),
    ("negative_price", 0.01),
    ("huge_price", 0.005),
    ("future_timestamp", 0.01),
    ("malformed_json", 0.015),
    ("duplicate", 0.02),
    ("null_values", 0.01),
    ("sql_injection", 0.005),
    ("binary_garbage", 0.003),
    ("encoding_problem", 0.01),
    ("empty_record", 0.005),
]

# Default channel value lists used when generating events.
DEFAULT_MARKETPLACES = ["Harbour Market", "Kiosk24", "Лавка", "Базар Плюс"]
DEFAULT_REGIONS = ["Казань", "Томск", "Самара"]

# Broken JSON texts of the malformed_json anomaly: trailing comma, unquoted keys, missing comma,
# no closing brace.
MALFORMED_JSON_TEXTS = [
    '{"sku": 17, "colour": "green",}',
    '{sku: 17, colour: "green"}',
    '{"sku": 17 "colour": "green"}',
    '{"sku": 17, "colour": "green"',
]

# Test strings appended by the sql_injection anomaly: three SQL fragments and one script tag.
INJECTION_SUFFIXES = [
    "'; DELETE FROM basket; --",
    "' UNION SELECT login FROM staff --",
    "') OR 7 > 3 --",
    "<script>console.log('test')</script>",
]

# Gap rule: every this-many-th counter slot emits no record.
GAP_EVERY = 1000

# Output schemas of the result tables.
MINUTE_STATS_TABLE = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("category", T.StringType()),
        T.StructField("marketplace", T.StringType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("anomalies_count", T.LongType()),
    ]
)

ANOMALIES_TABLE = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("category", T.StringType()),
    ]
)

HOURLY_TRENDS_TABLE = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("transactions_count", T.LongType()),
        T.StructField("unique_sessions", T.LongType()),
    ]
)

# Sort keys each result table is stored in.
TABLE_SORT_KEYS = {
    "minute_stats": ["event_time", "category"],
    "anomalies": ["timestamp"],
    "hourly_trends": ["date", "hour", "category"],
}
