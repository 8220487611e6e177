"""Declared schemas of the raw and derived tables."""

from pyspark.sql import types as T

# Raw search results as fetched: statuses, error records and withheld statuses
# share one nullable layout.
STATUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("search_metadata", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Growth-curve point with the four declared fields; the time is widened to 64 bits.
TYPED_POINT = T.StructType([
    T.StructField("retweet", T.DoubleType()),
    T.StructField("like", T.IntegerType()),
    T.StructField("comments", T.IntegerType()),
    T.StructField("date", T.LongType()),
])

# One JSON line of an archived growth curve.
CURVE_LINE = T.StructType([
    T.StructField("date", T.LongType()),
    T.StructField("retweet", T.DoubleType()),
    T.StructField("like", T.IntegerType()),
    T.StructField("comments", T.IntegerType()),
])

# Typed events: one row per distinct reshare.
EVENT = T.StructType([
    T.StructField("cascade_id", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seconds", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])
