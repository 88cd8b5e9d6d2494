"""Record schemas: posts, windowed keyword counts, trend alerts and their inputs."""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
STR_LIST = T.ArrayType(T.StringType())

# The eight columns of a post, in their canonical order.
POST_COLUMNS = ["uri", "author_did", "text", "created_at", "language",
                "reply_to", "mentions", "hashtags"]

POST_SCHEMA = T.StructType([
    T.StructField("uri", STR),
    T.StructField("author_did", STR),
    T.StructField("text", STR),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("language", STR),
    T.StructField("reply_to", STR),
    T.StructField("mentions", STR_LIST),
    T.StructField("hashtags", STR_LIST),
])

# Landed feed records: a post plus the feed's sequence number and landing time.
FEED_SCHEMA = T.StructType(POST_SCHEMA.fields + [
    T.StructField("seq", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])
FEED_COLUMNS = POST_COLUMNS + ["seq", "ingested_at"]

COUNT_COLUMNS = ["keyword", "count", "window_start", "window_end",
                 "unique_authors", "normalized_keyword"]
COUNT_SCHEMA = T.StructType([
    T.StructField("keyword", STR),
    T.StructField("count", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("unique_authors", T.LongType()),
    T.StructField("normalized_keyword", STR),
])

ALERT_COLUMNS = ["keyword", "frequency", "growth_rate", "confidence_score",
                 "window_start", "window_end", "sample_posts", "unique_authors", "rank"]
ALERT_SCHEMA = T.StructType([
    T.StructField("keyword", STR),
    T.StructField("frequency", T.LongType()),
    T.StructField("growth_rate", T.DoubleType()),
    T.StructField("confidence_score", T.DoubleType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("sample_posts", STR_LIST),
    T.StructField("unique_authors", T.LongType()),
    T.StructField("rank", T.LongType()),
])

# Keyword (or phrase) occurrences: one row per token kept from a post.
OCCURRENCE_COLUMNS = ["uri", "position", "author_did", "created_at",
                      "keyword", "normalized_keyword"]

# A topic message as a dump or a Kafka source presents it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", STR),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The JSON body of a post message. Every field is read as raw JSON text
# first so that wrong types can be told apart from absent fields.
POST_JSON_FIELDS = ["uri", "author_did", "text", "created_at", "language",
                    "reply_to", "mentions", "hashtags"]

METRIC_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("metric", STR),
    T.StructField("job", STR),
    T.StructField("instance", STR),
    T.StructField("value", T.DoubleType()),
])

TIMING_SCHEMA = T.StructType([
    T.StructField("stage", STR),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("instance", STR),
])

HANDLE_SCHEMA = T.StructType([
    T.StructField("handle", STR),
    T.StructField("did", STR),
    T.StructField("updated_at", T.TimestampType()),
])

STOPWORD_SCHEMA = T.StructType([
    T.StructField("lang", STR),
    T.StructField("word", STR),
])
