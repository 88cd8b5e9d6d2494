"""Topic messages: encode posts and alerts as JSON, decode post messages with rejects.

Decoding parses each value once into a VARIANT, which keeps the JSON type
of every field; that is what tells a numeric ``created_at`` (a wrong type)
from an unparseable time string. All of it is built-in expressions, so it
runs the same on a table dump, a file stream or a Kafka source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwise import schemas
from trendwise.functions.time import iso_utc
from trendwise.operators.posts import empty_list

STRING_FIELDS = ["uri", "author_did", "text", "created_at", "language", "reply_to"]
LIST_FIELDS = ["mentions", "hashtags"]
REQUIRED = ["uri", "author_did", "created_at"]
# ISO 8601 with a zone offset ('Z', +hh:mm, +hhmm or +hh); seconds and their fraction are optional.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"
JSON_OPTIONS = {"ignoreNullFields": "false"}


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _kind(v: Column, name: str) -> Column:
    """JSON type of a field: 'STRING', 'BIGINT', 'ARRAY<STRING>', 'VOID' (null) or null (absent)."""
    return F.schema_of_variant(_field(v, name))


def decode_posts(messages: DataFrame) -> DataFrame:
    """Every message with its decoded post fields and a ``reason`` (null when it decodes).

    The reason is the first that applies: null_value, bad_encoding,
    bad_json (not one JSON object), missing_field (uri, author_did or
    created_at absent or null), bad_type (a field of the wrong JSON type),
    bad_time (created_at not ISO 8601 with a zone offset).
    """
    text = F.col("value").cast("string")
    staged = messages.withColumn("_valid", F.is_valid_utf8(text))
    staged = staged.withColumn("raw", F.when(F.col("value").isNotNull(), F.make_valid_utf8(text)))
    # Parse once per message. A one-element generator keeps the optimizer from
    # substituting the parse into every later predicate that reads it.
    staged = staged.select("*", F.explode(F.array(
        F.when(F.col("_valid"), F.try_parse_json(F.col("raw"))))).alias("_v"))
    v = F.col("_v")
    names = STRING_FIELDS + LIST_FIELDS
    kinds_struct = F.struct(*[_kind(v, n).alias(n) for n in names])
    staged = staged.select("*", F.explode(F.array(kinds_struct)).alias("_k"))
    kinds = {n: F.col(f"_k.{n}") for n in names}
    missing = None
    for name in REQUIRED:
        absent = kinds[name].isNull() | (kinds[name] == "VOID")
        missing = absent if missing is None else (missing | absent)
    bad_type = None
    for name in STRING_FIELDS:
        wrong = kinds[name].isNotNull() & ~kinds[name].isin("STRING", "VOID")
        bad_type = wrong if bad_type is None else (bad_type | wrong)
    for name in LIST_FIELDS:
        wrong = kinds[name].isNotNull() & ~kinds[name].isin("ARRAY<STRING>", "ARRAY<VOID>", "VOID")
        holds_null = F.exists(F.try_variant_get(v, f"$.{name}", "array<string>"), lambda x: x.isNull())
        bad_type = bad_type | wrong | F.coalesce(holds_null, F.lit(False))
    created_text = F.try_variant_get(v, "$.created_at", "string")
    with_seconds = F.regexp_replace(created_text, "^(.{16})([Z+-])", "$1:00$2")
    created = F.when(created_text.rlike(ISO_WITH_ZONE), with_seconds.try_cast("timestamp"))
    staged = staged.withColumn("_created", created)
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("_valid"), F.lit("bad_encoding"))
              .when(v.isNull() | ~F.schema_of_variant(v).startswith("OBJECT"), F.lit("bad_json"))
              .when(missing, F.lit("missing_field"))
              .when(bad_type, F.lit("bad_type"))
              .when(F.col("_created").isNull(), F.lit("bad_time")))
    staged = staged.withColumn("reason", reason)
    fields = [F.try_variant_get(v, f"$.{n}", "string").alias(n) for n in STRING_FIELDS if n != "created_at"]
    lists = [F.coalesce(F.try_variant_get(v, f"$.{n}", "array<string>"), empty_list()).alias(n)
             for n in LIST_FIELDS]
    return staged.select("*", *fields, *lists).withColumnRenamed("_created", "created_at") \
        .drop("_valid", "_v", "_k")


def split_messages(messages: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """(posts with partition and offset, rejects with raw text and reason).

    With ``materialize`` the decoded messages are checkpointed to the
    session's shared checkpoint folder first, for callers that use both outputs.
    """
    decoded = decode_posts(messages)
    if materialize:
        decoded = decoded.drop("value").checkpoint(eager=True)
    posts = (decoded.where(F.col("reason").isNull())
             .select(*schemas.POST_COLUMNS, "partition", "offset"))
    rejects = (decoded.where(F.col("reason").isNotNull())
               .select("partition", "offset", "key", "raw", "reason"))
    return posts, rejects


def consume_posts(messages: DataFrame) -> DataFrame:
    return split_messages(messages)[0]


def consume_rejects(messages: DataFrame) -> DataFrame:
    return split_messages(messages)[1]


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """Drop at-least-once repeats: one message per (key, value), the earliest by
    (timestamp, partition, offset); messages without a key are all kept."""
    cols = [c.name for c in schemas.MESSAGE_SCHEMA.fields]
    keyed = messages.where(F.col("key").isNotNull())
    payload = F.struct(*[F.col(c) for c in cols])
    order = F.struct("timestamp", "partition", "offset")
    kept = keyed.groupBy("key", "value").agg(F.min_by(payload, order).alias("_m")).select("_m.*")
    return kept.unionByName(messages.where(F.col("key").isNull()).select(*cols))


def post_message_value(df: DataFrame) -> Column:
    """JSON object of the eight post fields; created_at in microsecond UTC ISO 8601."""
    body = F.struct(
        "uri", "author_did", "text", iso_utc("created_at").alias("created_at"),
        "language", "reply_to", "mentions", "hashtags")
    return F.to_json(body, JSON_OPTIONS)


def publish_posts(posts: DataFrame) -> DataFrame:
    """(key, value) messages, one per post, keyed by uri."""
    return posts.select(F.col("uri").alias("key"), post_message_value(posts).alias("value"))


def publish_alerts(alerts: DataFrame) -> DataFrame:
    """(key, value) messages, keyed by window start and keyword.

    Non-finite growth rates are written as the strings "NaN", "Infinity"
    and "-Infinity".
    """
    body = F.struct(
        "keyword", "frequency", "growth_rate", "confidence_score",
        iso_utc("window_start").alias("window_start"), iso_utc("window_end").alias("window_end"),
        "sample_posts", "unique_authors", "rank")
    key = F.concat(iso_utc("window_start"), F.lit("/"), F.col("keyword"))
    return alerts.select(key.alias("key"), F.to_json(body, JSON_OPTIONS).alias("value"))


def as_messages(published: DataFrame) -> DataFrame:
    """String (key, value) pairs as binary topic messages, numbered like one partition."""
    return published.select(
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"))


def write_messages(published: DataFrame, path: str, append: bool = False) -> None:
    """Write (key, value) messages to a folder of JSON lines, the file stand-in for a topic.

    A run writes its whole output, so that repeating it publishes the same set;
    with ``append`` the messages follow those already there.
    """
    published.write.mode("append" if append else "overwrite").json(path)
