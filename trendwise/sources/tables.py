"""Reading the landed tables: declared schemas, no inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise import schemas

# Declared schemas of the landed tables. Reading with them means a column
# missing from a file reads as null and a column of another type fails the
# scan rather than being coerced.
DECLARED = {
    "post_feed": schemas.FEED_SCHEMA,
    "post_messages": schemas.MESSAGE_SCHEMA,
    "handles": schemas.HANDLE_SCHEMA,
    "stopwords": schemas.STOPWORD_SCHEMA,
    "count_records": schemas.COUNT_SCHEMA,
    "alert_records": schemas.ALERT_SCHEMA,
    "metric_samples": schemas.METRIC_SCHEMA,
    "stage_timings": schemas.TIMING_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` below folder ``base``, with its declared schema when it has one."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(base, name))


def _same_type(found, declared) -> bool:
    """Equal types, whether or not values may be null."""
    return found.simpleString() == declared.simpleString()


def ingest_posts(spark: SparkSession, path: str, fmt: str = "parquet",
                 streaming: bool = False, **options) -> DataFrame:
    """Load landed feed records with the declared feed schema.

    Works for Parquet and JSON lines alike; the result has the eight post
    columns followed by ``seq`` and ``ingested_at``. Text is never trimmed
    or re-encoded. A column of another type than declared, in any file, fails
    the load.
    """
    if fmt == "parquet" and not streaming:
        declared = {f.name: f.dataType for f in schemas.FEED_SCHEMA}
        wrong = [f.name for f in spark.read.options(**{"mergeSchema": "true", **options}).parquet(path).schema
                 if f.name in declared and not _same_type(f.dataType, declared[f.name])]
        if wrong:
            raise TypeError(f"columns of another type than declared: {', '.join(wrong)}")
    if fmt == "json":
        options = {"mode": "FAILFAST", **options}
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schemas.FEED_SCHEMA).format(fmt).options(**options)
    df = reader.load(path)
    return df.select(*schemas.FEED_COLUMNS)


def stopword_list(stopwords: DataFrame, max_entries: int = 100_000) -> list[str]:
    """All stop words of all languages, trimmed and lower-cased, as a sorted list.

    Stop-word lists are small fixed configuration; the size check keeps a
    mis-pointed table from being pulled to the driver.
    """
    from trendwise.functions.text import trim_ws
    words = stopwords.select(F.lower(trim_ws("word")).alias("w")).distinct()
    rows = words.limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        raise ValueError(f"stop-word table exceeds {max_entries} entries")
    return sorted(r.w for r in rows if r.w is not None)


def stopword_profiles(stopwords: DataFrame, max_entries: int = 100_000) -> dict[str, list[str]]:
    """Stop words per language code (trimmed, lower-cased, without repeats)."""
    from trendwise.functions.text import trim_ws
    words = (stopwords.select(F.col("lang"), F.lower(trim_ws("word")).alias("w"))
             .where(F.col("lang").isNotNull() & F.col("w").isNotNull()).distinct())
    rows = words.limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        raise ValueError(f"stop-word table exceeds {max_entries} entries")
    profiles: dict[str, set[str]] = {}
    for r in rows:
        profiles.setdefault(r.lang, set()).add(r.w)
    return {lang: sorted(ws) for lang, ws in sorted(profiles.items())}
