"""The two services as batch jobs (feed producer, trend processor) and the daily reports.

Each service job writes its outputs (topic folders, reject tables, lake,
snapshot, service counters) below an output root and returns its main
result read back from what it wrote. The reports (language accuracy, top
hashtags and most-mentioned accounts per day) are plain DataFrames.
"""

from __future__ import annotations

import socket
import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwise import schemas
from trendwise.config import DEFAULT_TRENDS, TrendConfig
from trendwise.operators import extract, metrics, posts as post_ops, trends, windows
from trendwise.sources import lake, messages
from trendwise.sources.tables import ingest_posts, stopword_list, stopword_profiles


def record_timing(spark: SparkSession, path: str, stage: str, seconds: float) -> None:
    """Append one processing-time observation, shaped like the stage timings table."""
    row = [(stage, float(seconds), datetime.now(timezone.utc), socket.gethostname())]
    spark.createDataFrame(row, schemas.TIMING_SCHEMA).write.mode("append").parquet(path)


def feed_producer(spark: SparkSession, feed_path: str, handles: DataFrame, stopwords: DataFrame,
                  out: str) -> DataFrame:
    """Landed feed files to enriched post messages.

    Bad clocks go to ``out/quarantine``; the rest are deduplicated, enriched
    and published to ``out/post-topic``; posts processed per hour go to
    ``out/posts-processed``. Rerunning on the same files publishes the same set.
    """
    started = time.monotonic()
    feed = ingest_posts(spark, feed_path)
    passed, quarantined = post_ops.split_bad_clocks(feed)
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    enriched = extract.enrich_posts(post_ops.dedupe_posts(passed),
                                    extract.current_handles(handles),
                                    stopword_profiles(stopwords))
    messages.write_messages(messages.publish_posts(enriched), f"{out}/post-topic")
    metrics.hourly_totals(feed, "ingested_at", "posts_processed").write.mode("overwrite").parquet(
        f"{out}/posts-processed")
    record_timing(spark, f"{out}/stage-timings", "post_processing", time.monotonic() - started)
    return spark.read.schema("key string, value string").json(f"{out}/post-topic")


def choose_decoded(decoded: DataFrame) -> DataFrame:
    """One decoded post per uri (see :func:`decoded_posts`)."""
    order = [F.col("created_at"), F.col("author_did"), F.col("text").isNull(), F.col("text"),
             F.col("partition"), F.col("offset")]
    return post_ops.choose_one(decoded, "uri", order)


def decoded_posts(messages_df: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """(one post per uri, rejects) from a post topic dump.

    Among decoded copies of a uri the least created_at, author, text (null
    last), then partition and offset wins. With ``materialize`` the decoded
    messages are checkpointed once, so posts and rejects do not each parse
    the JSON again.
    """
    decoded, rejects = messages.split_messages(messages_df, materialize)
    return choose_decoded(decoded), rejects


def trend_processor(spark: SparkSession, messages_df: DataFrame, stopwords: DataFrame, out: str,
                    cfg: TrendConfig = DEFAULT_TRENDS) -> DataFrame:
    """Post topic dump to ranked trend alerts.

    Rejected messages go to ``out/rejects``; alerts are published to
    ``out/alert-topic``, archived with the window counts in the lake by
    date, cached as the current-trends snapshot, and counted per hour.
    """
    started = time.monotonic()
    posts, rejects = decoded_posts(messages_df, materialize=True)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    occ = extract.extract_keywords(posts, stopword_list(stopwords))
    alerts = trends.detect_trends(occ, cfg).checkpoint(eager=True)
    counts = windows.keyword_counts(occ, cfg.with_(coverage=None))
    lake.write_counts(counts, f"{out}/lake/counts")
    lake.write_alerts(alerts, f"{out}/lake/alerts")
    messages.write_messages(messages.publish_alerts(alerts), f"{out}/alert-topic")
    latest = alerts.agg(F.max("window_end").alias("window_end"))
    snapshot = alerts.join(F.broadcast(latest), "window_end").select(*schemas.ALERT_COLUMNS)
    lake.replace_snapshot(snapshot, f"{out}/current-trends", "latest")
    metrics.hourly_totals(alerts, "window_end", "trends_detected").write.mode("overwrite").parquet(
        f"{out}/trends-detected")
    record_timing(spark, f"{out}/stage-timings", "trend_processing", time.monotonic() - started)
    return lake.read_lake(spark, f"{out}/lake/alerts", "alerts").select(*schemas.ALERT_COLUMNS)


def language_accuracy(documents: DataFrame, profiles: dict[str, list[str]]) -> DataFrame:
    """Agreement of the stop-word guess with each document's known language."""
    docs = documents.where(F.col("lang").isNotNull())
    guessed = docs.select("lang", extract.language_guess("text", profiles).alias("_g"))
    per = guessed.groupBy("lang").agg(
        F.count(F.lit(1)).cast("long").alias("documents"),
        F.count("_g").cast("long").alias("detected"),
        F.count_if(F.lower("_g") == F.lower("lang")).cast("long").alias("correct"))
    return per.withColumn("accuracy", F.col("correct") / F.col("documents"))


def top_hashtags_daily(posts: DataFrame, top: int = 10) -> DataFrame:
    """Top tags of each UTC day by posts using them, then authors, then tag."""
    tags = F.array_distinct(F.transform(extract.hashtags_of("text"), lambda t: F.lower(t)))
    uses = (posts.where(F.col("created_at").isNotNull())
            .select(F.to_date("created_at").alias("day"), "author_did", F.explode(tags).alias("tag")))
    per_author = uses.groupBy("day", "tag", "author_did").agg(F.count(F.lit(1)).alias("_n"))
    per_tag = per_author.groupBy("day", "tag").agg(
        F.sum("_n").cast("long").alias("posts"), F.count(F.lit(1)).cast("long").alias("authors"))
    w = Window.partitionBy("day").orderBy(F.col("posts").desc(), F.col("authors").desc(),
                                          F.col("tag").asc())
    ranked = per_tag.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= top)
    return ranked.select("day", "rank", "tag", "posts", "authors")


def top_mentions_daily(enriched: DataFrame, top: int = 10) -> DataFrame:
    """Most-mentioned accounts of each UTC day: posts mentioning them and distinct mentioning authors.

    Counted per (day, account, author) first, so an account mentioned by a
    flood of posts does not gather its raw rows in one task.
    """
    uses = (enriched.where(F.col("created_at").isNotNull())
            .select(F.to_date("created_at").alias("day"), "author_did",
                    F.explode(F.array_distinct("mentions")).alias("did")))
    per_author = uses.groupBy("day", "did", "author_did").agg(F.count(F.lit(1)).alias("_n"))
    per_did = per_author.groupBy("day", "did").agg(
        F.sum("_n").cast("long").alias("posts"), F.count(F.lit(1)).cast("long").alias("authors"))
    w = Window.partitionBy("day").orderBy(F.col("posts").desc(), F.col("authors").desc(),
                                          F.col("did").asc())
    ranked = per_did.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= top)
    return ranked.select("day", "rank", "did", "posts", "authors")
