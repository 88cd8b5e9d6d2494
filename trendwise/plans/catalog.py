"""Named jobs over a folder of landed tables: each takes ``(spark, base)``.

Every job reads the tables below ``base`` (or data Spark derives from them)
and returns a DataFrame; jobs that write (lake, topics, snapshots) do so
under a fresh folder of the session's shared checkpoint root and return
what they read back.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise import schemas
from trendwise.config import DAILY_TRENDS, DEFAULT_TRENDS, TrendConfig, utc
from trendwise.operators import extract, posts as post_ops, quality, trends, windows
from trendwise.operators.language_model import (
    held_out_accuracy, predict_language, train_language_model)
from trendwise.operators.metrics import (
    counter_rate, flink_running_jobs, gauge_series, kafka_message_rate, pipeline_totals,
    processing_time_histogram, processing_time_quantiles, redis_memory_usage, service_health,
    system_overview)
from trendwise.operators.quality import (
    reconcile_counts, trend_history, validate_keyword_counts, validate_trend_alerts)
from trendwise.plans.inputs import Inputs
from trendwise.plans.services import (
    feed_producer, language_accuracy, top_hashtags_daily, top_mentions_daily, trend_processor)
from trendwise.session import apply_runtime_defaults, stored, work_path
from trendwise.sources.lake import (
    newest_window, partition_summary, read_lake, read_posts_range, read_snapshot,
    replace_alerts, replace_snapshot, write_alerts, write_counts, write_posts)
from trendwise.sources.messages import (
    as_messages, consume_posts, consume_rejects, dedupe_messages, publish_alerts, publish_posts,
    split_messages, write_messages)
from trendwise.sources.tables import ingest_posts, table_path

SLIDING = TrendConfig()  # 10 minutes sliding by 5, no coverage limit
HOURLY = TrendConfig(size=SLIDING.size * 6, slide=SLIDING.size * 6)


def _stored_by_rule(checked: tuple[DataFrame, DataFrame, DataFrame], name: str) -> DataFrame:
    """Store valid rows and rejects apart; return both, the latter with the rule they broke."""
    _, valid, rejects = checked
    valid = stored(valid, f"{name}-valid").withColumn("violation", F.lit(None).cast("string"))
    return valid.unionByName(stored(rejects, f"{name}-rejects"))


# --- posts -----------------------------------------------------------------

def ingest_posts_job(spark: SparkSession, base: str) -> DataFrame:
    """Landed feed read with its declared schema: eight post columns plus seq and ingested_at."""
    apply_runtime_defaults(spark)
    return ingest_posts(spark, table_path(base, "post_feed"))


def conform_posts_job(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows projected onto the post schema, lists defaulted to []."""
    return post_ops.conform_posts(Inputs(spark, base).feed)


def dedupe_posts_job(spark: SparkSession, base: str) -> DataFrame:
    """One feed row per uri, chosen deterministically."""
    return Inputs(spark, base).posts.select(*schemas.FEED_COLUMNS)


def quarantine_bad_clocks_job(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows whose event time is missing or ahead of arrival, with the reason."""
    return stored(post_ops.quarantine_bad_clocks(Inputs(spark, base).feed), "quarantined-posts")


# --- extraction ------------------------------------------------------------

def extract_hashtags_job(spark: SparkSession, base: str) -> DataFrame:
    """Hashtag list of each deduplicated post, parsed from its text."""
    return extract.extract_hashtags(Inputs(spark, base).posts)


def extract_mentions_job(spark: SparkSession, base: str) -> DataFrame:
    """Mentioned account ids of each post: supplied ids plus @handles resolved to their current holder."""
    inp = Inputs(spark, base)
    return extract.resolve_mentions(inp.posts, inp.handles)


def current_handles_job(spark: SparkSession, base: str) -> DataFrame:
    """Handle lookup: one current holder per trimmed, lower-cased handle."""
    return Inputs(spark, base).handles


def detect_language_job(spark: SparkSession, base: str) -> DataFrame:
    """Language of each post: as supplied, else the stop-word guess."""
    inp = Inputs(spark, base)
    return extract.detect_language(inp.posts, inp.profiles)


def extract_keywords_job(spark: SparkSession, base: str) -> DataFrame:
    """One row per keyword occurrence in the deduplicated posts."""
    return Inputs(spark, base).occurrences.select(*schemas.OCCURRENCE_COLUMNS)


def extract_phrases_job(spark: SparkSession, base: str) -> DataFrame:
    """One row per two-word phrase occurrence, shaped like keyword occurrences."""
    inp = Inputs(spark, base)
    return extract.extract_phrases(inp.posts, inp.stopwords, 2)


def normalize_keywords_job(spark: SparkSession, base: str) -> DataFrame:
    """Matching form of each archived keyword spelling."""
    return extract.normalize_keywords(Inputs(spark, base).table("count_records"))


def enrich_posts_job(spark: SparkSession, base: str) -> DataFrame:
    """Complete post records: deduplicated, conformed, hashtags, mentions and language filled."""
    return stored(Inputs(spark, base).enriched, "enriched-posts")


# --- windows and scores ----------------------------------------------------

def keyword_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Windowed count records, 10 minutes sliding by 5."""
    return windows.keyword_counts(Inputs(spark, base).occurrences, SLIDING)


def keyword_counts_tumbling_job(spark: SparkSession, base: str) -> DataFrame:
    """Hourly windowed count records (tumbling windows)."""
    return windows.keyword_counts(Inputs(spark, base).occurrences, HOURLY)


def unique_authors_job(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct authors per keyword and sliding window."""
    return windows.unique_authors(Inputs(spark, base).occurrences, SLIDING)


def unique_authors_approx_job(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based distinct authors per keyword and sliding window, bounded state."""
    return windows.unique_authors_approx(Inputs(spark, base).occurrences, SLIDING)


def growth_rate_job(spark: SparkSession, base: str) -> DataFrame:
    """Percent change of each window count against the previous, non-overlapping window."""
    return trends.growth_rate(Inputs(spark, base).occurrences, SLIDING)


def confidence_score_job(spark: SparkSession, base: str) -> DataFrame:
    """Confidence that each window's rise over its previous window is not noise."""
    return trends.confidence_score(Inputs(spark, base).occurrences, SLIDING)


def rank_trends_job(spark: SparkSession, base: str) -> DataFrame:
    """Thresholds and top-10 ranking over every window's scored counts."""
    occ = stored(Inputs(spark, base).occurrences.drop("uri", "position"), "occurrences")
    counts = windows.keyword_counts(occ, SLIDING)
    scored = trends.scored(occ, SLIDING).select(
        "window_start", windows.KEY, "growth_rate", "confidence_score")
    return trends.rank_trends(counts.join(scored, ["window_start", windows.KEY]), SLIDING)


def _alerts_and_occurrences(spark, base, cfg=DEFAULT_TRENDS):
    """Flagship alerts and the occurrences behind them."""
    occ = Inputs(spark, base).occurrences
    return trends.detect_trends(occ, cfg), occ


def sample_posts_job(spark: SparkSession, base: str) -> DataFrame:
    """Earliest three posts behind each flagship alert."""
    alerts, _ = _alerts_and_occurrences(spark, base)
    return alerts.select("window_start", "keyword", "sample_posts")


def sample_posts_bounded_job(spark: SparkSession, base: str) -> DataFrame:
    """Samples chosen by least URI hash: bounded per trend, independent of order."""
    alerts, reduced = trends.detect_trends_with_posts(Inputs(spark, base).occurrences, DEFAULT_TRENDS)
    trend_keys = alerts.select("window_start", "window_end",
                               F.col("keyword").alias(windows.KEY))
    samples = windows.sample_posts(reduced, trend_keys, DEFAULT_TRENDS, bounded=True,
                                   broadcast_bound=trends.alert_bound(DEFAULT_TRENDS))
    out = trend_keys.join(samples, ["window_start", windows.KEY], "left")
    return out.select("window_start", F.col(windows.KEY).alias("keyword"),
                      F.coalesce("sample_posts", F.array().cast("array<string>")).alias("sample_posts"))


# --- trend detection -------------------------------------------------------

def detect_trends_job(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: ten fastest-rising keywords per 10-minute window sliding by 5."""
    return trends.detect_trends(Inputs(spark, base).occurrences, DEFAULT_TRENDS)


def detect_trends_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """Ten fastest-rising keywords per 24-hour window sliding by 6 hours."""
    return trends.detect_trends(Inputs(spark, base).occurrences, DAILY_TRENDS)


def detect_phrase_trends_job(spark: SparkSession, base: str) -> DataFrame:
    """Keywords and two-word phrases ranked together per sliding window."""
    return trends.detect_trends(Inputs(spark, base).phrase_occurrences, DEFAULT_TRENDS)


def detect_hashtag_trends_job(spark: SparkSession, base: str) -> DataFrame:
    """Rising hashtags per sliding window, counting tagged posts."""
    occ = extract.hashtag_occurrences(Inputs(spark, base).posts)
    return trends.detect_trends(occ, DEFAULT_TRENDS)


def language_key(c="language"):
    """Language code for grouping: lower-cased, cut at the first '-', 'und' when null."""
    return F.coalesce(F.substring_index(F.lower(F.col(c)), "-", 1), F.lit("und"))


def detect_trends_by_language_job(spark: SparkSession, base: str) -> DataFrame:
    """Rising keywords per post language (region tags cut, 'und' when unknown).

    Only the language of the enriched post matters here, so posts are
    deduplicated with just the text columns and the language, and the
    stop-word guess fills it; mentions and hashtags are not resolved.
    """
    inp = Inputs(spark, base)
    deduped = post_ops.dedupe_posts(inp.feed, columns=[*post_ops.CHOICE_COLUMNS, "language"])
    filled = deduped.withColumn(
        "language", F.coalesce(F.col("language"), extract.language_guess("text", inp.profiles)))
    occ = extract.extract_keywords(filled.withColumn("lang", language_key()), inp.stopwords,
                                   carry=("lang",))
    return trends.detect_trends(occ, DEFAULT_TRENDS, group=("lang",))


# --- archive quality -------------------------------------------------------

def validate_keyword_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Every archived count row with its first broken rule (null when valid)."""
    return _stored_by_rule(validate_keyword_counts(Inputs(spark, base).table("count_records")), "count-records")


def validate_trend_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    """Every archived alert row with its first broken rule (null when valid)."""
    return _stored_by_rule(validate_trend_alerts(Inputs(spark, base).table("alert_records")), "alert-records")


def archive_quality_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Validate both archives, write valid rows and rejects to separate tables, report per rule."""
    inp = Inputs(spark, base)
    out = work_path(spark, "archive-quality")
    tagged = {}
    for name, check in [("count_records", quality.validate_keyword_counts),
                        ("alert_records", quality.validate_trend_alerts)]:
        all_rows, valid, rejects = check(inp.table(name))
        valid.write.mode("overwrite").parquet(f"{out}/{name}_valid")
        rejects.write.mode("overwrite").parquet(f"{out}/{name}_rejects")
        back_valid = spark.read.parquet(f"{out}/{name}_valid").withColumn(
            "violation", F.lit(None).cast("string"))
        tagged[name] = back_valid.unionByName(spark.read.parquet(f"{out}/{name}_rejects"))
    return quality.quality_report(tagged["count_records"], tagged["alert_records"])


def _valid_alerts(inp: Inputs) -> DataFrame:
    """Archived alerts that pass the alert rules."""
    return validate_trend_alerts(inp.table("alert_records"))[1]


def _valid_counts(inp: Inputs) -> DataFrame:
    """Archived count records that pass the count rules."""
    return validate_keyword_counts(inp.table("count_records"))[1]


def trend_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Each keyword's trending history from the valid archived alerts."""
    return trend_history(_valid_alerts(Inputs(spark, base)))


def merge_counts_into_archive_job(spark: SparkSession, base: str) -> DataFrame:
    """Upsert fresh sliding-window counts into a copy of the count archive and read it back."""
    inp = Inputs(spark, base)
    root = work_path(spark, "count-archive")
    archive = f"{root}/counts"
    replace_snapshot(inp.table("count_records"), archive, "counts")
    merge_counts_into_archive(spark, archive, windows.keyword_counts(inp.occurrences, SLIDING),
                              f"{root}/rejects")
    return read_snapshot(spark, archive, schemas.COUNT_SCHEMA)


def merge_counts_into_archive(spark: SparkSession, archive: str, fresh: DataFrame,
                              rejects_path: str) -> None:
    """Add the upsert of ``archive`` with ``fresh`` as the archive's new version.

    Rejected archive rows are kept at ``rejects_path``. Readers see the old
    version until the new one has committed, so an interrupted merge loses nothing.
    """
    fresh = stored(fresh, "fresh-counts")          # the merge reads them twice
    current = read_snapshot(spark, archive, schemas.COUNT_SCHEMA)
    _, valid, rejects = quality.validate_keyword_counts(current)
    rejects.write.mode("overwrite").parquet(rejects_path)
    replace_snapshot(quality.merge_counts(valid, fresh), archive, "counts")


def reconcile_archived_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Archived counts beside counts recomputed from the feed in the same windows."""
    inp = Inputs(spark, base)
    return reconcile_counts(_valid_counts(inp), inp.occurrences)


# --- messages --------------------------------------------------------------

def consume_posts_job(spark: SparkSession, base: str) -> DataFrame:
    """Post rows decoded from the topic dump, with partition and offset."""
    posts, rejects = split_messages(Inputs(spark, base).table("post_messages"))
    stored(rejects, "message-rejects")
    return stored(posts, "consumed-posts")


def consume_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    """Undecodable post messages with the first reason that applies."""
    return consume_rejects(Inputs(spark, base).table("post_messages"))


def dedupe_messages_job(spark: SparkSession, base: str) -> DataFrame:
    """Topic dump without at-least-once repeats of keyed messages."""
    return dedupe_messages(Inputs(spark, base).table("post_messages"))


def publish_posts_job(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated, conformed posts as (key, value) messages, written to a topic folder and read back."""
    messages = publish_posts(post_ops.conform_posts(Inputs(spark, base).posts))
    path = work_path(spark, "post-topic")
    write_messages(messages, path)
    return spark.read.schema("key string, value string").json(path)


def publish_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    """Valid archived alerts as (key, value) messages; invalid ones go to a reject table."""
    inp = Inputs(spark, base)
    _, valid, rejects = validate_trend_alerts(inp.table("alert_records"))
    path = work_path(spark, "alert-topic")
    rejects.write.mode("overwrite").parquet(f"{path}-rejects")
    write_messages(publish_alerts(valid.distinct()), path)
    return spark.read.schema("key string, value string").json(path)


def message_roundtrip_job(spark: SparkSession, base: str) -> DataFrame:
    """Posts published to a message folder, read back and decoded by the consumer."""
    path = work_path(spark, "roundtrip-topic")
    as_messages(publish_posts(post_ops.conform_posts(Inputs(spark, base).posts))).write.parquet(path)
    messages = spark.read.parquet(path)
    return consume_posts(messages).select(*schemas.POST_COLUMNS)


# --- lake ------------------------------------------------------------------

def _lake_posts(spark: SparkSession, base: str, path: str) -> None:
    """Enriched posts minus bad clocks (judged on the chosen row) into the posts lake."""
    inp = Inputs(spark, base)
    enriched = inp.enriched
    chosen = inp.posts.select("uri", post_ops.clock_reason().alias("reason"))
    kept = enriched.join(chosen, "uri")
    kept.where(F.col("reason").isNotNull()).drop("reason").write.mode("overwrite").parquet(
        f"{path}-quarantine")
    write_posts(kept.where(F.col("reason").isNull()).drop("reason"), path)


def write_lake_posts_job(spark: SparkSession, base: str) -> DataFrame:
    """Enriched posts archived by event date (bad clocks set aside); per-date summary read back."""
    path = work_path(spark, "lake-posts")
    _lake_posts(spark, base, path)
    summary = partition_summary(spark, path, "event_date", "created_at")
    return summary.select("event_date", F.col("rows").alias("posts"), "first_at", "last_at")


def write_lake_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Sliding-window counts archived by window date; per-date summary read back."""
    path = work_path(spark, "lake-counts")
    write_counts(windows.keyword_counts(Inputs(spark, base).occurrences, SLIDING), path)
    lake = read_lake(spark, path, "counts")
    return lake.groupBy("window_date").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.sum("count").cast("long").alias("occurrences"))


def write_lake_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    """Flagship alerts archived by window date; per-date summary read back."""
    path = work_path(spark, "lake-alerts")
    write_alerts(trends.detect_trends(Inputs(spark, base).occurrences, DEFAULT_TRENDS), path)
    lake = read_lake(spark, path, "alerts")
    return lake.groupBy("window_date").agg(
        F.count(F.lit(1)).cast("long").alias("alerts"),
        F.count_distinct("window_start").cast("long").alias("windows"))


REPLAY_RANGE = ("2026-03-05T00:00:00Z", "2026-03-07T00:00:00Z")


def read_lake_range_job(spark: SparkSession, base: str) -> DataFrame:
    """Archived posts of a replay range, reading only the dates it needs."""
    path = work_path(spark, "lake-posts")
    _lake_posts(spark, base, path)
    start, end = (utc(t) for t in REPLAY_RANGE)
    return read_posts_range(spark, path, start, end)


def backfill_trends_from_lake_job(spark: SparkSession, base: str) -> DataFrame:
    """Recompute alerts of a past range from the posts lake and replace their lake partitions."""
    root = work_path(spark, "backfill")
    _lake_posts(spark, base, f"{root}/posts")
    start, end = (utc(t) for t in REPLAY_RANGE)
    return backfill_trends(spark, f"{root}/posts", f"{root}/alerts", f"{root}/alert-topic",
                           Inputs(spark, base).stopwords, start, end, DEFAULT_TRENDS)


def backfill_trends(spark: SparkSession, posts_lake: str, alerts_lake: str, topic_path: str,
                    stopwords: list[str], start, end, cfg: TrendConfig) -> DataFrame:
    """Alerts for windows inside ``[start, end)`` recomputed from archived posts.

    Reads only the lake dates the range needs, plus one window length
    before ``start`` for the first windows' previous counts; replaces the
    archived alerts of the range, keeps all others, and publishes the new
    alerts after the earlier messages of the topic.
    """
    posts = read_posts_range(spark, posts_lake, start - cfg.size, end)
    occ = extract.extract_keywords(posts, stopwords)
    alerts = trends.detect_trends(occ, cfg.with_(coverage=(start, end)))
    alerts = alerts.checkpoint(eager=True)
    replace_alerts(spark, alerts, alerts_lake, start, end, cfg.size)
    write_messages(publish_alerts(alerts), topic_path, append=True)
    return alerts


def current_trends_job(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot of the valid archived alerts of the newest window ending within 6 hours of the instant."""
    alerts = _valid_alerts(Inputs(spark, base)).distinct()
    snap = newest_window(alerts, utc("2026-03-10T12:00:00Z"), timedelta(hours=6))
    path = work_path(spark, "current-trends")
    replace_snapshot(snap, path, "20260310T120000Z")
    return read_snapshot(spark, path)


# --- pipeline statistics and dashboard -------------------------------------

def throughput_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Posts processed and trends detected per hour, with running totals."""
    inp = Inputs(spark, base)
    return pipeline_totals(inp.feed, trends.detect_trends(inp.occurrences, DEFAULT_TRENDS))


def processing_time_histogram_job(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative processing-time histogram per stage."""
    return processing_time_histogram(Inputs(spark, base).table("stage_timings"))


def processing_time_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of processing time per stage."""
    return processing_time_quantiles(Inputs(spark, base).table("stage_timings"))


def service_health_job(spark: SparkSession, base: str) -> DataFrame:
    """Latest up value of each monitored series at each hour, red or green."""
    return service_health(Inputs(spark, base).table("metric_samples"))


def counter_rate_job(spark: SparkSession, base: str) -> DataFrame:
    """Per-second increase of every counter over the trailing five minutes, resets handled."""
    return counter_rate(Inputs(spark, base).table("metric_samples"))


def kafka_message_rate_job(spark: SparkSession, base: str) -> DataFrame:
    """Broker message rate per minute over the last five minutes."""
    return kafka_message_rate(Inputs(spark, base).table("metric_samples"))


def gauge_series_job(spark: SparkSession, base: str) -> DataFrame:
    """Every gauge series downsampled to its last value per five-minute step."""
    return gauge_series(Inputs(spark, base).table("metric_samples"))


def redis_memory_usage_job(spark: SparkSession, base: str) -> DataFrame:
    """Cache memory per instance at each minute, latest sample within five minutes."""
    return redis_memory_usage(Inputs(spark, base).table("metric_samples"))


def flink_running_jobs_job(spark: SparkSession, base: str) -> DataFrame:
    """Running stream jobs reported by the job managers at each hour."""
    return flink_running_jobs(Inputs(spark, base).table("metric_samples"))


def system_overview_dashboard_job(spark: SparkSession, base: str) -> DataFrame:
    """All four panels at each hour in one job, written as the dashboard's panel table."""
    path = work_path(spark, "dashboard-panels")
    system_overview(Inputs(spark, base).table("metric_samples")).write.partitionBy("panel").parquet(path)
    return spark.read.parquet(path).select("panel", "as_of", "job", "instance", "value")


# --- languages, hashtags and the service jobs ------------------------------

def language_accuracy_job(spark: SparkSession, base: str) -> DataFrame:
    """Agreement of the stop-word language guess with the documents' known language."""
    inp = Inputs(spark, base)
    return language_accuracy(inp.table("documents"), inp.profiles)


def learn_language_detector_job(spark: SparkSession, base: str) -> DataFrame:
    """Train on documents with doc_id % 5 <> 0, save the model, report accuracy on the rest."""
    docs = Inputs(spark, base).table("documents").where(F.col("lang").isNotNull())
    held_out = F.pmod(F.col("doc_id"), F.lit(5)) == 0
    model = train_language_model(docs.where(~held_out))
    model.write().overwrite().save(work_path(spark, "language-model"))
    predicted = predict_language(model, docs.where(held_out).select("doc_id", "text", "lang"))
    return held_out_accuracy(predicted)


def top_hashtags_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """Ten most-used hashtags of each UTC day."""
    return top_hashtags_daily(Inputs(spark, base).posts)


def feed_producer_job(spark: SparkSession, base: str) -> DataFrame:
    """Producer service: landed feed to enriched post messages, rejects and counters written."""
    inp = Inputs(spark, base)
    return feed_producer(spark, table_path(base, "post_feed"), inp.table("handles"),
                         inp.table("stopwords"), work_path(spark, "feed-producer"))


def trend_processor_job(spark: SparkSession, base: str) -> DataFrame:
    """Processor service: topic dump to ranked alerts, published, archived and cached."""
    inp = Inputs(spark, base)
    return trend_processor(spark, inp.table("post_messages"), inp.table("stopwords"),
                           work_path(spark, "trend-processor"))


def top_mentions_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """Ten most-mentioned accounts per UTC day, from enriched posts."""
    return top_mentions_daily(Inputs(spark, base).enriched)
