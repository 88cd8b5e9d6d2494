"""Every job that has reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from oracle import assert_matches
from trendwise.plans import catalog, insights, reference_sql
from trendwise.streaming import replay

# (job, reference SQL constant); jobs whose result can be stated in SQL.
PAIRS = [
    (catalog.ingest_posts_job, "INGEST_POSTS"),
    (catalog.conform_posts_job, "CONFORM_POSTS"),
    (catalog.dedupe_posts_job, "DEDUPE_POSTS"),
    (catalog.quarantine_bad_clocks_job, "QUARANTINE_BAD_CLOCKS"),
    (catalog.extract_hashtags_job, "EXTRACT_HASHTAGS"),
    (catalog.current_handles_job, "CURRENT_HANDLES"),
    (catalog.extract_mentions_job, "EXTRACT_MENTIONS"),
    (catalog.detect_language_job, "DETECT_LANGUAGE"),
    (catalog.enrich_posts_job, "ENRICH_POSTS"),
    (catalog.extract_keywords_job, "EXTRACT_KEYWORDS"),
    (catalog.extract_phrases_job, "EXTRACT_PHRASES"),
    (catalog.normalize_keywords_job, "NORMALIZE_KEYWORDS"),
    (catalog.keyword_counts_job, "KEYWORD_COUNTS"),
    (catalog.keyword_counts_tumbling_job, "KEYWORD_COUNTS_TUMBLING"),
    (catalog.unique_authors_job, "UNIQUE_AUTHORS"),
    (catalog.growth_rate_job, "GROWTH_RATE"),
    (catalog.confidence_score_job, "CONFIDENCE_SCORE"),
    (catalog.rank_trends_job, "RANK_TRENDS"),
    (catalog.sample_posts_job, "SAMPLE_POSTS"),
    (catalog.detect_trends_job, "DETECT_TRENDS"),
    (catalog.detect_trends_daily_job, "DETECT_TRENDS_DAILY"),
    (catalog.validate_keyword_counts_job, "VALIDATE_KEYWORD_COUNTS"),
    (catalog.validate_trend_alerts_job, "VALIDATE_TREND_ALERTS"),
    (catalog.archive_quality_report_job, "ARCHIVE_QUALITY_REPORT"),
    (catalog.trend_history_job, "TREND_HISTORY"),
    (catalog.merge_counts_into_archive_job, "MERGE_COUNTS_INTO_ARCHIVE"),
    (catalog.reconcile_archived_counts_job, "RECONCILE_ARCHIVED_COUNTS"),
    (catalog.consume_posts_job, "CONSUME_POSTS"),
    (catalog.dedupe_messages_job, "DEDUPE_MESSAGES"),
    (catalog.throughput_totals_job, "THROUGHPUT_TOTALS"),
    (catalog.processing_time_histogram_job, "PROCESSING_TIME_HISTOGRAM"),
    (catalog.service_health_job, "SERVICE_HEALTH"),
    (catalog.counter_rate_job, "COUNTER_RATE"),
    (catalog.kafka_message_rate_job, "KAFKA_MESSAGE_RATE"),
    (catalog.gauge_series_job, "GAUGE_SERIES"),
    (catalog.redis_memory_usage_job, "REDIS_MEMORY_USAGE"),
    (catalog.flink_running_jobs_job, "FLINK_RUNNING_JOBS"),
    (catalog.system_overview_dashboard_job, "SYSTEM_OVERVIEW_DASHBOARD"),
    (catalog.language_accuracy_job, "LANGUAGE_ACCURACY"),
    (catalog.top_hashtags_daily_job, "TOP_HASHTAGS_DAILY"),
    (catalog.trend_processor_job, "TREND_PROCESSOR"),
    (catalog.top_mentions_daily_job, "TOP_MENTIONS_DAILY"),
    (catalog.detect_hashtag_trends_job, "DETECT_HASHTAG_TRENDS"),
    (catalog.detect_phrase_trends_job, "DETECT_PHRASE_TRENDS"),
    (replay.stream_hashtag_trends_job, "DETECT_HASHTAG_TRENDS"),
    (catalog.current_trends_job, "CURRENT_TRENDS"),
    (catalog.write_lake_counts_job, "WRITE_LAKE_COUNTS"),
    (catalog.write_lake_alerts_job, "WRITE_LAKE_ALERTS"),
    (catalog.detect_trends_by_language_job, "DETECT_TRENDS_BY_LANGUAGE"),
    (replay.stream_trend_alerts_job, "DETECT_TRENDS"),
    (replay.stream_consume_posts_job, "CONSUME_POSTS"),
    (insights.trend_episodes_job, "TREND_EPISODES"),
    (insights.service_outages_job, "SERVICE_OUTAGES"),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[f"{j.__name__}" for j, _ in PAIRS])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), getattr(reference_sql, sql), sf001, min_rows=0)


@pytest.mark.parametrize("job,sql", [(catalog.detect_trends_job, "DETECT_TRENDS"),
                                     (catalog.keyword_counts_job, "KEYWORD_COUNTS"),
                                     (catalog.consume_posts_job, "CONSUME_POSTS"),
                                     (catalog.counter_rate_job, "COUNTER_RATE")])
def test_matches_reference_sql_at_larger_scale(spark, sf01, job, sql):
    assert_matches(job(spark, sf01), getattr(reference_sql, sql), sf01, min_rows=1)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[f"{j.__name__}" for j, _ in PAIRS])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    """The small table copy with nulls, repeated rows and repeated keys."""
    assert_matches(job(spark, odd), getattr(reference_sql, sql), odd, min_rows=0)
