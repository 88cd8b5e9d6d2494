"""Named jobs that look beyond single windows: conversations, topics, episodes, outages and forecasts.

Each takes ``(spark, base)``, reads the landed tables below ``base`` and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise.config import DAILY_TRENDS, utc
from trendwise.operators import forecast, metrics, posts as post_ops, series, threads, topics
from trendwise.operators.quality import validate_trend_alerts
from trendwise.plans.catalog import keyword_counts_tumbling_job
from trendwise.plans.inputs import Inputs
from trendwise.session import stored, work_path

FORECAST_FROM = utc("2026-03-12T00:00:00Z")


def conversation_threads_job(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation of the feed with its root, size, authors, depth and time span."""
    columns = ["uri", "author_did", "created_at", "reply_to"]
    posts = post_ops.dedupe_posts(Inputs(spark, base).feed, columns=columns).select(*columns)
    return threads.conversation_threads(stored(posts, "replies"))


def trending_topics_job(spark: SparkSession, base: str) -> DataFrame:
    """Ten top topics of each 24-hour window sliding by 6 hours, joined from keywords that rise in the same posts."""
    return topics.trending_topics(Inputs(spark, base).occurrences, DAILY_TRENDS)


def trend_episodes_job(spark: SparkSession, base: str) -> DataFrame:
    """When each archived keyword began to trend, peaked and stopped."""
    return series.trend_episodes(validate_trend_alerts(Inputs(spark, base).table("alert_records"))[1])


def service_outages_job(spark: SparkSession, base: str) -> DataFrame:
    """Every outage of the monitored services, from the first failed scrape to recovery."""
    return series.service_outages(metrics.monitored_up(Inputs(spark, base).table("metric_samples")))


def forecast_keyword_authors_job(spark: SparkSession, base: str) -> DataFrame:
    """Forecasts of each keyword's authors in the next hour, from a model trained on earlier days.

    The model and the errors of its forecasts and of two simple guesses are
    stored beside the forecasts.
    """
    hourly = stored(keyword_counts_tumbling_job(spark, base).select("window_start", "normalized_keyword", "unique_authors"),
                    "hourly-authors")
    root = work_path(spark, "author-forecast")
    model = forecast.train_author_forecast(hourly, utc("2026-03-02T00:00:00Z"), FORECAST_FROM)
    model.write().save(f"{root}/model")
    forecast.forecast_authors(model, hourly, FORECAST_FROM, utc("2026-03-16T00:00:00Z")).write.parquet(f"{root}/forecasts")
    found = spark.read.parquet(f"{root}/forecasts")
    forecast.forecast_errors(found).write.json(f"{root}/errors")
    return found.select("hour_start", "normalized_keyword", "forecast", F.col("actual").cast("long"))
