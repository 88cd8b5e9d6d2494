"""Named stream jobs over a folder of landed tables, each drained with ``availableNow``.

The landed ``post_feed`` and ``post_messages`` files are the stream
sources; outputs and checkpoints go to a fresh folder of the shared
checkpoint root, and each job returns what its sinks hold afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise import schemas
from trendwise.config import DEFAULT_TRENDS, TrendConfig
from trendwise.plans.inputs import Inputs
from trendwise.session import apply_runtime_defaults, work_path
from trendwise.sources import lake
from trendwise.streaming import feed as sf
from trendwise.streaming import jobs
from trendwise.streaming.open_windows import POST_COLUMNS
from trendwise.streaming.service_metrics import read_records, service_totals

SLIDING = TrendConfig()


def _feed(spark: SparkSession, base: str) -> DataFrame:
    """The landed feed as a stream (and the session set to UTC)."""
    apply_runtime_defaults(spark)
    return sf.read_feed_stream(spark, sf.table_stream_path(base, "post_feed"))


def stream_keyword_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Windowed counts appended once per window as the feed stream's watermark passes."""
    root = work_path(spark, "stream-counts")
    q = jobs.keyword_counts_stream(_feed(spark, base), Inputs(spark, base).stopwords, SLIDING,
                                   f"{root}/counts", f"{root}/checkpoint")
    sf.count_dropped(q, spark, f"{root}/dropped")
    return jobs.read_stream_counts(spark, f"{root}/counts")


def _alerts(spark: SparkSession, base: str, bounded: bool) -> tuple[str, DataFrame]:
    """Run the alert stream over the feed; return its output root and alerts."""
    root = work_path(spark, "stream-alerts")
    q = jobs.trend_alerts_stream(_feed(spark, base), Inputs(spark, base).stopwords, DEFAULT_TRENDS,
                                 root, f"{root}/checkpoint", bounded=bounded)
    sf.run_to_end(q)
    return root, jobs.read_stream_alerts(spark, root)


def stream_trend_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    """Ranked alerts per closed window from the feed stream, exactly once per window."""
    return _alerts(spark, base, bounded=False)[1]


def stream_trend_alerts_bounded_job(spark: SparkSession, base: str) -> DataFrame:
    """Streamed alerts with sketch authors and hash-picked samples (bounded state)."""
    return _alerts(spark, base, bounded=True)[1]


def stream_current_trends_job(spark: SparkSession, base: str) -> DataFrame:
    """Current-trends snapshot kept by the alert stream: alerts of the newest window."""
    root, _ = _alerts(spark, base, bounded=False)
    return lake.read_snapshot(spark, f"{root}/current-trends")


def stream_dedupe_posts_job(spark: SparkSession, base: str) -> DataFrame:
    """First delivery of each post from the feed stream, unchanged."""
    root = work_path(spark, "stream-dedupe")
    sf.run_to_end(jobs.dedupe_stream(_feed(spark, base), f"{root}/posts", f"{root}/checkpoint"))
    return spark.read.schema(schemas.FEED_SCHEMA).parquet(f"{root}/posts")


def stream_consume_posts_job(spark: SparkSession, base: str) -> DataFrame:
    """Posts decoded continuously from the topic stream; rejects to their own sink."""
    apply_runtime_defaults(spark)
    root = work_path(spark, "stream-consume")
    source = sf.read_message_stream(spark, sf.table_stream_path(base, "post_messages"))
    sf.run_to_end(jobs.consume_stream(source, root, f"{root}/checkpoint"))
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.POST_SCHEMA.fields)
    return spark.read.schema(f"{cols}, partition int, offset bigint").parquet(f"{root}/posts/batch=*")


def _produce(spark: SparkSession, base: str) -> str:
    """Run the streaming producer over the feed; return its output root."""
    root = work_path(spark, "stream-producer")
    sf.run_to_end(jobs.bad_clocks_stream(_feed(spark, base), f"{root}/quarantine",
                                         f"{root}/checkpoint-quarantine"))
    sf.run_to_end(jobs.producer_stream(_feed(spark, base), root, f"{root}/checkpoint"))
    return root


def stream_feed_producer_job(spark: SparkSession, base: str) -> DataFrame:
    """Each accepted post of the feed stream published once as a message."""
    return spark.read.schema("key string, value string").json(f"{_produce(spark, base)}/post-topic/batch=*")


def stream_archive_posts_job(spark: SparkSession, base: str) -> DataFrame:
    """Feed stream archived to the posts lake by event date, exactly once."""
    root = work_path(spark, "stream-archive")
    sf.run_to_end(jobs.bad_clocks_stream(_feed(spark, base), f"{root}/quarantine",
                                         f"{root}/checkpoint-quarantine"))
    sf.run_to_end(jobs.archive_stream(_feed(spark, base), f"{root}/lake", f"{root}/checkpoint"))
    summary = lake.partition_summary(spark, f"{root}/lake", "event_date", "created_at")
    return summary.select("event_date", F.col("rows").alias("posts"), "first_at", "last_at")


def stream_throughput_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows received per hour of arrival from the feed stream, with running totals."""
    root = work_path(spark, "stream-throughput")
    sf.run_to_end(jobs.throughput_stream(_feed(spark, base), f"{root}/hourly", f"{root}/checkpoint"))
    hourly = spark.read.schema("interval_start timestamp, posts_processed bigint").parquet(
        f"{root}/hourly")
    return jobs.with_running_total(hourly)


def late_rows_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows arriving too late for the windows, rows quarantined, and rows the stream dropped."""
    from trendwise.operators.posts import split_bad_clocks
    from trendwise.streaming.late import late_rows
    inp = Inputs(spark, base)
    passed, quarantined = split_bad_clocks(inp.feed)
    root = work_path(spark, "stream-late")
    q = jobs.keyword_counts_stream(_feed(spark, base), inp.stopwords, SLIDING,
                                   f"{root}/counts", f"{root}/checkpoint")
    dropped = sf.count_dropped(q, spark, f"{root}/dropped")
    late = late_rows(passed).agg(
        F.coalesce(F.sum(F.when(F.col("late"), F.col("n"))), F.lit(0)).cast("long").alias("late_rows"))
    return late.select("late_rows", F.lit(quarantined.count()).cast("long").alias("quarantined"),
                       F.lit(dropped).cast("long").alias("dropped_rows"))


def _process(spark: SparkSession, base: str) -> str:
    """Run the streaming trend processor over the post topic; return its output root."""
    apply_runtime_defaults(spark)
    root = work_path(spark, "stream-processor")
    source = sf.read_message_stream(spark, sf.table_stream_path(base, "post_messages"))
    sf.run_to_end(jobs.message_rejects_stream(source, f"{root}/rejects", f"{root}/checkpoint-rejects"))
    source = sf.read_message_stream(spark, sf.table_stream_path(base, "post_messages"))
    q = jobs.alerts_stream(jobs.message_posts(source, columns=POST_COLUMNS), Inputs(spark, base).stopwords, DEFAULT_TRENDS,
                           root, f"{root}/checkpoint")
    sf.run_to_end(q)
    return root


def stream_trend_processor_job(spark: SparkSession, base: str) -> DataFrame:
    """Post topic stream to alerts, with a reject sink, lake, topic and snapshot outputs."""
    return jobs.read_stream_alerts(spark, _process(spark, base))


def stream_service_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    """Items and processing time that the producer and the trend processor recorded while they ran."""
    producer, processor = _produce(spark, base), _process(spark, base)
    return service_totals(read_records(spark, producer).unionByName(read_records(spark, processor)))


def stream_hashtag_trends_job(spark: SparkSession, base: str) -> DataFrame:
    """Hashtag trends (tagged posts per window) emitted continuously from the feed stream."""
    root = work_path(spark, "stream-hashtags")
    sf.run_to_end(jobs.hashtag_alerts_stream(_feed(spark, base), DEFAULT_TRENDS, root,
                                             f"{root}/checkpoint"))
    return jobs.read_stream_alerts(spark, root)
