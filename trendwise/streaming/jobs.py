"""Long-running stream jobs: counts, alerts, snapshot, dedupe, consume, produce, archive.

Each job takes a streaming DataFrame (or a source path), an output root and
a checkpoint location, and returns the started query. ``trigger`` defaults
to ``availableNow`` (drain what has landed, then stop), which is also how a
scheduled replay runs; pass ``{"processingTime": "30 seconds"}`` to run
continuously.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendwise import schemas
from trendwise.config import TrendConfig
from trendwise.operators import extract, posts as post_ops, trends, windows
from trendwise.session import passing_results
from trendwise.sources import lake, messages
from trendwise.streaming import feed as sf, open_windows
from trendwise.streaming.service_metrics import PROCESSOR, PRODUCER, record_batch

AVAILABLE_NOW = {"availableNow": True}
# Feed columns that windows need. The deduplication passes on all it is given, so the others are left out before it.
WINDOW_COLUMNS = [*open_windows.POST_COLUMNS, "ingested_at", "seq"]


def state_partitions(spark: SparkSession) -> int:
    """Partitions of a stream's state: the configured number, at most 64 or four for each core.

    Every partition opens a store of its own, which takes about 4 MB of disk and
    a fixed time in each micro-batch, however little it holds.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(configured, max(64, 4 * spark.sparkContext.defaultParallelism))


def _start(spark: SparkSession, writer, trigger: dict | None) -> StreamingQuery:
    # A stream takes the session's settings as they are when it starts.
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", state_partitions(spark))
    try:
        return writer.trigger(**(trigger or AVAILABLE_NOW)).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", configured)


def keyword_counts_stream(feed: DataFrame, stopwords: list[str], cfg: TrendConfig, out: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store each closed window's count records once, in ``out/batch=<id>``."""
    spark = feed.sparkSession
    waiting = open_windows.OpenWindows(spark, f"{out}-open-windows", cfg.with_(coverage=None))

    def emit(batch: DataFrame, batch_id: int) -> None:
        posts, closing = waiting.add(batch, batch_id)
        counts = (spark.createDataFrame([], schemas.COUNT_SCHEMA) if closing is None
                  else windows.keyword_counts(extract.extract_keywords(posts, stopwords), closing))
        counts.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    accepted = sf.accepted_posts(feed.select(*WINDOW_COLUMNS)).select(*open_windows.POST_COLUMNS)
    return _start(spark, accepted.writeStream.outputMode("append").foreachBatch(emit).option("checkpointLocation", checkpoint), trigger)


def read_stream_counts(spark: SparkSession, out: str) -> DataFrame:
    """Count records of all closed windows (none if no window has closed)."""
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.COUNT_SCHEMA.fields)
    return spark.read.schema(f"{cols}, batch long").parquet(out).drop("batch")


def bad_clocks_stream(feed: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Quarantined feed rows, with reason, to a reject sink."""
    rejects = sf.bad_clock_rows(feed)
    writer = (rejects.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return _start(feed.sparkSession, writer, trigger)


def trend_alerts_stream(feed: DataFrame, stopwords: list[str], cfg: TrendConfig, out: str,
                        checkpoint: str, bounded: bool = False,
                        trigger: dict | None = None) -> StreamingQuery:
    """Ranked alerts per closed window, written once per window.

    Each micro-batch's alerts go to ``out/alerts/batch=<id>`` (a replayed
    batch overwrites its own folder), are published to ``out/alert-topic``
    the same way, appended to the alert lake under (window_date, batch),
    and the current-trends snapshot at ``out/current-trends`` is replaced
    by the alerts of the newest window emitted so far. The number of alerts and
    the processing time of each micro-batch are recorded as well.
    """
    return alerts_stream(sf.accepted_posts(feed.select(*WINDOW_COLUMNS)), stopwords, cfg, out, checkpoint, bounded, trigger)


def alerts_stream(accepted: DataFrame, stopwords: list[str], cfg: TrendConfig, out: str,
                  checkpoint: str, bounded: bool = False,
                  trigger: dict | None = None, occurrences=None) -> StreamingQuery:
    """Ranked alerts from a watermarked, deduplicated post stream (see :func:`trend_alerts_stream`).

    The posts of open windows are kept once, below ``out/open-windows``. With
    ``bounded``, the uses of keywords are kept instead, and many uses of one
    keyword are condensed to a row of fixed size.
    """
    spark = accepted.sparkSession

    def used(posts: DataFrame) -> DataFrame:
        return occurrences(posts) if occurrences else extract.extract_keywords(posts, stopwords)

    carry = {"carry": open_windows.condense} if bounded else {}
    waiting = open_windows.OpenWindows(spark, f"{out}/open-windows", cfg, **carry)
    changes = open_windows.keyword_uses(used(accepted), cfg) if bounded else accepted.select(*open_windows.POST_COLUMNS)

    def closed_alerts(batch: DataFrame, batch_id: int) -> DataFrame:
        rows, closing = waiting.add(batch, batch_id)
        if closing is None:
            return spark.createDataFrame([], schemas.ALERT_SCHEMA)
        return open_windows.sketched_trends(rows, closing) if bounded else trends.detect_trends(used(rows), closing)

    def emit(batch: DataFrame, batch_id: int) -> None:
        started = time.monotonic()
        folder = f"{out}/alerts/batch={batch_id}"
        with passing_results(spark):
            closed_alerts(batch, batch_id).write.mode("overwrite").parquet(folder)
        alerts = spark.read.schema(schemas.ALERT_SCHEMA).parquet(folder)
        messages.publish_alerts(alerts).write.mode("overwrite").json(
            f"{out}/alert-topic/batch={batch_id}")
        (alerts.withColumn("window_date", F.to_date("window_start"))
         .withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_date", "batch").parquet(f"{out}/lake"))
        newest = alerts.agg(F.max("window_end").alias("e")).first()["e"]
        if newest is not None:
            current = lake.committed_versions(spark, f"{out}/current-trends")
            version = newest.strftime("%Y%m%dT%H%M%S")
            if not current or version >= current[-1].split(".")[0]:
                snap = alerts.where(F.col("window_end") == F.lit(newest))
                lake.replace_snapshot(snap, f"{out}/current-trends", version)
        record_batch(spark, out, batch_id, PROCESSOR, alerts.count(), time.monotonic() - started)

    writer = (changes.writeStream.outputMode("append").foreachBatch(emit)
              .option("checkpointLocation", checkpoint))
    return _start(spark, writer, trigger)


def read_stream_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(schemas.ALERT_SCHEMA).parquet(f"{out}/alerts/batch=*")


def dedupe_stream(feed: DataFrame, out: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """First delivery of each post, unchanged, to a Parquet sink."""
    passed = sf.accepted_posts(feed).select(*schemas.FEED_COLUMNS)
    writer = (passed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return _start(feed.sparkSession, writer, trigger)


def consume_stream(message_stream: DataFrame, out: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Decoded posts to ``out/posts`` and rejects to ``out/rejects``, once per batch id."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        decoded = messages.decode_posts(batch).persist()
        try:
            (decoded.where(F.col("reason").isNull())
             .select(*schemas.POST_COLUMNS, "partition", "offset")
             .write.mode("overwrite").parquet(f"{out}/posts/batch={batch_id}"))
            (decoded.where(F.col("reason").isNotNull())
             .select("partition", "offset", "key", "raw", "reason")
             .write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}"))
        finally:
            decoded.unpersist()

    writer = message_stream.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
    return _start(message_stream.sparkSession, writer, trigger)


def producer_stream(feed: DataFrame, out: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Each accepted post once as a (key, value) message in ``out/post-topic/batch=<id>``.

    Every row read also passes as an empty marker, so that each micro-batch can
    record how many rows it read, dropped repeats and bad clocks included.
    """
    published = messages.publish_posts(post_ops.conform_posts(sf.accepted_posts(feed))).withColumn("read", F.lit(False))
    markers = feed.select(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value"), F.lit(True).alias("read"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        started = time.monotonic()
        batch.persist()
        try:
            batch.where("not read").select("key", "value").write.mode("overwrite").json(
                f"{out}/post-topic/batch={batch_id}", compression="gzip")
            items = batch.where("read").count()
            if items:
                record_batch(batch.sparkSession, out, batch_id, PRODUCER, items, time.monotonic() - started)
        finally:
            batch.unpersist()

    writer = (published.unionByName(markers).writeStream.outputMode("append").foreachBatch(emit)
              .option("checkpointLocation", checkpoint))
    return _start(feed.sparkSession, writer, trigger)


def archive_stream(feed: DataFrame, out: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Accepted posts appended to the posts lake by event date; the file sink's
    commit log makes the output exactly-once across restarts."""
    conformed = post_ops.conform_posts(sf.accepted_posts(feed))
    dated = conformed.withColumn("event_date", F.to_date("created_at"))
    writer = (dated.writeStream.format("parquet").outputMode("append").partitionBy("event_date")
              .option("checkpointLocation", checkpoint).option("path", out))
    return _start(feed.sparkSession, writer, trigger)


def throughput_stream(feed: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Rows received per hour of arrival, appended once each hour closes."""
    hourly = (feed.withWatermark("ingested_at", "1 minute")
              .groupBy(F.window("ingested_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).cast("long").alias("posts_processed"))
              .select(F.col("w.start").alias("interval_start"), "posts_processed"))
    writer = (hourly.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return _start(feed.sparkSession, writer, trigger)


def with_running_total(hourly: DataFrame) -> DataFrame:
    """Add ``cumulative``: rows up to each hour's end (one row per hour, so a small window)."""
    w = Window.orderBy("interval_start").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("cumulative", F.sum("posts_processed").over(w).cast("long"))


def message_posts(message_stream: DataFrame, skew_seconds: int = 300,
                  watermark: str = sf.WATERMARK, columns: list[str] = schemas.POST_COLUMNS) -> DataFrame:
    """Decoded posts from a post topic stream: clock checked against the broker
    time, watermarked, first message per uri only."""
    decoded = messages.decode_posts(message_stream).where(F.col("reason").isNull())
    limit = F.col("timestamp") + F.expr(f"make_dt_interval(0, 0, 0, {skew_seconds})")
    sane = decoded.where(F.col("created_at") <= limit)
    arrival = ["timestamp", "partition", "offset"]
    return sf.first_arrivals(sane.select(*columns, *arrival), arrival, watermark).select(*columns)


def message_rejects_stream(message_stream: DataFrame, out: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Undecodable messages, with reason, to a reject sink."""
    rejects = (messages.decode_posts(message_stream).where(F.col("reason").isNotNull())
               .select("partition", "offset", "key", "raw", "reason"))
    writer = (rejects.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return _start(message_stream.sparkSession, writer, trigger)


def hashtag_alerts_stream(feed: DataFrame, cfg: TrendConfig, out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Rising hashtags per closed window, counting tagged posts, written like keyword alerts."""
    from trendwise.operators.extract import hashtag_occurrences
    return alerts_stream(sf.accepted_posts(feed.select(*WINDOW_COLUMNS)), [], cfg, out, checkpoint, trigger=trigger,
                         occurrences=hashtag_occurrences)
