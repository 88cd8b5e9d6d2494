"""Round trips and laws of the jobs that write: topics, lake, snapshot, services."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from trendwise import schemas
from trendwise.config import utc
from trendwise.operators import posts as post_ops
from trendwise.plans import catalog
from trendwise.plans.inputs import Inputs
from trendwise.sources import messages
from trendwise.streaming import replay


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_message_roundtrip_keeps_posts_exactly(spark, sf01):
    inp = Inputs(spark, sf01)
    expected = post_ops.conform_posts(inp.posts).where(F.col("created_at").isNotNull())
    assert _same(catalog.message_roundtrip_job(spark, sf01), expected)


def test_published_posts_parse_back(spark, sf001):
    published = catalog.publish_posts_job(spark, sf001)
    back = messages.consume_posts(messages.as_messages(published)).select(*schemas.POST_COLUMNS)
    inp = Inputs(spark, sf001)
    expected = post_ops.conform_posts(inp.posts).where(F.col("created_at").isNotNull())
    assert _same(back, expected)
    assert published.count() == inp.posts.count()
    assert published.where(~F.col("value").rlike(r'"created_at":("\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z"|null)')).count() == 0


def test_published_alerts_parse_back(spark, sf001):
    published = catalog.publish_alerts_job(spark, sf001)
    parsed = published.select(F.from_json("value", schemas.ALERT_SCHEMA).alias("a")).select("a.*")
    from trendwise.operators.quality import validate_trend_alerts
    valid = validate_trend_alerts(Inputs(spark, sf001).table("alert_records"))[1].distinct()
    assert _same(parsed, valid)
    keys = published.select(F.split("key", "/", 2).getItem(0).alias("k"))
    assert keys.where(~F.col("k").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z$")).count() == 0


def test_producer_publishes_enriched_posts_minus_quarantine(spark, sf001):
    published = catalog.feed_producer_job(spark, sf001)
    back = messages.consume_posts(messages.as_messages(published)).select(*schemas.POST_COLUMNS)
    inp = Inputs(spark, sf001)
    passed, _ = post_ops.split_bad_clocks(inp.feed)
    from trendwise.operators import extract
    expected = extract.enrich_posts(post_ops.dedupe_posts(passed), inp.handles, inp.profiles)
    assert _same(back, expected)


def test_lake_range_equals_enriched_posts_in_range(spark, sf01):
    inp = Inputs(spark, sf01)
    start, end = (utc(t) for t in catalog.REPLAY_RANGE)
    chosen = inp.posts.select("uri", post_ops.clock_reason().alias("reason"))
    expected = (inp.enriched.join(chosen, "uri").where(F.col("reason").isNull()).drop("reason")
                .where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end))))
    assert _same(catalog.read_lake_range_job(spark, sf01), expected)


def test_lake_posts_summary_counts_every_kept_post(spark, sf001):
    summary = catalog.write_lake_posts_job(spark, sf001)
    inp = Inputs(spark, sf001)
    chosen = inp.posts.select("uri", post_ops.clock_reason().alias("reason"))
    kept = inp.posts.join(chosen, "uri").where(F.col("reason").isNull())
    assert summary.agg(F.sum("posts")).first()[0] == kept.count()


def test_backfill_equals_flagship_inside_the_range(spark, sf01):
    start, end = (utc(t) for t in catalog.REPLAY_RANGE)
    size = timedelta(minutes=10)
    flagship = catalog.detect_trends_job(spark, sf01).where(
        (F.col("window_start") - F.expr("INTERVAL 10 MINUTES") >= F.lit(start))
        & (F.col("window_end") <= F.lit(end)))
    backfill = catalog.backfill_trends_from_lake_job(spark, sf01)
    assert size and _same(backfill, flagship)


def test_stream_snapshot_is_the_latest_window(spark, sf01):
    alerts = replay.stream_trend_alerts_job(spark, sf01)
    latest = alerts.agg(F.max("window_end")).first()[0]
    snapshot = replay.stream_current_trends_job(spark, sf01)
    assert _same(snapshot, alerts.where(F.col("window_end") == F.lit(latest)))
    ranks = sorted(r["rank"] for r in snapshot.collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_stream_archive_matches_deduped_posts(spark, sf001):
    archived = replay.stream_archive_posts_job(spark, sf001)
    passed = replay.stream_dedupe_posts_job(spark, sf001)
    assert archived.agg(F.sum("posts")).first()[0] == passed.count()


def test_decoded_plus_rejected_messages_equal_the_input(spark, odd):
    inp = Inputs(spark, odd)
    decoded = catalog.consume_posts_job(spark, odd).select("partition", "offset")
    rejected = catalog.consume_rejects_job(spark, odd)
    both = decoded.unionByName(rejected.select("partition", "offset"))
    assert _same(both, inp.table("post_messages").select("partition", "offset"))
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"null_value", "bad_encoding", "bad_json", "missing_field", "bad_type", "bad_time"}
    assert rejected.where((F.col("reason") == "null_value") != F.col("raw").isNull()).count() == 0
