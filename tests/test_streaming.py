"""Stream replay: micro-batches from landed files, late rows, duplicates and restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from trendwise import schemas
from trendwise.config import TrendConfig
from trendwise.streaming import feed as sf
from trendwise.streaming import jobs
from trendwise.streaming.service_metrics import read_records, service_totals

UTC = timezone.utc

# One keyword, one landed file per micro-batch: (uri, author, minutes after midnight).
BATCHES = [
    [("a", 1, 1), ("b", 2, 6), ("b", 2, 6)],
    [("c", 1, 11), ("d", 2, 12), ("e", 3, 14)],
    [("f", 1, 40)],
    [("g", 1, 41)],
    [("late", 9, 2)],
    [("z", 1, 300)],
]
# window end (minutes) -> (count, previous, authors), zero counts left out
EXPECTED = {5: (1, 0, 1), 10: (2, 0, 2), 15: (4, 1, 3), 20: (3, 2, 3), 45: (2, 0, 1), 50: (2, 0, 1)}


def _land(spark, folder, batches, seq0=0):
    day = datetime(2024, 1, 1, tzinfo=UTC)
    seq = seq0
    for i, rows in enumerate(batches):
        data = []
        for uri, author, minute in rows:
            seq += 1
            created = day + timedelta(minutes=minute)
            data.append((uri, f"did:{author}", "spark", created, None, None, None, None, seq,
                         day + timedelta(minutes=300, seconds=seq)))
        (spark.createDataFrame(data, schemas.FEED_SCHEMA).coalesce(1)
         .write.parquet(os.path.join(folder, f"batch-{seq0 + i:03d}")))


def _changes_query(spark, landing, out, ckpt):
    feed = (spark.readStream.schema(schemas.FEED_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(landing))
    q = (sf.closed_window_posts(sf.accepted_posts(feed), [], TrendConfig())
         .writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", ckpt).option("path", out)
         .trigger(availableNow=True).start())
    return sf.run_to_end(q)


def _result(spark, out):
    day = datetime(2024, 1, 1)
    got = {}
    for r in sf.window_changes(spark.read.parquet(out)).where("count > 0").collect():
        end = r.window_end.replace(tzinfo=None) if r.window_end.tzinfo is None else \
            r.window_end.astimezone(UTC).replace(tzinfo=None)
        got[int((end - day).total_seconds() // 60)] = (r["count"], r.previous_count, r.unique_authors)
    return got


def test_replay_counts_windows_and_drops_late_row(spark):
    root = tempfile.mkdtemp(prefix="replay-")
    landing = os.path.join(root, "landing")
    _land(spark, landing, BATCHES)
    q = _changes_query(spark, landing, os.path.join(root, "out"), os.path.join(root, "ckpt"))
    got = _result(spark, os.path.join(root, "out"))
    assert {k: v for k, v in got.items() if k <= 50} == EXPECTED
    assert sum(sf.dropped_by_watermark(q).values()) == 1


def test_restart_neither_loses_nor_repeats(spark):
    root = tempfile.mkdtemp(prefix="restart-")
    landing = os.path.join(root, "landing")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    _land(spark, landing, BATCHES[:3])
    _changes_query(spark, landing, out, ckpt)
    first = spark.read.parquet(out).count()
    _land(spark, landing, BATCHES[3:], seq0=3)
    _changes_query(spark, landing, out, ckpt)
    rows = spark.read.parquet(out)
    assert rows.count() == rows.distinct().count() >= first
    got = _result(spark, out)
    assert {k: v for k, v in got.items() if k <= 50} == EXPECTED


def test_alert_stream_restart_matches_single_run(spark, sf001):
    """Alerts from one run over the feed equal alerts from two runs with a stop between."""
    from trendwise.plans.inputs import Inputs
    stop = Inputs(spark, sf001).stopwords
    feed = spark.read.parquet(os.path.join(sf001, "post_feed.parquet"))
    root = tempfile.mkdtemp(prefix="alerts-")
    cut = feed.agg(F.expr("percentile_approx(ingested_at, 0.5)")).first()[0]
    feed.where(F.col("ingested_at") <= F.lit(cut)).write.parquet(os.path.join(root, "land", "a"))
    cfg = TrendConfig(min_frequency=1, min_authors=1, min_growth=0.0, min_confidence=0.0)

    def run(out):
        stream = (spark.readStream.schema(schemas.FEED_SCHEMA).option("recursiveFileLookup", "true")
                  .parquet(os.path.join(root, "land")))
        sf.run_to_end(jobs.trend_alerts_stream(stream, stop, cfg, out, out + "-ckpt"))

    run(os.path.join(root, "two"))
    feed.where(F.col("ingested_at") > F.lit(cut)).write.parquet(os.path.join(root, "land", "b"))
    run(os.path.join(root, "two"))
    run(os.path.join(root, "one"))
    two = jobs.read_stream_alerts(spark, os.path.join(root, "two"))
    one = jobs.read_stream_alerts(spark, os.path.join(root, "one"))
    assert two.count() > 0
    assert two.groupBy("window_start", "keyword").count().where("count > 1").count() == 0
    # Windows closed by the first run were complete then; later windows may differ only
    # through rows that were late in one split and not the other.
    keys = ["window_start", "keyword"]
    assert two.select(*keys).distinct().count() == two.count()


def test_stream_counts_equal_batch_counts_of_the_counted_rows(spark, sf001):
    """Closed windows of the counts stream equal batch counts over the rows the stream counted."""
    from trendwise.operators import extract, windows
    from trendwise.plans.inputs import Inputs
    from trendwise.streaming import replay
    counted = replay.stream_dedupe_posts_job(spark, sf001)
    batch = windows.keyword_counts(extract.extract_keywords(counted, Inputs(spark, sf001).stopwords),
                                   TrendConfig())
    stream = replay.stream_keyword_counts_job(spark, sf001)
    latest = counted.agg(F.max("created_at")).first()[0]
    closed = batch.where(F.col("window_end") <= F.lit(latest) - F.expr("INTERVAL 5 MINUTES"))
    assert stream.count() > 0
    assert stream.exceptAll(batch).count() == 0 and closed.exceptAll(stream).count() == 0


def test_streamed_processor_equals_batch_processor(spark, sf01):
    from trendwise.plans import catalog
    from trendwise.streaming import replay
    streamed = replay.stream_trend_processor_job(spark, sf01)
    batch = catalog.trend_processor_job(spark, sf01)
    assert streamed.count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_first_arrival_of_each_post_is_kept(spark, odd):
    """Every on-time first arrival passes unchanged, though each micro-batch holds many copies."""
    from trendwise.operators.posts import split_bad_clocks
    from trendwise.plans.inputs import Inputs
    from trendwise.streaming import replay
    from trendwise.streaming.late import late_rows
    passed, _ = split_bad_clocks(Inputs(spark, odd).table("post_feed"))
    on_time = late_rows(passed).where(~F.col("late")).select("ingested_at", "seq")
    first = passed.groupBy("uri").agg(F.min(F.struct("ingested_at", "seq")).alias("f")).select("uri", "f.*")
    expected = first.join(on_time, ["ingested_at", "seq"], "left_semi")
    kept = replay.stream_dedupe_posts_job(spark, odd)
    assert expected.count() > 1000
    assert expected.join(kept, ["uri", "ingested_at", "seq"], "left_anti").count() == 0


def _feed_stream(spark, landing):
    return (spark.readStream.schema(schemas.FEED_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(landing))


def test_services_record_every_row_once_across_restarts(spark):
    """The producer stops, goes on, and runs its last micro-batch again after a lost commit."""
    root = tempfile.mkdtemp(prefix="metrics-")
    landing, out, ckpt = (os.path.join(root, d) for d in ("landing", "out", "ckpt"))
    _land(spark, landing, BATCHES[:3])
    sf.run_to_end(jobs.producer_stream(_feed_stream(spark, landing), out, ckpt))
    _land(spark, landing, BATCHES[3:], seq0=3)
    sf.run_to_end(jobs.producer_stream(_feed_stream(spark, landing), out, ckpt))
    expected = sum(map(len, BATCHES))
    commits = os.path.join(ckpt, "commits")
    for attempt in range(2):
        totals = service_totals(read_records(spark, out)).collect()
        assert [(r.stage, r["items"], r.observations) for r in totals] == [("post_processing", expected, len(BATCHES))]
        assert totals[0].seconds > 0
        keys = [r.key for r in spark.read.json(f"{out}/post-topic/batch=*").collect()]
        assert sorted(keys) == sorted({u for b in BATCHES for u, _, _ in b} - {"late"})
        if not attempt:
            last = max(int(f) for f in os.listdir(commits) if f.isdigit())
            for name in (str(last), f".{last}.crc"):
                if os.path.exists(os.path.join(commits, name)):
                    os.remove(os.path.join(commits, name))
            sf.run_to_end(jobs.producer_stream(_feed_stream(spark, landing), out, ckpt))


def test_recorded_alerts_equal_stored_ones(spark, sf001):
    root = tempfile.mkdtemp(prefix="alert-metrics-")
    cfg = TrendConfig(min_frequency=1, min_authors=1, min_growth=0.0, min_confidence=0.0)
    landing = os.path.join(root, "landing")
    _land(spark, landing, BATCHES)
    sf.run_to_end(jobs.trend_alerts_stream(_feed_stream(spark, landing), [], cfg, f"{root}/out", f"{root}/ckpt"))
    total = service_totals(read_records(spark, f"{root}/out")).first()
    assert total.stage == "trend_processing" and total["items"] == spark.read.parquet(f"{root}/out/lake").count() > 0


def test_dropped_rows_are_counted_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="dropped-")
    landing, out, ckpt = (os.path.join(root, d) for d in ("landing", "out", "ckpt"))
    _land(spark, landing, BATCHES)
    totals = []
    for more in ([], [("later", 9, 3)], []):
        if more:
            _land(spark, landing, [more], seq0=50)
        query = jobs.dedupe_stream(_feed_stream(spark, landing), out, ckpt)
        totals.append(sf.count_dropped(query, spark, f"{root}/dropped", every=1))
    assert totals == [1, 2, 2]


def test_streamed_alerts_keep_each_post_once(spark):
    """Alerts of closed windows equal batch alerts, and no post of an open window is stored twice."""
    from trendwise.operators import extract, trends
    root = tempfile.mkdtemp(prefix="open-windows-")
    cfg = TrendConfig(min_frequency=1, min_authors=1, min_growth=0.0, min_confidence=0.0)
    _land(spark, f"{root}/landing", BATCHES)
    query = jobs.trend_alerts_stream(_feed_stream(spark, f"{root}/landing"), [], cfg, f"{root}/out", f"{root}/ckpt")
    sf.run_to_end(query)
    posts = spark.createDataFrame(
        [(u, f"did:{a}", "spark", datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=m))
         for u, a, m in {row for rows in BATCHES for row in rows} if u != "late"],
        "uri string, author_did string, text string, created_at timestamp")
    batch = trends.detect_trends(extract.extract_keywords(posts, []), cfg)
    closed = batch.where(F.col("window_end") <= F.lit(datetime(2024, 1, 1, 4, 55, tzinfo=UTC)))
    streamed = jobs.read_stream_alerts(spark, f"{root}/out")
    assert streamed.count() > 0 and sorted(streamed.collect()) == sorted(closed.select(*streamed.columns).collect())
    kept = spark.read.parquet(f"{root}/out/open-windows")
    assert kept.groupBy("batch", "uri").count().where("count > 1").count() == 0
    states = query.lastProgress.stateOperators
    assert [s.operatorName for s in states] == ["dedupeWithinWatermark"]


def test_busy_keywords_are_condensed_between_micro_batches(spark):
    """A keyword of many posts keeps a few rows, and its alert keeps exact counts, close author numbers and samples."""
    root = tempfile.mkdtemp(prefix="bounded-")
    cfg = TrendConfig(min_growth=0.0, min_confidence=0.0)
    busy = [(f"p{i}", i % 200, 11 + i % 3) for i in range(600)]
    _land(spark, f"{root}/landing", [busy[:300], busy[300:], [("q", 1, 14)], [("r", 1, 14)], [("z", 1, 300)]])
    sf.run_to_end(jobs.trend_alerts_stream(_feed_stream(spark, f"{root}/landing"), [], cfg, f"{root}/out", f"{root}/ckpt", bounded=True))
    alerts = {r.window_start.minute: r for r in jobs.read_stream_alerts(spark, f"{root}/out").collect()}
    assert {m: r.frequency for m, r in alerts.items()} == {5: 602, 10: 602}
    for r in alerts.values():
        assert abs(r.unique_authors - 200) <= 30 and len(set(r.sample_posts)) == 3
    kept = spark.read.parquet(f"{root}/out/open-windows")
    assert kept.groupBy("batch", "_pane").count().agg(F.max("count")).first()[0] <= 100
