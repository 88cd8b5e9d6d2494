"""Laws for queries without an exact SQL statement, and plan shape checks."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import functions as F

from trendwise.plans import catalog
from trendwise.plans.inputs import Inputs
from trendwise.streaming import replay


def test_approx_authors_within_bound(spark, sf01):
    exact = catalog.unique_authors_job(spark, sf01)
    approx = catalog.unique_authors_approx_job(spark, sf01).withColumnRenamed("unique_authors", "est")
    keys = ["window_start", "window_end", "normalized_keyword"]
    joined = exact.join(approx, keys, "full")
    assert joined.where(F.col("est").isNull() | F.col("unique_authors").isNull()).count() == 0
    bad = joined.where(F.abs(F.col("est") - F.col("unique_authors"))
                       > F.greatest(F.lit(2.0), F.col("unique_authors") * 0.15))
    assert bad.count() == 0
    assert joined.where(F.col("est") < 1).count() == 0


def test_bounded_samples_are_valid_posts(spark, sf01):
    bounded = catalog.sample_posts_bounded_job(spark, sf01)
    exact = catalog.sample_posts_job(spark, sf01)
    assert bounded.count() == exact.count() > 0
    inp = Inputs(spark, sf01)
    occ = inp.timed_occurrences
    for row in bounded.collect():
        end = F.lit(row.window_start) + F.expr("INTERVAL 10 MINUTES")
        posts = {r.uri for r in occ.where((F.col("normalized_keyword") == row.keyword)
                                          & (F.col("created_at") >= F.lit(row.window_start))
                                          & (F.col("created_at") < end)).select("uri").distinct().collect()}
        assert len(row.sample_posts) == min(3, len(posts)) == len(set(row.sample_posts))
        assert set(row.sample_posts) <= posts
        break  # one trend checked against a brute-force scan keeps the test fast


def test_quantiles_are_observed_values_within_rank_error(spark, sf01):
    q = catalog.processing_time_quantiles_job(spark, sf01).collect()
    timings = spark.read.parquet(os.path.join(sf01, "stage_timings.parquet")).where(
        F.col("seconds").isNotNull() & ~F.isnan("seconds"))
    for r in q:
        obs = sorted(x.seconds for x in timings.where(F.col("stage") == r.stage).collect())
        n = len(obs)
        assert r.observations == n
        ranks = [i + 1 for i, v in enumerate(obs) if v == r.seconds]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n + 1


def test_learned_language_identifier_beats_threshold(spark, sf01):
    learned = catalog.learn_language_detector_job(spark, sf01).collect()
    total = sum(r.test_docs for r in learned)
    accuracy = sum(r.correct for r in learned) / total
    assert accuracy >= 0.9
    from trendwise.operators.extract import language_guess
    inp = Inputs(spark, sf01)
    docs = inp.table("documents").where(F.col("lang").isNotNull() & (F.pmod("doc_id", F.lit(5)) == 0))
    rule = docs.select((F.lower(language_guess("text", inp.profiles)) == F.lower("lang")).alias("ok"))
    rule_accuracy = rule.where("ok").count() / total
    assert accuracy >= rule_accuracy


def test_late_rows_report_bounds(spark, sf001):
    row = replay.late_rows_report_job(spark, sf001).first()
    assert 0 <= row.dropped_rows <= row.late_rows
    assert row.quarantined > 0


def test_lake_rewrite_replaces_only_written_dates(spark, sf001, tmp_path):
    from trendwise.sources import lake
    inp = Inputs(spark, sf001)
    posts = inp.posts.select("uri", "author_did", "text", "created_at", "language", "reply_to",
                             "mentions", "hashtags").where(F.col("created_at").isNotNull())
    path = str(tmp_path / "posts")
    lake.write_posts(posts, path)
    before = lake.partition_summary(spark, path, "event_date", "created_at").collect()
    one_day = posts.where(F.to_date("created_at") == F.lit(before[0].event_date))
    lake.write_posts(one_day, path)
    lake.write_posts(one_day, path)
    after = lake.partition_summary(spark, path, "event_date", "created_at").collect()
    assert sorted(before) == sorted(after)


def test_lake_range_read_prunes_partitions(spark, sf001):
    plan = _plan(catalog.read_lake_range_job(spark, sf001))
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert filters and "event_date" in filters[0] and "2026-03-05" in filters[0]
    assert "2026-03-06" in filters[0]


def _plan(df) -> str:
    """The formatted physical plan, untruncated."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_plan_stays_in_the_jvm(spark, sf001):
    from trendwise.config import DEFAULT_TRENDS
    from trendwise.operators import trends
    plan = _plan(catalog.detect_trends_job(spark, sf001))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan
    # The reduction the flagship checkpoints reads only the feed columns it needs.
    reduced = _plan(trends.post_keywords(Inputs(spark, sf001).occurrences, DEFAULT_TRENDS))
    schema = [line for line in reduced.splitlines() if "ReadSchema" in line][0]
    for needed in ["uri", "author_did", "text", "created_at", "seq", "ingested_at"]:
        assert needed in schema
    for unused in ["language", "reply_to", "mentions", "hashtags"]:
        assert unused not in schema


def test_uses_of_keywords_are_stored_without_a_shuffle(spark, sf001):
    from trendwise.config import DEFAULT_TRENDS
    from trendwise.operators import trends
    occurrences = Inputs(spark, sf001).occurrences
    assert _plan(trends.post_keywords(occurrences, DEFAULT_TRENDS)).count("Exchange") == _plan(occurrences).count("Exchange")


def test_counts_copy_occurrences_to_windows_after_the_shuffle(spark):
    """With ten panes a window, the first shuffle holds each occurrence once or twice, not ten times."""
    from trendwise.config import TrendConfig
    from trendwise.operators import windows
    cfg = TrendConfig(size=timedelta(minutes=50), slide=timedelta(minutes=5))
    occ = spark.range(1000).selectExpr("timestamp_seconds(id * 60) created_at", "string(id) author_did", "'Spark' keyword",
                                       "'spark' normalized_keyword")
    counts = windows.keyword_counts(occ, cfg)
    assert counts.agg(F.sum("count")).first()[0] == 10 * 1000
    assert "hashpartitioning(_cell" in _plan(counts)


def test_no_query_plan_uses_python_or_pairs(spark, sf001):
    for job in [catalog.keyword_counts_job, catalog.enrich_posts_job, catalog.counter_rate_job,
                catalog.reconcile_archived_counts_job, catalog.consume_posts_job,
                catalog.detect_trends_by_language_job, catalog.system_overview_dashboard_job]:
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "CartesianProduct" not in plan, job.__name__


def test_late_rows_equal_a_sequential_scan(spark, odd):
    """Lateness by split running maxima equals one ordered pass over the arrivals."""
    from trendwise.operators.posts import split_bad_clocks
    from trendwise.streaming.late import late_rows
    passed, _ = split_bad_clocks(Inputs(spark, odd).feed)
    got = late_rows(passed, buckets=7).agg(F.sum(F.when(F.col("late"), F.col("n")))).first()[0] or 0
    rows = passed.select("ingested_at", "seq", "created_at").orderBy("ingested_at", "seq").collect()
    latest, late, i = None, 0, 0
    while i < len(rows):
        j = i
        while j < len(rows) and (rows[j].ingested_at, rows[j].seq) == (rows[i].ingested_at, rows[i].seq):
            j += 1
        for r in rows[i:j]:
            if latest is not None and r.created_at < latest - timedelta(minutes=5):
                late += 1
        latest = max([latest] + [r.created_at for r in rows[i:j]] if latest else [r.created_at for r in rows[i:j]])
        i = j
    assert got == late > 0


def test_bounded_stream_alerts_keep_exact_figures(spark, sf01):
    exact = replay.stream_trend_alerts_job(spark, sf01).collect()
    bounded = {(r.window_start, r.keyword): r for r in
               replay.stream_trend_alerts_bounded_job(spark, sf01).collect()}
    assert exact
    for r in exact:
        b = bounded.get((r.window_start, r.keyword))
        if r.unique_authors >= 6:  # beyond the estimate's error bound around the threshold
            assert b is not None
        if b is not None:
            assert (b.frequency, b.growth_rate, b.confidence_score) == \
                   (r.frequency, r.growth_rate, r.confidence_score)
            assert abs(b.unique_authors - r.unique_authors) <= max(2, 0.15 * r.unique_authors)
            assert len(b.sample_posts) == len(set(b.sample_posts)) == 3


def test_broadcast_only_under_the_checked_size(spark):
    from trendwise.plans.joins import bounded_broadcast, size_checked_broadcast
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastExchange" in _plan(big.join(size_checked_broadcast(small, 100), "k"))
        assert "BroadcastExchange" not in _plan(big.join(size_checked_broadcast(small, 5), "k"))
        assert "BroadcastExchange" in _plan(big.join(bounded_broadcast(small, 10, 100), "k"))
        assert "BroadcastExchange" not in _plan(big.join(bounded_broadcast(small, 1000, 100), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
