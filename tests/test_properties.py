"""Properties on generated feeds: brute-force window counts, rank laws, partition independence."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendwise import schemas
from trendwise.config import TrendConfig
from trendwise.operators import extract, posts, quality, trends, windows

UTC = timezone.utc
BASE = datetime(2024, 1, 1, tzinfo=UTC)
WORDS = ["alpha", "Alpha", "beta", "gamma", "the", "delta", "#beta", "x1", "ÉTÉ", "été"]

post = st.tuples(st.integers(0, 5),                       # author
                 st.integers(0, 3 * 3600 * 10) ,          # tenths of a second after BASE
                 st.lists(st.sampled_from(WORDS), min_size=0, max_size=6))
feeds = st.lists(post, min_size=1, max_size=25)


def _frame(spark, feed):
    rows = []
    for i, (author, tenths, words) in enumerate(feed):
        ts = BASE + timedelta(milliseconds=100 * tenths)
        rows.append((f"p{i}", f"a{author}", " ".join(words), ts, None, None, None, None, i, ts))
    return spark.createDataFrame(rows, schemas.FEED_SCHEMA)


def _brute_counts(feed, stop, size_s=600, slide_s=300):
    """Window counts by direct enumeration of each occurrence's windows."""
    counts, authors = defaultdict(int), defaultdict(set)
    for i, (author, tenths, words) in enumerate(feed):
        t = tenths / 10
        for w in words:
            tok = w.lstrip("#")
            if len(tok) < 3 or not any(c.isalpha() for c in tok) or tok.lower() in stop:
                continue
            first = int(t // slide_s) * slide_s
            start = first
            while start > t - size_s:
                counts[(start, tok.lower())] += 1
                authors[(start, tok.lower())].add(author)
                start -= slide_s
    return {k: (v, len(authors[k])) for k, v in counts.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(feeds)
def test_window_counts_equal_brute_force(spark, feed):
    stop = ["the"]
    occ = extract.extract_keywords(posts.dedupe_posts(_frame(spark, feed)), stop)
    got = {(int((r.window_start - BASE).total_seconds()) if r.window_start.tzinfo
            else int((r.window_start.replace(tzinfo=UTC) - BASE).total_seconds()),
            r.normalized_keyword): (r["count"], r.unique_authors)
           for r in windows.keyword_counts(occ, TrendConfig()).collect()}
    assert got == _brute_counts(feed, stop)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(feeds)
def test_alert_laws_and_partition_independence(spark, feed):
    cfg = TrendConfig(min_frequency=1, min_authors=1, min_growth=0.0, min_confidence=0.0, top_k=3)
    df = _frame(spark, feed)
    a = trends.detect_trends(extract.extract_keywords(posts.dedupe_posts(df), []), cfg)
    b = trends.detect_trends(
        extract.extract_keywords(posts.dedupe_posts(df.repartition(5, "author_did")), []), cfg)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert quality.validate_trend_alerts(a)[2].count() == 0
    assert a.where(F.col("unique_authors") > F.col("frequency")).count() == 0
    per_window = defaultdict(list)
    for r in a.collect():
        per_window[r.window_start].append(r["rank"])
        assert 1 <= len(r.sample_posts) <= 3
    for ranks in per_window.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 3


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(feeds)
def test_total_count_is_panes_times_occurrences(spark, feed):
    occ = extract.extract_keywords(posts.dedupe_posts(_frame(spark, feed)), [])
    total = windows.keyword_counts(occ, TrendConfig()).agg(F.sum("count")).first()[0] or 0
    assert total == 2 * occ.count()
