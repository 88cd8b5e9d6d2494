"""Conversations, topics, episodes, outages and forecasts against direct computations.

All rows are made up for these tests unless a test reads the landed tables.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from trendwise.config import TrendConfig, utc
from trendwise.operators import forecast, graph, series, threads, topics, trends
from trendwise.plans import catalog, insights
from trendwise.plans.inputs import Inputs

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def walk(parents, node):
    """Root and distance found by going from parent to parent; a circle ends at its least node."""
    seen = [node]
    while seen[-1] in parents and parents[seen[-1]] not in seen:
        seen.append(parents[seen[-1]])
    if seen[-1] not in parents:
        return seen[-1], len(seen) - 1
    root = min(seen[seen.index(parents[seen[-1]]):])
    return root, seen.index(root)


def test_roots_equal_a_walk_through_chains_and_cycles(spark):
    rng = random.Random(1)
    parents = {f"n{i}": f"n{rng.randrange(400)}" for i in range(300)}
    parents |= {f"c{i}": f"c{i + 1}" for i in range(700)}                              # ends at a missing node
    parents |= {f"r{i}": f"r{(i + 1) % 90}" for i in range(90)} | {f"t{i}": f"r{i % 90}" for i in range(200)}
    parents |= {"self": "self", "to-self": "self"}
    found = graph.roots(spark.createDataFrame(list(parents.items()), "node string, parent string")).collect()
    assert len(found) == len(parents)
    assert {r.node: (r.root, r.steps) for r in found} == {n: walk(parents, n) for n in parents}


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    store = graph.Steps.store
    monkeypatch.setattr(graph.Steps, "store", lambda self, df: rounds.append(1) or store(self, df))
    chain = spark.range(10_000).select(F.col("id").alias("node"), (F.col("id") + 1).alias("parent"))
    found = graph.roots(chain).agg(F.min("root"), F.max("root"), F.max("steps"), F.count("*")).first()
    assert tuple(found) == (10_000, 10_000, 10_000, 10_000) and len(rounds) <= 16


def test_threads_sum_up_their_posts(spark):
    rows = [("a", "x", None, None), ("b", "y", 1, "a"), ("c", "y", 2, "b"), ("d", None, None, "gone"), ("e", "z", 3, ""),
            ("p", "x", 5, "q"), ("q", "y", 4, "p"), ("s", "x", None, "p")]
    posts = spark.createDataFrame([(u, d, START + timedelta(hours=h) if h else None, r) for u, d, h, r in rows],
                                  "uri string, author_did string, created_at timestamp, reply_to string")
    found = {r.root_uri: (r.root_found, r.posts, r.unique_authors, r.depth) for r in threads.conversation_threads(posts).collect()}
    assert found == {"a": (True, 3, 2, 2), "gone": (False, 1, 0, 1), "e": (True, 1, 1, 0), "p": (True, 3, 2, 1)}
    assert threads.conversation_threads(posts.limit(0)).count() == 0


def test_threads_hold_every_post_once(spark, odd):
    posts = catalog.dedupe_posts_job(spark, odd)
    found = insights.conversation_threads_job(spark, odd)
    assert found.agg(F.sum("posts")).first()[0] == posts.count()
    parents = {r.uri: r.reply_to for r in posts.collect() if r.reply_to}
    expected = {}
    for r in posts.collect():
        root, depth = walk(parents, r.uri)
        expected[root] = max(expected.get(root, 0), depth)
    assert {r.root_uri: r.depth for r in found.collect()} == expected


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 500)]
    least = {n: n for link in links for n in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = graph.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == least and len(found) == len(least)


def test_topics_equal_brute_force(spark, sf001):
    cfg = insights.DAILY_TRENDS.with_(min_confidence=0.3, min_growth=10.0, min_frequency=3)
    occurrences = Inputs(spark, sf001).occurrences
    used = trends.post_keywords(occurrences, cfg)
    rising = trends.trend_candidates(used, cfg).collect()
    posts = {}
    for r in used.collect():
        for w in range(r._pane - cfg.panes + 1, r._pane + 1):
            posts.setdefault((w, r.normalized_keyword), {})[r.uri] = r.author_did
    expected = set()
    for w in {r._w for r in rising}:
        order = [r.normalized_keyword for r in sorted((r for r in rising if r._w == w), key=lambda r: (
            -r.confidence_score, -r.growth_rate, -r["count"], r.normalized_keyword))]
        group = {k: {k} for k in order}
        for a in order:
            for b in order:
                one, other = posts[w, a].keys(), posts[w, b].keys()
                if a < b and 5 * len(one & other) >= len(one | other) and group[a] is not group[b]:
                    group[a] |= group[b]
                    for k in group[b]:
                        group[k] = group[a]
        leaders = [k for i, k in enumerate(order) if not group[k] & set(order[:i])]
        for rank, k in enumerate(leaders[:cfg.top_k], 1):
            keywords = tuple(x for x in order if x in group[k])
            reach = {u: d for x in keywords for u, d in posts[w, x].items()}
            expected.add((w, rank, k, keywords, len(reach), len(set(reach.values()))))
    found = topics.trending_topics(occurrences, cfg).collect()
    slide = cfg.slide.total_seconds()
    got = {(int(r.window_start.replace(tzinfo=timezone.utc).timestamp() // slide), r["rank"], r.topic, tuple(r["keywords"]), r.posts,
            r.unique_authors) for r in found}
    assert got == expected and len(found) == len(got) and any(len(k) > 1 for _, _, _, k, _, _ in got)


def test_the_leading_topic_starts_with_the_leading_keyword(spark, sf01):
    leaders = catalog.detect_trends_daily_job(spark, sf01).where("rank = 1").select("window_start", "keyword")
    found = insights.trending_topics_job(spark, sf01).cache()
    assert sorted(leaders.collect()) == sorted(found.where("rank = 1").select("window_start", "topic").collect())
    words = found.select("window_start", F.explode("keywords"))
    assert words.count() == words.distinct().count() > 0


def test_episodes_and_outages_span_many_cells(spark):
    rng = random.Random(7)
    rows = []
    for word in "abc":
        for _ in range(80):
            start = START + timedelta(minutes=5 * rng.randrange(2000))
            rows.append((word, start, start + timedelta(minutes=rng.choice([5, 10, 60, 3000])), rng.randrange(9), rng.randrange(1, 9)))
    alerts = spark.createDataFrame(rows + rows[:20], "keyword string, window_start timestamp, window_end timestamp, frequency long, rank long")
    found = {width: sorted(series.trend_episodes(alerts, width).collect()) for width in (timedelta(minutes=30), timedelta(days=9999))}
    assert found[timedelta(minutes=30)] == found[timedelta(days=9999)]
    for word in "abc":
        spans = sorted((s, e) for w, s, e, *_ in set(rows) if w == word)
        merged = [list(spans[0])]
        for s, e in spans:
            merged.append([s, e]) if s > merged[-1][1] else merged[-1].__setitem__(1, max(e, merged[-1][1]))
        got = [(r.started_at, r.ended_at) for r in found[timedelta(minutes=30)] if r.keyword == word]
        assert got == [tuple(t.replace(tzinfo=None) for t in m) for m in merged]
    up = spark.createDataFrame([("j", "i", START + timedelta(minutes=m), float(m < 7 or m in (9, 3000))) for m in range(5, 3100)],
                               "job string, instance string, ts timestamp, value double")
    outages = series.service_outages(up.unionByName(up.limit(3)), timedelta(minutes=10)).orderBy("down_at").collect()
    assert [(r.failed_scrapes, r.seconds) for r in outages] == [(2, 120.0), (2990, 2990 * 60.0), (99, None)]


def test_forecasts_beat_simple_guesses_and_use_the_past_only(spark, sf01):
    hourly = catalog.keyword_counts_tumbling_job(spark, sf01).select("window_start", "normalized_keyword", "unique_authors").cache()
    start, end = utc("2026-03-12T00:00:00Z"), utc("2026-03-16T00:00:00Z")
    model = forecast.train_author_forecast(hourly, utc("2026-03-02T00:00:00Z"), start)
    found = forecast.forecast_authors(model, hourly, start, end).cache()
    errors = {r.guess: r.rmse for r in forecast.forecast_errors(found).collect()}
    assert errors["forecast"] <= min(errors["last_hour"], errors["day_mean"])
    assert found.where("forecast < 0 or isnan(forecast) or forecast = double('infinity')").isEmpty()
    cut = start + timedelta(hours=30)
    earlier = hourly.where(F.col("window_start") < F.lit(cut))
    again = forecast.train_author_forecast(earlier, utc("2026-03-02T00:00:00Z"), start)
    before = [forecast.forecast_authors(m, h, cut, cut + timedelta(hours=1)).select("normalized_keyword", F.round("forecast", 9))
              for m, h in ((model, hourly), (again, earlier))]
    assert before[0].exceptAll(before[1]).isEmpty() and not before[1].isEmpty()
