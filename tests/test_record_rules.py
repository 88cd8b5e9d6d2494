"""Hand-built rows for the record rules, window edges, scores, decoding and counters."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from trendwise import schemas
from trendwise.config import TrendConfig
from trendwise.operators import extract, metrics, posts, quality, trends, windows
from trendwise.sources import messages

UTC = timezone.utc


def t(h, m, s=0, us=0, day=1):
    return datetime(2024, 1, day, h, m, s, us, tzinfo=UTC)


def feed_rows(spark, rows):
    """Feed rows from (uri, author, created_at, text) tuples."""
    full = [(u, a, txt, ts, None, None, None, None, i, ts + timedelta(seconds=1) if ts else t(0, 0))
            for i, (u, a, ts, txt) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.FEED_SCHEMA)


def test_conform_defaults_lists_and_keeps_values(spark):
    df = spark.createDataFrame(
        [("u1", "a", "", None, None, None, None, ["x", "x"], 1, t(0, 0))], schemas.FEED_SCHEMA)
    row = posts.conform_posts(df).first()
    assert row.mentions == [] and row.hashtags == ["x", "x"]
    assert row.text == "" and row.language is None and row.created_at is None


def test_dedupe_prefers_least_time_then_author_with_nulls_last(spark):
    rows = [("u", "b", "x", t(0, 5), None, None, None, None, 2, t(1, 0)),
            ("u", "a", "y", t(0, 5), None, None, None, None, 3, t(1, 0)),
            ("u", "a", "z", None, None, None, None, None, 1, t(0, 0)),
            ("v", "a", None, t(0, 1), None, None, None, None, 4, t(0, 0)),
            ("v", "a", "w", t(0, 1), None, None, None, None, 5, t(0, 0))]
    out = {r.uri: r for r in posts.dedupe_posts(spark.createDataFrame(rows, schemas.FEED_SCHEMA)).collect()}
    assert out["u"].text == "y" and out["v"].text == "w"


def test_bad_clocks(spark):
    rows = [("a", "x", "t", None, None, None, None, None, 1, t(1, 0)),
            ("b", "x", "t", t(1, 6), None, None, None, None, 2, t(1, 0)),
            ("c", "x", "t", t(1, 5), None, None, None, None, 3, t(1, 0)),
            ("d", "x", "t", datetime(1970, 1, 1, tzinfo=UTC), None, None, None, None, 4, t(1, 0))]
    q = {r.uri: r.reason for r in posts.quarantine_bad_clocks(
        spark.createDataFrame(rows, schemas.FEED_SCHEMA)).collect()}
    assert q == {"a": "null_time", "b": "future_time"}


COUNT_CASES = [
    (dict(count=0), None), (dict(count=-1), "K1"), (dict(count=None), "K1"),
    (dict(unique_authors=0), None), (dict(unique_authors=-1), "K2"),
    (dict(window_end=t(0, 0)), "K3"), (dict(window_start=t(0, 20)), "K3"),
    (dict(normalized_keyword=""), "K4"), (dict(normalized_keyword=None), "K4"),
    (dict(normalized_keyword=" "), None), (dict(unique_authors=50), None),
]


@pytest.mark.parametrize("change,rule", COUNT_CASES)
def test_count_rules(spark, change, rule):
    row = dict(keyword="k", count=3, window_start=t(0, 0), window_end=t(0, 10),
               unique_authors=2, normalized_keyword="k")
    row.update(change)
    df = spark.createDataFrame([tuple(row[c] for c in schemas.COUNT_COLUMNS)], schemas.COUNT_SCHEMA)
    assert quality.validate_keyword_counts(df)[0].first().violation == rule


ALERT_CASES = [
    (dict(frequency=0), None), (dict(frequency=-1), "T1"), (dict(frequency=None), "T1"),
    (dict(confidence_score=0.0), None), (dict(confidence_score=1.0), None),
    (dict(confidence_score=-0.01), "T2"), (dict(confidence_score=1.01), "T2"),
    (dict(confidence_score=float("nan")), "T2"), (dict(unique_authors=-1), "T3"),
    (dict(unique_authors=99), None), (dict(rank=0), "T4"), (dict(window_end=t(0, 0)), "T5"),
    (dict(frequency=-1, rank=0), "T1"), (dict(growth_rate=-100.0), None),
    (dict(growth_rate=float("nan")), None), (dict(keyword=""), None), (dict(sample_posts=None), None),
]


@pytest.mark.parametrize("change,rule", ALERT_CASES)
def test_alert_rules(spark, change, rule):
    row = dict(keyword="k", frequency=5, growth_rate=80.0, confidence_score=0.9,
               window_start=t(0, 0), window_end=t(0, 10), sample_posts=["p"], unique_authors=3, rank=1)
    row.update(change)
    df = spark.createDataFrame([tuple(row[c] for c in schemas.ALERT_COLUMNS)], schemas.ALERT_SCHEMA)
    tagged, valid, rejects = quality.validate_trend_alerts(df)
    assert tagged.first().violation == rule
    assert valid.count() + rejects.count() == 1


def test_raise_mode_fails_the_job(spark):
    row = ("k", -1, t(0, 0), t(0, 10), 1, "k")
    df = spark.createDataFrame([row], schemas.COUNT_SCHEMA)
    with pytest.raises(Exception, match="K1"):
        quality.validate_keyword_counts(df, on_error="raise")[0].collect()


# Five made-up posts for the window example: 10-minute windows sliding by 5.
WINDOW_POSTS = [("p1", "a1", t(0, 1), "Spark rocks"), ("p2", "a1", t(0, 10), "spark SPARK"),
                ("p3", "a2", t(0, 12), "#Spark news"), ("p4", "a3", t(0, 19, 59, 999999), "spark"),
                ("p5", "a3", t(0, 20), "spark")]
EXPECTED_SPARK = {  # window start -> (count, authors, previous, growth, confidence)
    datetime(2023, 12, 31, 23, 55): (1, 1, 0, 100.0, 0.5),
    datetime(2024, 1, 1, 0, 0): (1, 1, 0, 100.0, 0.5),
    datetime(2024, 1, 1, 0, 5): (3, 2, 1, 200.0, 0.5),
    datetime(2024, 1, 1, 0, 10): (4, 3, 1, 300.0, 9 / 14),
    datetime(2024, 1, 1, 0, 15): (2, 1, 3, -100 / 3, 0.0),
    datetime(2024, 1, 1, 0, 20): (1, 1, 4, -75.0, 0.0),
}


def _naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def test_hand_computed_windows(spark):
    cfg = TrendConfig()
    occ = extract.extract_keywords(posts.dedupe_posts(feed_rows(spark, WINDOW_POSTS)), [])
    counts = {_naive(r.window_start): r for r in windows.keyword_counts(occ, cfg)
              .where("normalized_keyword = 'spark'").collect()}
    scored = {_naive(r.window_start): r for r in trends.scored(occ, cfg)
              .where("normalized_keyword = 'spark'").collect()}
    assert set(counts) == set(EXPECTED_SPARK) == set(scored)
    for ws, (c, a, p, g, conf) in EXPECTED_SPARK.items():
        assert (counts[ws]["count"], counts[ws].unique_authors) == (c, a)
        assert scored[ws].previous_count == p
        assert math.isclose(scored[ws].growth_rate, g) and math.isclose(scored[ws].confidence_score, conf)
    assert counts[datetime(2024, 1, 1, 0, 10)].keyword == "SPARK"


def test_hand_computed_ranking_and_samples(spark):
    cfg = TrendConfig(min_frequency=0, min_authors=0, min_growth=-1e9, min_confidence=0.0)
    occ = extract.extract_keywords(posts.dedupe_posts(feed_rows(spark, WINDOW_POSTS)), [])
    alerts = trends.detect_trends(occ, cfg).where(F.col("window_start") == F.lit(t(0, 10)))
    rows = {r.keyword: r for r in alerts.collect()}
    assert rows["spark"].rank == 1 and rows["news"].rank == 2
    assert rows["spark"].sample_posts == ["p2", "p3", "p4"]


def test_phrases_of_one_word_equal_keywords(spark, sf001):
    from trendwise.plans.inputs import Inputs
    inp = Inputs(spark, sf001)
    one = extract.extract_phrases(inp.posts, inp.stopwords, 1)
    assert one.exceptAll(inp.occurrences).count() == 0 and inp.occurrences.exceptAll(one).count() == 0


def test_text_rules(spark):
    # Made-up post text exercising tags, mentions, URLs and white space.
    text = "#Go\t#go #Go x#no @Alice.example. http://a.b/#x mail@x.org #ünï_1​#zw"
    df = spark.createDataFrame([("u", text)], "uri string, text string")
    row = df.select(extract.hashtags_of("text").alias("h"),
                    extract.mention_handles_of("text").alias("m"),
                    extract.tokens_of("text").alias("t")).first()
    assert row.h == ["Go", "go", "ünï_1"]
    assert row.m == ["alice.example"]
    assert "mail" not in row.t and "x" not in row.t[:3] and row.t[0] == "Go"


def test_mentions_resolve_through_current_holder(spark):
    handles = spark.createDataFrame(
        [("Bob.example ", "did:old", t(0, 0)), ("bob.example", "did:new", t(1, 0)),
         ("carl.example", "did:c", t(0, 0))], schemas.HANDLE_SCHEMA)
    lookup = {r.handle: r.did for r in extract.current_handles(handles).collect()}
    assert lookup == {"bob.example": "did:new", "carl.example": "did:c"}
    ps = spark.createDataFrame([("u1", "hi @BOB.example and @nobody.example", ["did:z"]),
                                ("u2", None, None)], "uri string, text string, mentions array<string>")
    out = {r.uri: r.mentions for r in extract.extract_mentions(ps, handles).collect()}
    assert out == {"u1": ["did:new", "did:z"], "u2": []}


def test_language_guess_ties_and_case(spark):
    profiles = {"de": ["und", "der"], "en": ["the", "and"], "fr": ["les", "et"]}
    df = spark.createDataFrame([("1", "THE and And the", None), ("2", "und the", None),
                                ("3", "nothing here", None), ("4", None, None), ("5", "les", "pt-BR")],
                               "uri string, text string, language string")
    out = {r.uri: r.language for r in extract.detect_language(df, profiles).collect()}
    assert out == {"1": "en", "2": "de", "3": None, "4": None, "5": "pt-BR"}


def test_normal_form(spark):
    df = spark.createDataFrame([(" #Foo\t Bar ",), ("#",), ("  ",), ("ÉCOLE",), ("##tag",), (" # tag ",), ("# #",), ("a #b",)], "keyword string")
    out = {r.keyword: r.normalized_keyword for r in extract.normalize_keywords(df).collect()}
    assert out == {" #Foo\t Bar ": "foo bar", "ÉCOLE": "école", "##tag": "tag", " # tag ": "tag", "a #b": "a #b"}


def _message(value, key=b"k", offset=0):
    return (key, value, "posts", 0, offset, t(0, 0), 0)


# Made-up message bodies, deliberately broken in the ways a topic can carry.
MESSAGE_CASES = [
    (None, "null_value"),
    (b"\xff\xfe{", "bad_encoding"),
    (b'{"uri": "a", "author_did": "d", "created_at": "2024-01-01T00:00:00Z"', "bad_json"),
    (b"[1, 2]", "bad_json"),
    (b"{}", "missing_field"),
    (b'{"uri": "a", "author_did": "d", "created_at": null}', "missing_field"),
    (b'{"uri": "a", "author_did": "d", "created_at": 1704067200}', "bad_type"),
    (b'{"uri": "a", "author_did": "d", "created_at": "2024-01-01T00:00:00Z", "mentions": "x"}', "bad_type"),
    (b'{"uri": "a", "author_did": "d", "created_at": "yesterday"}', "bad_time"),
    (b'{"uri": "a", "author_did": "d", "created_at": "2024-01-01T00:00:00"}', "bad_time"),
    (b'{"uri": "a", "author_did": "d", "created_at": "2024-01-01T00:00:00Z", "mentions": ["x", null]}', "bad_type"),
    (b'{"uri": "a", "author_did": "d", "created_at": "2024-01-01T00:00:00Z", "hashtags": [null]}', "bad_type"),
    (b'{"uri": "a", "author_did": "d", "created_at": "2024-01-01T02:00:00.5+02:00", "x": 1}', None),
    (b'{"uri": "a", "author_did": "d", "created_at": "2024-01-01T00:00:00.5Z", "x": {"y": 1, "y": 2}}', None),
]


@pytest.mark.parametrize("value,reason", MESSAGE_CASES)
def test_message_decoding(spark, value, reason):
    df = spark.createDataFrame([_message(value)], schemas.MESSAGE_SCHEMA)
    row = messages.decode_posts(df).first()
    assert row.reason == reason
    if reason is None:
        assert _naive(row.created_at) == datetime(2024, 1, 1, 0, 0, 0, 500000)
        assert row.mentions == [] and row.text is None


@pytest.mark.parametrize("written", ["2024-01-01T00:00Z", "2024-01-01T02:00:00+0200", "2023-12-31T22:00-02"])
def test_message_times_without_seconds_or_colon(spark, written):
    body = f'{{"uri": "a", "author_did": "d", "created_at": "{written}"}}'
    row = messages.decode_posts(spark.createDataFrame([_message(body.encode())], schemas.MESSAGE_SCHEMA)).first()
    assert row.reason is None and _naive(row.created_at) == datetime(2024, 1, 1)


def test_published_posts_parse_back_exactly(spark):
    # Made-up posts with awkward text and microsecond times.
    rows = [("u1", "a", "tab\there \"q\" ünï 😀\u0000", t(0, 0, 0, 1), None, None, [], ["x"]),
            ("u2", "b", None, t(23, 59, 59, 999999), "en", "u1", ["d"], [])]
    df = spark.createDataFrame(rows, schemas.POST_SCHEMA)
    back = messages.consume_posts(messages.as_messages(messages.publish_posts(df)))
    assert back.select(*schemas.POST_COLUMNS).exceptAll(df).count() == 0
    assert back.count() == 2


def test_counter_reset_rates(spark):
    samples = spark.createDataFrame(
        [(t(0, 0, s), "x_total", "j", "i", v) for s, v in [(0, 10.0), (15, 25.0), (30, 5.0), (45, 20.0)]],
        schemas.METRIC_SCHEMA)
    rates = [r.rate for r in metrics.counter_rate(samples).orderBy("ts").collect()]
    assert rates[0] is None
    assert [round(x, 6) for x in rates[1:]] == [1.0, round(20 / 30, 6), round(35 / 45, 6)]


def test_counter_rate_across_hour_boundary(spark):
    base = datetime(2024, 1, 1, 0, 58, tzinfo=UTC)
    samples = spark.createDataFrame(
        [(base + timedelta(seconds=30 * i), "x_total", "j", "i", float(10 * i)) for i in range(8)],
        schemas.METRIC_SCHEMA)
    rates = [r.rate for r in metrics.counter_rate(samples).orderBy("ts").collect()]
    assert rates[0] is None and all(math.isclose(r, 1 / 3) for r in rates[1:])


def test_histogram_is_cumulative(spark, sf001):
    from trendwise.plans.catalog import processing_time_histogram_job
    rows = processing_time_histogram_job(spark, sf001).orderBy("stage", "le").collect()
    by_stage = {}
    for r in rows:
        by_stage.setdefault(r.stage, []).append(r)
    for rs in by_stage.values():
        counts = [r.cumulative_count for r in rs]
        assert counts == sorted(counts) and counts[-1] == rs[-1].total_count


def test_quarantine_split_and_conform_keep_every_row(spark, odd):
    from trendwise.plans.inputs import Inputs
    feed = Inputs(spark, odd).feed
    passed, quarantined = posts.split_bad_clocks(feed)
    both = passed.unionByName(quarantined.drop("reason"))
    assert both.exceptAll(feed).count() == 0 and feed.exceptAll(both).count() == 0
    conformed = posts.conform_posts(feed)
    assert conformed.count() == feed.count()
    assert conformed.where(F.col("mentions").isNull() | F.col("hashtags").isNull()).count() == 0


def test_dedupe_ignores_input_order_and_partitioning(spark, odd):
    from trendwise.plans.inputs import Inputs
    feed = Inputs(spark, odd).feed
    a = posts.dedupe_posts(feed)
    b = posts.dedupe_posts(feed.repartition(7, "seq").sortWithinPartitions(F.col("ingested_at").desc()))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == feed.select("uri").distinct().count()


def test_reconciling_windows_of_any_length(spark):
    """A window of centuries is counted like one of minutes."""
    from trendwise.operators.quality import reconcile_counts
    occ = spark.sql("""select 'a' normalized_keyword, concat('d', id % 3) author_did,
                       timestamp'2024-01-01' + make_dt_interval(0, id) created_at from range(100)""")
    archive = spark.sql("""select 'a' keyword, 0L count, timestamp(s) window_start, timestamp(e) window_end, 0L unique_authors,
                           'a' normalized_keyword from values ('1000-01-01', '9000-01-01'), ('2024-01-01', '2024-01-01 00:10:00'),
                           ('2024-01-01 10:00:00', '2024-01-04'), ('2024-01-02', '2030-01-01') as w(s, e)""")
    found = reconcile_counts(archive, occ).orderBy("window_start", "window_end").collect()
    assert [(r.recomputed_count, r.recomputed_authors) for r in found] == [(100, 3), (1, 1), (62, 3), (76, 3)]
    assert reconcile_counts(archive.limit(0), occ).count() == 0


def test_late_rows_of_one_arrival_time(spark):
    """Rows that all landed at one time are still judged in the order of seq."""
    from trendwise.streaming.late import late_rows
    minutes = [(i * 37) % 90 + i // 10 for i in range(400)]
    feed = spark.createDataFrame([(t(0, 0), i, t(0, 0) + timedelta(minutes=m)) for i, m in enumerate(minutes)],
                                 "ingested_at timestamp, seq long, created_at timestamp")
    late = {r.seq for r in late_rows(feed, buckets=8).where("late").collect()}
    assert late == {i for i, m in enumerate(minutes) if i and m < max(minutes[:i]) - 5}
