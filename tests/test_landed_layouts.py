"""Tables stored as folders, filled archives and odd inputs."""

from __future__ import annotations

import time
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from trendwise.config import DEFAULT_TRENDS, utc
from trendwise.functions.text import tokens_of
from trendwise.operators.language_model import predict_language, train_language_model
from trendwise.plans import catalog
from trendwise.session import work_path
from trendwise.sources import lake
from trendwise.sources.tables import ingest_posts
from trendwise.streaming import replay


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def as_folders(spark, sf001):
    """The landed tables, each a folder of part files."""
    base = work_path(spark, "landed")
    for name in ("post_feed", "post_messages", "stopwords"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("job", [replay.stream_throughput_totals_job, replay.stream_consume_posts_job])
def test_streams_read_folders_like_files(spark, sf001, as_folders, job):
    expected = rows(job(spark, sf001))
    assert expected and rows(job(spark, as_folders)) == expected


def test_replacing_alerts_keeps_those_outside_the_range(spark):
    path = work_path(spark, "alerts")

    def alerts(*starts):
        made = [("w", 5, 60.0, 0.9, utc(s), utc(s) + timedelta(minutes=10), ["u"], 3, 1) for s in starts]
        return spark.createDataFrame(made, lake.schemas.ALERT_SCHEMA)

    lake.write_alerts(alerts("2026-03-02T05:00:00Z", "2026-03-02T13:00:00Z", "2026-03-03T01:00:00Z", "2026-03-04T01:00:00Z"), path)
    lake.replace_alerts(spark, alerts("2026-03-02T14:00:00Z"), path, utc("2026-03-02T12:00:00Z"), utc("2026-03-03T12:00:00Z"),
                        DEFAULT_TRENDS.size)
    left = [f"{r[0]:%dT%H}" for r in lake.read_lake(spark, path, "alerts").orderBy("window_start").select("window_start").collect()]
    assert left == ["02T05", "02T14", "04T01"]


def test_a_column_of_another_type_fails_the_load(spark, sf001):
    path = work_path(spark, "feed")
    spark.read.parquet(f"{sf001}/post_feed.parquet").withColumn("seq", F.col("seq").cast("int")).write.parquet(path)
    with pytest.raises(TypeError, match="seq"):
        ingest_posts(spark, path)


def test_long_runs_are_tokenised_in_linear_time(spark):
    texts = ["a" * 100_000, "x@" + "b" * 100_000, "see xhttps://a.b/c@d now", "go xhttp://q.r/s on", "a@b c"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    df.limit(0).select(tokens_of("text")).collect()
    began = time.monotonic()
    found = [r[0] for r in df.select(tokens_of("text")).collect()]
    assert time.monotonic() - began < 5
    assert found == [["a" * 100_000], [], ["see", "now"], ["go", "x", "on"], ["c"]]


def test_languages_unseen_in_training_are_predicted(spark):
    known = spark.createDataFrame([("the cat", "en"), ("le chat", "fr")] * 3, "text string, lang string")
    other = spark.createDataFrame([("el gato", "es"), ("the dog", "en")], "text string, lang string")
    assert predict_language(train_language_model(known), other).count() == 2


def test_validated_rows_add_up(spark, odd):
    stored = catalog.validate_keyword_counts_job(spark, odd)
    assert stored.count() == spark.read.parquet(f"{odd}/count_records.parquet").count()
    assert 0 < stored.where("violation is null").count() < stored.count()
