"""What jobs leave on disk, compute twice or hold in one task."""

from __future__ import annotations

import os
from bisect import bisect_left
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from trendwise import schemas
from trendwise.config import TrendConfig
from trendwise.plans.inputs import Inputs
from trendwise.session import shared_root
from trendwise.sources import lake
from trendwise.streaming import feed as sf, jobs
from trendwise.streaming.late import cuts_below
from trendwise.streaming.open_windows import POST_COLUMNS

START = datetime(2026, 3, 2)


def _feed(spark, path, posts=40):
    """A made-up feed in which one word rises, as a stream."""
    rows = [(f"u{i}", f"a{i}", "eclipse tonight", START + timedelta(minutes=i), None, None, [], [],
             i, START + timedelta(minutes=i, seconds=1)) for i in range(posts)]
    spark.createDataFrame(rows, schemas.FEED_SCHEMA).write.parquet(path)
    return sf.read_feed_stream(spark, path)


def _folders(spark, name):
    return {f for f in os.listdir(shared_root(spark).removeprefix("file:")) if f.startswith(name)}


def test_alert_stream_leaves_no_intermediate_tables(spark, tmp_path):
    Inputs(spark, "")
    before = _folders(spark, "keyword-uses")
    cfg = TrendConfig(min_frequency=1, min_authors=1, min_growth=0.0, min_confidence=0.0)
    sf.run_to_end(jobs.trend_alerts_stream(_feed(spark, f"{tmp_path}/feed"), [], cfg, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
    assert jobs.read_stream_alerts(spark, f"{tmp_path}/out").count() > 0
    assert _folders(spark, "keyword-uses") == before


def test_stream_state_has_bounded_partitions(spark, tmp_path):
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "70")
    try:
        sf.run_to_end(jobs.dedupe_stream(_feed(spark, f"{tmp_path}/feed"), f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "70"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", configured)
    assert len([p for p in os.listdir(f"{tmp_path}/checkpoint/state/0") if p.isdigit()]) == 64


def test_lake_rows_are_computed_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(i):
        seen.add(1)
        return i, START + timedelta(hours=i)

    rows = spark.sparkContext.parallelize(range(100), 4).map(counted).toDF("id long, at timestamp")
    lake.write_lake(rows, f"{tmp_path}/lake", "at", "day")
    assert spark.read.parquet(f"{tmp_path}/lake").count() == 100
    assert seen.value == 100


def test_cuts_below_counts_like_a_search(spark):
    cuts = [3 * i for i in range(1000)]
    values = [-1, 0, 1, 92, 93, 94, 95, 96, 97, 2996, 2997, 2998, 10_000]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    found = rows.select("v", cuts_below(F.col("v"), cuts).alias("n"), cuts_below(F.col("v"), None).alias("none")).collect()
    assert {r.v: r.n for r in found} == {v: bisect_left(cuts, v) for v in values}
    assert {r.none for r in found} == {0}


def test_small_partitions_bound_the_memory_of_keyword_rows(spark):
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    Inputs(spark, "")
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"


def test_large_shuffles_get_more_partitions_than_configured(spark):
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        Inputs(spark, "")
        noise = spark.range(0, 1_000_000, 1, 4).select("id", F.sha2(F.col("id").cast("string"), 512).alias("noise"))
        dealt = noise.repartition("id").select(F.spark_partition_id().alias("p"), "noise")
        sizes = [r["count"] for r in dealt.groupBy("p").count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", configured)
    assert sum(sizes) == 1_000_000
    assert len(sizes) > 2


def test_keywords_and_phrases_share_one_deduplication(spark, tmp_path):
    _feed(spark, f"{tmp_path}/post_feed.parquet")
    spark.createDataFrame([("en", "the")], schemas.STOPWORD_SCHEMA).write.parquet(f"{tmp_path}/stopwords.parquet")
    occ = Inputs(spark, str(tmp_path)).phrase_occurrences
    found = {r.normalized_keyword for r in occ.collect()}
    assert found == {"eclipse", "tonight", "eclipse tonight"}
    final = occ._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final


def test_message_posts_carry_only_the_columns_asked_for(spark, tmp_path):
    spark.createDataFrame([], schemas.MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/topic")
    source = sf.read_message_stream(spark, f"{tmp_path}/topic")
    posts = jobs.message_posts(source, columns=POST_COLUMNS)
    assert posts.columns == POST_COLUMNS
    assert "hashtags" not in posts._jdf.queryExecution().analyzed().toString().split("MapInArrow")[1]
