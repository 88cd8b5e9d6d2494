"""Revisions of the lake: merged files, repaired periods, interrupted jobs. All rows are made up for these tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from trendwise import schemas
from trendwise.session import work_path
from trendwise.sources import lake

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)


@pytest.fixture
def posts(spark):
    rows = [(f"u{i}", "d", "text" * (i % 7), START + i * HOUR, None, None, [], ["x"]) for i in range(100)] * 2
    return spark.createDataFrame(rows, schemas.POST_SCHEMA).cache()


@pytest.fixture
def filled(spark, posts):
    """A lake of five dates, to which the first two were added in many small files."""
    path = work_path(spark, "posts-lake")
    dated = posts.withColumn("event_date", F.to_date("created_at"))
    dated.repartition("event_date").write.partitionBy("event_date").parquet(path)
    for hour in range(0, 48, 12):
        dated.where(F.hour("created_at") == hour % 24).where("event_date < '2024-01-03'").write.mode("append").partitionBy(
            "event_date").parquet(path)
    return path


def rows_of(df):
    return sorted(map(str, df.select(*schemas.POST_COLUMNS).collect()))


def test_merging_files_changes_no_row(spark, filled):
    before = rows_of(spark.read.parquet(filled))
    found = {str(r.event_date): r for r in lake.compact_lake(spark, filled, "posts").collect()}
    assert len(found) == 5 and sum(r["rows"] for r in found.values()) == len(before)
    assert found["2024-01-01"].files_before > 1 and all(r.files_after == 1 for r in found.values())
    assert rows_of(lake.read_lake(spark, filled, "posts")) == before
    versions = lake.committed_versions(spark, f"{filled}/{lake.REVISIONS}")
    assert len(versions) == 1
    revised = {str(r[0]) for r in spark.read.parquet(f"{filled}/{lake.REVISIONS}/version={versions[0]}").select("event_date").distinct().collect()}
    assert revised == {"2024-01-01", "2024-01-02"}                  # the others were in order
    again = lake.compact_lake(spark, filled, "posts").collect()
    assert all(r.files_before == r.files_after == 1 for r in again)
    assert lake.committed_versions(spark, f"{filled}/{lake.REVISIONS}") == versions


def test_posts_that_arrive_later_are_kept_and_merged(spark, filled, posts):
    lake.compact_lake(spark, filled, "posts")
    late = posts.limit(3).withColumn("event_date", F.to_date("created_at"))
    late.write.mode("append").partitionBy("event_date").parquet(filled)
    before = rows_of(lake.read_lake(spark, filled, "posts"))
    lake.compact_lake(spark, filled, "posts")
    assert rows_of(lake.read_lake(spark, filled, "posts")) == before
    others = lake.read_lake(spark, filled, "posts").where("event_date > '2024-01-01'").count()
    lake.write_posts(posts.where("created_at < '2024-01-02'").limit(1), filled)     # archiving a date again replaces it
    left = lake.read_lake(spark, filled, "posts")
    assert left.where("event_date = '2024-01-01'").count() == 1 and left.count() == others + 1


def test_an_interrupted_job_changes_nothing(spark, filled):
    before = rows_of(lake.read_lake(spark, filled, "posts"))
    fail = F.when(F.col("uri") == "u30", F.raise_error(F.lit("stopped"))).otherwise(F.col("text"))
    rows = lake.read_lake(spark, filled, "posts").withColumn("text", fail)
    with pytest.raises(Exception, match="stopped"):
        lake.add_revision(rows, filled, lake.lake_files(spark, filled, lake.lake_schema("posts")), "created_at", "event_date")
    assert rows_of(lake.read_lake(spark, filled, "posts")) == before
    lake.compact_lake(spark, filled, "posts")
    assert rows_of(lake.read_lake(spark, filled, "posts")) == before


def test_repairing_alerts_keeps_all_others(spark):
    path = work_path(spark, "alerts")

    def alerts(*made):
        return spark.createDataFrame([(k, 5, float("nan"), 0.9, START + h * HOUR, START + h * HOUR + timedelta(minutes=m), ["u"], 3, 1)
                                      for k, h, m in made], schemas.ALERT_SCHEMA)

    lake.write_alerts(alerts(("early", 5, 10), ("stale", 13, 10), ("long", 14, 60), ("stale", 25, 10), ("late", 40, 10), ("other", 80, 10)), path)
    for _ in range(2):                                              # repeating the repair changes nothing
        lake.replace_alerts(spark, alerts(("new", 15, 10)), path, START + 12 * HOUR, START + 36 * HOUR, timedelta(minutes=10))
        found = lake.read_lake(spark, path, "alerts").orderBy("window_start").select("keyword").collect()
        assert [r[0] for r in found] == ["early", "long", "new", "late", "other"]
