"""Old metric samples move into hourly summaries once, whatever interrupts the runs. All samples are made up for these tests."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from trendwise import schemas
from trendwise.session import work_path
from trendwise.sources import lake, retention

START = datetime(2024, 1, 1, 22, tzinfo=timezone.utc)
CUTOFFS = [START + timedelta(minutes=m) for m in (95, 150, 290)]           # the first two split an hour


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(3)
    rows = []
    for metric, instance in (("sent_total", "a"), ("sent_total", "b"), ("memory", "a")):
        value = 0.0
        for minute in range(0, 400, 7):
            value = float(rng.randint(0, 5)) if rng.random() < 0.1 else value + rng.randint(0, 9)
            rows.append((START + timedelta(minutes=minute), metric, "job", instance, math.nan if rng.random() < 0.05 else value))
    return rows + rows[::5]


def expected(rows, cutoff):
    found, before = {}, {}
    for ts, metric, job, instance, value in sorted(set(r for r in rows if r[0] < cutoff and not math.isnan(r[4]))):
        series = metric, job, instance
        rise = 0.0 if series not in before else value - before[series] if value >= before[series] else value
        before[series] = value
        n, low, high, _, total = found.get((*series, ts.replace(minute=0)), (0, value, value, value, 0.0))
        found[(*series, ts.replace(minute=0))] = n + 1, min(low, value), max(high, value), value, total + rise
    return {(*k[:3], k[3].timestamp()): (*v[:4], v[4] if k[0].endswith("_total") else None) for k, v in found.items()}


def summaries(df):
    return {(r.metric, r.job, r.instance, r.hour_start.timestamp()): tuple(r)[4:] for r in df.collect()}


@pytest.fixture
def store(spark, samples):
    path = work_path(spark, "samples")
    lake.write_lake(spark.createDataFrame(samples, schemas.METRIC_SCHEMA), path, "ts", "sample_date")
    return path


def left(spark, store):
    return sorted(str(r[:4]) for r in map(tuple, lake.read_lake(spark, store, "samples").select("ts", "metric", "job", "instance").collect()))


def test_runs_with_rising_cutoffs_equal_one_pass(spark, samples, store):
    path = work_path(spark, "summaries")
    everything = left(spark, store)
    for cutoff in CUTOFFS:
        for _ in range(2):                                                   # the second run finds nothing to do
            assert summaries(retention.archive_old_samples(spark, store, path, cutoff)) == expected(samples, cutoff)
        young = sum(r[0] >= cutoff for r in samples)
        rest = left(spark, store)
        assert len(rest) == young and set(rest) <= set(everything)
    assert len(lake.committed_versions(spark, path)) == len(CUTOFFS)
    assert summaries(retention.archive_old_samples(spark, store, path, CUTOFFS[0])) == expected(samples, CUTOFFS[-1])


def test_a_run_that_stopped_before_the_removal_is_made_good(spark, samples, store):
    path = work_path(spark, "summaries")
    retention.store_summaries(spark, store, path, CUTOFFS[0])
    assert len(left(spark, store)) == len(samples)                           # nothing goes before its summary is stored
    found = retention.archive_old_samples(spark, store, path, CUTOFFS[1])
    assert summaries(found) == expected(samples, CUTOFFS[1])
    assert len(left(spark, store)) == sum(r[0] >= CUTOFFS[1] for r in samples)


def test_an_empty_store_gives_no_summaries(spark):
    store = work_path(spark, "samples")
    lake.write_lake(spark.createDataFrame([], schemas.METRIC_SCHEMA), store, "ts", "sample_date")
    assert retention.archive_old_samples(spark, store, work_path(spark, "summaries"), CUTOFFS[0]).isEmpty()
