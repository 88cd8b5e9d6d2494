"""Pipeline statistics and the time-series queries behind the system dashboard.

Series are (metric, job, instance) over a ``metric_samples`` table. Two
techniques keep every query distributed however long or busy one series is:

* Instant lookups ("the latest sample within five minutes of t") expand
  each sample to the few evaluation instants it can serve, then aggregate
  per (instant, series). No grid of instants is built or joined.
* Per-series ordered work (previous sample, trailing five-minute frames)
  is partitioned by (series, hour) with a halo: samples in the last
  ``range`` of an hour are copied into the next hour's partition, so each
  partition holds everything its frames need and no series gathers in a
  single task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwise.config import FEED_COVERAGE, micros
from trendwise.functions.time import floor_index, floor_time, ts_lit

SERIES = ["metric", "job", "instance"]
FIVE_MINUTES = timedelta(minutes=5)
HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000

# Processing-time histogram bucket bounds in seconds (the usual client defaults).
DEFAULT_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                  float("inf")]

# Services shown on the health panel (whole job name, case-sensitive).
HEALTH_JOBS = "kafka|flink.*|redis|minio|feed-producer|trend-processor"


def clean_samples(samples: DataFrame) -> DataFrame:
    """Drop NaN staleness markers and repeated samples (same series and time)."""
    return (samples.where(~F.isnan("value"))
            .dropDuplicates(["metric", "job", "instance", "ts"]))


def _us(c) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def with_halo(df: DataFrame, halo_us: int, bucket_us: int = HOUR_US) -> DataFrame:
    """Rows tagged with their hour bucket ``_b`` (``_home`` true), plus copies of the
    rows within ``halo_us`` of the next bucket tagged with that bucket (``_home`` false)."""
    b = floor_index("ts", bucket_us)
    home = df.withColumn("_b", b).withColumn("_home", F.lit(True))
    next_start = (b + 1) * F.lit(bucket_us)
    halo = (df.where(_us("ts") >= next_start - F.lit(halo_us))
            .withColumn("_b", b + 1).withColumn("_home", F.lit(False)))
    return home.unionByName(halo)


def counter_increase(prev_v: Column, v: Column) -> Column:
    """Counter increase between consecutive samples; a drop is a reset to zero."""
    return F.when(prev_v.isNull(), F.lit(None).cast("double")) \
        .when(v >= prev_v, v - prev_v).otherwise(v)


def counter_rate(samples: DataFrame, range_: timedelta = FIVE_MINUTES) -> DataFrame:
    """Per-second increase of each counter over ``[ts - range, ts]`` at every sample.

    Null with fewer than two samples in range; no extrapolation. Pairs with
    a drop count the new value as the increase (a reset to zero).
    """
    r = micros(range_)
    counters = clean_samples(samples.where(F.col("metric").endswith("_total")))
    haloed = with_halo(counters, r)
    order = Window.partitionBy(*SERIES, "_b").orderBy("_t")
    frame = order.rangeBetween(-r, 0)
    staged = haloed.withColumn("_t", _us("ts"))
    staged = staged.withColumn("_d", counter_increase(F.lag("value").over(order), F.col("value")))
    staged = (staged
              .withColumn("_n", F.count(F.lit(1)).over(frame))
              .withColumn("_first", F.min("_t").over(frame))
              .withColumn("_sum", F.sum("_d").over(frame))
              .withColumn("_first_d", F.first("_d").over(frame)))
    increase = F.coalesce(F.col("_sum"), F.lit(0.0)) - F.coalesce(F.col("_first_d"), F.lit(0.0))
    seconds = (F.col("_t") - F.col("_first")) / F.lit(1e6)
    rate = F.when(F.col("_n") >= 2, increase / seconds)
    return staged.where("_home").select(*SERIES, "ts", "value", rate.alias("rate"))


def _instants(ts: Column, step_us: int, lookback_us: int) -> Column:
    """Epoch-aligned instants ``t`` (multiples of ``step_us``) with ``t - lookback < ts <= t``."""
    us = F.unix_micros(ts)
    first = F.ceil(us / F.lit(step_us)).cast("long")
    last = F.floor((us + F.lit(lookback_us - 1)) / F.lit(step_us)).cast("long")
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<long>"))


def latest_at_instants(samples: DataFrame, step_us: int, lookback_us: int = micros(FIVE_MINUTES),
                       start: datetime | None = None, end: datetime | None = None,
                       series: list[str] = ("job", "instance")) -> DataFrame:
    """Per instant and series: the latest sample with ``t - lookback < ts <= t``.

    Each sample is copied to the at most ``lookback / step`` instants it can
    serve, optionally limited to ``[start, end]``.
    """
    series = list(series)
    spread = samples.select(*series, "ts", "value",
                            F.explode(_instants(F.col("ts"), step_us, lookback_us)).alias("_i"))
    spread = spread.withColumn("as_of", F.timestamp_micros(F.col("_i") * F.lit(step_us)))
    if start is not None:
        spread = spread.where(F.col("as_of") >= ts_lit(start))
    if end is not None:
        spread = spread.where(F.col("as_of") <= ts_lit(end))
    latest = spread.groupBy("as_of", *series).agg(
        F.max_by(F.struct("ts", "value"), "ts").alias("_s"))
    return latest.select("as_of", *series, "_s.ts", "_s.value")


def monitored_up(samples: DataFrame, job_regex: str = HEALTH_JOBS) -> DataFrame:
    """``up`` samples of the monitored services, without staleness markers."""
    return samples.where((F.col("metric") == "up") & F.col("job").rlike(f"^(?:{job_regex})$") & ~F.isnan("value"))


def service_health(samples: DataFrame, job_regex: str = HEALTH_JOBS,
                   start: datetime = FEED_COVERAGE[0], end: datetime = FEED_COVERAGE[1],
                   step_us: int = HOUR_US) -> DataFrame:
    """Latest ``up`` value per monitored series at each instant; red below 1, else green."""
    latest = latest_at_instants(monitored_up(samples, job_regex), step_us, start=start, end=end)
    status = F.when(F.col("value") < 1, F.lit("red")).otherwise(F.lit("green"))
    return latest.select("as_of", "job", "instance", "ts", "value", status.alias("status"))


def gauge_series(samples: DataFrame, step: timedelta = FIVE_MINUTES) -> DataFrame:
    """Last value per gauge series and epoch-aligned step, with the number of distinct sample times."""
    step_us = micros(step)
    gauges = samples.where((F.col("metric") != "up") & ~F.col("metric").endswith("_total")
                           & ~F.isnan("value"))
    stepped = gauges.withColumn("step_start", floor_time("ts", step_us))
    agg = stepped.groupBy(*SERIES, "step_start").agg(
        F.max_by(F.struct("ts", "value"), "ts").alias("_s"),
        F.count_distinct("ts").cast("long").alias("samples"))
    return agg.select(*SERIES, "step_start", "_s.ts", "_s.value", "samples")


def instant_rates(samples: DataFrame, metric: str, step_us: int = MINUTE_US,
                  range_: timedelta = FIVE_MINUTES, start: datetime | None = None,
                  end: datetime | None = None) -> DataFrame:
    """Per instant and (job, instance): increase over ``(t - range, t]`` per second.

    Rows only where at least two samples fall in the range. A sample's
    increase over its predecessor counts at instant t only when the
    predecessor is in t's range too.
    """
    r = micros(range_)
    series = clean_samples(samples.where(F.col("metric") == metric))
    haloed = with_halo(series, r)
    order = Window.partitionBy(*SERIES, "_b").orderBy("ts")
    staged = (haloed.withColumn("_prev_ts", F.lag("ts").over(order))
              .withColumn("_d", counter_increase(F.lag("value").over(order), F.col("value")))
              .where("_home"))
    spread = staged.select("job", "instance", "ts", "_prev_ts", "_d",
                           F.explode(_instants(F.col("ts"), step_us, r)).alias("_i"))
    spread = spread.withColumn("as_of", F.timestamp_micros(F.col("_i") * F.lit(step_us)))
    if start is not None:
        spread = spread.where(F.col("as_of") >= ts_lit(start))
    if end is not None:
        spread = spread.where(F.col("as_of") <= ts_lit(end))
    pair_in_range = _us("_prev_ts") > _us("as_of") - F.lit(r)
    agg = spread.groupBy("as_of", "job", "instance").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.sum(F.when(pair_in_range, F.col("_d"))).alias("_inc"))
    seconds = (_us("_last") - _us("_first")) / F.lit(1e6)
    return (agg.where(F.col("_n") >= 2)
            .select("as_of", "job", "instance",
                    (F.coalesce("_inc", F.lit(0.0)) / seconds).alias("rate")))


KAFKA_MESSAGES = "kafka_server_brokertopicmetrics_messagesinpersec_total"
REDIS_MEMORY = "redis_memory_used_bytes"
RUNNING_JOBS = "flink_jobmanager_numRunningJobs"


def kafka_message_rate(samples: DataFrame, start=None, end=None, step_us: int = MINUTE_US) -> DataFrame:
    return instant_rates(samples, KAFKA_MESSAGES, step_us, start=start, end=end)


def redis_memory_usage(samples: DataFrame, start=None, end=None, step_us: int = MINUTE_US) -> DataFrame:
    mem = samples.where((F.col("metric") == REDIS_MEMORY) & ~F.isnan("value"))
    latest = latest_at_instants(mem, step_us, start=start, end=end)
    return latest.select("as_of", "job", "instance", F.col("value").alias("bytes"))


def running_job_series(samples: DataFrame, start=FEED_COVERAGE[0], end=FEED_COVERAGE[1],
                       step_us: int = HOUR_US) -> DataFrame:
    jobs = samples.where((F.col("metric") == RUNNING_JOBS) & ~F.isnan("value"))
    return latest_at_instants(jobs, step_us, start=start, end=end)


def flink_running_jobs(samples: DataFrame, start=FEED_COVERAGE[0], end=FEED_COVERAGE[1]) -> DataFrame:
    """Per hour: number of reporting job-manager series and the sum of their running jobs."""
    per_series = running_job_series(samples, start, end)
    return per_series.groupBy("as_of").agg(
        F.count(F.lit(1)).cast("long").alias("reporting"), F.sum("value").alias("running_jobs"))


def system_overview(samples: DataFrame, start=FEED_COVERAGE[0], end=FEED_COVERAGE[1]) -> DataFrame:
    """The four dashboard panels evaluated at each hour, in long form."""
    health = service_health(samples, start=start, end=end).select(
        F.lit("health").alias("panel"), "as_of", "job", "instance", "value")
    rate = kafka_message_rate(samples, start, end, HOUR_US).select(
        F.lit("message_rate").alias("panel"), "as_of", "job", "instance", F.col("rate").alias("value"))
    memory = redis_memory_usage(samples, start, end, HOUR_US).select(
        F.lit("memory").alias("panel"), "as_of", "job", "instance", F.col("bytes").alias("value"))
    jobs = running_job_series(samples, start, end).select(
        F.lit("running_jobs").alias("panel"), "as_of", "job", "instance", "value")
    return health.unionByName(rate).unionByName(memory).unionByName(jobs)


def processing_time_histogram(timings: DataFrame, bounds: list[float] = DEFAULT_BOUNDS) -> DataFrame:
    """Per stage and bound: observations at or under the bound, total count and sum.

    One aggregate with a ``count_if`` per bound (combined map-side), then
    unpivoted to one row per bound.
    """
    obs = timings.where(F.col("seconds").isNotNull() & ~F.isnan("seconds"))
    aggs = [F.count_if(F.col("seconds") <= F.lit(b)).alias(f"_c{i}") for i, b in enumerate(bounds)]
    per_stage = obs.groupBy("stage").agg(*aggs, F.count(F.lit(1)).alias("total_count"),
                                        F.sum("seconds").alias("total_sum"))
    rows = F.explode(F.array(*[F.struct(F.lit(float(b)).alias("le"), F.col(f"_c{i}").alias("c"))
                               for i, b in enumerate(bounds)])).alias("_r")
    return per_stage.select("stage", rows, "total_count", "total_sum").select(
        "stage", "_r.le", F.col("_r.c").cast("long").alias("cumulative_count"),
        F.col("total_count").cast("long"), "total_sum")


def processing_time_quantiles(timings: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of processing duration per stage (observed values, rank error ~1/accuracy)."""
    obs = timings.where(F.col("seconds").isNotNull() & ~F.isnan("seconds"))
    per_stage = obs.groupBy("stage").agg(
        F.percentile_approx("seconds", list(qs), accuracy).alias("_q"),
        F.count(F.lit(1)).cast("long").alias("observations"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_q").alias("s"))
    return per_stage.select("stage", F.explode(pairs).alias("_p"), "observations").select(
        "stage", F.col("_p.q").alias("q"), F.col("_p.s").alias("seconds"), "observations")


def hourly_totals(events: DataFrame, time_col: str, metric: str,
                  interval_us: int = HOUR_US) -> DataFrame:
    """Rows per UTC interval (an hour by default) of ``time_col`` with a running total."""
    hourly = (events.where(F.col(time_col).isNotNull())
              .groupBy(floor_time(time_col, interval_us).alias("interval_start"))
              .agg(F.count(F.lit(1)).cast("long").alias("count")))
    running = Window.partitionBy("metric").orderBy("interval_start").rowsBetween(
        Window.unboundedPreceding, 0)
    return (hourly.withColumn("metric", F.lit(metric))
            .withColumn("cumulative", F.sum("count").over(running).cast("long"))
            .select("metric", "interval_start", "count", "cumulative"))


def pipeline_totals(feed: DataFrame, alerts: DataFrame, interval: timedelta = timedelta(hours=1)
                    ) -> DataFrame:
    """Posts processed per interval of arrival and trends detected per interval of window end.

    The running total is a window over one row per interval, so its single
    partition holds only as many rows as there are intervals.
    """
    posts = hourly_totals(feed, "ingested_at", "posts_processed", micros(interval))
    found = hourly_totals(alerts, "window_end", "trends_detected", micros(interval))
    return posts.unionByName(found)
