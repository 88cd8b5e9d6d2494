"""Retention of metric samples: old samples are kept as hourly summaries only.

Every run adds the summaries of the samples between the last cutoff and its own
as one version, named after the cutoff, and only then takes the old samples out
of the store. A run that stops in between is made good by the next one: what the
newest version covers is not summarised again, only removed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwise.functions.time import ts_lit
from trendwise.operators.metrics import SERIES, counter_increase
from trendwise.sources import lake

CUTOFF = "%Y%m%dT%H%M%S%fZ"
SUMMARY_SCHEMA = ("metric string, job string, instance string, hour_start timestamp, samples bigint, min_value double, "
                  "max_value double, last_value double, increase double, archived_until timestamp")


def hourly_summaries(samples: DataFrame, earlier: DataFrame) -> DataFrame:
    """One row per series and UTC hour: number, range and last value of its samples, and the rise of counters.

    NaN markers are left out and repeated samples count once. A counter's rise
    continues from its sample before, which may lie in an earlier hour or in the
    ``earlier`` summaries; a drop is a reset to zero. Samples are only ordered
    within their hour, so a long series is spread over many tasks.
    """
    hour = F.date_trunc("hour", "ts").alias("hour_start")
    within = Window.partitionBy(*SERIES, "hour_start").orderBy("ts")
    steps = (samples.where(~F.isnan("value")).select(*SERIES, hour, "ts", "value")
             .withColumn("_before", F.lag(F.struct("ts", "value")).over(within))
             .where(F.col("_before").isNull() | (F.col("_before.ts") < F.col("ts"))))
    hours = steps.groupBy(*SERIES, "hour_start").agg(
        F.count(F.lit(1)).alias("samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.min_by("value", "ts").alias("_first"), F.max_by("value", "ts").alias("last_value"),
        F.sum(counter_increase(F.col("_before.value"), F.col("value"))).alias("_within"))
    known = earlier.groupBy(*SERIES).agg(F.max_by("last_value", F.struct("hour_start", "archived_until")).alias("_known"))
    previous = F.coalesce(F.lag("last_value").over(Window.partitionBy(*SERIES).orderBy("hour_start")), F.col("_known"))
    rise = F.coalesce("_within", F.lit(0.0)) + F.coalesce(counter_increase(previous, F.col("_first")), F.lit(0.0))
    return (hours.join(known, SERIES, "left").withColumn("_rise", rise)
            .select(*SERIES, "hour_start", "samples", "min_value", "max_value", "last_value",
                    F.when(F.col("metric").endswith("_total"), F.col("_rise")).alias("increase")))


def _versions(spark: SparkSession, path: str) -> DataFrame:
    """The summaries as the runs stored them; an hour that a cutoff split has a row in two versions."""
    folders = [f"{path.rstrip('/')}/version={v}" for v in lake.committed_versions(spark, path)]
    return spark.read.schema(SUMMARY_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SUMMARY_SCHEMA)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One row per series and hour with archived samples."""
    return _versions(spark, path).groupBy(*SERIES, "hour_start").agg(
        F.sum("samples").alias("samples"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.max_by("last_value", "archived_until").alias("last_value"), F.sum("increase").alias("increase"))


def store_summaries(spark: SparkSession, store: str, summaries: str, cutoff: datetime) -> None:
    """Summarise the samples before ``cutoff`` that no earlier run has covered."""
    done = [datetime.strptime(v.split(".")[0], CUTOFF).replace(tzinfo=timezone.utc) for v in lake.committed_versions(spark, summaries)]
    if done and max(done) >= cutoff:
        return
    old = lake.read_lake(spark, store, "samples").where((F.col("sample_date") <= F.lit(cutoff.date())) & (F.col("ts") < ts_lit(cutoff)))
    if done:
        old = old.where((F.col("sample_date") >= F.lit(max(done).date())) & (F.col("ts") >= ts_lit(max(done))))
    found = hourly_summaries(old, _versions(spark, summaries)).withColumn("archived_until", ts_lit(cutoff))
    lake.replace_snapshot(found, summaries, cutoff.astimezone(timezone.utc).strftime(CUTOFF))


def drop_old_samples(spark: SparkSession, store: str, cutoff: datetime) -> None:
    """Take the samples before ``cutoff`` out of the store; of the cutoff's own date the younger ones stay."""
    dates = F.col("sample_date") <= F.lit(cutoff.date())
    current = lake.read_lake(spark, store, "samples").where(dates)
    if not current.where(F.col("ts") < ts_lit(cutoff)).isEmpty():
        kept = current.where((F.col("sample_date") == F.lit(cutoff.date())) & (F.col("ts") >= ts_lit(cutoff)))
        held = lake.lake_files(spark, store, lake.lake_schema("samples")).where(dates)
        lake.add_revision(kept.repartitionByRange("sample_date", "ts"), store, held, "ts", "sample_date")


def archive_old_samples(spark: SparkSession, store: str, summaries: str, cutoff: datetime) -> DataFrame:
    """Move the samples before ``cutoff`` from the store into the hourly summaries, and return all summaries.

    Cutoffs never go back: one before an earlier run's changes nothing. Samples
    are expected to arrive before their retention ends; one that comes after
    its time was archived is removed without a summary.
    """
    store_summaries(spark, store, summaries, cutoff)
    drop_old_samples(spark, store, cutoff)
    return read_summaries(spark, summaries)
