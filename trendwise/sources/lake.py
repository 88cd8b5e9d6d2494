"""The Parquet data lake: date-partitioned archives and the current-trends snapshot.

Archiving adds files to the partition of each date. Upkeep never touches files
in place: it adds a revision, a folder of new files together with the names of
the files they replace. A revision counts from the moment its write has
committed, for all its dates at once, so readers see either the old files or
the new ones, and a job that stops half-way leaves everything as it was.
Replaced files stay on disk for readers that began before; an expiry rule of
the store may remove them later.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendwise import schemas
from trendwise.config import micros
from trendwise.functions.time import ts_lit
from trendwise.session import passing_results, stored


def write_lake(df: DataFrame, path: str, time_col: str, partition_col: str) -> None:
    """Archive ``df`` partitioned by the UTC date of ``time_col``.

    A rerun replaces exactly the dates it writes and leaves every other
    partition untouched: by dynamic partition overwrite, or by a revision once
    the lake has any. Rows are range partitioned on (date, time) before the
    write: each task writes few files, a busy date is split over several tasks
    instead of one, and files hold narrow time ranges, so row-group statistics
    prune time filters well. The ranges are found in a first pass over the rows,
    which are stored for it rather than computed twice.
    """
    spark = df.sparkSession
    with passing_results(spark):
        dated = stored(df.withColumn(partition_col, F.to_date(F.col(time_col))), "dated-rows")
        if committed_versions(spark, f"{path.rstrip('/')}/{REVISIONS}"):
            dates = [r[0] for r in dated.select(partition_col).distinct().collect()]        # at most the dates written
            held = lake_files(spark, path, dated.schema).where(F.col(partition_col).isin(dates)).select("file")
            return add_revision(dated, path, held, time_col, partition_col)
        (dated.repartitionByRange(partition_col, time_col)
         .sortWithinPartitions(partition_col, time_col)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(path))


REVISIONS = "_revisions"
FILE = "substring_index(_metadata.file_path, '/', -2)"           # partition folder and file name
FILE_BYTES = 128 * 1024 * 1024


def add_revision(rows: DataFrame, path: str, replaced: DataFrame, time_col: str, partition_col: str) -> None:
    """Put ``rows``, which carry their date in ``partition_col``, in the place of the files named in ``replaced``.

    The names are written first. The revision is valid once Spark marks the
    write of its rows as complete. One upkeep job may run on a lake at a time;
    files archived meanwhile are kept.
    """
    written = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    target = f"{path.rstrip('/')}/{REVISIONS}/version={written}"
    replaced.select("file").write.parquet(f"{target}/_replaced")
    (rows.sortWithinPartitions(partition_col, time_col)
     .write.mode("append").partitionBy(partition_col).parquet(target))


def _current(spark: SparkSession, path: str, schema: T.StructType) -> list[DataFrame]:
    """The lake's archived files and those of its revisions, each without files that a revision replaced."""
    path = path.rstrip("/")
    folders = [f"{path}/{REVISIONS}/version={v}" for v in committed_versions(spark, f"{path}/{REVISIONS}")]
    tables = [spark.read.schema(schema).parquet(folder) for folder in (path, *folders)]
    if folders:
        names = spark.read.schema("file string").parquet(*[f"{folder}/_replaced" for folder in folders])
        gone = [r.file for r in names.collect()]                # file names only; the filter prunes files before they are read
        tables = [t.where(~F.expr(FILE).isin(gone)) for t in tables] if gone else tables
    return tables


def lake_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """``date, file, bytes, rows`` of every current file with rows; ``schema`` ends with the partition column."""
    date = schema.fieldNames()[-1]
    tables = [t.groupBy(date, F.expr(FILE).alias("file"), F.col("_metadata.file_size").alias("bytes")).agg(F.count(F.lit(1)).alias("rows"))
              for t in _current(spark, path, schema)]
    return reduce(DataFrame.unionByName, tables)


def compact_lake(spark: SparkSession, path: str, kind: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the small files of every date that has more than ``1 + bytes / file_bytes`` files.

    Returns ``date, rows, files_before, files_after`` per stored date. Rows are
    not changed, dates in order are not rewritten, and a second run finds
    nothing to do. Merged files take up to twice ``file_bytes``, which leaves
    room for better compression of the merged rows.
    """
    schema, time_col = lake_schema(kind), TIME_COLUMNS[kind]
    date = schema.fieldNames()[-1]
    before = stored(lake_files(spark, path, schema), "files-before")
    by_date = before.groupBy(date).agg(F.count(F.lit(1)).alias("files_before"), F.sum("bytes").alias("bytes"))
    crowded = by_date.where(F.col("files_before") > 1 + F.col("bytes") / file_bytes)
    parts = {r[date]: -(-r["bytes"] // (2 * file_bytes)) for r in crowded.collect()}       # one entry per date
    if parts:
        dates = F.create_map(*[x for d, n in parts.items() for x in (F.lit(d), F.lit(n))])
        rows = read_lake(spark, path, kind).where(F.col(date).isin(list(parts)))
        part = F.pmod(F.xxhash64(*schema.fieldNames()), F.element_at(dates, F.col(date)))
        replaced = before.where(F.col(date).isin(list(parts)))
        add_revision(rows.repartition(date, part), path, replaced, time_col, date)
    after = lake_files(spark, path, schema).groupBy(date).agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("files_after"))
    return after.join(by_date, date).select(date, "rows", F.col("files_before").cast("long"), "files_after")


def write_posts(posts: DataFrame, path: str) -> None:
    write_lake(posts.select(*schemas.POST_COLUMNS), path, "created_at", "event_date")


def write_counts(counts: DataFrame, path: str) -> None:
    write_lake(counts.select(*schemas.COUNT_COLUMNS), path, "window_start", "window_date")


def write_alerts(alerts: DataFrame, path: str) -> None:
    write_lake(alerts.select(*schemas.ALERT_COLUMNS), path, "window_start", "window_date")


def replace_alerts(spark: SparkSession, alerts: DataFrame, path: str, start: datetime, end: datetime,
                   size: timedelta) -> None:
    """Replace the archived alerts of ``size``-long windows that lie, with the window before, in ``[start, end)``.

    All other alerts of the same dates are kept, and stale ones go even where
    nothing replaces them. Readers see the change of all dates in one step.
    """
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(fs_path):
        return write_alerts(alerts, path)
    inside = ((F.col("window_start") >= ts_lit(start + size)) & (F.col("window_end") <= ts_lit(end))
              & (F.unix_micros("window_end") - F.unix_micros("window_start") == micros(size)))
    dates = F.col("window_date").between(F.lit(start.date()), F.lit(end.date()))
    kept = read_lake(spark, path, "alerts").where(dates & ~F.coalesce(inside, F.lit(False)))
    fresh = alerts.select(*schemas.ALERT_COLUMNS, F.to_date("window_start").alias("window_date"))
    held = lake_files(spark, path, lake_schema("alerts")).where(dates)
    add_revision(kept.unionByName(fresh).repartitionByRange("window_date", "window_start"), path, held, "window_start", "window_date")


TIME_COLUMNS = {"posts": "created_at", "counts": "window_start", "alerts": "window_start", "samples": "ts"}


def lake_schema(kind: str) -> T.StructType:
    """Declared schema of a lake table, partition column last."""
    base, part = {"posts": (schemas.POST_SCHEMA, "event_date"),
                  "counts": (schemas.COUNT_SCHEMA, "window_date"),
                  "alerts": (schemas.ALERT_SCHEMA, "window_date"),
                  "samples": (schemas.METRIC_SCHEMA, "sample_date")}[kind]
    return T.StructType(base.fields + [T.StructField(part, T.DateType())])


def read_lake(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The current rows of a lake table with its declared schema (an empty table reads as empty)."""
    return reduce(DataFrame.unionByName, _current(spark, path, lake_schema(kind)))


def read_posts_range(spark: SparkSession, path: str, start: datetime, end: datetime) -> DataFrame:
    """Archived posts with ``start <= created_at < end``.

    The date predicate on ``event_date`` prunes partitions, so dates that
    cannot hold such a post are never listed or read; the time predicate is
    pushed into the Parquet scan.
    """
    lake = read_lake(spark, path, "posts")
    last_day = (end - timedelta(microseconds=1)).date()
    within = (F.col("event_date") >= F.lit(start.date())) & (F.col("event_date") <= F.lit(last_day))
    in_range = (F.col("created_at") >= ts_lit(start)) & (F.col("created_at") < ts_lit(end))
    return lake.where(within & in_range).select(*schemas.POST_COLUMNS)


def partition_summary(spark: SparkSession, path: str, date_col: str, time_col: str,
                      kind: str = "posts") -> DataFrame:
    """Per stored date: rows, first and last time (read back from the lake)."""
    lake = read_lake(spark, path, kind)
    return lake.groupBy(date_col).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"))


def newest_window(alerts: DataFrame, as_of: datetime, ttl: timedelta) -> DataFrame:
    """Rows of the newest window ending in ``(as_of - ttl, as_of]``; empty if none.

    The newest end is a one-row aggregate, so joining it back is a
    broadcast of a single row.
    """
    recent = alerts.where((F.col("window_end") > ts_lit(as_of - ttl))
                          & (F.col("window_end") <= ts_lit(as_of)))
    latest = recent.agg(F.max("window_end").alias("window_end"))
    return recent.join(F.broadcast(latest), "window_end").select(*alerts.columns)


def replace_snapshot(df: DataFrame, path: str, version: str) -> str:
    """Write a complete snapshot as a new version folder under ``path``.

    A version becomes visible only when its write has committed (Spark's
    ``_SUCCESS`` marker), and :func:`read_snapshot` serves the greatest
    committed version, so a reader never sees a mix of two snapshots. Versions
    written again under one name are ordered by the time of writing.
    """
    written = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    target = f"{path.rstrip('/')}/version={version}.{written}"
    df.write.parquet(target)
    return target


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the committed snapshot versions under ``path``, in ascending order."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(name[len("version="):])
    return sorted(found)


def read_snapshot(spark: SparkSession, path: str, schema=schemas.ALERT_SCHEMA) -> DataFrame:
    """The greatest committed snapshot version (empty when none exists)."""
    versions = committed_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/version={versions[-1]}")
