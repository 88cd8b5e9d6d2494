"""Spark session defaults and the shared work folder used for sinks and checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every trendwise job relies on: UTC event time, adaptive execution
# (runtime coalescing, skew-join splitting, broadcast conversion by measured
# size) and no web UI.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ui.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Least number of shuffle partitions before small ones are merged.
FIRST_PARTITIONS = 400


def build_session(master: str | None = None, app_name: str = "trendwise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the trendwise defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # A few megabytes of posts unfold to millions of keyword rows inside one task, so
    # small partitions are what bounds its memory.
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
    # Partitions are only ever merged up to that size, so a large feed must start with many,
    # and a task that sorts the posts it reads holds all of them.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                   str(max(FIRST_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    # An unknown field of a message may hold an object that repeats a key.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   SESSION_DEFAULTS["spark.sql.streaming.stateStore.providerClass"])


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this is a shared file system (HDFS, object store) that
    survives executor loss. Only when the session has none configured, as
    in local tests, a fresh local folder is made and registered.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name shared storage on a cluster")
        root = tempfile.mkdtemp(prefix="trendwise-")
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the shared root for one run's output."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Store a result in a fresh folder of the shared root and return what was stored."""
    path = work_path(df.sparkSession, name)
    if (made := _passing.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_results(spark: SparkSession) -> Iterator[None]:
    """Remove the folders that :func:`stored` writes inside the block when it ends.

    Whatever is derived from them must have been written by then.
    """
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for path in made:
            remove_made(spark, path)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote in this run."""
    old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)


class Steps:
    """The state of an iterative job: every step is stored before the next one reads it.

    That keeps the lineage short and lets a job survive lost executors. The
    table of the step before last is removed, so disk use does not grow with
    the number of steps.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.made: list[str] = []

    def store(self, df: DataFrame) -> DataFrame:
        path = work_path(self.spark, self.name)
        df.write.parquet(path)
        self.made.append(path)
        if len(self.made) > 2:
            remove_made(self.spark, self.made.pop(0))
        return self.spark.read.schema(df.schema).parquet(path)
