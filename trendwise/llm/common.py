"""Shared steps of the corpus operators: stored intermediate tables and column checks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise.session import work_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# Paths of the tables stored by the pipeline stage that runs, and by the one before it.
STAGE_TABLES: dict[str, list[str]] = {"now": [], "before": []}
RUNTIME_FILTER = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1TB",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "67108864",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the jobs started inside; the earlier ones are put back."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stage_tables(docs: DataFrame) -> Iterator[None]:
    """Keep track of the tables stored inside, and remove those of the stage before.

    The result of a stage is stored before the next one begins, so nothing
    reads the tables it was made from any longer, but for those that ``docs``
    itself reads. Only tables that :func:`stored` wrote in this process go.
    """
    spark = docs.sparkSession
    old = STAGE_TABLES["before"]
    if old:
        read = docs.inputFiles()
        for path in [p for p in old if not any(p in file for file in read)]:
            found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(found, True)
            old.remove(path)
    STAGE_TABLES["now"] = []
    try:
        yield
    finally:
        old.extend(STAGE_TABLES["now"])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation
    of earlier steps. The shuffle files of the write are removed once it ends,
    so the disk needed is that of the largest step and not of their sum.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    STAGE_TABLES["now"].append(path)
    with settings(spark, {CLEANUP: "true"}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, stored as a file or as a folder of part files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_shared_key(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """The rows whose ``key`` also occurs with another value in one of ``columns``.

    Smallest and greatest values are combined before the shuffle. The shared
    keys are stored, as adaptive execution splits a popular key only where both
    sides of a join come straight from a shuffle. ``rows`` is read twice.
    """
    ends = rows.groupBy(key).agg(*(f(c).alias(f"{name}_{c}") for c in columns for name, f in (("low", F.min), ("high", F.max))))
    shared = stored(ends.where(" or ".join(f"low_{c} <> high_{c}" for c in columns)).select(key), "shared-keys")
    return rows.join(shared, key, "left_semi")


def map_rows(df: DataFrame, make: Callable[[dict[str, list]], dict[str, object]],
             schema: str) -> DataFrame:
    """Apply ``make`` to the columns of every Arrow batch; it returns the new columns.

    ``make`` may return any number of rows. Batches hold a bounded number of
    rows, so memory follows the longest texts and not the partition.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                columns = make({name: part.column(name) for name in part.schema.names})
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x, type=field.type)
                     for x, field in zip((columns[f.name] for f in arrow), arrow, strict=True)],
                    schema=arrow)

    return df.mapInArrow(run, schema)
