"""What the running services record about themselves: items and processing time of every micro-batch.

A record is written before its micro-batch is committed, into a folder named
after the batch. A batch that runs again after a crash overwrites its record, so
totals stay right over any number of restarts.
"""

from __future__ import annotations

import socket
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendwise import schemas

PRODUCER, PROCESSOR = "post_processing", "trend_processing"
RECORD_SCHEMA = T.StructType([*schemas.TIMING_SCHEMA.fields, T.StructField("items", T.LongType())])


def record_batch(spark: SparkSession, out: str, batch_id: int, stage: str, items: int, seconds: float) -> None:
    """Store one micro-batch's record: a stage timing and the items it handled."""
    row = (stage, float(seconds), datetime.now(timezone.utc), socket.gethostname(), items)
    spark.createDataFrame([row], RECORD_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{out}/service-metrics/batch={batch_id}")


def read_records(spark: SparkSession, out: str) -> DataFrame:
    """All records of the service that writes below ``out``."""
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{out}/service-metrics/batch=*")


def service_totals(records: DataFrame) -> DataFrame:
    """Items, recorded micro-batches and seconds of each service."""
    return records.groupBy("stage").agg(F.sum("items").cast("long").alias("items"), F.count(F.lit(1)).cast("long").alias("observations"),
                                        F.sum("seconds").alias("seconds"))
