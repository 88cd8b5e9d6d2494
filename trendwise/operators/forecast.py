"""Forecasts of how many authors will use a keyword in the next hour."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.functions.time import ts_lit
from trendwise.operators.windows import KEY

LAGS = 24
# Sums of authors over the latest hours, and over the hours around the same time a day before.
SPANS = {"last_1": (1, 1), "last_2": (1, 2), "last_3": (1, 3), "last_6": (1, 6), "last_12": (1, 12), "last_24": (1, LAGS),
         "day_before": (LAGS - 1, LAGS)}


def lagged_hours(hourly: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Each keyword's recent past at every hour in ``[start, end)``.

    ``hourly (window_start, normalized_keyword, unique_authors)`` has no rows
    for empty hours, which count as zero here. Every row is sent to the hours
    it is recent for, so a group holds at most 25 rows, whatever the keyword. An hour
    is listed if the keyword was used in the 24 hours before it; ``actual`` is
    its own number of authors.
    """
    sent = hourly.select(KEY, "unique_authors", "window_start", F.explode(F.sequence(F.lit(0), F.lit(LAGS))).alias("lag"))
    sent = sent.withColumn("hour_start", F.timestamp_micros(F.unix_micros("window_start") + F.col("lag") * 3_600_000_000))
    sent = sent.where((F.col("hour_start") >= ts_lit(start)) & (F.col("hour_start") < ts_lit(end)))

    def total(first: int, last: int):
        return F.coalesce(F.sum(F.when(F.col("lag").between(first, last), F.col("unique_authors"))), F.lit(0))

    return (sent.groupBy("hour_start", KEY).agg(
        total(0, 0).cast("long").alias("actual"), F.max("lag").alias("_oldest"),
        *[total(*span).cast("double").alias(name) for name, span in SPANS.items()])
        .where(F.col("_oldest") > 0).drop("_oldest"))


def train_author_forecast(hourly: DataFrame, start: datetime, end: datetime) -> PipelineModel:
    """Least-squares model of the next hour, fitted on hours in ``[start, end)`` and nothing later."""
    past = hourly.where((F.col("window_start") >= ts_lit(start)) & (F.col("window_start") < ts_lit(end)))
    examples = lagged_hours(past, start + timedelta(hours=LAGS), end)
    return Pipeline(stages=[VectorAssembler(inputCols=list(SPANS), outputCol="features"),
                            LinearRegression(featuresCol="features", labelCol="actual", predictionCol="_raw",
                                             solver="normal", regParam=1e-6)]).fit(examples)


def forecast_authors(model: PipelineModel, hourly: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Forecast and actual authors per hour and keyword, beside two simple guesses: the last hour, and a day's mean."""
    found = model.transform(lagged_hours(hourly, start, end))
    return found.select("hour_start", KEY, F.greatest(F.col("_raw"), F.lit(0.0)).alias("forecast"), "actual",
                        F.col("last_1").alias("last_hour"), (F.col("last_24") / LAGS).alias("day_mean"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Root mean squared error of the model and of both simple guesses, one row each."""
    guesses = ["forecast", "last_hour", "day_mean"]
    errors = forecasts.agg(*[F.sqrt(F.avg((F.col(g) - F.col("actual")) ** 2)).alias(g) for g in guesses])
    return errors.unpivot([], guesses, "guess", "rmse")
