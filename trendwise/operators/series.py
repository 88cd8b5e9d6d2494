"""Running values over long series, computed in time cells.

A running maximum over a whole series needs all its rows in one task. Here each
series is cut into cells of fixed width: one small row per cell carries what
earlier cells reached, and the rows of a cell continue from there.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwise.config import micros
from trendwise.functions.time import floor_index


def with_running_max(df: DataFrame, keys: list[str], order: list[str], value: Column, name: str,
                     width: timedelta, inclusive: bool = False) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the series' earlier rows, null if they have none.

    A series is the rows with equal ``keys``, ordered by ``order``, whose first
    column is a time. With ``inclusive`` a row's own value counts too.
    """
    celled = df.withColumn("_cell", floor_index(order[0], micros(width))).withColumn("_value", value)
    cells = celled.groupBy(*keys, "_cell").agg(F.max("_value").alias("_most"))
    earlier = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    carried = cells.select(*keys, "_cell", F.max("_most").over(earlier).alias("_carried"))
    within = Window.partitionBy(*keys, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    return (celled.join(carried, [*keys, "_cell"])
            .select(*df.columns, F.greatest(F.max("_value").over(within), F.col("_carried")).alias(name)))


def trend_episodes(alerts: DataFrame, width: timedelta = timedelta(days=1)) -> DataFrame:
    """Turn the windows in which each keyword trended into episodes without gaps.

    Windows of any lengths that overlap or touch belong to one episode. Alerts
    of one window are combined first, so repeats change nothing.
    """
    start, end = F.col("window_start"), F.col("window_end")
    windows = alerts.groupBy("keyword", "window_start", "window_end").agg(
        F.max("frequency").alias("frequency"), F.min("rank").alias("rank"))
    order = ["window_start", "window_end"]
    seen = with_running_max(windows, ["keyword"], order, end, "_covered", width)
    opens = F.when(F.col("_covered").isNull() | (start > F.col("_covered")), start)
    placed = with_running_max(seen, ["keyword"], order, opens, "started_at", width, inclusive=True)
    peak = F.min(F.struct((-F.col("frequency")).alias("less"), "window_start"))
    return (placed.groupBy("keyword", "started_at").agg(
        F.max("window_end").alias("ended_at"), F.count(F.lit(1)).cast("long").alias("windows"), peak.alias("_peak"),
        F.min("rank").cast("long").alias("best_rank"))
        .select("keyword", "started_at", "ended_at", "windows", (-F.col("_peak.less")).cast("long").alias("peak_frequency"),
                F.col("_peak.window_start").alias("peak_start"), "best_rank"))


def service_outages(up: DataFrame, width: timedelta = timedelta(hours=6)) -> DataFrame:
    """Every run of failed scrapes of a service, from the first one to recovery.

    In ``up (job, instance, ts, value)`` a value below 1 is a failure; repeated
    samples count once. The failures after one good sample, and the
    good sample that ends them, share the time of that earlier one, however many
    cells the outage spans.
    """
    keys = ["job", "instance"]
    failed = F.col("value") < 1
    up = up.groupBy(*keys, "ts").agg(F.min("value").alias("value"))
    seen = with_running_max(up, keys, ["ts"], F.when(~failed, F.col("ts")), "_last_good", width)
    runs = seen.groupBy(*keys, "_last_good").agg(
        F.min(F.when(failed, F.col("ts"))).alias("down_at"), F.max(F.when(~failed, F.col("ts"))).alias("up_at"),
        F.count_if(failed).cast("long").alias("failed_scrapes"))
    seconds = (F.unix_micros("up_at") - F.unix_micros("down_at")) / F.lit(1_000_000.0)
    return runs.where(F.col("failed_scrapes") > 0).select(*keys, "down_at", "up_at", "failed_scrapes", seconds.alias("seconds"))
