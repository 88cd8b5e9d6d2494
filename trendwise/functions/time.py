"""Event-time expressions: epoch-aligned panes and windows, UTC ISO text."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendwise.functions.text import col_of


def floor_index(ts, width_us: int) -> Column:
    """Index of the epoch-aligned bucket of ``width_us`` holding ``ts`` (exact integer maths)."""
    us = F.unix_micros(col_of(ts))
    return ((us - F.pmod(us, F.lit(width_us))) / F.lit(width_us)).cast("long")


def index_start(index, width_us: int) -> Column:
    """Start instant of bucket ``index``."""
    return F.timestamp_micros(col_of(index) * F.lit(width_us))


def floor_time(ts, width_us: int) -> Column:
    """``ts`` rounded down to an epoch-aligned multiple of ``width_us``."""
    us = F.unix_micros(col_of(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def ts_lit(instant: datetime) -> Column:
    return F.lit(instant).cast("timestamp")


def iso_utc(ts) -> Column:
    """ISO 8601 text in UTC with six fractional digits and 'Z'."""
    return F.date_format(col_of(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def hour_grid(start: datetime, end: datetime, step_seconds: int):
    """Instants ``start, start + step, ... <= end`` as a one-column frame builder."""
    return F.explode(F.sequence(ts_lit(start), ts_lit(end),
                                F.expr(f"make_dt_interval(0, 0, 0, {step_seconds})")))
