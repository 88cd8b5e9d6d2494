"""Which feed rows arrive too late for event-time windows, judged in arrival order."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cuts_below(value: Column, cuts: list[int] | None, step: int = 32) -> Column:
    """Number of distinct ``cuts`` below the value.

    Every ``step``-th cut is compared first and then only those that follow the
    last one passed, so a row meets a few dozen cuts instead of all.
    """
    ordered = [F.lit(int(c)) for c in sorted(set(cuts or []))]
    coarse, fine = (F.array(*some).cast("array<long>") for some in (ordered[step - 1::step], ordered))
    passed = F.lit(step) * F.size(F.filter(coarse, lambda c: c < value))
    return passed + F.size(F.filter(F.slice(fine, passed + 1, step), lambda c: c < value))


def late_rows(feed: DataFrame, delay_us: int = 300_000_000, buckets: int = 1000) -> DataFrame:
    """One row per arrival (ingested_at, seq) with its copies ``n`` and ``late``.

    ``late``: created_at is more than the delay before the greatest
    created_at of the rows that arrived earlier. Rows equal in
    (ingested_at, seq) are copies, so they are collapsed first: a large
    group of copies becomes one row. A running maximum over the whole
    arrival order would be one task, so arrivals are cut into ``buckets``
    ranges of about equal size at approximate quantiles of the arrival time.
    A time that fills several ranges by itself, such as that of a file landed
    at once, is cut further at quantiles of ``seq``. A running maximum inside
    each range is joined by the maximum over all earlier ranges, from a
    summary with one row per range, broadcast back.
    """
    arrivals = feed.groupBy("ingested_at", "seq").agg(
        F.count(F.lit(1)).alias("n"), F.max("created_at").alias("created_at"))
    us = F.unix_micros("ingested_at")
    probs = [i / buckets for i in range(1, buckets)]
    # At most ``buckets - 1`` cut points of each kind, whatever the data size.
    times, seqs = arrivals.agg(F.percentile_approx(us, probs, 10_000), F.percentile_approx("seq", probs, 10_000)).first()
    crowded = [t for t, n in Counter(times or []).items() if n > 1]

    # A crowded time is itself a cut, so it is the last one of its range.
    alone = F.coalesce(us.isin(crowded), F.lit(False))
    keyed = arrivals.withColumn("_b", F.struct(
        cuts_below(us, times).alias("time"), alone.cast("int").alias("alone"),
        F.when(alone, cuts_below(F.col("seq"), seqs)).otherwise(0).alias("seq")))
    inside = Window.partitionBy("_b").orderBy("ingested_at", "seq").rowsBetween(
        Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_prev_in", F.max("created_at").over(inside))
    per_bucket = keyed.groupBy("_b").agg(F.max("created_at").alias("_bmax"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_b", F.max("_bmax").over(earlier).alias("_prev_out"))
    joined = keyed.join(F.broadcast(prefix), "_b", "left")
    prev = F.greatest("_prev_in", "_prev_out")
    late = F.coalesce(F.unix_micros("created_at") < F.unix_micros(prev) - F.lit(delay_us), F.lit(False))
    return joined.withColumn("late", late).drop("_b", "_prev_in", "_prev_out")
