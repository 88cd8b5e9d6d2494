"""Post gates: conform to the post schema, deduplicate, quarantine bad clocks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise import schemas

def empty_list():
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


def conform_posts(df: DataFrame) -> DataFrame:
    """Project rows onto the eight post columns.

    Null lists become ``[]``; every other value passes through unchanged,
    so no post is rejected for its values and row counts are preserved.
    """
    cols = set(df.columns)

    def opt(name, dtype):
        return F.col(name) if name in cols else F.lit(None).cast(dtype)

    return df.select(
        F.col("uri"), F.col("author_did"), opt("text", "string"),
        opt("created_at", "timestamp"), opt("language", "string"),
        opt("reply_to", "string"),
        F.coalesce(opt("mentions", "array<string>"), empty_list()).alias("mentions"),
        F.coalesce(opt("hashtags", "array<string>"), empty_list()).alias("hashtags"),
    )


def choose_one(df: DataFrame, key: str, order: list) -> DataFrame:
    """Keep one row per ``key``: the least by ``order``, a list of columns.

    Implemented as a ``min_by`` aggregate so that repeats collapse in the
    map-side partial aggregation: a key holding a large share of all rows
    never gathers in a single task.
    """
    payload = F.struct(*[F.col(c) for c in df.columns])
    chosen = df.groupBy(key).agg(F.min_by(payload, F.struct(*order)).alias("_row"))
    return chosen.select("_row.*")


def _nulls_last(c: str):
    return [F.col(c).isNull(), F.col(c)]


# Columns that decide which copy of a post is kept.
CHOICE_COLUMNS = ["uri", "created_at", "author_did", "text", "seq", "ingested_at"]


def dedupe_posts(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``uri``, chosen deterministically among repeats and re-synced copies.

    The chosen row has the least ``created_at`` (null last), then the least
    author, then the least text (null last), then the least ``seq`` and
    ``ingested_at``. Nothing else is filtered. With ``columns``, only those
    (plus the choice columns) are carried, so the scan reads nothing else;
    the chosen copy is the same.
    """
    if columns is not None:
        feed = feed.select(*CHOICE_COLUMNS, *[c for c in columns if c not in CHOICE_COLUMNS])
    order = (_nulls_last("created_at") + [F.col("author_did")]
             + _nulls_last("text") + [F.col("seq"), F.col("ingested_at")])
    return choose_one(feed, "uri", order)


def clock_reason(skew: timedelta = timedelta(minutes=5)):
    """Why a feed row's event time cannot be windowed, or null when it can."""
    limit = F.col("ingested_at") + F.expr(f"make_dt_interval(0, 0, 0, {skew.total_seconds()})")
    return (F.when(F.col("created_at").isNull(), F.lit("null_time"))
            .when(F.col("created_at") > limit, F.lit("future_time")))


def split_bad_clocks(feed: DataFrame, skew: timedelta = timedelta(minutes=5)
                     ) -> tuple[DataFrame, DataFrame]:
    """Split feed rows into (passed, quarantined with ``reason``).

    A missing event time, or one later than arrival plus ``skew``, would
    corrupt event-time windows and the watermark; old times are merely late
    and pass. Passed plus quarantined rows equal the input.
    """
    tagged = feed.withColumn("reason", clock_reason(skew))
    passed = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return passed, quarantined


def quarantine_bad_clocks(feed: DataFrame, skew: timedelta = timedelta(minutes=5)) -> DataFrame:
    """The quarantined rows of :func:`split_bad_clocks`, with their reason."""
    return split_bad_clocks(feed, skew)[1].select(*schemas.FEED_COLUMNS, "reason")
