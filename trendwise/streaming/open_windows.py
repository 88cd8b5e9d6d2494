"""Posts, or uses of keywords, that open windows still need, kept between the micro-batches of a stream.

Windows overlap and every post has many keywords, so stream state by window and
keyword would hold each post dozens of times. Here a post is stored once. Each
micro-batch writes its accepted posts, together with the earlier ones that will
be needed after it, into a folder named after the batch. The windows that close
are computed from that folder and the one before as a batch job. A micro-batch
that runs again after a crash finds the folder before it unchanged and
overwrites its own.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise.config import TrendConfig, epoch_micros
from trendwise.operators import trends
from trendwise.operators.windows import KEY
from trendwise.plans.joins import size_checked_broadcast
from trendwise.session import remove_made, stored

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
POST_COLUMNS = ["uri", "author_did", "text", "created_at"]
# Rows that a pane and keyword may have when they are carried on in bounded mode.
BUSY = 100
# Independent min-hash picks of posts in bounded mode; the first ``samples``
# distinct ones are reported.
SAMPLE_SEEDS = 32


class OpenWindows:
    """Store below ``path``; windows close ``delay`` after the latest event time of earlier micro-batches.

    That is when the stream's watermark passes their end, so no later post can
    belong to them. ``carry`` may reduce the rows of earlier micro-batches.
    """

    def __init__(self, spark: SparkSession, path: str, cfg: TrendConfig, delay: timedelta = timedelta(minutes=5),
                 carry: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.path, self.cfg, self.delay, self.carry = spark, path, cfg, delay, carry
        self.made: list[str] = []

    def add(self, rows: DataFrame, batch_id: int) -> tuple[DataFrame, TrendConfig | None]:
        """Store the rows of one micro-batch, which have a ``created_at``.

        Returns the rows that closing windows need and the settings whose coverage holds exactly
        the windows that close now, or None if none does.
        """
        before = closed = past = None
        columns, schema = rows.columns, rows.withColumn("closed", F.lit(None).cast("long")).schema
        if batch_id > 0:
            earlier = self._folder(batch_id - 1)
            latest, before = (self.spark.read.schema(schema).parquet(earlier)
                              .agg(F.max(F.unix_micros("created_at")), F.max("closed")).first())
            still_open = F.lit(True)
            if latest is not None:
                closed = latest - self.delay // timedelta(microseconds=1)
                closed = closed if before is None else max(closed, before)
                still_open = F.unix_micros("created_at") >= closed - 2 * self.cfg.size_us
                past = self.spark.read.schema(schema).parquet(earlier).where(~still_open)
            kept = rows.sparkSession.read.schema(schema).parquet(earlier).where(still_open)
            rows = self.carry(kept.select(*columns)).unionByName(rows)
        folder = self._folder(batch_id)
        rows.withColumn("closed", F.lit(closed).cast("long")).write.mode("overwrite").parquet(folder)
        self.made.append(folder)
        if len(self.made) > 2:
            remove_made(self.spark, self.made.pop(0))
        found = self.spark.read.schema(schema).parquet(folder)
        return found if past is None else found.unionByName(past), self._closing(before, closed)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _closing(self, before: int | None, closed: int | None) -> TrendConfig | None:
        """Settings that cover the windows ending after ``before`` and by ``closed``."""
        if closed is None or closed == before:
            return None
        low = datetime(1, 1, 1, tzinfo=timezone.utc)
        if before is not None:
            low = EPOCH + timedelta(microseconds=before + 1 - 2 * self.cfg.size_us)
        high = EPOCH + timedelta(microseconds=closed)
        if self.cfg.coverage is not None:
            low, high = max(low, self.cfg.coverage[0]), min(high, self.cfg.coverage[1])
        return self.cfg.with_(coverage=(low, high)) if epoch_micros(low) < epoch_micros(high) else None


def keyword_uses(occ: DataFrame, cfg: TrendConfig) -> DataFrame:
    """Uses of keywords with room for a sketch of many authors, as :func:`condense` makes them."""
    return trends.post_keywords(occ, cfg).withColumn("_authors", F.lit(None).cast("binary"))


def _sketch() -> Column:
    """Sketch of the authors of single uses and of condensed ones."""
    single = F.hll_sketch_agg(F.when(F.col("_authors").isNull() & (F.col("_n") > 0), F.col("author_did")), 12)
    many = F.hll_union_agg("_authors")
    return F.when(F.count("_authors") > 0, F.hll_union(single, many)).otherwise(single)


def _picks(uses: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct posts ``_posts`` with the least hash of each seed, in the order of the seeds."""
    picks = [F.min(F.when(F.col("uri").isNotNull(), F.struct(F.xxhash64("uri", F.lit(seed)).alias("h"), "uri", "created_at")))
             .alias(f"_s{seed}") for seed in range(SAMPLE_SEEDS)]
    posts = F.array(*[F.when(F.col(f"_s{i}").isNotNull(), F.struct(f"_s{i}.uri", f"_s{i}.created_at")) for i in range(SAMPLE_SEEDS)])
    return uses.groupBy(*keys).agg(*picks).select(*keys, F.array_distinct(F.filter(posts, lambda p: p.isNotNull())).alias("_posts"))


def condense(uses: DataFrame) -> DataFrame:
    """Replace the uses of every busy pane and keyword by their number, a sketch of their authors and a few posts.

    The posts are those that samples may be taken from and count as no use. No
    keyword keeps more than ``BUSY`` rows in a pane, however often it is used.
    """
    keys = ["_pane", KEY]
    busy = uses.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > BUSY).select(*keys)
    held = uses.join(busy, keys, "left_semi")
    sums = held.groupBy(*keys).agg(F.sum("_n").alias("_n"), _sketch().alias("_authors"), F.max("created_at").alias("created_at"))
    sums = sums.withColumn("uri", F.lit(None).cast("string")).withColumn("author_did", F.lit(None).cast("string"))
    posts = _picks(held, keys).select(*keys, F.inline("_posts"))
    posts = (posts.withColumn("_n", F.lit(0).cast("long")).withColumn("author_did", F.lit(None).cast("string"))
             .withColumn("_authors", F.lit(None).cast("binary")))
    return uses.join(busy, keys, "left_anti").unionByName(sums).unionByName(posts)


def sketched_trends(uses: DataFrame, cfg: TrendConfig) -> DataFrame:
    """Trend alerts from :func:`keyword_uses`, some of them condensed: exact counts, estimated authors."""
    changes = trends.changes_from_panes(uses.groupBy("_pane", KEY).agg(F.sum("_n").alias("_n")), cfg)
    scored = changes.withColumn("growth_rate", trends.growth_expr()).withColumn("confidence_score", trends.confidence_expr())
    rising = stored(scored.where(trends.passes_counts(cfg)), "rising-keywords")
    hits = uses.join(size_checked_broadcast(trends.candidate_panes(rising, cfg), trends.BROADCAST_ROWS), ["_pane", KEY])
    authors = hits.groupBy(F.col("_window").alias("_w"), KEY).agg(_sketch().alias("_authors")).select(
        "_w", KEY, F.greatest(F.lit(1), F.round(F.hll_sketch_estimate("_authors"))).cast("long").alias("unique_authors"))
    kept = rising.join(authors, ["_w", KEY]).where(F.col("unique_authors") >= cfg.min_authors)
    ranked = stored(trends.rank_within(kept, cfg, ["_w"]), "ranked-keywords")
    shown = uses.join(size_checked_broadcast(trends.candidate_panes(ranked, cfg), trends.BROADCAST_ROWS), ["_pane", KEY])
    samples = _picks(shown, ["_window", KEY]).select(
        F.col("_window").alias("_w"), KEY, F.slice(F.transform("_posts", lambda p: p["uri"]), 1, cfg.samples).alias("sample_posts"))
    return ranked.join(samples, ["_w", KEY]).select(
        F.col(KEY).alias("keyword"), F.col("count").alias("frequency"), "growth_rate", "confidence_score",
        "window_start", "window_end", "sample_posts", "unique_authors", "rank")
