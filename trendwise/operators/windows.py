"""Sliding event-time windows over keyword occurrences.

Windows are half-open, UTC, aligned to the Unix epoch: window ``W`` starts
at ``W * slide`` and covers the slide-wide panes ``W .. W + k - 1`` with
``k = size / slide``. Where only counts are needed they are summed per pane
and then spread to the ``k`` windows of each pane ("No Pane, No Gain", Li et
al. 2005), so the shuffle carries pane aggregates rather than ``k`` copies
of every row. Distinct authors do not add across panes: exact counts group
on (window, keyword, author) before counting, approximate ones merge
per-pane HLL sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwise.config import TrendConfig, epoch_micros
from trendwise.functions.time import floor_index, index_start
from trendwise.plans.joins import bounded_broadcast

KEY = "normalized_keyword"


def _offsets(n: int, start: int = 0) -> Column:
    return F.explode(F.array(*[F.lit(j) for j in range(start, start + n)])).alias("_j")


def spread(df: DataFrame, cols: list, k: int, pane: str = "_pane", sign: int = -1) -> DataFrame:
    """Copy each row to the ``k`` windows ``_w = pane + sign * j`` (j = 0..k-1)."""
    out = df.select(*cols, pane, _offsets(k))
    return out.select(*cols, (F.col(pane) + F.lit(sign) * F.col("_j")).alias("_w"))


def timed(occ: DataFrame) -> DataFrame:
    """Occurrences that can be windowed (event time present)."""
    return occ.where(F.col("created_at").isNotNull())


def with_pane(occ: DataFrame, cfg: TrendConfig) -> DataFrame:
    return occ.withColumn("_pane", floor_index("created_at", cfg.slide_us))


def window_bounds(cfg: TrendConfig, index: str = "_w") -> list[Column]:
    start = index_start(index, cfg.slide_us)
    end = F.timestamp_micros(F.col(index) * F.lit(cfg.slide_us) + F.lit(cfg.size_us))
    return [start.alias("window_start"), end.alias("window_end")]


def coverage_filter(cfg: TrendConfig, index: str = "_w") -> Column:
    """Windows whose previous window starts at or after coverage start and that end by coverage end."""
    if cfg.coverage is None:
        return F.lit(True)
    lo, hi = (epoch_micros(t) for t in cfg.coverage)
    start_us = F.col(index) * F.lit(cfg.slide_us)
    return (start_us - F.lit(cfg.size_us) >= F.lit(lo)) & (start_us + F.lit(cfg.size_us) <= F.lit(hi))


def keyword_counts(occ: DataFrame, cfg: TrendConfig, keys: tuple[str, ...] = (KEY,)) -> DataFrame:
    """Windowed count records: occurrences, distinct authors and least spelling per window and keyword.

    One row per window (inside the coverage, if one is set) and keyword with at
    least one occurrence. Two
    aggregation steps keep a hot keyword from landing in one task: authors
    are first combined per (window, keyword, author), then counted.
    Occurrences are dealt by keyword, author and a cell of ``8 k`` windows, and
    copied to their windows only there: all but those near the end of a cell
    travel once.
    """
    k = cfg.panes

    def cell(index: Column) -> Column:
        return F.floor(index / F.lit(8 * k)).cast("long")

    pane = F.col("_pane")
    dealt = (with_pane(timed(occ), cfg)
             .select(*keys, "author_did", F.col("keyword").alias("_kw"), "_pane",
                     F.explode(F.array_distinct(F.array(cell(pane - F.lit(k - 1)), cell(pane)))).alias("_cell"))
             .repartition("_cell", *keys, "author_did"))
    spreads = spread(dealt, ["_cell", *keys, "author_did", "_kw"], k).where(
        (F.col("_cell") == cell(F.col("_w"))) & coverage_filter(cfg))
    per_author = spreads.groupBy("_cell", "_w", *keys, "author_did").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_kw").alias("_kw"))
    counts = per_author.groupBy("_w", *keys).agg(
        F.sum("_n").alias("count"), F.count(F.lit(1)).alias("unique_authors"),
        F.min("_kw").alias("keyword"))
    extra = [c for c in keys if c != KEY]
    return counts.select(*extra, "keyword", F.col("count").cast("long").alias("count"),
                         *window_bounds(cfg), F.col("unique_authors").cast("long"), KEY)


def unique_authors(occ: DataFrame, cfg: TrendConfig, exact: bool = True) -> DataFrame:
    """Distinct authors per window and keyword: exact, or from bounded sketches."""
    if not exact:
        return unique_authors_approx(occ, cfg)
    counts = keyword_counts(occ, cfg)
    return counts.select("window_start", "window_end", KEY, "unique_authors")


def unique_authors_approx(occ: DataFrame, cfg: TrendConfig, lg_k: int = 12) -> DataFrame:
    """Approximate distinct authors per window and keyword with fixed-size state.

    Each (pane, keyword) keeps one HLL sketch of ``2**lg_k`` buckets; windows
    union the sketches of their panes. Memory per row is bounded whatever
    the author count, and sketches of small sets are exact.
    """
    k = cfg.panes
    sketches = (with_pane(timed(occ), cfg).groupBy("_pane", KEY)
                .agg(F.hll_sketch_agg("author_did", lg_k).alias("_sk")))
    merged = spread(sketches, [KEY, "_sk"], k).groupBy("_w", KEY).agg(F.hll_union_agg("_sk").alias("_sk"))
    est = F.greatest(F.lit(1), F.round(F.hll_sketch_estimate("_sk"))).cast("long")
    return merged.select(*window_bounds(cfg), KEY, est.alias("unique_authors"))


def sample_posts(occ: DataFrame, trends: DataFrame, cfg: TrendConfig,
                 keys: tuple[str, ...] = (KEY,), bounded: bool = False,
                 broadcast_bound: int | None = None, max_broadcast: int = 500_000) -> DataFrame:
    """Up to ``cfg.samples`` example post URIs per trend.

    ``trends`` has ``window_start``, ``window_end`` and ``keys``. The
    earliest distinct posts by (created_at, uri) are chosen; with
    ``bounded`` the posts with the least URI hash, which needs no ordering
    by time but is equally independent of input order and partitioning.
    Occurrences meet trends on (pane, keyword), so only panes of trend
    windows are read; the trend side is broadcast when ``broadcast_bound``
    (a proven upper bound on its rows) fits. The top-k filter is planned as a
    window group limit, which also runs before the shuffle, so each task
    sends at most ``samples`` posts per trend.
    """
    k = cfg.panes
    first_pane = floor_index("window_start", cfg.slide_us)
    trend_panes = spread(trends.withColumn("_first", first_pane),
                         ["window_start", "window_end", *keys], k, pane="_first", sign=1)
    trend_panes = trend_panes.withColumnRenamed("_w", "_pane")
    if broadcast_bound is not None:
        trend_panes = bounded_broadcast(trend_panes, broadcast_bound * k, max_broadcast)
    if "_pane" not in occ.columns:
        occ = with_pane(timed(occ), cfg)
    hits = (occ.select("_pane", *keys, "uri", "created_at")
            .join(trend_panes, ["_pane", *keys])
            .where((F.col("created_at") >= F.col("window_start"))
                   & (F.col("created_at") < F.col("window_end"))))
    part = ["window_start", *keys]
    if bounded:
        order = [F.xxhash64("uri"), F.col("uri")]
    else:
        order = [F.col("created_at"), F.col("uri")]
    ranked = hits.withColumn("_r", F.dense_rank().over(Window.partitionBy(*part).orderBy(*order)))
    kept = ranked.where(F.col("_r") <= cfg.samples)
    if bounded:
        item = F.struct(F.xxhash64("uri").alias("h"), F.col("uri").alias("uri"))
    else:
        item = F.struct(F.col("created_at").alias("t"), F.col("uri").alias("uri"))
    grouped = kept.groupBy(*part).agg(F.array_sort(F.collect_set(item)).alias("_s"))
    return grouped.select(*part, F.transform("_s", lambda s: s["uri"]).alias("sample_posts"))
