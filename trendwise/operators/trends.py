"""Growth, confidence, thresholds, ranking: from occurrences to trend alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwise.config import TrendConfig, epoch_micros
from trendwise.operators.windows import (
    KEY, _offsets, coverage_filter, sample_posts, spread, timed, window_bounds, with_pane,
)
from trendwise.plans.joins import size_checked_broadcast
from trendwise.session import stored

# Trend rows, spread over their panes, that a join may broadcast.
BROADCAST_ROWS = 250_000


def growth_expr(c="count", p="previous_count") -> Column:
    """Percent change against the previous window: ``100 (c - p) / max(p, 1)``, always finite."""
    c, p = F.col(c).cast("double"), F.col(p).cast("double")
    return F.lit(100.0) * (c - p) / F.greatest(p, F.lit(1.0))


def confidence_expr(c="count", p="previous_count") -> Column:
    """``d^2 / (d^2 + c + p)`` with ``d = max(c - p, 0)``.

    One minus Cantelli's bound on a rise of ``d`` when both counts share a
    Poisson rate (given ``c + p``, ``d`` then has mean 0 and variance
    ``c + p``). A ranking score in [0, 1); it needs no error function.
    """
    c, p = F.col(c).cast("double"), F.col(p).cast("double")
    d = F.when(c > p, c - p).otherwise(F.lit(0.0))
    return d * d / (d * d + c + p)


def window_change(occ: DataFrame, cfg: TrendConfig, keys: tuple[str, ...] = (KEY,),
                  spelling: bool = False) -> DataFrame:
    """Per window and keyword: count ``c`` and the previous window's count ``p``.

    One aggregate over double-width windows, no self-join: a pane counts
    towards the current windows ``W`` holding it and towards the previous
    window of the ``k`` windows after them. Only windows inside the
    coverage are built, and rows with ``c = 0`` are dropped.
    """
    panes = with_pane(timed(occ), cfg)
    aggs = [F.count(F.lit(1)).alias("_n")]
    if spelling:
        aggs.append(F.min("keyword").alias("_kw"))
    return changes_from_panes(panes.groupBy("_pane", *keys).agg(*aggs), cfg, keys, spelling)


def changes_from_panes(per_pane: DataFrame, cfg: TrendConfig, keys: tuple[str, ...] = (KEY,),
                       spelling: bool = False) -> DataFrame:
    """:func:`window_change` from per-pane counts ``_n`` (and spellings ``_kw``).

    A keyword has one row per pane, however often it is used, so its panes are
    brought together before they are spread to windows: each row travels once
    instead of once for every window.
    """
    k = cfg.panes
    spreads = per_pane.repartition(*keys).select("*", _offsets(2 * k))
    spreads = spreads.withColumn("_w", F.col("_pane") - F.lit(k - 1) + F.col("_j"))
    spreads = spreads.where(coverage_filter(cfg))
    cur = F.col("_j") < F.lit(k)
    aggs = [F.sum(F.when(cur, F.col("_n")).otherwise(F.lit(0))).alias("count"),
            F.sum(F.when(~cur, F.col("_n")).otherwise(F.lit(0))).alias("previous_count")]
    if spelling:
        aggs.append(F.min(F.when(cur, F.col("_kw"))).alias("keyword"))
    out = spreads.groupBy("_w", *keys).agg(*aggs).where(F.col("count") > 0)
    return out.select("_w", *keys, *[c for c in ["keyword"] if spelling],
                      F.col("count").cast("long"), F.col("previous_count").cast("long"),
                      *window_bounds(cfg))


def scored(occ: DataFrame, cfg: TrendConfig, keys: tuple[str, ...] = (KEY,)) -> DataFrame:
    """Window change with growth_rate and confidence_score."""
    ch = window_change(occ, cfg, keys)
    return ch.withColumn("growth_rate", growth_expr()).withColumn("confidence_score", confidence_expr())


def growth_rate(occ: DataFrame, cfg: TrendConfig) -> DataFrame:
    ch = window_change(occ, cfg)
    return ch.select("window_start", "window_end", KEY, "count", "previous_count",
                     growth_expr().alias("growth_rate"))


def confidence_score(occ: DataFrame, cfg: TrendConfig) -> DataFrame:
    ch = window_change(occ, cfg)
    return ch.select("window_start", KEY, "count", "previous_count",
                     confidence_expr().alias("confidence_score"))


def passes_counts(cfg: TrendConfig) -> Column:
    return ((F.col("count") >= cfg.min_frequency)
            & (F.col("growth_rate") >= cfg.min_growth)
            & (F.col("confidence_score") >= cfg.min_confidence))


def candidate_panes(candidates: DataFrame, cfg: TrendConfig, keys: tuple[str, ...] = (KEY,)) -> DataFrame:
    """``_window, keys, _pane``: the panes of every candidate's window."""
    first = candidates.select(F.col("_w").alias("_window"), *keys, F.col("_w").alias("_first"))
    return spread(first, ["_window", *keys], cfg.panes, pane="_first", sign=1).withColumnRenamed("_w", "_pane")


def candidate_authors(uses: DataFrame, candidates: DataFrame, cfg: TrendConfig,
                      keys: tuple[str, ...] = (KEY,)) -> DataFrame:
    """Exact distinct authors, computed only for candidate (window, keyword) rows.

    ``uses`` comes from :func:`post_keywords`. The candidates are spread to
    their panes and meet the uses there, so that no other use is copied or
    shuffled; authors are then counted in two steps.
    """
    hits = (uses.select("_pane", *keys, "author_did")
            .join(size_checked_broadcast(candidate_panes(candidates, cfg, keys), BROADCAST_ROWS), ["_pane", *keys]))
    distinct = hits.select(F.col("_window").alias("_w"), *keys, "author_did").distinct()
    return distinct.groupBy("_w", *keys).agg(F.count(F.lit(1)).cast("long").alias("unique_authors"))


def rank_within(df: DataFrame, cfg: TrendConfig, part: list[str]) -> DataFrame:
    """Rank 1.. by confidence, growth, count descending, keyword ascending; keep the top k."""
    w = Window.partitionBy(*part).orderBy(
        F.col("confidence_score").desc(), F.col("growth_rate").desc(),
        F.col("count").desc(), F.col(KEY).asc())
    return (df.withColumn("rank", F.row_number().over(w).cast("long"))
            .where(F.col("rank") <= cfg.top_k))


def rank_trends(counts: DataFrame, cfg: TrendConfig) -> DataFrame:
    """Apply thresholds to scored count rows and rank per window.

    ``counts`` carries window_start, window_end, normalized_keyword, count,
    unique_authors, growth_rate and confidence_score.
    """
    kept = counts.where(passes_counts(cfg) & (F.col("unique_authors") >= cfg.min_authors))
    ranked = rank_within(kept, cfg, ["window_start"])
    return ranked.select("window_start", "window_end", F.col(KEY).alias("keyword"),
                         F.col("count").alias("frequency"), "growth_rate", "confidence_score",
                         "unique_authors", "rank")


def alert_bound(cfg: TrendConfig) -> int | None:
    """Upper bound on alert rows per group value: top_k per window of the coverage."""
    if cfg.coverage is None:
        return None
    lo, hi = (epoch_micros(t) for t in cfg.coverage)
    return cfg.top_k * max(0, (hi - lo) // cfg.slide_us + 1)


def post_keywords(occ: DataFrame, cfg: TrendConfig, keys: tuple[str, ...] = (KEY,)) -> DataFrame:
    """Pane, keyword, post, author and time of every occurrence, each counting as ``_n`` = 1.

    The compact form every later step reads: counts sum ``_n``, authors take
    distinct ``author_did``, samples take (uri, created_at). It needs no
    shuffle, and the rows of one post stay together, which stores them well.
    """
    return with_pane(timed(occ), cfg).select("_pane", *keys, "uri", F.lit(1).cast("long").alias("_n"),
                                             "author_did", "created_at")


def trend_candidates(uses: DataFrame, cfg: TrendConfig, keys: tuple[str, ...] = (KEY,)) -> DataFrame:
    """Scored windows and keywords that pass all thresholds, from :func:`post_keywords`.

    Authors are counted only where the counts pass; these rows are stored, as
    several steps read them.
    """
    sc = changes_from_panes(uses.groupBy("_pane", *keys).agg(F.sum("_n").alias("_n")), cfg, keys)
    sc = sc.withColumn("growth_rate", growth_expr()).withColumn("confidence_score", confidence_expr())
    candidates = stored(sc.where(passes_counts(cfg)), "rising-keywords")
    authors = candidate_authors(uses, candidates, cfg, keys)
    return candidates.join(authors, ["_w", *keys]).where(F.col("unique_authors") >= cfg.min_authors)


def detect_trends(occ: DataFrame, cfg: TrendConfig, group: tuple[str, ...] = ()) -> DataFrame:
    """Ranked trend alerts from keyword occurrences (see :func:`detect_trends_with_posts`)."""
    return detect_trends_with_posts(occ, cfg, group)[0]


def detect_trends_with_posts(occ: DataFrame, cfg: TrendConfig,
                             group: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Ranked trend alerts, and the stored (pane, keyword, post) table behind them.

    Occurrences are stored once in their compact form, so the three steps that
    need them (window counts, authors of the candidates, samples of the ranked
    rows) do not each deduplicate the feed again. Only counts per pane and
    keyword are shuffled for all keywords. Then: thresholds on counts, authors
    for the survivors only, the author threshold, ranking per window (and per
    ``group`` value), and samples for the ranked rows.
    """
    keys = (*group, KEY)
    uses = stored(post_keywords(occ, cfg, keys), "keyword-uses")
    ranked = stored(rank_within(trend_candidates(uses, cfg, keys), cfg, [*group, "_w"]), "ranked-keywords")
    samples = sample_posts(uses, ranked.select("window_start", "window_end", *keys), cfg, keys,
                           broadcast_bound=ranked.count())
    out = ranked.join(samples, ["window_start", *keys], "left")
    alerts = out.select(*group, F.col(KEY).alias("keyword"), F.col("count").alias("frequency"),
                        "growth_rate", "confidence_score", "window_start", "window_end",
                        F.coalesce("sample_posts", F.array().cast("array<string>")).alias("sample_posts"),
                        "unique_authors", "rank")
    return alerts, uses
