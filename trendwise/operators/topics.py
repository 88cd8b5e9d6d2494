"""Trending topics: rising keywords that occur in the same posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwise.config import TrendConfig
from trendwise.operators.graph import components
from trendwise.operators.trends import BROADCAST_ROWS, post_keywords, trend_candidates
from trendwise.operators.windows import KEY, spread
from trendwise.plans.joins import size_checked_broadcast
from trendwise.session import stored

# Keywords in the order in which trends are ranked, as one comparable value.
_PLACE = ["confidence_score", "growth_rate", "count"]


def _place():
    return F.struct(*[(-F.col(c)).alias(c) for c in _PLACE], KEY)


def keyword_links(uses: DataFrame, overlap: int = 5) -> DataFrame:
    """Pairs of a window's keywords that share at least one post in ``overlap`` of those using either.

    ``uses (_w, uri, normalized_keyword, posts)`` has one row per post and
    keyword, with the keyword's number of posts. A pair can only be linked if
    neither keyword has more than ``overlap`` times the posts of the other, so
    no other pair is formed; pairs are formed within one post only.
    """
    held = uses.groupBy("_w", "uri").agg(F.array_sort(F.collect_list(F.struct(KEY, "posts"))).alias("_k")).where(F.size("_k") > 1)
    pairs = F.flatten(F.transform("_k", lambda a: F.transform(
        F.filter("_k", lambda b: (b[KEY] > a[KEY]) & (a["posts"] <= overlap * b["posts"]) & (b["posts"] <= overlap * a["posts"])),
        lambda b: F.struct(a.alias("a"), b.alias("b")))))
    shared = (held.select("_w", F.explode(pairs).alias("_p"))
              .groupBy("_w", "_p").agg(F.count(F.lit(1)).alias("both")))
    either = F.col("_p.a.posts") + F.col("_p.b.posts") - F.col("both")
    return shared.where(F.col("both") * overlap >= either).select(
        F.struct("_w", F.col(f"_p.a.{KEY}")).alias("a"), F.struct("_w", F.col(f"_p.b.{KEY}")).alias("b"))


def trending_topics(occurrences: DataFrame, cfg: TrendConfig) -> DataFrame:
    """The ``cfg.top_k`` leading topics of each window.

    All keywords that pass the thresholds take part, not only the highest
    ranked. Two of them are linked if at least a fifth of the posts that use
    either use both, and a topic is a set of keywords connected through links.
    It is named after, and ranked by, the keyword that ranks first.
    """
    posts = stored(post_keywords(occurrences, cfg), "post-keywords")
    candidates = stored(trend_candidates(posts, cfg).select("_w", "window_start", "window_end", KEY, _place().alias("place")),
                        "trend-candidates")
    uses = (spread(posts, ["uri", "author_did", KEY], cfg.panes)
            .join(size_checked_broadcast(candidates.select("_w", KEY), BROADCAST_ROWS), ["_w", KEY], "left_semi").distinct())
    uses = stored(uses, "candidate-posts")
    sizes = uses.groupBy("_w", KEY).agg(F.count(F.lit(1)).alias("posts"))
    found = components(keyword_links(uses.join(size_checked_broadcast(sizes, BROADCAST_ROWS), ["_w", KEY])))
    member = found.select("node._w", F.col(f"node.{KEY}").alias(KEY), F.col(f"component.{KEY}").alias("_group"))
    grouped = candidates.join(member, ["_w", KEY], "left").withColumn("_group", F.coalesce("_group", KEY))
    topics = grouped.groupBy("_w", "window_start", "window_end", "_group").agg(
        F.array_sort(F.collect_list("place")).alias("_places"))
    rank = F.row_number().over(Window.partitionBy("_w").orderBy(F.element_at("_places", 1)))
    leading = (topics.withColumn("rank", rank.cast("long")).where(F.col("rank") <= cfg.top_k)
               .select("_w", "window_start", "window_end", "rank", F.transform("_places", lambda p: p[KEY]).alias("keywords")))
    leading = stored(leading, "leading-topics")
    reach = (uses.join(leading.select("_w", "rank", F.explode("keywords").alias(KEY)), ["_w", KEY])
             .select("_w", "rank", "uri", "author_did").distinct()
             .groupBy("_w", "rank", "author_did").agg(F.count(F.lit(1)).alias("posts"))
             .groupBy("_w", "rank").agg(F.sum("posts").cast("long").alias("posts"), F.count("author_did").cast("long").alias("unique_authors")))
    return leading.join(reach, ["_w", "rank"]).select(
        "window_start", "window_end", "rank", F.element_at("keywords", 1).alias("topic"), "keywords", "posts", "unique_authors")
