"""Conversations: posts joined to the root of their replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.operators.graph import roots


def post_roots(posts: DataFrame) -> DataFrame:
    """``(uri, root_uri, depth)`` of every post, one row per uri.

    A post replies to ``reply_to``, unless that is null or empty. Its root is
    the first post on the way up that replies to none or is not in ``posts``;
    posts that reply in a circle have the circle's least uri as their root.
    """
    replies = posts.where(F.length("reply_to") > 0).select(F.col("uri").alias("node"), F.col("reply_to").alias("parent"))
    found = roots(replies).select(F.col("node").alias("uri"), F.col("root").alias("root_uri"), F.col("steps").alias("depth"))
    starts = posts.where(~F.coalesce(F.length("reply_to") > 0, F.lit(False)))
    return found.unionByName(starts.select("uri", F.col("uri").alias("root_uri"), F.lit(0).cast("long").alias("depth")))


def conversation_threads(posts: DataFrame) -> DataFrame:
    """One row per conversation: its size, authors, greatest depth and time span.

    ``root_found`` tells whether the root is itself among ``posts``, which hold
    one row per uri. Authors are combined before they are counted, so that a
    conversation with a large share of all posts costs no single task.
    """
    placed = posts.select("uri", "author_did", "created_at").join(post_roots(posts), "uri")
    by_author = placed.groupBy("root_uri", "author_did").agg(
        F.count(F.lit(1)).alias("posts"), F.max("depth").alias("depth"), F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"), F.max(F.col("uri") == F.col("root_uri")).alias("root_found"))
    return by_author.groupBy("root_uri").agg(
        F.max("root_found").alias("root_found"), F.sum("posts").cast("long").alias("posts"),
        F.count("author_did").cast("long").alias("unique_authors"), F.max("depth").alias("depth"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
