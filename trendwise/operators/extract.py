"""Enrichment and extraction: hashtags, mentions, language, keywords and phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwise.functions.text import (
    handle_form, hashtags_of, keyword_passes, mention_handles_of, normal_form,
    tokens_of, words_of,
)
from trendwise.operators.posts import empty_list
from trendwise.plans.joins import size_checked_broadcast


def extract_hashtags(posts: DataFrame) -> DataFrame:
    """(uri, hashtags): tags parsed from the text; supplied tags are ignored."""
    return posts.select("uri", hashtags_of("text").alias("hashtags"))


def current_handles(handles: DataFrame) -> DataFrame:
    """Handle lookup with one current holder per handle.

    The match form is the trimmed, lower-cased handle; its holder is the row
    with the latest ``updated_at`` (ties to the least did), so a released
    handle taken by another account maps to the later account. The
    ``row_number <= 1`` filter is planned as a window group limit, which
    also runs before the shuffle, bounding what a hot handle sends.
    """
    keyed = handles.select(handle_form("handle").alias("handle"), "did", "updated_at")
    w = Window.partitionBy("handle").orderBy(F.col("updated_at").desc(), F.col("did").asc())
    return (keyed.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def resolve_mentions(posts: DataFrame, lookup: DataFrame, keep: tuple[str, ...] = (),
                     broadcast_rows: int = 250_000) -> DataFrame:
    """(uri, *keep, mentions): supplied DIDs merged with @handles resolved through ``lookup``.

    Only posts whose text names a handle go through the join and the
    regrouping by uri, carrying their ``keep`` columns along; every other
    post is finished with narrow expressions, so no join of all posts is
    needed. The lookup is broadcast only after its row count is checked; a
    larger lookup takes a shuffle join, where adaptive execution splits
    partitions of popular handles.
    """
    base = posts.select("uri", "text", "mentions", *[c for c in keep if c not in ("uri", "text", "mentions")])
    base = base.withColumn("_handles", mention_handles_of("text"))
    supplied = F.coalesce(F.col("mentions"), empty_list())
    carried = [c for c in keep if c != "uri"]
    plain = (base.where(F.size("_handles") == 0)
             .select("uri", *carried, F.array_sort(F.array_distinct(supplied)).alias("mentions")))
    named = (base.where(F.size("_handles") > 0)
             .select("uri", F.struct(*carried, supplied.alias("_supplied")).alias("_row"),
                     F.explode(F.array_distinct("_handles")).alias("handle")))
    right = size_checked_broadcast(lookup.select("handle", "did"), broadcast_rows)
    joined = named.join(right, "handle", "left")
    resolved = joined.groupBy("uri").agg(
        F.first("_row").alias("_row"), F.collect_set("did").alias("_dids"))
    merged = F.array_sort(F.array_distinct(F.concat("_row._supplied", "_dids")))
    resolved = resolved.select("uri", *[F.col(f"_row.{c}").alias(c) for c in carried],
                               merged.alias("mentions"))
    return plain.unionByName(resolved)


def extract_mentions(posts: DataFrame, handles: DataFrame) -> DataFrame:
    """(uri, mentions) with the current handle lookup built from ``handles``."""
    return resolve_mentions(posts, current_handles(handles))


def language_guess(text_col, profiles: dict[str, list[str]]):
    """Language whose stop words cover most distinct words of the text.

    Ties go to the smaller code; no hit, null or empty text gives null.
    Each language is scored with one ``array_intersect`` against its
    profile, so no shuffle or join is needed.
    """
    words = F.array_distinct(words_of(text_col))
    codes = sorted(profiles)
    if not codes:
        return F.lit(None).cast("string")
    scores = F.array(*[
        F.struct(F.size(F.array_intersect(words, F.array(*[F.lit(w) for w in profiles[c]]))).alias("hits"),
                 F.lit(-place).alias("order"), F.lit(c).alias("code"))
        for place, c in enumerate(codes)])
    return F.array_max(F.filter(scores, lambda s: s["hits"] > 0))["code"]


def detect_language(posts: DataFrame, profiles: dict[str, list[str]]) -> DataFrame:
    """(uri, language): the supplied language, else a stop-word guess."""
    return posts.select(
        "uri", F.coalesce(F.col("language"), language_guess("text", profiles)).alias("language"))


def extract_keywords(posts: DataFrame, stopwords: list[str], carry: tuple[str, ...] = (),
                     min_length: int = 3) -> DataFrame:
    """One row per keyword occurrence: uri, position, author, time, spelling, normal form.

    Tokens are numbered from 0 after URLs and '@' runs are blanked; repeats
    within a post all count. Narrow: no shuffle.
    """
    exploded = posts.where(F.col("text").isNotNull()).select(
        *carry, "uri", "author_did", "created_at",
        F.posexplode(tokens_of("text")).alias("position", "keyword"))
    return (exploded.where(keyword_passes(F.col("keyword"), stopwords, min_length))
            .select(*carry, "uri", F.col("position").cast("long").alias("position"), "author_did",
                    "created_at", "keyword", F.lower("keyword").alias("normalized_keyword")))


def extract_phrases(posts: DataFrame, stopwords: list[str], n: int = 2,
                    min_length: int = 3) -> DataFrame:
    """One row per run of ``n`` adjacent tokens that all pass the keyword test.

    Built from the token array with higher-order functions, so adjacency
    needs no self-join; ``n = 1`` gives the keyword occurrences.
    """
    toks = tokens_of("text")
    staged = posts.where(F.col("text").isNotNull()).select(
        "uri", "author_did", "created_at", toks.alias("_toks"))
    staged = staged.withColumn("_ok", F.transform("_toks", lambda t: keyword_passes(t, stopwords, min_length)))
    starts = F.when(F.size("_toks") >= n, F.sequence(F.lit(0), F.size("_toks") - n)) \
        .otherwise(F.array().cast("array<int>"))
    grams = F.transform(starts, lambda i: F.struct(
        i.alias("p"),
        F.forall(F.slice("_ok", i + 1, n), lambda x: x).alias("ok"),
        F.array_join(F.slice("_toks", i + 1, n), " ").alias("kw")))
    exploded = staged.select("uri", "author_did", "created_at",
                             F.explode(F.filter(grams, lambda g: g["ok"])).alias("g"))
    return exploded.select(
        "uri", F.col("g.p").cast("long").alias("position"), "author_did", "created_at",
        F.col("g.kw").alias("keyword"), F.lower("g.kw").alias("normalized_keyword"))


def normalize_keywords(spellings: DataFrame) -> DataFrame:
    """(keyword, normalized_keyword) per distinct spelling whose normal form is not empty."""
    distinct = spellings.select("keyword").distinct()
    normed = distinct.select("keyword", normal_form("keyword").alias("normalized_keyword"))
    return normed.where(F.col("keyword").isNotNull() & (F.length("normalized_keyword") > 0))


def hashtag_occurrences(posts: DataFrame) -> DataFrame:
    """One row per post and distinct lower-cased tag, shaped like keyword occurrences."""
    tags = F.array_distinct(F.transform(hashtags_of("text"), lambda t: F.lower(t)))
    exploded = posts.select("uri", "author_did", "created_at",
                            F.posexplode(tags).alias("position", "normalized_keyword"))
    return exploded.select("uri", F.col("position").cast("long").alias("position"),
                           "author_did", "created_at",
                           F.col("normalized_keyword").alias("keyword"), "normalized_keyword")


def enrich_posts(deduped: DataFrame, lookup: DataFrame,
                 profiles: dict[str, list[str]]) -> DataFrame:
    """Complete post records from deduplicated feed rows.

    Hashtags come from the text, mentions from supplied DIDs plus resolved
    handles, and a missing language from its stop-word guess; no list is null.
    """
    filled = deduped.select(
        "uri", "author_did", "text", "created_at",
        F.coalesce(F.col("language"), language_guess("text", profiles)).alias("language"),
        "reply_to", "mentions", hashtags_of("text").alias("hashtags"))
    keep = ("author_did", "text", "created_at", "language", "reply_to", "hashtags")
    return resolve_mentions(filled, lookup, keep).select(
        "uri", "author_did", "text", "created_at", "language", "reply_to", "mentions", "hashtags")
