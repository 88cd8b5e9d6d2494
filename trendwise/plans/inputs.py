"""Shared inputs of the named jobs, derived from a folder of landed tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise.operators import extract, posts
from trendwise.session import apply_runtime_defaults
from trendwise.sources.tables import read_table, stopword_list, stopword_profiles


class Inputs:
    """Lazily built DataFrames over the tables below ``base``.

    Each property is a logical plan; nothing runs until an action. The
    stop-word list is the one small piece of configuration read eagerly.
    """

    def __init__(self, spark: SparkSession, base: str):
        apply_runtime_defaults(spark)
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def feed(self) -> DataFrame:
        return self.table("post_feed")

    @property
    def posts(self) -> DataFrame:
        """One row per uri, as chosen by the dedupe rule."""
        return posts.dedupe_posts(self.feed)

    @cached_property
    def stopwords(self) -> list[str]:
        return stopword_list(self.table("stopwords"))

    @cached_property
    def profiles(self) -> dict[str, list[str]]:
        return stopword_profiles(self.table("stopwords"))

    @property
    def handles(self) -> DataFrame:
        return extract.current_handles(self.table("handles"))

    @property
    def text_posts(self) -> DataFrame:
        """Deduplicated posts with only the columns text extraction needs."""
        return posts.dedupe_posts(self.feed, columns=posts.CHOICE_COLUMNS)

    @property
    def occurrences(self) -> DataFrame:
        return extract.extract_keywords(self.text_posts, self.stopwords)

    @property
    def phrase_occurrences(self) -> DataFrame:
        """Keywords and two-word phrases together, from posts that are deduplicated once."""
        posts = self.text_posts
        return extract.extract_keywords(posts, self.stopwords).unionByName(
            extract.extract_phrases(posts, self.stopwords, 2))

    @property
    def timed_occurrences(self) -> DataFrame:
        return self.occurrences.where(F.col("created_at").isNotNull())

    @property
    def enriched(self) -> DataFrame:
        return extract.enrich_posts(self.posts, self.handles, self.profiles)
