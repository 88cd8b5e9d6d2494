"""From raw documents to a training mix, in five stored stages.

Each stage takes ``(spark, docs, folder)``, works on every row its predecessor
kept and returns a DataFrame. ``folder`` holds the side tables: ``labels`` for
the quality classifier and ``benchmark`` for decontamination. Store the result
of a stage before calling the next one, which removes the intermediate tables of
its predecessor. Nulls in any column, repeated rows and empty tables pass through
every stage without failing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendwise.llm import credentials, decontamination, mixing, near_duplicates, quality
from trendwise.llm.common import read_table, stage_tables, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the co-trained quality classifier accepts."""
    with stage_tables(docs):
        return quality.keep_good(docs, read_table(spark, folder, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, with the smallest id, of each group that shares four fifths of its five-word shingles."""
    with stage_tables(docs):
        return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    with stage_tables(docs):
        return decontamination.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    with stage_tables(docs):
        return credentials.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents repeated or left out so that sources meet their weights."""
    with stage_tables(docs):
        return mixing.take_mix(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
