"""The operators applied to a folder of tables, with production parameters.

Each function takes ``(spark, folder)`` and returns a DataFrame over the whole
table: ``documents``, ``embeddings``, ``benchmark`` and ``labels`` are Parquet
files or folders of part files under these names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise.llm import (byte_repeats, credentials, decontamination, embeddings, mixing, near_duplicates, pair_merging,
                           personal_data, quality, ranked_search, token_counts, whitening, word_repeats)
from trendwise.llm.common import read_table

VOCABULARY = "piece_bpe_32k.model"
PAIR_VOCABULARY = "word_bpe_49k.json"


def token_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document; the vocabulary lies in the folder TOKENIZER_DIR names."""
    vocabulary = token_counts.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary)


def benchmark_leaks_query(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its number of edits."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document."""
    return quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def byte_repeats_query(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because a string of 200 bytes occurs elsewhere too."""
    return byte_repeats.remove_repeated_bytes(read_table(spark, folder, "documents")).drop("kept")


def source_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document so that sources weigh 5, 2 and 1 in turn."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), near_duplicates.NearDuplicates(words=4))


def word_repeats_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because an earlier one has the same 13-word window."""
    return word_repeats.remove_repeated_words(read_table(spark, folder, "documents")).drop("kept_text")


def secrets_query(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return credentials.find_secrets(read_table(spark, folder, "documents"))


def near_embeddings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return embeddings.near_embeddings(read_table(spark, folder, "embeddings"))


def personal_data_query(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, folder, "documents"))


def token_ids_query(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's byte-pair token ids, and digest of the text they decode to."""
    vocabulary = pair_merging.load_pair_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], PAIR_VOCABULARY))
    return pair_merging.encode_texts(read_table(spark, folder, "documents"), vocabulary, decoded=True).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's whitened coordinates along the four leading components, one row each."""
    whitened = whitening.whiten(read_table(spark, folder, "embeddings"))
    return (whitened.select("*", F.posexplode("whitened").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                    F.element_at("explained", F.col("at") + 1).alias("explained"), "identity_error"))


def ranked_search_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return ranked_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
