"""Structured Streaming versions of the feed and processor jobs.

Common shape: a file (or Kafka) source read with a declared schema; bad
clocks set aside *before* the watermark, since one far-future event time
would otherwise advance it and make real posts late; a five-minute
watermark on ``created_at``; per-uri deduplication whose state expires with
the watermark; and sinks that are exactly-once across restarts, either
Spark's file sink (its own commit log) or ``foreachBatch`` writes into a
folder keyed by batch id, so a replayed batch overwrites itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendwise import schemas
from trendwise.config import TrendConfig
from trendwise.operators import extract, posts as post_ops

WATERMARK = "5 minutes"


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1000) -> DataFrame:
    """Landed feed files as a stream, declared schema, oldest files first.

    ``files_per_batch`` caps each micro-batch, so a large backlog drains in
    many bounded batches with the watermark advancing between them.
    """
    reader = spark.readStream.schema(schemas.FEED_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def table_stream_path(base: str, name: str) -> str:
    """Stream source path of a landed table, be it one file or a folder of part files.

    A stream accepts a single file only through a pattern.
    """
    return f"{base.rstrip('/')}/{{{name}}}.parquet"


def read_message_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1000) -> DataFrame:
    """A folder of topic message files as a stream, declared schema, bounded batches."""
    reader = spark.readStream.schema(schemas.MESSAGE_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def first_arrivals(rows: DataFrame, arrival: list[str], watermark: str = WATERMARK) -> DataFrame:
    """The first arriving row of each uri, by the ``arrival`` columns, watermarked.

    Between micro-batches the deduplication state decides. It takes the rows of
    one micro-batch in any order, so each batch is first reduced to the earliest
    row of every uri. Copies are dropped as they are read, before and after the
    shuffle, so a flood of copies of one post neither travels nor piles up. State
    for a uri is dropped once the watermark passes its event time by the delay.
    """
    def first_rows(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in arrival])
        places = pa.table({"uri": table["uri"], "place": pa.array(range(table.num_rows), pa.int64())})
        return table.take(places.group_by("uri").aggregate([("place", "min")])["place_min"])

    def earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, new, size = None, [], 0
        for batch in batches:
            new.append(batch)
            size += batch.num_rows
            if size > max(50_000, kept.num_rows if kept else 0):
                kept = first_rows(pa.concat_tables([*([kept] if kept else []), pa.Table.from_batches(new)]))
                new, size = [], 0
        if kept or new:
            rest = [pa.Table.from_batches(new)] if new else []
            yield from first_rows(pa.concat_tables([*([kept] if kept else []), *rest])).to_batches(max_chunksize=10_000)

    def each_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from first_rows(pa.Table.from_batches([batch])).to_batches()

    return (rows.mapInArrow(each_batch, rows.schema).repartition("uri").mapInArrow(earliest, rows.schema)
            .withWatermark("created_at", watermark).dropDuplicatesWithinWatermark(["uri"]))


def accepted_posts(feed: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Feed rows with usable clocks, watermarked, first arrival of each uri only."""
    return first_arrivals(post_ops.split_bad_clocks(feed)[0], ["ingested_at", "seq"], watermark)


def bad_clock_rows(feed: DataFrame) -> DataFrame:
    return post_ops.split_bad_clocks(feed)[1]


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input, surfacing failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def dropped_by_watermark(query: StreamingQuery) -> dict[int, int]:
    """Rows the query's stateful operators dropped as too late, by recent batch."""
    return {p.batchId: sum(int(op.numRowsDroppedByWatermark or 0) for op in p.stateOperators) for p in query.recentProgress}


def count_dropped(query: StreamingQuery, spark: SparkSession, path: str, every: int = 10) -> int:
    """Run a query to its end and return the rows dropped as too late, those of its earlier runs included.

    Counts are stored below ``path`` by batch while the query runs, so they
    outlast a restart, and only recent progress reports stay in memory.
    """
    known: set[int] = set()
    ended = False
    while not ended:
        ended = query.awaitTermination(every)
        new = {batch: n for batch, n in dropped_by_watermark(query).items() if batch not in known}
        if new:
            spark.createDataFrame(list(new.items()), "batch long, dropped long").coalesce(1).write.mode("append").parquet(path)
            known |= new.keys()
    run_to_end(query)
    batches = spark.read.schema("batch long, dropped long").parquet(path).groupBy("batch").agg(F.max("dropped").alias("dropped"))
    return batches.agg(F.coalesce(F.sum("dropped"), F.lit(0))).first()[0]


def _double_windows(posts: DataFrame, stopwords: list[str], cfg: TrendConfig, occurrences) -> DataFrame:
    """Occurrences with each double-width window ``w`` they lie in.

    Streams allow no self-join on the previous window, so one aggregate runs
    over windows ``[s, s + 2 size)``: the later half is the window itself and
    the earlier half its previous window. ``occurrences`` turns posts into
    occurrence rows (keywords by default; hashtags for tag trends).
    """
    occ = (occurrences or (lambda p: extract.extract_keywords(p, stopwords)))(posts)
    double = f"{int(2 * cfg.size.total_seconds())} seconds"
    slide = f"{int(cfg.slide.total_seconds())} seconds"
    return occ.select("*", F.window("created_at", double, slide).alias("w"))


def _half(cfg: TrendConfig):
    """Start of the later half of a double-width window."""
    return F.col("w.start") + F.expr(f"make_dt_interval(0, 0, 0, {cfg.size.total_seconds()})")


def closed_window_posts(posts: DataFrame, stopwords: list[str], cfg: TrendConfig, occurrences=None) -> DataFrame:
    """One row per window, keyword and post, with its occurrences, as windows close.

    ``count`` holds those inside the window, ``previous_count`` those of the
    previous one. No state row grows with a keyword's traffic.
    """
    agg = (_double_windows(posts, stopwords, cfg, occurrences).groupBy("w", "normalized_keyword", "uri")
           .agg(F.count(F.lit(1)).alias("n"), F.min("author_did").alias("author_did"),
                F.min("created_at").alias("created_at")))
    current = F.col("created_at") >= _half(cfg)
    return agg.select(_half(cfg).alias("window_start"), F.col("w.end").alias("window_end"), "normalized_keyword",
                      "uri", "author_did", "created_at", F.when(current, F.col("n")).otherwise(0).alias("count"),
                      F.when(current, 0).otherwise(F.col("n")).alias("previous_count"))


def window_changes(rows: DataFrame) -> DataFrame:
    """Count, previous count and exact authors per window and keyword, from :func:`closed_window_posts`."""
    keys = ["window_start", "window_end", "normalized_keyword"]
    by_author = rows.groupBy(*keys, "author_did").agg(F.sum("count").alias("count"),
                                                      F.sum("previous_count").alias("previous_count"))
    return by_author.groupBy(*keys).agg(
        F.sum("count").cast("long").alias("count"), F.sum("previous_count").cast("long").alias("previous_count"),
        F.count_if((F.col("count") > 0) & F.col("author_did").isNotNull()).cast("long").alias("unique_authors"))
