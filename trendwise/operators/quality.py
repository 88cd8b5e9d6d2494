"""Quality gates for archived counts and alerts, and jobs over the archive.

Rules run in order and the first failure wins; a null in a compared field
fails that rule. Nothing is tightened beyond the record rules: odd growth
rates, empty keywords, null samples and more authors than occurrences pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwise import schemas


def _holds(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def count_violation() -> Column:
    """First broken count rule: K1 count >= 0, K2 authors >= 0, K3 start < end, K4 keyword set."""
    nk = F.col("normalized_keyword")
    return (F.when(~_holds(F.col("count") >= 0), F.lit("K1"))
            .when(~_holds(F.col("unique_authors") >= 0), F.lit("K2"))
            .when(~_holds(F.col("window_start") < F.col("window_end")), F.lit("K3"))
            .when(nk.isNull() | (nk == ""), F.lit("K4")))


def alert_violation() -> Column:
    """First broken alert rule: T1 frequency >= 0, T2 0 <= confidence <= 1 (NaN fails),
    T3 authors >= 0, T4 rank >= 1, T5 start < end."""
    conf = F.col("confidence_score")
    return (F.when(~_holds(F.col("frequency") >= 0), F.lit("T1"))
            .when(~_holds((conf >= 0) & (conf <= 1) & ~F.isnan(conf)), F.lit("T2"))
            .when(~_holds(F.col("unique_authors") >= 0), F.lit("T3"))
            .when(~_holds(F.col("rank") >= 1), F.lit("T4"))
            .when(~_holds(F.col("window_start") < F.col("window_end")), F.lit("T5")))


def _validate(df: DataFrame, columns: list[str], rule: Column, on_error: str):
    tagged = df.select(*columns, rule.alias("violation"))
    if on_error == "raise":
        check = F.when(F.col("violation").isNotNull(),
                       F.raise_error(F.concat(F.lit("invalid record, rule "), F.col("violation"))))
        tagged = tagged.withColumn("violation", F.coalesce(check.cast("string"), F.col("violation")))
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'raise'")
    valid = tagged.where(F.col("violation").isNull()).drop("violation")
    rejects = tagged.where(F.col("violation").isNotNull())
    return tagged, valid, rejects


def validate_keyword_counts(df: DataFrame, on_error: str = "quarantine"):
    """(tagged, valid, rejects) for count records; ``raise`` fails the job on an invalid row."""
    return _validate(df, schemas.COUNT_COLUMNS, count_violation(), on_error)


def validate_trend_alerts(df: DataFrame, on_error: str = "quarantine"):
    """(tagged, valid, rejects) for alert records; ``raise`` fails the job on an invalid row."""
    return _validate(df, schemas.ALERT_COLUMNS, alert_violation(), on_error)


def quality_report(counts_tagged: DataFrame, alerts_tagged: DataFrame) -> DataFrame:
    """Rows per table and outcome ('valid' or the first broken rule)."""
    def per(df, name):
        return df.select(F.lit(name).alias("table_name"),
                         F.coalesce("violation", F.lit("valid")).alias("outcome"))
    both = per(counts_tagged, "count_records").unionByName(per(alerts_tagged, "alert_records"))
    return both.groupBy("table_name", "outcome").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def trend_history(valid_alerts: DataFrame) -> DataFrame:
    """Per keyword: distinct alert windows, first and last window start, best rank,
    peak frequency and the greatest growth rate ignoring NaN."""
    distinct = valid_alerts.distinct()
    g = F.col("growth_rate")
    return distinct.groupBy("keyword").agg(
        F.count_distinct("window_start", "window_end").cast("long").alias("alerts"),
        F.min("window_start").alias("first_window_start"),
        F.max("window_start").alias("last_window_start"),
        F.min("rank").alias("best_rank"),
        F.max("frequency").alias("peak_frequency"),
        F.max(F.when(~F.isnan(g), g)).alias("max_growth_rate"))


MATCH_KEY = ["window_start", "window_end", "normalized_keyword"]


def merge_counts(archive_valid: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert: every fresh row, plus archived rows whose key has no fresh row.

    Archived rows sharing a key keep the greatest count, then greatest
    authors, then least keyword. One row per key; rerunning with the same
    fresh rows changes nothing.
    """
    from trendwise.operators.posts import choose_one
    archived = archive_valid.select(*schemas.COUNT_COLUMNS).distinct()
    archived = archived.withColumn("_key", F.struct(*MATCH_KEY))
    best = choose_one(archived, "_key",
                      [-F.col("count"), -F.col("unique_authors"), F.col("keyword")])
    kept = best.drop("_key").join(fresh.select(*MATCH_KEY), MATCH_KEY, "left_anti")
    return fresh.select(*schemas.COUNT_COLUMNS).unionByName(kept.select(*schemas.COUNT_COLUMNS))


def reconcile_counts(archive_valid: DataFrame, occ: DataFrame, bucket_us: int = 3_600_000_000
                     ) -> DataFrame:
    """Archived counts beside counts recomputed from occurrences in each row's own window.

    Archived windows may have any length, so this is a range join. It is
    made an equi-join on (keyword, time cell): each archived window is spread
    over the cells it touches, which keeps a popular keyword's rows split by
    time rather than in one task; the exact range test follows the join. Cells
    are an hour wide, and 32 times wider for each class of longer windows, so
    that a window of centuries touches no more of them than one of a day. An
    occurrence has one cell for each class in the archive.
    """
    from trendwise.functions.time import floor_index
    archived = archive_valid.select(*schemas.COUNT_COLUMNS).distinct()
    windows = archived.select("window_start", "window_end", "normalized_keyword").distinct()
    widths = [bucket_us * 32 ** k for k in range(6)]
    length = F.unix_micros("window_end") - F.unix_micros("window_start")
    windows = windows.withColumn("_class", sum((length > 32 * w).cast("int") for w in widths[:-1]))
    used = sorted(r[0] for r in windows.select("_class").distinct().collect()) or [0]      # six at most

    def cell(k: int, index: Column) -> Column:
        return F.struct(F.lit(k).alias("class"), index.alias("index"))

    def touched(k: int) -> Column:
        last = F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND")
        indexes = F.sequence(floor_index("window_start", widths[k]), floor_index(last, widths[k]))
        return F.when(F.col("_class") == k, F.transform(indexes, lambda i: cell(k, i)))

    buckets = windows.select("window_start", "window_end", "normalized_keyword",
                             F.explode(F.coalesce(*map(touched, used))).alias("_b"))
    hits = (occ.where(F.col("created_at").isNotNull())
            .select("normalized_keyword", "author_did", "created_at",
                    F.explode(F.array(*[cell(k, floor_index("created_at", widths[k])) for k in used])).alias("_b"))
            .join(buckets, ["normalized_keyword", "_b"])
            .where((F.col("created_at") >= F.col("window_start"))
                   & (F.col("created_at") < F.col("window_end"))))
    wkey = ["window_start", "window_end", "normalized_keyword"]
    per_author = hits.groupBy(*wkey, "author_did").agg(F.count(F.lit(1)).alias("_n"))
    recomputed = per_author.groupBy(*wkey).agg(
        F.sum("_n").cast("long").alias("recomputed_count"),
        F.count(F.lit(1)).cast("long").alias("recomputed_authors"))
    out = archived.join(recomputed, wkey, "left")
    rc = F.coalesce("recomputed_count", F.lit(0)).cast("long")
    ra = F.coalesce("recomputed_authors", F.lit(0)).cast("long")
    return out.select(
        "window_start", "window_end", "normalized_keyword", "keyword",
        F.col("count").alias("archived_count"), F.col("unique_authors").alias("archived_authors"),
        rc.alias("recomputed_count"), ra.alias("recomputed_authors"),
        ((F.col("count") == rc) & (F.col("unique_authors") == ra)).alias("matches"))
