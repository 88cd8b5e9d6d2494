"""Nightly intake of feed and topic, with an account of every input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise.operators import extract, posts as post_ops
from trendwise.plans.inputs import Inputs
from trendwise.plans.services import choose_decoded
from trendwise.session import stored
from trendwise.sources.messages import split_messages


def _outcomes(source: str, kept: DataFrame, rejected: DataFrame, passed: DataFrame) -> DataFrame:
    """Rows by outcome: those stored are counted where they are stored, repeats among the rows that passed."""
    repeats = passed.groupBy("uri").agg((F.count(F.lit(1)) - 1).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))
    found = (kept.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("kept").alias("outcome"), "rows")
             .unionByName(repeats.select(F.lit("repeat").alias("outcome"), "rows"))
             .unionByName(rejected.groupBy(F.col("reason").alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))))
    return found.where(F.col("rows") > 0).select(F.lit(source).alias("source"), "outcome", F.col("rows").cast("long"))


def check_account(audit: DataFrame, totals: dict[str, int]) -> None:
    """Fail unless the outcomes of each source add up to its input rows."""
    found = {r.source: r.n for r in audit.groupBy("source").agg(F.sum("rows").alias("n")).collect()}
    wrong = {name: (found.get(name, 0), total) for name, total in totals.items() if found.get(name, 0) != total}
    if wrong:
        raise RuntimeError("rows accounted for and read differ: " + ", ".join(f"{n} {a} of {b}" for n, (a, b) in wrong.items()))


def intake_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Store good and bad rows of the feed and the post topic, then account for every input row.

    Enriched posts, posts decoded from messages, quarantined feed rows and
    rejected messages go to a table each, the bad ones with their reason. The
    job fails if these and the repeats do not add up to the input.
    """
    inputs = Inputs(spark, base)
    feed, topic = inputs.feed, inputs.table("post_messages")
    passed, quarantined = post_ops.split_bad_clocks(feed)
    enriched = extract.enrich_posts(post_ops.dedupe_posts(passed), inputs.handles, inputs.profiles)
    decoded, rejects = split_messages(topic, materialize=True)
    audit = stored(
        _outcomes("post_feed", stored(enriched, "intake-posts"), stored(quarantined, "intake-quarantine"), passed).unionByName(
            _outcomes("post_messages", stored(choose_decoded(decoded), "intake-decoded-posts"), stored(rejects, "intake-rejects"), decoded)),
        "intake-audit")
    check_account(audit, {"post_feed": feed.count(), "post_messages": topic.count()})
    return audit
