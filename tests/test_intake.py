"""The intake accounts for every row it reads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trendwise.operators import posts as post_ops
from trendwise.plans import catalog, intake


def test_outcomes_add_up_to_the_input(spark, odd):
    audit = intake.intake_audit_job(spark, odd)
    found = {(r.source, r.outcome): r["rows"] for r in audit.collect()}
    feed, topic = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("post_feed", "post_messages"))
    passed, bad = post_ops.split_bad_clocks(feed)
    expected = {("post_feed", r.reason): r["count"] for r in bad.groupBy("reason").count().collect()}
    expected |= {("post_messages", r.reason): r["count"] for r in catalog.consume_rejects_job(spark, odd).groupBy("reason").count().collect()}
    decoded = catalog.consume_posts_job(spark, odd)
    for source, rows in (("post_feed", passed), ("post_messages", decoded)):
        kept, total = rows.agg(F.count_distinct("uri"), F.count("*")).first()
        expected |= {(source, "kept"): kept, (source, "repeat"): total - kept}
    assert found == expected
    intake.check_account(audit, {"post_feed": feed.count(), "post_messages": topic.count()})
    with pytest.raises(RuntimeError, match="post_feed"):
        intake.check_account(audit, {"post_feed": feed.count() + 1, "post_messages": topic.count()})
