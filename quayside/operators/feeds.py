"""Health of the pulled feeds: outcome counts per hour and retried answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.rules import hour_of
from quayside.operators.spread import join_spread
from quayside.sources.responses import with_label


def feed_health_hourly(responses: DataFrame) -> DataFrame:
    """Answers per feed, UTC hour of landing and triage label.

    The label is computed in the same projection as the hour, so no join back to the
    answers is needed, and the count is combined on the map side.
    """
    labelled = with_label(responses).select("feed", hour_of(F.col("received_at")).alias("hour"), "label")
    return labelled.groupBy("feed", "hour", "label").agg(F.count(F.lit(1)).alias("responses"))


def retried_responses(responses: DataFrame) -> DataFrame:
    """Answers (status 200) that landed more than once with byte-equal feed, key and body.

    Bodies are large, so the first pass groups on a SHA-256 digest and the body length and
    shuffles only those. Only the candidate groups are then regrouped on the body itself,
    which keeps the result exact without shuffling every body. An answer repeated very often is
    spread over several tasks, and its copies are counted before they are shuffled.
    """
    ok = responses.where(F.col("status") == 200).select(
        "seq", "feed", "key", "body",
        F.sha2(F.col("body"), 256).alias("_digest"), F.length(F.col("body")).alias("_len"),
    )
    keys = ["feed", "key", "_digest", "_len"]
    candidates = ok.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).drop("_n")
    retried = join_spread(ok, candidates, keys, "left_semi", by=["seq"])
    groups = retried.groupBy("feed", "key", "body").agg(
        F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    return groups.where(F.col("copies") >= 2).select("feed", "key", "copies", "first_seq", "last_seq")
