"""Watch requests: typed id lists, the watched vessels, and which of them were found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.rules import imo_from_text
from quayside.operators.spread import join_spread
from quayside.sources.responses import AUTHORITY_POSITION, usable


def parse_watchlist(watch_requests: DataFrame) -> DataFrame:
    """One row per request and distinct trimmed token; bad tokens stay as flagged rows."""
    tokens = watch_requests.select(
        "request_id", F.explode(F.split(F.col("imo_list"), ",", -1)).alias("raw")
    ).select("request_id", F.trim(F.col("raw")).alias("token"))
    distinct = tokens.where(F.col("token") != F.lit("")).distinct()
    imo = imo_from_text(F.col("token"))
    return distinct.select("request_id", "token", imo.alias("imo"), imo.isNotNull().alias("valid"))


def watchlists(parsed: DataFrame) -> DataFrame:
    """The watchlist of every request: its distinct valid ids."""
    return parsed.where(F.col("valid")).select("request_id", "imo").distinct()


def filter_watchlist(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows whose imo is watched; a semi join never multiplies rows, null imo never matches."""
    return rows.join(watchlist.select("imo"), "imo", "left_semi").select(*rows.columns)


def pulled_vessels(answers: DataFrame) -> DataFrame:
    """Distinct ids that ``answers`` were pulled for, by their pull key."""
    return answers.select(imo_from_text(F.col("key")).alias("imo")).where(F.col("imo").isNotNull()).distinct()


def found_vessels(responses: DataFrame) -> DataFrame:
    """Distinct ids with at least one usable authority position answer."""
    return pulled_vessels(usable(responses, AUTHORITY_POSITION))


def not_seen(parsed: DataFrame, *reports: DataFrame) -> DataFrame:
    """Watched ids of each request that none of the ``reports`` mentions in its ``imo``."""
    missing = watchlists(parsed)
    for report in reports:
        seen = report.select("imo").where(F.col("imo").isNotNull()).distinct()
        missing = join_spread(missing, seen, ["imo"], "left_anti", by=["request_id"])
    return missing.select("request_id", "imo")


def missing_vessels(parsed: DataFrame, responses: DataFrame) -> DataFrame:
    """Watched ids of each request with no usable authority position answer ever."""
    return not_seen(parsed, found_vessels(responses))


def watchlist_coverage(parsed: DataFrame, missing: DataFrame) -> DataFrame:
    """Per request with a token: tokens, invalid, watched, found and missing counts."""
    counts = parsed.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count(F.when(~F.col("valid"), F.lit(1))).alias("invalid"),
        F.count_distinct(F.col("imo")).alias("watched"),
    )
    gone = missing.groupBy("request_id").agg(F.count(F.lit(1)).alias("missing"))
    joined = counts.join(gone, "request_id", "left").withColumn("missing", F.coalesce(F.col("missing"), F.lit(0)))
    return joined.select(
        "request_id", "tokens", "invalid", "watched",
        (F.col("watched") - F.col("missing")).alias("found"), "missing",
    )
