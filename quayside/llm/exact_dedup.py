"""Exact duplicates by two-pass Bloom filtering.

The first pass notes which bits of a filter more than one row sets. The second pass tests
every row against those bits: a row with an unshared bit has no equal and passes straight
through, and only the rest are shuffled and grouped by their exact digest.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.bitmaps import FILTER_BITS, bitmaps, flag_members, probes
from quayside.llm.staging import Staging

def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else. Pure ASCII text takes the fast built-in function."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def shared_bits(digests: DataFrame, bits: int) -> DataFrame:
    """The filter of those bits that at least two rows set."""
    positions = digests.select(F.explode(probes("digest", bits)).alias("bit"))
    return bitmaps(positions.groupBy("bit").count().where("count > 1"))


def mark_duplicates(docs: DataFrame, staging: Staging, filter_bits: int = FILTER_BITS) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), the row that stands for its text.

    Returns doc_id, keep_id (the largest doc_id with an equal text), group_size, kept and
    text_sha256. Texts are equal when identical after lower-casing A-Z; a null text counts as
    empty, and every empty text belongs to one group. Other columns are not read. An empty
    table gives an empty result.

    ``filter_bits`` fixes the size of the filter that is broadcast (8 MiB by default). When a
    corpus has far more distinct texts than bits, more single rows take the exact path too:
    the result is the same, with more rows shuffled.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    digests = staging.store(docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest")), "digests")
    tested = staging.store(
        flag_members(digests, "digest", shared_bits(digests, filter_bits), filter_bits, "repeated"), "tested")
    candidates = tested.where("repeated")
    # Stored first: a join of two plain scans lets Spark split a group that holds many rows.
    groups = staging.store(
        candidates.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
    single = tested.where("not repeated").select(
        "doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    grouped = candidates.join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size")
    return single.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
