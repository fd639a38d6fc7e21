"""Tenant registration: add sign-ups whose address is new, report the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.rules import normalized_email
from quayside.operators.ordinal import number_rows


def registration_outcomes(signups: DataFrame, tenants: DataFrame) -> DataFrame:
    """Per sign-up: ``exists`` (address already a tenant), ``added`` (first sign-up of a new
    address, lowest seq) or ``repeat``. Existing tenants never change."""
    known = tenants.select(normalized_email(F.col("email")).alias("email")).distinct().withColumn("_known", F.lit(True))
    s = signups.select("seq", normalized_email(F.col("email")).alias("email"), "participant_id")
    first = s.groupBy("email").agg(F.min("seq").alias("_first"))
    joined = s.join(known, "email", "left").join(first, "email", "left")
    outcome = (
        F.when(F.col("_known").isNotNull(), F.lit("exists"))
        .when(F.col("seq") == F.col("_first"), F.lit("added"))
        .otherwise(F.lit("repeat"))
    )
    return joined.select("seq", "email", "participant_id", outcome.alias("outcome"))


def new_tenants(outcomes: DataFrame, tenants: DataFrame, created_at_col: str = "submitted_at",
                signups: DataFrame | None = None) -> DataFrame:
    """Tenant rows for the ``added`` sign-ups, numbered after the highest existing id.

    New ids follow the highest existing id in sign-up order; the numbering is distributed
    (``number_rows``), so no step gathers the sign-ups in one task.
    """
    added = outcomes.where(F.col("outcome") == F.lit("added"))
    if signups is not None:
        added = added.join(signups.select("seq", F.col(created_at_col).alias("created_at")), "seq", "left")
    else:
        added = added.withColumn("created_at", F.current_timestamp())
    top = tenants.agg(F.coalesce(F.max("tenant_id"), F.lit(0)).alias("top")).scalar()
    numbered = number_rows(added, [F.col("seq")], "_rank").withColumn("tenant_id", top + F.col("_rank") + 1)
    return numbered.select(
        F.col("tenant_id").cast("bigint"), "email", "participant_id",
        F.lit(None).cast("string").alias("provider_id"), "created_at",
    )
