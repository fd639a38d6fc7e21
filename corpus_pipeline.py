"""A pipeline that cleans a corpus and packs it for training.

Toxic documents go first, then those of low quality, exact copies and near copies; what is
left is packed into sequences. Every stage takes the documents that its predecessor kept and
returns them with the columns of ``documents``; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import exact_dedup, near_dedup, packing, quality, toxicity
from quayside.llm.bitmaps import FILTER_BITS, bitmaps, flag_members, probes
from quayside.llm.staging import Staging
from quayside.tables import table_path


def _drop(docs: DataFrame, rejected: DataFrame, staging: Staging) -> DataFrame:
    """``docs`` without the ``rejected`` ids. A filter of fixed size lets most rows pass where
    they are; only those that may be rejected are shuffled, text and all."""
    rejected = staging.store(rejected.select("doc_id").distinct(), "rejected")
    filter_ = bitmaps(rejected.select(F.explode(probes("doc_id", FILTER_BITS)).alias("bit")))
    tested = flag_members(docs, "doc_id", filter_, FILTER_BITS, "_doubtful")
    doubtful = tested.where("_doubtful").join(rejected, "doc_id", "left_anti")
    return tested.where("not _doubtful").unionByName(doubtful).select(*docs.columns)


def _labels(spark: SparkSession, base_dir: str, column: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "labels")).select("doc_id", F.col(column).alias("label"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    staging = Staging(spark, "toxicity")
    scores = toxicity.score_toxicity(docs, _labels(spark, base_dir, "toxic"), staging)
    return _drop(docs, scores.where(F.col("score") >= toxicity.TOXIC), staging)


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    staging = Staging(spark, "quality")
    scores = quality.score_quality(docs, _labels(spark, base_dir, "quality"), staging)
    return _drop(docs, scores.where(F.col("score") < quality.KEEP), staging)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    staging = Staging(spark, "exact-dedup")
    return _drop(docs, exact_dedup.mark_duplicates(docs, staging).where("not kept"), staging)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    staging = Staging(spark, "near-dedup")
    return _drop(docs, near_dedup.mark_near_duplicates(docs, staging).where("not kept"), staging)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``base_dir``. Each stage's result is written
    and read again, so a lost executor never sets back an earlier stage."""
    docs, staging = spark.read.parquet(table_path(base_dir, "documents")), Staging(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = staging.store(stage(spark, docs, base_dir), f"stage-{number}")
    return docs
