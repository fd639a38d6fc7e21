"""Jobs that apply the operators to whole stored tables: ``<base_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    chat,
    divergence,
    embedding_dedup,
    exact_dedup,
    language_id,
    language_model,
    near_dedup,
    packing,
    quality,
    resampling,
    sharding,
    tokenization,
    toxicity,
)
from quayside.llm.staging import Staging
from quayside.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _fold(folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _classified(scores: DataFrame, held_out: Column, threshold: float, *more: str) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), *more)


def quality_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four folds of five."""
    labels = _table(spark, base_dir, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scores = quality.score_quality(_table(spark, base_dir, "documents"), labels, Staging(spark, "quality"))
    return _classified(scores, _fold(5) == 0, quality.KEEP)


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_dedup.mark_near_duplicates(_table(spark, base_dir, "documents"), Staging(spark, "near-dedup"))


def language_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from four folds of five."""
    docs = _table(spark, base_dir, "documents").withColumn("train", _fold(5) != 1)
    scores = language_model.score_texts(docs, Staging(spark, "language-model"))
    return scores.select("doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format turns (conv_id, turn, role, text) and digest what reading them back gives."""
    return chat.digest_conversations(chat.format_conversations(chat.text_parts(turns)))


def shards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    placed = sharding.assign_shards(_table(spark, base_dir, "documents"), Staging(spark, "shards"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 4,096 tokens, with a checksum of their ids."""
    return _piece_digests(packing.pack_documents(_table(spark, base_dir, "documents")))


def _piece_digests(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the one that stands for all with an equal text."""
    return exact_dedup.mark_duplicates(_table(spark, base_dir, "documents"), Staging(spark, "exact-dedup"))


def token_digests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = tokenization.encode_documents(_table(spark, base_dir, "documents"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The links and the group of near duplicates of every embedding."""
    return embedding_dedup.mark_near_vectors(_table(spark, base_dir, "embeddings"), Staging(spark, "embedding-dedup"))


def toxicity_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document and its offending sentences, learned from the
    labels of three folds of four."""
    labels = _table(spark, base_dir, "labels").where(_fold(4) != 2).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.score_toxicity(_table(spark, base_dir, "documents"), labels, Staging(spark, "toxicity"))
    return _classified(scores, _fold(4) == 2, toxicity.TOXIC, "offending")


def source_divergence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and by which terms."""
    return divergence.audit_sources(_table(spark, base_dir, "documents"), Staging(spark, "divergence"))


def languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three folds of four."""
    docs = _table(spark, base_dir, "documents")
    found = language_id.predict_languages(docs, docs.where(_fold(4) != 2), Staging(spark, "languages"))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def resampled_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn towards the word use of the benchmark texts."""
    return resampling.resample(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), Staging(spark, "resampling"))
