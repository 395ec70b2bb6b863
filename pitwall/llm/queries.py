"""The corpus operators applied to whole tables: each query takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import chat, exact_dedup, fingerprints, langid, licenses, mixing, near_dedup, packing, quality, toxicity
from pitwall.llm.common import held_out
from pitwall.sources.tables import table_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document of its text that stays (the largest id) and the text's digest."""
    docs = _documents(spark, root).select("doc_id", "text")
    return exact_dedup.content_sort(docs, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes of every document."""
    return mixing.mix_sources(_documents(spark, root)).drop("copies")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the component of near duplicates that it belongs to."""
    return near_dedup.near_duplicates(_documents(spark, root))


def fingerprint_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the component of near fingerprints that it belongs to."""
    return fingerprints.fingerprint_duplicates(_documents(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 2048 tokens."""
    return packing.pack(_documents(spark, root))


def dialogue_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from each participant's point of view, with loss masks."""
    return chat.rotate_perspectives(spark.read.parquet(table_path(root, "conversations")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    docs = _documents(spark, root)
    model = quality.train_quality(docs, spark.read.parquet(table_path(root, "labels")))
    return quality.judge_quality(docs, model).drop("score")


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and passages in every document."""
    return licenses.scan_licenses(_documents(spark, root))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out fifth."""
    docs = _documents(spark, root)
    model = toxicity.train_toxicity(docs, spark.read.parquet(table_path(root, "labels")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out fifth."""
    docs = _documents(spark, root)
    return langid.identify(docs, langid.train_languages(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
