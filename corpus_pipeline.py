"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of the input tables. Stages are written to the shared
folder and read back, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.llm import exact_dedup, mixing, near_dedup, packing, quality
from pitwall.llm.common import free_names
from pitwall.session import new_job_dir
from pitwall.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the rules learn from the labels of the raw documents."""
    raw = spark.read.parquet(table_path(sf_dir, "documents"))
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return quality.keep_good(docs, quality.train_quality(raw, labels))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every text."""
    # Other columns travel as one, so that none is taken for a column of the result.
    rest = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("rest")
    kept = exact_dedup.content_sort(docs.select("doc_id", "text", rest)).where("kept")
    return kept.select("doc_id", "text", "rest.*").select(*docs.columns)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates; documents without an id stay."""
    groups = near_dedup.near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; rows that share an id are taken one by one."""
    copies, place, mixed_id = free_names(docs, "copies", "place", "mixed_id")
    same_id = Window.partitionBy("doc_id")
    mix = (mixing.mix_sources(docs)
           .select(F.col("doc_id").alias(mixed_id), F.col("copies").alias(copies),
                   F.row_number().over(same_id.orderBy("size", "copies")).alias(place))
           .where(F.col(copies) > 0))
    numbered = docs.withColumn(place, F.row_number().over(same_id.orderBy(mixing.word_count("text"))))
    same_row = numbered["doc_id"].eqNullSafe(mix[mixed_id]) & (numbered[place] == mix[place])
    return (numbered.join(mix, same_row)
            .withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", good_quality),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_contents),
    ("source mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_job_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
