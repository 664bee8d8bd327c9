"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``. All stages but the last return the columns of
``documents``. ``sf_dir`` is the folder of tables; no stage reads more of it than ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.line_dedup import drop_repeated_lines
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.quality import judge_quality
from quarry.sources.tables import fresh_path, read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for those whose doc_id is among ``rejected``."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_sound_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule or are outliers of their language and source."""
    return without(docs, judge_quality(docs).where("not kept"))


def drop_seen_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier one, and documents that have no word left by that."""
    left = drop_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates but for the document with the smallest id of each group."""
    return without(docs, near_duplicates(docs).where("not kept"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of a fixed length."""
    return pack_documents(docs)


STAGES = [("quality rules", keep_sound_documents), ("line dedup", drop_seen_lines),
          ("near duplicates", keep_one_of_each_group), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_path(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
