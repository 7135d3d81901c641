"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.llm.decontamination import find_leaks
from voltaframe.llm.jaccard import near_duplicates
from voltaframe.llm.language import UNDETERMINED, language_of, learn_languages, training_part
from voltaframe.llm.packing import default_tokenizer, pack_documents
from voltaframe.llm.quality import KEEP_SCORE, learn_quality, quality_score
from voltaframe.sources.tables import read_table
from voltaframe.workspace import run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    field = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), field) >= KEEP_SCORE)


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, or between two."""
    found = language_of(F.col("text"), learn_languages(training_part(docs)))
    return docs.where((found["lang_pred"] != UNDETERMINED) & ~found["ambiguous"])


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a stored ``row_id``, so that rows without a document id can be told apart."""
    folder = run_folder(spark, "numbered-rows")
    docs.withColumn("row_id", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    A row without an id is kept only if no copy has one. Rows that repeat an id
    with the same text are one document.
    """
    rows = _numbered(spark, docs)
    found = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    first = rows.select("row_id", "doc_id").join(found, "row_id").groupBy("component_id").agg(F.min(order).alias("first"))
    kept = rows.join(first.select("first.row_id"), "row_id", "left_semi").select(docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(kept.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    rows = _numbered(spark, docs)
    leaks = find_leaks(rows.select(F.col("row_id").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("row_id")).distinct(), "row_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining document in a training sequence."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before has stored."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
