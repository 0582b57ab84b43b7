"""The corpus pipeline: documents in, packed training sequences out.

Each stage works on all that the stage before it kept.  Its result is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.decontaminate import find_leaks, split_items
from quotaflow.llm.packing import pack_documents
from quotaflow.llm.secrets import mask_secrets, train_secret_model
from quotaflow.llm.simhash import near_duplicate_groups
from quotaflow.llm.text import read_documents
from quotaflow.llm.toxicity import toxicity_score, train_toxicity
from quotaflow.session import drop_materialized, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the labels' model holds for toxic."""
    machine = train_toxicity(docs, read_documents(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), machine) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that share an id stay together as long as one of them is the first of its group.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"))
    extra = groups.groupBy("doc_id").agg(
        F.bool_and(~F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("extra")).where("extra")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    items = split_items(read_documents(spark, sf_dir, "benchmark"))
    return docs.where(F.size(find_leaks(F.col("text"), items)) == 0)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in the texts by a mask; the character counts follow."""
    masked = docs.withColumn("text", mask_secrets(F.col("text"), train_secret_model(docs)))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_documents(spark, sf_dir)
    before = None
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        if before is not None:
            drop_materialized(before)
        before = docs
    return docs
