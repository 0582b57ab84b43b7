"""Corpus jobs: each applies one operator to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.decontaminate import find_leaks, split_items
from quotaflow.llm.filter_audit import audit_filters, failed_filters
from quotaflow.llm.html_text import visible_text
from quotaflow.llm.infill import fill_in_middle, restore
from quotaflow.llm.language import detect_language, train_language_model
from quotaflow.llm.licenses import scan_licenses
from quotaflow.llm.packing import pack_documents
from quotaflow.llm.quality import quality_verdicts
from quotaflow.llm.repeats import remove_repeats
from quotaflow.llm.rule_ensemble import quality_scores, train_quality
from quotaflow.llm.secrets import LEARNED, scan_secrets, train_secret_model
from quotaflow.llm.simhash import near_duplicate_groups
from quotaflow.llm.text import read_documents
from quotaflow.llm.toxicity import toxicity_score, train_toxicity
from quotaflow.llm.training import fold


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document: places of the license names, and labels of all notices found."""
    scan = read_documents(spark, data_dir).select("doc_id", scan_licenses(F.col("text")).alias("s"))
    found = F.col("s.findings")
    named = F.filter(found, lambda x: x["exact"])
    starts = F.transform(named, lambda x: x["first_word"])
    labels = lambda rows: F.array_join(F.array_sort(F.array_distinct(F.transform(rows, lambda x: x["label"]))), ",")
    return scan.select(
        "doc_id", F.col("s.n_words").alias("n_words"), F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda x: x["similarity"])), F.lit(0.0)).alias("score"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated 200-byte passages, as sizes and a digest."""
    kept = remove_repeats(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents outside the held-out fold."""
    docs = read_documents(spark, data_dir)
    found = detect_language(F.col("text"), train_language_model(docs))
    return docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), found.alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fold."""
    docs = read_documents(spark, data_dir)
    machine = train_toxicity(docs, read_documents(spark, data_dir, "labels"))
    return docs.select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), toxicity_score(F.col("text"), machine).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept, given its own rules and its host's record."""
    return quality_verdicts(read_documents(spark, data_dir)).select("doc_id", "counts.*", "base_failed", "host_rate", "kept")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    return pack_documents(read_documents(spark, data_dir)).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark, one row per document and item."""
    items = split_items(read_documents(spark, data_dir, "benchmark"))
    return read_documents(spark, data_dir).select("doc_id", F.inline(find_leaks(F.col("text"), items)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return read_documents(spark, data_dir, "pages").select("page_id", "url", visible_text(F.col("html")).alias("text"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern matches, and all spans."""
    docs = read_documents(spark, data_dir)
    found = F.col("found")
    matched = F.filter(found, lambda s: s["kind"] != LEARNED)
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return docs.select("doc_id", scan_secrets(F.col("text"), train_secret_model(docs)).alias("found")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(matched).cast("binary"), 256).alias("base_sha256"), listed(found).alias("spans"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove per source in every order, with the good and the toxic documents among it."""
    labels = read_documents(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    failed = failed_filters(read_documents(spark, data_dir)).join(labels, "id", "left")
    return audit_filters(failed, "ABCDE", tallies=("good", "toxic"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for learning to fill in its middle, with digests of the result and of its inverse."""
    moved = fill_in_middle(read_documents(spark, data_dir))
    digest = lambda text: F.sha2(text, 256)
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(restore(F.col("output"), F.col("form"))).alias("restored_sha256"))


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs = read_documents(spark, data_dir)
    scores = quality_scores(docs, train_quality(docs, read_documents(spark, data_dir, "labels")))
    return scores.select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
