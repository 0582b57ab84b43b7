"""The corpus pipeline on documents with odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotaflow.llm.language import detect_language, train_language_model
from quotaflow.llm.toxicity import toxicity_score, train_toxicity
from quotaflow.llm.training import fold


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_stages_keep_the_columns_and_the_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("label", F.lit("x")).withColumn("score", F.lit(None))
    docs = docs.withColumn("score", F.lit(None).cast("int"))
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.columns == columns, name
        kept = docs.count()
        assert 0.7 * count < kept <= count, name
        count = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == count


def test_stages_take_an_empty_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0, name


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(1, long), (2, long), (3, long + " more"), (4, "something else"), (5, None), (6, ""), (7, long), (7, "only here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()}
    assert {1, 4, 5, 7} <= kept and not kept & {2, 6}


def test_models_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words", None), (2, None, None), (3, "12 !", None)], "doc_id long, text string, lang string")
    model = train_language_model(docs)
    assert {tuple(r) for r in docs.select(detect_language(F.col("text"), model).alias("p")).select("p.*").collect()} == {("und", 0.0)}
    labels = spark.createDataFrame([(1, 0), (7, 1)], "doc_id long, toxic int")
    scores = [r[0] for r in docs.select(toxicity_score(F.col("text"), train_toxicity(docs, labels))).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)


def test_toxicity_is_learned_from_words_that_tell_only_together(spark):
    # Made-up words; a text is toxic exactly if it has both of the first two or neither.
    rng = np.random.default_rng(2)
    filler = [f"filler{chr(97 + i // 20)}{chr(97 + i % 20)}" for i in range(200)]
    rows = []
    for i in range(5000):
        first, second = rng.integers(0, 2, 2)
        words = [*rng.choice(filler, 12), *["quibble"] * int(first), *["zephyr"] * int(second)]
        rows.append((i, " ".join(rng.permutation(words)), int(first == second)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    held_out = table.where(fold(F.col("doc_id")) == 0).select(((toxicity_score(F.col("text"), machine) >= 0.5).cast("int") == F.col("toxic")).alias("right"))
    assert held_out.agg(F.avg(F.col("right").cast("int"))).first()[0] > 0.9
