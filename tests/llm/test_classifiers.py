"""Held-out accuracy of the classifiers, and what they do without labels or texts."""

import os

import pytest
from pyspark.sql import functions as F

from keelson.llm import language, quality, queries, toxicity


def accuracy(scored, truth, label):
    joined = scored.where("held_out").join(truth.where(f"{label} is not null").select("doc_id", label), "doc_id")
    return joined.agg(F.avg((F.col("found") == F.col(label)).cast("int"))).first()[0]


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(tables, f"{t}.parquet")) for t in ("documents", "labels"))
    assert accuracy(queries.document_languages(spark, tables).withColumnRenamed("lang_pred", "found"), docs, "lang") > 0.97
    assert accuracy(queries.document_toxicity(spark, tables).withColumnRenamed("predicted", "found"), labels, "toxic") > 0.97
    assert accuracy(queries.document_quality(spark, tables).withColumnRenamed("predicted", "found"), labels, "quality") > 0.97


@pytest.mark.parametrize("label, score", [("toxic", toxicity.toxicity_scores), ("quality", quality.quality_scores)])
def test_scores_without_both_labels(spark, odd_docs, odd_texts, no_docs, label, score):
    one_label = spark.createDataFrame([(i, 1, None) for i in odd_texts], f"doc_id long, {label} int, text string")
    for labels in (one_label, one_label.limit(0)):
        rows = score(odd_docs, labels).collect()
        assert {r.doc_id for r in rows} == odd_texts.keys() and len({r.score for r in rows}) == 1
    assert score(no_docs, one_label).collect() == []


def test_languages_of_odd_texts(odd_docs, odd_texts, no_docs):
    found = {r.doc_id: r for r in language.identify_languages(odd_docs).collect()}
    for i, text in odd_texts.items():
        letters = any(c.isalpha() for c in text or "")
        assert found[i].nearest == ("en" if letters else "und") and 0 <= found[i].score <= 1
    assert language.identify_languages(no_docs).collect() == []
    unknown = language.identify_languages(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang for r in unknown.collect()} == {"und"}


def test_ngram_counts_against_plain_sets():
    """Short texts, made up for the test; an n-gram counts once for each text that has it."""
    import numpy as np
    import pyarrow as pa

    texts = ["You are\tall kind", "you ARE all kind kind kind", "", "é", "no such words here"]
    grams = [{f" {t} ".lower().replace("\t", " ").encode()[i : i + n] for n in (5, 7) for i in range(len(t.encode()) + 3 - n)} for t in texts]
    total = np.zeros(toxicity.BUCKETS + 1, np.float32)
    toxicity._count_texts(total, pa.RecordBatch.from_arrays([pa.array(range(5)), pa.array(texts)], ["doc_id", "text"]))
    assert total[-1] == len(texts)
    counts = sorted(sum(g in found for found in grams) for g in set().union(*grams))
    assert sorted(total[:-1][total[:-1] > 0].tolist()) == counts
