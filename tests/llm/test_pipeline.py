"""The corpus pipeline, stage by stage."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def odd_table(spark, odd_texts):
    """Odd texts with columns named like those that stages use for their own results, made up for the tests."""
    rows = [(i, t, "en", "web", len(t or ""), "mine", -i, [i]) for i, t in odd_texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_bytes long, span_lows array<long>"
    return spark.createDataFrame(rows, schema).repartition(3)


def test_stages_keep_columns_and_only_shrink(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for name, function in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stage(function(spark, docs, sf001), "test")
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        assert kept.where("n_chars <> length(text)").join(docs, ["doc_id", "text", "n_chars"], "left_anti").count() == 0
        docs = kept
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_take_odd_rows_and_clashing_columns(spark, sf001, odd_table, odd_texts):
    for name, function in corpus_pipeline.STAGES[:-1]:
        rows = function(spark, odd_table, sf001).collect()
        assert rows and set(r.doc_id for r in rows) <= set(odd_texts)
        assert all((r.kept, r.n_bytes, r.span_lows) == ("mine", -r.doc_id, [r.doc_id]) for r in rows), name
    assert STAGES["packing"](spark, odd_table, sf001).select("doc_id").distinct().count() == len(odd_texts)


def test_stages_take_an_empty_table(spark, sf001, odd_table):
    for name, function in corpus_pipeline.STAGES:
        assert function(spark, odd_table.limit(0), sf001).isEmpty(), name


def test_stages_drop_what_they_are_for(spark, sf001, odd_table, odd_texts):
    exact = {r.doc_id for r in STAGES["exact copies"](spark, odd_table, sf001).collect()}
    assert set(odd_texts) - exact == {5, 22}  # other white space; an empty text after the null one
    near = {r.doc_id for r in STAGES["near copies"](spark, odd_table, sf001).collect()}
    assert set(odd_texts) - near == {5, 8, 13, 41}  # some words more, or other capitals
    cut = {r.doc_id: r for r in STAGES["repeated passages"](spark, odd_table, sf001).collect()}
    assert prose(2, 40) in cut[30].text and prose(2, 40)[:60] not in cut[31].text and len(cut[32].text) < 60
    assert all(r.n_chars == len(r.text) for r in cut.values())


def test_quality_stage_drops_rejected_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).where(F.col("quality").isNotNull())
    kept = STAGES["quality"](spark, docs, sf001).select("doc_id").withColumn("stays", F.lit(1))
    shares = {r.quality: r.share for r in labels.join(docs, "doc_id").join(kept, "doc_id", "left").groupBy("quality").agg(F.avg(F.coalesce("stays", F.lit(0))).alias("share")).collect()}
    assert shares[1] > 0.9 and shares[0] < 0.3
