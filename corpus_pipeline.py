"""Turns a table of documents into packed training sequences, one stored stage after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import exact_dedup, near_dedup, packing, quality, repeats
from keelson.llm.staging import read_documents, read_labels, stage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    scores = quality.quality_scores(docs, read_labels(spark, sf_dir))
    return _without(docs, scores.where(F.col("score") < quality.GOOD_SCORE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of equal texts, white space aside."""
    return _without(docs, exact_dedup.exact_copies(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group that shares 80 % of its five-word shingles."""
    return _without(docs, near_dedup.near_copies(docs).where("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds; a character cut in half goes as a whole."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = repeats.remove_repeats(docs, others, whole_characters=True)
    text = F.col("kept").cast("string")
    columns = {c: F.col(f"row.`{c}`") for c in others} | {"doc_id": F.col("doc_id"), "text": text}
    if "n_chars" in others:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return cut.select(*(columns[c].alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of 4,096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies every stage to ``documents``; each is stored before the next one reads it."""
    docs = read_documents(spark, sf_dir)
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
