"""Corpus jobs: each applies one operator to the whole ``documents`` table, with its standard settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (
    byte_bpe, exact_dedup, language, near_dedup, packing, paragraph_sketch, phrases, quality, repeats, token_files, toxicity,
    vector_links, whitening,
)
from keelson.llm.staging import held_out, read_documents, read_embeddings, read_labels

# The split pattern that belongs to the .tiktoken rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates, white space aside: the group of every document and the row that stays."""
    return exact_dedup.exact_copies(read_documents(spark, tables_dir))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates: documents that share 85 % of their three-word shingles, as connected groups."""
    return near_dedup.near_copies(read_documents(spark, tables_dir), words=3, percent=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes and more that occur earlier."""
    cut = repeats.remove_repeats(read_documents(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document goes when the corpus is packed into sequences of 4,096 tokens."""
    return packing.pack_documents(read_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as bit-packed token files and reports each document as read back from them."""
    files = token_files.write_token_files(read_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"))
    return token_files.read_token_files(files)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; texts far from all that was learnt are marked as rejected."""
    found = language.identify_languages(read_documents(spark, tables_dir))
    rejected = F.col("lang") != F.col("nearest")
    return found.select(
        "doc_id", held_out().alias("held_out"), F.col("nearest").alias("lang_pred"), "score", rejected.alias("rejected")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; 0.5 and more counts as toxic."""
    scores = toxicity.toxicity_scores(read_documents(spark, tables_dir), read_labels(spark, tables_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; 0.3 and more counts as good."""
    scores = quality.quality_scores(read_documents(spark, tables_dir), read_labels(spark, tables_dir))
    good = F.col("score") >= quality.GOOD_SCORE
    return scores.select("doc_id", held_out().alias("held_out"), "score", good.cast("int").alias("predicted"))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, with digests of the ids and of the text decoded from them."""
    coded = byte_bpe.encode_and_decode(
        read_documents(spark, tables_dir), _tokenizer("byte_bpe_multi_50k.tiktoken"), SPLIT_PATTERN
    )
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike versions and neighbours are."""
    compared = paragraph_sketch.compare_versions(read_documents(spark, tables_dir))
    return compared.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links of cosine 0.9 and more, and the group that they join."""
    return vector_links.linked_vectors(read_embeddings(spark, tables_dir))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 strongest principal components, each with variance 1."""
    return whitening.whitened_vectors(read_embeddings(spark, tables_dir))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_documents(spark, tables_dir))
