"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.labelled import corpus_sums, training_rows
from keelson.llm.staging import held_out, map_text
from keelson.llm.text_arrays import LOWER_ASCII, text_buffer

BUCKETS = 2048
CENTROIDS = 4  # for each language
TRAINING_ROWS = 1_500  # for each language: bounds what the driver clusters
REJECTED_SHARE = 0.001  # of a centroid's training texts lie beyond its radius
UNKNOWN = "und"
# Letters in lower case and bytes of non-ASCII characters; the rest says nothing about a language.
LETTERS = np.where([c >= 0x80 or chr(c).isalpha() for c in range(256)], LOWER_ASCII, np.uint8(0x20))


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed three-byte n-grams, one row for each text."""
    data, offsets = text_buffer(texts)
    shown = LETTERS[data].astype(np.uint32)
    if len(shown) < 3:
        return np.zeros((len(texts), BUCKETS), np.float32)
    codes = (shown[:-2] << np.uint32(16) | shown[1:-1] << np.uint32(8) | shown[2:]) * np.uint32(0x9E3779B1)
    codes >>= np.uint32(32 - (BUCKETS - 1).bit_length())
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if end - start > 2:
            counts[row] = np.bincount(codes[start : end - 2], minlength=BUCKETS)
    return counts


def add_document_counts(total: np.ndarray, block: pa.RecordBatch) -> None:
    total[:-1] += (ngram_counts(block.column(1)) > 0).sum(axis=0)
    total[-1] += block.num_rows


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def cluster(rows: np.ndarray, k: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: centroids of unit rows, and the least cosine that each one accepts."""
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)]
    for _ in range(steps):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = unit_rows(np.array([rows[nearest == c].sum(axis=0) for c in range(len(centres))]))
    likeness = rows @ centres.T
    nearest, best = likeness.argmax(axis=1), likeness.max(axis=1)
    radius = [np.quantile(best[nearest == c], REJECTED_SHARE) if (nearest == c).any() else 1.0 for c in range(len(centres))]
    return centres.astype(np.float32), np.array(radius)


def identify_languages(docs: DataFrame, per_language: int = TRAINING_ROWS) -> DataFrame:
    """Predicts each whole text's language from its normalised TF-IDF n-gram vector.

    Learns from text and ``lang`` of documents that are not held out: document
    frequencies from all of them, centroids from about ``per_language`` for each
    language. Returns doc_id, nearest (language of the closest centroid), lang
    (the same, or ``und`` where the text is farther from it than nearly all its
    training texts), score (cosine to that centroid, 0 to 1). Texts that are
    null or have no letter get ``und`` and 0 in all of them, and so does every
    text when no language can be learnt. Rows that repeat a doc_id are judged one by one; an
    empty table gives an empty result.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    totals = corpus_sums(known, add_document_counts, BUCKETS + 1)
    weights = (np.log((totals[-1] + 1) / (totals[:-1] + 1)) + 0.1).astype(np.float32)

    def vectors(texts: pa.Array) -> np.ndarray:
        return unit_rows(np.log1p(ngram_counts(texts)) * weights)

    def learn(block: pa.RecordBatch) -> pa.RecordBatch:
        rows = [r.astype(np.float16).tobytes() for r in vectors(block.column(1))]
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), block.column(2)], ["vector", "label"])

    picked = F.broadcast(training_rows(known, "lang", per_language))  # bounded by per_language
    rows = map_text(known.select("doc_id", "text").join(picked, "doc_id"), learn, "vector binary, label string", "label").toArrow()
    labels = np.array(rows.column(1).to_pylist(), object)
    names, centres, radius = [], [np.zeros((0, BUCKETS), np.float32)], [np.zeros(0)]
    for name in sorted(set(labels)):
        own = [np.frombuffer(rows.column(0)[i].as_py(), np.float16) for i in np.flatnonzero(labels == name).tolist()]
        found, limits = cluster(np.array(own, np.float32), CENTROIDS)
        names += [name] * len(found)
        centres.append(found)
        radius.append(limits)
    centroids, limits = np.concatenate(centres), np.concatenate(radius)

    def judge(block: pa.RecordBatch) -> pa.RecordBatch:
        nearest, lang, score = [UNKNOWN] * block.num_rows, [UNKNOWN] * block.num_rows, np.zeros(block.num_rows)
        if names:
            likeness = vectors(block.column(1)) @ centroids.T
            best = likeness.argmax(axis=1)
            readable = block.column(2).to_numpy(zero_copy_only=False)
            for row in np.flatnonzero(readable).tolist():
                score[row] = min(max(float(likeness[row, best[row]]), 0.0), 1.0)
                nearest[row] = names[best[row]]
                lang[row] = names[best[row]] if score[row] >= limits[best[row]] else UNKNOWN
        return pa.RecordBatch.from_arrays(
            [block.column(0), pa.array(nearest), pa.array(lang), pa.array(score)], ["doc_id", "nearest", "lang", "score"]
        )

    texts = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable"))
    return map_text(texts, judge, "doc_id long, nearest string, lang string, score double", "readable")
