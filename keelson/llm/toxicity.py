"""Toxicity scores: a linear classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.labelled import corpus_sums, training_rows
from keelson.llm.staging import map_text, stage
from keelson.llm.text_arrays import IS_SPACE, LOWER_ASCII, text_buffer

NGRAMS = (5, 7)  # bytes
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
TRAINING_ROWS = 3_000  # for each label: bounds what the driver learns from


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every n-gram of each text, with a space before and after it, and the text's number."""
    spaced = np.insert(np.where(IS_SPACE[data], np.uint8(0x20), LOWER_ASCII[data]), offsets, 0x20)
    bounds = offsets + np.arange(len(offsets))  # where the inserted spaces stand
    buckets, texts = [], []
    for length in NGRAMS:
        codes = np.full(max(len(spaced) - length + 1, 0), length, np.uint64)
        for at in range(length):
            codes = codes * np.uint64(257) + spaced[at : at + len(codes)]
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(codes)]
        inside = np.arange(len(text)) + length <= bounds[1:][text] + 1
        codes = (codes[: len(text)][inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
        buckets.append(codes.astype(np.int64))
        texts.append(text[inside])
    return np.concatenate(buckets), np.concatenate(texts)


def _distinct_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct buckets, text after text, and the positions between texts."""
    codes, text = ngram_buckets(*text_buffer(texts))
    found = np.unique((text << BUCKET_BITS) | codes)
    return found & (BUCKETS - 1), found.searchsorted(np.arange(len(texts) + 1) << BUCKET_BITS)


def _count_texts(total: np.ndarray, block: pa.RecordBatch) -> None:
    """Adds how many texts have each bucket, and, in the last place, how many texts there are."""
    total[:BUCKETS] += np.bincount(_distinct_buckets(block.column(1))[0], minlength=BUCKETS)
    total[BUCKETS] += block.num_rows


def log_count_ratios(positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
    """How much each bucket speaks for label 1, from ``_count_texts`` of both labels; 0 for buckets that tell nothing."""
    ratio = np.log((positive[:-1] + 0.5) / (positive[-1] + 1)) - np.log((negative[:-1] + 0.5) / (negative[-1] + 1))
    ratio -= 2 * np.sqrt(1 / (positive[:-1] + 0.5) + 1 / (negative[:-1] + 0.5))  # what is left if luck favoured the label
    ratio[ratio < 1] = 0  # what speaks against the label would add up over long texts
    return ratio


def fit(telling: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, steps: int = 60) -> tuple[np.ndarray, float]:
    """Weights for each bucket, and a bias, by logistic regression on presence times log-count ratio.

    ``telling`` holds each text's buckets that have a ratio.
    """
    text, codes = np.repeat(np.arange(len(telling)), [len(t) for t in telling]), np.concatenate(telling)
    names, codes = np.unique(codes, return_inverse=True)
    scale = ratio[names]
    weights, bias = np.full(len(names), 0.2), 0.0
    moment, square = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        margins = np.bincount(text, (weights * scale)[codes], len(labels)) + bias
        error = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels) / len(labels)
        slope = np.append(np.bincount(codes, error[text], len(names)) * scale + 1e-5 * weights, error.sum())
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - change[:-1], bias - change[-1]
    table = np.zeros(BUCKETS, np.float32)
    table[names] = weights * scale
    return table, float(bias)


def score_texts(texts: pa.Array, table: np.ndarray, bias: float) -> np.ndarray:
    """Probability of label 1 for each text; n-grams count once however often they occur."""
    codes, text = ngram_buckets(*text_buffer(texts))
    telling = np.flatnonzero(table[codes])
    found = np.unique((text[telling] << BUCKET_BITS) | codes[telling])
    margins = np.bincount(found >> BUCKET_BITS, table[found & (BUCKETS - 1)], len(texts)) + bias
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def _learn(training: DataFrame, ratio: np.ndarray) -> tuple[np.ndarray, float]:
    """Fits the weights here, from no more of each training text than its telling buckets."""
    known = np.flatnonzero(ratio).astype(np.uint32)

    def tell(block: pa.RecordBatch) -> pa.RecordBatch:
        is_known = np.zeros(BUCKETS, bool)
        is_known[known] = True
        codes, edges = _distinct_buckets(block.column(1))
        found = [codes[a:b][is_known[codes[a:b]]].astype(np.uint32).tobytes() for a, b in zip(edges, edges[1:])]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), block.column(2)], ["buckets", "label"])

    rows = map_text(training, tell, "buckets binary, label int", "label").toArrow()
    return fit([np.frombuffer(b.as_buffer(), np.uint32) for b in rows.column(0)], np.array(rows.column(1).to_pylist(), np.int64), ratio)


def toxicity_scores(docs: DataFrame, labels: DataFrame, per_label: int = TRAINING_ROWS) -> DataFrame:
    """Scores every whole text: doc_id, score (0 to 1, higher is more likely toxic).

    Learns from ``labels`` (doc_id, toxic) of at most about ``per_label``
    documents for each label, none of them held out; their n-grams are counted
    where the texts are. A null or empty text gets
    the score of a text without telling n-grams. Without labels of both kinds every text gets
    the same score. Rows that repeat a doc_id are scored one by one; an empty table gives an empty result.
    """
    picked = F.broadcast(training_rows(labels, "toxic", per_label))  # bounded by per_label
    training = stage(docs.select("doc_id", "text").join(picked, "doc_id"), "training-texts")
    negative, positive = (
        corpus_sums(training.where(F.col("label") == label), _count_texts, BUCKETS + 1).astype(float) for label in (0, 1)
    )
    if positive[-1] and negative[-1]:
        table, bias = _learn(training, log_count_ratios(positive, negative))
    else:
        share = (positive[-1] + 1) / (positive[-1] + negative[-1] + 2)
        table, bias = np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share)))
    names = np.flatnonzero(table).astype(np.uint32)
    values = table[names]

    def score(block: pa.RecordBatch) -> pa.RecordBatch:
        weights = np.zeros(BUCKETS, np.float32)
        weights[names] = values
        return pa.RecordBatch.from_arrays(
            [block.column(0), pa.array(score_texts(block.column(1), weights, bias))], ["doc_id", "score"]
        )

    return map_text(docs, score, "doc_id long, score double")
