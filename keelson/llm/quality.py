"""Quality scores: random-indexing word vectors, pooled per document, in a small calibrated network."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.labelled import corpus_sums, training_rows
from keelson.llm.staging import map_text
from keelson.llm.text_arrays import span_hashes, text_buffer, word_spans

WORD_BITS = 15  # words are hashed to this many bits
DIMENSIONS = 32
MARKS = 4  # index vectors have this many entries of +1 or -1
HIDDEN = 24
GOOD_SCORE = 0.3
TRAINING_ROWS = 6_000  # for each label: bounds what the driver learns from


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every word, and where each text's words begin."""
    data, offsets = text_buffer(texts)
    starts, ends, bounds = word_spans(data, offsets)
    return (span_hashes(data, starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64), bounds


def add_contexts(total: np.ndarray, block: pa.RecordBatch) -> None:
    """Adds to each word's vector the index vectors of the words beside it in the same text."""
    words, bounds = word_buckets(block.column(1))
    inside = np.ones(max(len(words) - 1, 0), bool)
    inside[bounds[(bounds > 0) & (bounds < len(words))] - 1] = False
    left, right = words[:-1][inside], words[1:][inside]
    places, signs = index_vectors()
    for mark in range(MARKS):
        for word, context in ((left, right), (right, left)):
            total += np.bincount(word * DIMENSIONS + places[context, mark], signs[context, mark], len(total))


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each word bucket, the places and signs of its sparse random index vector."""
    random = np.random.default_rng(11)
    return random.integers(0, DIMENSIONS, (1 << WORD_BITS, MARKS)), random.choice([-1.0, 1.0], (1 << WORD_BITS, MARKS))


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors, how alike neighbours are, and the logarithm of its length."""
    words, bounds = word_buckets(texts)
    counts = np.diff(bounds)
    pooled = np.zeros((len(texts), 2 * DIMENSIONS + 2), np.float32)
    for row in np.flatnonzero(counts):
        found = vectors[words[bounds[row] : bounds[row + 1]]]
        pooled[row, :DIMENSIONS] = found.mean(axis=0)
        pooled[row, DIMENSIONS:-2] = found.std(axis=0)
        pooled[row, -2] = np.einsum("ij,ij->", found[1:], found[:-1]) / max(len(found) - 1, 1)
    pooled[:, -1] = np.log1p(counts)
    return pooled


class Network:
    """One hidden layer; a temperature fitted on rows kept apart makes its scores probabilities."""

    def fit(self, rows: np.ndarray, labels: np.ndarray, steps: int = 1500) -> Network:
        random = np.random.default_rng(5)
        self.centre, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        apart = np.arange(len(rows)) % 5 == 0
        rows = (rows - self.centre) / self.scale
        width = rows.shape[1]
        self.layers = [
            random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1),
        ]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.layers]
        learn, wanted = rows[~apart], labels[~apart]
        for step in range(1, steps + 1):
            some = random.integers(0, len(learn), min(256, len(learn)))
            for part, (layer, slope) in enumerate(zip(self.layers, self._slopes(learn[some], wanted[some]))):
                mean, square = moments[part]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                layer -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.temperature = 1.0
        logits, truth = self._logits(rows[apart]), labels[apart]
        losses = {t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in np.geomspace(0.5, 8, 40)}
        self.temperature = min(losses, key=losses.get)
        return self

    def _logits(self, rows: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        return np.maximum(rows @ first + first_bias, 0) @ second + second_bias

    def _slopes(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        first, first_bias, second, second_bias = self.layers
        hidden = np.maximum(rows @ first + first_bias, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ second + second_bias, -30, 30))) - labels) / len(labels)
        back = np.outer(error, second) * (hidden > 0)
        return [rows.T @ back + 1e-4 * first, back.sum(axis=0), hidden.T @ error + 1e-4 * second, error.sum(keepdims=True)]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        logits = self._logits((rows - self.centre) / self.scale) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def unit_vectors(total: np.ndarray) -> np.ndarray:
    vectors = total.reshape(-1, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)).astype(np.float32)


def quality_scores(docs: DataFrame, labels: DataFrame, per_label: int = TRAINING_ROWS) -> DataFrame:
    """Scores every whole text: doc_id, score (0 to 1, higher is more likely good).

    Word vectors come from the words' neighbours in all texts. The network learns
    from ``labels`` (doc_id, quality) of at most about ``per_label`` documents for
    each label, none of them held out. Null and empty texts share one score.
    Without labels of both kinds every score is the share of good labels, or 0.5.
    Rows that repeat a doc_id are scored one by one; an empty table gives an
    empty result.
    """
    vectors = unit_vectors(corpus_sums(docs, add_contexts, DIMENSIONS << WORD_BITS))

    def pooled(block: pa.RecordBatch) -> pa.RecordBatch:
        rows = [r.tobytes() for r in pool(block.column(1), vectors)]
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), block.column(2)], ["pooled", "label"])

    picked = F.broadcast(training_rows(labels, "quality", per_label))  # bounded by per_label
    learnt = map_text(docs.select("doc_id", "text").join(picked, "doc_id"), pooled, "pooled binary, label int", "label").toArrow()
    truth = np.array(learnt.column(1).to_pylist(), np.float64)
    network = None
    if len(set(truth.tolist())) == 2 and len(truth) >= 10:
        network = Network().fit(np.array([np.frombuffer(r.as_py(), np.float32) for r in learnt.column(0)]), truth)
    share = float(truth.mean()) if len(truth) else 0.5

    def score(block: pa.RecordBatch) -> pa.RecordBatch:
        found = network.scores(pool(block.column(1), vectors)) if network else np.full(block.num_rows, share)
        return pa.RecordBatch.from_arrays([block.column(0), pa.array(found, pa.float64())], ["doc_id", "score"])

    return map_text(docs, score, "doc_id long, score double")
