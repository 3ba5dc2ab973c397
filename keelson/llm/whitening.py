"""Embedding whitening from exact variances: sums of squares of every dimension and of every pair's sum."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.staging import stage

STEPS = 64  # a component's smallest step is 1 / STEPS
SHIFT = 1_000_000
COMPONENTS = 16
_SAFE = 1 << 29  # centred values below this have exact 64-bit sums of squares over an Arrow batch
_NO_VARIANCE = 1e-12  # of the whole; what rounding leaves of a direction without variance


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x): vectors without null and non-finite entries, as whole numbers."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    kept = embeddings.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long") + SHIFT)
    return kept.select("vec_id", whole.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(len(column), -1)


def _exact(rows: np.ndarray) -> np.ndarray:
    """The same numbers, as Python integers if 64 bits may not hold sums of their squares."""
    return rows if not rows.size or np.abs(rows).max() < _SAFE else rows.astype(object)


def exact_covariance(fit: DataFrame, size: int) -> tuple[int, list[int], list[list[Fraction]]]:
    """The number of vectors, their sums, and their exact covariance matrix (divisor n).

    Values are centred on the whole number next to their mean. Tasks then sum the squares of every dimension
    and of the sum of every two; half of what a pair's variance has more than
    its dimensions' is their covariance. The driver gets one row for each pair.
    """
    totals = fit.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total")
    )
    found = sorted((r.at, r.n, int(r.total)) for r in totals.collect())  # one row for each dimension
    n, sums = found[0][1], [total for _, _, total in found]
    middle = [round(Fraction(total, n)) for total in sums]
    left, right = np.triu_indices(size)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(left), object)
        for batch in batches:
            centred = _exact(_matrix(batch.column(0)) - np.array(middle))
            for at in range(0, len(centred), 512):
                part = centred[at : at + 512]
                both = part[:, left] + np.where(left == right, 0, part[:, right])
                total += (both * both).sum(axis=0).astype(object)
        numbers = pa.array([str(t) for t in total])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(left))), numbers], ["pair", "total"])

    parts = fit.select("x").mapInArrow(squares, "pair long, total string").groupBy("pair")
    rows = parts.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    variance = [Fraction(0)] * len(left)
    offset = [Fraction(total, n) - m for total, m in zip(sums, middle)]
    for row in rows:
        a, b = int(left[row.pair]), int(right[row.pair])
        mean = offset[a] + (offset[b] if a != b else 0)
        variance[row.pair] = Fraction(int(row.total), n) - mean * mean
    of = {(int(a), int(b)): v for a, b, v in zip(left, right, variance)}
    covariance = [[of[a, a] if a == b else (of[min(a, b), max(a, b)] - of[a, a] - of[b, b]) / 2 for b in range(size)] for a in range(size)]
    return n, sums, covariance


def whitened_vectors(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's coordinates on the strongest principal components, each with variance 1.

    ``embeddings`` has vec_id and embedding, all of one length. Entries become
    whole numbers, floor(64 c) + 1000000. Each distinct vector counts once for the
    fit, however many copies there are. Returns one row for each vector and component: vec_id, component
    (from 1, falling variance), n (distinct vectors), deviation (exact sum over dimensions of
    (n x - sum) squared; an error if 64 bits cannot hold it), whitened, explained (the
    component's share of all variance) and identity_error (how far the
    covariance of the whitened fit is from the identity at most).

    Null vectors and those with null or non-finite entries are left out, and so are components
    without variance: a single distinct vector gives no rows, nor does an empty
    table. Repeated rows each get their rows; other columns are ignored.
    """
    schema = f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double"
    vectors = stage(whole_vectors(embeddings), "whole-vectors")
    fit = stage(vectors.select("x").distinct(), "distinct-vectors")
    first = fit.first()
    if first is None or not len(first.x):
        return _with_constants(vectors.sparkSession.createDataFrame([], schema), [], 0.0)
    size = len(first.x)
    n, sums, covariance = exact_covariance(fit, size)
    values, directions = np.linalg.eigh(np.array([[float(c) for c in row] for row in covariance]))
    order = np.argsort(-values)[:components]
    trace = float(sum(covariance[k][k] for k in range(size)))
    order = order[values[order] > _NO_VARIANCE * trace]
    scaled = directions[:, order] / np.sqrt(values[order])
    middle = [round(Fraction(total, n)) for total in sums]
    offset = np.array([float(Fraction(total, n) - m) for total, m in zip(sums, middle)])

    def coordinates(x: np.ndarray) -> np.ndarray:
        return ((x - np.array(middle)).astype(np.float64) - offset) @ scaled

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(order), len(order)))
        for batch in batches:
            y = coordinates(_matrix(batch.column(0)))
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["cell", "total"])

    cells = fit.select("x").mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    identity = np.eye(len(order)).reshape(-1)
    error = max((abs(r.total / n - identity[r.cell]) for r in cells.collect()), default=0.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            far = n * (int(np.abs(x - np.array(middle)).max(initial=0)) + 1)
            kind = np.int64 if far * far * size < 1 << 62 else object
            spread = n * x.astype(kind) - np.array(sums, kind)
            deviation = pa.array((spread * spread).sum(axis=1).tolist(), pa.int64())
            row = pa.array(np.repeat(np.arange(len(x)), len(order)))
            component = pa.array(np.tile(np.arange(1, len(order) + 1, dtype=np.int32), len(x)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), component, pa.array(np.full(len(row), n)), deviation.take(row), pa.array(coordinates(x).reshape(-1))],
                ["vec_id", "component", "n", "deviation", "whitened"],
            )

    return _with_constants(vectors.mapInArrow(project, schema), (values[order] / trace).tolist(), error)


def _with_constants(rows: DataFrame, explained: list[float], error: float) -> DataFrame:
    shares = F.lit(explained).cast("array<double>")
    return rows.withColumn("explained", F.try_element_at(shares, F.col("component"))).withColumn("identity_error", F.lit(error))
