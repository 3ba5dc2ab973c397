"""Training rows for the classifiers, and sums over the whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.staging import held_out, text_blocks
from keelson.session import ship_package

SLICES = 64


def training_rows(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """(doc_id, label) of about ``per_label`` rows for each value of ``label``, chosen by a hash of doc_id.

    Held-out documents and null labels are never chosen. Values with fewer rows give all they have.
    """
    known = rows.where(F.col(label).isNotNull() & ~held_out()).select("doc_id", F.col(label).alias("label"))
    counts = known.groupBy("label").count()
    share = F.least(F.lit(1.0), per_label / F.col("count"))
    picked = known.join(F.broadcast(counts), "label")  # one row for each label
    return picked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("doc_id", "label")


def corpus_sums(docs: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], size: int) -> np.ndarray:
    """Sums a vector of ``size`` numbers over all rows of ``docs`` (doc_id, text).

    ``add`` adds a block of rows to its task's vector. Each task sends one
    vector, in slices that are summed in as many tasks; the driver gets one
    vector, whatever the size of the corpus.
    """
    ship_package(docs.sparkSession)
    step = -(-size // SLICES)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.float32)
        for batch in batches:
            for block in text_blocks(batch):
                add(total, block)
        if total.any():
            yield _slices(enumerate(total[at : at + step] for at in range(0, size, step)))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[number] = sums.get(number, 0) + np.frombuffer(part, np.float32)
        yield _slices(sums.items())

    schema = "slice int, part binary"
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = np.zeros(size, np.float32)
    for row in rows.mapInArrow(partial, schema).repartition(SLICES, "slice").mapInArrow(whole, schema).collect():
        total[row.slice * step : (row.slice + 1) * step] = np.frombuffer(row.part, np.float32)
    return total


def _slices(parts) -> pa.RecordBatch:
    numbers, arrays = zip(*parts, strict=True) if (parts := list(parts)) else ((), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers, pa.int32()), pa.array([a.tobytes() for a in arrays], pa.binary())], ["slice", "part"]
    )
