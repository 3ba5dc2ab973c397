"""Results that streams keep current: rows added batch by batch, merged when read.

Each micro-batch adds its rows once, however often it is replayed. Every
``MERGE_EVERY`` batches the writer adds the merged rows of all batches instead, which
take the place of the earlier ones, so that reading does not slow down as
batches pile up. How rows merge is up to the caller; merging merged rows must
give the same again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.commits import EVERYTHING, NOTHING, add_batch, read_rows

BATCH_COLUMN = "_batch_id"
MERGE_EVERY = 50
Merge = Callable[[DataFrame], DataFrame]


def latest(keys: list[str]) -> Merge:
    """Per key, the row of the latest batch."""

    def merge(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in keys]
        g = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), BATCH_COLUMN).alias("_r"))
        return g.select(*(c if c in keys else f"_r.{c}" for c in rows.columns))

    return merge


def writer(path: str, schema: str, merge: Merge, summarise: Merge = lambda batch: batch):
    """A ``foreachBatch`` function adding each batch's rows, or a summary of them, to ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = summarise(batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        merging = batch_id % MERGE_EVERY == MERGE_EVERY - 1
        if merging:
            rows = merge(read(batch.sparkSession, path, schema).unionByName(rows))
        add_batch(rows, path, batch_id, replaces=EVERYTHING if merging else NOTHING)

    return write


def read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_rows(spark, path, f"{schema}, {BATCH_COLUMN} long")


def read_merged(spark: SparkSession, path: str, schema: str, merge: Merge) -> DataFrame:
    """The merged rows of all batches so far; none before the first."""
    return merge(read(spark, path, schema)).drop(BATCH_COLUMN)
