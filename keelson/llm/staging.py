"""Intermediate tables in the cluster's shared folder, and the split that keeps labels honest."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.llm.text_arrays import text_buffer
from keelson.session import ship_package, work_dir

# Text handed to one numpy pass inside a task; a longer text is a pass of its own.
BLOCK_BYTES = 2 << 20


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` under ``spark.checkpoint.dir`` and reads it back.

    The lineage ends there: a lost executor costs a re-read, not a re-run, and
    joins between staged tables can be split by adaptive execution.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no classifier may learn from.

    A null id counts as the empty string, whose checksum is 0: held out.
    """
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def map_text(
    docs: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | StructType, *more: str
) -> DataFrame:
    """Runs ``function`` over blocks of (doc_id, text, *more), about ``BLOCK_BYTES`` of text at a time.

    Null texts reach the function as empty strings.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                out = function(block)
                if out is not None:
                    yield out

    return rows.mapInArrow(run, schema)


def text_blocks(batch: pa.RecordBatch, column: int = 1) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that each part holds about ``BLOCK_BYTES`` of text, one row at least."""
    _, ends = text_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(ends.searchsorted(ends[start] + BLOCK_BYTES, side="right")) - 1
        stop = max(start + 1, min(stop, batch.num_rows))
        yield batch.slice(start, stop - start)
        start = stop
