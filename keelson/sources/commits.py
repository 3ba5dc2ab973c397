"""A folder of rows to which every batch is added whole, exactly once.

A batch writes its rows to a folder of their own and then one small commit
file, whose appearance makes them visible. A batch that stops before that
leaves files that nobody reads; one that runs again after it adds nothing. No
file is ever deleted or overwritten, so readers are never disturbed. A batch may
replace all rows before it, or those of some partitions. One batch commits at a time.
"""

from __future__ import annotations

import re
import uuid
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import join_path

# Every commit lists all folders that hold visible rows and, if the table is partitioned, for which partition.
_COMMIT_SCHEMA = "run string, part date"
NOTHING, SAME_PARTITIONS, EVERYTHING = "nothing", "same partitions", "everything"
_BATCH = re.compile(r"/batch=(-?\d+)/")


def last_commit(spark: SparkSession, path: str) -> tuple[int | None, list[tuple[str, date | None]]]:
    """The number of the newest batch (None before the first), and where its visible rows are."""
    try:
        files = spark.read.parquet(join_path(path, "commits")).inputFiles()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None, []
    batch, newest = max((int(_BATCH.search(f).group(1)), f) for f in files)
    return batch, [(r.run, r.part) for r in spark.read.schema(_COMMIT_SCHEMA).parquet(newest).collect()]


def add_batch(
    rows: DataFrame, path: str, batch: int, partition: str | None = None, replaces: str = NOTHING
) -> bool:
    """Adds ``rows`` as batch number ``batch``; False if that batch or a later one is there already.

    They may take the place of all earlier rows (``EVERYTHING``) or of those in
    the partitions that they fill (``SAME_PARTITIONS``). ``partition`` is a date
    column without nulls.
    """
    spark = rows.sparkSession
    done, visible = last_commit(spark, path)
    if done is not None and batch <= done:
        return False
    run = uuid.uuid4().hex
    folder = join_path(path, "rows", f"run={run}")
    if partition is None:
        rows.write.parquet(folder)
        parts = [None]
    else:
        rows.write.partitionBy(partition).parquet(folder)
        parts = [r[0] for r in spark.read.schema(rows.schema).parquet(folder).select(partition).distinct().collect()]
    if replaces != NOTHING:
        visible = [(r, p) for r, p in visible if replaces == SAME_PARTITIONS and p not in parts]
    entries = spark.createDataFrame(visible + [(run, p) for p in parts], _COMMIT_SCHEMA)
    entries.coalesce(1).write.mode("append").parquet(join_path(path, "commits", f"batch={batch}"))
    return True


def read_rows(
    spark: SparkSession, path: str, schema: str, partition: str | None = None, newest_only: bool = False
) -> DataFrame:
    """All visible rows, or those of the newest batch; only their folders are read."""
    _, visible = last_commit(spark, path)
    if newest_only:  # the newest batch is last in every commit
        visible = [v for v in visible if v[0] == visible[-1][0]]
    parts_of: dict[tuple, list[str]] = {}
    for run in {run for run, _ in visible}:
        parts_of.setdefault(tuple(sorted({p for r, p in visible if r == run and p is not None})), []).append(run)
    chosen = F.lit(False)
    for parts, runs in parts_of.items():
        chosen |= F.col("run").isin(runs) & (F.col(partition).isin(list(parts)) if parts else F.lit(True))
    if not visible:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(f"{schema}, run string").parquet(join_path(path, "rows"))
    return stored.filter(chosen).drop("run")
