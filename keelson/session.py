"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (registry, accounts, grants, fences) are broadcast only
# when they hold at most this many rows and about this many bytes (as JSON
# text); beyond either bound Spark picks a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no such setting, a fresh folder is created and
    registered, as tests do; on a cluster the setting is required, because
    machine-local folders do not survive executor loss.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="keelson-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Marks ``df`` for broadcast only after measuring it: rows and approximate bytes.

    One small job counts at most ``max_rows + 1`` rows and sums their length
    as JSON text. Beyond either bound the frame is returned unmarked and the
    optimizer plans a shuffle join (with adaptive skew handling) instead.
    """
    probe = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.length(F.to_json(F.struct(*df.columns)))).alias("bytes")
    ).first()
    fits = probe["n"] <= max_rows and (probe["bytes"] or 0) <= max_bytes
    return F.broadcast(df) if fits else df


def join_path(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers (once per Spark application).

    Jobs that run Python on the workers (simplification, fence throttling)
    call this; it zips the package and adds it with ``addPyFile``, the same
    way ``--py-files`` would.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import keelson

    pkg_dir = os.path.dirname(os.path.abspath(keelson.__file__))
    zip_dir = tempfile.mkdtemp(prefix="keelson-pyfiles-")
    base = os.path.join(zip_dir, "keelson")
    import shutil

    archive = shutil.make_archive(base, "zip", root_dir=os.path.dirname(pkg_dir), base_dir="keelson")
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def spread_narrow_input(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Spreads a batch input that arrives in fewer partitions than there are cores.

    CPU-heavy parsing of a few large files (one Parquet row group each) would
    otherwise run in one task. Rows are hashed on ``keys`` when given (which
    is deterministic without sorting the rows first), else dealt round-robin.
    Inputs already split at least as widely as the cluster's default
    parallelism (the normal case for large tables) and streaming inputs are
    returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)
