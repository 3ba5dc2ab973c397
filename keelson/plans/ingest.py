"""Ingest jobs: broker messages and log files into positions and readings."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keelson.functions.timecols import utc_day
from keelson.sources import deltas as DL
from keelson.sources import tables
from keelson.sources.commits import EVERYTHING, add_batch, last_commit, read_rows
from keelson.sources.writers import (
    TRACKPOINT_SCHEMA, VALUE_SCHEMA, cluster_trackpoints, cluster_values, read_trackpoints, read_values,
    trackpoint_layout, value_layout, write_trackpoints, write_values,
)
from keelson.session import join_path, work_dir

log = logging.getLogger(__name__)

# The logging boat of the backfill jobs.
BACKFILL_SELF_ID = "urn:mrn:signalk:uuid:5f0c9a7e-3b2d-4e61-9a8f-2c7d41e0b6a3"


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted broker messages with their resolved vessel context and update and value counts."""
    return DL.parsed_messages(tables.delta_messages(spark, tables_dir))


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry messages that cannot be ingested, with the reason, kept aside instead of stopping ingestion."""
    return DL.message_rejects(tables.delta_messages(spark, tables_dir))


def flatten_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per value of every accepted message, with update and value positions and the value as JSON text."""
    return DL.flatten_json(DL.accepted_deltas(tables.delta_messages(spark, tables_dir)))


def extract_trackpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position fixes of the accepted broker messages, in the stored trackpoint layout."""
    return DL.extract_trackpoints(tables.delta_messages(spark, tables_dir))


def extract_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric sensor readings of the accepted broker messages, in the stored value layout."""
    return DL.extract_values(tables.delta_messages(spark, tables_dir))


def spoofed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Security audit: well-formed messages whose claimed vessel does not match their topic."""
    return DL.spoofed_messages(tables.delta_messages(spark, tables_dir))


def daily_ingest_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected telemetry messages per UTC day of arrival."""
    c = DL.classify_messages(tables.delta_messages(spark, tables_dir))
    return c.groupBy(utc_day("received_at").alias("day")).agg(
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("n_accepted"),
        F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("n_rejected"),
    )


@dataclass
class LogImport:
    """Result of a log import: the written rows, the deltas processed, the tables' paths."""

    rows: DataFrame
    deltas: int
    trackpoints_path: str
    values_path: str
    rejects_path: str


def import_logs(lines: DataFrame, self_id: str, out_dir: str, import_all: bool = False) -> LogImport:
    """Backfills positions and readings from logged deltas.

    Lines are parsed once (persisted), the accepted deltas are appended to the
    trackpoint table (by week) and the value table (by day), and rejected
    lines are kept aside with a reason. The number of deltas processed is
    measured with an observation during the same pass.
    """
    spark = lines.sparkSession
    obs = Observation("log_import")
    c = DL.classify_log_lines(lines, self_id, import_all)
    c = c.observe(obs, F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("deltas"))
    c = c.persist(StorageLevel.MEMORY_AND_DISK)
    rejects_path = join_path(out_dir, "rejects")
    c.filter(F.col("reject_reason").isNotNull()).select(
        *[x for x in lines.columns], F.col("reject_reason").alias("reason")
    ).write.mode("append").parquet(rejects_path)
    deltas = c.filter(F.col("reject_reason").isNull()).select("context", "updates")
    flat = DL.flatten(deltas, keep=())
    tp_path, val_path = join_path(out_dir, "trackpoints"), join_path(out_dir, "values")
    write_trackpoints(DL.trackpoints_from_flat(flat), tp_path)
    write_values(DL.values_from_flat(flat), val_path)
    n = int(obs.get.get("deltas", 0))
    c.unpersist()
    log.info("log import processed %d deltas", n)
    rows = ingested_rows(spark, tp_path, val_path)
    return LogImport(rows, n, tp_path, val_path, rejects_path)


def ingested_rows(spark: SparkSession, trackpoints_path: str, values_path: str) -> DataFrame:
    """The rows of a stored trackpoint and value table as one frame tagged by ``target``."""
    return tagged_rows(read_trackpoints(spark, trackpoints_path), read_values(spark, values_path))


def tagged_rows(trackpoints: DataFrame, values: DataFrame) -> DataFrame:
    tp = trackpoints.select(
        F.lit("trackpoint").alias("target"), "context", "ts", "source_ref", F.lit(DL.POSITION_PATH).alias("path"),
        "lat", "lng", F.lit(None).cast("float").alias("value"),
    )
    vals = values.select(
        F.lit("value").alias("target"), "context", "ts", "source_ref", "path",
        F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lng"), "value",
    )
    return tp.unionByName(vals)


def log_backfill(
    spark: SparkSession, tables_dir: str, self_id: str = BACKFILL_SELF_ID, import_all: bool = False,
    out_dir: str | None = None, log_path: str | None = None,
) -> DataFrame:
    """Imports the boat's own log lines; other vessels' deltas are dropped.

    The lines come from the ``delta_log_lines`` table or, with ``log_path``,
    from log files: a file, folder or glob, plain or gzip.
    """
    out_dir = out_dir or work_dir(spark, "log-import")
    lines = tables.delta_log_lines(spark, tables_dir) if log_path is None else DL.read_delta_logs(spark, log_path)
    return import_logs(lines, self_id, out_dir, import_all).rows


def log_backfill_all(spark: SparkSession, tables_dir: str, self_id: str = BACKFILL_SELF_ID, out_dir: str | None = None) -> DataFrame:
    """Imports log lines keeping other vessels' deltas too (such as received AIS targets)."""
    return log_backfill(spark, tables_dir, self_id, True, out_dir)


def rebuild_history(
    spark: SparkSession, tables_dir: str, self_id: str = BACKFILL_SELF_ID, out_dir: str | None = None
) -> DataFrame:
    """Positions and readings rebuilt from all broker messages and the boat's own logs, each of them once.

    The new trackpoint and value tables take the place of those of an earlier
    run in the same ``out_dir`` once they are complete, and so do the rejects.
    """
    out_dir = out_dir or work_dir(spark, "history")
    messages = DL.typed_rows(DL.classify_messages(tables.delta_messages(spark, tables_dir)), keep=("payload",))
    lines = DL.typed_rows(DL.classify_log_lines(tables.delta_log_lines(spark, tables_dir), self_id), keep=("line",))
    staged = join_path(work_dir(spark, "history-rows"), "rows")
    both = messages.withColumnRenamed("payload", "text").unionByName(lines.withColumnRenamed("line", "text"))
    both.filter("target <> 'message' or reason is not null").write.partitionBy("target").parquet(staged)
    rows = spark.read.schema(both.schema).parquet(staged)
    stored = rows.filter("target <> 'message'").select(*DL.STORED_COLUMNS).distinct()
    new = {
        "trackpoints": (cluster_trackpoints(trackpoint_layout(stored.filter("target = 'trackpoint'"))), "week_start"),
        "values": (cluster_values(value_layout(stored.filter("target = 'value'"))), "day"),
        "rejects": (rows.filter("target = 'message'").select("text", "reason").distinct(), None),
    }
    for name, (table, partition) in new.items():
        path = join_path(out_dir, name)
        last, _ = last_commit(spark, path)
        add_batch(table, path, 0 if last is None else last + 1, partition, EVERYTHING)
    return tagged_rows(
        read_rows(spark, join_path(out_dir, "trackpoints"), TRACKPOINT_SCHEMA, "week_start"),
        read_rows(spark, join_path(out_dir, "values"), VALUE_SCHEMA, "day"),
    )


def write_trackpoint_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the positions into the clustered trackpoint layout and reads them back."""
    path = join_path(out_dir or work_dir(spark, "trackpoints"), "trackpoints")
    write_trackpoints(tables.positions(spark, tables_dir), path)
    return read_trackpoints(spark, path)


def write_value_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the readings into the clustered value layout and reads them back."""
    path = join_path(out_dir or work_dir(spark, "values"), "values")
    write_values(tables.readings(spark, tables_dir), path)
    return read_values(spark, path)


def reject_reasons_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected telemetry messages per UTC day of arrival and reason, repeats counted."""
    c = DL.classify_messages(tables.delta_messages(spark, tables_dir))
    rejected = c.filter(F.col("reject_reason").isNotNull())
    return rejected.groupBy(utc_day("received_at").alias("day"), F.col("reject_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("n_messages")
    )
