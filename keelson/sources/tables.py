"""Stored tables: explicit schemas and readers.

Every table is read with its declared schema, so nothing is inferred and a
column that drifts in type fails loudly instead of silently changing results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    "positions": "ts timestamp, context string, source_ref string, lat double, lng double",
    "readings": "ts timestamp, context string, source_ref string, path string, value float",
    "delta_messages": "topic string, payload string, received_at timestamp, seq bigint",
    "delta_log_lines": "log_file string, line_no bigint, line string",
    "vessels": "vessel_id string, name string, owner_email string",
    "vessel_edits": "edit_id bigint, vessel_id string, name string, owner_email string, edited_at timestamp",
    "broker_accounts": "username string, is_superuser boolean",
    "topic_grants": "username string, topic string, rw int",
    "access_attempts": "attempt_id bigint, at timestamp, username string, topic string, access int",
    "geofences": (
        "context string, fence_order int, lat double, lng double, radius_m double, "
        "inside_ms bigint, outside_ms bigint"
    ),
}


# File streams skip files much older than the newest one they have seen, unless told otherwise.
ANY_AGE = "36500d"


def schema(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads ``<tables_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "positions")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def delta_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delta_messages")


def delta_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delta_log_lines")


def vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vessels")


def vessel_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vessel_edits")


def broker_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "broker_accounts")


def topic_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_grants")


def access_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_attempts")


def geofences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "geofences")


def of_vessels(rows: DataFrame, vessel_ids: list[str] | None) -> DataFrame:
    """The rows of the selected vessels; all rows if ``vessel_ids`` is None."""
    return rows if vessel_ids is None else rows.filter(F.col("context").isin(*vessel_ids))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Reads a landed table as a stream of files with its declared schema.

    New files in ``<name>*.parquet``, single files or folders of part files,
    become new micro-batches; each is processed once thanks to the query
    checkpoint.
    """
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet")
    )
