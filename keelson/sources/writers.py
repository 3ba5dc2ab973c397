"""Clustered table layouts for positions and readings.

Trackpoints are partitioned by week and sorted by vessel, spatial key, source
and time, so a query by vessel, week and box reads few row groups. Readings
are partitioned by day and sorted by vessel, path, source and time. Rows are
range-partitioned on the clustering key before writing, which gives balanced
tasks and few, large files even when one vessel dominates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.geo import quadkey
from keelson.functions.timecols import utc_day, week_start

TRACKPOINT_SCHEMA = "context string, ts timestamp, source_ref string, lat double, lng double, quadkey bigint, week_start date"
VALUE_SCHEMA = "context string, ts timestamp, source_ref string, path string, value float, day date"


def trackpoint_layout(points: DataFrame) -> DataFrame:
    return points.select(
        "context", "ts", "source_ref", "lat", "lng",
        quadkey("lat", "lng").alias("quadkey"), week_start(utc_day("ts")).alias("week_start"),
    )


def value_layout(values: DataFrame) -> DataFrame:
    return values.select("context", "ts", "source_ref", "path", "value", utc_day("ts").alias("day"))


def cluster_trackpoints(table: DataFrame) -> DataFrame:
    """Rows of the trackpoint layout, dealt and sorted for few files that are quick to search."""
    return table.repartitionByRange("week_start", "context", "quadkey").sortWithinPartitions(
        "week_start", "context", "quadkey", "source_ref", "ts"
    )


def cluster_values(table: DataFrame) -> DataFrame:
    """Rows of the value layout, dealt and sorted for few files that are quick to search."""
    return table.repartitionByRange("day", "context", "path").sortWithinPartitions("day", "context", "path", "source_ref", "ts")


def write_trackpoints(points: DataFrame, path: str, mode: str = "append") -> None:
    """Appends positions to the trackpoint table at ``path`` (created if absent)."""
    cluster_trackpoints(trackpoint_layout(points)).write.mode(mode).partitionBy("week_start").parquet(path)


def write_values(values: DataFrame, path: str, mode: str = "append") -> None:
    """Appends readings to the value table at ``path`` (created if absent)."""
    cluster_values(value_layout(values)).write.mode(mode).partitionBy("day").parquet(path)


def read_trackpoints(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRACKPOINT_SCHEMA).parquet(path)


def read_values(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VALUE_SCHEMA).parquet(path)


def week_predicate(start_day, end_day) -> F.Column:
    """Partition predicate on ``week_start`` covering days ``[start_day, end_day)``."""
    s = start_day if isinstance(start_day, date) else date.fromisoformat(str(start_day))
    first_week = s - timedelta(days=(s.weekday() + 1) % 7)
    return (F.col("week_start") >= F.lit(first_week)) & (F.col("week_start") < F.lit(end_day))
