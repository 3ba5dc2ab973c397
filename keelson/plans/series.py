"""Time-series and dashboard jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import series as S
from keelson.sources import tables


def resample_values(
    spark: SparkSession, tables_dir: str, path: str = "navigation.speedOverGround",
    start="2024-06-01T00:00:00Z", end="2024-06-30T23:59:59Z", bucket_s: int = 60, vessel_ids: list[str] | None = None,
) -> DataFrame:
    """Mean of one sensor path per (selected) vessel per bucket over a closed time span."""
    readings = tables.of_vessels(tables.readings(spark, tables_dir), vessel_ids)
    return S.resample_values(readings, path, start, end, bucket_s)


def fleet_resample_values(spark: SparkSession, tables_dir: str, bucket_s: int = 3600) -> DataFrame:
    """Hourly mean and count of every sensor path for every vessel over the whole history."""
    return S.fleet_resample_values(tables.readings(spark, tables_dir), bucket_s)


def position_counts(spark: SparkSession, tables_dir: str, bucket_s: int = 3600) -> DataFrame:
    """Dashboard series: stored positions per hour across the fleet."""
    return S.position_counts(tables.positions(spark, tables_dir), bucket_s)


def ingest_rate(spark: SparkSession, tables_dir: str, bucket_s: int = 60) -> DataFrame:
    """Dashboard series: mean stored rows per second, per minute, over positions and readings together."""
    return S.ingest_rate(tables.positions(spark, tables_dir), tables.readings(spark, tables_dir), bucket_s)


def approx_active_vessels_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct vessels reporting positions on each UTC day (within 5%)."""
    return S.approx_active_vessels_daily(tables.positions(spark, tables_dir))


def approx_reading_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of every sensor path's readings, with the exact count."""
    return S.approx_reading_quantiles(tables.readings(spark, tables_dir))
