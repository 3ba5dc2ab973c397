"""Jobs over readings and positions together: located readings, charts, polars, trips, harbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import conditions as C
from keelson.operators import visits
from keelson.sources import tables


def locate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sensor reading with the place where it was taken, so that depth, wind or temperature can be mapped."""
    return C.locate_readings(tables.readings(spark, tables_dir), tables.positions(spark, tables_dir))


def depth_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth chart of the waters that the fleet has sailed: median and least depth per small map tile."""
    return C.depth_chart(tables.readings(spark, tables_dir), tables.positions(spark, tables_dir))


def polar_diagram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every boat's speed through the water by apparent wind speed and angle."""
    return C.polar_diagram(tables.readings(spark, tables_dir))


def trip_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest, mean and highest reading of each sensor on every trip."""
    return C.trip_conditions(tables.readings(spark, tables_dir), tables.positions(spark, tables_dir))


def harbour_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which vessels called at which fences of the whole fleet, and when they arrived and left."""
    return visits.fence_visits(tables.positions(spark, tables_dir), tables.geofences(spark, tables_dir))
