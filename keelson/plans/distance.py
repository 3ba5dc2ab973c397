"""Distance jobs: track lengths, daily statistics, seasons, logbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import distance as D
from keelson.plans.maps import selected_vessels
from keelson.session import bounded_broadcast, work_dir
from keelson.sources import tables

SEASON_YEARS = (2023, 2024)


def track_length(
    spark: SparkSession, tables_dir: str, start="2024-06-01", end="2024-09-01", vessel_ids: list[str] | None = None
) -> DataFrame:
    """Metres travelled by each (or each selected) vessel in a time span, from simplified minute medians."""
    return D.track_length(tables.of_vessels(tables.positions(spark, tables_dir), vessel_ids), start, end)


def daily_track_stats(
    spark: SparkSession, tables_dir: str, first_day="2023-01-01", last_day="2024-12-31", vessel_ids: list[str] | None = None
) -> DataFrame:
    """Metres travelled per (selected) vessel per UTC day over a range of days, idle days dropped."""
    return D.daily_track_stats(tables.of_vessels(tables.positions(spark, tables_dir), vessel_ids), first_day, last_day)


def season_track_stats(
    spark: SparkSession, tables_dir: str, years=SEASON_YEARS, vessel_ids: list[str] | None = None
) -> DataFrame:
    """Daily lengths over the sailing seasons for registered (or selected) vessels, with names."""
    vessels = bounded_broadcast(selected_vessels(spark, tables_dir, vessel_ids))
    return D.season_track_stats(tables.positions(spark, tables_dir), vessels, list(years))


def season_logbook(
    spark: SparkSession, tables_dir: str, years=SEASON_YEARS, vessel_ids: list[str] | None = None
) -> DataFrame:
    """Logbook of sailing days in nautical miles with a running total across the selected vessels.

    The running total needs the daily distances twice, so they are stored first.
    """
    days = season_track_stats(spark, tables_dir, years, vessel_ids)
    path = work_dir(spark, "season-days")
    days.write.parquet(path)
    return D.logbook(spark.read.schema(days.schema).parquet(path))


def vessel_season_totals(
    spark: SparkSession, tables_dir: str, years=SEASON_YEARS, vessel_ids: list[str] | None = None
) -> DataFrame:
    """Per vessel and year: sailing days and nautical miles from the logbook."""
    return D.season_totals(season_logbook(spark, tables_dir, years, vessel_ids))


def monthly_distance(spark: SparkSession, tables_dir: str, first_day="2023-01-01", last_day="2024-12-31") -> DataFrame:
    """Sailing days and metres per vessel and month, from the daily statistics."""
    return D.monthly_distance(daily_track_stats(spark, tables_dir, first_day, last_day))


def minute_median_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jitter-free track: median latitude and median longitude per vessel per minute."""
    return D.minute_medians(tables.positions(spark, tables_dir))
