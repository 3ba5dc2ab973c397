"""Readings and positions together: where readings were taken, and what they say about trips and waters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.geo import DEFAULT_PAUSE_S, quadkey
from keelson.functions.timecols import bucket_seconds
from keelson.operators.tracks import segment_summary

HOUR_S = 3600
DEPTH_PATH = "environment.depth.belowTransducer"
NO_DEPTH = 42949672.95  # what depth sounders send when they find no bottom
# Boat speed, apparent wind speed (m/s) and apparent wind angle (radians).
POLAR_PATHS = ("navigation.speedThroughWater", "environment.wind.speedApparent", "environment.wind.angleApparent")


def is_finite(value: str) -> Column:
    return ~F.isnan(value) & (F.abs(value) != F.lit(math.inf))


def locate_readings(readings: DataFrame, positions: DataFrame, max_age_s: int = DEFAULT_PAUSE_S) -> DataFrame:
    """Every reading with its vessel's last known position, at most ``max_age_s`` old.

    Of equal times, the position greatest by (source_ref, lat, lng) counts.
    Adds ``fix_ts, lat, lng``, null if there is no such position. Both tables are cut into
    vessel-hours, so a vessel with very many rows is spread over many tasks; a
    position near the end of an hour also goes to the next one, as far as it
    may still count there.
    """
    slot_s = max(HOUR_S, max_age_s)
    slot = bucket_seconds("ts", slot_s)
    later = F.when(F.unix_seconds("ts") + max_age_s >= slot + slot_s, F.array(slot, slot + slot_s)).otherwise(F.array(slot))
    no_reading = [F.lit(None).cast(readings.schema[c].dataType).alias(c) for c in ("path", "value")]
    fixes = positions.filter("ts is not null and context is not null").select(
        "context", "ts", "source_ref", *no_reading, F.struct(F.col("ts").alias("fix_ts"), "lat", "lng").alias("_fix"),
        F.explode(later).alias("_slot"), F.lit(0).alias("_kind"),
    )
    taken = readings.select(
        "context", "ts", "source_ref", "path", "value", F.lit(None).cast(fixes.schema["_fix"].dataType).alias("_fix"),
        slot.alias("_slot"), F.lit(1).alias("_kind"),
    )
    order = Window.partitionBy("context", "_slot").orderBy("ts", "_kind", "source_ref", "_fix.lat", "_fix.lng")
    known = F.last("_fix", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = fixes.unionByName(taken).withColumn("_fix", known).filter("_kind = 1")
    young = F.unix_micros("ts") - F.unix_micros("_fix.fix_ts") <= max_age_s * 1_000_000
    fix = F.when(young, F.col("_fix"))
    return rows.select("context", "ts", "source_ref", "path", "value", *(fix[c].alias(c) for c in ("fix_ts", "lat", "lng")))


def depth_chart(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Median and least depth of each level-22 map tile, from all vessels' located soundings."""
    value = F.col("value")
    soundings = readings.filter((F.col("path") == DEPTH_PATH) & is_finite("value") & (value != F.lit(NO_DEPTH).cast("float")))
    located = locate_readings(soundings, positions).filter("fix_ts is not null")
    return located.groupBy(quadkey("lat", "lng").alias("quadkey")).agg(
        F.count(F.lit(1)).alias("n_soundings"), F.count_distinct("context").alias("n_vessels"),
        F.median("value").alias("median_depth"), F.min("value").alias("min_depth"),
    )


def polar_diagram(readings: DataFrame) -> DataFrame:
    """Speed through the water by apparent wind speed (whole m/s) and angle (steps of 10 degrees), per vessel.

    Minutes in which speed, wind speed and wind angle were all measured are
    averaged first; port and starboard count alike.
    """
    speed, wind, angle = ("_speed", "_wind", "_angle")
    value = F.col("value").cast("double")
    used = readings.filter(F.col("path").isin(*POLAR_PATHS) & is_finite("value"))
    means = [F.avg(F.when(F.col("path") == p, v)).alias(c) for p, c, v in zip(POLAR_PATHS, (speed, wind, angle), (value, value, F.abs(value)))]
    minutes = used.groupBy("context", bucket_seconds("ts", 60).alias("_minute")).agg(*means).dropna()
    return minutes.groupBy(
        "context", F.floor(wind).alias("wind_ms"), (F.floor(F.degrees(angle) / 10) * 10).alias("angle_deg")
    ).agg(F.count(F.lit(1)).alias("n_minutes"), F.avg(speed).alias("mean_speed"), F.max(speed).alias("max_speed"))


def trip_conditions(readings: DataFrame, positions: DataFrame, pause_s: float = DEFAULT_PAUSE_S) -> DataFrame:
    """Lowest, mean and highest reading of every sensor on every trip (track segment).

    Trips meet readings by vessel and hour, so no task holds a whole vessel.
    """
    hour = bucket_seconds
    trips = segment_summary(positions, pause_s).select(
        "context", "segment_id", "start", "end",
        F.explode(F.sequence(hour("start", HOUR_S), hour("end", HOUR_S), F.lit(HOUR_S))).alias("_hour"),
    )
    used = readings.filter(is_finite("value")).withColumn("_hour", hour("ts", HOUR_S))
    on_trip = used.join(trips, ["context", "_hour"]).filter("ts between start and end")
    value = F.col("value")
    return on_trip.groupBy("context", "segment_id", "path", "start", "end").agg(
        F.count(F.lit(1)).alias("n_values"), F.min(value).alias("min_value"),
        F.avg(value.cast("double")).alias("mean_value"), F.max(value).alias("max_value"),
    )
