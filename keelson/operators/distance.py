"""Distance travelled: jitter-free minute medians, simplification, haversine legs.

A length is the sum of great-circle legs between consecutive points that
survive simplification of the per-minute median positions. Pauses are not
split, so a jump between two sailing sessions counts.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.geo import LENGTH_TOLERANCE, haversine_m
from keelson.functions.timecols import bucket_start, day_start, utc_day, utc_ts
from keelson.operators.simplify import simplify_array
from keelson.operators.tracks import in_span
from keelson.session import ship_package

MINUTE_S = 60
# Metres to nautical miles, and the shortest day kept in the logbook (nm).
NM_PER_METRE = 0.000539957
LOGBOOK_MIN_NM = 0.05


def minute_medians(points: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Median lat and median lng (taken separately) per vessel per minute.

    With an even count the median is the mean of the two middle values.
    """
    return points.groupBy("context", *extra_keys, bucket_start("ts", MINUTE_S).alias("ts")).agg(
        F.median("lat").alias("lat"), F.median("lng").alias("lng")
    )


def polyline_length(points: Column) -> Column:
    """Sum of haversine legs between consecutive structs of an ordered point array."""
    n = F.size(points)
    legs = F.zip_with(
        F.slice(points, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(points, 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: haversine_m(a["lat"], a["lng"], b["lat"], b["lng"]),
    )
    return F.aggregate(legs, F.lit(0.0), lambda acc, x: acc + x)


def simplified_length(minute_points: DataFrame, keys: list[str], tolerance: float = LENGTH_TOLERANCE) -> DataFrame:
    """Per key: minute points in time order, simplified, then measured (``length``)."""
    ship_package(minute_points.sparkSession)
    g = minute_points.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("ts", "lng", "lat"))).alias("_pts"))
    return g.select(*keys, polyline_length(simplify_array(F.col("_pts"), tolerance)).alias("length"))


def track_length(points: DataFrame, start, end, tolerance: float = LENGTH_TOLERANCE) -> DataFrame:
    """Metres travelled by every vessel in ``[start, end)``.

    One row per vessel that has any positions at all; a vessel with fewer than
    two minute points in the span gets 0.
    """
    minutes = minute_medians(points.filter(in_span("ts", start, end)))
    lengths = simplified_length(minutes, ["context"], tolerance)
    vessels = points.select("context").distinct()
    out = vessels.join(lengths, "context", "left")
    return out.select(
        "context", utc_ts(start).alias("start"), utc_ts(end).alias("end"),
        F.coalesce(F.col("length"), F.lit(0.0)).alias("length"),
    )


def _as_date(d) -> date:
    return d if isinstance(d, date) else date.fromisoformat(str(d))


def daily_track_stats(points: DataFrame, first_day, last_day, tolerance: float = LENGTH_TOLERANCE) -> DataFrame:
    """Metres travelled per vessel per UTC day, both days inclusive, idle days dropped.

    Each day is measured on its own rows, so the leg across midnight counts
    for neither day. Rows are shuffled once, on (vessel, day); the minute
    medians and the per-day simplification then run without another shuffle.
    """
    first, last = _as_date(first_day), _as_date(last_day)
    if not first < last:
        raise ValueError("first_day must be before last_day")
    p = points.filter(in_span("ts", first, last + timedelta(days=1)))
    return daily_lengths(p, tolerance)


def daily_lengths(points: DataFrame, tolerance: float = LENGTH_TOLERANCE) -> DataFrame:
    """Per (vessel, UTC day) length of already time-filtered positions; zero days dropped."""
    p = points.withColumn("_day", utc_day("ts")).repartition("context", "_day")
    minutes = minute_medians(p, ("_day",))
    lengths = simplified_length(minutes, ["context", "_day"], tolerance).filter(F.col("length") > 0)
    return lengths.select(
        "context",
        day_start("_day").alias("start"),
        day_start(F.date_add("_day", 1)).alias("end"),
        "length",
    )


def season_filter(years: list[int], first=(4, 1), last=(11, 1)) -> Column:
    """Positions whose UTC day lies in a season of one of ``years`` (both end days inclusive)."""
    pred = None
    for y in years:
        p = in_span("ts", date(y, *first), date(y, *last) + timedelta(days=1))
        pred = p if pred is None else pred | p
    return pred


def season_track_stats(points: DataFrame, vessels: DataFrame, years: list[int]) -> DataFrame:
    """Daily lengths of registered vessels over the sailing seasons, with the vessel name."""
    daily = daily_lengths(points.filter(season_filter(years)))
    named = vessels.select(F.col("vessel_id").alias("context"), "name")
    return daily.join(named, "context").select("context", "name", "start", "end", "length")


def logbook(season_stats: DataFrame, per_vessel: bool = False) -> DataFrame:
    """Sailing days over 0.05 nm with a running total in nautical miles.

    The running total orders rows by (start, context) across all selected
    vessels, or by start within each vessel with ``per_vessel``. Across the
    fleet it is a two-level prefix sum: within each day by context, then over
    per-day totals, so no single task sees the whole table.
    """
    rows = season_stats.select(
        "context", "name", "start", (F.col("length") * F.lit(NM_PER_METRE)).alias("length_nm")
    ).filter(F.col("length_nm") > LOGBOOK_MIN_NM)
    if per_vessel:
        w = Window.partitionBy("context").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumn("total_nm", F.sum("length_nm").over(w))
    w_day = Window.partitionBy("start").orderBy("context").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_within", F.sum("length_nm").over(w_day))
    day_totals = rows.groupBy("start").agg(F.sum("length_nm").alias("_day_total"))
    w_all = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = day_totals.select("start", F.coalesce(F.sum("_day_total").over(w_all), F.lit(0.0)).alias("_before"))
    out = rows.join(before, "start")
    return out.select("context", "name", "start", "length_nm", (F.col("_before") + F.col("_within")).alias("total_nm"))


def season_totals(logbook_rows: DataFrame) -> DataFrame:
    """Per vessel and year: sailing days and nautical miles from logbook rows."""
    return logbook_rows.groupBy("context", F.year(utc_day("start")).alias("year")).agg(
        F.first("name", ignorenulls=True).alias("name"),
        F.count(F.lit(1)).alias("days"),
        F.sum("length_nm").alias("nm"),
    ).select("context", F.col("year").cast("int").alias("year"), "name", "days", "nm")


def monthly_distance(daily: DataFrame) -> DataFrame:
    """Per vessel and month: number of sailing days and summed metres."""
    month = F.trunc(utc_day("start"), "month")
    return daily.groupBy("context", month.alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("length").alias("length")
    )
