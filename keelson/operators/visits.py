"""Visits of all vessels to all fences, through a grid of cells in space."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.geo import EARTH_RADIUS_M, haversine_m
from keelson.functions.timecols import utc_day_number
from keelson.operators.fences import fences_with_defaults
from keelson.session import bounded_broadcast

_FINEST = 22  # cells of about 1.5 m


def _on_sphere(lat: str, lng: str) -> list[Column]:
    """The point on the unit sphere; it has no seam at 180 degrees and takes latitudes beyond the poles."""
    phi, lam = F.radians(lat), F.radians(lng)
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def _cell(coordinate: Column, level: Column) -> Column:
    return F.floor(coordinate * F.pow(F.lit(2.0), level)).cast("long")


def fence_cells(fences: DataFrame) -> DataFrame:
    """Each fence with the cells of space that it may reach, eight at most.

    Cells are cubes of side 2 ** -level; a fence uses the finest level whose
    cells are wider than the fence.
    """
    f = fences_with_defaults(fences).filter("radius_m > 0").select(
        F.col("context").alias("fence_context"), "fence_order", F.col("lat").alias("f_lat"), F.col("lng").alias("f_lng"), "radius_m"
    )
    reach = 2 * F.sin(F.least(F.col("radius_m") / EARTH_RADIUS_M, F.lit(math.pi)) / 2) * (1 + 1e-9) + 1e-9
    f = f.withColumn("_reach", reach)
    f = f.withColumn("level", F.least(F.floor(-F.log2(2 * F.col("_reach"))), F.lit(_FINEST)).cast("int"))
    for name, at in zip("xyz", _on_sphere("f_lat", "f_lng")):
        low, high = _cell(at - F.col("_reach"), F.col("level")), _cell(at + F.col("_reach"), F.col("level"))
        f = f.withColumn(name, F.explode(F.array_distinct(F.array(low, high))))
    return f.drop("_reach")


def fence_visits(positions: DataFrame, fences: DataFrame) -> DataFrame:
    """Every visit of a vessel to a fence, its own or another vessel's.

    A visit is a longest run of the vessel's consecutive times inside the fence; a vessel is inside
    at a time if any of its rows then is. Positions meet only the fences whose
    cells they are in. A day's rows know the rows before and after them, so
    only those where a vessel enters or leaves a fence are kept, however long it
    stays and however many fences overlap there. Runs are then joined over days, so a
    vessel that never leaves its harbour is spread over many tasks.
    """
    cells = fence_cells(fences)
    levels = [r[0] for r in cells.select("level").distinct().collect()]  # at most one for each level
    p = positions.select("context", F.unix_micros("ts").alias("_us"), "lat", "lng", utc_day_number("ts").alias("_day"))
    in_day = Window.partitionBy("context", "_day").orderBy("_us")
    earlier = in_day.rangeBetween(Window.unboundedPreceding, -1)
    at = p.select(
        "*", F.row_number().over(in_day).alias("_row"), F.max("_us").over(earlier).alias("_prior"),
        *(step(c).over(in_day).alias(f"{name}_{c}") for name, step in (("last", F.lag), ("next", F.lead)) for c in ("lat", "lng")),
    ).withColumn("level", F.explode(F.lit(levels).cast("array<int>")))
    for name, coordinate in zip("xyz", _on_sphere("lat", "lng")):
        at = at.withColumn(name, _cell(coordinate, F.col("level")))
    met = at.join(bounded_broadcast(cells), ["level", "x", "y", "z"])

    def inside(lat: str, lng: str) -> Column:
        near = haversine_m(lat, lng, "f_lat", "f_lng") < F.col("radius_m")
        return F.col(lat).isNotNull() & F.col(lng).isNotNull() & near  # a missing point is half the Earth away, not outside all fences

    fence = ["context", "fence_context", "fence_order"]
    edges = met.filter(inside("lat", "lng")).select(
        *fence, "_day", "_us", "_row", "_prior",
        (~inside("last_lat", "last_lng")).alias("_enters"), (~inside("next_lat", "next_lng")).alias("_leaves"),
    ).filter("_enters or _leaves")

    days = p.groupBy("context", "_day").agg(F.max("_us").alias("_end"))
    before = F.lag("_end").over(Window.partitionBy("context").orderBy("_day"))
    edges = edges.join(days.select("context", "_day", before.alias("_before")), ["context", "_day"])

    # A run goes on with the one before it unless the vessel has a time between them.
    by_time = Window.partitionBy(*fence).orderBy("_us", "_row")
    apart = F.lag("_us").over(by_time) < F.coalesce("_prior", "_before", "_us")
    edges = edges.withColumn("_opens", (F.col("_enters") & F.coalesce(apart, F.lit(True))).cast("int"))
    rows = F.when(F.col("_leaves"), F.col("_row") + 1).otherwise(0) - F.when(F.col("_enters"), F.col("_row")).otherwise(0)
    return edges.withColumn("_visit", F.sum("_opens").over(by_time)).groupBy(*fence, "_visit").agg(
        F.timestamp_micros(F.min("_us")).alias("arrived_at"), F.timestamp_micros(F.max("_us")).alias("left_at"),
        F.sum(rows).alias("n_points"),
    ).drop("_visit")
