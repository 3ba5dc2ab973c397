"""Track simplification over a whole table of segments.

Each group (a segment, a vessel-day, ...) is collected into one sorted array
on the JVM side, passed to the numpy kernel in Arrow batches holding many
groups, and the kept points come back as a filtered array.

``simplify_rows`` takes groups of any length: it first thins them as a stream of
sorted rows, then cuts what is still too long for an array where Douglas and
Peucker would split it, so that each part can be simplified by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.simplify import far_points, simplify_indices
from keelson.session import bounded_broadcast, checkpoint_root, ship_package

ARRAY_POINTS = 100_000  # points of the longest line that is simplified in one array


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _kept_positions(xs: pd.Series, ys: pd.Series, tolerance: pd.Series) -> pd.Series:
    """1-based positions of the points a simplification keeps, per array row."""
    out = []
    for x, y, tol in zip(xs, ys, tolerance):
        if x is None or len(x) == 0:
            out.append([])
            continue
        out.append((simplify_indices(np.asarray(x, dtype=np.float64), np.asarray(y, dtype=np.float64), tol) + 1).tolist())
    return pd.Series(out)


# Deterministic, but said not to be: else the optimizer copies the call into later filters and runs it again there.
kept_positions = _kept_positions.asNondeterministic()


def simplify_array(points: Column, tolerance: float | Column, x: str = "lng", y: str = "lat") -> Column:
    """Simplifies an ordered ``array<struct>`` of points; returns the kept structs in order."""
    tol = tolerance if isinstance(tolerance, Column) else F.lit(float(tolerance))
    keep = kept_positions(F.transform(points, lambda p: p[x]), F.transform(points, lambda p: p[y]), tol)
    return F.transform(keep, lambda i: F.element_at(points, i))


def collect_sorted(df: DataFrame, keys: list[str], fields: list[str], name: str = "points") -> DataFrame:
    """One row per key with the group's rows as an array of structs sorted by ``fields``."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def simplify_groups(
    df: DataFrame, keys: list[str], fields: list[str], tolerance: float, name: str = "points"
) -> DataFrame:
    """Per group, the kept points as a sorted array column ``name``.

    ``fields`` gives the sort order; it must include ``lng`` and ``lat``.
    """
    ship_package(df.sparkSession)
    grouped = collect_sorted(df, keys, fields, name)
    return grouped.withColumn(name, simplify_array(F.col(name), tolerance))


def simplify_rows(
    df: DataFrame, keys: list[str], fields: list[str], tolerance: float, most: int = ARRAY_POINTS
) -> DataFrame:
    """The kept rows of every group, one row per kept point; no more than ``most`` points are in one array."""
    parts = cut_long_lines(thin_lines(df, keys, fields, tolerance), keys, tolerance, most)
    # Thinned parts stay as they are when the kernel thins them again.
    g = simplify_groups(parts, [*keys, "_part"], ["_n", *fields], tolerance, "_pts")
    kept = g.select(*keys, "_part", F.explode("_pts").alias("_p"))
    # A point where a line was cut is the last of one part and the first of the next.
    return kept.where("_p._n <> _part").select(*keys, *[F.col(f"_p.{f}").alias(f) for f in fields])


def thin_lines(df: DataFrame, keys: list[str], fields: list[str], tolerance: float) -> DataFrame:
    """Of every group, both ends and each point farther than ``tolerance`` from the last kept one.

    Rows pass through in the order of ``fields``; a task holds one batch of them.
    Adds ``_n``, the place of a row in its group, from 1.
    """
    ship_package(df.sparkSession)
    columns = [*keys, *fields]
    placed = df.select(*columns, F.row_number().over(Window.partitionBy(*keys).orderBy(*fields)).alias("_n"))
    x, y, n = columns.index("lng"), columns.index("lat"), len(columns)
    tol2 = float(tolerance) * float(tolerance)

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = (0.0, 0.0)
        held = None  # the last row so far, if it was not kept: it may end its group
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = np.asarray(batch.column(n)) == 1
            if held is not None and starts[0]:
                yield held
            far, anchor = far_points(np.asarray(batch.column(x)), np.asarray(batch.column(y)), starts, tol2, anchor)
            kept = np.union1d(far, np.flatnonzero(starts[1:])).astype(np.int64)
            yield batch.take(pa.array(kept))
            last = batch.num_rows - 1
            held = None if len(kept) and kept[-1] == last else batch.slice(last)
        if held is not None:
            yield held

    return placed.mapInArrow(thin, placed.schema)


def cut_long_lines(lines: DataFrame, keys: list[str], tolerance: float, most: int) -> DataFrame:
    """Cuts lines (with places ``_n``) of more than ``most`` points, without changing how they are simplified.

    A line is cut at its first point farthest from the segment between its ends;
    if none is farther than ``tolerance``, only the ends remain. Each pass over the
    rows cuts all parts that are still too long. Adds ``_part``: 0, or the place of
    the part's first point, which also ends the part before it.
    """
    checkpoint_root(lines.sparkSession)
    line = F.struct(*keys, "_part").alias("_line")
    point = F.struct("_n", F.col("lng").alias("x"), F.col("lat").alias("y"))
    rows, short = lines.withColumn("_part", F.lit(0)).checkpoint(), []
    while True:
        ends = rows.groupBy(line).agg(F.count("*").alias("_size"), F.min(point).alias("_a"), F.max(point).alias("_b"))
        long = ends.where(F.col("_size") > most).drop("_size").checkpoint()
        if long.isEmpty():
            return reduce(DataFrame.union, short, rows)
        placed = rows.withColumn("_line", line)
        short.append(placed.join(bounded_broadcast(long), "_line", "left_anti").select(*rows.columns))
        open_ = placed.join(bounded_broadcast(long), "_line")
        distance = _sq_distance(F.col("lng"), F.col("lat"), F.col("_a"), F.col("_b"))
        farthest = open_.groupBy("_line").agg(F.max(F.struct(distance.alias("d"), (-F.col("_n")).alias("n"))).alias("_far"))
        cuts = farthest.select("_line", F.when(F.col("_far.d") > float(tolerance) * float(tolerance), -F.col("_far.n")).alias("_cut"))
        n, cut = F.col("_n"), F.col("_cut")
        parts = (
            F.when(cut.isNull(), F.when(n.isin(F.col("_a._n"), F.col("_b._n")), F.array("_part")))
            .when(n < cut, F.array("_part")).when(n > cut, F.array(cut)).otherwise(F.array("_part", cut))
        )
        rows = open_.join(bounded_broadcast(cuts), "_line").withColumn("_part", F.explode(parts)).select(*rows.columns).checkpoint()


def _sq_distance(x: Column, y: Column, a: Column, b: Column) -> Column:
    """Squared distance from a point to the segment between two others, computed as the kernel does."""
    dx, dy = b["x"] - a["x"], b["y"] - a["y"]
    t = F.try_divide((x - a["x"]) * dx + (y - a["y"]) * dy, dx * dx + dy * dy)
    ex = x - F.when(t > 1, b["x"]).when(t > 0, a["x"] + dx * t).otherwise(a["x"])
    ey = y - F.when(t > 1, b["y"]).when(t > 0, a["y"] + dy * t).otherwise(a["y"])
    return ex * ex + ey * ey
