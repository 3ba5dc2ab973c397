"""Geofences: position membership and per-vessel throttling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from keelson.functions.fence_kernel import (
    DEFAULT_INSIDE_MS,
    DEFAULT_OUTSIDE_MS,
    DEFAULT_RADIUS_M,
    fence_periods,
    throttle,
)
from keelson.functions.geo import haversine_m
from keelson.session import bounded_broadcast, ship_package

ARRIVAL_ORDER = ["received_at", "seq", "update_idx", "value_idx"]
THROTTLED_COLUMNS = ["seq", "update_idx", "value_idx", "context", "ts", "lat", "lng"]


def fences_with_defaults(fences: DataFrame) -> DataFrame:
    return fences.select(
        "context", "fence_order", "lat", "lng",
        F.coalesce("radius_m", F.lit(DEFAULT_RADIUS_M)).alias("radius_m"),
        F.coalesce("inside_ms", F.lit(DEFAULT_INSIDE_MS)).cast("long").alias("inside_ms"),
        F.coalesce("outside_ms", F.lit(DEFAULT_OUTSIDE_MS)).cast("long").alias("outside_ms"),
    ).dropDuplicates(["context", "fence_order"])


def geofence_membership(points: DataFrame, fences: DataFrame) -> DataFrame:
    """Each position paired with each fence of its vessel, marked inside or outside."""
    f = fences_with_defaults(fences).select(
        "context", "fence_order", F.col("lat").alias("f_lat"), F.col("lng").alias("f_lng"), "radius_m"
    )
    j = points.join(bounded_broadcast(f), "context")
    inside = haversine_m("lat", "lng", "f_lat", "f_lng") < F.col("radius_m")
    return j.select("context", "ts", "source_ref", "lat", "lng", "fence_order", inside.alias("inside"))


def fence_arrays(fences: DataFrame) -> DataFrame:
    """One row per vessel with its fences as parallel arrays in fence order."""
    f = fences_with_defaults(fences)
    g = f.groupBy("context").agg(F.sort_array(F.collect_list(F.struct("fence_order", "lat", "lng", "radius_m", "inside_ms", "outside_ms"))).alias("_f"))
    return g.select(
        "context",
        F.transform("_f", lambda x: x["fence_order"]).alias("f_order"),
        F.transform("_f", lambda x: x["lat"]).alias("f_lat"),
        F.transform("_f", lambda x: x["lng"]).alias("f_lng"),
        F.transform("_f", lambda x: x["radius_m"]).alias("f_radius"),
        F.transform("_f", lambda x: x["inside_ms"]).alias("f_inside"),
        F.transform("_f", lambda x: x["outside_ms"]).alias("f_outside"),
    )


FENCE_STATE_SCHEMA = "context string, fence_order int, last_ms bigint"
FENCE_TIMES = "array<struct<fence_order: int, last_ms: bigint>>"


def _throttle_partition(batches: Iterator[pd.DataFrame], out_columns: list[str], report: bool) -> Iterator[pd.DataFrame]:
    """Rows arrive sorted by (context, arrival order); only a vessel's fence times carry over between batches."""
    vessel, last, orders = None, None, None

    def times() -> pd.DataFrame:
        row = dict.fromkeys(out_columns) | {"context": vessel}
        pairs = [{"fence_order": int(o), "last_ms": int(t)} for o, t in zip(orders, last)]
        return pd.DataFrame([row | {"fence_times": pairs}])

    for pdf in batches:
        if pdf.empty:
            continue
        keep = np.zeros(len(pdf), dtype=bool)
        ctx = pdf["context"].to_numpy()
        starts = np.flatnonzero(np.r_[True, ctx[1:] != ctx[:-1]])
        ends = np.r_[starts[1:], len(pdf)]
        ts_ms = pdf["ts_ms"].to_numpy(dtype=np.int64)
        for s, e in zip(starts, ends):
            if ctx[s] != vessel:
                if report and vessel is not None:
                    yield times()
                vessel, orders = ctx[s], pdf["f_order"].iat[s]
                last = np.array(pdf["f_last"].iat[s], dtype=np.int64)
            periods = fence_periods(
                pdf["lat"].to_numpy()[s:e], pdf["lng"].to_numpy()[s:e], pdf["f_lat"].iat[s], pdf["f_lng"].iat[s],
                pdf["f_radius"].iat[s], pdf["f_inside"].iat[s], pdf["f_outside"].iat[s],
            )
            keep[s:e] = throttle(ts_ms[s:e], periods, last)
        kept = pdf.loc[keep, out_columns]
        yield kept.assign(fence_times=None) if report else kept
    if report and vessel is not None:
        yield times()


def geofence_throttle(
    positions: DataFrame, fences: DataFrame, carry: tuple[str, ...] = (), last_kept: DataFrame | None = None
) -> DataFrame:
    """Thins positions per vessel by its geofences, in arrival order.

    ``positions`` has ``seq, received_at, update_idx, value_idx, context, ts,
    lat, lng`` (plus any ``carry`` columns to pass through). Vessels without
    fences keep every position and skip Python entirely. Fenced vessels are
    hash-partitioned by vessel and sorted by arrival within partitions; the
    kernel then streams through Arrow batches keeping only a few timestamps of
    state, so no vessel's rows are ever held in memory at once.

    To go on from an earlier run, pass the time that each fence kept last as
    ``last_kept`` (``FENCE_STATE_SCHEMA``). The result then has one more column,
    ``fence_times``: null for positions, and set in one more row for each vessel
    with fences, which holds their new times.
    """
    ship_package(positions.sparkSession)
    report = last_kept is not None
    out_columns = THROTTLED_COLUMNS + list(carry)
    fa = fence_arrays(fences)
    if report:
        known = last_kept.groupBy("context").agg(F.map_from_entries(F.collect_list(F.struct("fence_order", "last_ms"))).alias("_k"))
        time = lambda order: F.coalesce(F.try_element_at("_k", order), F.lit(0).cast("long"))
        fa = fa.join(known, "context", "left").withColumn("f_last", F.transform("f_order", time)).drop("_k")
    else:
        fa = fa.withColumn("f_last", F.transform("f_order", lambda _: F.lit(0).cast("long")))
    p = positions.select(*dict.fromkeys(["received_at", *out_columns]))
    out_schema = StructType([StructField(f.name, f.dataType) for f in p.select(*out_columns).schema])
    free_columns = [F.col(c) for c in out_columns]
    if report:
        out_schema = out_schema.add("fence_times", DataType.fromDDL(FENCE_TIMES))
        free_columns.append(F.lit(None).cast(FENCE_TIMES).alias("fence_times"))
    joined = p.join(bounded_broadcast(fa), "context", "left")
    free = joined.filter("f_order is null").select(*free_columns)
    fenced = joined.filter("f_order is not null").withColumn("ts_ms", F.unix_millis("ts"))
    fenced = fenced.repartition("context").sortWithinPartitions("context", *ARRIVAL_ORDER)
    kept = fenced.mapInPandas(lambda it: _throttle_partition(it, out_columns, report), out_schema)
    return free.unionByName(kept)
