"""Readings with positions, and visits to fences, against plain loops."""

import math
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from keelson.functions.geo import quadkey_value
from keelson.operators import conditions as C
from keelson.operators import visits
from keelson.plans import conditions
from keelson.sources import tables
from tests.brute_geo import haversine
from tests.compare import assert_same_rows

SCALES = ["sf0.01", "odd"]
PAUSE_US = 180_000_000


def load(folder: str, name: str) -> pd.DataFrame:
    frame = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    if "ts" in frame:
        frame["us"] = (frame.ts - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1)
    return frame


def located(readings: pd.DataFrame, positions: pd.DataFrame) -> pd.DataFrame:
    """Walks through each vessel's positions and readings in time order."""
    fixes = defaultdict(list)
    for p in positions.sort_values(["us", "source_ref", "lat", "lng"]).itertuples():
        fixes[p.context].append(p)
    rows, at = [], defaultdict(int)
    for r in readings.sort_values("us").itertuples():
        mine = fixes[r.context]
        while at[r.context] < len(mine) and mine[at[r.context]].us <= r.us:
            at[r.context] += 1
        last = mine[at[r.context] - 1] if at[r.context] else None
        fix = (last.ts, last.lat, last.lng) if last and r.us - last.us <= PAUSE_US else (None, None, None)
        rows.append((r.context, r.ts, r.source_ref, r.path, float(r.value), *fix))
    return pd.DataFrame(rows, columns=["context", "ts", "source_ref", "path", "value", "fix_ts", "lat", "lng"])


@pytest.mark.parametrize("scale", SCALES)
def test_located_readings_and_depth_chart(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    exp = located(load(d, "readings"), load(d, "positions"))
    got = conditions.locate_readings(spark, d).toPandas()
    assert list(got.columns) == list(exp.columns)
    assert_same_rows(got.astype({"value": "float64"}), exp)

    deep = exp[(exp.path == C.DEPTH_PATH) & exp.lat.notna() & np.isfinite(exp.value) & (exp.value != float(np.float32(C.NO_DEPTH)))]
    tiles = deep.assign(quadkey=[quadkey_value(a, o) for a, o in zip(deep.lat, deep.lng)]).groupby("quadkey")
    chart = tiles.agg(n_soundings=("value", "size"), n_vessels=("context", "nunique"), median_depth=("value", "median"), min_depth=("value", "min"))
    assert_same_rows(conditions.depth_chart(spark, d).toPandas().astype({"min_depth": "float64"}), chart.reset_index())


@pytest.mark.parametrize("scale", SCALES)
def test_polar_diagram(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    minutes = defaultdict(lambda: ([], [], []))
    for r in load(d, "readings").itertuples():
        if r.path in C.POLAR_PATHS and math.isfinite(r.value):
            kind = C.POLAR_PATHS.index(r.path)
            minutes[r.context, r.us // 60_000_000][kind].append(abs(r.value) if kind == 2 else r.value)
    cells = defaultdict(list)
    for (context, _), kinds in minutes.items():
        if all(kinds):
            speed, wind, angle = (float(np.mean(np.array(k, float))) for k in kinds)
            cells[context, math.floor(wind), math.floor(math.degrees(angle) / 10) * 10].append(speed)
    exp = pd.DataFrame([(*k, len(v), np.mean(v), max(v)) for k, v in cells.items()], columns=["context", "wind_ms", "angle_deg", "n_minutes", "mean_speed", "max_speed"])
    assert_same_rows(conditions.polar_diagram(spark, d).toPandas(), exp)


@pytest.mark.parametrize("scale", SCALES)
def test_trip_conditions(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    trips = defaultdict(list)
    for p in load(d, "positions").sort_values("us").itertuples():
        mine = trips[p.context]
        if not mine or p.us - mine[-1][-1].us > PAUSE_US:
            mine.append([p])
        mine[-1].append(p)
    groups = defaultdict(list)
    for r in load(d, "readings").itertuples():
        for number, trip in enumerate(trips[r.context], 1):
            if trip[0].us <= r.us <= trip[-1].us and math.isfinite(r.value):
                groups[r.context, number, r.path, trip[0].ts, trip[-1].ts].append(float(r.value))
    columns = ["context", "segment_id", "path", "start", "end", "n_values", "min_value", "mean_value", "max_value"]
    exp = pd.DataFrame([(*k, len(v), min(v), np.mean(v), max(v)) for k, v in groups.items()], columns=columns)
    got = conditions.trip_conditions(spark, d).toPandas()
    assert list(got.columns) == columns
    assert_same_rows(got.astype({"min_value": "float64", "max_value": "float64"}), exp)


def visits_of(positions: pd.DataFrame, fences: pd.DataFrame) -> pd.DataFrame:
    """Every vessel's times against every fence."""
    rows = []
    for f in fences.drop_duplicates(["context", "fence_order"]).itertuples():
        radius = 50.0 if pd.isna(f.radius_m) else f.radius_m
        for context, points in positions.groupby("context"):
            run = None
            for us, at in points.sort_values("us").groupby("us"):
                inside = sum(haversine(p.lat, p.lng, f.lat, f.lng) < radius for p in at.itertuples())
                if not inside:
                    run = None
                elif run is None:
                    run = [context, f.context, f.fence_order, at.ts.iloc[0], at.ts.iloc[0], inside]
                    rows.append(run)
                else:
                    run[4], run[5] = at.ts.iloc[0], run[5] + inside
    return pd.DataFrame(rows, columns=["context", "fence_context", "fence_order", "arrived_at", "left_at", "n_points"])


def test_harbour_visits(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = conditions.harbour_visits(spark, d).toPandas()
    assert_same_rows(got, visits_of(load(d, "positions"), load(d, "geofences")))


def test_visits_at_the_edges_of_the_map(spark):
    """Made-up fixes and fences around 180 degrees, a pole and a latitude beyond it, and over midnight."""
    rng = np.random.default_rng(5)
    start = pd.Timestamp("2024-06-01T23:00:00Z")
    fixes = [("a", start + pd.Timedelta(minutes=int(i // 2)), 89.99 + 0.02 * x, 360 * y) for i, (x, y) in enumerate(rng.random((200, 2)))]
    fixes += [("b", start + pd.Timedelta(minutes=i), 10 + x / 100, 180 - y / 100 if i % 3 else y / 100 - 180) for i, (x, y) in enumerate(rng.random((200, 2)))]
    schema = "context string, fence_order int, lat double, lng double, radius_m double, inside_ms long, outside_ms long"
    fences = [("a", 1, 90.0, 0.0, 900.0, 0, 0), ("b", 1, 10.005, 180.0, 700.0, 0, 0), ("c", 1, 10.0, 179.995, None, 0, 0), ("c", 2, 0.0, 0.0, 3e7, 0, 0)]
    positions = pd.DataFrame(fixes, columns=["context", "ts", "lat", "lng"])
    positions["us"] = positions.ts.astype("int64")
    got = visits.fence_visits(spark.createDataFrame(positions.drop(columns="us")), spark.createDataFrame(fences, schema)).toPandas()
    exp = visits_of(positions, pd.DataFrame(fences, columns=["context", "fence_order", "lat", "lng", "radius_m", "inside_ms", "outside_ms"]))
    assert len(exp) > 20
    assert_same_rows(got, exp)


def test_repeated_positions_change_only_point_counts(spark, sf001):
    readings, positions, fences = (tables.read_table(spark, sf001, t) for t in ("readings", "positions", "geofences"))
    twice = positions.union(positions)
    for job in (C.locate_readings, C.depth_chart, C.trip_conditions):
        assert_same_rows(job(readings, twice).toPandas(), job(readings, positions).toPandas())
    once = visits.fence_visits(positions, fences).toPandas()
    assert_same_rows(visits.fence_visits(twice, fences).toPandas(), once.assign(n_points=once.n_points * 2))


def test_fences_are_met_without_a_nested_loop(spark, sf001):
    plan = conditions.harbour_visits(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def aggregated_rows(plan) -> list[int]:
    """Rows that each hash aggregate of an executed plan gave out."""
    name, inner = plan.getClass().getSimpleName(), []
    if name == "AdaptiveSparkPlanExec":
        inner = [plan.executedPlan()]
    elif name.endswith("QueryStageExec"):
        inner = [plan.plan()]
    else:
        inner = [plan.children().apply(i) for i in range(plan.children().size())]
    own = [plan.metrics().apply("numOutputRows").value()] if name == "HashAggregateExec" else []
    return own + [n for p in inner for n in aggregated_rows(p)]


def test_a_long_stay_in_many_fences_is_not_held_time_by_time(spark):
    """A made-up vessel lies still over midnight where 60 made-up fences overlap."""
    n_fixes, n_fences, start = 5000, 60, 1717280000
    positions = spark.range(n_fixes).selectExpr("'a' context", f"timestamp_seconds({start} + 10 * id) ts", "10D lat", "20D lng")
    fences = spark.range(n_fences).selectExpr(
        "'b' context", "int(id) fence_order", "10D lat", "20D + id / 1e5 lng", "900D radius_m", "0L inside_ms", "0L outside_ms"
    )
    found = visits.fence_visits(positions, fences)
    got = [(r.fence_order, r.arrived_at.timestamp() - start, r.left_at.timestamp() - start, r.n_points) for r in found.collect()]
    assert sorted(got) == [
        (i, 0, 10 * (n_fixes - 1), n_fixes) for i in range(n_fences)
    ]
    held = aggregated_rows(found._jdf.queryExecution().executedPlan())
    assert held and max(held) < n_fixes
