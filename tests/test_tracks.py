"""Map tracks, segments and the clustered table layouts."""

import os
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from keelson.functions.geo import quadkey, quadkey_ranges, quadkey_value
from keelson.operators import tracks as T
from keelson.plans import ingest, maps
from keelson.sources import tables
from keelson.sources.writers import read_trackpoints, write_trackpoints
from tests.compare import assert_same_rows
from tests.brute_geo import simplify


def brute_force_tracks(pos: pd.DataFrame, vessels, start, end, bucket, decimals, pause, tol, box=None):
    p = pos[(pos.ts >= pd.Timestamp(start, tz="UTC")) & (pos.ts < pd.Timestamp(end, tz="UTC"))]
    if box is not None:
        n, w, s, e = box
        p = p[(p.lat >= s) & (p.lat <= n) & (p.lng >= w) & (p.lng <= e)]
    out = {}
    for v in vessels:
        g = p[p.context == v]
        if g.empty:
            out[v] = []
            continue
        secs = (g.ts - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(seconds=1)
        b = (secs // bucket) * bucket
        agg = g.assign(b=b.values).groupby("b").agg(lat=("lat", "mean"), lng=("lng", "mean")).sort_index()
        agg["lat"] = np.round(agg.lat.to_numpy(), decimals)
        agg["lng"] = np.round(agg.lng.to_numpy(), decimals)
        segs, cur, prev = [], [], None
        for t, r in agg.iterrows():
            if prev is not None and t - prev > pause:
                segs.append(cur)
                cur = []
            cur.append((r.lng, r.lat))
            prev = t
        segs.append(cur)
        out[v] = [[list(seg[i]) for i in simplify(seg, tol)] for seg in segs]
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_track_geojson_and_box_match_brute_force(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    pos = pd.read_parquet(os.path.join(d, "positions.parquet"))
    vessels = pd.read_parquet(os.path.join(d, "vessels.parquet")).vessel_id.tolist()
    exp = brute_force_tracks(pos, vessels, "2024-07-01", "2024-08-01", 30, 4, 180, 0.003 / 11**3)
    got = {r.context: [[list(p) for p in seg] for seg in r.coordinates] for r in maps.track_geojson(spark, d).collect()}
    assert got == exp
    box = (60.5, 20.0, 59.0, 26.0)
    exp_box = brute_force_tracks(pos, vessels, "2024-07-01", "2024-08-01", 10, 5, 180, 0.003 / 14**3, box)
    got_box = {r.context: [[list(p) for p in seg] for seg in r.coordinates] for r in maps.track_geojson_box(spark, d).collect()}
    assert got_box == exp_box


def test_raw_geojson_keeps_every_row_in_order(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = {r.context: r.coordinates for r in maps.track_geojson_raw(spark, d).collect()}
    pos = pd.read_parquet(os.path.join(d, "positions.parquet"))
    p = pos[(pos.ts >= pd.Timestamp("2024-07-01", tz="UTC")) & (pos.ts < pd.Timestamp("2024-08-01", tz="UTC"))]
    for v, coords in got.items():
        rows = p[p.context == v].sort_values(["ts", "source_ref", "lat", "lng"])
        assert sum(len(s) for s in coords) == len(rows)
        flat = [tuple(x) for s in coords for x in s]
        assert flat == list(zip(rows.lng, rows.lat))


def test_pause_boundary_and_day_carry(spark):
    # Made-up fixes: gaps of exactly 180 s, 180.001 s, and a segment across midnight.
    base = datetime(2024, 7, 1, 23, 57, 0, tzinfo=timezone.utc)
    offs = [0, 180, 360.001, 361, 400]
    rows = [("v", base.fromtimestamp(base.timestamp() + o, tz=timezone.utc), "s", 60.0, 24.0 + i * 1e-3) for i, o in enumerate(offs)]
    df = spark.createDataFrame(rows, "context string, ts timestamp, source_ref string, lat double, lng double")
    ids = [r.segment_id for r in T.split_segments(df).orderBy("ts").collect()]
    assert ids == [1, 1, 2, 2, 2]


def test_fleet_year_tracks_have_a_row_per_vessel_and_year(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = maps.fleet_year_tracks(spark, d).collect()
    n_vessels = tables.vessels(spark, d).count()
    assert len(got) == 2 * n_vessels
    assert {r.year for r in got} == {2023, 2024}


def test_quadkey_bounds_box(spark):
    rng = np.random.default_rng(7)
    lat = rng.uniform(-80, 80, 2000)
    lng = rng.uniform(-179, 179, 2000)
    df = spark.createDataFrame(pd.DataFrame({"lat": lat, "lng": lng}))
    got = [r.q for r in df.select(quadkey("lat", "lng").alias("q")).collect()]
    assert got == [quadkey_value(a, b) for a, b in zip(lat, lng)]
    n, w, s, e = 60.5, 20.0, 59.0, 26.0
    lo, hi = quadkey_value(n, w), quadkey_value(s, e)
    inside = [(a, b) for a, b in zip(lat, lng) if s <= a <= n and w <= b <= e]
    assert all(lo <= quadkey_value(a, b) <= hi for a, b in inside)


def test_box_prefilter_changes_nothing(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    path = str(tmp_path / "tp")
    write_trackpoints(tables.positions(spark, d), path)
    stored = read_trackpoints(spark, path)
    box = (60.5, 20.0, 59.0, 26.0)
    with_index = T.filter_bbox(stored, *box).select("context", "ts", "source_ref", "lat", "lng")
    plain = T.filter_bbox(tables.positions(spark, d), *box).select("context", "ts", "source_ref", "lat", "lng")
    assert with_index.exceptAll(plain).count() == 0 and plain.exceptAll(with_index).count() == 0
    plan = with_index._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "quadkey" in plan


def test_trackpoint_table_round_trip_and_pruning(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    out = str(tmp_path / "w")
    back = ingest.write_trackpoint_table(spark, d, out_dir=out)
    cols = ["context", "ts", "source_ref", "lat", "lng"]
    src = tables.positions(spark, d).select(*cols)
    assert back.select(*cols).exceptAll(src).count() == 0 and src.exceptAll(back.select(*cols)).count() == 0
    wk = back.select("ts", "week_start").toPandas()
    days = wk.ts.dt.normalize()
    sunday = days - pd.to_timedelta((days.dt.dayofweek + 1) % 7, unit="D")
    assert (sunday.dt.date == wk.week_start).all()
    q = back.filter(F.col("week_start") == F.lit(pd.Timestamp("2024-07-07").date()))
    assert "PartitionFilters: [isnotnull(week_start" in q._jdf.queryExecution().executedPlan().toString()


def test_value_table_round_trip(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    back = ingest.write_value_table(spark, d, out_dir=str(tmp_path / "v"))
    src = tables.readings(spark, d)
    cols = src.columns
    assert back.select(*cols).exceptAll(src).count() == 0 and src.exceptAll(back.select(*cols)).count() == 0


def test_span_filter_is_pushed_to_the_scan(spark, data_root):
    plan = maps.trackpoints_in_span(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan


def test_quadkey_ranges_cover_a_box_closely():
    """Made-up boxes, one of them across the border of the four largest tiles."""
    rng = np.random.default_rng(6)
    for n, w, s, e in [(1.0, -1.0, -1.0, 1.0), (60.5, 20.0, 59.0, 26.0), (10.0, 5.0, 10.0, 5.0), (-3.0, 170.0, -9.0, 179.9)]:
        ranges = quadkey_ranges(n, w, s, e)
        holds = lambda lat, lng: any(low <= quadkey_value(lat, lng) <= high for low, high in ranges)
        assert len(ranges) <= 20 and all(holds(a, o) for a, o in zip(rng.uniform(s, n, 300), rng.uniform(w, e, 300)))
        assert all(holds(a, o) for a in (n, s) for o in (w, e))
        assert sum(high - low + 1 for low, high in ranges) < 4**22 / 100
    assert quadkey_ranges(10.0, 20.0, 5.0, 10.0) == []


def test_closed_span_compares_whole_seconds(spark):
    day = datetime(2024, 6, 1, tzinfo=timezone.utc)
    rows = spark.createDataFrame([(day.replace(second=s, microsecond=us),) for s, us in [(10, 700_000), (11, 0), (12, 900_000), (13, 0)]], "ts timestamp")
    inside = rows.filter(T.in_closed_span("ts", "2024-06-01T00:00:10.500", "2024-06-01T00:00:12"))
    assert [r.s for r in inside.select(F.second("ts").alias("s")).orderBy("s").collect()] == [11, 12]


def test_stored_track_query_prunes_weeks_and_row_groups(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    stored = str(tmp_path / "trackpoints")
    write_trackpoints(tables.positions(spark, d), stored)
    q = maps.stored_track_query(spark, d, stored_table=stored)
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(week_start" in plan and "quadkey" in plan


def test_fleet_year_tracks_match_brute_force(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    pos = pd.read_parquet(os.path.join(d, "positions.parquet"))
    vessels = pd.read_parquet(os.path.join(d, "vessels.parquet")).vessel_id.tolist()
    got = {(r.context, r.year): [[list(p) for p in seg] for seg in r.coordinates] for r in maps.fleet_year_tracks(spark, d).collect()}
    for year in (2023, 2024):
        exp = brute_force_tracks(pos, vessels, f"{year}-01-01", f"{year + 1}-01-01", 240, 3, 240, 0.003 / 9**3)
        for v in vessels:
            assert got[(v, year)] == exp[v]


def test_simplify_segments_match_brute_force(spark, data_root):
    d = os.path.join(data_root, "odd")
    pos = pd.read_parquet(os.path.join(d, "positions.parquet")).sort_values(["context", "ts", "source_ref", "lat", "lng"])
    got = maps.simplify_segments(spark, d).toPandas()
    exp_rows = []
    for c, g in pos.groupby("context"):
        secs = (g.ts - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1)
        seg = (secs.diff() > 180_000_000).cumsum() + 1
        for sid, s in g.assign(seg=seg.values).groupby("seg"):
            pts = list(zip(s.lng, s.lat))
            for i in simplify(pts, 1e-5):
                exp_rows.append((c, int(sid), s.ts.iloc[i], s.lat.iloc[i], s.lng.iloc[i]))
    exp = pd.DataFrame(exp_rows, columns=["context", "segment_id", "ts", "lat", "lng"])
    assert_same_rows(got, exp)
