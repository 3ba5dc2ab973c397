"""Approximate series within their error bounds; daily tracks and monthly sums exactly."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from keelson.plans import distance, maps, series
from tests.compare import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_active_vessels_daily(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    pos = pd.read_parquet(os.path.join(d, "positions.parquet"))
    exact = pos.assign(day=pos.ts.dt.tz_convert("UTC").dt.date).groupby("day").context.nunique()
    got = series.approx_active_vessels_daily(spark, d).toPandas().set_index("day").vessels
    assert set(got.index) == set(exact.index)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact.index)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_reading_quantiles(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    r = pd.read_parquet(os.path.join(d, "readings.parquet"))
    got = series.approx_reading_quantiles(spark, d).toPandas().set_index("path")
    assert set(got.index) == set(r.path.unique())
    for path, g in r.groupby("path"):
        vals = np.sort(g.value.astype("float64").to_numpy())
        n = len(vals)
        assert got.loc[path, "n_values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got.loc[path, col]
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            assert lo <= hi, f"{path} {col} is not a value of the path"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_daily_tracks_exact(spark, data_root):
    d = os.path.join(data_root, "odd")
    pos = pd.read_parquet(os.path.join(d, "positions.parquet"))
    pos["day"] = pos.ts.dt.tz_convert("UTC").dt.date
    got = {(r.context, r.day): r for r in maps.daily_tracks(spark, d).collect()}
    assert len(got) == pos.groupby(["context", "day"]).ngroups
    for (c, day), g in pos.groupby(["context", "day"]):
        g = g.sort_values(["ts", "source_ref", "lat", "lng"])
        row = got[(c, day)]
        assert row.n_points == len(g) == len(row.points)
        assert [(p.source_ref, p.lat, p.lng) for p in row.points] == list(zip(g.source_ref, g.lat, g.lng))


def test_monthly_distance_sums_daily(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    daily = distance.daily_track_stats(spark, d).toPandas()
    daily["month"] = daily.start.dt.to_period("M").dt.to_timestamp().dt.date
    exp = daily.groupby(["context", "month"]).agg(days=("length", "size"), length=("length", "sum")).reset_index()
    got = distance.monthly_distance(spark, d).toPandas()
    assert_same_rows(got, exp)


def test_season_stats_only_registered_vessels_in_season(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = distance.season_track_stats(spark, d).toPandas()
    vessels = pd.read_parquet(os.path.join(d, "vessels.parquet"))
    assert set(got.context) <= set(vessels.vessel_id)
    names = dict(zip(vessels.vessel_id, vessels.name))
    assert all((names[c] is None and n is None) or names[c] == n for c, n in zip(got.context, got.name))
    daily = distance.daily_track_stats(spark, d).toPandas()
    days = daily.start.dt.date
    in_season = days.map(lambda x: x.year in (2023, 2024) and (x.month, x.day) >= (4, 1) and (x.month, x.day) <= (11, 1))
    exp = daily[in_season & daily.context.isin(vessels.vessel_id)]
    assert_same_rows(got[["context", "start", "end", "length"]], exp[["context", "start", "end", "length"]])


def test_series_spans_restrict_rows(spark, data_root):
    from keelson.operators import series as S
    from keelson.sources import tables

    d = os.path.join(data_root, "sf0.01")
    pos, vals = tables.positions(spark, d), tables.readings(spark, d)
    full = S.position_counts(pos).toPandas()
    part = S.position_counts(pos, start="2024-06-01", end="2024-07-01").toPandas()
    lo, hi = pd.Timestamp("2024-06-01").value // 10**6, pd.Timestamp("2024-07-01").value // 10**6
    assert_same_rows(part, full[(full.t >= lo) & (full.t < hi)])
    rate = S.ingest_rate(pos, vals, start="2024-06-01", end="2024-07-01").toPandas()
    assert ((rate.t >= lo) & (rate.t < hi)).all()
