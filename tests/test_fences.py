"""Geofence throttling against a sequential brute-force Python version."""

import os

import numpy as np
import pandas as pd
import pytest

from keelson.operators import fences as FN
from keelson.plans import live
from tests import brute_force as R
from tests.compare import assert_same_rows
from tests.brute_geo import haversine


def sequential_throttle(msgs: pd.DataFrame, fences: pd.DataFrame):
    fences = fences.drop_duplicates(["context", "fence_order"]).sort_values("fence_order")
    per = {c: list(g.itertuples()) for c, g in fences.groupby("context")}
    rows = []
    for m in msgs.itertuples():
        c = R.classify(m.topic, m.payload)
        if not c or not c[0]:
            continue
        for ui, vi, ctx, ts, src, path, value in R.flat_values(c[1], c[2]):
            tp = R.trackpoint(path, value)
            if tp:
                rows.append((m.received_at, m.seq, ui, vi, ctx, ts, tp[0], tp[1]))
    rows.sort(key=lambda r: (r[0], r[1], r[2], r[3]))
    last = {}
    kept = []
    for rec, seq, ui, vi, ctx, ts, lat, lng in rows:
        fs = per.get(ctx, [])
        ok = True
        for f in fs:
            radius = 50.0 if pd.isna(f.radius_m) else f.radius_m
            inside = haversine(lat, lng, f.lat, f.lng) < radius
            period = (120000 if pd.isna(f.inside_ms) else f.inside_ms) if inside else (0 if pd.isna(f.outside_ms) else f.outside_ms)
            k = (ctx, f.fence_order)
            if ts - last.get(k, 0) > period:
                last[k] = ts
            else:
                ok = False
                break
        if ok:
            kept.append((seq, ui, vi, ctx, np.datetime64(int(ts), "ms"), lat, lng))
    return pd.DataFrame(kept, columns=["seq", "update_idx", "value_idx", "context", "ts", "lat", "lng"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_geofence_throttle_batch(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    msgs = pd.read_parquet(os.path.join(d, "delta_messages.parquet"))
    fences = pd.read_parquet(os.path.join(d, "geofences.parquet"))
    exp = sequential_throttle(msgs, fences)
    got = live.geofence_throttle_batch(spark, d).toPandas()
    assert_same_rows(got, exp)


def test_fence_rules_on_made_up_fixes(spark):
    # Made-up fixes 30 s apart inside a 2 km fence (120 s period), then outside at 0 s.
    base = pd.Timestamp("2024-06-01T12:00:00Z")
    rows = []
    for i in range(6):
        rows.append((i, base + pd.Timedelta(seconds=i), 0, 0, "v", base + pd.Timedelta(seconds=30 * i), 60.0, 24.0))
    for i in range(6, 9):
        rows.append((i, base + pd.Timedelta(seconds=i), 0, 0, "v", base + pd.Timedelta(seconds=30 * i), 61.0, 24.0))
    rows.append((9, base + pd.Timedelta(seconds=9), 0, 0, "v", base + pd.Timedelta(seconds=30 * 8), 61.0, 24.0))
    pos = spark.createDataFrame(
        [(a, b.to_pydatetime(), c, d_, e, f.to_pydatetime(), g, h) for a, b, c, d_, e, f, g, h in rows],
        "seq long, received_at timestamp, update_idx int, value_idx int, context string, ts timestamp, lat double, lng double",
    )
    fences = spark.createDataFrame([("v", 1, 60.0, 24.0, 2000.0, None, None)], "context string, fence_order int, lat double, lng double, radius_m double, inside_ms long, outside_ms long")
    kept = sorted(r.seq for r in FN.geofence_throttle(pos, fences).collect())
    # Inside: 0 s, 150 s kept (gap > 120 s); outside: every strictly newer fix; the repeat at 240 s is dropped.
    assert kept == [0, 5, 6, 7, 8]


def test_fence_kernel_matches_plain_loop():
    from keelson.functions.fence_kernel import fence_periods, throttle

    rng = np.random.default_rng(3)
    for _ in range(50):
        n, nf = int(rng.integers(1, 60)), int(rng.integers(1, 4))
        ts = rng.integers(0, 600_000, n).astype(np.int64)
        lat = 60 + rng.normal(0, 0.01, n)
        lng = 24 + rng.normal(0, 0.01, n)
        f_lat, f_lng = 60 + rng.normal(0, 0.01, nf), 24 + rng.normal(0, 0.01, nf)
        f_r = rng.uniform(100, 2000, nf)
        f_in, f_out = rng.integers(0, 120_000, nf), rng.integers(0, 30_000, nf)
        periods = fence_periods(lat, lng, f_lat, f_lng, f_r, f_in, f_out)
        last = np.zeros(nf, dtype=np.int64)
        got = throttle(ts, periods, last).tolist()
        exp, state = [], [0] * nf
        for i in range(n):
            ok = True
            for f in range(nf):
                inside = haversine(lat[i], lng[i], f_lat[f], f_lng[f]) < f_r[f]
                period = f_in[f] if inside else f_out[f]
                if ts[i] - state[f] > period:
                    state[f] = ts[i]
                else:
                    ok = False
                    break
            exp.append(ok)
        assert got == exp and last.tolist() == state
