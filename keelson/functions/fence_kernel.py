"""Sequential geofence throttle kernel (numpy), shared by batch and streaming jobs.

Each fence of a vessel keeps the time of the last position it passed,
starting at epoch 0. A position passes a fence when ``ts - last`` (ms) is
strictly greater than the fence's period: ``inside_ms`` when the position is
within ``radius_m`` of the centre, else ``outside_ms``. Fences apply in
order; a position one fence drops reaches no later fence; it is kept only
when every fence passes it.
"""

from __future__ import annotations

import numpy as np

from keelson.functions.geo import EARTH_RADIUS_M

# Defaults for fences whose settings are null: radius in metres, periods in ms.
DEFAULT_RADIUS_M = 50.0
DEFAULT_INSIDE_MS = 120_000
DEFAULT_OUTSIDE_MS = 0


def haversine_np(lat1, lng1, lat2, lng2, radius_m: float = EARTH_RADIUS_M) -> np.ndarray:
    p1 = np.radians(lat1)
    p2 = np.radians(lat2)
    dp = p2 - p1
    dl = np.radians(lng2) - np.radians(lng1)
    a = np.sin(dp / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    return 2.0 * radius_m * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


def fence_periods(lat, lng, f_lat, f_lng, f_radius, f_inside, f_outside) -> np.ndarray:
    """Period (ms) of each fence for each position: shape (n_fences, n_rows)."""
    lat = np.asarray(lat, dtype=np.float64)
    lng = np.asarray(lng, dtype=np.float64)
    out = np.empty((len(f_lat), len(lat)), dtype=np.int64)
    for f in range(len(f_lat)):
        inside = haversine_np(lat, lng, f_lat[f], f_lng[f]) < f_radius[f]
        out[f] = np.where(inside, f_inside[f], f_outside[f])
    return out


def throttle(ts_ms: np.ndarray, periods: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Runs the fences over rows in arrival order; updates ``last`` in place; returns the kept mask."""
    n = len(ts_ms)
    kept = np.zeros(n, dtype=bool)
    nf = periods.shape[0]
    ts_list = ts_ms.tolist()
    per = periods.T.tolist()
    lst = last.tolist()
    for i in range(n):
        t = ts_list[i]
        p = per[i]
        ok = True
        for f in range(nf):
            if t - lst[f] > p[f]:
                lst[f] = t
            else:
                ok = False
                break
        kept[i] = ok
    last[:] = lst
    return kept
