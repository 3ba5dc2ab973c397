"""Polyline simplification kernel (numpy), run inside Spark tasks.

Two passes, planar in (x, y) = (lng, lat) degrees:

1. Radial distance: keep the first point, every point farther than the
   tolerance from the last kept one, and the last point.
2. Douglas and Peucker (1973): keep both ends; find the first point farthest
   from the segment joining them; if it is farther than the tolerance keep it
   and repeat on both halves.

Distances are compared squared, against the squared tolerance. The
Douglas-Peucker pass is level-synchronous: every open interval of one
recursion level is processed in a single vectorised step, which gives the
same kept points as the recursive form (an interval's outcome depends only on
its own points) without a Python call per interval.
"""

from __future__ import annotations

import numpy as np


def far_points(
    x: np.ndarray, y: np.ndarray, starts: np.ndarray, tol2: float, last: tuple[float, float]
) -> tuple[np.ndarray, tuple[float, float]]:
    """Indices of points that start a line or are too far from the last one found, and where the last one is.

    ``last`` is the one found before these points, for a line that goes on.
    """
    lx, ly = last
    found = []
    for i, (px, py, start) in enumerate(zip(x.tolist(), y.tolist(), starts.tolist())):
        dx = px - lx
        dy = py - ly
        if start or dx * dx + dy * dy > tol2:
            found.append(i)
            lx, ly = px, py
    return np.asarray(found, dtype=np.int64), (lx, ly)


def radial_indices(x: np.ndarray, y: np.ndarray, tol2: float) -> np.ndarray:
    n = len(x)
    if n <= 2:
        return np.arange(n, dtype=np.int64)
    kept, _ = far_points(x, y, np.arange(n) == 0, tol2, (0.0, 0.0))
    return kept if kept[-1] == n - 1 else np.append(kept, n - 1)


def segment_sq_dist(px, py, x1, y1, x2, y2) -> np.ndarray:
    """Squared distance from points to segments (element-wise), clamped to the ends."""
    dx = x2 - x1
    dy = y2 - y1
    den = dx * dx + dy * dy
    degenerate = den == 0
    t = ((px - x1) * dx + (py - y1) * dy) / np.where(degenerate, 1.0, den)
    qx = np.where(t > 1, x2, np.where(t > 0, x1 + dx * t, x1))
    qy = np.where(t > 1, y2, np.where(t > 0, y1 + dy * t, y1))
    qx = np.where(degenerate, x1, qx)
    qy = np.where(degenerate, y1, qy)
    ex = px - qx
    ey = py - qy
    return ex * ex + ey * ey


def douglas_peucker_indices(x: np.ndarray, y: np.ndarray, tol2: float) -> np.ndarray:
    n = len(x)
    if n <= 2:
        return np.arange(n, dtype=np.int64)
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[n - 1] = True
    firsts = np.array([0], dtype=np.int64)
    lasts = np.array([n - 1], dtype=np.int64)
    while firsts.size:
        inner = lasts - firsts - 1
        open_ = inner > 0
        firsts, lasts, inner = firsts[open_], lasts[open_], inner[open_]
        if not firsts.size:
            break
        starts = np.cumsum(inner) - inner
        total = int(inner.sum())
        owner = np.repeat(np.arange(firsts.size), inner)
        idx = np.repeat(firsts + 1 - starts, inner) + np.arange(total)
        f, l_ = firsts[owner], lasts[owner]
        d2 = segment_sq_dist(x[idx], y[idx], x[f], y[f], x[l_], y[l_])
        best = np.maximum.reduceat(d2, starts)
        first_best = np.minimum.reduceat(np.where(d2 == best[owner], np.arange(total), total), starts)
        split = best > tol2
        k = idx[first_best[split]]
        keep[k] = True
        firsts = np.concatenate([firsts[split], k])
        lasts = np.concatenate([k, lasts[split]])
    return np.flatnonzero(keep)


def simplify_indices(x, y, tolerance: float) -> np.ndarray:
    """Indices (ascending) of the points kept by radial then Douglas-Peucker."""
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    tol2 = float(tolerance) * float(tolerance)
    r = radial_indices(x, y, tol2)
    if len(r) <= 2:
        return r
    d = douglas_peucker_indices(x[r], y[r], tol2)
    return r[d]
