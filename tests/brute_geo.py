"""Plain-Python geometry for brute-force checks: recursive simplification, haversine, medians."""

from __future__ import annotations

import math

R_EARTH = 6371008.8


def haversine(lat1, lng1, lat2, lng2) -> float:
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lng2) - math.radians(lng1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R_EARTH * math.asin(math.sqrt(min(a, 1.0)))


def _seg_d2(p, a, b):
    x, y = a
    dx, dy = b[0] - x, b[1] - y
    if dx != 0 or dy != 0:
        t = ((p[0] - x) * dx + (p[1] - y) * dy) / (dx * dx + dy * dy)
        if t > 1:
            x, y = b
        elif t > 0:
            x, y = x + dx * t, y + dy * t
    ex, ey = p[0] - x, p[1] - y
    return ex * ex + ey * ey


def simplify(points: list[tuple[float, float]], tol: float) -> list[int]:
    """Indices kept by the radial pass then recursive Douglas-Peucker."""
    n = len(points)
    if n <= 2:
        return list(range(n))
    t2 = tol * tol
    kept, last = [0], 0
    for i in range(1, n):
        dx, dy = points[i][0] - points[last][0], points[i][1] - points[last][1]
        if dx * dx + dy * dy > t2:
            kept.append(i)
            last = i
    if last != n - 1:
        kept.append(n - 1)
    pts = [points[i] for i in kept]
    out = {0, len(pts) - 1}

    def rec(f, l):
        best, idx = t2, None
        for i in range(f + 1, l):
            d = _seg_d2(pts[i], pts[f], pts[l])
            if d > best:
                best, idx = d, i
        if idx is not None:
            out.add(idx)
            rec(f, idx)
            rec(idx, l)

    rec(0, len(pts) - 1)
    return [kept[i] for i in sorted(out)]


def median(xs):
    s = sorted(xs)
    n = len(s)
    return s[n // 2] if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2


def length(points_latlng) -> float:
    return sum(haversine(a[0], a[1], b[0], b[1]) for a, b in zip(points_latlng, points_latlng[1:]))
