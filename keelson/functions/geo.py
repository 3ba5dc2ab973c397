"""Geographic expressions: great-circle distance, Web Mercator quadkeys, zoom bands."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions.timecols import col

# Mean Earth radius in metres used for every length and fence distance.
EARTH_RADIUS_M = 6371008.8
# Web Mercator latitude limit in degrees.
MERCATOR_MAX_LAT = 85.05112878
QUADKEY_LEVEL = 22
# Map simplification tolerance in degrees is MAP_TOLERANCE_NUMERATOR / zoom**3.
MAP_TOLERANCE_NUMERATOR = 0.003
# Tolerance used when no zoom is given, and for daily lengths.
RAW_TOLERANCE = 0.00001
LENGTH_TOLERANCE = 0.00025
# Default pause, in seconds, that splits a track into segments.
DEFAULT_PAUSE_S = 180


@dataclass(frozen=True)
class ZoomBand:
    min_zoom: int
    bucket_s: int
    decimals: int
    pause_s: int


# Map zoom bands: at zoom >= min_zoom, positions are averaged over bucket_s
# seconds, rounded to `decimals`, and tracks split at pauses over pause_s.
ZOOM_BANDS = (
    ZoomBand(20, 2, 6, 180),
    ZoomBand(18, 5, 6, 180),
    ZoomBand(16, 5, 5, 180),
    ZoomBand(14, 10, 5, 180),
    ZoomBand(11, 30, 4, 180),
    ZoomBand(9, 240, 3, 240),
    ZoomBand(7, 600, 3, 600),
    ZoomBand(0, 1800, 3, 1800),
)


def zoom_band(zoom: float) -> ZoomBand:
    if not (0 < zoom < 25):
        raise ValueError(f"zoom must be in (0, 25), got {zoom!r}")
    for band in ZOOM_BANDS:
        if zoom >= band.min_zoom:
            return band
    return ZOOM_BANDS[-1]


def map_tolerance(zoom: float | None) -> float:
    return RAW_TOLERANCE if zoom is None else MAP_TOLERANCE_NUMERATOR / zoom**3


def haversine_m(lat1, lng1, lat2, lng2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dp = p2 - p1
    dl = F.radians(col(lng2)) - F.radians(col(lng1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _spread_bits(v: Column) -> Column:
    """Moves bit i of a 32-bit value to bit 2i (Morton spreading)."""
    masks = (
        (16, 0x0000FFFF0000FFFF),
        (8, 0x00FF00FF00FF00FF),
        (4, 0x0F0F0F0F0F0F0F0F),
        (2, 0x3333333333333333),
        (1, 0x5555555555555555),
    )
    for shift, mask in masks:
        v = F.shiftleft(v, shift).bitwiseOR(v).bitwiseAND(F.lit(mask))
    return v


def quadkey(lat, lng, level: int = QUADKEY_LEVEL) -> Column:
    """Level-``level`` Web Mercator tile key, x bit i at 2i and y bit i at 2i+1.

    The key grows with both x and y, so the keys of a box's north-west and
    south-east corners bound every key inside the box.
    """
    n = 1 << level
    clat = F.least(F.greatest(col(lat), F.lit(-MERCATOR_MAX_LAT)), F.lit(MERCATOR_MAX_LAT))
    s = F.sin(F.radians(clat))
    x = (col(lng) + F.lit(180.0)) / F.lit(360.0)
    y = F.lit(0.5) - F.log((F.lit(1.0) + s) / (F.lit(1.0) - s)) / F.lit(4.0 * math.pi)

    def cell(v: Column) -> Column:
        return F.least(F.greatest(F.floor(v * F.lit(float(n))), F.lit(0)), F.lit(n - 1)).cast("long")

    return _spread_bits(cell(x)).bitwiseOR(F.shiftleft(_spread_bits(cell(y)), 1))


def _tile(lat: float, lng: float, level: int) -> tuple[int, int]:
    n = 1 << level
    clat = max(-MERCATOR_MAX_LAT, min(MERCATOR_MAX_LAT, lat))
    s = math.sin(math.radians(clat))
    x = (lng + 180.0) / 360.0
    y = 0.5 - math.log((1 + s) / (1 - s)) / (4 * math.pi)
    return min(max(math.floor(x * n), 0), n - 1), min(max(math.floor(y * n), 0), n - 1)


def _interleaved(x: int, y: int) -> int:
    return sum(((x >> i) & 1) << (2 * i) | ((y >> i) & 1) << (2 * i + 1) for i in range(QUADKEY_LEVEL + 1))


def quadkey_value(lat: float, lng: float, level: int = QUADKEY_LEVEL) -> int:
    """The same key computed in Python, for literal range bounds."""
    return _interleaved(*_tile(lat, lng, level))


def quadkey_ranges(n: float, w: float, s: float, e: float, most: int = 16) -> list[tuple[int, int]]:
    """Ranges of keys, ends included, that hold every key in a box and little else.

    Tiles that are partly outside are split, largest first, as long as there
    are fewer than ``most``; a box across the border of large tiles would need nearly all
    keys as a single range.
    """
    (left, top), (right, bottom) = _tile(n, w, QUADKEY_LEVEL), _tile(s, e, QUADKEY_LEVEL)
    touches = lambda k, x, y: x <= right and y <= bottom and x + (1 << k) > left and y + (1 << k) > top
    whole = []
    parts = [(QUADKEY_LEVEL, 0, 0)] if left <= right and top <= bottom else []  # size as a power of two, first column, first row
    while parts and len(whole) + len(parts) < most:
        parts.sort()
        level, x, y = parts.pop()
        size = 1 << level
        if x >= left and y >= top and x + size - 1 <= right and y + size - 1 <= bottom:
            whole.append((level, x, y))
            continue
        half = size >> 1
        parts += [p for i in (0, 1) for j in (0, 1) if touches(*(p := (level - 1, x + i * half, y + j * half)))]
    ranges: list[tuple[int, int]] = []
    for low, high in sorted((_interleaved(x, y), _interleaved(x, y) + (1 << 2 * k) - 1) for k, x, y in whole + parts):
        if ranges and ranges[-1][1] + 1 == low:
            low = ranges.pop()[0]
        ranges.append((low, high))
    return ranges


def round_half_even(c, decimals: int) -> Column:
    """Rounds a double half to even at ``decimals`` on its binary value, as numpy does.

    ``bround`` rounds the shortest decimal text instead, which treats values
    just above a tie (such as 24.51985) as exact ties.
    """
    scale = float(10**decimals)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)
