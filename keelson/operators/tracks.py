"""Track operators: time and box filters, map downsampling, pause splitting, GeoJSON.

Per-vessel operators group by ``context``, so one job serves the whole fleet.
Points of one vessel with equal timestamps are ordered by
``(ts, source_ref, lat, lng)`` wherever an order matters.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.geo import ZOOM_BANDS, haversine_m, quadkey, quadkey_ranges, round_half_even, zoom_band
from keelson.functions.timecols import bucket_start, utc_day_number, utc_instant, utc_ts
from keelson.sources.writers import week_predicate

POINT_ORDER = ["ts", "source_ref", "lat", "lng"]
TimeBound = str | date | datetime
_ONE_DAY = timedelta(days=1)


def validate_span(start: TimeBound, end: TimeBound) -> None:
    if start is None or end is None:
        raise ValueError("a time span needs both ends")


def validate_box(n: float, w: float, s: float, e: float) -> None:
    errors = []
    for name, v, lim in (("n", n, 90), ("s", s, 90), ("w", w, 180), ("e", e, 180)):
        if v is None:
            errors.append(f"{name} is missing")
        elif not (-lim < v < lim):
            errors.append(f"{name}={v} is outside (-{lim}, {lim})")
    if errors:
        raise ValueError("; ".join(errors))


def in_span(ts: str, start: TimeBound, end: TimeBound) -> Column:
    """Half-open ``start <= ts < end`` on ts truncated to whole seconds.

    Bounds are rounded up to whole seconds; then this equals comparing the bare
    column, which keeps the predicate pushable to the Parquet scan.
    """
    validate_span(start, end)
    return (F.col(ts) >= utc_ts(_next_second(start))) & (F.col(ts) < utc_ts(_next_second(end)))


def _next_second(value: TimeBound) -> datetime:
    instant = utc_instant(value)
    return instant.replace(microsecond=0) + timedelta(seconds=instant.microsecond > 0)


def in_closed_span(ts: str, start: TimeBound, end: TimeBound) -> Column:
    """Closed ``start <= floor_s(ts) <= end``, i.e. ``ts < end + 1 s``."""
    validate_span(start, end)
    upper = F.timestamp_seconds(F.unix_seconds(utc_ts(end)) + F.lit(1))
    return (F.col(ts) >= utc_ts(_next_second(start))) & (F.col(ts) < upper)


def trackpoints_in_span(points: DataFrame, start: TimeBound, end: TimeBound, contexts: DataFrame | None = None) -> DataFrame:
    """Positions in ``[start, end)``, all sources mixed, ordered per vessel by time."""
    p = points.filter(in_span("ts", start, end))
    if contexts is not None:
        p = p.join(contexts.select(F.col(contexts.columns[0]).alias("context")), "context", "left_semi")
    # A total order by (vessel, time): range partitioning splits even a vessel
    # with a third of all rows across many tasks while keeping the order.
    return p.select("context", "ts", "source_ref", "lat", "lng").orderBy("context", *POINT_ORDER)


def box_predicate(n: float, w: float, s: float, e: float, lat: str = "lat", lng: str = "lng") -> Column:
    """Inclusive box test; ``w > e`` matches nothing (no wrap at 180 degrees)."""
    return F.col(lat).between(F.lit(s), F.lit(n)) & F.col(lng).between(F.lit(w), F.lit(e))


def quadkey_range_predicate(n: float, w: float, s: float, e: float, key: str = "quadkey") -> Column:
    """Spatial-index pre-filter: the few ranges of keys that cover the box."""
    inside = F.lit(False)
    for low, high in quadkey_ranges(n, w, s, e):
        inside |= F.col(key).between(low, high)
    return inside


def filter_bbox(points: DataFrame, n: float, w: float, s: float, e: float) -> DataFrame:
    """Positions inside the inclusive box; uses the quadkey ranges too when the table has one."""
    validate_box(n, w, s, e)
    pred = box_predicate(n, w, s, e)
    if "quadkey" in points.columns:
        pred = quadkey_range_predicate(n, w, s, e) & pred
    return points.filter(pred)


def query_stored_trackpoints(
    table: DataFrame, start: TimeBound, end: TimeBound, box: tuple[float, float, float, float] | None = None
) -> DataFrame:
    """Positions in ``[start, end)`` (and a box) read from the clustered trackpoint table.

    Adds the predicates the layout can use: a ``week_start`` range that
    prunes partitions, and the quadkey range of the box, which skips row
    groups by their min/max statistics, before the exact span and box tests.
    """
    first_day = _as_day(start)
    last_day = _as_day(end)
    t = table.filter(week_predicate(first_day, last_day + _ONE_DAY)).filter(in_span("ts", start, end))
    if box is not None:
        t = filter_bbox(t, *box)
    return t.select("context", "ts", "source_ref", "lat", "lng")


def _as_day(value: TimeBound) -> date:
    return utc_instant(value).date()


def with_quadkey(points: DataFrame) -> DataFrame:
    """Adds the level-22 spatial clustering key."""
    return points.withColumn("quadkey", quadkey("lat", "lng"))


def downsample(points: DataFrame, bucket_s: int, decimals: int | None) -> DataFrame:
    """Mean position per vessel per epoch-aligned bucket, timed at the bucket start.

    Means are rounded half to even when ``decimals`` is given.
    """
    g = points.groupBy("context", bucket_start("ts", bucket_s).alias("ts")).agg(
        F.avg("lat").alias("lat"), F.avg("lng").alias("lng")
    )
    if decimals is not None:
        g = g.select("context", "ts", round_half_even("lat", decimals).alias("lat"), round_half_even("lng", decimals).alias("lng"))
    return g


def downsample_for_zoom(points: DataFrame, zoom: float) -> DataFrame:
    band = zoom_band(zoom)
    return downsample(points, band.bucket_s, band.decimals)


def zoom_pyramid(points: DataFrame) -> DataFrame:
    """Downsampled tracks for every zoom band in one pass over the positions.

    Each row is expanded to one row per band before a single aggregation, so
    the table is scanned once and partially aggregated before the shuffle.
    """
    bands = F.array(*[F.struct(F.lit(b.min_zoom).alias("min_zoom"), F.lit(b.bucket_s).alias("w"), F.lit(b.decimals).alias("d")) for b in ZOOM_BANDS])
    x = points.select("context", "ts", "lat", "lng", F.explode(bands).alias("b"))
    secs = F.unix_seconds("ts")
    x = x.select(
        F.col("b.min_zoom").alias("min_zoom"), F.col("b.d").alias("decimals"), "context",
        (secs - F.pmod(secs, F.col("b.w"))).alias("bucket"), "lat", "lng",
    )
    g = x.groupBy("min_zoom", "decimals", "context", "bucket").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))

    def rnd(c: str) -> Column:
        expr = None
        for d in sorted({b.decimals for b in ZOOM_BANDS}):
            rounded = round_half_even(F.col(c), d)
            expr = F.when(F.col("decimals") == d, rounded) if expr is None else expr.when(F.col("decimals") == d, rounded)
        return expr

    return g.select(
        F.col("min_zoom").cast("int").alias("min_zoom"), "context",
        F.timestamp_seconds("bucket").alias("ts"), rnd("lat").alias("lat"), rnd("lng").alias("lng"),
    )


def _sessionize(
    points: DataFrame, pause_s: float, order: list[str], keys: list[str], carry: tuple[str, ...] = ()
) -> DataFrame:
    """Pause splitting in two levels, optionally with each row's predecessor.

    Gaps are found with a window inside (vessel, UTC day) partitions. A small
    per-vessel window over day summaries then gives each day its segment
    offset, whether its first row opens a segment, and the vessel's previous
    row before the day (``_carry``). No task ever holds a whole vessel; the
    only per-vessel window runs over one row per active day.
    """
    gap_us = int(round(pause_s * 1_000_000))
    us = F.unix_micros("ts")
    d = points.withColumn("_day", utc_day_number("ts")).filter(F.col("_day").isNotNull())
    w_day = Window.partitionBy(*keys, "_day").orderBy(*order)
    d = d.withColumn("_us", us).withColumn("_prev_us", F.lag("_us").over(w_day))
    for c in carry:
        d = d.withColumn(f"_prev_{c}", F.lag(c).over(w_day))
    d = d.withColumn("_start", F.when(F.col("_us") - F.col("_prev_us") > gap_us, 1).otherwise(0))
    d = d.withColumn("_local", F.sum("_start").over(w_day.rowsBetween(Window.unboundedPreceding, 0)))
    # With all columns in it, both branches need the same rows, so that these are read and dealt once.
    others = [F.col(c).alias(f"_o_{c}") for c in points.columns if c not in order]
    last_row = F.max(F.struct(*order, *(F.col(c).alias(f"_c_{c}") for c in carry), "_us", *others))
    days = d.groupBy(*keys, "_day").agg(F.min("_us").alias("_first"), last_row.alias("_last"), F.sum("_start").alias("_n_int"))
    w_v = Window.partitionBy(*keys).orderBy("_day")
    days = days.withColumn("_carry", F.lag("_last").over(w_v))
    days = days.withColumn(
        "_opens", F.when(F.col("_carry").isNull() | (F.col("_first") - F.col("_carry._us") > gap_us), 1).otherwise(0)
    )
    days = days.withColumn(
        "_offset",
        F.sum(F.col("_opens") + F.col("_n_int")).over(w_v.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n_int"),
    )
    out = d.join(days.select(*keys, "_day", "_offset", "_opens", "_carry"), [*keys, "_day"])
    return out.withColumn("segment_id", (F.col("_offset") + F.col("_local")).cast("int"))


def split_segments(
    points: DataFrame, pause_s: float = 180, order: list[str] | None = None, keys: list[str] | tuple[str, ...] = ("context",)
) -> DataFrame:
    """Numbers each vessel's segments 1, 2, ... in time order; adds ``segment_id``.

    A point starts a new segment when its ``ts`` is strictly more than
    ``pause_s`` after the previous point's (exactly ``pause_s`` does not
    split). Days reset nothing.
    """
    s = _sessionize(points, pause_s, order or POINT_ORDER, list(keys))
    return s.select(*points.columns, "segment_id")


def segment_summary(points: DataFrame, pause_s: float = 180, order: list[str] | None = None) -> DataFrame:
    """One row per segment: start, end and number of points."""
    s = split_segments(points, pause_s, order)
    return s.groupBy("context", "segment_id").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("n_points")
    )


def segment_stats(points: DataFrame, pause_s: float = 180) -> DataFrame:
    """Trip list: each raw segment with start, end, point count and haversine length.

    The leg to each row comes from its predecessor in the vessel's order,
    found in the same windowed pass as the segments (the first row of a day
    takes the vessel's last row of its previous active day).
    """
    s = _sessionize(points, pause_s, POINT_ORDER, ["context"], carry=("lat", "lng"))
    first_of_day = F.col("_prev_us").isNull()
    plat = F.when(first_of_day, F.col("_carry._c_lat")).otherwise(F.col("_prev_lat"))
    plng = F.when(first_of_day, F.col("_carry._c_lng")).otherwise(F.col("_prev_lng"))
    continues = F.when(first_of_day, (F.col("_opens") == 0)).otherwise(F.col("_start") == 0)
    leg = F.when(continues, haversine_m(plat, plng, F.col("lat"), F.col("lng"))).otherwise(F.lit(0.0))
    return s.withColumn("_leg", leg).groupBy("context", "segment_id").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("n_points"),
        F.sum("_leg").alias("length_m"),
    )


def daily_tracks(points: DataFrame) -> DataFrame:
    """Each vessel's positions grouped by UTC day, ordered by time."""
    day = F.date_from_unix_date(utc_day_number("ts"))
    g = points.groupBy("context", day.alias("day")).agg(
        F.sort_array(F.collect_list(F.struct("ts", "source_ref", "lat", "lng"))).alias("points")
    )
    return g.select("context", "day", F.size("points").cast("int").alias("n_points"), "points")


def segments_to_coordinates(points_by_segment: DataFrame, key: list[str], points_col: str = "points") -> DataFrame:
    """Assembles ``[[[lng, lat], ...], ...]`` per key from per-segment point arrays."""
    seg = points_by_segment.select(
        *key, "segment_id",
        F.transform(points_col, lambda p: F.array(p["lng"], p["lat"])).alias("_coords"),
    )
    g = seg.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("segment_id", "_coords"))).alias("_segs"))
    return g.select(*key, F.transform("_segs", lambda s: s["_coords"]).alias("coordinates"))


def with_requested(coords: DataFrame, requested: DataFrame, key: list[str]) -> DataFrame:
    """One row per requested key; keys without points get ``coordinates = []``."""
    empty = F.array().cast("array<array<array<double>>>")
    j = requested.join(coords, key, "left")
    return j.select(*key, F.coalesce(F.col("coordinates"), empty).alias("coordinates"))
