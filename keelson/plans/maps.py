"""Track and map jobs over the positions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.geo import DEFAULT_PAUSE_S, RAW_TOLERANCE, map_tolerance, zoom_band
from keelson.functions.timecols import utc_day
from keelson.operators import tracks as T
from keelson.operators.simplify import simplify_array, simplify_rows
from keelson.session import bounded_broadcast, join_path, ship_package, work_dir
from keelson.sources import tables
from keelson.sources.writers import read_trackpoints, write_trackpoints

JULY_2024 = ("2024-07-01", "2024-08-01")
SUMMER_2024 = ("2024-06-01", "2024-09-01")
# Default map area: north, west, south, east.
GULF_BOX = (60.5, 20.0, 59.0, 26.0)


def tracks_geojson(
    points: DataFrame, requested: DataFrame, start, end, zoom: float | None = None,
    box: tuple[float, float, float, float] | None = None, simplify: bool = True,
    keys: tuple[str, ...] = ("context",),
) -> DataFrame:
    """One MultiLineString coordinate array per requested key.

    Positions in ``[start, end)`` (then the box, if any) are downsampled for
    the zoom, split at pauses, optionally simplified, and assembled in time
    order as ``[[[lng, lat], ...], ...]``. Requested keys without points get
    ``[]``. ``requested`` holds the key columns.
    """
    keys = list(keys)
    if box is not None:
        T.validate_box(*box)
    p = points.filter(T.in_span("ts", start, end))
    p = p.join(bounded_broadcast(requested.select("context").distinct()), "context", "left_semi")
    if box is not None:
        p = T.filter_bbox(p, *box)
    if zoom is not None:
        band = zoom_band(zoom)
        p = T.downsample(p, band.bucket_s, band.decimals)
        pause, fields = band.pause_s, ["ts", "lng", "lat"]
    else:
        pause, fields = DEFAULT_PAUSE_S, T.POINT_ORDER
    if "year" in keys:
        p = p.withColumn("year", F.year(utc_day("ts")))
    segs = T.split_segments(p, pause, fields if zoom is None else ["ts"], keys=keys)
    g = segs.groupBy(*keys, "segment_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("points"))
    if simplify:
        ship_package(points.sparkSession)
        g = g.withColumn("points", simplify_array(F.col("points"), map_tolerance(zoom)))
    coords = T.segments_to_coordinates(g, keys)
    return T.with_requested(coords, requested.select(*keys), keys)


def positions_between(
    spark: SparkSession, tables_dir: str, start, end, vessel_ids: list[str] | None = None,
    stored_table: str | None = None, box: tuple[float, float, float, float] | None = None,
) -> DataFrame:
    """Positions in ``[start, end)`` (and a box) of all or the selected vessels.

    They come from the ``positions`` table or, with ``stored_table``, from the
    trackpoint table that the ingest keeps at that path, whose weeks, vessels
    and spatial keys prune what is read.
    """
    if stored_table is not None:
        p = T.query_stored_trackpoints(read_trackpoints(spark, stored_table), start, end, box)
    else:
        p = tables.positions(spark, tables_dir).filter(T.in_span("ts", start, end))
        p = p if box is None else T.filter_bbox(p, *box)
    return tables.of_vessels(p, vessel_ids)


def track_geojson(
    spark: SparkSession, tables_dir: str, start=JULY_2024[0], end=JULY_2024[1], zoom: float = 11,
    vessel_ids: list[str] | None = None, stored_table: str | None = None,
) -> DataFrame:
    """Map tracks at a zoom for every registered (or selected) vessel over a span."""
    req = selected_vessels(spark, tables_dir, vessel_ids).select(F.col("vessel_id").alias("context"))
    points = positions_between(spark, tables_dir, start, end, vessel_ids, stored_table)
    return tracks_geojson(points, req, start, end, zoom)


def track_geojson_raw(spark: SparkSession, tables_dir: str, start=JULY_2024[0], end=JULY_2024[1]) -> DataFrame:
    """Unsimplified, undownsampled track geometry per registered vessel."""
    req = tables.vessels(spark, tables_dir).select(F.col("vessel_id").alias("context"))
    return tracks_geojson(tables.positions(spark, tables_dir), req, start, end, None, simplify=False)


def track_geojson_box(
    spark: SparkSession, tables_dir: str, start=JULY_2024[0], end=JULY_2024[1], zoom: float = 14, box=GULF_BOX,
    vessel_ids: list[str] | None = None, stored_table: str | None = None,
) -> DataFrame:
    """Map tracks at a zoom restricted to a box (box filter before downsampling)."""
    req = selected_vessels(spark, tables_dir, vessel_ids).select(F.col("vessel_id").alias("context"))
    points = positions_between(spark, tables_dir, start, end, vessel_ids, stored_table, box)
    return tracks_geojson(points, req, start, end, zoom)


def selected_vessels(spark: SparkSession, tables_dir: str, vessel_ids: list[str] | None = None) -> DataFrame:
    """The registry, or its rows for the selected ids (ids it does not know are dropped)."""
    v = tables.vessels(spark, tables_dir)
    return v if vessel_ids is None else v.filter(F.col("vessel_id").isin(*vessel_ids))


def fleet_year_tracks(
    spark: SparkSession, tables_dir: str, years=(2023, 2024), zoom: float = 9, vessel_ids: list[str] | None = None
) -> DataFrame:
    """A simplified track per registered (or selected) vessel and calendar year.

    Segments never cross New Year. Selected ids that are not registered are dropped.
    """
    years = sorted(years)
    req = selected_vessels(spark, tables_dir, vessel_ids).select(
        F.col("vessel_id").alias("context"), F.explode(F.array(*[F.lit(y) for y in years])).alias("year")
    )
    out = tracks_geojson(
        tables.positions(spark, tables_dir), req, f"{years[0]}-01-01", f"{years[-1] + 1}-01-01", zoom,
        keys=("context", "year"),
    )
    return out.select("context", F.col("year").cast("int").alias("year"), "coordinates")


def trackpoints_in_span(spark: SparkSession, tables_dir: str, start="2024-06-01", end="2024-07-01") -> DataFrame:
    """Positions of every vessel in a half-open UTC span, ordered by vessel and time."""
    return T.trackpoints_in_span(tables.positions(spark, tables_dir), start, end)


def trackpoints_in_box(spark: SparkSession, tables_dir: str, box=GULF_BOX) -> DataFrame:
    """Positions inside an inclusive latitude and longitude box, for all vessels and all time."""
    p = tables.positions(spark, tables_dir)
    return T.filter_bbox(p, *box).select("context", "ts", "source_ref", "lat", "lng")


def downsample_track(spark: SparkSession, tables_dir: str, zoom: float = 11) -> DataFrame:
    """Map downsampling for a zoom: mean position per vessel per bucket, rounded for display."""
    return T.downsample_for_zoom(tables.positions(spark, tables_dir), zoom)


def zoom_pyramid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downsampled tracks for every map zoom band over the whole history, in one pass."""
    return T.zoom_pyramid(tables.positions(spark, tables_dir))


def split_segments(spark: SparkSession, tables_dir: str, pause_s: float = DEFAULT_PAUSE_S) -> DataFrame:
    """Every position with the number of its track segment (pauses over the limit start a new one)."""
    s = T.split_segments(tables.positions(spark, tables_dir), pause_s)
    return s.select("context", "ts", "source_ref", "lat", "lng", "segment_id")


def daily_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vessel's positions grouped by UTC day, in time order."""
    return T.daily_tracks(tables.positions(spark, tables_dir))


def vessel_segment_summary(spark: SparkSession, tables_dir: str, zoom: float = 11) -> DataFrame:
    """Where each vessel went at a zoom: segments of downsampled buckets."""
    band = zoom_band(zoom)
    d = T.downsample(tables.positions(spark, tables_dir), band.bucket_s, None)
    return T.segment_summary(d, band.pause_s, ["ts"])


def segment_stats(spark: SparkSession, tables_dir: str, pause_s: float = DEFAULT_PAUSE_S) -> DataFrame:
    """Trip list: every raw track segment with start, end, point count and distance travelled."""
    return T.segment_stats(tables.positions(spark, tables_dir), pause_s)


def simplify_segments(spark: SparkSession, tables_dir: str, tolerance: float = RAW_TOLERANCE) -> DataFrame:
    """Every raw segment thinned with a fixed tolerance, both ends kept."""
    s = T.split_segments(tables.positions(spark, tables_dir), DEFAULT_PAUSE_S)
    kept = simplify_rows(s, ["context", "segment_id"], T.POINT_ORDER, tolerance)
    return kept.select("context", "segment_id", "ts", "lat", "lng")


def quadkey_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored position with its level-22 spatial clustering key."""
    p = tables.positions(spark, tables_dir)
    return T.with_quadkey(p).select("context", "ts", "source_ref", "lat", "lng", "quadkey")


def vessels_in_area(spark: SparkSession, tables_dir: str, box=GULF_BOX, start=SUMMER_2024[0], end=SUMMER_2024[1]) -> DataFrame:
    """Vessels inside a box during a span, with their fix count and first and last fix there."""
    p = tables.positions(spark, tables_dir).filter(T.in_span("ts", start, end))
    p = T.filter_bbox(p, *box)
    return p.groupBy("context").agg(
        F.count(F.lit(1)).alias("n_points"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def stored_track_query(
    spark: SparkSession, tables_dir: str, start=SUMMER_2024[0], end=SUMMER_2024[1], box=GULF_BOX,
    vessel_ids: list[str] | None = None, stored_table: str | None = None,
) -> DataFrame:
    """Positions in a span and box answered from the clustered trackpoint table.

    ``stored_table`` is the path of an existing one. Without it, the positions
    are first written in its week-partitioned, quadkey-sorted layout. The query
    prunes weeks and row groups before the exact filters. Equal to filtering
    the positions directly.
    """
    if stored_table is None:
        stored_table = join_path(work_dir(spark, "stored-trackpoints"), "trackpoints")
        write_trackpoints(tables.positions(spark, tables_dir), stored_table)
    return positions_between(spark, tables_dir, start, end, vessel_ids, stored_table, box)
