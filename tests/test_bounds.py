"""Time bounds with zones and fractions, pauses by zoom, and plans that simplify once."""

import os

import pytest

from keelson.operators import tracks
from keelson.plans import distance, maps
from keelson.sources.writers import read_trackpoints, write_trackpoints


@pytest.fixture(scope="module")
def points(spark):
    """Three fixes made up for the tests, half a second apart and around a UTC midnight that ends a week."""
    rows = [("2024-06-01 21:45:00", 1.0), ("2024-06-01 21:45:00.500", 2.0), ("2024-06-01 21:45:01", 3.0)]
    return spark.createDataFrame(rows, "at string, lat double").selectExpr(
        "timestamp(at) AS ts", "'urn:mrn:imo:mmsi:230000001' AS context", "'gps.1' AS source_ref", "lat", "1.0D AS lng"
    )


def test_bounds_with_a_zone_find_stored_rows(spark, points, tmp_path):
    path = os.path.join(tmp_path, "trackpoints")
    write_trackpoints(points, path)
    span = ("2024-06-02T00:30:00+03:00", "2024-06-02T01:00:00+03:00")  # Saturday evening in UTC
    assert tracks.query_stored_trackpoints(read_trackpoints(spark, path), *span).count() == 3


def test_fractional_bounds_compare_whole_seconds(points):
    found = points.filter(tracks.in_span("ts", "2024-06-01T21:45:00.500", "2024-06-01T21:45:01.500"))
    assert [r.lat for r in found.collect()] == [3.0]


def test_coarse_zooms_do_not_split_every_bucket(spark, sf001):
    segments = maps.vessel_segment_summary(spark, sf001, zoom=9)
    assert segments.where("n_points > 1").count() > 0


@pytest.mark.parametrize("job", [distance.daily_track_stats, distance.season_track_stats])
def test_lengths_are_simplified_once(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("ArrowEvalPython") == 1
