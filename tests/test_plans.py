"""Plan checks: Python only where simplification or fence throttling needs it, and single shuffles."""

import os
import re

import pytest

from keelson.plans import distance, ingest, live, maps, registry, series

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonMapInArrow")

JVM_ONLY = {
    "trackpoints_in_span": maps.trackpoints_in_span,
    "trackpoints_in_box": maps.trackpoints_in_box,
    "downsample_track": maps.downsample_track,
    "zoom_pyramid": maps.zoom_pyramid,
    "split_segments": maps.split_segments,
    "segment_stats": maps.segment_stats,
    "vessel_segment_summary": maps.vessel_segment_summary,
    "daily_tracks": maps.daily_tracks,
    "track_geojson_raw": maps.track_geojson_raw,
    "minute_median_track": distance.minute_median_track,
    "extract_trackpoints": ingest.extract_trackpoints,
    "extract_values": ingest.extract_values,
    "flatten_deltas": ingest.flatten_deltas,
    "latest_positions": live.latest_positions,
    "path_throttle_batch": live.path_throttle_batch,
    "pack_deltas": live.pack_deltas,
    "topic_access_audit": registry.topic_access_audit,
    "fleet_resample_values": series.fleet_resample_values,
    "ingest_rate": series.ingest_rate,
}

WITH_PYTHON = {
    "track_geojson": maps.track_geojson,
    "simplify_segments": maps.simplify_segments,
    "daily_track_stats": distance.daily_track_stats,
    "track_length": distance.track_length,
    "geofence_throttle_batch": live.geofence_throttle_batch,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_python_stage(spark, data_root, name):
    plan = _plan(JVM_ONLY[name](spark, os.path.join(data_root, "sf0.001")))
    assert not PYTHON_NODES.search(plan), name


@pytest.mark.parametrize("name", sorted(WITH_PYTHON))
def test_python_stage_only_where_needed(spark, data_root, name):
    plan = _plan(WITH_PYTHON[name](spark, os.path.join(data_root, "sf0.001")))
    assert PYTHON_NODES.search(plan), name


def test_daily_stats_shuffle_positions_once(spark, data_root):
    plan = _plan(distance.daily_track_stats(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_dimension_joins_are_broadcast(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    assert "BroadcastExchange" in _plan(registry.topic_access_audit(spark, d))
    assert "BroadcastExchange" in _plan(live.geofence_membership(spark, d))
    assert "BroadcastExchange" in _plan(distance.season_track_stats(spark, d))
