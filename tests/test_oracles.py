"""Every job with its own SQL statement returns the same rows as that SQL run in DuckDB."""

import os

import pytest

from keelson.plans import distance, live, maps, oracles, registry, series
from tests.compare import assert_same_rows, duck

CASES = {
    "trackpoints_in_span": (maps.trackpoints_in_span, oracles.TRACKPOINTS_IN_SPAN_SQL),
    "trackpoints_in_box": (maps.trackpoints_in_box, oracles.TRACKPOINTS_IN_BOX_SQL),
    "downsample_track": (maps.downsample_track, oracles.DOWNSAMPLE_TRACK_SQL),
    "minute_median_track": (distance.minute_median_track, oracles.MINUTE_MEDIAN_TRACK_SQL),
    "zoom_pyramid": (maps.zoom_pyramid, oracles.ZOOM_PYRAMID_SQL),
    "position_counts": (series.position_counts, oracles.POSITION_COUNTS_SQL),
    "ingest_rate": (series.ingest_rate, oracles.INGEST_RATE_SQL),
    "resample_values": (series.resample_values, oracles.RESAMPLE_VALUES_SQL),
    "fleet_resample_values": (series.fleet_resample_values, oracles.FLEET_RESAMPLE_VALUES_SQL),
    "vessels_in_area": (maps.vessels_in_area, oracles.VESSELS_IN_AREA_SQL),
    "unregistered_vessels": (registry.unregistered_vessels, oracles.UNREGISTERED_VESSELS_SQL),
    "vessel_activity": (registry.vessel_activity, oracles.VESSEL_ACTIVITY_SQL),
    "list_vessels": (registry.list_vessels, oracles.LIST_VESSELS_SQL),
    "validate_vessel_ids": (registry.validate_vessel_ids, oracles.VALIDATE_VESSEL_IDS_SQL),
    "owner_email_conflicts": (registry.owner_email_conflicts, oracles.OWNER_EMAIL_CONFLICTS_SQL),
    "owner_vessels": (registry.owner_vessels, oracles.OWNER_VESSELS_SQL),
    "provision_vessel_accounts": (registry.provision_vessel_accounts, oracles.PROVISION_VESSEL_ACCOUNTS_SQL),
    "provision_vessel_grants": (registry.provision_vessel_grants, oracles.PROVISION_VESSEL_GRANTS_SQL),
    "grant_drift": (registry.grant_drift, oracles.GRANT_DRIFT_SQL),
    "split_segments": (maps.split_segments, oracles.SPLIT_SEGMENTS_SQL),
    "vessel_segment_summary": (maps.vessel_segment_summary, oracles.VESSEL_SEGMENT_SUMMARY_SQL),
    "segment_stats": (maps.segment_stats, oracles.SEGMENT_STATS_SQL),
    "geofence_membership": (live.geofence_membership, oracles.GEOFENCE_MEMBERSHIP_SQL),
    "stored_track_query": (maps.stored_track_query, oracles.STORED_TRACK_QUERY_SQL),
}


# Jobs whose output is rounded, with the smallest rounded digit.
ROUNDED = {"downsample_track": 1e-4, "zoom_pyramid": 1e-3}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name, scale):
    tables_dir = os.path.join(data_root, scale) if scale != "odd" else os.path.join(data_root, "odd")
    job, sql = CASES[name]
    actual = job(spark, tables_dir).toPandas()
    expected = duck(tables_dir).execute(sql).df()
    assert list(actual.columns) == list(expected.columns)
    ties = ROUNDED.get(name)
    assert_same_rows(actual, expected, rel=1e-9, abs_=1e-7, rounding_ties=ties)
