"""The command line runs a job by name and writes its result."""

import os

from keelson.__main__ import JOBS, main


def test_cli_runs_a_job_with_parameters(spark, data_root, tmp_path):
    out = str(tmp_path / "counts")
    main(["position_counts", os.path.join(data_root, "sf0.001"), out, "--param", "bucket_s=86400"])
    df = spark.read.parquet(out)
    assert df.columns == ["t", "n"]
    assert all(r.t % 86_400_000 == 0 for r in df.collect())


def test_every_registered_job_is_reachable():
    assert {"track_geojson", "daily_track_stats", "live_ingest", "topic_access_audit", "upsert_vessels"} <= set(JOBS)


def test_cli_passes_lists(spark, data_root, tmp_path):
    out = str(tmp_path / "tracks")
    main(["fleet_year_tracks", os.path.join(data_root, "sf0.001"), out, "--param", "years=[2024]"])
    years = {r.year for r in spark.read.parquet(out).collect()}
    assert years == {2024}
