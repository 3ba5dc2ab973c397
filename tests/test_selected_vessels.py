"""Jobs for selected vessels, stored tables and log files give the same rows as the whole-fleet jobs."""

import gzip

import pytest
from pyspark.sql import functions as F

from keelson.plans import distance, ingest, maps, series
from keelson.session import join_path, work_dir
from keelson.sources import tables
from keelson.sources.writers import write_trackpoints


@pytest.fixture(scope="module")
def vessel(spark, sf001):
    found = tables.positions(spark, sf001).join(tables.vessels(spark, sf001), F.col("context") == F.col("vessel_id"))
    return found.groupBy("context").count().orderBy(F.desc("count"), "context").first()["context"]


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize(
    "job", [maps.track_geojson, maps.track_geojson_box, distance.track_length, distance.daily_track_stats]
)
def test_one_vessel_equals_its_rows_of_the_fleet(spark, sf001, vessel, job):
    expected = _rows(job(spark, sf001).where(F.col("context") == vessel))
    assert expected
    assert _rows(job(spark, sf001, vessel_ids=[vessel])) == expected


def test_readings_of_one_vessel(spark, sf001):
    span = {"start": "2023-01-01T00:00:00Z", "end": "2024-12-31T23:59:59Z"}
    fleet = series.resample_values(spark, sf001, **span)
    vessel = fleet.agg(F.min("context").alias("context")).first()["context"]
    expected = _rows(fleet.where(F.col("context") == vessel))
    assert _rows(series.resample_values(spark, sf001, vessel_ids=[vessel], **span)) == expected


def test_tracks_from_the_stored_table(spark, sf001, vessel):
    path = join_path(work_dir(spark, "stored"), "trackpoints")
    write_trackpoints(tables.positions(spark, sf001), path)
    stored = maps.track_geojson(spark, sf001, vessel_ids=[vessel], stored_table=path)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(week_start" in plan
    assert [len(r["coordinates"]) for r in stored.collect()] == [
        len(r["coordinates"]) for r in maps.track_geojson(spark, sf001, vessel_ids=[vessel]).collect()
    ]
    box = maps.stored_track_query(spark, sf001, vessel_ids=[vessel], stored_table=path)
    direct = maps.positions_between(spark, sf001, *maps.SUMMER_2024, [vessel], box=maps.GULF_BOX)
    assert _rows(box) == _rows(direct.select(*box.columns))


def test_backfill_from_plain_and_gzip_logs(spark, sf001, tmp_path):
    lines = [r["line"] for r in tables.delta_log_lines(spark, sf001).select("line").collect() if "\n" not in r["line"]]
    half = len(lines) // 2
    (tmp_path / "a.log").write_text("\n".join(lines[:half]), encoding="utf-8")
    (tmp_path / "b.log.gz").write_bytes(gzip.compress("\n".join(lines[half:]).encode()))
    assert _rows(ingest.log_backfill(spark, sf001, log_path=str(tmp_path))) == _rows(ingest.log_backfill(spark, sf001))
