"""Streaming jobs equal their batch definitions across micro-batches and a restart."""

import json
import os
import tempfile

import pandas as pd
import pytest

from pyspark.sql import functions as F

from keelson.plans import ingest, live
from keelson.sources import commits
from keelson.sources import deltas as DL
from keelson.sources import tables
from keelson.streaming import jobs as J
from keelson.streaming import keyed_sink
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def landing(data_root):
    """The sf0.01 messages split into three landed files, in arrival (file) order."""
    src = pd.read_parquet(os.path.join(data_root, "sf0.01", "delta_messages.parquet"))
    root = tempfile.mkdtemp(prefix="landing-")
    parts = [src.iloc[k * len(src) // 3:(k + 1) * len(src) // 3] for k in range(3)]
    return root, parts


def _land(root, parts, upto):
    for k in range(upto):
        path = os.path.join(root, f"delta_messages-{k}.parquet")
        if not os.path.exists(path):
            parts[k].to_parquet(path, index=False)


def test_live_ingest_survives_restart(spark, data_root, landing):
    root, parts = landing
    out = tempfile.mkdtemp(prefix="ingest-")
    _land(root, parts, 2)
    J.run_live_ingest(J.message_stream(spark, root), out)
    _land(root, parts, 3)
    J.run_live_ingest(J.message_stream(spark, root), out)
    got = ingest.ingested_rows(spark, os.path.join(out, "trackpoints"), os.path.join(out, "values")).toPandas()
    msgs = tables.delta_messages(spark, os.path.join(data_root, "sf0.01"))
    exp = DL.stored_rows(DL.classify_messages(msgs)).toPandas()
    assert_same_rows(got, exp, columns=["target", "context", "ts", "source_ref", "path", "lat", "lng"])
    rejects = J.ingest_rejects(spark, out).select("seq", "topic").toPandas()
    assert_same_rows(rejects, DL.message_rejects(msgs).select("seq", "topic").toPandas())


def test_counts_and_latest_survive_restart(spark, data_root, landing):
    root, parts = landing
    out = tempfile.mkdtemp(prefix="stats-")
    _land(root, parts, 2)
    J.run_all([J.start_delta_counts(J.message_stream(spark, root), out), J.start_latest_positions(J.message_stream(spark, root), out)])
    _land(root, parts, 3)
    J.run_all([J.start_delta_counts(J.message_stream(spark, root), out), J.start_latest_positions(J.message_stream(spark, root), out)])
    counts = J.read_delta_counts(spark, out).toPandas()
    sf = os.path.join(data_root, "sf0.01")
    acc = DL.parsed_messages(tables.delta_messages(spark, sf)).toPandas()
    acc["window_start"] = acc.received_at.dt.floor("60s")
    acc["topic"] = "signalk/delta/" + acc.context.str.replace(r"^vessels\.", "", regex=True) + "/stats"
    exp = acc.groupby(["topic", "window_start"]).size().rename("deltas").reset_index()
    assert_same_rows(counts, exp, columns=["topic", "window_start", "deltas"])
    assert (counts.period_length == 60000).all()
    latest = J.read_latest_positions(spark, out).toPandas()
    batch = live.latest_positions(spark, sf).toPandas()
    batch["topic"] = "signalk/delta/" + batch.context + "/latest/navigation/position"
    assert_same_rows(latest, batch, columns=["topic", "seq", "ts", "source_ref", "lat", "lng"])


def test_fence_and_path_throttle_streams_equal_batch(spark, data_root, landing):
    root, parts = landing
    _land(root, parts, 3)
    sf = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="throttle-")
    fences = tables.geofences(spark, sf)
    J.run_all([J.start_geofence_throttle(J.message_stream(spark, root, J.ALL_FILES), fences, out),
            J.start_path_throttle(J.message_stream(spark, root), out)])
    got = J.read_geofence_throttle(spark, out).toPandas()
    assert_same_rows(got, live.geofence_throttle_batch(spark, sf).toPandas())
    pt = J.read_path_throttle(spark, out).toPandas()
    assert_same_rows(pt, live.path_throttle_batch(spark, sf).toPandas())


def test_every_value_is_sent_once(spark, data_root, landing):
    """Values of one batch go out with it, the newest too; together they are those of the messages."""
    root, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="pack-")
    columns = ["context", "ts", "source_ref", "path", "value_json"]
    for upto in (1, 2, 3):
        _land(root, landing[1], upto)
        J.run_all([J.start_pack_deltas(J.message_stream(spark, root), out)])
        sent = J.read_packed(spark, out)
        topic = F.concat(F.lit("signalk/delta/"), "context").alias("topic")
        as_messages = sent.select(topic, "payload", F.col("window_start").alias("received_at"), F.lit(0).cast("long").alias("seq"))
        got = live.accepted_flat(as_messages).select(*columns)
        exp = live.accepted_flat(spark.read.parquet(root)).select(*columns)
        assert got.exceptAll(exp).isEmpty() and exp.exceptAll(got).isEmpty()
    assert sent.where("n_updates > 100").isEmpty()


def test_batch_delta_counts_match_stream_definition(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    counts = DL.delta_counts(DL.accepted_deltas(tables.delta_messages(spark, sf))).toPandas()
    streamed = J.delta_counts_stream(spark, sf).toPandas()
    assert_same_rows(counts, streamed)


def _message(seq: int, arrived: str, measured: str, context: str = "urn:mrn:imo:mmsi:230000001") -> dict:
    """A position message made up for the tests."""
    value = {"path": "navigation.position", "value": {"latitude": 60.0, "longitude": 20.0 + seq}}
    delta = {"context": f"vessels.{context}", "updates": [{"$source": "gps.1", "timestamp": measured, "values": [value]}]}
    return {"topic": f"signalk/delta/{context}", "payload": json.dumps(delta), "received_at": pd.Timestamp(arrived), "seq": seq}


def _land_messages(root: str, name: str, *messages: dict) -> None:
    frame = pd.DataFrame(messages).astype({"received_at": "datetime64[us]"})
    frame.to_parquet(os.path.join(root, f"delta_messages-{name}.parquet"), index=False)


def test_a_wrong_clock_and_late_files_drop_nothing(spark):
    root, out = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="late-out-")
    landed = [
        _message(3, "2024-06-01 12:00:00", "2043-01-01T00:00:00Z"),
        _message(2, "2024-06-01 10:00:00", "2024-06-01T10:00:00Z"),
        _message(1, "2024-05-20 10:00:00", "2024-05-20T10:00:00Z"),
    ]
    for number, message in enumerate(landed):
        _land_messages(root, str(number), message)
        J.run_all([J.start_delta_counts(J.message_stream(spark, root), out), J.start_path_throttle(J.message_stream(spark, root), out)])
    assert [r.deltas for r in J.read_delta_counts(spark, out).collect()] == [1, 1, 1]
    assert J.read_path_throttle(spark, out).count() == 3


def test_streams_read_folders_of_part_files_and_empty_landings(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    parts, nothing = tempfile.mkdtemp(prefix="parts-"), tempfile.mkdtemp(prefix="nothing-")
    tables.delta_messages(spark, source).repartition(4).write.parquet(os.path.join(parts, "delta_messages.parquet"))
    tables.delta_messages(spark, source).limit(0).write.parquet(os.path.join(nothing, "delta_messages.parquet"))
    for root in (parts, nothing):
        tables.geofences(spark, source).write.parquet(os.path.join(root, "geofences.parquet"))
    for job in (J.live_ingest, J.delta_counts_stream, J.latest_position_stream, J.path_throttle_stream, J.geofence_throttle_stream):
        assert job(spark, parts).count() == job(spark, source).count() > 0
        assert job(spark, nothing).count() == 0


def test_fences_may_change_between_restarts(spark):
    root, out = tempfile.mkdtemp(prefix="fences-"), tempfile.mkdtemp(prefix="fences-out-")
    context = "urn:mrn:imo:mmsi:230000001"
    schema = "context string, fence_order int, lat double, lng double, radius_m double, inside_ms long, outside_ms long"
    far = lambda order, pause: (context, order, 0.0, 0.0, 1.0, 0, pause)
    kept = []
    for minute, fences in enumerate([[far(1, 90_000)], [far(0, 0), far(1, 90_000)], [far(1, 90_000)], [far(2, 0)]]):
        _land_messages(root, str(minute), _message(minute, f"2024-06-01 12:0{minute}:00", f"2024-06-01T12:0{minute}:00Z"))
        J.run_all([J.start_geofence_throttle(J.message_stream(spark, root), spark.createDataFrame(fences, schema), out)])
        kept.append(J.read_geofence_throttle(spark, out).count())
    assert kept == [1, 1, 2, 3]


def test_fence_throttle_keeps_arrival_order_over_many_files(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    root = tempfile.mkdtemp(prefix="shuffled-")
    tables.delta_messages(spark, source).orderBy(F.xxhash64("seq")).repartition(24).write.parquet(os.path.join(root, "delta_messages.parquet"))
    tables.geofences(spark, source).write.parquet(os.path.join(root, "geofences.parquet"))
    assert_same_rows(J.geofence_throttle_stream(spark, root).toPandas(), live.geofence_throttle_batch(spark, source).toPandas())


def test_fence_times_survive_batches_and_replays(spark, data_root, landing):
    """Each landing is a batch of its own; a batch that runs again changes nothing."""
    root, parts = tempfile.mkdtemp(prefix="landing-"), landing[1]
    sf, out = os.path.join(data_root, "sf0.01"), tempfile.mkdtemp(prefix="throttle-")
    for upto in (1, 2, 3):
        _land(root, parts, upto)
        J.run_all([J.start_geofence_throttle(J.message_stream(spark, root), tables.geofences(spark, sf), out)])
    assert_same_rows(J.read_geofence_throttle(spark, out).toPandas(), live.geofence_throttle_batch(spark, sf).toPandas())


def test_merged_results_stay_small_and_equal(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_sink, "MERGE_EVERY", 3)
    path, schema = str(tmp_path), "k string, v int"
    write = keyed_sink.writer(path, schema, keyed_sink.latest(["k"]))
    for batch in range(8):
        for _ in range(2):  # the second time is a replay
            write(spark.createDataFrame([("same", batch), (f"of {batch}", batch)], schema), batch)
    rows = {r.k: r.v for r in keyed_sink.read_merged(spark, path, schema, keyed_sink.latest(["k"])).collect()}
    assert rows == {"same": 7} | {f"of {b}": b for b in range(8)}
    assert len(commits.last_commit(spark, path)[1]) == 3  # the merged rows, and two batches since
