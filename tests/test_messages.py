"""Message parsing, flattening and extraction against a row-by-row brute-force Python version."""

import json
import os

import numpy as np
import pandas as pd
import pytest

from keelson.plans import ingest, live
from keelson.sources import deltas as DL
from tests import brute_force as R
from tests.compare import assert_same_rows


def _messages(tables_dir):
    return pd.read_parquet(os.path.join(tables_dir, "delta_messages.parquet"))


def _ts(ms):
    return np.datetime64(int(ms), "ms").astype("datetime64[us]")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_accept_reject_and_counts(spark, tables_dir):
    msgs = _messages(tables_dir)
    acc, rej, spoof = [], [], []
    for r in msgs.itertuples():
        c = R.classify(r.topic, r.payload)
        if c is None:
            continue
        ok, d, ctx = c
        if ok:
            acc.append((r.seq, r.topic, ctx, len(d["updates"]), sum(len(u["values"]) for u in d["updates"])))
        else:
            rej.append((r.seq, r.topic))
            if d is not None:
                spoof.append((r.seq, r.topic, d.get("context")))
    got = ingest.parse_messages(spark, tables_dir).toPandas()
    assert_same_rows(got, pd.DataFrame(acc, columns=["seq", "topic", "context", "n_updates", "n_values"]))
    got_rej = ingest.message_rejects(spark, tables_dir).toPandas()
    assert_same_rows(got_rej, pd.DataFrame(rej, columns=["seq", "topic"]))
    got_spoof = ingest.spoofed_messages(spark, tables_dir).toPandas()
    assert_same_rows(got_spoof, pd.DataFrame(spoof, columns=["seq", "topic", "claimed_context"]))


def test_extracted_trackpoints_and_values(spark, tables_dir):
    msgs = _messages(tables_dir)
    tps, vals = [], []
    for r in msgs.itertuples():
        c = R.classify(r.topic, r.payload)
        if not c or not c[0]:
            continue
        for ui, vi, ctx, ts, src, path, value in R.flat_values(c[1], c[2]):
            tp = R.trackpoint(path, value)
            if tp:
                tps.append((ctx, _ts(ts), src, tp[0], tp[1]))
            v = R.reading(path, value)
            if v is not None:
                vals.append((ctx, _ts(ts), src, path, float(np.float32(v))))
    got = ingest.extract_trackpoints(spark, tables_dir).toPandas()
    assert_same_rows(got, pd.DataFrame(tps, columns=["context", "ts", "source_ref", "lat", "lng"]))
    got_v = ingest.extract_values(spark, tables_dir).toPandas()
    got_v["value"] = got_v["value"].astype("float64")
    assert_same_rows(got_v, pd.DataFrame(vals, columns=["context", "ts", "source_ref", "path", "value"]), rel=1e-6)


def test_latest_positions_both_orders(spark, tables_dir):
    msgs = _messages(tables_dir)
    by_arrival, by_event = {}, {}
    for r in msgs.itertuples():
        c = R.classify(r.topic, r.payload)
        if not c or not c[0]:
            continue
        best = None
        for ui, vi, ctx, ts, src, path, value in R.flat_values(c[1], c[2]):
            if path != R.POSITION:
                continue
            lat = float(value["latitude"]) if isinstance(value, dict) and R.is_number(value.get("latitude")) else None
            lng = float(value["longitude"]) if isinstance(value, dict) and R.is_number(value.get("longitude")) else None
            row = (ctx, r.seq, _ts(ts), src, lat, lng)
            ek = (ts, r.seq, ui, -vi)
            if ctx not in by_event or ek > by_event[ctx][0]:
                by_event[ctx] = (ek, row)
            mk = (ts, ui, -vi)
            if best is None or mk > best[0]:
                best = (mk, row)
        if best is not None:
            ak = (r.received_at, r.seq)
            ctx = best[1][0]
            if ctx not in by_arrival or ak > by_arrival[ctx][0]:
                by_arrival[ctx] = (ak, best[1])
    cols = ["context", "seq", "ts", "source_ref", "lat", "lng"]
    assert_same_rows(live.latest_positions(spark, tables_dir).toPandas(), pd.DataFrame([v[1] for v in by_arrival.values()], columns=cols))
    assert_same_rows(live.latest_positions_event_time(spark, tables_dir).toPandas(), pd.DataFrame([v[1] for v in by_event.values()], columns=cols))


def test_daily_ingest_health(spark, tables_dir):
    msgs = _messages(tables_dir)
    counts = {}
    for r in msgs.itertuples():
        c = R.classify(r.topic, r.payload)
        if c is None:
            continue
        day = pd.Timestamp(r.received_at).tz_convert("UTC").date() if pd.Timestamp(r.received_at).tzinfo else pd.Timestamp(r.received_at).date()
        a, j = counts.get(day, (0, 0))
        counts[day] = (a + 1, j) if c[0] else (a, j + 1)
    exp = pd.DataFrame([(d, a, j) for d, (a, j) in counts.items()], columns=["day", "n_accepted", "n_rejected"])
    got = ingest.daily_ingest_health(spark, tables_dir).toPandas()
    assert_same_rows(got, exp)


# Made-up payloads for the test: odd values, broken JSON and spoofed contexts.
EDGE_PAYLOADS = [
    ("signalk/delta/urn:mrn:imo:mmsi:230000001",
     '{"updates":[{"$source":"a.1","timestamp":"2024-01-01T00:00:00.250Z","values":['
     '{"path":"a","value":"3.5"},{"path":"b","value":true},{"path":"c","value":null},'
     '{"path":"d","value":{}},{"path":"e","value":11},{"path":"navigation.position","value":{"longitude":24.5,"latitude":null}},'
     '{"path":"navigation.position","value":{"longitude":24.5,"latitude":60}}]}]}'),
    ("signalk/delta/urn:mrn:imo:mmsi:230000001", '{"context":"urn:mrn:imo:mmsi:230000001","updates":[]}'),
    ("signalk/delta/urn:mrn:imo:mmsi:230000001", '{"context":"vessels.self","updates":[{"timestamp":"2024-01-01T03:00:00+03:00","values":[]}]}'),
    ("signalk/delta/urn:mrn:imo:mmsi:230000001", '{"updates":[{"timestamp":"2024-02-30T00:00:00Z","values":[]}]}'),
    ("signalk/delta/urn:mrn:imo:mmsi:230000001", '{"updates":[{"timestamp":"2024-01-01T00:00:00","values":[]}]}'),
    ("signalk/delta/urn:mrn:imo:mmsi:230000001", '{"updates": [{"timestamp": "2024-01-01T00:00:00Z", "values": [{"path": "x", "val'),
    ("signalk/delta/urn:mrn:imo:mmsi:230000001", '{"context":{"id":1},"updates":[]}'),
    ("signalk/delta/urn:mrn:imo:mmsi:230000001", '{"context":null,"updates":[]}'),
    ("signalk/delta/urn:mrn:imo:mmsi:230000001/stats", '{"deltas": 3}'),
    ("signalk/delta", '{"updates":[]}'),
]


def test_edge_payloads(spark):
    df = spark.createDataFrame(
        [(t, p, pd.Timestamp("2024-01-01", tz="UTC").to_pydatetime(), i) for i, (t, p) in enumerate(EDGE_PAYLOADS)],
        "topic string, payload string, received_at timestamp, seq bigint",
    )
    c = {r.seq: r.reject_reason for r in DL.classify_messages(df).select("seq", "reject_reason").collect()}
    assert c == {
        0: None, 1: DL.REJECT_TOPIC_MISMATCH, 2: None, 3: DL.REJECT_BAD_UPDATE, 4: None, 5: DL.REJECT_NOT_JSON,
        6: DL.REJECT_TOPIC_MISMATCH, 7: None,
    }
    tps = DL.extract_trackpoints(df).collect()
    assert [(r.lat, r.lng) for r in tps] == [(60.0, 24.5)]
    vals = sorted((r.path, r.value) for r in DL.extract_values(df).collect())
    assert vals == [("e", 11.0)]
    flat = {(r.path, r.value_json) for r in DL.flatten_json(DL.accepted_deltas(df)).collect()}
    assert ("a", '"3.5"') in flat and ("c", "null") in flat and ("b", "true") in flat


def _flat_brute_force(msgs):
    out = []
    for r in msgs.itertuples():
        c = R.classify(r.topic, r.payload)
        if not c or not c[0]:
            continue
        for ui, vi, ctx, ts, src, path, value in R.flat_values(c[1], c[2]):
            out.append((r.seq, r.received_at, ui, vi, ctx, ts, src, path, value))
    return out


def test_flatten_deltas_values_and_positions(spark, tables_dir):
    msgs = _messages(tables_dir)
    exp = _flat_brute_force(msgs)
    got = ingest.flatten_deltas(spark, tables_dir).toPandas()
    assert len(got) == len(exp)
    got_rows = sorted(
        ((r.seq, r.update_idx, r.value_idx, r.context, r.ts, r.source_ref, r.path, r.value_json) for r in got.itertuples()),
        key=lambda t: (t[0], t[1], t[2], t[4]),
    )
    exp_rows = sorted(
        ((s, ui, vi, ctx, _ts(ts), src, path, value) for s, _, ui, vi, ctx, ts, src, path, value in exp),
        key=lambda t: (t[0], t[1], t[2], t[4]),
    )
    for g, e in zip(got_rows, exp_rows):
        assert g[:4] == e[:4] and np.datetime64(g[4], "us") == e[4] and g[5] == e[5] and g[6] == e[6]
        # An absent value has no JSON text; JSON null is the text 'null'.
        assert (g[7] is None and e[7] is None) or json.loads(g[7]) == e[7]


def test_path_throttle_keeps_the_last_value_per_second(spark, tables_dir):
    msgs = _messages(tables_dir)
    best = {}
    for seq, rec, ui, vi, ctx, ts, src, path, value in _flat_brute_force(msgs):
        k = (ctx, src, path, ts // 1000)
        order = (ts, pd.Timestamp(rec), seq, ui, vi)
        if k not in best or order > best[k][0]:
            best[k] = (order, value)
    got = live.path_throttle_batch(spark, tables_dir).toPandas()
    assert len(got) == len(best)
    for r in got.itertuples():
        sec = int(pd.Timestamp(r.window_start).timestamp()) if pd.Timestamp(r.window_start).tzinfo else int(pd.Timestamp(r.window_start).tz_localize("UTC").timestamp())
        src = None if r.source_ref is None or (isinstance(r.source_ref, float) and np.isnan(r.source_ref)) else r.source_ref
        order, value = best[(r.context, src, r.path, sec)]
        assert _ts(order[0]) == np.datetime64(r.ts, "us")
        assert json.loads(r.value_json) == value


def test_reject_reasons_daily_counts_every_reject(spark, tables_dir):
    got = ingest.reject_reasons_daily(spark, tables_dir).toPandas()
    assert got.n_messages.sum() == ingest.message_rejects(spark, tables_dir).count()
    assert set(got.reason) <= {DL.REJECT_NOT_JSON, DL.REJECT_NO_UPDATES, DL.REJECT_BAD_UPDATE, DL.REJECT_TOPIC_MISMATCH}
