"""Log backfill against a brute-force Python version; packing values into deltas round-trips."""

import json
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from keelson.operators import sender as SN
from keelson.plans import ingest, live
from keelson.sources import deltas as DL
from keelson.sources import tables
from tests import brute_force as R
from tests.compare import assert_same_rows

SELF = ingest.BACKFILL_SELF_ID


def brute_force_backfill(lines: pd.DataFrame, import_all: bool):
    rows, n = [], 0
    own = "vessels." + SELF
    for line in lines.line:
        try:
            d = json.loads(line)
        except (ValueError, RecursionError):
            continue
        if not R.valid_delta(d):
            continue
        ctx = d.get("context")
        if ctx is None or ctx in ("self", "vessels.self", own):
            ctx = own
        elif not import_all:
            continue
        n += 1
        for ui, vi, c, ts, src, path, value in R.flat_values(d, ctx):
            t = np.datetime64(int(ts), "ms")
            tp = R.trackpoint(path, value)
            if tp:
                rows.append(("trackpoint", c, t, src, path, tp[0], tp[1], None))
            v = R.reading(path, value)
            if v is not None:
                rows.append(("value", c, t, src, path, None, None, float(np.float32(v))))
    return pd.DataFrame(rows, columns=DL.STORED_COLUMNS), n


@pytest.mark.parametrize("import_all", [False, True])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_log_backfill(spark, data_root, scale, import_all):
    d = os.path.join(data_root, scale)
    lines = pd.read_parquet(os.path.join(d, "delta_log_lines.parquet"))
    exp, n = brute_force_backfill(lines, import_all)
    out = tempfile.mkdtemp(prefix="backfill-")
    result = ingest.import_logs(tables.delta_log_lines(spark, d), SELF, out, import_all)
    assert result.deltas == n
    got = result.rows.toPandas()
    got["value"] = got["value"].astype("float64")
    assert_same_rows(got, exp, rel=1e-6)
    rejects = spark.read.parquet(result.rejects_path)
    assert rejects.count() + n == len(lines)
    assert rejects.filter(F.col("reason").isNull()).count() == 0


def test_read_delta_logs_plain_and_gzip(spark, tmp_path):
    import gzip

    # Made-up log lines: a delta, an NMEA sentence and a blank line.
    text = '{"updates":[{"timestamp":"2024-01-01T00:00:00Z","values":[{"path":"a","value":1}]}]}\n$GPRMC,x\n\n'
    (tmp_path / "a.log").write_text(text)
    with gzip.open(tmp_path / "b.log.gz", "wt") as f:
        f.write(text)
    lines = DL.read_delta_logs(spark, str(tmp_path))
    assert lines.count() == 6
    c = DL.classify_log_lines(lines, SELF)
    assert c.filter(F.col("reject_reason").isNull()).count() == 2


def test_pack_deltas_round_trips(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    flat = live.accepted_flat(tables.delta_messages(spark, d))
    packed = SN.pack_deltas(flat, 5)
    assert packed.filter(F.col("n_updates") > SN.MAX_UPDATES_PER_MESSAGE).count() == 0
    msgs = packed.select(
        F.concat(F.lit("signalk/delta/"), "context").alias("topic"), "payload",
        F.col("window_start").alias("received_at"), F.lit(0).cast("long").alias("seq"),
    )
    assert DL.message_rejects(msgs).count() == 0
    back = DL.flatten_json(DL.accepted_deltas(msgs)).select("context", "ts", "source_ref", "path", "value_json")
    orig = flat.select("context", "ts", "source_ref", "path", "value_json")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_sender_export_thins_and_packs(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    packed = live.sender_export(spark, d)
    n_sent = packed.agg(F.sum("n_updates")).first()[0]
    n_values = live.accepted_flat(tables.delta_messages(spark, d)).count()
    n_path_throttled = live.path_throttle_batch(spark, d).count()
    assert 0 < n_sent <= n_path_throttled < n_values
