"""Sender-side data work: per-path throttling and packing values into deltas.

On a boat, values are throttled per source and path, thinned by geofences and
sent in batched messages. Here the same steps run over a table of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.timecols import bucket_start, iso_utc_text
from keelson.sources.deltas import VESSELS_PREFIX

# A sender flushes at most this many updates per message.
MAX_UPDATES_PER_MESSAGE = 100


def path_throttle_rows(flat: DataFrame, period_s: int = 1) -> DataFrame:
    """The surviving rows of ``path_throttle`` with their arrival identity.

    Returns ``context, source_ref, path, window_start, ts, value_json,
    received_at, seq, update_idx, value_idx``.
    """
    w = bucket_start("ts", period_s).alias("window_start")
    order = F.struct("ts", "received_at", "seq", "update_idx", "value_idx")
    carried = F.struct("ts", "value_json", "received_at", "seq", "update_idx", "value_idx")
    g = flat.groupBy("context", "source_ref", "path", w).agg(F.max_by(carried, order).alias("_w"))
    return g.select(
        "context", "source_ref", "path", "window_start", "_w.ts", "_w.value_json",
        "_w.received_at", "_w.seq", "_w.update_idx", "_w.value_idx",
    )


def path_throttle(flat: DataFrame, period_s: int = 1) -> DataFrame:
    """At most one value per (vessel, source, path) per period of event time; the last survives.

    "Last" is the greatest ``ts``, then latest arrival ``(received_at, seq)``,
    then later update, then later value. A null source is a group of its own.
    ``flat`` needs ``received_at, seq, update_idx, value_idx, context, ts,
    source_ref, path, value_json``. Values are partially aggregated before
    the shuffle, so a chatty sensor costs one row per period per task.
    """
    r = path_throttle_rows(flat, period_s)
    return r.select("context", "source_ref", "path", "window_start", "ts", "value_json")


def pack_deltas(values: DataFrame, window_s: int = 5, max_updates: int = MAX_UPDATES_PER_MESSAGE) -> DataFrame:
    """Wraps each value as an update and packs them into delta messages.

    Values are grouped per vessel and epoch-aligned ``window_s`` window of
    their time, ordered by ``(ts, source_ref, path, value_json)`` and cut into
    messages of at most ``max_updates`` updates. ``values`` needs ``context,
    ts, source_ref, path, value_json``. Returns ``context, window_start,
    part, n_updates, payload``.
    """
    v = values.select("context", "ts", "source_ref", "path", "value_json", bucket_start("ts", window_s).alias("window_start"))
    g = v.groupBy("context", "window_start").agg(collected_updates().alias("_u"))
    return chunk_messages(g, max_updates)


def collected_updates():
    """The window's values as a sorted array of update structs (an aggregate expression)."""
    return F.sort_array(F.collect_list(F.struct("ts", "source_ref", "path", "value_json")))


def chunk_messages(grouped: DataFrame, max_updates: int = MAX_UPDATES_PER_MESSAGE) -> DataFrame:
    """Cuts each ``(context, window_start, _u)`` row into messages of at most ``max_updates`` updates."""
    n = F.size("_u")
    parts = F.sequence(F.lit(0), F.floor((n - 1) / max_updates).cast("int"))
    g = grouped.select("context", "window_start", "_u", F.posexplode(parts).alias("part", "_p"))
    chunk = F.slice("_u", F.col("_p") * max_updates + 1, max_updates)
    updates = F.transform(
        chunk,
        lambda u: F.struct(
            u["source_ref"].alias("$source"),
            iso_utc_text(u["ts"]).alias("timestamp"),
            F.array(F.struct(u["path"].alias("path"), F.parse_json(u["value_json"]).alias("value"))).alias("values"),
        ),
    )
    payload = F.to_json(F.struct(F.concat(F.lit(VESSELS_PREFIX), F.col("context")).alias("context"), updates.alias("updates")))
    return g.select(
        "context", "window_start", F.col("part").cast("int").alias("part"),
        F.size(chunk).cast("int").alias("n_updates"), payload.alias("payload"),
    )
