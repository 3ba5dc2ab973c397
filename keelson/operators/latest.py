"""Latest reported position of each vessel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.sources.deltas import POSITION_PATH, flatten, json_number

LATEST_COLUMNS = ["context", "seq", "ts", "source_ref", "lat", "lng"]


def position_values(flat: DataFrame) -> DataFrame:
    """Every ``navigation.position`` value with its coordinates (null when missing or not numbers)."""
    return flat.filter(F.col("path") == POSITION_PATH).select(
        *[c for c in ("received_at",) if c in flat.columns],
        "context", "seq", "update_idx", "value_idx", "ts", "source_ref",
        json_number(F.col("value"), "$.latitude").alias("lat"), json_number(F.col("value"), "$.longitude").alias("lng"),
    )


def arrival_order():
    """Last message to arrive wins; within it the newest update (later index on ties), first value."""
    return F.struct("received_at", "seq", "ts", "update_idx", (-F.col("value_idx")).alias("neg_value_idx"))


def latest_by(positions: DataFrame, order) -> DataFrame:
    g = positions.groupBy("context").agg(F.max_by(F.struct("seq", "ts", "source_ref", "lat", "lng"), order).alias("_w"))
    return g.select("context", "_w.seq", "_w.ts", "_w.source_ref", "_w.lat", "_w.lng")


def latest_positions(deltas: DataFrame) -> DataFrame:
    """Per vessel, the position of the last message to arrive, by (received_at, seq), even if older.

    Within that message, the newest update holding a position (later index on
    ties) and its first position value. Messages sharing a ``seq`` are copies,
    so one lexicographic ``max_by`` per vessel decides both levels; it is
    partially aggregated before the shuffle. Null coordinates are kept.
    """
    flat = flatten(deltas, keep=("seq", "received_at"), paths=(POSITION_PATH,))
    return latest_by(position_values(flat), arrival_order())


def latest_positions_event_time(flat: DataFrame) -> DataFrame:
    """Per vessel, the position value with the greatest fix time.

    Ties go to the greater seq, then the later update, then the earlier value.
    ``flat`` is the output of ``flatten``.
    """
    order = F.struct("ts", "seq", "update_idx", (-F.col("value_idx")).alias("neg_value_idx"))
    return latest_by(position_values(flat), order)
