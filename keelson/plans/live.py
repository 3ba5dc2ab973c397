"""Jobs over the broker message table: latest positions, fences, sender export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import fences as FN
from keelson.operators import latest as L
from keelson.operators import sender as SN
from keelson.sources import deltas as DL
from keelson.sources import tables


def accepted_flat(messages: DataFrame) -> DataFrame:
    """Flattened values of accepted messages with arrival order and JSON text."""
    d = DL.accepted_deltas(messages)
    f = DL.flatten(d, keep=("seq", "received_at"))
    return f.withColumn("value_json", F.to_json("value"))


def positions_in_arrival(messages: DataFrame) -> DataFrame:
    """Position fixes with numeric coordinates and their arrival order."""
    flat = DL.flatten(DL.accepted_deltas(messages), keep=("seq", "received_at"), paths=(DL.POSITION_PATH,))
    return DL.trackpoints_from_flat(flat, keep=("seq", "received_at", "update_idx", "value_idx"))


def latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reported position of each vessel; the last message to arrive wins even if its fix is older."""
    return L.latest_positions(DL.accepted_deltas(tables.delta_messages(spark, tables_dir)))


def latest_positions_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest position of each vessel by fix time rather than arrival order."""
    flat = DL.flatten(DL.accepted_deltas(tables.delta_messages(spark, tables_dir)), paths=(DL.POSITION_PATH,))
    return L.latest_positions_event_time(flat)


def geofence_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored position marked inside or outside each geofence of its vessel."""
    return FN.geofence_membership(tables.positions(spark, tables_dir), tables.geofences(spark, tables_dir))


def geofence_throttle_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geofence throttling of the whole message table in one batch job."""
    msgs = tables.delta_messages(spark, tables_dir)
    return FN.geofence_throttle(positions_in_arrival(msgs), tables.geofences(spark, tables_dir))


def path_throttle_batch(spark: SparkSession, tables_dir: str, period_s: int = 1) -> DataFrame:
    """At most one value per vessel, source and path per second of event time (the last), over the message table."""
    return SN.path_throttle(accepted_flat(tables.delta_messages(spark, tables_dir)), period_s)


def pack_deltas(spark: SparkSession, tables_dir: str, window_s: int = 5) -> DataFrame:
    """Accepted values re-packed into batched delta messages per vessel and window."""
    return SN.pack_deltas(accepted_flat(tables.delta_messages(spark, tables_dir)), window_s)


def sender_export(spark: SparkSession, tables_dir: str, period_s: int = 1, window_s: int = 5) -> DataFrame:
    """The on-boat send path over a table: path throttle, geofence throttle, then packing.

    Positions that survive the path throttle go through the vessel's fences in
    arrival order; other values pass. The survivors are packed into messages.
    """
    flat = accepted_flat(tables.delta_messages(spark, tables_dir))
    survivors = SN.path_throttle_rows(flat, period_s)
    value = F.parse_json("value_json")
    lat = DL.json_number(value, "$.latitude")
    lng = DL.json_number(value, "$.longitude")
    survivors = survivors.withColumn("lat", lat).withColumn("lng", lng)
    is_fix = F.coalesce((F.col("path") == DL.POSITION_PATH) & F.col("lat").isNotNull() & F.col("lng").isNotNull(), F.lit(False))
    fixes = survivors.filter(is_fix)
    kept = FN.geofence_throttle(fixes, tables.geofences(spark, tables_dir), carry=("source_ref", "path", "value_json"))
    cols = ["context", "ts", "source_ref", "path", "value_json"]
    values = kept.select(*cols).unionByName(survivors.filter(~is_fix).select(*cols))
    return SN.pack_deltas(values, window_s)
