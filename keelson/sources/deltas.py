"""Telemetry messages ("deltas"): validation, vessel context, flattening.

A delta is one JSON message ``{"context": ..., "updates": [{"$source": ...,
"timestamp": ..., "values": [{"path": ..., "value": ...}]}]}``. Payloads are
parsed once into a variant; every later step reads typed fields from it, so a
string ``"3.5"`` is never mistaken for the number ``3.5``.

A payload is a valid delta when it is a JSON object whose ``updates`` is an
array and every update has a ``values`` array and an ISO-8601 timestamp (no
zone means UTC). Invalid input is never fatal: it goes to a rejects frame
with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.timecols import bucket_start, truncate_ms
from keelson.session import spread_narrow_input

# Topic prefix of vessel telemetry; a telemetry topic has exactly one more level.
DELTA_TOPIC_PREFIX = "signalk/delta/"
DELTA_TOPIC_PATTERN = r"^signalk/delta/[^/]+$"
VESSELS_PREFIX = "vessels."
SELF_CONTEXTS = ("self", "vessels.self")
POSITION_PATH = "navigation.position"
# ISO-8601 date-time: date, 'T', time with optional fraction, optional zone.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"
# schema_of_variant names of JSON numbers.
_NUMBER_TYPE_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

REJECT_NOT_JSON = "payload is not JSON"
REJECT_NO_UPDATES = "no updates array"
REJECT_BAD_UPDATE = "update without values array or ISO timestamp"
REJECT_TOPIC_MISMATCH = "context does not match topic"
REJECT_NOT_SELF = "context of another vessel"


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 text to a timestamp; text without a zone is UTC; anything else is null."""
    zoned = F.when(text.rlike(_ZONE_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def is_json_number(v: Column) -> Column:
    """True when a variant holds a JSON number (not a numeric string or boolean)."""
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMBER_TYPE_PATTERN), F.lit(False))


def json_number(v: Column, path: str = "$") -> Column:
    """The number at ``path`` as a double, or null when it is absent or not a number."""
    field = F.try_variant_get(v, path, "variant") if path != "$" else v
    return F.when(is_json_number(field), F.try_variant_get(field, "$", "double"))


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns computed exactly once per row.

    The values pass through a one-row generator, so the optimizer cannot
    inline them into later filters or projections (which would re-parse the
    JSON for every reference) nor push those filters beneath them.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    return df.select(*df.columns, F.inline(packed))


# The explicit schema of a delta. Parsed payloads are cast to it field by
# field: a field of another JSON type becomes null, and values stay variants
# so numbers, strings, objects and nulls keep their JSON type.
DELTA_SCHEMA = (
    "struct<context: string, updates: array<struct<`$source`: string, timestamp: string, "
    "values: array<struct<path: string, value: variant>>>>>"
)


def with_parsed_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``claimed_context``, ``updates`` and ``invalid_reason`` from a JSON payload column.

    ``updates`` is an array of ``struct<ts, source_ref, values: array<struct<path,
    value>>>`` with ``ts`` already parsed to a UTC timestamp; a malformed update
    is a null element. The payload is parsed once and cast to ``DELTA_SCHEMA``.
    """
    parsed = _once(df, _v=F.try_parse_json(F.col(payload)))
    parsed = _once(
        parsed,
        _d=F.try_variant_get("_v", "$", DELTA_SCHEMA),
        _ctx=F.try_variant_get("_v", "$.context", "variant"),
        _null=F.col("_v").isNull() | F.is_variant_null("_v"),
    )
    # A context that is absent or JSON null is missing; one that is not text
    # keeps its JSON spelling, so it can never match a topic.
    claimed = F.when(
        F.col("_ctx").isNotNull() & ~F.is_variant_null("_ctx"),
        F.coalesce(F.col("_d.context"), F.to_json("_ctx")),
    )
    typed = F.transform(
        "_d.updates",
        lambda u: F.when(
            u.isNotNull(),
            F.struct(
                parse_iso_utc(u["timestamp"]).alias("ts"),
                u["$source"].alias("source_ref"),
                u["values"].alias("values"),
            ),
        ),
    )
    parsed = _once(parsed, claimed_context=claimed, updates=typed)
    all_valid = F.forall("updates", lambda u: u.isNotNull() & u["ts"].isNotNull() & u["values"].isNotNull())
    reason = (
        F.when(F.col("_null"), F.lit(REJECT_NOT_JSON))
        .when(F.col("updates").isNull(), F.lit(REJECT_NO_UPDATES))
        .when(~all_valid, F.lit(REJECT_BAD_UPDATE))
    )
    return parsed.withColumn("invalid_reason", reason).drop("_v", "_d", "_ctx", "_null")


def topic_vessel(topic: Column) -> Column:
    """The level after ``signalk/delta/`` of a telemetry topic."""
    return F.regexp_extract(topic, r"^signalk/delta/([^/]+)$", 1)


def resolve_context(claimed: Column, own_id: Column) -> Column:
    """A missing, ``self`` or ``vessels.self`` context becomes ``vessels.<own_id>``."""
    is_self = claimed.isNull() | claimed.isin(*SELF_CONTEXTS)
    return F.when(is_self, F.concat(F.lit(VESSELS_PREFIX), own_id)).otherwise(claimed)


def context_matches_topic(context: Column, topic: Column) -> Column:
    """The topic must be ``signalk/delta/`` plus the context less its first 8 characters."""
    return F.coalesce(
        topic == F.concat(F.lit(DELTA_TOPIC_PREFIX), F.substring(context, 9, 1 << 30)), F.lit(False)
    )


def strip_vessels_prefix(context: Column) -> Column:
    return F.regexp_replace(context, r"^vessels\.", "")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Parses broker messages on telemetry topics and decides which are accepted.

    Rows on other topics (``/stats``, ``/latest/...``, the bare prefix) are
    not telemetry and are left out. The result has every input column plus
    ``claimed_context``, ``context`` (resolved, still with ``vessels.``),
    ``updates`` and ``reject_reason`` (null for accepted rows).
    """
    on_topic = messages.filter(F.col("topic").rlike(DELTA_TOPIC_PATTERN))
    on_topic = spread_narrow_input(on_topic, ("seq",) if "seq" in messages.columns else ())
    parsed = with_parsed_payload(on_topic)
    context = resolve_context(F.col("claimed_context"), topic_vessel(F.col("topic")))
    parsed = parsed.withColumn("context", context)
    reason = F.coalesce(
        F.col("invalid_reason"),
        F.when(~context_matches_topic(F.col("context"), F.col("topic")), F.lit(REJECT_TOPIC_MISMATCH)),
    )
    return parsed.withColumn("reject_reason", reason).drop("invalid_reason")


def accepted_deltas(messages: DataFrame) -> DataFrame:
    """Accepted telemetry messages: ``seq, received_at, topic, context, updates``."""
    c = classify_messages(messages)
    return c.filter(F.col("reject_reason").isNull()).select("seq", "received_at", "topic", "context", "updates")


def message_rejects(messages: DataFrame) -> DataFrame:
    """Telemetry messages that cannot be ingested, with a reason: ``seq, topic, reason``."""
    c = classify_messages(messages)
    return c.filter(F.col("reject_reason").isNotNull()).select(
        "seq", "topic", F.col("reject_reason").alias("reason")
    )


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Accepted messages with their resolved context and update/value counts."""
    d = accepted_deltas(messages)
    n_values = F.aggregate(
        "updates", F.lit(0), lambda acc, u: acc + F.coalesce(F.size(u["values"]), F.lit(0))
    )
    return d.select(
        "seq",
        "received_at",
        "topic",
        "context",
        F.size("updates").alias("n_updates"),
        n_values.cast("int").alias("n_values"),
    )


def delta_counts(deltas: DataFrame, period_s: int = 60) -> DataFrame:
    """Accepted messages (not values) per vessel per epoch-aligned period of arrival.

    The batch form of the per-vessel statistics records: ``topic`` is the
    vessel's ``/stats`` topic, ``deltas`` the count.
    """
    g = deltas.groupBy("context", bucket_start("received_at", period_s).alias("window_start")).agg(
        F.count(F.lit(1)).alias("deltas")
    )
    return g.select(
        F.concat(F.lit(DELTA_TOPIC_PREFIX), strip_vessels_prefix(F.col("context")), F.lit("/stats")).alias("topic"),
        "window_start", "deltas", F.lit(period_s * 1000).alias("period_length"),
    )


def spoofed_messages(messages: DataFrame) -> DataFrame:
    """Well-formed telemetry whose claimed vessel does not match its topic."""
    c = classify_messages(messages)
    return c.filter(F.col("reject_reason") == REJECT_TOPIC_MISMATCH).select(
        "seq", "topic", "claimed_context"
    )


def flatten(deltas: DataFrame, keep: tuple[str, ...] = ("seq",), paths: tuple[str, ...] | None = None) -> DataFrame:
    """One row per value of every update: the inverse of packing values into deltas.

    Keeps the update and value positions for tie-breaks. ``value`` stays a
    variant; ``context`` loses its ``vessels.`` prefix; ``ts`` is cut to ms.
    With ``paths``, only values on those paths are exploded (their positions
    are still those in the original arrays), which saves the row explosion for
    jobs that need positions only.
    """
    u = deltas.select(*keep, "context", F.posexplode("updates").alias("update_idx", "u"))
    indexed = F.transform(F.col("u.values"), lambda v, i: F.struct(i.alias("i"), v.alias("v")))
    if paths is not None:
        indexed = F.filter(indexed, lambda x: x["v"]["path"].isin(*paths))
    v = u.select(
        *keep,
        "context",
        "update_idx",
        F.col("u.ts").alias("ts"),
        F.col("u.source_ref").alias("source_ref"),
        F.explode(indexed).alias("_x"),
    )
    return v.select(
        *keep,
        F.col("update_idx").cast("int").alias("update_idx"),
        F.col("_x.i").cast("int").alias("value_idx"),
        strip_vessels_prefix(F.col("context")).alias("context"),
        truncate_ms("ts").alias("ts"),
        "source_ref",
        F.col("_x.v.path").alias("path"),
        F.col("_x.v.value").alias("value"),
    )


def flatten_json(deltas: DataFrame) -> DataFrame:
    """``flatten`` with the value rendered as compact JSON text."""
    f = flatten(deltas)
    return f.select(
        "seq", "update_idx", "value_idx", "context", "ts", "source_ref", "path",
        F.to_json("value").alias("value_json"),
    )


def trackpoints_from_flat(flat: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Position fixes: ``navigation.position`` values with numeric, non-null coordinates."""
    lat = json_number(F.col("value"), "$.latitude")
    lng = json_number(F.col("value"), "$.longitude")
    p = flat.filter(F.col("path") == POSITION_PATH).select(
        *keep, "context", "ts", "source_ref", lat.alias("lat"), lng.alias("lng")
    )
    return p.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())


def values_from_flat(flat: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Numeric readings: values on other paths that are JSON numbers, as float."""
    v = flat.filter((F.col("path") != POSITION_PATH) & is_json_number(F.col("value")))
    return v.select(
        *keep, "context", "ts", "source_ref", "path",
        F.try_variant_get("value", "$", "double").cast("float").alias("value"),
    )


def extract_trackpoints(messages: DataFrame) -> DataFrame:
    return trackpoints_from_flat(flatten(accepted_deltas(messages), paths=(POSITION_PATH,)))


def extract_values(messages: DataFrame) -> DataFrame:
    return values_from_flat(flatten(accepted_deltas(messages)))


def typed_rows(classified: DataFrame, keep: tuple[str, ...] = (), key: tuple[str, ...] = ()) -> DataFrame:
    """Everything worth storing from classified messages or log lines, parsed and exploded once.

    ``target`` tells what a row is: 'trackpoint' or 'value' of an accepted
    delta, or 'message', one row for every input row, with its ``reason`` if it
    was rejected and the ``keep`` columns, which are null in other rows. The
    ``key`` columns are in all rows.
    """
    entry = "struct<ts: timestamp, source_ref: string, path: string, value: variant>"
    entries = F.flatten(F.transform("updates", lambda u: F.transform(u["values"], lambda v: F.struct(
        u["ts"].alias("ts"), u["source_ref"].alias("source_ref"), v["path"].alias("path"), v["value"].alias("value")))))
    rejected = F.col("reject_reason").isNotNull()
    message = F.array(F.lit(None).cast(entry))
    x = classified.select(
        *key, *keep, F.col("context").alias("_context"), F.col("reject_reason").alias("reason"),
        F.explode(F.when(rejected, message).otherwise(F.concat(message, entries))).alias("_e"),
    )
    x = _once(
        x, lat=json_number(F.col("_e.value"), "$.latitude"), lng=json_number(F.col("_e.value"), "$.longitude"),
        _number=json_number(F.col("_e.value")),
    )
    is_position, is_message = F.col("_e.path") == POSITION_PATH, F.col("_e").isNull()
    target = (
        F.when(is_message, F.lit("message"))
        .when(is_position & F.col("lat").isNotNull() & F.col("lng").isNotNull(), F.lit("trackpoint"))
        .when(~is_position & F.col("_number").isNotNull(), F.lit("value"))
    )
    fix = F.col("target") == "trackpoint"
    return x.withColumn("target", target).filter("target is not null").select(
        "target", F.when(~is_message, strip_vessels_prefix(F.col("_context"))).alias("context"),
        truncate_ms("_e.ts").alias("ts"), "_e.source_ref", "_e.path",
        F.when(fix, F.col("lat")).alias("lat"), F.when(fix, F.col("lng")).alias("lng"),
        F.when(F.col("target") == "value", F.col("_number")).cast("float").alias("value"),
        "reason", *(F.when(is_message, F.col(c)).alias(c) for c in keep), *key,
    )


STORED_COLUMNS = ["target", "context", "ts", "source_ref", "path", "lat", "lng", "value"]


def stored_rows(classified: DataFrame) -> DataFrame:
    """The trackpoints and values of classified messages or log lines, tagged by ``target``."""
    return typed_rows(classified).filter("target <> 'message'").select(*STORED_COLUMNS)


# ---------------------------------------------------------------- log files


def read_delta_logs(spark, path: str) -> DataFrame:
    """Reads log files with one message per line (plain or gzip, by extension).

    Returns ``log_file, line``; ``path`` may be a file, folder or glob.
    """
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("log_file"), F.col("value").alias("line"))


def classify_log_lines(lines: DataFrame, self_id: str, import_all: bool = False, line: str = "line") -> DataFrame:
    """Parses logged deltas and assigns the logging vessel's own id.

    A missing, ``self``, ``vessels.self`` or ``vessels.<self_id>`` context
    becomes ``vessels.<self_id>``. Other vessels' deltas (such as received AIS
    targets) are kept only with ``import_all``. Adds ``context``, ``updates``
    and ``reject_reason``.
    """
    keys = ("log_file", "line_no") if "line_no" in lines.columns else ()
    parsed = with_parsed_payload(spread_narrow_input(lines, keys), line)
    own = f"{VESSELS_PREFIX}{self_id}"
    claimed = F.col("claimed_context")
    is_own = claimed.isNull() | claimed.isin(*SELF_CONTEXTS, own)
    context = F.when(is_own, F.lit(own)).otherwise(claimed)
    reason = F.coalesce(
        F.col("invalid_reason"),
        F.when(~is_own & F.lit(not import_all), F.lit(REJECT_NOT_SELF)),
    )
    return parsed.withColumn("context", context).withColumn("reject_reason", reason).drop("invalid_reason")
