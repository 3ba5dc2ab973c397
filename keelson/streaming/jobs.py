"""Structured Streaming jobs over the broker message stream.

Messages land as Parquet files; each job reads them as a file stream with an
explicit schema, keeps its progress in a checkpoint folder and can be stopped
and restarted without losing or repeating output. Jobs run until the input
present at start is processed (``availableNow``) unless a trigger is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.functions.timecols import utc_day
from keelson.operators.fences import FENCE_STATE_SCHEMA, FENCE_TIMES, THROTTLED_COLUMNS, geofence_throttle
from keelson.operators import sender as SN
from keelson.operators.latest import arrival_order, position_values
from keelson.plans.ingest import ingested_rows
from keelson.plans.live import accepted_flat, positions_in_arrival
from keelson.session import join_path, work_dir
from keelson.sources import deltas as DL
from keelson.sources import tables
from keelson.sources.commits import EVERYTHING, add_batch, read_rows
from keelson.sources.writers import trackpoint_layout, value_layout
from keelson.streaming import keyed_sink

STATS_PERIOD_MS = 60_000
ALL_FILES = 2**31 - 1
# Lateness reported for message counts. Counts and path throttle summarise each
# micro-batch by itself and merge the summaries when read, so they hold no
# state and a watermark, or a single wrong clock that moves it, drops nothing.
ARRIVAL_WATERMARK = "10 minutes"
# Event-time lateness reported for the path throttle; telemetry may arrive up to three days after it was measured.
EVENT_WATERMARK = "4 days"


def run_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def with_trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


def message_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int = 16, balance: bool = False
) -> DataFrame:
    """Landed broker messages as a file stream.

    With ``balance`` each micro-batch is spread evenly over the cores before
    the CPU-heavy JSON parsing, so a trigger that picks up a few large files
    (or one) does not parse in a single task. That moves every payload between
    tasks, so leave it off when triggers read many evenly sized files.
    """
    stream = tables.stream_table(spark, source_dir, "delta_messages", max_files_per_trigger)
    return stream.repartition(spark.sparkContext.defaultParallelism) if balance else stream


# ------------------------------------------------------------------ ingest

REJECT_COLUMNS = ["seq", "topic", "received_at", "payload", "reason"]
TYPED_SCHEMA = (
    "target string, context string, ts timestamp, source_ref string, path string, lat double, lng double, "
    "value float, reason string"
)
STAGED_SCHEMA = f"{TYPED_SCHEMA}, seq bigint, topic string, received_at timestamp, payload string"
REJECTS_SCHEMA = "seq bigint, topic string, received_at timestamp, payload string, reason string, day date"


def file_sink(df: DataFrame, out_dir: str, name: str, once: bool = True, partition: str | None = None) -> StreamingQuery:
    """Streams ``df`` to the table ``<out_dir>/<name>``, every row once, with a checkpoint beside it."""
    w = df.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", join_path(out_dir, "_checkpoints", name)
    )
    return with_trigger(w.partitionBy(partition) if partition else w, once).start(join_path(out_dir, name))


def start_parse_stage(messages: DataFrame, out_dir: str, once: bool = True) -> StreamingQuery:
    """Parses each message once into typed rows: trackpoints, values, and rejected messages with reason and payload."""
    rows = DL.typed_rows(DL.classify_messages(messages), keep=("seq", "topic", "received_at", "payload"))
    return file_sink(rows.filter("target <> 'message' or reason is not null"), out_dir, "staged", once, "target")


def start_position_loads(staged: DataFrame, out_dir: str, once: bool = True) -> list[StreamingQuery]:
    """Streams typed rows into the trackpoint (by week) and value (by day) tables."""
    return [
        file_sink(trackpoint_layout(staged.filter("target = 'trackpoint'")), out_dir, "trackpoints", once, "week_start"),
        file_sink(value_layout(staged.filter("target = 'value'")), out_dir, "values", once, "day"),
    ]


def start_table_loads(spark: SparkSession, out_dir: str, once: bool = True) -> list[StreamingQuery]:
    """Streams the staged rows into the trackpoint, value and rejects (by arrival day) tables.

    They read the stage's committed files through its sink log, so they see
    each parsed batch exactly once; each has its own checkpoint and file sink.
    """
    staged = spark.readStream.schema(STAGED_SCHEMA).option("maxFileAge", tables.ANY_AGE).parquet(join_path(out_dir, "staged"))
    rejects = staged.filter("target = 'message'").select(*REJECT_COLUMNS, utc_day("received_at").alias("day"))
    return [*start_position_loads(staged, out_dir, once), file_sink(rejects, out_dir, "rejects", once, "day")]


def run_live_ingest(messages: DataFrame, out_dir: str, once: bool = True) -> list[StreamingQuery]:
    """The ingest: parse once, then load trackpoints, values and rejects into tables of their own.

    There is no watermark: late telemetry is written like any other. With
    ``once`` the stage drains the input present at start before the loads run;
    otherwise all run continuously.
    """
    stage = start_parse_stage(messages, out_dir, once)
    if once:
        stage.awaitTermination()
        loads = start_table_loads(messages.sparkSession, out_dir, once)
        run_all(loads)
        return [stage, *loads]
    return [stage, *start_table_loads(messages.sparkSession, out_dir, once)]


def ingest_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Messages the ingest rejected, with the reason and raw payload."""
    return spark.read.schema(REJECTS_SCHEMA).parquet(join_path(out_dir, "rejects")).select(*REJECT_COLUMNS)


def live_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the ingest over the landed messages; returns every written trackpoint and value."""
    out_dir = out_dir or work_dir(spark, "live-ingest")
    run_live_ingest(message_stream(spark, tables_dir), out_dir)
    return ingested_rows(spark, join_path(out_dir, "trackpoints"), join_path(out_dir, "values"))


# ------------------------------------------------------------ message counts

COUNTS_SCHEMA = "topic string, window_start timestamp, deltas bigint, period_length int"


def _summed_counts(parts: DataFrame) -> DataFrame:
    g = parts.groupBy("topic", "window_start").agg(
        F.sum("deltas").alias("deltas"), F.first("period_length").alias("period_length"),
        F.max(keyed_sink.BATCH_COLUMN).alias(keyed_sink.BATCH_COLUMN),
    )
    return g.select(*parts.columns)


def start_delta_counts(messages: DataFrame, out_dir: str, once: bool = True) -> StreamingQuery:
    """Accepted messages per vessel per 60 s of arrival, counted for each micro-batch.

    Files may land in any order: ``read_delta_counts`` adds up the batches.
    """
    path = join_path(out_dir, "counts")

    def count(batch: DataFrame) -> DataFrame:
        g = batch.groupBy(F.window("received_at", "60 seconds").alias("w"), "context").agg(F.count(F.lit(1)).alias("deltas"))
        return g.select(
            F.concat(F.lit(DL.DELTA_TOPIC_PREFIX), DL.strip_vessels_prefix(F.col("context")), F.lit("/stats")).alias("topic"),
            F.col("w.start").alias("window_start"), "deltas", F.lit(STATS_PERIOD_MS).alias("period_length"),
        )

    d = DL.accepted_deltas(messages).select("context", "received_at").withWatermark("received_at", ARRIVAL_WATERMARK)
    w = (d.writeStream.outputMode("append").foreachBatch(keyed_sink.writer(path, COUNTS_SCHEMA, _summed_counts, count))
         .option("checkpointLocation", join_path(out_dir, "_checkpoints", "counts")))
    return with_trigger(w, once).start()


def read_delta_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The statistics records so far, summed over micro-batches."""
    return keyed_sink.read_merged(spark, join_path(out_dir, "counts"), COUNTS_SCHEMA, _summed_counts)


def delta_counts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-vessel message counts per minute of arrival, as records for each vessel's stats topic."""
    out_dir = out_dir or work_dir(spark, "delta-counts")
    run_all([start_delta_counts(message_stream(spark, tables_dir), out_dir)])
    return read_delta_counts(spark, out_dir)


# ------------------------------------------------------------ latest position

LATEST_SCHEMA = "topic string, ts timestamp, source_ref string, lat double, lng double, seq bigint"


def start_latest_positions(messages: DataFrame, out_dir: str, once: bool = True) -> StreamingQuery:
    """Keeps a retained latest-position record per vessel: the last message to arrive wins."""
    m = position_values(DL.flatten(DL.accepted_deltas(messages), keep=("seq", "received_at"), paths=(DL.POSITION_PATH,)))
    g = m.groupBy("context").agg(F.max_by(F.struct("seq", "ts", "source_ref", "lat", "lng"), arrival_order()).alias("p"))
    out = g.select(
        F.concat(F.lit(DL.DELTA_TOPIC_PREFIX), "context", F.lit("/latest/navigation/position")).alias("topic"),
        "p.ts", "p.source_ref", "p.lat", "p.lng", "p.seq",
    )
    write = keyed_sink.writer(join_path(out_dir, "latest"), LATEST_SCHEMA, keyed_sink.latest(["topic"]))
    w = (out.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", join_path(out_dir, "_checkpoints", "latest")))
    return with_trigger(w, once).start()


def read_latest_positions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The retained records so far."""
    return keyed_sink.read_merged(spark, join_path(out_dir, "latest"), LATEST_SCHEMA, keyed_sink.latest(["topic"]))


def latest_position_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A retained latest-position record per vessel, kept current as messages stream in."""
    out_dir = out_dir or work_dir(spark, "latest-position")
    run_all([start_latest_positions(message_stream(spark, tables_dir), out_dir)])
    return read_latest_positions(spark, out_dir)


# ------------------------------------------------------------ path throttle

PATH_THROTTLE_SCHEMA = "context string, source_ref string, path string, window_start timestamp, ts timestamp, value_json string"


PATH_KEYS = ["context", "source_ref", "path", "window_start"]
_PATH_ROWS = f"{PATH_THROTTLE_SCHEMA}, received_at timestamp, seq bigint, update_idx int, value_idx int"


def _last_values(rows: DataFrame) -> DataFrame:
    """Per path and window the last value, with what its rank among others depends on."""
    columns = ["ts", "received_at", "seq", "update_idx", "value_idx"]
    others = [c for c in rows.columns if c not in PATH_KEYS]
    last = F.max_by(F.struct(*others), F.struct(*columns)).alias("_w")
    return rows.groupBy(*PATH_KEYS).agg(last).select(*(c if c in PATH_KEYS else f"_w.{c}" for c in rows.columns))


def start_path_throttle(
    messages: DataFrame, out_dir: str, period_s: int = 1, once: bool = True, watermark: str = EVENT_WATERMARK
) -> StreamingQuery:
    """At most one value per (vessel, source, path) per second of event time and micro-batch, the last surviving.

    However late a value is, it takes part: ``read_path_throttle`` picks the
    last one over all batches.
    """
    path = join_path(out_dir, "path_throttled")
    d = DL.accepted_deltas(messages)
    flat = DL.flatten(d, keep=("seq", "received_at")).withColumn("value_json", F.to_json("value")).drop("value")

    def throttled(batch: DataFrame) -> DataFrame:
        windows = batch.withColumn("window_start", F.window("ts", f"{period_s} seconds")["start"])
        return _last_values(windows).select(*PATH_KEYS, "ts", "value_json", "received_at", "seq", "update_idx", "value_idx")

    w = (flat.withWatermark("ts", watermark).writeStream.outputMode("append")
         .foreachBatch(keyed_sink.writer(path, _PATH_ROWS, _last_values, throttled))
         .option("checkpointLocation", join_path(out_dir, "_checkpoints", "path_throttled")))
    return with_trigger(w, once).start()


def read_path_throttle(spark: SparkSession, out_dir: str) -> DataFrame:
    """The surviving values so far."""
    rows = keyed_sink.read_merged(spark, join_path(out_dir, "path_throttled"), _PATH_ROWS, _last_values)
    return rows.select(*PATH_KEYS, "ts", "value_json")


def path_throttle_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-path throttle as a stream without state."""
    out_dir = out_dir or work_dir(spark, "path-throttle")
    run_all([start_path_throttle(message_stream(spark, tables_dir), out_dir)])
    return read_path_throttle(spark, out_dir)


# ------------------------------------------------------------ packing

PACKED_SCHEMA = "context string, window_start timestamp, part int, n_updates int, payload string"


def start_pack_deltas(messages: DataFrame, out_dir: str, period_s: int = 5, once: bool = True) -> StreamingQuery:
    """Sends streamed values on as packed delta messages, every ``period_s`` seconds.

    Each trigger takes what has arrived since the last one, however old or new
    its times are, and packs it per vessel and ``period_s`` window of its times into messages
    of at most 100 updates. Nothing waits for later values, no state is held, and every value
    is sent once, also after a restart.
    """
    path = join_path(out_dir, "packed")

    def send(batch: DataFrame, batch_id: int) -> None:
        add_batch(SN.pack_deltas(accepted_flat(batch), period_s), path, batch_id)

    w = messages.writeStream.foreachBatch(send).option("checkpointLocation", join_path(out_dir, "_checkpoints", "packed"))
    return (w.trigger(availableNow=True) if once else w.trigger(processingTime=f"{period_s} seconds")).start()


def read_packed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The messages sent so far."""
    return read_rows(spark, join_path(out_dir, "packed"), PACKED_SCHEMA)


def send_deltas(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Values passed on in packed messages as they arrive, each of them once."""
    out_dir = out_dir or work_dir(spark, "sent")
    run_all([start_pack_deltas(message_stream(spark, tables_dir), out_dir)])
    return read_packed(spark, out_dir)


# ------------------------------------------------------------ geofence throttle

_THROTTLED_SCHEMA = "seq long, update_idx int, value_idx int, context string, ts timestamp, lat double, lng double"


def start_geofence_throttle(messages: DataFrame, fences: DataFrame, out_dir: str, once: bool = True) -> StreamingQuery:
    """Thins positions by each vessel's fences, in order of arrival within each micro-batch.

    The last-kept time of every fence is stored between batches and restarts by
    its vessel and ``fence_order``: fences may be added, removed or moved in between, and a new one starts
    at 0. Rows older than it are dropped at once, never buffered. A micro-batch
    is sorted and passed through in pieces, so its size is not bound by memory.
    Files that land after a batch has begun count as later arrivals.
    """
    passed, state = join_path(out_dir, "throttled"), join_path(out_dir, "fence_state")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = read_rows(spark, state, FENCE_STATE_SCHEMA)
        rows = geofence_throttle(positions_in_arrival(batch), fences, last_kept=known)
        add_batch(rows, passed, batch_id)
        # What this batch stored is read back, so a stop between the two commits is made good by the replay.
        heard = read_rows(spark, passed, f"{_THROTTLED_SCHEMA}, fence_times {FENCE_TIMES}", newest_only=True)
        news = heard.filter("fence_times is not null").select("context", F.inline("fence_times"))
        add_batch(news.unionByName(known.join(news, ["context", "fence_order"], "left_anti")), state, batch_id, replaces=EVERYTHING)

    w = messages.writeStream.foreachBatch(write).option("checkpointLocation", join_path(out_dir, "_checkpoints", "throttled"))
    return with_trigger(w, once).start()


def read_geofence_throttle(spark: SparkSession, out_dir: str) -> DataFrame:
    """The positions kept so far."""
    rows = read_rows(spark, join_path(out_dir, "throttled"), f"{_THROTTLED_SCHEMA}, fence_times {FENCE_TIMES}")
    return rows.filter("fence_times is null").select(*THROTTLED_COLUMNS)


def geofence_throttle_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Positions thinned by each vessel's geofences, as a stream whose fence state survives restarts.

    All files present at the start are one micro-batch, so order of arrival holds across them.
    """
    out_dir = out_dir or work_dir(spark, "geofence-throttle")
    messages = message_stream(spark, tables_dir, max_files_per_trigger=ALL_FILES)
    run_all([start_geofence_throttle(messages, tables.geofences(spark, tables_dir), out_dir)])
    return read_geofence_throttle(spark, out_dir)
