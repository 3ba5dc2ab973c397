"""Streams that keep stored tables: daily distances, clustered copies of live tables, imported logs.

Each takes up what is new since its last run, remembers it in a checkpoint, and
leaves the same result however its input was cut into runs and batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.functions.timecols import day_start, utc_day
from keelson.operators.distance import daily_lengths
from keelson.plans.ingest import tagged_rows
from keelson.session import join_path, work_dir
from keelson.sources import deltas as DL
from keelson.sources.commits import SAME_PARTITIONS, add_batch, read_rows
from keelson.sources.tables import ANY_AGE
from keelson.sources.writers import (
    TRACKPOINT_SCHEMA, VALUE_SCHEMA, cluster_trackpoints, cluster_values, read_trackpoints, trackpoint_layout,
)
from keelson.streaming import keyed_sink
from keelson.streaming.jobs import (
    TYPED_SCHEMA, file_sink, message_stream, run_all, run_live_ingest, start_position_loads, with_trigger,
)

# ------------------------------------------------------------ daily distances

DAILY_SCHEMA = "context string, start timestamp, end timestamp, length double"
_DAILY_KEYS = ["context", "start"]


def start_stored_positions(messages: DataFrame, out_dir: str, once: bool = True) -> StreamingQuery:
    """Appends the positions of streamed messages to the trackpoint table ``<out_dir>/trackpoints``."""
    return file_sink(trackpoint_layout(DL.extract_trackpoints(messages)), out_dir, "trackpoints", once, "week_start")


def start_daily_stats(spark: SparkSession, trackpoints: str, out_dir: str, once: bool = True) -> StreamingQuery:
    """Measures every vessel's day again when the streamed trackpoint table gets new positions for it.

    Only the weeks of those days are read back, and only their vessel-days are
    measured. A day that no longer has a length is withdrawn.
    """

    def measure(batch: DataFrame) -> DataFrame:
        touched = batch.select("context", "week_start", utc_day("ts").alias("_day")).distinct()
        weeks = [r[0] for r in touched.select("week_start").distinct().collect()]
        stored = read_trackpoints(batch.sparkSession, trackpoints).filter(F.col("week_start").isin(weeks))
        points = stored.withColumn("_day", utc_day("ts")).join(touched, ["context", "week_start", "_day"], "left_semi")
        days = touched.select("context", day_start("_day").alias("start"), day_start(F.date_add("_day", 1)).alias("end"))
        lengths = daily_lengths(points.select("context", "ts", "lat", "lng")).drop("end")
        return days.join(lengths, _DAILY_KEYS, "left").select("context", "start", "end", "length")

    write = keyed_sink.writer(join_path(out_dir, "daily_stats"), DAILY_SCHEMA, keyed_sink.latest(_DAILY_KEYS), measure)
    new = spark.readStream.schema(TRACKPOINT_SCHEMA).option("maxFileAge", ANY_AGE).parquet(trackpoints)
    w = new.writeStream.foreachBatch(write).option("checkpointLocation", join_path(out_dir, "_checkpoints", "daily_stats"))
    return with_trigger(w, once).start()


def read_daily_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Metres travelled per vessel and UTC day, as of the last batch."""
    rows = keyed_sink.read_merged(spark, join_path(out_dir, "daily_stats"), DAILY_SCHEMA, keyed_sink.latest(_DAILY_KEYS))
    return rows.filter("length is not null")


def live_daily_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every vessel's daily distances, kept current while messages stream in; late positions correct past days."""
    out_dir = out_dir or work_dir(spark, "daily-stats")
    run_all([start_stored_positions(message_stream(spark, tables_dir), out_dir)])
    run_all([start_daily_stats(spark, join_path(out_dir, "trackpoints"), out_dir)])
    return read_daily_stats(spark, out_dir)


# ------------------------------------------------------------ clustered copies


def start_compaction(
    spark: SparkSession, live_table: str, path: str, schema: str, partition: str, cluster: Callable[[DataFrame], DataFrame]
) -> StreamingQuery:
    """Merges what a streamed table got since the last run into its clustered copy at ``path``.

    Partitions with new rows are written anew, sorted and in few files, and
    take the place of the old ones in one step; the others stay as they are.
    Ingest may go on meanwhile: its new rows wait for the next run.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        touched = [r[0] for r in batch.select(partition).distinct().collect()]
        stored = read_rows(batch.sparkSession, path, schema, partition).filter(F.col(partition).isin(touched))
        add_batch(cluster(stored.unionByName(batch)), path, batch_id, partition, SAME_PARTITIONS)

    new = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).parquet(live_table)
    w = new.writeStream.foreachBatch(merge).option("checkpointLocation", join_path(path, "_checkpoint"))
    return with_trigger(w, True).start()


def compact_tables(spark: SparkSession, live_dir: str, out_dir: str) -> None:
    """Brings the clustered copies of a live ingest's trackpoint and value tables up to date."""
    tables = (
        ("trackpoints", TRACKPOINT_SCHEMA, "week_start", cluster_trackpoints), ("values", VALUE_SCHEMA, "day", cluster_values)
    )
    run_all([start_compaction(spark, join_path(live_dir, t), join_path(out_dir, t), *how) for t, *how in tables])


def read_compacted(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clustered trackpoint and value tables."""
    return (
        read_rows(spark, join_path(out_dir, "trackpoints"), TRACKPOINT_SCHEMA, "week_start"),
        read_rows(spark, join_path(out_dir, "values"), VALUE_SCHEMA, "day"),
    )


def compact_live_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_per_batch: int = 4) -> DataFrame:
    """Ingests the landed messages in batches, then merges the small files that this leaves into few clustered ones."""
    out_dir = out_dir or work_dir(spark, "compacted")
    live_dir = join_path(out_dir, "live")
    run_live_ingest(message_stream(spark, tables_dir, files_per_batch), live_dir)
    compact_tables(spark, live_dir, out_dir)
    return tagged_rows(*read_compacted(spark, out_dir))


# ------------------------------------------------------------ imported logs

_LOG_SCHEMA = f"{TYPED_SCHEMA}, log_file string, line string"


def import_log_files(spark: SparkSession, folder: str, self_id: str, out_dir: str, import_all: bool = False) -> DataFrame:
    """Imports the log files below ``folder``, plain or gzipped, that were not imported into ``out_dir`` before.

    A file counts as complete once it is there, and as the same file while it
    keeps its path. Trackpoints, values and rejected lines go to tables of
    their own. Returns one row per file imported so far: ``log_file`` (its path), ``n_lines``,
    ``n_rejected`` (lines that are no delta), ``n_deltas`` (those imported), ``n_trackpoints``, ``n_values``.
    """
    text = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE).text(folder)
    lines = text.select(F.col("_metadata.file_path").alias("log_file"), F.col("value").alias("line"))
    rows = DL.typed_rows(DL.classify_log_lines(lines, self_id, import_all), keep=("line",), key=("log_file",))
    rows = rows.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    run_all([file_sink(rows, out_dir, "staged", partition="target")])
    staged = spark.readStream.schema(_LOG_SCHEMA).option("maxFileAge", ANY_AGE).parquet(join_path(out_dir, "staged"))
    rejects = staged.filter("target = 'message' and reason is not null").select("log_file", "line", "reason")
    run_all([*start_position_loads(staged, out_dir), file_sink(rejects, out_dir, "rejects")])
    return imported_files(spark, out_dir)


def imported_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """What every imported file gave, as ``import_log_files`` returns it."""
    rows = spark.read.schema(_LOG_SCHEMA).parquet(join_path(out_dir, "staged"))
    message, reason = F.col("target") == "message", F.col("reason")
    return rows.groupBy("log_file").agg(
        F.count_if(message).alias("n_lines"),
        F.count_if(reason.isNotNull() & (reason != DL.REJECT_NOT_SELF)).alias("n_rejected"),
        F.count_if(message & reason.isNull()).alias("n_deltas"),
        F.count_if(F.col("target") == "trackpoint").alias("n_trackpoints"),
        F.count_if(F.col("target") == "value").alias("n_values"),
    )
