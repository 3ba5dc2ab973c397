"""Sensor time series and dashboard series: resampling, counts, ingest rates, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.timecols import bucket_seconds, bucket_start, utc_day
from keelson.operators.tracks import in_closed_span, in_span


def resample_values(values: DataFrame, path: str, start, end, bucket_s: int = 60, contexts: DataFrame | None = None) -> DataFrame:
    """Mean reading of one path per vessel per bucket over the closed span ``[start, end]``.

    Times are compared truncated to whole seconds, so a reading 0.9 s after
    ``end`` is still in. Empty buckets are not filled.
    """
    v = values.filter((F.col("path") == path) & in_closed_span("ts", start, end))
    if contexts is not None:
        v = v.join(contexts.select(F.col(contexts.columns[0]).alias("context")), "context", "left_semi")
    return v.groupBy("context", bucket_start("ts", bucket_s).alias("ts")).agg(
        F.avg(F.col("value").cast("double")).alias("value")
    )


def fleet_resample_values(values: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Mean and count of every path for every vessel per bucket, over the whole history."""
    return values.groupBy("context", "path", bucket_start("ts", bucket_s).alias("ts")).agg(
        F.avg(F.col("value").cast("double")).alias("value"), F.count(F.lit(1)).alias("n_values")
    )


def position_counts(points: DataFrame, bucket_s: int = 3600, start=None, end=None) -> DataFrame:
    """Positions per bucket over all vessels; ``t`` is the bucket start in epoch ms.

    With ``start`` and ``end`` only positions in ``[start, end)`` count.
    """
    if start is not None and end is not None:
        points = points.filter(in_span("ts", start, end))
    return points.groupBy((bucket_seconds("ts", bucket_s) * 1000).alias("t")).agg(F.count(F.lit(1)).alias("n"))


def ingest_rate(points: DataFrame, values: DataFrame, bucket_s: int = 60, start=None, end=None) -> DataFrame:
    """Mean stored rows per second in each bucket, over seconds that have rows.

    Both tables' timestamps are unioned, counted per second, then averaged per
    bucket. The per-second counts are partially aggregated before shuffling.
    With ``start`` and ``end`` only rows in ``[start, end)`` count.
    """
    ts = points.select("ts").unionByName(values.select("ts"))
    if start is not None and end is not None:
        ts = ts.filter(in_span("ts", start, end))
    per_second = ts.groupBy(F.unix_seconds("ts").alias("sec")).agg(F.count(F.lit(1)).alias("n"))
    bucket = F.col("sec") - F.pmod(F.col("sec"), F.lit(bucket_s))
    return per_second.groupBy((bucket * 1000).alias("t")).agg(F.avg(F.col("n").cast("double")).alias("rate"))


def approx_active_vessels_daily(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vessels per UTC day (HyperLogLog++, relative error ``rsd``)."""
    return points.groupBy(utc_day("ts").alias("day")).agg(
        F.approx_count_distinct("context", rsd).cast("double").alias("vessels")
    )


def approx_reading_quantiles(values: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of every path's readings, with the exact count."""
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = values.groupBy("path").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    return g.select("path", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
