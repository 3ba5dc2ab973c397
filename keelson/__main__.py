"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files keelson.zip keelson/__main__.py daily_track_stats /data/telemetry /data/out/daily
    python -m keelson track_geojson /data/telemetry /tmp/tracks --param zoom=12

Parameters are passed as ``--param name=value``; values are parsed as JSON
when possible (numbers, lists), else taken as text.
"""

from __future__ import annotations

import argparse
import inspect
import json

from pyspark.sql import SparkSession

from keelson.plans import conditions, distance, ingest, live, maps, registry, series
from keelson.streaming import jobs as streams
from keelson.streaming import stored

def _is_job(fn) -> bool:
    return inspect.isfunction(fn) and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]


JOBS = {
    name: fn
    for module in (maps, distance, ingest, live, registry, series, conditions, streams, stored)
    for name, fn in vars(module).items()
    if not name.startswith("_") and _is_job(fn) and fn.__module__ == module.__name__
}


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keelson", description="Run a keelson job over a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("out", help="where to write the result as Parquet")
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"keelson-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    df.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
