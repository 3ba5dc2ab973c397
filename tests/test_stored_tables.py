"""Tables kept by streams: equal however the input is cut into runs, batches and retries."""

import gzip
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keelson.operators.distance import daily_lengths
from keelson.plans import ingest
from keelson.sources import commits
from keelson.sources import deltas as DL
from keelson.sources import tables
from keelson.streaming import jobs as J
from keelson.streaming import stored as S
from tests.compare import assert_same_rows

SELF = ingest.BACKFILL_SELF_ID


@pytest.fixture
def landings(data_root, tmp_path):
    """Lands the sf0.001 messages in three files, late ones included, one more with each call."""
    source = pd.read_parquet(os.path.join(data_root, "sf0.001", "delta_messages.parquet"))
    root = tmp_path / "landing"
    root.mkdir()

    def land(number: int) -> str:
        source.iloc[number::3].to_parquet(root / f"delta_messages-{number}.parquet", index=False)
        return str(root)

    return land


def test_daily_stats_follow_late_positions(spark, data_root, landings, tmp_path):
    out = str(tmp_path / "out")
    points = DL.extract_trackpoints(tables.delta_messages(spark, os.path.join(data_root, "sf0.001"))).persist()
    for number in range(3):
        messages = J.message_stream(spark, landings(number))
        J.run_all([S.start_stored_positions(messages, out)])
        J.run_all([S.start_daily_stats(spark, os.path.join(out, "trackpoints"), out)])
        landed = DL.extract_trackpoints(spark.read.parquet(str(tmp_path / "landing")))
        assert_same_rows(S.read_daily_stats(spark, out).toPandas(), daily_lengths(landed).toPandas())
    assert_same_rows(S.read_daily_stats(spark, out).toPandas(), daily_lengths(points).toPandas())
    assert_same_rows(S.live_daily_stats(spark, os.path.join(data_root, "sf0.001")).toPandas(), daily_lengths(points).toPandas())


def test_a_day_without_length_is_withdrawn(spark, tmp_path):
    """Made-up fixes: one far off makes a length, then two more in its minute move the median back."""
    out, table = str(tmp_path / "out"), str(tmp_path / "trackpoints")
    day = pd.Timestamp("2024-06-01T10:00:00Z")
    lengths = []
    for fixes in ([(0, 60.0), (60, 60.1)], [(60, 60.0), (61, 60.0)]):
        rows = [("v", (day + pd.Timedelta(seconds=s)).to_pydatetime(), "gps", lat, 20.0) for s, lat in fixes]
        ingest.write_trackpoints(spark.createDataFrame(rows, "context string, ts timestamp, source_ref string, lat double, lng double"), table)
        J.run_all([S.start_daily_stats(spark, table, out)])
        lengths.append([round(r.length) for r in S.read_daily_stats(spark, out).collect()])
    assert lengths == [[11120], []]


def _files(frame) -> int:
    return frame.select(F.input_file_name()).distinct().count()


def test_compaction_keeps_every_row(spark, data_root, landings, tmp_path):
    live, out = str(tmp_path / "live"), str(tmp_path / "out")
    for number in range(3):
        J.run_live_ingest(J.message_stream(spark, landings(number)), live)
        for _ in range(1 + number % 2):  # a second run finds nothing new
            S.compact_tables(spark, live, out)
        got = ingest.tagged_rows(*S.read_compacted(spark, out))
        exp = ingest.ingested_rows(spark, os.path.join(live, "trackpoints"), os.path.join(live, "values"))
        assert got.exceptAll(exp).isEmpty() and exp.exceptAll(got).isEmpty()
    exp = DL.stored_rows(DL.classify_messages(tables.delta_messages(spark, os.path.join(data_root, "sf0.001"))))
    assert got.exceptAll(exp).isEmpty() and exp.exceptAll(got).isEmpty()
    points, values = S.read_compacted(spark, out)
    assert _files(points) < _files(spark.read.parquet(os.path.join(live, "trackpoints")))
    assert _files(values) < _files(spark.read.parquet(os.path.join(live, "values")))
    for table, order in ((points, ["context", "quadkey", "source_ref", "ts"]), (values, ["context", "path", "source_ref", "ts"])):
        for name in [r[0] for r in table.select(F.input_file_name()).distinct().limit(20).collect()]:
            frame = spark.read.parquet(name).coalesce(1).select(*order).toPandas()
            assert frame.equals(frame.sort_values(order, kind="stable").reset_index(drop=True))


def test_a_batch_is_added_once_and_whole(spark, tmp_path):
    path, schema = str(tmp_path), "day date, v int"
    add = lambda text, batch, **how: commits.add_batch(spark.sql(f"select date(day) day, v from values {text} as t(day, v)"), path, batch, "day", **how)
    rows = lambda: sorted((str(r.day), r.v) for r in commits.read_rows(spark, path, schema, "day").collect())
    assert rows() == []
    assert add("('2024-01-01', 1), ('2024-01-02', 2)", 0) and not add("('2024-01-01', 1)", 0)
    spark.sql("select 9 v, date('2024-01-01') day").write.partitionBy("day").parquet(str(tmp_path / "rows" / "run=stopped"))  # never committed
    add("('2024-01-02', 3)", 1)
    assert rows() == [("2024-01-01", 1), ("2024-01-02", 2), ("2024-01-02", 3)]
    add("('2024-01-02', 4)", 2, replaces=commits.SAME_PARTITIONS)
    assert rows() == [("2024-01-01", 1), ("2024-01-02", 4)]
    add("('2024-01-05', 5)", 3, replaces=commits.EVERYTHING)
    assert rows() == [("2024-01-05", 5)]


def test_log_folder_is_imported_once(spark, data_root, tmp_path):
    lines = pd.read_parquet(os.path.join(data_root, "odd", "delta_log_lines.parquet"))
    folder, out = tmp_path / "logs", str(tmp_path / "out")
    folder.mkdir()
    files = sorted(lines.log_file.unique())
    for half in (files[::2], files[1::2], []):
        for number, name in enumerate(half):
            text = "".join(line.replace("\n", " ").replace("\r", " ") + "\n" for line in lines[lines.log_file == name].sort_values("line_no").line)
            path = folder / (name.replace("/", "_") + (".gz" if number % 2 else ""))
            (gzip.open if number % 2 else open)(path, "wt").write(text)
        report = S.import_log_files(spark, str(folder), SELF, out).toPandas()
    assert len(report) == len(files) and report.n_lines.sum() == len(lines)
    got = ingest.ingested_rows(spark, os.path.join(out, "trackpoints"), os.path.join(out, "values"))
    exp = ingest.log_backfill(spark, os.path.join(data_root, "odd"))
    assert got.exceptAll(exp).isEmpty() and exp.exceptAll(got).isEmpty()
    assert report.n_trackpoints.sum() + report.n_values.sum() == exp.count()
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    others = DL.classify_log_lines(tables.delta_log_lines(spark, os.path.join(data_root, "odd")), SELF)
    reasons = {r.reject_reason: r["count"] for r in others.groupBy("reject_reason").count().collect()}
    assert {r.reason: r["count"] for r in rejects.groupBy("reason").count().collect()} == {k: v for k, v in reasons.items() if k}
    assert report.n_deltas.sum() == reasons[None]
    assert report.n_rejected.sum() == len(lines) - reasons[None] - reasons.get(DL.REJECT_NOT_SELF, 0)


def test_history_is_rebuilt_once_from_both_sources(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    for _ in range(2):
        got = ingest.rebuild_history(spark, d, out_dir=str(tmp_path))
    messages = DL.stored_rows(DL.classify_messages(tables.delta_messages(spark, d)))
    logged = DL.stored_rows(DL.classify_log_lines(tables.delta_log_lines(spark, d), SELF))
    exp = {tuple(r) for r in messages.union(logged).collect()}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(exp) and set(rows) == exp
