"""Daily lengths, track lengths, seasons and the logbook against brute-force Python."""

import os
from collections import defaultdict
from datetime import date, datetime, timezone

import pandas as pd
import pytest

from keelson.operators import distance as D
from keelson.plans import distance as PD
from tests.compare import assert_same_rows
from tests.brute_geo import length, median, simplify


def _minute_tracks(pos: pd.DataFrame, key):
    groups = defaultdict(lambda: defaultdict(list))
    for r in pos.itertuples():
        ts = pd.Timestamp(r.ts)
        sec = int(ts.timestamp())
        groups[key(r, ts)][sec - sec % 60].append((r.lat, r.lng))
    out = {}
    for k, minutes in groups.items():
        pts = [(median([p[0] for p in minutes[m]]), median([p[1] for p in minutes[m]])) for m in sorted(minutes)]
        keep = simplify([(p[1], p[0]) for p in pts], 0.00025)
        out[k] = length([pts[i] for i in keep])
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_track_stats(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    pos = pd.read_parquet(os.path.join(d, "positions.parquet"))
    lengths = _minute_tracks(pos, lambda r, ts: (r.context, ts.tz_convert("UTC").date()))
    exp = [
        (c, datetime(day.year, day.month, day.day), datetime.fromordinal(day.toordinal() + 1), v)
        for (c, day), v in lengths.items() if v > 0 and date(2023, 1, 1) <= day <= date(2024, 12, 31)
    ]
    got = PD.daily_track_stats(spark, d).toPandas()
    assert_same_rows(got, pd.DataFrame(exp, columns=["context", "start", "end", "length"]), rel=1e-9, abs_=1e-6)


def test_track_length(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    pos = pd.read_parquet(os.path.join(d, "positions.parquet"))
    lo, hi = pd.Timestamp("2024-06-01", tz="UTC"), pd.Timestamp("2024-09-01", tz="UTC")
    span = pos[(pos.ts >= lo) & (pos.ts < hi)]
    lengths = _minute_tracks(span, lambda r, ts: r.context)
    exp = [(c, lengths.get(c, 0.0)) for c in pos.context.unique()]
    got = PD.track_length(spark, d).toPandas()
    assert_same_rows(got[["context", "length"]], pd.DataFrame(exp, columns=["context", "length"]), abs_=1e-6)
    assert (got.start == pd.Timestamp("2024-06-01")).all() and (got.end == pd.Timestamp("2024-09-01")).all()


def test_logbook_running_total_and_season_totals(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    stats = PD.season_track_stats(spark, d).toPandas()
    days = stats.start.dt.date
    in_season = days.map(lambda x: date(x.year, 4, 1) <= x <= date(x.year, 11, 1) and x.year in (2023, 2024))
    assert in_season.all()
    rows = stats.assign(length_nm=stats.length * D.NM_PER_METRE)
    rows = rows[rows.length_nm > D.LOGBOOK_MIN_NM].sort_values(["start", "context"])
    rows["total_nm"] = rows.length_nm.cumsum()
    got = PD.season_logbook(spark, d).toPandas()
    assert_same_rows(got, rows[["context", "name", "start", "length_nm", "total_nm"]], rel=1e-9)
    tot = PD.vessel_season_totals(spark, d).toPandas()
    assert tot.days.sum() == len(rows)
    assert abs(tot.nm.sum() - rows.length_nm.sum()) < 1e-6


def test_idle_and_single_point_days_are_dropped(spark):
    # Made-up fixes: a stationary day and a one-point day give no rows.
    pts = [
        ("v1", datetime(2024, 5, 1, 10, 0, tzinfo=timezone.utc), 60.0, 24.0),
        ("v1", datetime(2024, 5, 1, 10, 5, tzinfo=timezone.utc), 60.0, 24.0),
        ("v1", datetime(2024, 5, 2, 10, 0, tzinfo=timezone.utc), 60.0, 24.0),
        ("v1", datetime(2024, 5, 3, 10, 0, tzinfo=timezone.utc), 60.0, 24.0),
        ("v1", datetime(2024, 5, 3, 10, 1, tzinfo=timezone.utc), 60.001, 24.0),
    ]
    df = spark.createDataFrame(pts, "context string, ts timestamp, lat double, lng double")
    got = D.daily_track_stats(df, "2024-05-01", "2024-05-03").collect()
    assert len(got) == 1 and abs(got[0].length - 111.19508) < 0.01
    with pytest.raises(ValueError):
        D.daily_track_stats(df, "2024-05-03", "2024-05-03")


def test_per_vessel_logbook_totals(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    stats = PD.season_track_stats(spark, d)
    got = D.logbook(stats, per_vessel=True).toPandas().sort_values(["context", "start"])
    exp = got.groupby("context").length_nm.cumsum()
    assert (abs(got.total_nm - exp) < 1e-9).all()


def test_selected_vessels_unknown_ids_dropped(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    all_rows = PD.season_track_stats(spark, d).toPandas()
    pick = sorted(all_rows.context.unique())[:2]
    # Made-up id that is not registered.
    got = PD.season_track_stats(spark, d, vessel_ids=pick + ["urn:mrn:imo:mmsi:299999999"]).toPandas()
    assert set(got.context) == set(pick)
    assert len(got) == int(all_rows.context.isin(pick).sum())
