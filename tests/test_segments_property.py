"""Pause splitting and trip lengths on generated tracks that cross many midnights."""

from datetime import datetime, timezone

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from keelson.operators import tracks as T
from tests.brute_geo import haversine

# Gaps in ms around the 180 s pause, plus long ones that skip whole days.
gaps = st.lists(
    st.sampled_from([0, 1, 59_000, 179_999, 180_000, 180_001, 3_600_000, 86_400_000, 200_000_000]),
    min_size=1, max_size=40,
)


def _frame(spark, vessels):
    rows = []
    base = datetime(2024, 3, 1, 23, 58, tzinfo=timezone.utc).timestamp() * 1000
    for v, steps in vessels.items():
        t = base
        for i, g in enumerate(steps):
            t += g
            rows.append((v, datetime.fromtimestamp(t / 1000, tz=timezone.utc), f"s{i % 2}", 60 + i * 1e-3, 24 + (i % 3) * 1e-3))
    return rows, spark.createDataFrame(rows, "context string, ts timestamp, source_ref string, lat double, lng double")


def _brute(rows):
    df = pd.DataFrame(rows, columns=["context", "ts", "source_ref", "lat", "lng"]).sort_values(["context", "ts", "source_ref", "lat", "lng"])
    out = {}
    for c, g in df.groupby("context"):
        seg, prev, lens = 1, None, {}
        pts = list(g.itertuples())
        for i, r in enumerate(pts):
            if prev is not None and (r.ts - prev.ts).total_seconds() * 1000 > 180_000:
                seg += 1
            leg = 0.0 if prev is None or seg not in lens else haversine(prev.lat, prev.lng, r.lat, r.lng)
            n, total = lens.get(seg, (0, 0.0))
            lens[seg] = (n + 1, total + leg)
            prev = r
        out[c] = lens
    return out


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.sampled_from(["a", "b", "hot"]), gaps, min_size=1, max_size=3))
def test_split_and_lengths_cross_days(spark, vessels):
    rows, df = _frame(spark, vessels)
    exp = _brute(rows)
    got = T.segment_stats(df).collect()
    assert sum(len(v) for v in exp.values()) == len(got)
    for r in got:
        n, total = exp[r.context][r.segment_id]
        assert r.n_points == n and np.isclose(r.length_m, total, rtol=1e-9, atol=1e-9)
