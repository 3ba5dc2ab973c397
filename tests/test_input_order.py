"""Results do not depend on the order of the stored rows or how they are split into files."""

import os

import pandas as pd
import pytest

from keelson.plans import distance, live, maps
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def shuffled(data_root, tmp_path_factory):
    src = os.path.join(data_root, "odd")
    out = tmp_path_factory.mktemp("shuffled")
    for name in ("positions", "vessels", "delta_messages", "geofences"):
        df = pd.read_parquet(os.path.join(src, f"{name}.parquet")).sample(frac=1.0, random_state=11)
        df.to_parquet(out / f"{name}.parquet", index=False, row_group_size=max(1, len(df) // 7))
    return src, str(out)


@pytest.mark.parametrize(
    "job",
    [maps.split_segments, maps.segment_stats, maps.track_geojson, maps.simplify_segments,
     distance.daily_track_stats, live.latest_positions],
    ids=lambda f: f.__name__,
)
def test_same_result_after_shuffling_rows(spark, shuffled, job):
    src, out = shuffled
    a = job(spark, src).toPandas()
    b = job(spark, out).toPandas()
    assert_same_rows(b, a)
