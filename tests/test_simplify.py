"""The numpy simplification kernel against a recursive brute-force version, and its laws."""

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from keelson.functions.simplify import simplify_indices
from keelson.operators.simplify import simplify_rows
from tests.brute_geo import simplify

coords = st.lists(
    st.tuples(st.integers(-50, 50).map(lambda v: v * 1e-5), st.integers(-50, 50).map(lambda v: v * 1e-5)),
    min_size=0, max_size=60,
)


@settings(max_examples=300, deadline=None)
@given(coords, st.sampled_from([0.0, 1e-5, 3e-5, 2.5e-4]))
@example([(0.0, -2e-05), (0.00021, 0.00016), (-3.0000000000000004e-05, 9e-05)], 2.5e-4)  # as far away as the tolerance
def test_kernel_matches_recursive_version(pts, tol):
    x = np.array([p[0] for p in pts], dtype=float)
    y = np.array([p[1] for p in pts], dtype=float)
    got = simplify_indices(x, y, tol).tolist()
    assert got == simplify(pts, tol)


@settings(max_examples=200, deadline=None)
@given(coords, st.sampled_from([1e-5, 1e-4]))
def test_subsequence_with_both_ends(pts, tol):
    x = np.array([p[0] for p in pts], dtype=float)
    y = np.array([p[1] for p in pts], dtype=float)
    got = simplify_indices(x, y, tol).tolist()
    assert got == sorted(set(got))
    if pts:
        assert got[0] == 0 and got[-1] == len(pts) - 1
    if len(pts) <= 2:
        assert got == list(range(len(pts)))


def test_zigzag_is_split_and_line_collapses():
    x = np.linspace(0, 1, 11)
    flat = simplify_indices(x, np.zeros(11), 1e-3).tolist()
    assert flat == [0, 10]
    zig = simplify_indices(x, np.array([0, 1] * 5 + [0], dtype=float) * 0.1, 1e-3).tolist()
    assert zig == list(range(11))


def test_long_segment_is_fast():
    n = 200_000
    t = np.linspace(0, 50, n)
    idx = simplify_indices(np.cos(t) * 0.01, np.sin(t) * 0.01, 1e-5)
    assert idx[0] == 0 and idx[-1] == n - 1


def test_lines_longer_than_an_array(spark):
    """Lines cut into parts of at most 20 points, over several batches, keep the points of the whole line. Made up for the test."""
    rng = np.random.default_rng(5)
    lines = {None: 700, "a": 400, "b": 21, "c": 2, "d": 1}
    rows, expected = [], set()
    for name, n in lines.items():
        walk = np.round(rng.normal(0, 3e-5, (n, 2)).cumsum(axis=0), 5)
        points = [(float(px), float(py)) for px, py in walk]
        rows += [(name, i, px, py) for i, (px, py) in enumerate(points)]
        expected |= {(name, i, *points[i]) for i in simplify(points, 4e-5)}
    rows += [("flat", i, i * 1e-3, 0.0) for i in range(100)] + [("still", i, 1.0, 1.0) for i in range(100)]
    rows += [("loop", i, float(np.round(np.sin(i / 50 * np.pi), 6)), float(np.round(np.cos(i / 50 * np.pi), 6))) for i in range(101)]
    for name in ("flat", "still", "loop"):
        own = [r for r in rows if r[0] == name]
        expected |= {own[i] for i in simplify([r[2:] for r in own], 4e-5)}
    table = spark.createDataFrame(rows, "line string, i int, lng double, lat double").repartition(7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        found = [tuple(r) for r in simplify_rows(table, ["line"], ["i", "lng", "lat"], 4e-5, most=20).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(set(found))
    assert set(found) == expected
    assert simplify_rows(table.where("false"), ["line"], ["i", "lng", "lat"], 4e-5).collect() == []
