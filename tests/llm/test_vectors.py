"""Vector links and whitening against plain numpy, on vectors made up for the tests."""

import math
from fractions import Fraction

import numpy as np
import pytest

from keelson.llm import vector_links, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, item long, n long"


def table(spark, vectors: dict):
    rows = [(k, None if v is None else [None if x is None else float(x) for x in v], None, 7, None) for k, v in vectors.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors() -> dict[int, np.ndarray | None]:
    """Single vectors, a tight group, a loose chain, pairs around the limit, copies and unusable ones."""
    rng = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v)
    near = lambda v, c: c * unit(v) + math.sqrt(1 - c * c) * unit(rng.normal(size=16) * 1.0)
    found = {i: rng.normal(size=16) for i in range(0, 900, 3)}
    base = rng.normal(size=16)
    found |= {1000 + i: near(base, 0.99) * rng.uniform(0.1, 9) for i in range(200)}
    found |= {1300 + i: near(base, 0.955) for i in range(60)}
    step = rng.normal(size=16)
    for i in range(40):
        found[2000 - i] = step = near(step, 0.97)
    found |= {3000: found[0] * 2, 3001: found[0], 3002: np.zeros(16), 3003: None, 3004: [None] * 16, 3005: [math.nan] * 16, 3006: [math.inf] * 16}
    return {k: v if v is None or v[0] is None else np.float32(v) for k, v in found.items()}


def usable(v) -> bool:
    return v is not None and v[0] is not None and bool(np.isfinite(v).all())


def test_links_match_brute_force(spark, vectors):
    got = {r.vec_id: r for r in vector_links.linked_vectors(table(spark, vectors)).collect()}
    ids = [k for k, v in vectors.items() if usable(v) and np.any(v)]
    x = np.array([vectors[k] for k in ids], float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    component = dict(zip(ids, ids))
    while True:
        lower = {k: min(component[ids[j]] for j in np.flatnonzero(linked[i])) for i, k in enumerate(ids)}
        if lower == component:
            break
        component = lower
    counts = dict(zip(ids, (linked.sum(axis=1) - 1).tolist()))
    assert len(got) == len(vectors)
    missed = sum(counts.values()) - sum(r.n_links for r in got.values())
    assert 0 <= missed <= 0.002 * sum(counts.values())
    assert all(r.n_links <= counts.get(k, 0) for k, r in got.items())
    assert {k: r.component_id for k, r in got.items()} == {k: component.get(k, k) for k in vectors}
    assert all(r.kept == (r.component_id == k) for k, r in got.items())


def test_tight_groups_need_no_comparison(spark):
    """All members are one item, so nothing is left to pair."""
    rng = np.random.default_rng(1)
    base = rng.normal(size=16)
    rows = table(spark, {i: base + rng.normal(size=16) * 0.02 for i in range(500)})
    found = vector_links.finite_vectors(rows).persist()
    blocks = vector_links.Blocks(500, 16, 0.9)
    members = vector_links.copy_groups(found, blocks, 0.9)
    assert members.select("item").distinct().count() < 10
    assert vector_links.candidate_pairs(members, blocks).count() < 50
    assert {r.n_links for r in vector_links.linked_vectors(rows).collect()} == {499}


def test_repeated_rows_and_null_ids(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (None, [1.0, 0.0])], "vec_id long, embedding array<float>")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in vector_links.linked_vectors(rows).collect())
    assert got == [(0, 0, None, True), (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]
    assert vector_links.linked_vectors(rows.limit(0)).isEmpty() and vector_links.linked_vectors(rows.where("vec_id is null")).count() == 1


def test_whitening_matches_exact_arithmetic(spark, vectors):
    got = whitening.whitened_vectors(table(spark, vectors), 5).toPandas()
    whole = {k: tuple(math.floor(64 * float(c)) + 1_000_000 for c in v) for k, v in vectors.items() if usable(v)}
    fit = list(set(whole.values()))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    assert sorted(got.vec_id.unique()) == sorted(whole) and (got.n == n).all() and len(got) == 5 * len(whole)
    deviation = {k: sum((n * c - s) ** 2 for c, s in zip(x, sums)) for k, x in whole.items()}
    assert dict(zip(got.vec_id, got.deviation)) == deviation
    centred = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(x, sums)] for x in fit])
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert np.allclose(got.sort_values(["vec_id", "component"]).explained[:5], values[::-1][:5] / values.sum(), rtol=1e-9)
    assert got.identity_error.max() < 1e-9
    for number in range(1, 6):
        mine = got[got.component == number].set_index("vec_id").whitened
        exp = {k: (np.array([float(Fraction(n * c - s, n)) for c, s in zip(x, sums)]) @ directions[:, -number]) / math.sqrt(values[-number]) for k, x in whole.items()}
        sign = np.sign(mine[0] * exp[0])
        assert all(math.isclose(mine[k], sign * exp[k], abs_tol=1e-7) for k in whole)


def test_whitening_of_large_values_and_few_vectors(spark):
    """Sums of squares beyond 64 bits stay exact; directions without variance are left out."""
    rows = table(spark, {1: [2.0**30, 1.0, 0.0], 2: [-(2.0**30), 1.0, 1.0], 3: [0.0, 1.0, 0.0], 4: [0.0, 1.0, 0.0]})
    _, _, covariance = whitening.exact_covariance(whitening.whole_vectors(rows).select("x").distinct(), 3)
    assert covariance[0][0] == Fraction(2 * 2**72, 3) and covariance[0][2] == -Fraction(2**36 * 64, 3) and covariance[1] == [0, 0, 0]
    small = table(spark, {1: [1.0, 0.0, 5.0], 2: [0.0, 0.0, 5.0]})
    assert [r.component for r in whitening.whitened_vectors(small).orderBy("vec_id").collect()] == [1, 1]
    for none in (small.limit(0), small.where("vec_id = 1"), table(spark, {1: None})):
        assert whitening.whitened_vectors(none).isEmpty()
