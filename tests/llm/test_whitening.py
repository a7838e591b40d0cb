"""Whitened components against numpy on the distinct vectors, with copies, odd rows and weights."""

import numpy as np
import pytest

from adspark.llm import whitening


def _expected(x, weights):
    n, totals = int(weights.sum()), (x * weights[:, None]).sum(axis=0)
    centred = x - totals / n
    covariance = (centred * weights[:, None]).T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    return n, totals, centred @ axes[:, ::-1] / np.sqrt(values[::-1]), values[::-1] / values.sum()


@pytest.mark.parametrize("weights", ["one", "count"])
def test_components_agree_with_numpy(spark, weights):
    r = np.random.default_rng(1)
    mixed = (r.normal(size=(300, 5)) @ np.diag([9, 5, 3, 2, 1]) @ r.normal(size=(5, 5)) * 20).astype(int) + 1_000_000
    rows = [(k, v) for k, v in enumerate(mixed.tolist())] + [(1000 + k, mixed[7].tolist()) for k in range(150)]
    odd = [(2000, None), (2001, []), (2002, [1, None, 3, 4, 5]), (2003, [1, 2])]
    frame = spark.createDataFrame([(k, v, "x", 1) for k, v in rows + odd + [rows[0]]],
                                  "vec_id long, x array<bigint>, copies string, id int")
    distinct, counts = np.unique([v for _, v in rows + [rows[0]]], axis=0, return_counts=True)
    n, totals, white, shares = _expected(distinct, np.ones_like(counts) if weights == "one" else counts)
    place = {tuple(v): k for k, v in enumerate(distinct.tolist())}
    got = whitening.whiten(frame, components=3, weights=weights).collect()
    assert sorted(g.vec_id for g in got) == sorted(k for k, _ in rows + [rows[0]])
    vectors = dict(rows)
    found = np.array([g.whitened for g in got])
    wanted = white[[place[tuple(vectors[g.vec_id])] for g in got]][:, :3]
    signs = np.sign((found * wanted).sum(axis=0))
    assert np.abs(found * signs - wanted).max() < 1e-8
    for g in got:
        assert g.n == n and g.identity_error < 1e-9 and np.allclose(g.explained, shares[:3])
        assert g.deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(vectors[g.vec_id], totals))
    flat = whitening.component_rows(whitening.whiten(frame, components=3, weights=weights))
    assert flat.count() == 3 * len(got) and {r.component for r in flat.collect()} == {1, 2, 3}


def test_tables_without_variance(spark):
    frame = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, x array<bigint>")
    assert [(r.n, r.deviation, r.whitened) for r in whitening.whiten(frame).collect()] == [(1, 0, [])] * 2
    assert whitening.whiten(frame.limit(0)).count() == 0
    flat = spark.createDataFrame([(1, [5, 1]), (2, [5, 3])], "vec_id long, x array<bigint>")
    assert sorted(r.whitened[0] ** 2 for r in whitening.whiten(flat).collect()) == pytest.approx([1, 1])


def test_deviations_beyond_a_long_are_null():
    x = np.array([[2 ** 30], [2 ** 30 + 1]])
    assert whitening._deviations(x, 2 ** 33, np.array([2 ** 63 + 5], object)) == [25, None]
