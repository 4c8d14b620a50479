"""Whitened embeddings against NumPy on the distinct vectors."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from colsift.llm.whitening import whitened

VECTORS = "vec_id long, embedding array<float>, component string, x int, n long"


def brute_force(rows, components, by_count):
    usable = [(i, tuple(math.floor(256 * float(c)) for c in v)) for i, v in rows
              if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    copies = Counter(x for _, x in usable)
    x = np.array(list(copies))
    weight = np.array([copies[tuple(v)] if by_count else 1 for v in x.tolist()])
    n, total = int(weight.sum()), weight @ x
    centred = x - total / n
    covariance = (centred.T * weight) @ centred / n
    values, axes = np.linalg.eigh(covariance)
    first = np.argsort(-values)[:components]
    points = dict(zip(copies, centred @ axes[:, first] / np.sqrt(values[first])))
    return {(i, k + 1): (n, sum((n * a - int(b)) ** 2 for a, b in zip(v, total)), points[v][k],
                         values[first[k]] / np.trace(covariance)) for i, v in usable for k in range(components)}


@pytest.mark.parametrize("by_count", [False, True])
def test_equal_vectors_count_once_or_by_their_number(spark, by_count):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(40, 6)) * [1, 3, 0.5, 2, 1, 1]).astype(np.float32).tolist()
    # A third of all rows are one vector; some cannot be used.
    rows = [(k, vectors[k % 40] if k % 3 else vectors[0]) for k in range(600)]
    rows += [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [math.nan] * 6), (903, [math.inf] * 6)]
    df = spark.createDataFrame([(i, v, "c", 1, 2) for i, v in rows], VECTORS)
    got = {(r.vec_id, r.component): r for r in whitened(df, components=3, by_count=by_count).collect()}
    want = brute_force(rows, 3, by_count)
    assert set(got) == set(want) and len(got) == 1800
    signs = defaultdict(set)
    for key, (n, deviation, value, explained) in want.items():
        r = got[key]
        assert (r.n, r.deviation) == (n, deviation) and math.isclose(r.explained, explained, rel_tol=1e-9)
        assert math.isclose(abs(r.whitened), abs(value), rel_tol=1e-8, abs_tol=1e-9) and r.identity_error < 1e-9
        if abs(value) > 1e-6:
            signs[key[1]].add(r.whitened * value > 0)
    assert all(len(s) == 1 for s in signs.values())


def test_odd_vectors_have_defined_results(spark):
    # Made-up vectors: without an id, too large for exact longs, shorter than others, empty.
    rows = [(1, [1.0, 2.0]), (None, [1.0, 2.0]), (2, [1e30, 2.0]), (3, []), (4, [3.0]), (4, [3.0])]
    df = spark.createDataFrame([(i, v, "c", 1, 2) for i, v in rows], VECTORS)
    got = whitened(df).collect()
    assert len(got) == 2 * len(rows) and {r.n for r in got} == {4} and {r.deviation for r in got} == {None}
    alone = whitened(df.where("vec_id = 1")).collect()
    assert [(r.component, r.deviation, r.whitened, r.explained) for r in alone] == [(1, 0, None, None), (2, 0, None, None)]
    for few in (df.limit(0), df.where("vec_id = 3")):
        assert whitened(few).collect() == []
