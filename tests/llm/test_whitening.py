import random

import numpy as np
import pytest

from shipwise.llm.whitening import whiten_vectors

SCHEMA = "vec_id bigint, embedding array<float>, x string, n string, copies string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, *"xnc") for i, v in rows], SCHEMA)


def expected(rows, components):
    """Everything from one dense matrix of all vectors."""
    x = np.floor(np.array([np.float32(v) for _, v in rows], np.float64) * 64).astype(np.int64) + 1_000_000
    centred = (x - 1_000_000) - (x - 1_000_000).mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1], directions[:, ::-1]
    deviation = [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    return deviation, centred @ directions[:, :components] / np.sqrt(values[:components]), values / values.sum()


@pytest.mark.parametrize("components", [3, 32])
def test_equals_dense_whitening(spark, components):
    draw = random.Random(2)
    rows = [(i, [draw.gauss(j, 3 / (j + 1)) for j in range(6)]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)] + [(2000 + i, rows[i][1]) for i in range(50)]  # copies
    deviation, whitened, explained = expected(rows, min(components, 6))
    found = {}
    for r in whiten_vectors(vectors(spark, rows), components).collect():
        found.setdefault(r.vec_id, {})[r.component] = r
    assert len(found) == len(rows)
    signs = {c: np.sign(r.whitened * whitened[0, c - 1]) for c, r in found[0].items()}
    assert sorted(signs) == list(range(1, min(components, 6) + 1))
    for (vec_id, _), exact, values in zip(rows, deviation, whitened):
        for c, r in found[vec_id].items():
            assert (r.n, r.deviation) == (len(rows), exact) and r.identity_error < 1e-9
            assert r.whitened == pytest.approx(signs[c] * values[c - 1], abs=1e-7)
            assert r.explained == pytest.approx(explained[c - 1])


def test_odd_vectors(spark):
    good = [(1, [1.0, 2.0, 5.0]), (2, [2.0, 1.0, 5.0]), (2, [2.0, 1.0, 5.0]), (None, [0.0, 0.5, 5.0])]
    odd = [(3, None), (4, []), (5, [1.0, None, 2.0]), (6, [float("nan")] * 3), (7, [1.0, float("-inf"), 0.0]), (8, [1.0])]
    found = whiten_vectors(vectors(spark, good + odd)).collect()
    assert sorted(str(r.vec_id) for r in found) == sorted(str(i) for i, _ in good for _ in range(3))
    assert {r.n for r in found} == {4}
    assert all((r.whitened is None) == (r.component == 3) for r in found)  # the third never varies
    assert {r.whitened for r in whiten_vectors(vectors(spark, good[:1])).collect()} == {None}
    assert whiten_vectors(vectors(spark, odd[:5])).collect() == []
    assert whiten_vectors(vectors(spark, [])).collect() == []


def test_huge_entries(spark):
    rows = [(i, [i * 1e30, float(i)]) for i in range(5)]
    found = whiten_vectors(vectors(spark, rows)).collect()
    assert {r.deviation for r in found if r.vec_id == 0} == {None} and len(found) == 10
