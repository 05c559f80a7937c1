"""Whitening compared with a full eigendecomposition over made-up vectors, odd ones included."""

import numpy as np
import pytest

from vellum.llm.whitening import leading_pairs, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def expected(vectors, k=4):
    """n, squared deviations, whitened coordinates (up to sign) and shares, from the whole covariance matrix."""
    x = np.floor(np.array(vectors, np.float32).astype(float) * 256)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    variance, component = np.linalg.eigh(centred.T @ centred / n)
    variance, component = variance[::-1], component[:, ::-1]
    return n, ((n * x - sums) ** 2).sum(1), (x - sums / n) @ component[:, :k] / np.sqrt(variance[:k]), variance[:k] / variance.sum()


def test_whitening_equals_full_decomposition(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(200, 12)) * np.linspace(3, 0.5, 12)).astype(np.float32).tolist()
    vectors += vectors[:20]  # copies don't count twice
    odd = [None, [], [None] * 12, [1.0] * 11 + [float("nan")], [float("inf")] * 12]
    rows = [(i, v, "extra") for i, v in enumerate(vectors)] + [(1000 + i, v, None) for i, v in enumerate(odd)] + [(None, vectors[0], None)]
    n, far, white, share = expected([*vectors, vectors[0]])
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 4 * 221
    table = {(r.vec_id, r.component): r for r in found}
    for k in range(4):
        rows = [table[i, k + 1] for i in [*range(220), None]]
        assert {r.n for r in rows} == {n}
        assert [r.deviation for r in rows] == far.tolist()
        got = np.array([r.whitened for r in rows])
        assert np.abs(got * np.sign(got[0] * white[0, k]) - white[:, k]).max() < 1e-9
        assert rows[0].explained == pytest.approx(share[k], rel=1e-9)
        assert rows[0].identity_error < 1e-9


def test_lengths_and_missing_variance(spark):
    rows = [(1, [0.5, 1.0], ""), (2, [0.5, 3.0], ""), (3, [2.0], ""), (4, [2.0], ""), (5, [1e30, 0.0, 0.0], ""), (6, [0.0, 0.0, 0.0], "")]
    found = {(r.vec_id, r.component): r for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 2 * 2 + 2 + 2 * 3
    assert found[1, 1].whitened == pytest.approx(-found[2, 1].whitened) and abs(found[1, 1].whitened) == pytest.approx(1)
    assert (found[1, 1].explained, found[1, 2].explained, found[1, 2].whitened) == (pytest.approx(1), 0, None)
    assert (found[3, 1].n, found[3, 1].deviation, found[3, 1].whitened) == (1, 0, None)
    assert found[5, 1].deviation is None


def test_empty_table(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("dims", [1, 3, 40, 300])
def test_pairs_of_a_matrix(dims):
    rows = np.random.default_rng(dims).normal(size=(dims + 50, dims))
    matrix = rows.T @ rows
    value, vector = leading_pairs(lambda columns: matrix @ columns, dims, min(4, dims))
    assert value == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:4], rel=1e-12)
    assert np.abs(matrix @ vector - value * vector).max() < 1e-12 * value[0]
