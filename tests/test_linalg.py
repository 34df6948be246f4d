"""Small dense helpers against closed forms."""

import math

import numpy as np

from footfall.functions.linalg import chi2_sf, elastic_net_quadratic, ldl, ma_matrices, nonneg_quadratic


def test_chi2_tail_closed_forms():
    for x in (0.1, 1.0, 3.7, 25.0):
        assert math.isclose(chi2_sf(x, 2), math.exp(-x / 2), rel_tol=1e-12)
        # df = 4: exp(-x/2) * (1 + x/2)
        assert math.isclose(chi2_sf(x, 4), math.exp(-x / 2) * (1 + x / 2), rel_tol=1e-10)
    assert chi2_sf(-1.0, 3) == 1.0


def test_ldl_reconstructs_and_handles_zero_pivot():
    rng = np.random.default_rng(7)
    a = rng.normal(size=(5, 5))
    s = a @ a.T
    L, d = ldl(s)
    assert np.allclose(L @ np.diag(d) @ L.T, s)
    assert np.allclose(np.diag(L), 1) and np.allclose(np.triu(L, 1), 0)
    z = np.zeros((3, 3))
    z[2, 2] = 2.0
    L, d = ldl(z)
    assert np.all(np.isfinite(L)) and d.tolist() == [0.0, 0.0, 2.0]


def test_ma_of_var1_is_power():
    a = np.array([[0.5, 0.1], [0.2, 0.3]])
    psi = ma_matrices([a], 4)
    for h, p in enumerate(psi):
        assert np.allclose(p, np.linalg.matrix_power(a, h))


def test_constrained_quadratics_meet_optimality_conditions():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 6))
    y = x @ np.array([[1.0], [-2.0], [0.5], [0.0], [3.0], [-0.1]]) + rng.normal(size=(60, 1)) * 0.1
    q, c = x.T @ x, x.T @ y
    w = nonneg_quadratic(q, c)
    g = q @ w - c
    assert np.all(w >= 0)
    assert np.all(g >= -1e-6) and np.allclose(w * g, 0, atol=1e-6)  # KKT of min 1/2 w'Qw - c'w, w >= 0
    lam = np.full_like(c, 5.0)
    w = elastic_net_quadratic(q, c, lam, tol=1e-12, max_iter=200_000)
    g = q @ w - c
    nz = np.abs(w) > 1e-9
    assert np.allclose(g[nz], -lam[nz] * np.sign(w[nz]), atol=1e-5)
    assert np.all(np.abs(g[~nz]) <= lam[~nz] + 1e-5)


def test_nonneg_solution_is_the_smallest():
    rng = np.random.default_rng(4)
    a, b, zero = rng.normal(size=(50, 1)), rng.normal(size=(50, 1)), np.zeros((50, 1))
    x = np.hstack([a, 2 * a, b, a + b, zero])
    y = 3 * a + b
    w = nonneg_quadratic(x.T @ x, x.T @ y)[:, 0]
    # All w with w0 + 2 w1 + w3 = 3 and w2 + w3 = 1 fit; the smallest of them by the normal equations of that constraint.
    m = np.array([[1.0, 2, 0, 1], [0, 0, 1, 1]])
    smallest = m.T @ np.linalg.solve(m @ m.T, [3.0, 1.0])
    assert np.all(smallest > 0) and np.allclose(w, [*smallest, 0], atol=1e-6)
    assert not nonneg_quadratic(np.zeros((3, 3)), np.zeros((3, 2))).any()
