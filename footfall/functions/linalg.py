"""Small dense linear algebra used inside per-panel solves (numpy on one panel's sufficient statistics)."""

from __future__ import annotations

import itertools
import math

import numpy as np

class NotConverged(ArithmeticError):
    """An iterative fit used up its iterations before its steps became small."""


# Pivot used in place of an exact zero pivot of the LDL' factorisation.
ZERO_PIVOT = 1e-16
# Added inside the log-determinant so a singular covariance gives a finite log-likelihood.
LOG_DET_FLOOR = 1e-256


def ldl(s: np.ndarray, rel_tol: float | None = None, abs_tol: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """S = L D L' with unit lower-triangular L and diagonal d (returned as a vector).

    Column by column: d_j = S_jj - sum_k<j L_jk^2 d_k, L_ij = (S_ij - sum_k<j L_ik L_jk d_k) / d_j, where an exact
    zero pivot divides by 1e-16 instead (d_j itself stays 0). With ``rel_tol``, a pivot at most rel_tol times the
    mean diagonal of S counts as zero innovation: d_j = 0 and the column below it is 0. So does one below ``abs_tol``.
    """
    n = s.shape[0]
    L = np.eye(n)
    d = np.zeros(n)
    floor = rel_tol * float(np.mean(np.abs(np.diag(s)))) if rel_tol is not None and n else None
    for j in range(n):
        d[j] = s[j, j] - np.sum(L[j, :j] ** 2 * d[:j])
        if floor is not None and abs(d[j]) <= floor or d[j] < abs_tol:
            d[j] = 0.0
            continue
        piv = d[j] if d[j] != 0 else ZERO_PIVOT
        if j + 1 < n:
            L[j + 1:, j] = (s[j + 1:, j] - L[j + 1:, :j] @ (L[j, :j] * d[:j])) / piv
    return L, d


def gaussian_loglik(ete: np.ndarray, n: int, least_pivot: float | None = None) -> float:
    """Gaussian log-likelihood of residuals with cross-product matrix E'E over n rows, at S = E'E / n.

    -1/2 * (n*(K*ln(2*pi) + ln(|det S| + 1e-256)) + trace(pinv(S) E'E)). With ``least_pivot``, S has determinant 0 if
    one of its pivots is smaller.
    """
    k = ete.shape[0]
    s = ete / n
    det = abs(np.linalg.det(s)) if least_pivot is None else float(np.prod(ldl(s, abs_tol=least_pivot)[1]))
    quad = float(np.trace(np.linalg.pinv(s) @ ete))
    return -0.5 * (n * (k * math.log(2 * math.pi) + math.log(det + LOG_DET_FLOOR)) + quad)


def info_criteria(ll: float, n: int, k_params: int) -> tuple[float, float, float]:
    """(aic, bic, hqic) per observation."""
    aic = (-2 * ll + 2 * k_params) / n
    bic = (-2 * ll + k_params * math.log(n)) / n
    hqic = (-2 * ll + 2 * k_params * math.log(math.log(n))) / n if n > 1 else float("nan")
    return aic, bic, hqic


def ma_matrices(a_lags: list[np.ndarray], horizon: int) -> list[np.ndarray]:
    """Moving-average responses Psi_0..Psi_H of a VAR with lag matrices A_1..A_l (A_j[target, source])."""
    k = a_lags[0].shape[0] if a_lags else 0
    psi = [np.eye(k)]
    for h in range(1, horizon + 1):
        acc = np.zeros((k, k))
        for j in range(1, min(h, len(a_lags)) + 1):
            acc += a_lags[j - 1] @ psi[h - j]
        psi.append(acc)
    return psi


def _gamma_series(a: float, x: float) -> float:
    term = total = 1.0 / a
    ap = a
    while True:
        ap += 1
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-16:
            return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_cont_fraction(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in itertools.count(1):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(x: float, df: int) -> float:
    """Upper tail P(X > x) of a chi-square with ``df`` degrees of freedom (regularised upper incomplete gamma)."""
    if not math.isfinite(x):
        return 0.0 if x > 0 else (1.0 if x < 0 else float("nan"))
    if x <= 0:
        return 1.0
    a, z = df / 2.0, x / 2.0
    if z < a + 1:
        return max(0.0, 1.0 - _gamma_series(a, z))
    return _gamma_cont_fraction(a, z)


def nonneg_quadratic(q: np.ndarray, c: np.ndarray, ridge: float = 1e-9) -> np.ndarray:
    """argmin_W>=0 of 1/2 tr(W'QW) - tr(c'W), column by column; of several solutions that with the smallest entries.

    Exact by block pivoting: entries move between the zero and the positive ones until all signs are right. A ``ridge``
    of that part of Q's mean diagonal makes the solution the only one and decides between regressors that move together.
    """
    p, m = c.shape
    out = np.zeros((p, m))
    scale = float(np.trace(q)) / p if p else 0.0
    if scale <= 0:
        return out
    q = q + np.eye(p) * (ridge * scale)
    slack = 1e-3 * ridge * scale
    for column in range(m):
        positive = np.zeros(p, bool)
        fewest, patience = p + 1, 3
        for _ in range(100 * (p + 1)):
            w = np.zeros(p)
            w[positive] = np.linalg.solve(q[np.ix_(positive, positive)], c[positive, column])
            wrong = np.where(positive, w < 0, c[:, column] - q @ w > slack)
            count = int(wrong.sum())
            if not count:
                break
            if count < fewest:
                fewest, patience = count, 3
            elif patience:
                patience -= 1
            else:  # moving one entry at a time cannot go round in circles
                wrong[: np.flatnonzero(wrong)[-1]] = False
            positive ^= wrong
        else:
            raise NotConverged("signs still change")
        out[:, column] = w
    return out


def elastic_net_quadratic(q: np.ndarray, c: np.ndarray, l1: np.ndarray, tol: float = 1e-8,
                          max_iter: int = 20_000) -> np.ndarray:
    """argmin_W of 1/2 tr(W'QW) - tr(c'W) + sum(l1 * |W|) (l1 elementwise; 0 leaves an entry unpenalised)."""
    def prox(w, step):
        return np.sign(w) * np.maximum(np.abs(w) - step * l1, 0.0)

    return _prox_gradient(q, c, prox, tol, max_iter)


def _prox_gradient(q, c, prox, tol, max_iter):
    """Accelerated proximal gradient with adaptive restart: the momentum is reset whenever the gradient-mapping
    step points against the last move, and every iteration accepts its proximal step. Raises :class:`NotConverged`
    rather than return an unfinished solution."""
    p, m = c.shape
    if p == 0:
        return np.zeros((0, m))
    lip = float(np.linalg.eigvalsh((q + q.T) / 2).max())
    if lip <= 0:
        return np.zeros((p, m))
    step = 1.0 / lip
    w = np.zeros((p, m))
    y = w.copy()
    t = 1.0
    for _ in range(max_iter):
        w_new = prox(y - step * (q @ y - c), step)
        if np.sum((y - w_new) * (w_new - w)) > 0:
            t, y = 1.0, w_new.copy()
        else:
            t_new = (1 + math.sqrt(1 + 4 * t * t)) / 2
            y = w_new + ((t - 1) / t_new) * (w_new - w)
            t = t_new
        change = float(np.max(np.abs(w_new - w)))
        w = w_new
        if change <= tol:
            return w
    raise NotConverged(f"still moving by {change:.3g} after {max_iter} iterations")
