"""Panel autoregressions against a brute-force numpy fit on small panels built here.

The brute force builds the full lag design matrix row by row and solves it directly; the library forms each
panel day's Gram matrix in one grouped step per day, selects the lag from its leading blocks and solves.
"""

import math

import numpy as np
import pytest

from footfall.functions import linalg
from footfall.operators import causality, panel, var

T = 39  # buckets of a 20-minute panel (780 / 20)


def _panel_rows():
    rng = np.random.default_rng(11)
    rows = []
    # day 1: three units, one of them never seen (constant zero)
    for t in range(T):
        rows += [("f", "d1", "u1", t, int(rng.poisson(5))), ("f", "d1", "u2", t, int(rng.poisson(3))),
                 ("f", "d1", "u3", t, 0)]
    # day 2: two units with a driven relation
    x = rng.poisson(4, size=T)
    for t in range(T):
        rows += [("f", "d2", "a", t, int(x[t])), ("f", "d2", "b", t, int(x[t - 1] + rng.poisson(1) if t else 0))]
    return rows


@pytest.fixture(scope="module")
def pan(spark):
    return spark.createDataFrame(_panel_rows(), "folder_name string, date string, unique_id string, t int, y long")


def _matrix(rows, day):
    units = sorted({r[2] for r in rows if r[1] == day})
    y = np.zeros((T, len(units)))
    for r in rows:
        if r[1] == day:
            y[r[3], units.index(r[2])] = r[4]
    return units, y


def _ols(y, l, off=0):
    """Coefficients and residuals of y[t] on a constant and y[t-1], .., y[t-l], for t from off + l on."""
    first, k = off + l, y.shape[1]
    design = np.empty((len(y) - first, 1 + k * l))
    for (row, col), _ in np.ndenumerate(design):
        lag_before, unit = divmod(col - 1, k)
        design[row, col] = 1 if col == 0 else y[first + row - 1 - lag_before, unit]
    coef, *_ = np.linalg.lstsq(design, y[first:], rcond=None)
    return coef, y[first:] - design @ coef


def _loglik(e):
    n, k = e.shape
    s = e.T @ e / n
    return -0.5 * (n * (k * math.log(2 * math.pi) + math.log(abs(np.linalg.det(s)) + 1e-256))
                   + np.trace(np.linalg.pinv(s) @ e.T @ e))


def test_gram_equals_design_cross_products(spark, pan):
    g = {(r.date, r.a, r.b): (r.s, r.n) for r in var.gram_table(pan, 3).collect()}
    units, y = _matrix(_panel_rows(), "d2")
    z = np.array([[1.0] + list(y[t - 1]) + list(y[t - 2]) + list(y[t - 3]) + list(y[t]) for t in range(3, T)])
    names = ["1"] + [f"{u}_lag{j}" for j in (1, 2, 3) for u in units] + [f"y:{u}" for u in units]
    full = z.T @ z
    for i in range(len(names)):
        for j in range(i, len(names)):
            s, n = g[("d2", names[i], names[j])]
            assert n == T - 3 and math.isclose(s, full[i, j], rel_tol=1e-12, abs_tol=1e-9)


def test_ols_coefficients_loglik_and_sigma(spark, pan):
    summ = var.model_summary(pan, T, 2, "ols", 2).toPandas()
    rows = _panel_rows()
    for day in ("d1", "d2"):
        units, y = _matrix(rows, day)
        k = len(units)
        coef, e = _ols(y, 2)
        s = summ[summ.date == day]
        for _, r in s[s.kind == "coef"].iterrows():
            want = coef[0, units.index(r.a)] if r.h == 0 else coef[1 + (r.h - 1) * k + units.index(r.b), units.index(r.a)]
            assert r.value == pytest.approx(want, abs=1e-8)
        assert s[s.kind == "ll"].value.iloc[0] == pytest.approx(_loglik(e), rel=1e-9)
        sig = e.T @ e / (len(e) - k * 2 - 1)
        for _, r in s[s.kind == "sigma"].iterrows():
            assert r.value == pytest.approx(sig[units.index(r.a), units.index(r.b)], abs=1e-9)


def test_select_order_matches_brute_force(spark, pan):
    got = {r.date: r.lag for r in var.select_order(pan, T).collect()}
    rows = _panel_rows()
    for day in ("d1", "d2"):
        units, y = _matrix(rows, day)
        k, m = len(units), 10
        best = (math.inf, 1)
        for l in range(1, m + 1):
            if T - m - k * l - 1 <= 0:
                continue
            _, e = _ols(y, l, m - l)
            aic = (-2 * _loglik(e) + 2 * (k * k * l + k)) / len(e)
            if aic < best[0]:
                best = (aic, l)
        assert got[day] == best[1]


def test_orthogonal_response_and_edges(spark, pan):
    resp = causality.responses_h1(causality.selected_summary(pan, interval=20)).toPandas()
    lags = {r.date: r.lag for r in var.select_order(pan, T).collect()}
    order = panel.panel_order(pan).toPandas()
    rows = _panel_rows()
    units, y = _matrix(rows, "d2")
    k, l = len(units), lags["d2"]
    coef, e = _ols(y, l)
    sig = e.T @ e / (len(e) - k * l - 1)
    o = order[order.date == "d2"].sort_values("pos").unique_id.tolist()
    p = [units.index(u) for u in o]
    s = sig[np.ix_(p, p)]
    l21 = s[1, 0] / s[0, 0]
    lo = np.array([[1.0, 0.0], [l21, 1.0]])
    a1 = coef[1:1 + k, :].T[np.ix_(p, p)]
    r = a1 @ lo
    got = resp[resp.date == "d2"]
    for _, row in got.iterrows():
        assert row.response == pytest.approx(r[o.index(row.to_unit), o.index(row.from_unit)], abs=1e-9)
    edges = causality.causality(pan, interval=20).toPandas()
    assert len(edges[edges.date == "d1"]) == 9 and len(edges[edges.date == "d2"]) == 4
    for _, row in edges[edges.date == "d2"].iterrows():
        v = round(r[o.index(row.destination), o.index(row.origin)], 4)
        want = v if v > 0 and row.origin != row.destination else 0.0
        assert row.influence == pytest.approx(want, abs=1e-12)
    assert (edges[edges.origin == edges.destination].influence == 0).all()
    assert (edges.influence >= 0).all()


def test_granger_wald_value(spark, pan):
    g = var.granger(pan, T, 1).toPandas()
    units, y = _matrix(_panel_rows(), "d2")
    _, e1 = _ols(y, 1)
    _, e0 = _ols(y[:, [1]], 1)  # effect b without cause a
    rss1, rss0 = (e1[:, 1] ** 2).sum(), (e0[:, 0] ** 2).sum()
    w = (rss0 - rss1) * (len(e1) - 2 - 1) / rss1
    row = g[(g.date == "d2") & (g.cause == "a") & (g.effect == "b")].iloc[0]
    assert row.w == pytest.approx(w, rel=1e-8)
    assert row.p == pytest.approx(math.exp(-w / 2), rel=1e-8, abs=1e-300)


def test_fevd_rows_sum_to_one_and_ldl_reconstructs(spark, pan):
    s = var.model_summary(pan, T, 1, "ols", 4).toPandas()
    f = s[(s.kind == "fevd") & (s.date == "d2")]
    for _, grp in f.groupby(["h", "a"]):
        assert grp.value.sum() == pytest.approx(1.0)
    d = s[s.date == "d2"]
    lmat = d[d.kind == "ldl_l"].pivot(index="a", columns="b", values="value")
    dv = d[d.kind == "ldl_d"].set_index("a").value
    sig = d[d.kind == "sigma"].pivot(index="a", columns="b", values="value")
    names = list(lmat.index)
    order = panel.panel_order(pan).toPandas()
    o = order[order.date == "d2"].sort_values("pos").unique_id.tolist()
    L = lmat.loc[o, o].to_numpy()
    rec = L @ np.diag(dv.loc[o].to_numpy()) @ L.T
    assert np.allclose(rec, sig.loc[o, o].to_numpy())
    assert set(names) == set(o)


def test_nonneg_coefficients_are_nonnegative(spark, pan):
    s = var.model_summary(pan, T, 1, "nonneg", 1).toPandas()
    c = s[s.kind == "coef"]
    assert len(c) > 0 and (c.value >= -1e-12).all()


def test_too_short_panel_fails_cleanly(spark):
    rows = [("f", "d", u, t, t % 3) for u in ("a", "b", "c") for t in range(5)]
    p = spark.createDataFrame(rows, "folder_name string, date string, unique_id string, t int, y long")
    s = var.model_summary(p, 5, 1, "ols", 1).collect()
    assert [r.kind for r in s] == ["failed"]
    assert causality.fallback(p.select("folder_name", "date", "unique_id").distinct(), interval=156).count() == 9 + 3  # 780/156 = 5 buckets, K = 3: T - K - 2 <= 0


def test_second_pass_residuals_agree_with_solver(spark, pan):
    """Residual sums and covariance from a Spark pass over predictions equal the solver's."""
    coef = var.coefficients(var.model_summary(pan, T, 1, "ols", 0, {"coef"}))
    pred = var.predictions(pan, coef, 1, T)
    rss = {(r.date, r.target): r.rss for r in var.residual_ss(pred).collect()}
    cov = {(r.date, r.a, r.b): r.s for r in var.residual_covariance(pred, 1).collect()}
    s = var.model_summary(pan, T, 1, "ols", 0, {"rss", "sigma"}).toPandas()
    for _, r in s[s.kind == "rss"].iterrows():
        assert r.value == pytest.approx(rss[(r.date, r.a)], rel=1e-9, abs=1e-9)
    for _, r in s[s.kind == "sigma"].iterrows():
        assert r.value == pytest.approx(cov[(r.date, r.a, r.b)], rel=1e-9, abs=1e-9)


def test_network_does_not_depend_on_shuffle_partitions(spark, pan):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = {}
    try:
        for n in ("1", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            got[n] = sorted(tuple(r) for r in causality.network_model(pan, interval=20, model="ols").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got["1"] == got["17"] and len(got["1"]) == 9 + 3 + 4 + 2


def test_least_squares_network_does_not_depend_on_rounding(spark):
    """A unit that another one copies exactly is fitted exactly and twice; unit orders must not make up influence."""
    rng = np.random.default_rng(3)
    x = rng.poisson(6, T).astype(float)
    follow = np.append(0.0, x[:-1])
    y = np.column_stack([x, follow, follow])
    fit = var.Fit(var.PanelGram(["a", "b", "c"], y, 1))
    lower, d = fit.factor()
    response = dict(zip(fit.names, (fit.responses(1)[1] @ lower).T))
    coef, resid = _ols(y, 1)
    assert np.allclose(np.array(fit.a_lags[0]).T, coef[1:], atol=1e-8)
    assert sum(v > 0 for v in d) == 1 and np.isclose(d.max(), (resid**2).sum(axis=0).max() / (T - 1 - 3 - 1))
    assert np.allclose(response["b"], coef[1 + 1, fit.order], atol=1e-8), "a unit without innovation has its own column only"


@pytest.mark.parametrize("model", ["enet", "nonneg"])
def test_penalised_fit_meets_its_optimality_conditions(model):
    """No small change of a coefficient lowers the objective, computed here from standardised series."""
    _, y = _matrix(_panel_rows(), "d2")
    pg = var.PanelGram(["a", "b"], y, 1)
    w, _ = var.fit_standardized(pg, 1, model)
    x, target = y[:-1], y[1:]
    sx, sy = x.std(axis=0), target.std(axis=0)
    xs = np.column_stack([(x - x.mean(axis=0)) / sx, np.ones(len(x))])
    ys = (target - target.mean(axis=0)) / sy + (1.28 if model == "nonneg" else 0)

    def objective(c, k):
        fit = ((ys[:, k] - xs @ c) ** 2).sum() / 2
        n = len(x)
        return fit if model == "nonneg" else fit + sum(0.045 * n * c[i] ** 2 / sx[i] ** 2 + 0.01 * n * abs(c[i]) / (sx[i] * sy[k]) for i in (0, 1))

    for k in (0, 1):
        for i in range(3):
            for step in (-1e-3, 1e-3):
                moved = w[:, k] + np.eye(3)[i] * step
                if model == "enet" or moved.min() >= 0:
                    assert objective(moved, k) >= objective(w[:, k], k) - 1e-9
    assert model == "enet" or w.min() >= 0


def test_unfinished_fit_is_reported(monkeypatch):
    _, y = _matrix(_panel_rows(), "d2")
    pg = var.PanelGram(["a", "b"], y, 1)
    monkeypatch.setattr(var, "elastic_net_quadratic", lambda *problem: linalg.elastic_net_quadratic(*problem, max_iter=2))
    assert var.summarize(pg, "enet").kind.tolist() == ["failed"]


def test_information_criteria_and_variance_shares():
    _, y = _matrix(_panel_rows(), "d2")
    s = var.summarize(var.PanelGram(["a", "b"], y, 1), "ols", 2)
    value = {(r.kind, r.a, r.b, r.h): r.value for r in s.itertuples()}
    _, e = _ols(y, 1)
    n, ll = len(e), _loglik(e)
    assert math.isclose(value["bic", "", "", 0], (-2 * ll + 6 * math.log(n)) / n, rel_tol=1e-9)
    assert math.isclose(value["hqic", "", "", 0], (-2 * ll + 12 * math.log(math.log(n))) / n, rel_tol=1e-9)
    order = sorted(range(2), key=lambda i: -y[:, i].mean())
    cov = (e.T @ e / n)[np.ix_(order, order)]
    chol = np.linalg.cholesky(cov)
    for i, a in enumerate(order):
        for j, b in enumerate(order):
            assert math.isclose(value["fevd", "ab"[a], "ab"[b], 0], chol[i, j] ** 2 / cov[i, i], rel_tol=1e-6, abs_tol=1e-9)


def test_wide_panel_day_is_quick():
    import time

    y = np.random.default_rng(1).poisson(3, (700, 300)).astype(float)
    began = time.process_time()
    out = var.summarize(var.PanelGram([f"u{i:03}" for i in range(300)], y, 1), "ols", 1, frozenset({"rss"}))
    assert len(out) == 300 and time.process_time() - began < 10
