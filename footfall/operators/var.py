"""Vector autoregressions fitted on every panel day at once.

Spark builds the resampled panels (distinct device-minutes per bucket, a shuffle keyed by the bucket and spread by
the device) and hash-partitions them by panel day. Each panel day is bounded: at most T*K rows (T buckets of the
fixed 06:00-18:59 window, K configured ids of the project) however many sightings fed it, so one grouped
``applyInPandas`` call per panel day densifies its series, forms the Gram matrix of cross-product sums (the
sufficient statistics of every least-squares fit) and solves the small systems (p = 1 + K*lag + K).

Gram layout, per panel day: index 0 is the constant, 1 + (j-1)*K + (r-1) the regressor of unit rank r at lag j,
and 1 + lag*K + (r-1) the target of unit rank r; ranks follow the units' binary text order. In lag selection every
candidate lag l <= m uses the same target rows t = m..T-1, so its Gram is the leading block of the lag-m Gram:
one Gram serves all candidates, and the refit at the chosen lag adds only the m - l leading design rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.linalg import (
    NotConverged,
    chi2_sf,
    elastic_net_quadratic,
    gaussian_loglik,
    info_criteria,
    ldl,
    ma_matrices,
    nonneg_quadratic,
)
from footfall.operators.panel import DEFAULT_MAX_LAG

DAY = ["folder_name", "date"]

MODEL_SCHEMA = (
    "folder_name string, date string, lag int, kind string, a string, b string, h int, value double"
)

# Elastic-net penalty strength and L1 share.
ENET_ALPHA = 0.1
ENET_L1_RATIO = 0.1
# Shift of the standardised target mean of the non-negative model, in target standard deviations.
NONNEG_Y_SHIFT = 1.28
# Standard deviations below this count as zero when standardising.
STD_FLOOR = 1e-32
# Relative size below which an innovation variance counts as zero in the LDL' factor: an exactly fitted unit leaves
# rounding noise there, and dividing by it would make up influence.
PIVOT_TOL = 1e-10
# The same in standardised models, whose variances are all measured in the units' own deviations.
LEAST_PIVOT = 1e-10


# ================================================================================================ Spark side
def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` over all task slots before a CPU-heavy grouped Python step.

    The inputs of the per-panel solves are small in bytes but expensive per group; an explicit partition count
    keeps adaptive execution from coalescing them into a few tasks.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys)


def per_panel_day(panel: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` once per panel day on its rows (folder_name, date, unique_id, t, y).

    ``panel`` is a resampled panel, dense or compact: rows with a null ``t`` only name an id of the panel day, and
    missing (id, bucket) pairs count as zero. One shuffle by panel day; the group is at most T*K rows.
    """
    rows = panel.select(*DAY, "unique_id", F.col("t").cast("int").alias("t"), F.col("y").cast("double").alias("y"))
    return spread(rows, *DAY).groupBy(*DAY).applyInPandas(fn, schema)


# ================================================================================================ per panel day
def panel_matrix(pdf: pd.DataFrame, n_buckets: int | None = None) -> tuple[list[str], np.ndarray]:
    """The panel day's ids in binary text order and its dense T x K series (zeros where no row).

    T is ``n_buckets``, or one more than the largest bucket present when it is None.
    """
    units = sorted(pdf["unique_id"].dropna().unique().tolist())
    has = pdf["t"].notna() & pdf["y"].notna() & pdf["unique_id"].notna()
    t = pdf["t"][has].to_numpy().astype(np.int64)
    if n_buckets is None:
        n_buckets = int(t.max()) + 1 if len(t) else 0
    y = np.zeros((n_buckets, len(units)))
    inside = (t >= 0) & (t < n_buckets)
    col = pd.Series(np.arange(len(units)), index=units)
    cols = col.loc[pdf["unique_id"][has].to_numpy()[inside]].to_numpy()
    np.add.at(y, (t[inside], cols), pdf["y"][has].to_numpy()[inside])
    return units, y


def design_rows(y: np.ndarray, lag: int, first: int | None = None) -> np.ndarray:
    """Rows [1, y(t-1), .., y(t-lag), y(t)] for target buckets t = first..T-1 (``first`` defaults to ``lag``)."""
    first = lag if first is None else first
    rows = y.shape[0] - first
    parts = [np.ones((rows, 1))]
    for j in range(1, lag + 1):
        parts.append(y[first - j: first - j + rows])
    parts.append(y[first:])
    return np.hstack(parts)


def descending_mean_order(units: list[str], y: np.ndarray) -> list[int]:
    """Unit indices by descending mean over the panel's buckets, ties by id in binary text order."""
    means = y.mean(axis=0) if y.shape[0] else np.zeros(len(units))
    return sorted(range(len(units)), key=lambda r: (-means[r], units[r]))


class PanelGram:
    """One panel day's series and its lag-m Gram over target rows t = m..T-1, with helpers to cut the blocks of
    a lag-l fit; the series also gives the residuals directly as B - A X."""

    def __init__(self, units: list[str], y: np.ndarray, lag: int):
        self.units, self.y, self.lag, self.k = units, y, int(lag), len(units)
        self.n = y.shape[0] - self.lag
        z = design_rows(y, self.lag)
        self.g = z.T @ z

    def refit(self, l: int) -> "PanelGram":
        """The lag-l Gram over all its target rows t = l..T-1, from this lag-m Gram (rows t = m..T-1).

        Its leading lag-l block plus the outer products of the m - l design rows t = l..m-1, so no second pass
        over the panel is needed.
        """
        k, m = self.k, self.lag
        idx = list(range(1 + k * l)) + [1 + k * m + r for r in range(k)]
        g = self.g[np.ix_(idx, idx)].copy()
        if m > l:
            z = design_rows(self.y[:m], l, l)
            g += z.T @ z
        out = object.__new__(PanelGram)
        out.lag, out.k, out.n, out.g, out.units, out.y = l, k, self.n + (m - l), g, self.units, self.y
        return out

    def design(self, l: int, drop_unit: int | None = None):
        """(A, B): rows [1, y(t-1), .., y(t-l)] and targets y(t) for t = m..T-1 (m = the Gram's lag)."""
        m, y = self.lag, self.y
        n = y.shape[0] - m
        keep = [r for r in range(self.k) if r != drop_unit]
        cols = [np.ones((n, 1))] + [y[m - j: m - j + n][:, keep] for j in range(1, l + 1)]
        return np.hstack(cols), y[m:]

    def residual_cp(self, l: int, x: np.ndarray, drop_unit: int | None = None) -> np.ndarray:
        """E'E of the lag-l fit with coefficients x."""
        a, b = self.design(l, drop_unit)
        e = b - a @ x
        ete = e.T @ e
        return (ete + ete.T) / 2

    def blocks(self, l: int, drop_unit: int | None = None):
        k, m = self.k, self.lag
        xi = [0] + [1 + (j - 1) * k + r for j in range(1, l + 1) for r in range(k) if r != drop_unit]
        yi = [1 + m * k + r for r in range(k)]
        g = self.g
        return g[np.ix_(xi, xi)], g[np.ix_(xi, yi)], g[np.ix_(yi, yi)]


GRAM_ROWS_SCHEMA = "folder_name string, date string, lag int, k int, units array<string>, ai int, s array<double>, n long"


def _gram_rows_udf(lag: int, n_buckets: int | None):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        units, y = panel_matrix(pdf, n_buckets)
        if y.shape[0] - lag <= 0 or not units:
            return pd.DataFrame(columns=GRAM_ROWS_COLS)
        pg = PanelGram(units, y, lag)
        p = pg.g.shape[0]
        return pd.DataFrame({"folder_name": pdf["folder_name"].iloc[0], "date": pdf["date"].iloc[0],
                             "lag": np.int32(lag), "k": np.int32(pg.k), "units": [units] * p,
                             "ai": np.arange(p, dtype=np.int32), "s": [pg.g[i, i:] for i in range(p)],
                             "n": np.int64(pg.n)})
    return fn


GRAM_ROWS_COLS = ["folder_name", "date", "lag", "k", "units", "ai", "s", "n"]


def _variable_name(i: Column) -> Column:
    """Name of Gram index ``i`` from the row's lag, K and unit list (layout in the module docstring)."""
    k, lg = F.col("k"), F.col("lag")
    rank = F.when(i <= lg * k, (i - 1) % k + 1).otherwise(i - lg * k)
    unit = F.element_at(F.col("units"), rank.cast("int"))
    return (
        F.when(i == 0, F.lit("1"))
        .when(i <= lg * k, F.concat(unit, F.lit("_lag"), (F.floor((i - 1) / k) + 1).cast("string")))
        .otherwise(F.concat(F.lit("y:"), unit))
    )


def gram_table(panel: DataFrame, lag: int = DEFAULT_MAX_LAG, n_buckets: int | None = None) -> DataFrame:
    """The Gram per panel day: (folder_name, date, a, b, s, n) with a <= b in layout order, variables named
    '1' (constant), '{unit}_lag{j}' (regressor) and 'y:{unit}' (target); s sums a(t)*b(t) over the n target
    buckets t = lag..T-1.

    The per-day step returns one row per Gram row (its upper-triangle entries as an array and the unit list);
    Spark explodes the entries and names both variables with column expressions.
    """
    rows = per_panel_day(panel, _gram_rows_udf(int(lag), n_buckets), GRAM_ROWS_SCHEMA)
    cells = rows.select(*DAY, "lag", "k", "units", "ai", F.posexplode("s").alias("pos", "s"), "n")
    return cells.select(*DAY, _variable_name(F.col("ai")).alias("a"),
                        _variable_name(F.col("ai") + F.col("pos")).alias("b"), "s", "n")


def ols_fit(pg: PanelGram, l: int, drop_unit: int | None = None):
    """Minimum-norm least squares of the lag-l model; returns (X, E'E).

    Solved from the design rows: their cross products square the condition number, which loses the minimum-norm
    solution when units move together.
    """
    x = np.linalg.lstsq(*pg.design(l, drop_unit), rcond=None)[0]
    return x, pg.residual_cp(l, x, drop_unit)


def lag_matrices(x: np.ndarray, k: int, l: int) -> list[np.ndarray]:
    """A_1..A_l with A_j[target, source] from a coefficient matrix whose rows are [const, lag 1 units, ...]."""
    return [x[1 + (j - 1) * k: 1 + j * k, :].T for j in range(1, l + 1)]


def fits_ok(n_target_rows: int, k: int, l: int) -> bool:
    return n_target_rows - k * l - 1 > 0


def select_lag_ols(pg: PanelGram, max_lag: int | None = None):
    """(lag, aic) minimising the Akaike criterion over lags 1..m on the common target rows; (1, None) if none fits."""
    m = pg.lag if max_lag is None else max_lag
    best_l, best_aic = 0, math.inf
    for l in range(1, m + 1):
        if not fits_ok(pg.n, pg.k, l):
            continue
        try:
            ll = gaussian_loglik(ols_fit(pg, l)[1], pg.n)
        except np.linalg.LinAlgError:
            continue
        aic = info_criteria(ll, pg.n, pg.k * pg.k * l + pg.k)[0]
        if aic < best_aic:
            best_l, best_aic = l, aic
    return (best_l, best_aic) if best_l else (1, None)


# ---------------------------------------------------------------------------------- standardised models
def standardized_blocks(pg: PanelGram, l: int, y_shift: float):
    """Blocks of the standardised design [x_s, 1] and target y_s from the raw Gram.

    x_s = (x - mean)/std, y_s = (y - (mean - y_shift*std))/std (stds below 1e-32 replaced by 1).
    Returns (Q, c, yy, sx, sy, my) with Q = A_s'A_s (intercept last), c = A_s'Y_s, yy = Y_s'Y_s.
    """
    ata, atb, btb = pg.blocks(l)
    n = pg.n
    mx = ata[0, 1:] / n
    cxx = ata[1:, 1:] - n * np.outer(mx, mx)
    sx_raw = np.sqrt(np.maximum(np.diag(cxx) / n, 0))
    sx = np.where(sx_raw < STD_FLOOR, 1.0, sx_raw)
    my_raw = atb[0, :] / n
    cyy = btb - n * np.outer(my_raw, my_raw)
    sy_raw = np.sqrt(np.maximum(np.diag(cyy) / n, 0))
    sy = np.where(sy_raw < STD_FLOOR, 1.0, sy_raw)
    cxy = atb[1:, :] - n * np.outer(mx, my_raw)
    ys_mean = y_shift * sy_raw / sy
    px = len(mx)
    q = np.zeros((px + 1, px + 1))
    q[:px, :px] = cxx / np.outer(sx, sx)
    q[px, px] = n
    c = np.zeros((px + 1, atb.shape[1]))
    c[:px, :] = cxy / np.outer(sx, sy)
    c[px, :] = n * ys_mean
    yy = cyy / np.outer(sy, sy) + n * np.outer(ys_mean, ys_mean)
    return q, c, yy, sx, sy, ys_mean


def fit_standardized(pg: PanelGram, l: int, model: str):
    """Coefficients (intercept last, standardised space) and residual E'E of the non-negative or elastic-net model."""
    shift = NONNEG_Y_SHIFT if model == "nonneg" else 0.0
    q, c, yy, sx, sy, _ = standardized_blocks(pg, l, shift)
    if model == "nonneg":
        w = nonneg_quadratic(q, c)
    else:
        n = pg.n
        l1 = ENET_ALPHA * ENET_L1_RATIO * n
        l2 = ENET_ALPHA * (1 - ENET_L1_RATIO) * n
        px = q.shape[0] - 1
        qq = q.copy()
        qq[np.arange(px), np.arange(px)] += l2 / sx ** 2
        pen = np.zeros_like(c)
        pen[:px, :] = l1 / np.outer(sx, sy)
        w = elastic_net_quadratic(qq, c, pen)
    a, b = pg.design(l)
    xs = (a[:, 1:] - mx_of(pg, l)) / sx
    ys = (b - (b.mean(axis=0) - shift * b.std(axis=0))) / sy
    e = ys - np.hstack([xs, np.ones((len(xs), 1))]) @ w
    ete = e.T @ e
    return w, (ete + ete.T) / 2


def mx_of(pg: PanelGram, l: int) -> np.ndarray:
    ata, _, _ = pg.blocks(l)
    return ata[0, 1:] / pg.n


def select_lag_standardized(pg: PanelGram, model: str):
    best_l, best_aic = 0, math.inf
    for l in range(1, pg.lag + 1):
        if pg.n <= 1:
            continue
        try:
            order = descending_mean_order(pg.units, pg.y)
            ll = gaussian_loglik(fit_standardized(pg, l, model)[1][np.ix_(order, order)], pg.n, LEAST_PIVOT)
        except (NotConverged, np.linalg.LinAlgError):
            continue
        aic = info_criteria(ll, pg.n, pg.k * pg.k * l + pg.k)[0]
        if aic < best_aic:
            best_l, best_aic = l, aic
    return (best_l, best_aic) if best_l else (1, None)


# ---------------------------------------------------------------------------------- model summary rows
ALL_KINDS = frozenset({"coef", "ll", "aic", "bic", "hqic", "n", "rss", "sigma", "ldl_l", "ldl_d", "ma",
                       "irf_unit", "irf_std", "fevd"})


class Fit:
    """A panel day's fit at its Gram's lag: lag matrices, intercepts, E'E and the residual covariance."""

    def __init__(self, pg: PanelGram, model: str = "ols"):
        self.pg, self.model = pg, model
        k, l, n = pg.k, pg.lag, pg.n
        if model == "ols":
            if not fits_ok(n, k, l):
                raise ArithmeticError("fewer target buckets than coefficients")
            x, self.ete = ols_fit(pg, l)
            self.sigma = self.ete / (n - k * l - 1)
        else:
            if n <= 1:
                raise ArithmeticError("a single target bucket")
            w, self.ete = fit_standardized(pg, l, model)
            self.sigma = self.ete / (n - 1)
            x = np.vstack([w[-1:, :], w[:-1, :]])
        self.intercepts, self.a_lags = x[0], lag_matrices(x, k, l)
        self.order = descending_mean_order(pg.units, pg.y)
        # Standardised models answer in units of each target's deviation; a constant series counts as 1.
        sd = pg.y[l:].std(axis=0)
        self.deviation = np.ones(k) if model == "ols" else np.where(sd < STD_FLOOR, 1.0, sd)[self.order]
        self.names = [pg.units[r] for r in self.order]

    def ordered(self, m: np.ndarray) -> np.ndarray:
        return m[np.ix_(self.order, self.order)]

    def responses(self, horizon: int) -> list[np.ndarray]:
        """Moving-average matrices 0..horizon, [to, from], units by descending mean."""
        return [self.ordered(p) for p in ma_matrices(self.a_lags, horizon)]

    def factor(self) -> tuple[np.ndarray, np.ndarray]:
        tolerance = {"rel_tol": PIVOT_TOL} if self.model == "ols" else {"abs_tol": LEAST_PIVOT}
        return ldl(self.ordered(self.sigma), **tolerance)


def summarize(pg: PanelGram, model: str = "ols", horizon: int = 5, kinds: frozenset = ALL_KINDS) -> pd.DataFrame:
    """The statistics of the fit at the Gram's lag named in ``kinds``, as long rows (kind, a, b, h, value).

    Only what is asked for is computed, each as one array. A fit that fails or does not converge gives one row of
    kind 'failed'.
    """
    try:
        fit = Fit(pg, model)
    except (ArithmeticError, np.linalg.LinAlgError):
        return pd.DataFrame({"kind": ["failed"], "a": "", "b": "", "h": 0, "value": 1.0})
    units, names, k, n = pg.units, fit.names, pg.k, pg.n
    parts = []

    def add(kind: str, a: list[str], b: list[str], h: int, values) -> None:
        """One row per entry of ``values``: a vector over ``a``, or a matrix over ``a`` x ``b``."""
        if kind in kinds:
            values = np.atleast_1d(np.asarray(values, float))
            first = np.repeat(a, len(b)) if values.ndim == 2 else a
            second = np.tile(b, len(a)) if values.ndim == 2 else b
            parts.append(pd.DataFrame({"kind": kind, "a": first, "b": second, "h": h, "value": values.ravel()}))

    add("coef", units, [""] * k, 0, fit.intercepts)
    for j, matrix in enumerate(fit.a_lags, start=1):
        add("coef", units, units, j, matrix)
    add("n", [""], [""], 0, n)
    add("rss", units, [""] * k, 0, np.diag(fit.ete))
    add("sigma", units, units, 0, fit.sigma)
    if kinds & {"ll", "aic", "bic", "hqic"}:
        ll = gaussian_loglik(fit.ete, n)
        for kind, value in zip(("ll", "aic", "bic", "hqic"), (ll, *info_criteria(ll, n, k * k * pg.lag + k))):
            add(kind, [""], [""], 0, value)
    if kinds & {"ldl_l", "ldl_d", "irf_unit", "irf_std"}:
        lower, d = fit.factor()
        add("ldl_l", names, names, 0, lower)
        add("ldl_d", names, names, 0, d)
    if kinds & {"ma", "irf_unit", "irf_std", "fevd"}:
        psi = fit.responses(horizon)
        for h, p in enumerate(psi):
            add("ma", names, names, h, p)
            if kinds & {"irf_unit", "irf_std"}:
                # Named by the shocked unit first, so the matrices [to, from] are transposed.
                add("irf_unit", names, names, h, (p @ lower).T)
                add("irf_std", names, names, h, (p @ lower * np.sqrt(np.maximum(d, 0)) * fit.deviation).T)
    if "fevd" in kinds:
        lower, d = ldl(fit.ordered(fit.ete / n), PIVOT_TOL)  # from the maximum-likelihood covariance
        total = np.zeros((k, k))
        for h in range(horizon):
            total = total + (psi[h] @ lower) ** 2 * d
            own = total.sum(axis=1, keepdims=True)
            add("fevd", names, names, h, np.divide(total, own, out=np.full_like(total, np.nan), where=own != 0))
    return pd.concat(parts) if parts else pd.DataFrame({"kind": [], "a": [], "b": [], "h": [], "value": []})


MODEL_COLS = ["folder_name", "date", "lag", "kind", "a", "b", "h", "value"]


def selection_max_lag(n_buckets: int, max_lag: int = DEFAULT_MAX_LAG) -> int:
    return n_buckets - 1 if n_buckets <= max_lag else max_lag


def _panel_gram(pdf: pd.DataFrame, n_buckets: int, lag: int) -> PanelGram | None:
    """The panel day's lag-``lag`` Gram, or None when the panel has no ids or no target row."""
    units, y = panel_matrix(pdf, n_buckets)
    if not units or y.shape[0] - lag <= 0:
        return None
    return PanelGram(units, y, lag)


def _select(pg: PanelGram, model: str):
    """(lag, aic) of the best fit; lags whose fit fails or does not converge are passed over."""
    return select_lag_ols(pg) if model == "ols" else select_lag_standardized(pg, model)


def _summary_udf(n_buckets: int, lag: int | str, model: str, horizon: int, kinds: frozenset, max_lag: int):
    select = lag == "aic"
    first = selection_max_lag(n_buckets, max_lag) if select else int(lag)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pg = _panel_gram(pdf, n_buckets, first)
        if pg is None:
            return pd.DataFrame(columns=MODEL_COLS)
        if select:
            pg = pg.refit(_select(pg, model)[0])
        rows = summarize(pg, model, horizon, kinds)
        return rows.assign(folder_name=pdf["folder_name"].iloc[0], date=pdf["date"].iloc[0], lag=pg.lag)[MODEL_COLS]
    return fn


def _select_udf(n_buckets: int, model: str, max_lag: int):
    m = selection_max_lag(n_buckets, max_lag)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pg = _panel_gram(pdf, n_buckets, m)
        if pg is None:
            return pd.DataFrame(columns=["folder_name", "date", "lag", "aic"])
        lag, aic = _select(pg, model)
        return pd.DataFrame({"folder_name": [pdf["folder_name"].iloc[0]], "date": [pdf["date"].iloc[0]],
                             "lag": [int(lag)], "aic": [aic]})
    return fn


def select_order(panel: DataFrame, n_buckets: int, model: str = "ols", max_lag: int = DEFAULT_MAX_LAG) -> DataFrame:
    """(folder_name, date, lag, aic): the Akaike-best lag 1..m per panel day on common target rows t = m..T-1."""
    return per_panel_day(panel, _select_udf(n_buckets, model, max_lag),
                         "folder_name string, date string, lag int, aic double")


def model_summary(panel: DataFrame, n_buckets: int, lag: int | str = 1, model: str = "ols",
                  horizon: int = 5, kinds=ALL_KINDS, max_lag: int = DEFAULT_MAX_LAG) -> DataFrame:
    """Long table of the statistics (``kinds``) of the fit per panel day.

    ``lag`` is a fixed lag, or 'aic' to choose each day's lag 1..m by the Akaike criterion on the common target
    rows and refit it on all rows, from the one lag-m Gram.
    """
    return per_panel_day(panel, _summary_udf(n_buckets, lag, model, horizon, frozenset(kinds), max_lag), MODEL_SCHEMA)


# ---------------------------------------------------------------------------------- influence responses
RESPONSE_COLS = ["folder_name", "date", "origin", "destination", "response", "k"]


def _response_udf(n_buckets: int, model: str, max_lag: int):
    m = selection_max_lag(n_buckets, max_lag)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        units = sorted(pdf["unique_id"].dropna().unique().tolist())
        response = np.full((len(units), len(units)), np.nan)  # [origin, destination]
        pg = _panel_gram(pdf, n_buckets, m)
        if pg is not None:
            try:
                fit = Fit(pg.refit(_select(pg, model)[0]), model)
                response[np.ix_(fit.order, fit.order)] = (fit.responses(1)[1] @ fit.factor()[0]).T
            except (ArithmeticError, np.linalg.LinAlgError):
                pass  # this day's network is all zero; other days go on
        return pd.DataFrame({
            "folder_name": pdf["folder_name"].iloc[0], "date": pdf["date"].iloc[0],
            "origin": np.repeat(units, len(units)), "destination": np.tile(units, len(units)),
            "response": pd.array(response.ravel(), dtype="Float64"), "k": np.int32(len(units)),
        }, columns=RESPONSE_COLS)
    return fn


def dense_responses(panel: DataFrame, n_buckets: int, model: str = "ols", max_lag: int = DEFAULT_MAX_LAG) -> DataFrame:
    """Every ordered id pair (origin, destination) of every panel day with the one-step orthogonal unit-shock
    response of destination to origin at the Akaike lag (null where the fit fails) and the day's id count k."""
    return per_panel_day(panel, _response_udf(n_buckets, model, max_lag),
                         "folder_name string, date string, origin string, destination string, response double, k int")


# ---------------------------------------------------------------------------------- granger causality
GRANGER_COLS = ["folder_name", "date", "cause", "effect", "w", "df", "p"]


def _granger_udf(n_buckets: int, lag: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pg = _panel_gram(pdf, n_buckets, lag)
        if pg is None:
            return pd.DataFrame(columns=GRANGER_COLS)
        k, l, n = pg.k, pg.lag, pg.n
        rows = []
        if not fits_ok(n, k, l) or k < 2:
            return pd.DataFrame(rows, columns=GRANGER_COLS)
        _, ete = ols_fit(pg, l)
        rss1 = np.diag(ete)
        for c in range(k):
            _, ete0 = ols_fit(pg, l, drop_unit=c)
            for e in range(k):
                if e == c:
                    continue
                w = (ete0[e, e] - rss1[e]) * (n - k * l - 1) / rss1[e] if rss1[e] != 0 else float("nan")
                rows.append({"folder_name": pdf["folder_name"].iloc[0], "date": pdf["date"].iloc[0],
                             "cause": pg.units[c], "effect": pg.units[e], "w": float(w), "df": k,
                             "p": chi2_sf(float(w), k) if math.isfinite(w) else float("nan")})
        return pd.DataFrame(rows, columns=GRANGER_COLS)
    return fn


def granger(panel: DataFrame, n_buckets: int, lag: int = 1) -> DataFrame:
    """Wald value and chi-square p-value of "cause's past improves effect's fit" for every ordered unit pair."""
    return per_panel_day(panel, _granger_udf(n_buckets, int(lag)),
                         "folder_name string, date string, cause string, effect string, w double, df int, p double")


# ---------------------------------------------------------------------------------- second pass in Spark
def coefficients(summary: DataFrame) -> DataFrame:
    """(folder_name, date, target, source, j, coef) from a model summary ('' and 0 for the intercept)."""
    return summary.filter(F.col("kind") == "coef").select(
        *DAY, F.col("a").alias("target"), F.col("b").alias("source"), F.col("h").alias("j"), F.col("value").alias("coef")
    )


def predictions(panel: DataFrame, coef: DataFrame, lag: int, n_buckets: int) -> DataFrame:
    """One-step predictions yhat = intercept + sum coef * y[t-j, source], observed y and the residual, t = lag..T-1.

    A grouped sum over one join of the lagged panel with the coefficients; the intercept is the coefficient of a
    regressor that is always 1.
    """
    from footfall.operators.panel import lag_features

    ones = panel.filter(F.col("t") >= lag).select(*DAY, "t", F.lit("").alias("source"), F.lit(0).alias("j"), F.lit(1).cast("long").alias("x")).distinct()
    x = lag_features(panel, lag, n_buckets).withColumnRenamed("unique_id", "source").unionByName(ones)
    yhat = x.join(coef, [*DAY, "source", "j"]).groupBy(*DAY, "target", "t").agg(F.sum(F.col("coef") * F.col("x")).alias("yhat"))
    y = panel.select(*DAY, F.col("unique_id").alias("target"), "t", F.col("y").cast("double").alias("y"))
    return yhat.join(y, [*DAY, "target", "t"]).select(*DAY, "target", F.col("t").cast("int").alias("t"), "y", "yhat",
                                                      (F.col("y") - F.col("yhat")).alias("resid"))


def residual_ss(pred: DataFrame) -> DataFrame:
    return pred.groupBy(*DAY, "target").agg(F.sum(F.col("resid") * F.col("resid")).alias("rss"),
                                            F.count(F.lit(1)).alias("n"))


def residual_covariance(pred: DataFrame, lag: int) -> DataFrame:
    """s[a, b] = sum_t e[t,a] e[t,b] / (n - K*l - 1), both orders, by a self-join of residuals on (day, t)."""
    e1 = pred.select(*DAY, "t", F.col("target").alias("a"), F.col("resid").alias("ea"))
    e2 = pred.select(*DAY, "t", F.col("target").alias("b"), F.col("resid").alias("eb"))
    k = pred.select(*DAY, "target").distinct().groupBy(*DAY).agg(F.count(F.lit(1)).alias("K"))
    s = e1.join(e2, [*DAY, "t"]).groupBy(*DAY, "a", "b").agg(
        F.sum(F.col("ea") * F.col("eb")).alias("sxy"), F.count(F.lit(1)).alias("n")
    )
    return s.join(k, DAY).select(*DAY, "a", "b", (F.col("sxy") / (F.col("n") - F.col("K") * lag - 1)).alias("s"))
