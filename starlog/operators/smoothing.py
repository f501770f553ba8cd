"""Local quadratic (LOESS) trend curves and their confidence bands.

Inputs are aggregated series — one point per distinct x (a year, a week), so a
series has at most as many points as there are distinct keys, however many facts
went into them.  Series are grouped by key and fitted in parallel, one pandas
call per series.

At each of 80 grid points spread evenly from the smallest to the largest x, the
``floor(span * m)`` points nearest the grid point are kept, their distance is
scaled by the largest kept distance to z, and weights are tricube
``(1 - |z|^3)^3``.  The fit is the intercept of the weighted least-squares
quadratic in the signed scaled offset, solved by Cramer's rule; it is NULL when
fewer than three points carry weight.
"""

from __future__ import annotations

import math
from decimal import Decimal, localcontext
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

GRID_POINTS = 80
SPAN = 0.75
# Two-sided 95% normal quantile.
Z_975 = 1.959963984540054


def local_weights(xs: np.ndarray, at: float, span: float = SPAN) -> tuple[np.ndarray, float]:
    """Tricube weights of all points for a fit at ``at`` and the scaling distance."""
    m = len(xs)
    q = int(math.floor(span * m))
    if q < 1:
        return np.zeros(m), 0.0
    dist = np.abs(xs - at)
    dmax = float(np.sort(dist)[q - 1])
    if dmax <= 0:
        return np.zeros(m), 0.0
    z = dist / dmax
    w = np.where(z < 1, (1 - z ** 3) ** 3, 0.0)
    return w, dmax


def local_operator(xs: np.ndarray, at: float, span: float = SPAN) -> np.ndarray | None:
    """Row vector l with fit(at) = l . y, or None when fewer than 3 points have weight."""
    w, dmax = local_weights(xs, at, span)
    if np.count_nonzero(w > 0) < 3:
        return None
    z = (xs - at) / dmax
    s = [float(np.sum(w * z ** k)) for k in range(5)]
    det = (s[0] * (s[2] * s[4] - s[3] * s[3]) - s[1] * (s[1] * s[4] - s[3] * s[2])
           + s[2] * (s[1] * s[3] - s[2] * s[2]))
    if det == 0:
        return None
    # First row of the inverse normal matrix (cofactors / det), applied to W X^T.
    c0 = (s[2] * s[4] - s[3] * s[3]) / det
    c1 = -(s[1] * s[4] - s[2] * s[3]) / det
    c2 = (s[1] * s[3] - s[2] * s[2]) / det
    return w * (c0 + c1 * z + c2 * z * z)


def local_fit(xs: np.ndarray, ys: np.ndarray, at: float, span: float = SPAN) -> float | None:
    """Intercept of the weighted local quadratic at ``at`` by Cramer's rule.

    Weights and offsets are doubles; the moment sums and the 3x3 solve run in
    160-digit decimal arithmetic, so the result is the correctly rounded solution
    for those doubles even where few points carry weight and the system is
    nearly singular (where plain double sums lose several digits).
    """
    w, dmax = local_weights(xs, at, span)
    keep = w > 0
    if np.count_nonzero(keep) < 3:
        return None
    z = (xs[keep] - at) / dmax
    with localcontext() as ctx:
        ctx.prec = 160
        wd = [Decimal(float(v)) for v in w[keep]]
        zd = [Decimal(float(v)) for v in z]
        yd = [Decimal(float(v)) for v in ys[keep]]
        s = [Decimal(0)] * 5
        t = [Decimal(0)] * 3
        for wi, zi, yi in zip(wd, zd, yd):
            p = wi
            for k in range(5):
                s[k] += p
                if k < 3:
                    t[k] += p * yi
                p *= zi
        det = (s[0] * (s[2] * s[4] - s[3] * s[3]) - s[1] * (s[1] * s[4] - s[3] * s[2])
               + s[2] * (s[1] * s[3] - s[2] * s[2]))
        if det == 0:
            return None
        num = (t[0] * (s[2] * s[4] - s[3] * s[3]) - s[1] * (t[1] * s[4] - s[3] * t[2])
               + s[2] * (t[1] * s[3] - s[2] * t[2]))
        return float(num / det)


def grid_of(xs: np.ndarray, points: int = GRID_POINTS) -> np.ndarray:
    lo, hi = float(np.min(xs)), float(np.max(xs))
    step = (hi - lo) / (points - 1)
    return lo + np.arange(points) * step


def t_quantile_975(df: float) -> float:
    """Upper 97.5% point of Student's t (series expansion in 1/df)."""
    if not df or df <= 0 or not math.isfinite(df):
        return Z_975
    z = Z_975
    g1 = (z ** 3 + z) / 4
    g2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96
    g3 = (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384
    g4 = (79 * z ** 9 + 776 * z ** 7 + 1482 * z ** 5 - 1920 * z ** 3 - 945 * z) / 92160
    return z + g1 / df + g2 / df ** 2 + g3 / df ** 3 + g4 / df ** 4


def fit_series(xs: np.ndarray, ys: np.ndarray, band: bool = False,
               span: float = SPAN, points: int = GRID_POINTS) -> pd.DataFrame:
    """Fitted curve on the grid for one series (and the 95% band if asked)."""
    order = np.argsort(xs, kind="stable")
    xs, ys = xs[order].astype(float), ys[order].astype(float)
    grid = grid_of(xs, points)
    ops = [local_operator(xs, g, span) for g in grid]
    fit = [local_fit(xs, ys, g, span) for g in grid]
    out = {"grid": np.arange(points, dtype=np.int32), "x": grid, "fit": fit}
    if band:
        se = [None] * points
        lower = [None] * points
        upper = [None] * points
        at_data = [local_operator(xs, x, span) for x in xs]
        if all(op is not None for op in at_data) and len(xs) > 0:
            L = np.vstack(at_data)
            resid_op = np.eye(len(xs)) - L
            rtr = resid_op.T @ resid_op
            delta1 = float(np.trace(rtr))
            delta2 = float(np.trace(rtr @ rtr))
            rss = float(np.sum((resid_op @ ys) ** 2))
            if delta1 > 0 and delta2 > 0:
                s = math.sqrt(rss / delta1)
                t = t_quantile_975(delta1 * delta1 / delta2)
                for i, op in enumerate(ops):
                    if op is not None:
                        se[i] = s * float(np.sqrt(np.sum(op * op)))
                        lower[i] = fit[i] - t * se[i]
                        upper[i] = fit[i] + t * se[i]
        out.update({"se": se, "lower": lower, "upper": upper})
    return pd.DataFrame(out)


def smooth(points_df: DataFrame, series_cols: Sequence[str], x: str, y: str,
           series_schema: str, band: bool = False) -> DataFrame:
    """Fit every series of ``points_df`` (one row per series and distinct x)."""
    cols = list(series_cols)
    extra = ", se double, lower double, upper double" if band else ""
    schema = f"{series_schema}, grid int, x double, fit double{extra}"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[pdf[x].notna()]
        if pdf.empty:
            return pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])
        res = fit_series(pdf[x].to_numpy(dtype=float), pdf[y].to_numpy(dtype=float), band)
        for c in cols:
            res.insert(0, c, pdf[c].iloc[0])
        return res[[c.strip().split()[0] for c in schema.split(",")]]

    return points_df.where(points_df[x].isNotNull()).groupBy(*cols).applyInPandas(run, schema)
