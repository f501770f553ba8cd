"""LOESS trend fits against an exact rational brute force, and band sanity."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from starlog.operators.smoothing import fit_series, grid_of, local_weights, smooth


def exact_fit(xs, ys, at, span=0.75):
    """Weighted least-squares quadratic intercept, solved exactly in rationals."""
    w, dmax = local_weights(xs, at, span)
    if np.count_nonzero(w > 0) < 3:
        return None
    rows = [(Fraction(float(wi)), Fraction(float(zi)), Fraction(float(yi)))
            for wi, zi, yi in zip(w, (xs - at) / dmax, ys) if wi > 0]
    a = [[sum(wi * zi ** (i + j) for wi, zi, _ in rows) for j in range(3)] for i in range(3)]
    b = [sum(wi * zi ** i * yi for wi, zi, yi in rows) for i in range(3)]
    for col in range(3):
        piv = next(r for r in range(col, 3) if a[r][col] != 0)
        a[col], a[piv] = a[piv], a[col]
        b[col], b[piv] = b[piv], b[col]
        for r in range(3):
            if r != col and a[r][col] != 0:
                f = a[r][col] / a[col][col]
                a[r] = [x - f * y for x, y in zip(a[r], a[col])]
                b[r] -= f * b[col]
    return float(b[0] / a[0][0])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fit_matches_exact_solution(seed):
    rng = np.random.default_rng(seed)
    xs = np.sort(rng.choice(np.arange(1900, 2020), size=25, replace=False)).astype(float)
    ys = rng.normal(3.5, 0.7, len(xs))
    got = fit_series(xs, ys)
    for g, x, f in zip(got["grid"], got["x"], got["fit"]):
        want = exact_fit(xs, ys, x)
        assert (f is None) == (want is None)
        if want is not None:
            assert f == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_quadratic_data_is_reproduced():
    xs = np.arange(10, dtype=float)
    ys = 2 + 0.5 * xs - 0.1 * xs ** 2
    got = fit_series(xs, ys)
    for x, f in zip(got["x"], got["fit"]):
        assert f == pytest.approx(2 + 0.5 * x - 0.1 * x * x, rel=1e-9)


def test_degenerate_series_give_null():
    one = fit_series(np.array([2000.0]), np.array([3.0]))
    assert len(one) == 80 and set(one["x"]) == {2000.0}
    assert all(f is None for f in one["fit"])
    two = fit_series(np.array([1.0, 2.0]), np.array([3.0, 4.0]))
    assert all(f is None for f in two["fit"])


def test_grid_spans_min_to_max():
    g = grid_of(np.array([3.0, 10.0, 5.0]))
    assert len(g) == 80 and g[0] == 3.0 and g[-1] == pytest.approx(10.0)


def test_band_contains_fit_and_narrows_with_less_noise():
    rng = np.random.default_rng(7)
    xs = np.arange(40, dtype=float)
    noisy = fit_series(xs, np.sin(xs / 6) + rng.normal(0, 0.3, 40), band=True)
    quiet = fit_series(xs, np.sin(xs / 6) + rng.normal(0, 0.03, 40), band=True)
    for frame in (noisy, quiet):
        ok = frame["fit"].notna()
        assert ok.any()
        assert (frame.loc[ok, "lower"] <= frame.loc[ok, "fit"]).all()
        assert (frame.loc[ok, "fit"] <= frame.loc[ok, "upper"]).all()
    assert quiet["se"].dropna().mean() < noisy["se"].dropna().mean()


def test_series_are_fitted_independently(spark):
    rows = [("a", float(x), float(x % 3)) for x in range(12)] + \
           [(None, float(x), 1.0 + x) for x in range(6)]
    df = spark.createDataFrame(rows, "s string, x double, y double")
    out = smooth(df, ["s"], "x", "y", "s string").toPandas()
    assert len(out) == 160
    for key, part in (("a", [r for r in rows if r[0] == "a"]),
                      (None, [r for r in rows if r[0] is None])):
        xs = np.array([r[1] for r in part])
        ys = np.array([r[2] for r in part])
        want = fit_series(xs, ys)
        got = out[out["s"].isna()] if key is None else out[out["s"] == key]
        got = got.sort_values("grid")
        for f, w in zip(got["fit"], want["fit"]):
            assert (pd.isna(f) and w is None) or f == pytest.approx(w, rel=1e-12)
