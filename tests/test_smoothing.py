"""LOESS against a NumPy weighted least-squares fit; spline on a known curve."""

import numpy as np
import pytest

from ratecraft.operators.loess import loess, loess_at_points, smooth_band
from ratecraft.operators import spline
from ratecraft.operators.spline import spline_trend


def _brute(xs, ys, x0, span):
    n = len(xs)
    q = int(np.floor(span * n + 1e-5))
    if x0 < xs.min() or x0 > xs.max() or q < 1:
        return None
    d = np.abs(xs - x0)
    h = np.sort(d)[q - 1]
    u = (xs - x0) / h
    w = np.where(d < h, (1 - np.abs(u) ** 3) ** 3, 0)
    deg = min(2, int((w > 0).sum()) - 1)
    X = np.vander(u, deg + 1, increasing=True)
    return np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (w * ys))[0]


def test_square_edge_case(spark):
    s = spark.createDataFrame([(float(x), float(x * x)) for x in range(1, 21)], "x double, y double")
    at = spark.createDataFrame([(7.5,), (21.0,)], "x0 double")
    got = {r["x0"]: r["fit"] for r in loess(s, at, 0.5).collect()}
    assert got == {7.5: pytest.approx(56.25)}


@pytest.mark.parametrize("span", [0.05, 0.3, 0.9])
def test_matches_numpy(spark, span):
    rng = np.random.default_rng(3)
    xs = np.sort(rng.choice(np.arange(0, 2000), 150, replace=False)).astype(float) * 604800
    ys = np.sin(xs / 2e8) + rng.normal(0, 0.1, len(xs))
    s = spark.createDataFrame([(float(a), float(b), "g") for a, b in zip(xs, ys)], "x double, y double, g string")
    for r in loess_at_points(s, span, by=["g"]).collect():
        assert r["smooth"] == pytest.approx(_brute(xs, ys, r["x"], span), abs=1e-9)


def test_band_and_spline_follow_a_line(spark):
    rows = [(float(x), 2.0 * x + 1.0 + (0.1 if x % 2 else -0.1)) for x in range(200)]
    s = spark.createDataFrame(rows, "x double, y double")
    band = smooth_band(s, 0.5, points=10).collect()
    assert len(band) == 10
    for r in band:
        assert r["smooth"] == pytest.approx(2 * r["x"] + 1, abs=0.2) and r["lower"] <= r["smooth"] <= r["upper"]
    fit = spline_trend(s, "x", "y", points=10).collect()
    assert len(fit) == 10
    for r in fit:
        assert r["smooth"] == pytest.approx(2 * r["x"] + 1, abs=0.2) and r["se"] >= 0


def test_stray_times_leave_the_spline_as_it_is(spark):
    day = 86400.0
    rows = [(9000 * day + 7 * day * i, float(np.sin(i / 60))) for i in range(800)]
    stray = [(0.0, 1.0), (24900 * day, -1.0)]
    plain, strayed = (spline_trend(spark.createDataFrame(r, "x double, y double"), "x", "y").collect() for r in (rows, rows + stray))
    inside = [r for r in strayed if rows[20][0] <= r["x"] <= rows[-20][0]]
    assert len(inside) > 70
    near = np.interp([r["x"] for r in inside], [r["x"] for r in plain], [r["smooth"] for r in plain])
    assert np.abs(near - [r["smooth"] for r in inside]).max() < 0.1
    assert min(r["support"] for r in inside) > 10 > strayed[0]["support"]


def test_spline_resolves_small_counts(spark):
    # Nearly all values of x are between 1 and 10; y bends at 4.
    rows = [(float(x), float(min(x, 4))) for x in range(1, 11) for _ in range(100 // x)] + [(216.0, 4.0)]
    fit = spline_trend(spark.createDataFrame(rows, "x double, y double"), "x", "y").collect()
    small = [r for r in fit if r["x"] <= 10]
    assert len(small) > 60
    assert all(abs(r["smooth"] - min(r["x"], 4)) < 0.25 for r in small)


def test_spline_computes_the_basis_once_for_equal_x(spark, monkeypatch):
    rows = [(float(x), float(np.sin(x / 9)) + n / 10) for x in range(40) for n in range(x % 5 + 1)]
    sizes, with_basis = [], spline._with_basis
    monkeypatch.setattr(spline, "_with_basis", lambda df, basis: sizes.append(df.count()) or with_basis(df, basis))
    fit = spline_trend(spark.createDataFrame(rows, "x double, y double"), "x", "y").collect()
    assert sizes == [40]
    assert sum(r["support"] for r in fit) > 0 and all(r["se"] > 0 for r in fit)
