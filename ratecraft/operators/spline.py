"""Penalised cubic regression spline trend with a confidence band (Eilers and Marx 1996).

For inputs too large for LOESS (every user-period pair, or long series),
the curve is a cubic B-spline with a penalty on changes of its slope. Knots
and grid follow the data, so that a few stray values of x take hardly any of
them. All work that grows with the data is two Spark aggregations: quantiles
for the knots, and the basis, evaluated as column expressions and summed into
the Gram matrix ``X'X``, ``X'y``, ``y'y`` and ``n`` per group. What reaches the
driver is that fixed-size summary (``basis x basis`` numbers per group); the
penalty is chosen by generalised cross-validation, and the band uses the
Bayesian posterior variance ``sigma^2 b' (X'X + lambda P)^-1 b``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Z95 = 1.959963984540054
#: Penalties to choose from; the least still keeps the curve calm between values of x without data.
LAMBDAS = [10.0 ** e for e in np.arange(-3, 6.01, 0.25)]


#: Quantiles of x from whose distinct values the knots are taken.
LEVELS = 200


def _follow(values: list[float], count: int) -> np.ndarray:
    """``count`` ascending places from the first to the last value, dense where the values are."""
    return np.interp(np.linspace(0, len(values) - 1, count), np.arange(len(values)), values)


def _clamped(values: list[float], basis: int) -> np.ndarray:
    """Knots of ``basis`` cubic splines, the first and last one four times.

    The outermost stretches get knots of their own, so that a far value there
    bends no curve but its own.
    """
    inner = _follow(values, basis - 2)
    if len(values) > 3:
        inner = np.concatenate((values[:1], _follow(values[1:-1], basis - 4), values[-1:]))
    return np.concatenate(([inner[0]] * 3, inner, [inner[-1]] * 3))


def _basis_np(x: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Values of the cubic splines at ``x``, one column each, by the Cox-de Boor recursion."""
    b = np.array([(t[i] <= x) & ((x < t[i + 1]) | (t[i + 1] == t[-1])) & (t[i] < t[i + 1]) for i in range(len(t) - 1)], float)
    for d in (1, 2, 3):
        up = [(x - t[i]) / (t[i + d] - t[i]) if t[i + d] > t[i] else np.zeros_like(x) for i in range(len(t) - d)]
        b = np.array([up[i] * b[i] + (1 - up[i + 1]) * b[i + 1] for i in range(len(t) - d - 1)])
    return b.T


def _with_basis(df: DataFrame, basis: int) -> DataFrame:
    """Add ``_b0``, ``_b1``, ...: the splines on the knots ``_t`` at ``_x``, one projection for each degree."""
    kept, x, t, size = df.columns, F.col("_x"), lambda i: F.get("_t", F.lit(i)), basis + 4
    last = t(size - 1)
    df = df.select(*kept, *[((t(i) <= x) & ((x < t(i + 1)) | (t(i + 1) == last)) & (t(i) < t(i + 1))).cast("double").alias(f"_b{i}")
                            for i in range(size - 1)])
    for d in (1, 2, 3):
        up = [F.when(t(i + d) > t(i), (x - t(i)) / (t(i + d) - t(i))).otherwise(0.0) for i in range(size - d)]
        df = df.select(*kept, *[(up[i] * F.col(f"_b{i}") + (1 - up[i + 1]) * F.col(f"_b{i + 1}")).alias(f"_b{i}")
                                for i in range(size - d - 1)])
    return df


def _penalty(t: np.ndarray) -> np.ndarray:
    """Squared changes of slope between neighbouring coefficients, for each unit of the usual knot distance."""
    at = (t[1:-3] + t[2:-2] + t[3:-1]) / 3
    at = at / np.median(np.diff(at))
    slopes = np.diff(np.eye(len(at)), axis=0) / np.diff(at)[:, None]
    bends = np.diff(slopes, axis=0) / np.sqrt((at[2:] - at[:-2]) / 2)[:, None]
    return bends.T @ bends


def spline_trend(df: DataFrame, x: str, y: str, by: list[str] | None = None,
                 basis: int = 12, points: int = 80) -> DataFrame:
    """``by..., point, x, smooth, se, lower, upper, support`` on a grid of ``points`` per group.

    The grid runs from the smallest to the largest x and is dense where the
    data is. ``support`` is the number of rows that bear on a grid point, each
    weighted by how near it is; where it is about 0, the curve only bridges a gap.
    """
    spark = df.sparkSession
    out_g = list(by) if by else []
    if not out_g:
        df = df.withColumn("_g", F.lit(0))
    g = out_g or ["_g"]
    data = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *g, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    levels = F.array(*[F.lit(i / LEVELS) for i in range(LEVELS + 1)])
    spread = data.groupBy(*g).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.percentile_approx("_x", levels).alias("_q"))
    values = F.array_sort(F.array_distinct(F.concat(F.array("_lo", "_hi"), "_q")))
    spread = spread.where(F.col("_hi") > F.col("_lo")).select(*g, values.alias("_v")).collect()
    nb = basis
    group_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data.select(*g).schema.fields)
    knots = spark.createDataFrame([(*r[:-1], _clamped(r["_v"], nb).tolist(), r["_v"]) for r in spread],
                                  f"{group_schema}, _t array<double>, _v array<double>")
    # Rows with the same x have the same basis, which is computed once for them.
    alike = data.groupBy(*g, "_x").agg(F.count("*").alias("_w"), F.sum("_y").alias("_y"), F.sum(F.col("_y") * F.col("_y")).alias("_yy"))
    # One row per group, so the knots are bounded by the number of groups.
    staged = _with_basis(alike.join(F.broadcast(knots), g, "inner"), nb)
    sums = ([F.sum(F.col("_w") * F.col(f"_b{i}") * F.col(f"_b{j}")).alias(f"_g{i}_{j}") for i in range(nb) for j in range(i, nb)]
            + [F.sum(F.col(f"_b{i}") * F.col("_y")).alias(f"_r{i}") for i in range(nb)]
            + [F.sum("_yy").alias("_yy"), F.sum("_w").alias("_n"), F.first("_t").alias("_t"), F.first("_v").alias("_v")]
            + [F.sum(F.col("_w") * F.col(f"_b{i}")).alias(f"_s{i}") for i in range(nb)])
    summaries = staged.groupBy(*g).agg(*sums).collect()

    rows = []
    for s in summaries:
        xtx = np.zeros((nb, nb))
        for i in range(nb):
            for j in range(i, nb):
                xtx[i, j] = xtx[j, i] = s[f"_g{i}_{j}"]
        xty = np.array([s[f"_r{i}"] for i in range(nb)])
        n, yy, t = s["_n"], s["_yy"], np.array(s["_t"])
        penalty = _penalty(t)
        best = None
        for lam in LAMBDAS:
            a = xtx + lam * penalty
            try:
                a_inv = np.linalg.inv(a)
            except np.linalg.LinAlgError:
                continue
            beta = a_inv @ xty
            rss = max(yy - 2 * beta @ xty + beta @ xtx @ beta, 0.0)
            edf = float(np.trace(a_inv @ xtx))
            if n - edf <= 0:
                continue
            gcv = n * rss / (n - edf) ** 2
            if best is None or gcv < best[0]:
                best = (gcv, beta, a_inv, rss, edf)
        if best is None:
            continue
        _, beta, a_inv, rss, edf = best
        sigma2 = rss / (n - edf)
        grid = _follow(s["_v"], points)
        bx = _basis_np(grid, t)
        support = bx @ np.array([s[f"_s{i}"] for i in range(nb)])
        fit = bx @ beta
        se = np.sqrt(np.maximum(np.einsum("ij,jk,ik->i", bx, a_inv, bx) * sigma2, 0.0))
        key = tuple(s[c] for c in out_g)
        for p in range(points):
            rows.append(key + (p, float(grid[p]), float(fit[p]), float(se[p]),
                               float(fit[p] - Z95 * se[p]), float(fit[p] + Z95 * se[p]), float(support[p])))
    schema = df.select(*out_g).schema
    cols = "point int, x double, smooth double, se double, lower double, upper double, support double"
    if out_g:
        head = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        cols = f"{head}, {cols}"
    return spark.createDataFrame(rows, cols)
