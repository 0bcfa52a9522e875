"""Additive rating effects: fitting, applying, and sweeping a penalty without refitting.

An effect is one offset per level of a key, fitted on the residual that the
earlier effects leave: ``sum(residual) / (n + lambda)`` per level. Null key
values form a level of their own and match null when applied.

A penalty sweep does not refit per candidate. Per level it aggregates the
training count ``n`` and residual sum ``S`` and the test count ``m``, sum
``T`` and sum of squares ``Q`` once; with ``b = S / (n + lambda)`` the test
error is ``sqrt(sum(Q - 2 b T + m b^2) / sum(m))``. Every candidate is one
more SUM in a single aggregation over the per-level table, so the cost does
not grow with the data times the grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"


def fit_effect(rows: DataFrame, key: str, resid: str = "r", lam: float = 0.0) -> DataFrame:
    """Columns ``key, n, resid_sum, effect`` over rows with a non-null residual."""
    return (rows.where(F.col(resid).isNotNull())
            .groupBy(key)
            .agg(F.count("*").alias("n"), F.sum(resid).alias("resid_sum"))
            .withColumn("effect", F.col("resid_sum") / (F.col("n") + F.lit(float(lam)))))


def lookup_effect(rows: DataFrame, effect: DataFrame, key: str, name: str,
                  value: str = "effect") -> DataFrame:
    """Left-join one effect column by ``key``, null matching null; unseen levels give null."""
    e = effect.select(F.col(key).alias("_k"), F.col(value).alias(name))
    return rows.join(e, rows[key].eqNullSafe(e["_k"]), "left").drop("_k")


def subtract_effect(rows: DataFrame, effect: DataFrame, key: str, resid: str = "r",
                    value: str = "effect") -> DataFrame:
    """Replace the residual with residual minus the effect of the row's level."""
    return (lookup_effect(rows, effect, key, "_b", value)
            .withColumn(resid, F.col(resid) - F.col("_b")).drop("_b"))


def level_moments(rows: DataFrame, key: str, resid: str = "r", split: str = "split") -> DataFrame:
    """Per level: train n and S; test m, T and Q over scored rows; and unscored test rows."""
    is_train = F.col(split) == TRAIN
    is_test = F.col(split) == TEST
    scored = F.col(resid).isNotNull()
    return rows.groupBy(key).agg(
        F.sum(F.when(is_train & scored, 1).otherwise(0)).alias("n"),
        F.sum(F.when(is_train & scored, F.col(resid)).otherwise(0.0)).alias("S"),
        F.sum(F.when(is_test & scored, 1).otherwise(0)).alias("m"),
        F.sum(F.when(is_test & scored, F.col(resid)).otherwise(0.0)).alias("T"),
        F.sum(F.when(is_test & scored, F.col(resid) * F.col(resid)).otherwise(0.0)).alias("Q"),
        F.sum(F.when(is_test & ~scored, 1).otherwise(0)).alias("u"),
    )


def penalty_curve(moments: DataFrame, grid: list[float], param: str = "lambda") -> DataFrame:
    """Test RMSE per penalty: rows ``param, rmse, unscored``; rmse null when any test row is unscored."""
    seen = F.col("n") > 0
    sums = []
    for j, lam in enumerate(grid):
        b = F.col("S") / (F.col("n") + F.lit(float(lam)))
        term = F.col("Q") - 2 * b * F.col("T") + F.col("m") * b * b
        sums.append(F.sum(F.when(seen, term).otherwise(0.0)).alias(f"sse_{j}"))
    agg = moments.agg(
        F.sum(F.when(seen, F.col("m")).otherwise(0)).alias("M"),
        (F.sum("u") + F.sum(F.when(~seen, F.col("m")).otherwise(0))).alias("U"),
        *sums,
    )
    stack = ", ".join(f"{float(lam)!r}D, sse_{j}" for j, lam in enumerate(grid))
    long = agg.selectExpr("M", "U", f"stack({len(grid)}, {stack}) as ({param}, sse)")
    rmse = F.when((F.col("U") == 0) & (F.col("M") > 0), F.sqrt(F.greatest(F.col("sse"), F.lit(0.0)) / F.col("M")))
    return long.select(F.col(param).cast("double").alias(param), rmse.alias("rmse"),
                       F.col("U").cast("bigint").alias("unscored"))


def screen_effects(rows: DataFrame, levels: dict[str, tuple[Column, Column]], lambdas: list[float]) -> DataFrame:
    """Whether each of several effects, fitted alone on the residual ``r``, lowers the test error.

    ``levels`` names each candidate's level by a text and a number; nulls are
    levels too. All candidates are fitted from one aggregation of the rows. Test
    levels without training rows have no effect. Returns candidate, lambda (the
    best penalty, the smallest on ties), rmse, baseline_rmse (without any
    candidate) and keep: an effect that is best under the largest penalty is not kept.
    """
    named = F.array(*[F.struct(F.lit(name).alias("candidate"), text.cast("string").alias("text"), number.cast("long").alias("number"))
                      for name, (text, number) in levels.items()])
    moments = level_moments(rows.select("split", "r", F.explode(named).alias("level")), "level")
    effect = {lam: F.when(F.col("n") > 0, F.col("S") / (F.col("n") + F.lit(float(lam)))).otherwise(0.0) for lam in lambdas}
    errors = moments.groupBy("level.candidate").agg(
        F.sum("m").alias("rows"), F.sum("Q").alias("baseline"),
        F.array(*[F.struct(F.sum(F.col("Q") - 2 * b * F.col("T") + F.col("m") * b * b).alias("error"), F.lit(float(lam)).alias("lambda"))
                  for lam, b in effect.items()]).alias("tried"))
    best = errors.select("candidate", F.array_min("tried").alias("best"), *[
        F.sqrt(F.greatest(c, F.lit(0.0)) / F.nullif(F.col("rows"), F.lit(0))).alias(name)
        for c, name in ((F.array_min("tried")["error"], "rmse"), (F.col("baseline"), "baseline_rmse"))])
    keep = (F.col("rmse") < F.col("baseline_rmse")) & (F.col("best.lambda") < max(lambdas))
    return best.select("candidate", "best.lambda", "rmse", "baseline_rmse", F.coalesce(keep, F.lit(False)).alias("keep"))


def best_of(curve_rows: list, param: str = "lambda") -> tuple[float | None, float | None]:
    """Smallest non-null rmse, smallest parameter on ties, from a collected curve."""
    scored = [(r["rmse"], r[param]) for r in curve_rows if r["rmse"] is not None]
    if not scored:
        return None, None
    rmse, value = min(scored)
    return value, rmse


def rmse_columns(truth: Column, prediction: Column, name: str) -> list[Column]:
    """``rmse`` (null when a prediction is missing) and ``unscored`` aggregates for one model."""
    unscored = F.sum(F.when(prediction.isNull(), 1).otherwise(0))
    rmse = F.sqrt(F.avg(F.pow(truth - prediction, 2)))
    return [F.when(unscored == 0, rmse).alias(f"{name}__rmse"), unscored.cast("bigint").alias(f"{name}__unscored")]


def clamp(c: Column, lo: float = 0.0, hi: float = 5.0) -> Column:
    """Clamp to [lo, hi]; null stays null."""
    return F.when(c > hi, F.lit(hi)).when(c < lo, F.lit(lo)).otherwise(c)


def grid(start: float, stop: float, step: float) -> list[float]:
    """Inclusive evenly spaced grid."""
    n = int(round((stop - start) / step))
    return [start + i * step for i in range(n + 1)]
