"""The distributed exact quantile against numpy on small built tables with odd rows."""

import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from ratecraft.operators.quantile import count_below, exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0, 0.1, 0.999]


def _rows():
    rng = random.Random(3)
    rows = [("ties", 7.0 if rng.random() < 0.3 else float(rng.randint(-500, 500))) for _ in range(5000)]
    rows += [("spread", rng.gauss(0, 1e9)) for _ in range(1500)]
    rows += [("single", 4.5), ("spread", None)]
    rows += [("nulls", None)] * 3
    return rows


@pytest.mark.parametrize("buckets", [1, 4, 256])
def test_exact_quantiles_match_numpy(spark, buckets):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["m"], r["q"]) for r in exact_quantiles(df, "v", PROBS, ["g"], buckets=buckets).collect()}
    assert "nulls" not in got
    for g in ("ties", "spread", "single"):
        xs = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g][0] == len(xs)
        assert np.allclose(got[g][1], np.quantile(xs, PROBS), rtol=1e-12, atol=1e-9)


def test_exact_quantiles_without_groups(spark):
    df = spark.createDataFrame([(float(x),) for x in [3, 1, 2, 2, 10]], "v double")
    (row,) = exact_quantiles(df, "v", [0.5, 0.9]).collect()
    assert row["m"] == 5
    assert np.allclose(row["q"], np.quantile([3, 1, 2, 2, 10], [0.5, 0.9]))


@pytest.mark.parametrize("size", [1, 3, 4, 255])
def test_count_below_matches_numpy(spark, size):
    bounds = sorted(float(x // 2) for x in range(size))  # most bounds occur twice
    values = [-1.0, *np.arange(0, size, 0.5).tolist()]
    df = spark.createDataFrame([(v, bounds) for v in values], "v double, bounds array<double>")
    got = {r["v"]: r["n"] for r in df.select("v", count_below(F.col("bounds"), F.col("v"), size).alias("n")).collect()}
    assert got == {v: int(np.searchsorted(bounds, v)) for v in values}
