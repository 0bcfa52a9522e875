"""Additive effects, penalty sweeps and the split, against hand computation and brute force."""

import hashlib
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratecraft.operators.effects import fit_effect, level_moments, penalty_curve, screen_effects, subtract_effect
from ratecraft.operators.split import coverage_repair, stratified_holdout

TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 1.0), (3, 10, 3.0), (3, 20, 2.0)]
TEST = [(1, 30, 2.0), (2, 20, 3.0), (3, 30, 0.5)]


def _rows(spark):
    data = [(u, i, r, "train") for u, i, r in TRAIN] + [(u, i, r, "test") for u, i, r in TEST]
    df = spark.createDataFrame(data, "user_id long, item_id long, rating double, split string")
    return df.withColumn("r", F.col("rating") - 3.0)


def test_hand_computed_model(spark):
    rows = _rows(spark)
    item = fit_effect(rows.where("split = 'train'"), "item_id", "r")
    assert {r["item_id"]: r["effect"] for r in item.collect()} == {10: 1.0, 20: -0.5, 30: -2.0}
    shrunk = fit_effect(rows.where("split = 'train'"), "item_id", "r", lam=1.0)
    got = {r["item_id"]: r["effect"] for r in shrunk.collect()}
    assert got[10] == pytest.approx(0.75) and got[20] == pytest.approx(-1 / 3) and got[30] == pytest.approx(-1)
    r1 = subtract_effect(rows, item, "item_id")
    user = fit_effect(r1.where("split = 'train'"), "user_id", "r")
    got = {r["user_id"]: r["effect"] for r in user.collect()}
    assert got == pytest.approx({1: 0.75, 2: 0.0, 3: -0.75})
    r2 = subtract_effect(r1, user, "user_id").where("split = 'test'")
    rmse = r2.agg(F.sqrt(F.avg(F.col("r") ** 2))).first()[0]
    assert rmse == pytest.approx(0.353553, abs=1e-6)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(1, 5), st.sampled_from([1.0, 2.5, 4.0, 5.0]),
                          st.booleans()), min_size=4, max_size=40, unique_by=lambda t: (t[0], t[1])))
def test_penalty_curve_equals_refits(spark, rows):
    df = spark.createDataFrame([(u, i, r, "test" if t else "train", r - 3.0) for u, i, r, t in rows],
                               "user_id long, item_id long, rating double, split string, r double")
    grid = [0.0, 0.5, 2.0, 7.5]
    curve = {r["lambda"]: r["rmse"] for r in penalty_curve(level_moments(df, "item_id"), grid).collect()}
    train = [(i, r - 3.0) for u, i, r, t in rows if not t]
    test = [(i, r - 3.0) for u, i, r, t in rows if t]
    for lam in grid:
        n, s = {}, {}
        for i, r in train:
            n[i] = n.get(i, 0) + 1
            s[i] = s.get(i, 0.0) + r
        if not test or any(i not in n for i, _ in test) or (lam == 0 and not n):
            assert curve[lam] is None
            continue
        errs = [(r - s[i] / (n[i] + lam)) ** 2 for i, r in test]
        assert curve[lam] == pytest.approx(math.sqrt(sum(errs) / len(errs)), rel=1e-9, abs=1e-12)


def _brute_holdout(rows, p, seed=1):
    ratings = sorted(r for _, _, r in rows)
    def q(f):
        pos = (len(ratings) - 1) * f
        lo, hi = math.floor(pos), math.ceil(pos)
        return ratings[lo] + (ratings[hi] - ratings[lo]) * (pos - lo)
    breaks = sorted(set(q(f) for f in [0, 0.25, 0.5, 0.75, 1]))
    interior = breaks[1:-1]
    strata = {}
    for u, i, r in rows:
        strata.setdefault(1 + sum(1 for b in interior if r > b), []).append((u, i))
    held = set()
    for keys in strata.values():
        keys.sort(key=lambda k: (hashlib.md5(f"{seed}:{k[0]}:{k[1]}".encode()).hexdigest(), k[0], k[1]))
        held.update(keys[:math.ceil(len(keys) * p)])
    return held


def test_stratified_holdout_matches_brute_force(spark):
    rnd = random.Random(7)
    keys = {(rnd.randint(1, 300), rnd.randint(1, 80)) for _ in range(3000)}
    rows = [(u, i, rnd.choice([0.5, 1.0, 2.0, 3.0, 3.5, 4.0, 4.5, 5.0])) for u, i in sorted(keys)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    for p in (0.1, 0.2, 0.5):
        got = {(r["user_id"], r["item_id"]) for r in stratified_holdout(df, p).where("held_out").collect()}
        assert got == _brute_holdout(rows, p)


def test_coverage_repair_moves_unseen(spark):
    # Item 9's only rating is held out, so it must move back; user 5 likewise.
    df = spark.createDataFrame([(1, 1, True), (1, 2, False), (2, 1, False), (3, 9, True), (5, 2, True)],
                               "user_id long, item_id long, held_out boolean")
    got = {(r["user_id"], r["item_id"]): (r["held_out"], r["moved"]) for r in coverage_repair(df).collect()}
    assert got == {(1, 1): (True, False), (1, 2): (False, False), (2, 1): (False, False),
                   (3, 9): (False, True), (5, 2): (False, True)}


def test_screened_effects_equal_their_refits(spark):
    """Two candidates over rows with null and unseen levels; the second is noise that no penalty makes useful."""
    rnd = random.Random(5)
    rows = [(rnd.choice([None, "a", "b", "c"]), rnd.randint(0, 60), "test" if i % 3 == 0 else "train") for i in range(400)]
    rows = [(a, b, s, (1.0 if a == "a" else 0.0) + rnd.gauss(0, 0.5)) for a, b, s in rows] + [("new", 99, "test", 0.3)]
    df = spark.createDataFrame(rows, "a string, b int, split string, r double")
    lambdas = [1.0, 10.0, 1e7]
    none = F.lit(None)
    got = {r["candidate"]: r for r in screen_effects(df, {"a": (F.col("a"), none), "b": (none, F.col("b"))}, lambdas).collect()}
    test = [r for r in rows if r[2] == "test"]
    for at, name in enumerate("ab"):
        errors = []
        for lam in lambdas:
            levels = {}
            for r in rows:
                if r[2] == "train":
                    levels.setdefault(r[at], []).append(r[3])
            left = [r[3] - sum(levels.get(r[at], [])) / (len(levels.get(r[at], [])) + lam) for r in test]
            errors.append((math.sqrt(sum(e * e for e in left) / len(left)), lam))
        base = math.sqrt(sum(r[3] ** 2 for r in test) / len(test))
        rmse, lam = min(errors)
        assert (got[name]["lambda"], got[name]["keep"]) == (lam, rmse < base and lam < 1e7)
        assert got[name]["rmse"] == pytest.approx(rmse, rel=1e-9) and got[name]["baseline_rmse"] == pytest.approx(base, rel=1e-9)
