"""The rating model on a small made-up table, against a plain fit in Python."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_smoothing import _brute as local_fit

from ratecraft.functions.calendar import week_seconds
from ratecraft.plans.modelling import LAMBDA_GRID, SPANS, WEEKDAY_LAMBDA_GRID, YEAR_LAMBDA_GRID, RatingModel
from ratecraft.plans.prepare import RatingData, widen

WEEK = 7 * 24 * 3600
KEYS = {"item": "item_id", "user": "user_id", "genre": "genres", "year": "year"}


def subtract(rows, key, src, dst, lam=0.0):
    """Fit one effect on the training rows, take it off all rows, and return it with its rows per level."""
    n, total = defaultdict(int), defaultdict(float)
    for r in rows:
        if r["split"] == "train":
            n[r[key]] += 1
            total[r[key]] += r[src]
    effect = {k: total[k] / (n[k] + lam) for k in n}
    for r in rows:
        r[dst] = r[src] - effect[r[key]]
    return effect, n


def time_effect(rows, src, span):
    """The smoothed weekly training residual as a function of the week."""
    weeks = defaultdict(list)
    for r in rows:
        if r["split"] == "train":
            weeks[r["week_s"]].append(r[src])
    xs = np.array(sorted(weeks), float)
    ys = np.array([np.mean(weeks[x]) for x in sorted(weeks)])
    return lambda week: local_fit(xs, ys, week, span)


def rmse(errors):
    return math.sqrt(sum(e * e for e in errors) / len(errors))


def clamp(x):
    return min(5.0, max(0.0, x))


def remove_mean(rows):
    mu = np.mean([r["rating"] for r in rows if r["split"] == "train"])
    for r in rows:
        r["r"] = r["rating"] - mu
    return mu


def fit_penalised(rows, lambdas):
    """Mean, effects and rows per level; ``r_year`` is what is left of each rating."""
    mu, src, fits = remove_mean(rows), "r", {}
    for name, key in KEYS.items():
        fits[name] = subtract(rows, key, src, f"r_{name}", lambdas[name])
        src = f"r_{name}"
    return mu, fits


@pytest.fixture(scope="module")
def data(spark):
    """Twenty users and items; some test weeks have no training row, one validation week lies after all others."""
    rng = random.Random(4)
    items = [(i, f"Title {i}", 1980 + i % 4, None if i % 5 == 0 else ["Drama", "Comedy|Drama", "Action"][i % 3]) for i in range(20)]
    ratings = []
    for u in range(20):
        for i in range(20):
            if rng.random() < 0.8:
                split = ["train", "train", "train", "test", "validation"][(u + i) % 5]
                rating = min(5.0, max(0.5, round(2 * (3 + 0.1 * (i % 7) - 0.1 * (u % 6) + rng.gauss(0, 1))) / 2))
                ratings.append((u, i, rating, 1_000_000_000 + rng.randrange(90 * WEEK), split))
    last = max(n for n, r in enumerate(ratings) if r[4] == "validation")
    ratings[last] = (*ratings[last][:3], 1_000_000_000 + 200 * WEEK, "validation")
    made = RatingData(spark, "")
    rows = spark.createDataFrame(ratings, "user_id long, item_id long, rating double, ts long, split string")
    stored = made.__dict__
    stored["items"] = made.ws.write(spark.createDataFrame(items, "item_id long, title string, year int, genres string"), "items")
    stored["clean"] = made.ws.write(rows.drop("split"), "clean")
    stored["wide"] = made.ws.write(widen(made.clean, made.items), "wide")
    stored["labelled"] = made.ws.write(made.wide.join(rows.select("user_id", "item_id", "split"), ["user_id", "item_id"]), "labelled")
    return made


@pytest.fixture(scope="module")
def model(data):
    return RatingModel(data)


def plain_rows(table):
    return [r.asDict() for r in table.withColumn("week_s", week_seconds("ts")).collect()]


def best(grid, error):
    return min(grid, key=lambda value: (round(error(value), 12), value))


def test_tuning_leaderboard_and_validation(data, model):
    everything = plain_rows(data.labelled)
    rows = [r for r in everything if r["split"] != "validation"]
    test = [r for r in rows if r["split"] == "test"]

    remove_mean(rows)
    errors, src = {"mean": rmse([r["r"] for r in test])}, "r"
    for key, name, method in (("item_id", "item", "item"), ("user_id", "user", "item_user"), ("genres", "genre", "item_user_genre"),
                              ("year", "year", "plus_year"), ("weekday", "weekday", "plus_weekday")):
        subtract(rows, key, src, f"p_{name}")
        src = f"p_{name}"
        errors[method] = rmse([r[src] for r in test])

    def with_time(span):
        f = time_effect(rows, "p_weekday", span)
        return rmse([r["p_weekday"] - f(r["week_s"]) for r in test])

    span = best(SPANS, with_time)
    errors["plus_time"] = with_time(span)

    lambdas, src = {}, "r"
    for name, key in KEYS.items():
        def with_penalty(lam):
            subtract(rows, key, src, "trial", lam)
            return rmse([r["trial"] for r in test])
        lambdas[name] = best(YEAR_LAMBDA_GRID if name == "year" else LAMBDA_GRID, with_penalty)
        subtract(rows, key, src, f"r_{name}", lambdas[name])
        src = f"r_{name}"
    f = time_effect(rows, "r_year", span)
    raw = {(r["user_id"], r["item_id"]): r["rating"] - r["r_year"] + f(r["week_s"]) for r in test}
    errors["regularized"] = rmse([r["rating"] - raw[r["user_id"], r["item_id"]] for r in test])
    errors["regularized_clamped"] = rmse([r["rating"] - clamp(raw[r["user_id"], r["item_id"]]) for r in test])

    tuned = {r["name"]: r["value"] for r in model.tuned_parameters.collect()}
    assert tuned == pytest.approx({"span": span, **{f"lambda_{name}": lam for name, lam in lambdas.items()}})
    predicted = {(r["user_id"], r["item_id"]): r["prediction"] for r in model.predictions.collect()}
    assert predicted == pytest.approx({k: clamp(v) for k, v in raw.items()}, abs=1e-6)
    board = {r["method"]: r["rmse"] for r in model.leaderboard().collect()}
    board.pop("item_user_tags")
    assert board == pytest.approx(errors, abs=1e-6)

    screen = {r["lambda"]: (r["rmse"], r["baseline_rmse"]) for r in model.weekday_screen().collect()}
    for lam in WEEKDAY_LAMBDA_GRID[:3]:
        subtract(rows, "weekday", "r_year", "trial", lam)
        assert screen[lam] == pytest.approx((rmse([r["trial"] for r in test]), rmse([r["r_year"] for r in test])))

    validation = [r for r in everything if r["split"] == "validation"]
    for r in everything:
        r["split"] = "validation" if r["split"] == "validation" else "train"
    fit_penalised(everything, lambdas)
    f = time_effect(everything, "r_year", span)
    scored = [r["rating"] - clamp(r["rating"] - r["r_year"] + f(r["week_s"])) for r in validation if f(r["week_s"]) is not None]
    found = model.validation_over_scored().first()
    assert (found["n"], found["scored"], found["unscored"]) == (len(validation), len(scored), 1)
    assert found["rmse"] == pytest.approx(rmse(scored), abs=1e-6)
    assert model.final_validation().first().asDict() == {"rmse": None, "unscored": 1, "n": len(validation)}


def test_refresh_shows_how_levels_move(spark, data, model):
    arrived = spark.createDataFrame([(0, 1, 5.0, 1_000_000_000 + 91 * WEEK), (77, 2, 1.0, 1_000_000_000 + 3 * WEEK)], data.clean.schema)
    current = data.ws.checkpoint(data.clean.join(arrived, ["user_id", "item_id"], "left_anti").unionByName(arrived))
    found = {(r["effect"], r["level"]): r for r in model.refresh(current).collect()}

    versions = []
    for table in (data.wide, widen(current, data.items)):
        rows = plain_rows(table.withColumn("split", F.lit("train")))
        mu, fits = fit_penalised(rows, {name: model.lambdas()[f"lambda_{name}"] for name in KEYS})
        f = time_effect(rows, "r_year", model.span)
        levels = {("mean", None): (len(rows), mu)}
        for name, (effect, n) in fits.items():
            levels |= {(name, None if k is None else str(k)): (n[k], effect[k]) for k in effect}
        for week in {r["week_s"] for r in rows}:
            levels["week", str(week)] = sum(r["week_s"] == week for r in rows), f(week)
        versions.append(levels)
    old, new = versions
    assert set(found) == set(old) | set(new) and ("genre", None) in found
    for key, r in found.items():
        (old_n, a), (new_n, b) = old.get(key, (0, None)), new.get(key, (0, None))
        assert (r["old_n"], r["new_n"]) == (old_n, new_n)
        assert [r["old_value"], r["new_value"], r["change"]] == pytest.approx([a, b, None if a is None or b is None else b - a], abs=1e-6)
    assert found["user", "77"]["old_value"] is None and found["user", "77"]["change"] is None

    same = model.refresh(data.clean).collect()
    assert all(r["change"] == 0 and r["old_n"] == r["new_n"] for r in same)
