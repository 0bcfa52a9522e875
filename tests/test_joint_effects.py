"""Effects that are fitted together, against a dense least-squares solution."""

import random

import numpy as np
import pytest

from ratecraft.operators.joint_effects import joint_effects
from ratecraft.session import Workspace

PENALTIES = {"item_id": 0.25, "user_id": 3.0, "genres": 0.5, "year": 160.0}


def dense_solution(rows):
    """Effect by (kind, level), from one matrix with a column for each level."""
    columns = {}
    for row in rows:
        for kind in PENALTIES:
            columns.setdefault((kind, row[kind]), len(columns))
    x = np.zeros((len(rows), len(columns)))
    for i, row in enumerate(rows):
        for kind in PENALTIES:
            x[i, columns[kind, row[kind]]] = 1
    penalty = np.diag([PENALTIES[kind] for kind, _ in columns])
    effects = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([row["r"] for row in rows]))
    return dict(zip(columns, effects))


def test_equals_dense_solution(spark):
    rng = random.Random(2)
    items = {i: (rng.choice(["Drama", "Comedy|Drama", None]), rng.choice([1990, 1991, 2005, None])) for i in range(25)}
    # One item takes a third of all ratings.
    cells = {(u, 0) for u in range(60)} | {(rng.randrange(60), rng.randrange(25)) for _ in range(180)}
    rows = [{"user_id": u, "item_id": i, "genres": items[i][0], "year": items[i][1], "r": rng.gauss(0, 1) + i / 20} for u, i in sorted(cells)]
    table = spark.createDataFrame(rows, "user_id long, item_id long, genres string, year int, r double")
    effects, users = joint_effects(table, PENALTIES, Workspace(spark).checkpoint)
    found = {("user_id", r["user_id"]): r["effect"] for r in users.collect()}
    for r in effects.collect():
        level = r["level"] if r["kind"] == "genres" or r["level"] is None else int(r["level"])
        found[r["kind"], level] = r["effect"]
    assert found == pytest.approx(dense_solution(rows), abs=1e-4)


def test_too_many_levels_are_refused(spark, monkeypatch):
    monkeypatch.setattr("ratecraft.operators.joint_effects.MOST_LEVELS", 2)
    table = spark.createDataFrame([(1, i, str(i), None, 1.0) for i in range(4)], "user_id long, item_id long, genres string, year int, r double")
    with pytest.raises(ValueError):
        joint_effects(table, PENALTIES, Workspace(spark).checkpoint)
