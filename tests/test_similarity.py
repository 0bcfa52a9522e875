"""Similar items, recommendations and factors, against comparing all pairs on small built tables."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ratecraft.operators import factors
from ratecraft.operators.recommend import recommend_unrated


def similar_by_pairs(cells, min_shared):
    of = defaultdict(dict)
    for item, user, value in cells:
        of[item][user] = value
    found = {}
    for a in of:
        for b in of:
            users = of[a].keys() & of[b].keys()
            norm = math.sqrt(sum(of[a][u] ** 2 for u in users) * sum(of[b][u] ** 2 for u in users))
            if a != b and len(users) >= min_shared and norm >= 1e-9:
                found[a, b] = len(users), sum(of[a][u] * of[b][u] for u in users) / norm
    return found


def test_recommendations_skip_what_is_rated(spark):
    """User 1 rated all but the last candidates, user 2 an item outside the catalogue, user 3 everything."""
    scores = {i: 5.0 - i // 2 * 0.1 for i in range(30)}  # pairs of items share a score
    rated = {1: set(range(28)) - {4}, 2: {99}, 3: set(range(30)), 4: {0, 2, 3, 11}}
    table = spark.createDataFrame([(u, i) for u, items in rated.items() for i in items], "user_id long, item_id long")
    candidates = spark.createDataFrame([(i, s + (1e-12 if i % 2 else 0)) for i, s in scores.items()], "item_id long, score double")
    found = defaultdict(list)
    for r in sorted(recommend_unrated(table, candidates, 10).collect(), key=lambda r: r["rank"]):
        found[r["user_id"]].append(r["item_id"])
        assert r["rank"] == len(found[r["user_id"]])
    assert found == {u: [i for i in range(30) if i not in items][:10] for u, items in rated.items() if u != 3}


def test_factors_find_a_pattern_and_ignore_noise(spark):
    """Ratings that follow one hidden trait become nearly predictable; pure noise leaves the vectors small."""
    rng = np.random.default_rng(3)
    taste, trait = rng.choice([-1.0, 1.0], 80), rng.choice([-1.0, 1.0], 40)
    cells = [(u, i) for u in range(80) for i in range(40) if rng.random() < 0.6]
    for noise, most in ((0.1, 0.6), (None, 1.05)):
        rows = [(u + 5_000_000_000, i, float(rng.normal()) if noise is None else float(taste[u] * trait[i] + noise * rng.normal())) for u, i in cells]
        table = spark.createDataFrame(rows, "user_id long, item_id long, r double")
        held = table.filter("pmod(xxhash64(item_id, user_id), 5) = 1")
        vectors = factors.latent_factors(table.filter("pmod(xxhash64(item_id, user_id), 5) != 1"))
        scored = factors.inner_products(held, *vectors, ("user_id", "item_id")).collect()
        assert math.sqrt(sum((r["r"] - r["product"]) ** 2 for r in scored) / sum(r["r"] ** 2 for r in scored)) < most
