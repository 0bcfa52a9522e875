"""Learn short vectors of users and items whose inner products explain what a baseline leaves of the ratings."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.ranking import dense_ids

RANK = 10
PENALTY = 0.3
#: One in so many training rows is put aside to learn how far the inner products can be trusted.
ASIDE = 5


def _factorise(rows: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    model = ALS(rank=RANK, regParam=PENALTY, userCol="user", itemCol="item", ratingCol="r", seed=seed).fit(rows)
    return tuple(f.select(F.col("id").alias(side), F.col("features").alias(f"{side}_vector"))
                 for f, side in ((model.userFactors, "user"), (model.itemFactors, "item")))


def inner_products(rows: DataFrame, users: DataFrame, items: DataFrame, on: tuple[str, str]) -> DataFrame:
    """Add ``product``; 0 for a user or item without a vector."""
    cells = F.zip_with("user_vector", "item_vector", lambda a, b: a.cast("double") * b)
    product = F.aggregate(cells, F.lit(0.0), lambda total, x: total + x)
    return (rows.join(users, on[0], "left").join(items, on[1], "left")
            .withColumn("product", F.coalesce(product, F.lit(0.0))).drop("user_vector", "item_vector"))


def latent_factors(rows: DataFrame, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Vectors of all users and items of ``rows`` (user_id, item_id, r): (user_id, user_vector) and (item_id, item_vector).

    A first fit leaves out a fifth of the rows. The multiple of its inner
    products that fits these rows best, from 0 to 1, scales the vectors of the
    second fit, so that they do no harm where ratings have no such structure.
    """
    user_ids, item_ids = dense_ids(rows, "user_id", "user"), dense_ids(rows, "item_id", "item")
    cells = rows.join(user_ids, "user_id").join(F.broadcast(item_ids), "item_id").select(
        "user", "item", F.col("r").cast("float").alias("r"), (F.pmod(F.xxhash64("user_id", "item_id"), F.lit(ASIDE)) == 0).alias("aside"))
    tried = inner_products(cells.filter("aside"), *_factorise(cells.filter("not aside"), seed), ("user", "item"))
    both, square = tried.agg(F.sum(F.col("r") * F.col("product")), F.sum(F.col("product") ** 2)).first()
    trust = min(1.0, max(0.0, both / square)) if square else 0.0
    users, items = _factorise(cells, seed)
    users = users.withColumn("user_vector", F.transform("user_vector", lambda x: x * F.lit(trust).cast("float")))
    return users.join(user_ids, "user").drop("user"), items.join(item_ids, "item").drop("item")
