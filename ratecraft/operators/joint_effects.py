"""Fit item, user and item-attribute effects together, by conjugate gradients on distributed tables.

Minimises the squared error plus a penalty times the squares of each kind of
effect. Two kinds drop out of the search. The best user effects are penalised
means of what the items leave. And an item's effects count only by their total:
how to share it out at least penalty is a small problem of the attributes'
levels. What remains is one number per item. Each step takes one pass over the
ratings, which stay dealt by user, and some ten steps are enough.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most that the items' totals may be off, and steps after which the search is given up.
TOLERANCE = 1e-5
MOST_STEPS = 500
#: The attributes' levels are solved for as one dense system, on the driver.
MOST_LEVELS = 10_000


def _level(kind: str) -> Column:
    """Name of an effect's level; a null is a level too."""
    return F.concat(F.lit(kind), F.coalesce(F.concat(F.lit(":"), F.col(kind).cast("string")), F.lit("")))


def _seen_by_items(rows: DataFrame, value: str) -> DataFrame:
    """Per item the sum of ``value``, less the part that the users' effects take: item_id, seen."""
    of_user = F.sum(value).over(Window.partitionBy("user_id")) / F.col("user_size")
    return rows.select("item_id", (F.col(value) - of_user).alias("seen")).groupBy("item_id").agg(F.sum("seen").alias("seen"))


class _Sharing:
    """Shares an item's total out to itself and the levels of its attributes, at the least penalty."""

    def __init__(self, members: DataFrame, penalties: dict[str, float], own_penalty: float):
        self.members, self.own_penalty = members, own_penalty
        levels = members.select("name", "kind").distinct().orderBy("name").limit(MOST_LEVELS + 1).collect()
        if len(levels) > MOST_LEVELS:
            raise ValueError(f"the attributes have more than {MOST_LEVELS} levels")
        self.index = {row["name"]: i for i, row in enumerate(levels)}
        system = np.diag([float(penalties[row["kind"]]) for row in levels])
        common = members.join(members.withColumnRenamed("name", "other"), "item_id").groupBy("name", "other").agg(F.count("*").alias("n"))
        for name, other, n in common.collect():
            system[self.index[name], self.index[other]] += own_penalty * n
        self.inverse = np.linalg.inv(system)

    def levels(self, items: DataFrame, total: str) -> DataFrame:
        """Effects of the levels for the items' totals: name, share."""
        sums = np.zeros(len(self.index))
        for name, value in self.members.join(items, "item_id").groupBy("name").agg(F.sum(total)).collect():
            sums[self.index[name]] = value
        shares = self.inverse @ sums * self.own_penalty
        return items.sparkSession.createDataFrame([*zip(self.index, shares.tolist())], "name string, share double")

    def own(self, items: DataFrame, total: str) -> DataFrame:
        """Add ``own``, what is left of a total for the item itself."""
        shares = self.members.join(self.levels(items, total), "name").groupBy("item_id").agg(F.sum("share").alias("share"))
        return items.join(shares, "item_id", "left").withColumn("own", F.col(total) - F.coalesce("share", F.lit(0.0))).drop("share")


def joint_effects(rows: DataFrame, penalties: dict[str, float], write: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Effects of items with their attributes, and of users, that minimise the penalised squared error of column ``r``.

    ``rows`` has user_id, item_id, r and the attributes, which depend on the
    item alone and have at most ``MOST_LEVELS`` levels; a null is a level of its
    own. ``penalties`` has a positive number for user_id, item_id and each
    attribute. ``write`` stores a table and reads it back. Returns (kind,
    level, effect), where level is text, and (user_id, effect). The search ends
    when the length of the residual proves that the items' totals lie within
    ``TOLERANCE`` of the exact minimum.
    """
    kinds = [kind for kind in penalties if kind not in ("user_id", "item_id")]
    own_penalty = float(penalties["item_id"])
    size = F.count("*").over(Window.partitionBy("user_id")) + F.lit(float(penalties["user_id"]))
    dealt = rows.select("user_id", "item_id", "r", size.alias("user_size")).persist(StorageLevel.MEMORY_AND_DISK)
    of_items = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).cast("string").alias("level"), _level(kind).alias("name")) for kind in kinds])
    members = write(rows.select("item_id", *kinds).distinct().select("item_id", F.explode(of_items).alias("m")).select("item_id", "m.*"))
    sharing = _Sharing(members.select("item_id", "name", "kind"), penalties, own_penalty)

    scale = F.col("n") + own_penalty
    counts = dealt.groupBy("item_id").agg(F.count("*").alias("n"))
    state = write(_seen_by_items(dealt, "r").join(counts, "item_id").select(
        "item_id", scale.alias("scale"), F.lit(0.0).alias("total"), F.col("seen").alias("residual"), (F.col("seen") / scale).alias("direction")))
    largest = members.groupBy("kind", "name").agg(F.count("*").alias("n")).groupBy("kind").agg(F.max("n").alias("n")).collect()
    curvature = 1 / (1 / own_penalty + sum(row["n"] / penalties[row["kind"]] for row in largest))  # least of the objective
    length, height = state.agg(F.sum(F.col("residual") ** 2), F.sum(F.col("residual") * F.col("direction"))).first()
    for _ in range(MOST_STEPS):
        if not length or length ** 0.5 <= curvature * TOLERANCE:
            break
        seen = _seen_by_items(dealt.join(state.select("item_id", "direction"), "item_id"), "direction")
        state = write(sharing.own(state, "direction").join(seen, "item_id")
                      .withColumn("product", F.col("seen") + own_penalty * F.col("own")).drop("seen", "own"))
        step = height / state.agg(F.sum(F.col("direction") * F.col("product"))).first()[0]
        residual = F.col("residual") - step * F.col("product")
        length, higher = state.agg(F.sum(residual ** 2), F.sum(residual ** 2 / F.col("scale"))).first()
        state = state.select("item_id", "scale", (F.col("total") + step * F.col("direction")).alias("total"), residual.alias("residual"),
                             (residual / F.col("scale") + higher / height * F.col("direction")).alias("direction"))
        height = higher
    else:
        raise RuntimeError(f"no minimum was found in {MOST_STEPS} steps")

    totals = write(state.select("item_id", "total"))
    levels = members.select("kind", "level", "name").distinct().join(sharing.levels(totals, "total"), "name")
    effects = write(levels.select("kind", "level", F.col("share").alias("effect")).union(
        sharing.own(totals, "total").select(F.lit("item_id"), F.col("item_id").cast("string"), "own")))
    users = write(dealt.join(totals, "item_id").groupBy("user_id", "user_size").agg(F.sum(F.col("r") - F.col("total")).alias("left"))
                  .select("user_id", (F.col("left") / F.col("user_size")).alias("effect")))
    dealt.unpersist()
    return effects, users
