"""Recommend unrated items to every user with an additive model, without pairing users with items.

The effects of an item, its genres and its year are the same for all users, so
one ranking of the catalogue serves everyone. A user reads it from the top and
skips what they have rated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.ranking import best_per_group


def recommend_unrated(ratings: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` candidates that each user has not rated: user_id, rank, item_id, score and the candidates' other columns.

    ``ratings`` has user_id and item_id, one row per pair; ``candidates`` has
    item_id and score. Scores closer than 1e-9 rank by item_id. A user who
    rated almost every candidate gets fewer rows.
    """
    # One row per catalogue item, so the ranking is small. Broadcast, so that ratings which lie together by user stay so.
    ranking = best_per_group(candidates, None, "score", "item_id").withColumnRenamed("rank", "position")
    rated = ratings.join(F.broadcast(ranking.select("item_id", "position")), "item_id", "left")
    # Of the first k + n positions, a user with n rated ones has at least k left.
    left = F.expr(f"slice(array_except(sequence(1, size(rated) + {k}), rated), 1, {k})")
    unrated = rated.groupBy("user_id").agg(F.collect_list("position").alias("rated")).select("user_id", F.posexplode(left).alias("at", "position"))
    return unrated.join(ranking, "position").withColumn("rank", F.col("at") + 1).drop("at", "position")
