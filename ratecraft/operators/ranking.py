"""Top-k with ties and dense positions, without moving a large table into one task.

``top_k_with_ties`` keeps every row whose value ranks within the k largest
(or smallest), ties with the k-th included, and gives it the SQL ``rank``.
Only the k best *distinct* values can qualify, so they are found with a
distributed top-k (each partition keeps its own k, then the k are merged),
ranked on that k-row table, and joined back by value. Nothing but those k
rows ever sits in a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value: str, k: int, largest: bool = True,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose ``value`` has rank <= k; rank is 1 + the rows strictly better.

    Null values never qualify. Callers that rank computed doubles should
    materialise ``df`` first, so both uses of it see the same bits.
    """
    order = F.col(value).desc() if largest else F.col(value).asc()
    per_value = (df.where(F.col(value).isNotNull())
                 .groupBy(value).agg(F.count("*").alias("_n"))
                 .orderBy(order).limit(k))
    # At most k rows here, so one ordered window over them is cheap.
    ranked = per_value.withColumn(
        rank_col,
        (F.coalesce(F.sum("_n").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0)) + 1).cast("int"),
    ).where(F.col(rank_col) <= k).select(value, rank_col)
    return df.join(F.broadcast(ranked), value, "inner")


def positions(df: DataFrame, order_cols: list, col: str = "position") -> DataFrame:
    """Number rows 1.. by ``order_cols``; for small, already-aggregated tables."""
    return df.withColumn(col, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def dense_ids(df: DataFrame, col: str, index_col: str = "idx", buckets: int = 256) -> DataFrame:
    """Distinct values of ``col`` numbered 0..n-1, without one task seeing them all.

    Values are hashed into ``buckets``; each is numbered within its bucket by
    a window over that bucket only, and a running offset over the (at most
    ``buckets`` rows) table of bucket sizes makes the numbers contiguous.
    """
    values = df.select(col).distinct().withColumn("_bk", F.pmod(F.xxhash64(col), F.lit(buckets)))
    sizes = values.groupBy("_bk").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_bk", F.coalesce(
        F.sum("_n").over(Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    inside = F.row_number().over(Window.partitionBy("_bk").orderBy(col)) - 1
    return (values.withColumn("_i", inside).join(F.broadcast(offsets), "_bk")
            .select(col, (F.col("_off") + F.col("_i")).cast("int").alias(index_col)))


def best_per_group(df: DataFrame, group: str | None, score: str, tie: str, k: int | None = None, tolerance: float = 1e-9) -> DataFrame:
    """Rank rows from 1 by falling ``score``, per group or over a small table, and keep the first ``k``.

    A score less than ``tolerance`` below the one before it is equal to it, so
    that rounding in sums decides nothing; equal scores rank by ``tie``.
    """
    rows = Window.partitionBy(*[group] if group else [])
    falling = rows.orderBy(F.col(score).desc())
    lower = F.lag(score).over(falling) - F.col(score) >= tolerance
    tiers = df.withColumn("_lower", F.when(lower, 1).otherwise(0)).withColumn("_tier", F.sum("_lower").over(falling))
    ranked = tiers.withColumn("rank", F.row_number().over(rows.orderBy("_tier", tie))).drop("_lower", "_tier")
    return ranked if k is None else ranked.filter(F.col("rank") <= k)
