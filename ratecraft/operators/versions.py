"""Versions of a fitted model as tables of levels, and what changed between two of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Smaller amounts are rounding errors of sums taken in another order.
LEAST_AMOUNT = 1e-9


def model_levels(effect: str, table: DataFrame, key: str, value: str) -> DataFrame:
    """An effect table with its rows ``n`` per level as effect, level, n and value; the level is the key as text."""
    return table.select(F.lit(effect).alias("effect"), F.col(key).cast("string").alias("level"), F.col("n").cast("long").alias("n"),
                        F.col(value).alias("value"))


def compare_levels(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per effect and level of either version: effect, level, old_n, new_n, old_value, new_value, change.

    A level that a version lacks has no rows and no value there, and so no
    change. Null levels match each other. Both versions are grouped together,
    which shuffles each level once and needs no null-safe outer join.
    """
    both = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))

    def of(column: str, is_new: bool):
        return F.max(F.when(F.col("is_new") == is_new, F.col(column)))

    levels = both.groupBy("effect", "level").agg(
        F.coalesce(of("n", False), F.lit(0)).alias("old_n"), F.coalesce(of("n", True), F.lit(0)).alias("new_n"),
        of("value", False).alias("old_value"), of("value", True).alias("new_value"))
    levels = levels.withColumn("change", F.col("new_value") - F.col("old_value"))
    return levels.select("effect", "level", "old_n", "new_n", *[
        F.when(F.abs(c) < LEAST_AMOUNT, 0.0).otherwise(F.col(c)).alias(c) for c in ("old_value", "new_value", "change")])
