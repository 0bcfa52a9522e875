"""Row numbers and running totals over a whole table, without passing it through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.session import Workspace


def running_total(df: DataFrame, value: Column, by: list[str], name: str, group: str | None = None) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows, in ascending order of ``by`` with nulls last.

    With ``group``, a column without nulls, each group has totals of its own.
    Rows are dealt to partitions by range and totalled inside each; the
    partitions' own totals are then carried forward. Rows equal in ``by``
    come in any order.
    """
    groups = [group] if group else []
    order = [F.col(c).asc_nulls_last() for c in [*groups, *by]]
    # The ranges are drawn from a sample, so they are written down before two plans rely on them.
    dealt = Workspace(df.sparkSession).checkpoint(
        df.withColumns({"_value": value.cast("long"), "_part": F.lit(0)}).repartitionByRange(*order)
        .withColumn("_part", F.spark_partition_id()))
    parts = dealt.groupBy("_part", *groups).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("_part", *groups, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_before") + F.coalesce(F.sum("_value").over(inside), F.lit(0))
    return dealt.join(before, ["_part", *groups]).withColumn(name, total).drop("_part", "_value", "_before")


def number_rows(df: DataFrame, by: list[str], name: str) -> DataFrame:
    """Number all rows from 0 in ascending order of ``by``, nulls last."""
    return running_total(df, F.lit(1), by, name)
