"""Equal-width histograms with bins centred on multiples of the width.

With ``lo`` and ``hi`` the extremes and ``bins`` requested, the width is
``(hi - lo) / (bins - 1)`` and a value x falls in bin ``ceil(x / w - 0.5)``,
which covers ``((k - 0.5) w, (k + 0.5) w]``. Every bin from lo's to hi's is
reported, empty ones with count 0. A zero range gives one bin centred on lo.

Only the two extremes travel to the driver; counting is a grouped
aggregation with map-side combine, and the bin list is generated by Spark.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, value: str, bins: int, group: str | None = None) -> DataFrame:
    """Columns ``[group,] bin, center, count``; one set of bins per group value."""
    spark = df.sparkSession
    data = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    keys = [group] if group else []
    extremes = data.groupBy(*keys).agg(F.min(value).alias("lo"), F.max(value).alias("hi")).collect()
    parts = []
    for row in extremes:
        if row["lo"] is None:
            continue
        lo, hi = float(row["lo"]), float(row["hi"])
        sel = data.where(F.col(group) == row[group]) if group else data
        if hi == lo:
            part = sel.agg(F.count("*").alias("count")).select(
                F.lit(0).cast("bigint").alias("bin"), F.lit(lo).alias("center"), "count")
        else:
            w = (hi - lo) / (bins - 1)
            k_lo, k_hi = math.ceil(lo / w - 0.5), math.ceil(hi / w - 0.5)
            counts = (sel.select(F.ceil(F.col(value) / F.lit(w) - F.lit(0.5)).cast("bigint").alias("bin"))
                      .groupBy("bin").agg(F.count("*").alias("count")))
            grid = spark.range(k_lo, k_hi + 1).withColumnRenamed("id", "bin")
            part = (grid.join(counts, "bin", "left")
                    .select("bin", (F.col("bin") * F.lit(w)).alias("center"),
                            F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))
        if group:
            part = part.select(F.lit(row[group]).alias(group), "bin", "center", "count")
        parts.append(part)
    if not parts:
        schema = (f"{group} string, " if group else "") + "bin bigint, center double, count bigint"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
