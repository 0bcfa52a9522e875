"""Exact quantiles of large columns without one task holding a whole column.

The quantile at probability p of m non-null values is the linear
interpolation between the order statistics at positions floor((m-1)p) and
ceil((m-1)p), counting from 0, as R's default and DuckDB's
``quantile_cont`` define it.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which for times or ids grows with the data. Here:

1. values are counted per distinct value (hash aggregation with map-side
   combine, so a value held by a third of all rows is one row with a large
   weight);
2. each group is cut into about ``buckets`` ranges at approximate quantile
   boundaries, and rows are counted per bucket (a table of at most
   ``buckets`` rows per group);
3. running offsets over that small table locate, for every wanted rank, the
   bucket holding it and the rank inside it;
4. only the distinct values of those few buckets are ranked exactly, in a
   window per (group, bucket).

A bucket holds about 1/``buckets`` of a group's rows and never more distinct
values than that, so the exact step works on a small share of the column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def count_below(bounds: Column, value: Column, most: int) -> Column:
    """How many of at most ``most`` ascending ``bounds`` are strictly below the value, by halving; equal values count alike."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(most.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda n, step: n + F.when(F.get(bounds, n + step - 1) < value, step).otherwise(0))


def exact_quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Columns ``by..., m, q`` with ``q`` the array of exact quantiles at ``probs``.

    ``m`` counts the non-null values of the group; groups whose values are all
    null are absent. ``by`` groups should be few (their bucket boundaries are
    joined as a small table).
    """
    g = list(by) if by else []
    gg = g if g else ["_g"]
    src = df if g else df.withColumn("_g", F.lit(0))
    vals = src.select(*gg, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    per_value = vals.groupBy(*gg, "_v").agg(F.count("*").alias("_w"))

    cuts = [i / buckets for i in range(1, buckets)]
    if cuts:
        bounds = vals.groupBy(*gg).agg(
            F.percentile_approx("_v", F.array(*[F.lit(c) for c in cuts]), 10 * buckets).alias("_bounds"))
        bucketed = (per_value.join(F.broadcast(bounds), gg, "inner")
                    .select(*gg, "_v", "_w", count_below(F.col("_bounds"), F.col("_v"), len(cuts)).alias("_bk")))
    else:
        bucketed = per_value.withColumn("_bk", F.lit(0))

    per_bucket = bucketed.groupBy(*gg, "_bk").agg(F.sum("_w").alias("_cnt"))
    w_off = Window.partitionBy(*gg).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*gg)
    offsets = (per_bucket.withColumn("_start", F.coalesce(F.sum("_cnt").over(w_off), F.lit(0)))
               .withColumn("_m", F.sum("_cnt").over(w_all)))

    # Wanted ranks: floor and ceil of (m - 1) p for every probability.
    prob_arr = F.array(*[F.struct(F.lit(j).alias("j"), F.lit(float(p)).alias("p")) for j, p in enumerate(probs)])
    totals = offsets.select(*gg, "_m").distinct()
    wanted = (totals.select(*gg, "_m", F.explode(prob_arr).alias("_pr"))
              .select(*gg, "_m", F.col("_pr.j").alias("_j"), F.col("_pr.p").alias("_p"))
              .withColumn("_pos", (F.col("_m") - 1) * F.col("_p"))
              .withColumn("_klo", F.floor("_pos").cast("long"))
              .withColumn("_khi", F.ceil("_pos").cast("long")))
    ranks = wanted.select(*gg, F.explode(F.array_distinct(F.array("_klo", "_khi"))).alias("_k"))
    located = (ranks.distinct().join(offsets, gg, "inner")
               .where((F.col("_k") >= F.col("_start")) & (F.col("_k") < F.col("_start") + F.col("_cnt")))
               .select(*gg, "_bk", "_k", (F.col("_k") - F.col("_start")).alias("_local")))

    target = located.select(*gg, "_bk").distinct()
    w_run = Window.partitionBy(*gg, "_bk").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cand = (bucketed.join(F.broadcast(target), gg + ["_bk"], "left_semi")
            .withColumn("_end", F.sum("_w").over(w_run)))
    # A distinct value covers local ranks [end - w, end).
    order_stats = (located.join(cand, gg + ["_bk"], "inner")
                   .where((F.col("_local") >= F.col("_end") - F.col("_w")) & (F.col("_local") < F.col("_end")))
                   .select(*gg, "_k", F.col("_v").alias("_val")))

    lo = order_stats.select(*gg, F.col("_k").alias("_klo"), F.col("_val").alias("_vlo"))
    hi = order_stats.select(*gg, F.col("_k").alias("_khi"), F.col("_val").alias("_vhi"))
    q = (wanted.join(lo, gg + ["_klo"], "left").join(hi, gg + ["_khi"], "left")
         .withColumn("_q", F.col("_vlo") + (F.col("_pos") - F.col("_klo")) * (F.col("_vhi") - F.col("_vlo"))))
    out = (q.groupBy(*gg).agg(F.first("_m").alias("m"),
                              F.array_sort(F.collect_list(F.struct("_j", "_q"))).alias("_qs"))
           .select(*gg, F.col("m").cast("bigint"), F.transform("_qs", lambda s: s["_q"]).alias("q")))
    return out if g else out.drop("_g")
