"""Local quadratic regression (LOESS, Cleveland 1979) as Spark aggregations.

At an evaluation point x0 of a series of n points, with span s:

1. ``q = floor(s * n + 1e-5)`` and ``h`` the q-th smallest ``|x - x0|``;
2. each point gets weight ``(1 - (|x - x0| / h)^3)^3`` when ``|x - x0| < h``;
3. the value is the weighted least-squares quadratic at x0 (in ``u = (x - x0) / h``,
   so epoch-second scales stay well conditioned), falling back to a line or a
   constant when fewer than three distinct points have weight;
4. outside ``[min x, max x]`` the value is null.

The series is always an aggregate (one point per week, month or year), so
it is bounded by the calendar, not by the data. Even so, no evaluation
point is paired with the whole series: the q nearest points of x0 are
contiguous in x order and lie within q positions of x0's insertion
position, so series points are cut into blocks of q positions and each
evaluation point is equi-joined to the (at most three) blocks it can
reach. Work is about 3 q rows per evaluation point, spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EPS = 1e-5


def _groups(cols: list[str] | None) -> list[str]:
    return list(cols) if cols else []


def loess(series: DataFrame, at: DataFrame, span, by: list[str] | None = None,
          x: str = "x", y: str = "y", x0: str = "x0", with_influence: bool = False) -> DataFrame:
    """Evaluate the LOESS fit of ``series (by..., x, y)`` at ``at (by..., x0)``.

    ``span`` is a number or the name of a column of ``series`` that is
    constant within each group (it is then part of the group key).
    Returns ``by..., x0, fit`` and, with ``with_influence``, ``norm`` (the
    Euclidean norm of the point influences on the fit) and ``self_weight``
    (the influence of a series point at exactly x0 on its own fit).
    """
    g = _groups(by)
    if isinstance(span, str) and span not in g:
        g = g + [span]
    out_cols = list(g)
    if not g:
        series = series.withColumn("_g", F.lit(0))
        at = at.withColumn("_g", F.lit(0))
        g = ["_g"]
    span_col = F.col(span) if isinstance(span, str) else F.lit(float(span))

    pts = series.select(*g, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    stats = (pts.groupBy(*g).agg(F.count("*").alias("_n"), F.min("_x").alias("_xmin"), F.max("_x").alias("_xmax"))
             .withColumn("_q", F.floor(span_col * F.col("_n") + F.lit(_EPS)).cast("long"))
             .withColumn("_blk", F.greatest(F.col("_q"), F.lit(1))))

    # Positions within each group; a group is one bounded series.
    w_pos = Window.partitionBy(*g).orderBy("_x")
    indexed = pts.withColumn("_i", (F.row_number().over(w_pos) - 1).cast("long"))

    # Insertion position of each evaluation point: series points with x < x0.
    ev = at.select(*g, F.col(x0).cast("double").alias("_x0")).distinct()
    tagged = (ev.select(*g, F.col("_x0").alias("_x"), F.lit(0).alias("_is_pt"))
              .unionByName(pts.select(*g, "_x", F.lit(1).alias("_is_pt"))))
    w_ins = Window.partitionBy(*g).orderBy("_x", "_is_pt").rowsBetween(Window.unboundedPreceding, -1)
    ev = (tagged.withColumn("_p", F.coalesce(F.sum("_is_pt").over(w_ins), F.lit(0)).cast("long"))
          .where(F.col("_is_pt") == 0).select(*g, F.col("_x").alias("_x0"), "_p")
          .join(F.broadcast(stats), g, "inner")
          .where((F.col("_x0") >= F.col("_xmin")) & (F.col("_x0") <= F.col("_xmax")) & (F.col("_q") >= 1)))
    lo_i = F.greatest(F.col("_p") - F.col("_q"), F.lit(0))
    hi_i = F.least(F.col("_p") + F.col("_q") - 1, F.col("_n") - 1)
    ev = ev.withColumns({"_lo": lo_i, "_hi": hi_i})
    ev_blocks = ev.withColumn(
        "_b", F.explode(F.sequence(F.floor(F.col("_lo") / F.col("_blk")).cast("long"),
                                   F.floor(F.col("_hi") / F.col("_blk")).cast("long"))))
    pts_blocks = (indexed.join(F.broadcast(stats.select(*g, "_blk")), g, "inner")
                  .withColumn("_b", F.floor(F.col("_i") / F.col("_blk")).cast("long"))
                  .drop("_blk"))
    cand = (ev_blocks.join(pts_blocks, g + ["_b"], "inner")
            .where((F.col("_i") >= F.col("_lo")) & (F.col("_i") <= F.col("_hi")))
            .withColumn("_d", F.abs(F.col("_x") - F.col("_x0"))))

    key = g + ["_x0"]
    w_near = Window.partitionBy(*key).orderBy("_d", "_i")
    w_all = Window.partitionBy(*key)
    cand = cand.withColumn("_rk", F.row_number().over(w_near))
    cand = cand.withColumn("_h", F.max(F.when(F.col("_rk") == F.col("_q"), F.col("_d"))).over(w_all))
    u = (F.col("_x") - F.col("_x0")) / F.col("_h")
    wt = F.when(F.col("_d") < F.col("_h"), F.pow(1 - F.pow(F.abs(u), 3), 3)).otherwise(0.0)
    cand = cand.withColumns({"_u": F.when(F.col("_h") > 0, u), "_w": F.when(F.col("_h") > 0, wt).otherwise(0.0)})

    def wu(k: int) -> Column:
        return F.col("_w") * F.pow(F.col("_u"), k)

    mom = cand.groupBy(*key).agg(
        *[F.sum(wu(k)).alias(f"_s{k}") for k in range(5)],
        *[F.sum(wu(k) * F.col("_y")).alias(f"_t{k}") for k in range(3)],
        F.sum(F.when(F.col("_w") > 0, 1).otherwise(0)).alias("_m"),
    )
    s = [F.col(f"_s{k}") for k in range(5)]
    c0 = s[2] * s[4] - s[3] * s[3]
    c1 = s[2] * s[3] - s[1] * s[4]
    c2 = s[1] * s[3] - s[2] * s[2]
    det = c0 * s[0] + c1 * s[1] + c2 * s[2]
    quad = F.col("_m") >= 3
    lin = F.col("_m") == 2
    const = F.col("_m") == 1
    coef = mom.withColumns({
        "_a0": F.when(quad, c0).when(lin, s[2]).when(const, F.lit(1.0)),
        "_a1": F.when(quad, c1).when(lin, -s[1]).when(const, F.lit(0.0)),
        "_a2": F.when(quad, c2).when(lin | const, F.lit(0.0)),
        "_den": F.when(quad, det).when(lin, s[0] * s[2] - s[1] * s[1]).when(const, s[0]),
    })
    fit = ((F.col("_a0") * F.col("_t0") + F.col("_a1") * F.col("_t1") + F.col("_a2") * F.col("_t2"))
           / F.when(F.col("_den") != 0, F.col("_den")))
    coef = coef.withColumn("fit", fit)
    if not with_influence:
        return coef.select(*out_cols, F.col("_x0").alias(x0), "fit")

    infl = (cand.select(*key, "_w", "_u", "_d")
            .join(coef.select(*key, "_a0", "_a1", "_a2", "_den"), key, "inner")
            .withColumn("_l", F.col("_w") * (F.col("_a0") + F.col("_a1") * F.col("_u")
                                             + F.col("_a2") * F.col("_u") * F.col("_u")) / F.col("_den"))
            .groupBy(*key).agg(F.sqrt(F.sum(F.col("_l") * F.col("_l"))).alias("norm"),
                               F.sum(F.when(F.col("_d") == 0, F.col("_l")).otherwise(0.0)).alias("self_weight")))
    return (coef.join(infl, key, "left")
            .select(*out_cols, F.col("_x0").alias(x0), "fit", "norm", "self_weight"))


def loess_at_points(series: DataFrame, span, by: list[str] | None = None,
                    x: str = "x", y: str = "y") -> DataFrame:
    """LOESS evaluated at every point of the series: ``by..., x, y, smooth``."""
    g = _groups(by)
    if isinstance(span, str) and span not in g:
        g = g + [span]
    fits = loess(series, series.select(*g, F.col(x).alias("x0")), span, g, x=x, y=y)
    return (series.join(fits.withColumnRenamed("x0", x), g + [x], "left")
            .withColumnRenamed("fit", "smooth"))


def smooth_band(series: DataFrame, span: float = 0.75, by: list[str] | None = None,
                points: int = 80, level_z: float = 1.959963984540054,
                x: str = "x", y: str = "y") -> DataFrame:
    """Curve with a pointwise confidence band on an even grid of ``points`` per group.

    The residual scale is ``sqrt(RSS / (n - trace))`` from the fit at the
    series points, and a grid value's standard error is that scale times the
    norm of its influence weights. A normal quantile stands in for Student's t.
    ``support`` is the number of series points nearer to a grid point than to
    the others; where it is 0, the curve bridges a gap in the series.
    """
    g = _groups(by)
    gg = g if g else ["_g"]
    src = series if g else series.withColumn("_g", F.lit(0))
    ranges = src.groupBy(*gg).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    steps = F.sequence(F.lit(0), F.lit(points - 1))
    grid = (ranges.withColumn("_j", F.explode(steps))
            .select(*gg, "_j", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_j") / F.lit(points - 1))
                    .alias("x0")))
    on_points = loess(src, src.select(*gg, F.col(x).alias("x0")), span, gg, x=x, y=y, with_influence=True)
    resid = (src.select(*gg, F.col(x).cast("double").alias("x0"), F.col(y).alias("_y"))
             .join(on_points, gg + ["x0"], "inner")
             .groupBy(*gg).agg(F.sum(F.pow(F.col("_y") - F.col("fit"), 2)).alias("_rss"),
                               F.sum("self_weight").alias("_trace"), F.count("*").alias("_n")))
    scale = resid.select(*gg, F.sqrt(F.col("_rss") / F.when(F.col("_n") - F.col("_trace") > 0,
                                                             F.col("_n") - F.col("_trace"))).alias("_sigma"))
    at_grid = loess(src, grid.select(*gg, "x0"), span, gg, x=x, y=y, with_influence=True)
    place = F.when(F.col("_hi") > F.col("_lo"), F.round((F.col(x) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * (points - 1))).otherwise(0)
    near = (src.where(F.col(y).isNotNull()).join(F.broadcast(ranges), gg).groupBy(*gg, place.cast("int").alias("_j"))
            .agg(F.count("*").alias("_near")))
    out = (grid.join(at_grid, gg + ["x0"], "left").join(scale, gg, "left").join(near, gg + ["_j"], "left")
           .withColumn("se", F.col("_sigma") * F.col("norm"))
           .select(*g, F.col("_j").cast("int").alias("point"), F.col("x0").alias("x"), F.col("fit").alias("smooth"),
                   "se", (F.col("fit") - level_z * F.col("se")).alias("lower"),
                   (F.col("fit") + level_z * F.col("se")).alias("upper"), F.coalesce("_near", F.lit(0)).alias("support")))
    return out
