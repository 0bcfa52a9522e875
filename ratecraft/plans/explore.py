"""Exploratory questions about the wide rating table, each returning the table behind a chart.

All of them are grouped aggregations with map-side combine over the wide
table; anything ranked is ranked with ``top_k_with_ties`` on the aggregate,
and smooths run on aggregated series (one point per week, month or year).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.calendar import month_seconds, week_seconds
from ratecraft.functions.text import split_tags
from ratecraft.operators import spline
from ratecraft.operators.histogram import histogram
from ratecraft.operators.loess import loess_at_points, smooth_band
from ratecraft.operators.quantile import exact_quantiles
from ratecraft.operators.ranking import positions, top_k_with_ties
from ratecraft.operators.split import QUANTILES, strata_table
from ratecraft.plans.prepare import TEST_SHARE, VALIDATION_SHARE, RatingData

VELOCITY_AS_OF = 2018


def _stable(data: RatingData, df: DataFrame) -> DataFrame:
    """Materialise a small aggregate so every later use sees the same doubles."""
    return data.ws.checkpoint(df)


# ---- volumes and rankings -------------------------------------------------

def rating_distribution(data: RatingData) -> DataFrame:
    counts = data.wide_once.groupBy("rating").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("rating", "n", (F.col("n") / total).alias("share"))


def rating_histogram(data: RatingData, bins: int = 30) -> DataFrame:
    return histogram(data.wide, "rating", bins)


def activity_histogram(data: RatingData, bins: int = 30) -> DataFrame:
    wide = data.wide
    per = (wide.groupBy("item_id").agg(F.count("*").alias("c")).select(F.lit("item").alias("entity"), "c")
           .unionByName(wide.groupBy("user_id").agg(F.count("*").alias("c"))
                        .select(F.lit("user").alias("entity"), "c")))
    logs = per.select("entity", F.log10(F.col("c")).alias("x"))
    return histogram(logs, "x", bins, group="entity")


def _title_counts(data: RatingData) -> DataFrame:
    return (data.wide_once.where(F.col("title").isNotNull())
            .groupBy("title").agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating")))


def most_rated_titles(data: RatingData, k: int = 10) -> DataFrame:
    return top_k_with_ties(_title_counts(data).select("title", "n"), "n", k, largest=True)


def least_rated_titles(data: RatingData, k: int = 10) -> DataFrame:
    return top_k_with_ties(_title_counts(data).select("title", "n"), "n", k, largest=False)


def rated_titles(data: RatingData, more_than: int = 1000, k: int = 10, best: bool = True) -> DataFrame:
    """Highest (or lowest) mean rating among titles with more than ``more_than`` ratings."""
    eligible = _stable(data, _title_counts(data).where(F.col("n") > more_than))
    return top_k_with_ties(eligible, "mean_rating", k, largest=best).select("title", "n", "mean_rating", "rank")


def genre_set_volume(data: RatingData, more_than: int = 1000, k: int = 25, largest: bool = True) -> DataFrame:
    sets = (data.wide_once.where(F.col("genres").isNotNull())
            .groupBy("genres").agg(F.count("*").alias("n"))
            .where(F.col("n") > more_than))
    return top_k_with_ties(sets, "n", k, largest=largest)


def _rating_sums(data: RatingData) -> DataFrame:
    """``genres, n, total, squares`` of the ratings of each genre set."""
    return (data.wide_once.where(F.col("genres").isNotNull()).groupBy("genres")
            .agg(F.count("*").alias("n"), F.sum("rating").alias("total"), F.sum(F.col("rating") * F.col("rating")).alias("squares")))


def _intervals(sums: DataFrame, key: str, at_least: int, z: float) -> DataFrame:
    """Mean rating with ``z`` standard errors on both sides, from sums that are exact for half stars."""
    n, mean = F.col("n"), F.col("mean_rating")
    variance = F.when(n > 1, F.greatest(F.col("squares") - F.col("total") * F.col("total") / n, F.lit(0.0)) / (n - 1))
    g = (sums.where(n >= at_least)
         .select(key, "n", (F.col("total") / n).alias("mean_rating"), F.sqrt(variance).alias("sd"))
         .withColumn("se", F.col("sd") / F.sqrt(n))
         .withColumns({"lower": mean - z * F.col("se"), "upper": mean + z * F.col("se")}))
    return positions(g, [mean.asc(), F.col(key).asc()])


def genre_set_intervals(data: RatingData, at_least: int = 1000, z: float = 2.0) -> DataFrame:
    return _intervals(_rating_sums(data), "genres", at_least, z)


def tag_volume(data: RatingData) -> DataFrame:
    """Ratings per tag; counted per genre set first, then spread over its tags."""
    per_set = data.wide_once.where(F.col("genres").isNotNull()).groupBy("genres").agg(F.count("*").alias("c"))
    per_tag = (per_set.select(F.explode(split_tags("genres")).alias("tag"), "c")
               .groupBy("tag").agg(F.sum("c").alias("n")))
    return positions(per_tag, [F.col("n").desc(), F.col("tag").asc()])


def tag_intervals(data: RatingData, at_least: int = 1000, z: float = 2.0) -> DataFrame:
    """Summed per genre set first, then spread over its tags."""
    spread = _rating_sums(data).select(F.explode(split_tags("genres")).alias("tag"), "n", "total", "squares")
    sums = spread.groupBy("tag").agg(*[F.sum(c).alias(c) for c in ["n", "total", "squares"]])
    return _intervals(sums, "tag", at_least, z)


def tag_yearly_trend(data: RatingData) -> DataFrame:
    """Ratings and their mean per single tag and calendar year of the rating; summed per genre set before tags are split."""
    sets = (data.wide_once.where(F.col("genres").isNotNull()).groupBy("genres", F.year("date").alias("year"))
            .agg(F.count("*").alias("n"), F.sum("rating").alias("total")))
    tags = sets.select(F.explode(split_tags("genres")).alias("tag"), "year", "n", "total")
    return tags.groupBy("tag", "year").agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_rating"))


def catalogue_cardinalities(data: RatingData) -> DataFrame:
    wide = data.wide
    base = wide.agg(F.count("*").alias("rows"), F.count_distinct("user_id").alias("users"),
                    F.count_distinct("item_id").alias("items"),
                    F.count_distinct(F.struct("genres")).alias("genre_sets"))
    tags = (wide.where(F.col("genres").isNotNull()).select("genres").distinct()
            .select(F.explode(split_tags("genres")).alias("tag"))
            .agg(F.count_distinct("tag").alias("tags")))
    one = F.lit(1).alias("_one")
    return (base.select("*", one).join(tags.select("*", one), "_one")
            .select(*[F.col(c).cast("bigint") for c in ["rows", "users", "items", "genre_sets", "tags"]]))


def catalogue_tag_counts(data: RatingData) -> DataFrame:
    per_item = data.clean.groupBy("item_id").agg(F.count("*").alias("c"))
    tags = data.items.select("item_id", F.explode("tags").alias("tag")).distinct()
    return (tags.join(per_item, "item_id", "left")
            .groupBy("tag").agg(F.count("*").alias("items"),
                                F.count("c").alias("rated_items"),
                                F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("ratings")))


def orphan_ratings(data: RatingData) -> DataFrame:
    orphans = data.clean.join(data.items.select("item_id"), "item_id", "left_anti")
    return orphans.groupBy("item_id").agg(F.count("*").alias("n"), F.count("user_id").alias("users"),
                                          F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


# ---- by release year --------------------------------------------------------

def releases_per_year(data: RatingData, since: int = 1920, span: float = 0.12) -> DataFrame:
    per_year = (data.wide.where(F.col("year") >= since)
                .groupBy("year").agg(F.count_distinct("item_id").alias("items")))
    series = per_year.select("year", "items", F.col("year").alias("x"), F.col("items").alias("y"))
    return loess_at_points(series, span).select("year", "items", "smooth")


def median_ratings_per_item_by_year(data: RatingData) -> DataFrame:
    per_item = data.wide_once.groupBy("item_id", "year").agg(F.count("*").alias("c"))
    return per_item.groupBy("year").agg(F.count("*").alias("items"),
                                        F.median("c").cast("double").alias("median_n"))


def _per_title_velocity(data: RatingData, since: int, as_of: int) -> DataFrame:
    rows = data.wide.where((F.col("year") >= since) & F.col("title").isNotNull())
    per = rows.groupBy("title").agg(F.min_by("year", "item_id").alias("year"), F.count("*").alias("n"),
                                     F.avg("rating").alias("mean_rating"))
    velocity = F.when(F.col("year") < as_of, F.col("n") / (F.lit(as_of) - F.col("year")))
    return per.withColumn("velocity", velocity)


def rating_velocity_top(data: RatingData, since: int = 1980, as_of: int = VELOCITY_AS_OF, k: int = 10) -> DataFrame:
    per = _per_title_velocity(data, since, as_of)
    return top_k_with_ties(per, "velocity", k).select("title", "year", "n", "velocity", "mean_rating")


def rating_by_velocity(data: RatingData, since: int = 1993, as_of: int = VELOCITY_AS_OF) -> DataFrame:
    per = _per_title_velocity(data, since, as_of).where(F.col("velocity").isNotNull())
    return (per.groupBy(F.bround("velocity", 0).alias("velocity"))
            .agg(F.count("*").alias("titles"), F.avg("mean_rating").alias("average")))


# ---- over time --------------------------------------------------------------

def weekly_rating_trend(data: RatingData) -> DataFrame:
    return data.wide_once.groupBy("week").agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating"))


def loess_smooth(data: RatingData, span: float = 0.75) -> DataFrame:
    series = weekly_rating_trend(data).withColumns({"x": F.unix_seconds("week"), "y": F.col("mean_rating")})
    return loess_at_points(series, span).select("week", "mean_rating", "smooth")


def monthly_rating_trend(data: RatingData, span: float = 0.75) -> DataFrame:
    per = (data.wide_once.groupBy(month_seconds("ts").alias("x"))
           .agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating")))
    series = per.withColumn("y", F.col("mean_rating"))
    return loess_at_points(series, span).select(F.timestamp_seconds("x").alias("month"), "n", "mean_rating",
                                                "smooth")


def top_item_weekly_trends(data: RatingData, k: int = 5, more_than: int = 1000) -> DataFrame:
    per_item = _stable(data, data.wide.groupBy("item_id").agg(F.count("*").alias("n"),
                                                               F.avg("rating").alias("mean_rating"))
                       .where(F.col("n") > more_than))
    top = top_k_with_ties(per_item, "mean_rating", k).select("item_id")
    rows = data.wide.join(F.broadcast(top), "item_id", "left_semi")
    return rows.groupBy("title", "week").agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating"))


def top_item_trend_smooth(data: RatingData, span: float = 0.75, k: int = 5, more_than: int = 1000) -> DataFrame:
    return smooth_by_title(top_item_weekly_trends(data, k, more_than), span)


def smooth_by_title(trends: DataFrame, span: float = 0.75) -> DataFrame:
    """Smooth the weekly means of each title; rows without a title are a series of their own."""
    key = F.coalesce(F.concat(F.lit("="), "title"), F.lit(""))
    series = trends.select(key.alias("key"), "week", "n", "mean_rating", F.unix_seconds("week").alias("x"), F.col("mean_rating").alias("y"))
    title = F.when(F.col("key") != "", F.expr("substring(key, 2)"))
    return loess_at_points(series, span, by=["key"]).select(title.alias("title"), "week", "mean_rating", "smooth")


def weekday_profile(data: RatingData) -> DataFrame:
    from ratecraft.functions.calendar import day_number
    return (data.wide_once.groupBy("weekday", day_number("ts").alias("day_no"))
            .agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating")))


def user_activity(data: RatingData, unit: str = "week") -> DataFrame:
    period = week_seconds("ts") if unit == "week" else month_seconds("ts")
    return (data.wide_once.groupBy("user_id", F.timestamp_seconds(period).alias(unit))
            .agg(F.count("*").alias("freq"), F.avg("rating").alias("average")))


def user_mean_histogram(data: RatingData, at_least: int = 100, bins: int = 30) -> DataFrame:
    users = (data.wide_once.groupBy("user_id").agg(F.count("*").alias("n"), F.avg("rating").alias("mean"))
             .where(F.col("n") >= at_least))
    return histogram(users, "mean", bins)


def smooth_trend_band(data: RatingData, span: float = 0.75, points: int = 80) -> DataFrame:
    """Weekly and monthly mean-rating curves with a 95% band on an 80-point grid."""
    wide = data.wide
    weekly = wide.groupBy(week_seconds("ts").alias("x")).agg(F.avg("rating").alias("y"))
    monthly = wide.groupBy(month_seconds("ts").alias("x")).agg(F.avg("rating").alias("y"))
    series = (weekly.withColumn("series", F.lit("weekly_mean_rating"))
              .unionByName(monthly.withColumn("series", F.lit("monthly_mean_rating"))))
    band = smooth_band(series, span, by=["series"], points=points)
    return band.select("series", "point", F.timestamp_seconds(F.col("x").cast("long")).alias("at"),
                       "smooth", "se", "lower", "upper", "support")


# ---- profile and samples ------------------------------------------------------

PROFILE_COLUMNS = ["user_id", "item_id", "rating", "ts", "year"]


def rating_profile(data: RatingData) -> DataFrame:
    """Count, missing, exact quartiles and mean of each numeric column of the wide table.

    The columns are unpivoted into one long (column, value) table so that a
    single pass counts them all; quartiles come from the distributed exact
    quantile, whose memory does not grow with the number of distinct times
    or ids.
    """
    wide = data.clean.join(data.items.select("item_id", "year"), "item_id", "left")
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in PROFILE_COLUMNS
    ])).alias("cell")).select("cell.column", "cell.v")
    counts = long.groupBy("column").agg(
        F.count("*").alias("n"),
        F.sum(F.when(F.col("v").isNull(), 1).otherwise(0)).alias("missing"),
        F.avg("v").alias("mean"))
    qs = exact_quantiles(long, "v", QUANTILES, ["column"])
    return (counts.join(qs, "column", "left")
            .select("column", F.col("n").cast("bigint"), F.col("missing").cast("bigint"),
                    F.get("q", 0).alias("min"), F.get("q", 1).alias("q1"), F.get("q", 2).alias("median"),
                    "mean", F.get("q", 3).alias("q3"), F.get("q", 4).alias("max")))


def occupancy_sample(data: RatingData, users: int = 200, items: int = 200, seed: int = 1) -> DataFrame:
    """Rated cells of a seeded random users x items grid (both sides at most 200)."""
    wide = data.wide
    picked_users = (wide.select("user_id").distinct()
                    .withColumn("_h", F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"))))
                    .orderBy("_h", "user_id").limit(users).select("user_id"))
    rated = wide.join(F.broadcast(picked_users), "user_id", "left_semi").select("user_id", "item_id")
    picked_items = [r["item_id"] for r in
                    rated.select("item_id").distinct()
                    .withColumn("_h", F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("item_id").cast("string"))))
                    .orderBy("_h", "item_id").limit(items).collect()]
    item_list = F.array(*[F.lit(i).cast("bigint") for i in picked_items]) if picked_items else \
        F.array().cast("array<bigint>")
    grid = picked_users.select("user_id", F.explode(item_list).alias("item_id"))
    marks = rated.withColumn("rated", F.lit(True))
    return (grid.join(marks, ["user_id", "item_id"], "left")
            .select("user_id", "item_id", F.coalesce("rated", F.lit(False)).alias("rated")))


# ---- splits ---------------------------------------------------------------------

def split_summary(data: RatingData) -> DataFrame:
    per = data.labelled.groupBy("split").agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("users"),
                                             F.count_distinct("item_id").alias("items"),
                                             F.avg("rating").alias("mean_rating"))
    return per.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def split_strata(data: RatingData) -> DataFrame:
    v = strata_table(data.clean, VALIDATION_SHARE).withColumn("stage", F.lit("validation"))
    t = strata_table(data.development, TEST_SHARE).withColumn("stage", F.lit("test"))
    return v.unionByName(t).select("stage", "stratum", "lower", "upper", "n", "held_out")


def coverage_repair_report(data: RatingData) -> DataFrame:
    def one(stage: DataFrame, name: str) -> DataFrame:
        before = F.col("held_out") | F.col("moved")
        return stage.agg(
            F.sum(F.when(before, 1).otherwise(0)).alias("held_out"),
            F.sum(F.when(F.col("moved"), 1).otherwise(0)).alias("moved"),
            F.sum(F.when(F.col("moved") & F.col("unseen_item"), 1).otherwise(0)).alias("unseen_item"),
            F.sum(F.when(F.col("moved") & F.col("unseen_user"), 1).otherwise(0)).alias("unseen_user"),
        ).select(F.lit(name).alias("stage"), *[F.col(c).cast("bigint") for c in
                                               ["held_out", "moved", "unseen_item", "unseen_user"]])
    out = one(data.stage_validation, "validation").unionByName(one(data.stage_test, "test"))
    return out.withColumn("kept", F.col("held_out") - F.col("moved"))


def stratified_holdout_labels(data: RatingData) -> DataFrame:
    s = data.stage_validation
    return s.select("user_id", "item_id", "stratum", (F.col("held_out") | F.col("moved")).alias("held_out"))


def coverage_repair_labels(data: RatingData) -> DataFrame:
    return data.stage_validation.select("user_id", "item_id", "held_out", "moved")


# ---- approximate profiling of the raw facts -----------------------------------

APPROX_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _about_distinct(column: str, log2_registers: int = 14) -> Column:
    """Distinct values within about 1%, by a sketch that stays small for groups with few."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, log2_registers))


def approx_distinct_raters(data: RatingData) -> DataFrame:
    per = data.raw_ratings.groupBy("item_id").agg(F.count("*").alias("n"), _about_distinct("user_id").alias("raters"))
    return per.select("item_id", "n", F.least(F.col("raters"), F.col("n")).cast("bigint").alias("raters"))


def approx_rating_quantiles(data: RatingData) -> DataFrame:
    """Percentiles of the rating and of the ratings per user.

    Both have few distinct values, which are counted first; the ranks within
    those counts are exact.
    """
    raw = data.raw_ratings
    rating = raw.where(F.col("rating").isNotNull()).groupBy(F.col("rating").alias("value"))
    users = raw.groupBy("user_id").agg(F.count("*").cast("double").alias("value")).groupBy("value")
    counts = (rating.agg(F.count("*").alias("c")).withColumn("measure", F.lit("rating"))
              .unionByName(users.agg(F.count("*").alias("c")).withColumn("measure", F.lit("user_count"))))
    of = Window.partitionBy("measure")
    ranked = counts.select("measure", "value", F.sum("c").over(of.orderBy("value")).alias("rank"), F.sum("c").over(of).alias("n"))
    return (ranked.withColumn("q", F.explode(F.array(*[F.lit(q) for q in APPROX_QUANTILES])))
            .where(F.col("rank") >= F.ceil(F.col("q") * F.col("n")))
            .groupBy("measure", "q").agg(F.first("n").alias("n"), F.min("value").alias("value")))


def approx_weekly_raters(data: RatingData) -> DataFrame:
    raw = data.raw_ratings.where(F.col("ts").isNotNull())
    return (raw.groupBy(F.timestamp_seconds(week_seconds("ts")).alias("week"))
            .agg(F.count("*").alias("n"), _about_distinct("user_id").alias("users")))


def spline_trend(data: RatingData, basis: int = 12, points: int = 80) -> DataFrame:
    """Penalised spline of the weekly mean rating, with a 95% band on 80 points that follow the data."""
    weekly = data.wide_once.groupBy(week_seconds("ts").alias("x")).agg(F.avg("rating").alias("y"))
    fit = spline.spline_trend(weekly.withColumn("series", F.lit("weekly_mean_rating")), "x", "y",
                              by=["series"], basis=basis, points=points)
    return fit.select("series", "point", F.timestamp_seconds(F.col("x").cast("long")).alias("at"),
                      "smooth", "se", "lower", "upper", "support")


def user_frequency_trend(data: RatingData, basis: int = 12, points: int = 80) -> DataFrame:
    """Mean rating of a user-period against the user's number of ratings in it, per week and month.

    Fitted on every (user, period) pair, so the input grows with the data;
    the spline only ever sees its aggregated Gram matrix.
    """
    weekly = user_activity(data, "week").select(F.lit("week").alias("unit"), "freq", "average")
    monthly = user_activity(data, "month").select(F.lit("month").alias("unit"), "freq", "average")
    fit = spline.spline_trend(weekly.unionByName(monthly), "freq", "average", by=["unit"],
                              basis=basis, points=points)
    return fit.select("unit", "point", F.col("x").alias("freq"), "smooth", "se", "lower", "upper", "support")
