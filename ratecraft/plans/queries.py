"""Named jobs over a folder of raw tables (``ratings``, ``movie_lines``, ``rating_feed``).

Every function takes a Spark session and the folder holding the tables and
returns a DataFrame. Each call is a fresh run: it reads the raw tables,
writes its intermediate tables under its own run folder and reports from
them, so a job never depends on state left by another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.calendar import week_seconds
from ratecraft.operators.histogram import histogram
from ratecraft.operators.quantile import exact_quantiles
from ratecraft.plans import explore, monitoring
from ratecraft.operators.effects import rmse_columns
from ratecraft.plans.modelling import RatingModel, mark_best, weekly_series
from ratecraft.plans.prepare import RatingData
from ratecraft.session import run_concurrently
from ratecraft.sources.catalogue import catalogue_rejects as _catalogue_rejects
from ratecraft.sources.feed import feed_rejects as _feed_rejects
from ratecraft.sources.feed import classify_feed, ingest_feed
from ratecraft.streaming import feed as stream


def _data(spark: SparkSession, tables_dir: str) -> RatingData:
    return RatingData(spark, tables_dir)


def _model(spark: SparkSession, tables_dir: str) -> RatingModel:
    return RatingModel(_data(spark, tables_dir))


def _fitted(spark: SparkSession, tables_dir: str) -> RatingModel:
    """A model whose plain and penalised chains are already fitted (side by side)."""
    m = _model(spark, tables_dir)
    m.fit_chains()
    return m


# ---- ingestion and cleaning -------------------------------------------------

def clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current rating per user and item; invalid facts are quarantined."""
    return _data(spark, tables_dir).clean


def parse_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalogue items; rejected lines are written beside them."""
    return _data(spark, tables_dir).items


def catalogue_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalogue_rejects(_data(spark, tables_dir).raw_lines)


def catalogue_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _data(spark, tables_dir).conflicts()


def ingest_rating_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feed rows (batch read); rejects are written to the run's quarantine."""
    data = _data(spark, tables_dir)
    data.ws.write(_feed_rejects(data.raw_feed), "feed_rejects")
    return data.ws.write(ingest_feed(data.raw_feed), "feed_ratings")


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed_rejects(_data(spark, tables_dir).raw_feed)


def wide_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _data(spark, tables_dir).wide


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.orphan_ratings(_data(spark, tables_dir))


def catalogue_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.catalogue_tag_counts(_data(spark, tables_dir))


def catalogue_cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.catalogue_cardinalities(_data(spark, tables_dir))


# ---- splits ---------------------------------------------------------------------

def stratified_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.stratified_holdout_labels(_data(spark, tables_dir))


def coverage_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.coverage_repair_labels(_data(spark, tables_dir))


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _data(spark, tables_dir).labelled.select("user_id", "item_id", "split")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.split_summary(_data(spark, tables_dir))


def split_strata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.split_strata(_data(spark, tables_dir))


def coverage_repair_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.coverage_repair_report(_data(spark, tables_dir))


# ---- exploration ----------------------------------------------------------------

def rating_distribution(spark, tables_dir):
    return explore.rating_distribution(_data(spark, tables_dir))


def rating_histogram(spark, tables_dir):
    return explore.rating_histogram(_data(spark, tables_dir))


def activity_histogram(spark, tables_dir):
    return explore.activity_histogram(_data(spark, tables_dir))


def most_rated_titles(spark, tables_dir):
    return explore.most_rated_titles(_data(spark, tables_dir))


def least_rated_titles(spark, tables_dir):
    return explore.least_rated_titles(_data(spark, tables_dir))


def best_rated_titles(spark, tables_dir):
    return explore.rated_titles(_data(spark, tables_dir), best=True)


def worst_rated_titles(spark, tables_dir):
    return explore.rated_titles(_data(spark, tables_dir), best=False)


def top_genre_sets(spark, tables_dir):
    return explore.genre_set_volume(_data(spark, tables_dir), largest=True)


def bottom_genre_sets(spark, tables_dir):
    return explore.genre_set_volume(_data(spark, tables_dir), largest=False)


def genre_set_intervals(spark, tables_dir):
    return explore.genre_set_intervals(_data(spark, tables_dir))


def tag_volume(spark, tables_dir):
    return explore.tag_volume(_data(spark, tables_dir))


def tag_intervals(spark, tables_dir):
    return explore.tag_intervals(_data(spark, tables_dir))


def releases_per_year(spark, tables_dir):
    return explore.releases_per_year(_data(spark, tables_dir))


def median_ratings_per_item_by_year(spark, tables_dir):
    return explore.median_ratings_per_item_by_year(_data(spark, tables_dir))


def weekly_rating_trend(spark, tables_dir):
    return explore.weekly_rating_trend(_data(spark, tables_dir))


def monthly_rating_trend(spark, tables_dir):
    return explore.monthly_rating_trend(_data(spark, tables_dir))


def loess_smooth(spark, tables_dir):
    return explore.loess_smooth(_data(spark, tables_dir))


def top_item_weekly_trends(spark, tables_dir):
    return explore.top_item_weekly_trends(_data(spark, tables_dir))


def top_item_trend_smooth(spark, tables_dir):
    return explore.top_item_trend_smooth(_data(spark, tables_dir))


def weekday_profile(spark, tables_dir):
    return explore.weekday_profile(_data(spark, tables_dir))


def rating_velocity_top(spark, tables_dir):
    return explore.rating_velocity_top(_data(spark, tables_dir))


def rating_by_velocity(spark, tables_dir):
    return explore.rating_by_velocity(_data(spark, tables_dir))


def user_weekly_activity(spark, tables_dir):
    return explore.user_activity(_data(spark, tables_dir), "week")


def user_monthly_activity(spark, tables_dir):
    return explore.user_activity(_data(spark, tables_dir), "month")


def user_mean_histogram(spark, tables_dir):
    return explore.user_mean_histogram(_data(spark, tables_dir))


def smooth_trend_band(spark, tables_dir):
    return explore.smooth_trend_band(_data(spark, tables_dir))


def rating_profile(spark, tables_dir):
    return explore.rating_profile(_data(spark, tables_dir))


def occupancy_sample(spark, tables_dir):
    return explore.occupancy_sample(_data(spark, tables_dir))


def tag_yearly_trend(spark, tables_dir):
    return explore.tag_yearly_trend(_data(spark, tables_dir))


def approx_distinct_raters(spark, tables_dir):
    return explore.approx_distinct_raters(_data(spark, tables_dir))


def approx_rating_quantiles(spark, tables_dir):
    return explore.approx_rating_quantiles(_data(spark, tables_dir))


def approx_weekly_raters(spark, tables_dir):
    return explore.approx_weekly_raters(_data(spark, tables_dir))


# ---- the rating model ---------------------------------------------------------

def global_mean_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    rows = m.base
    return rows.agg(
        F.lit(m.mu).alias("mu"),
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("bigint").alias("train_rows"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("bigint").alias("test_rows"),
        F.sqrt(F.avg(F.when(F.col("split") == "test", F.col("r_mean") * F.col("r_mean")))).alias("rmse"))


def _effect(spark, tables_dir, name, key):
    return _model(spark, tables_dir).plain_effect(name).select(key, "n", "resid_sum", "effect")


def item_effects(spark, tables_dir):
    return _effect(spark, tables_dir, "item", "item_id")


def user_effects(spark, tables_dir):
    return _effect(spark, tables_dir, "user", "user_id")


def genre_set_effects(spark, tables_dir):
    return _effect(spark, tables_dir, "genre", "genres")


def year_effects(spark, tables_dir):
    return _effect(spark, tables_dir, "year", "year")


def weekday_effects(spark, tables_dir):
    return _effect(spark, tables_dir, "weekday", "weekday")


def tag_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    tags, sums = _model(spark, tables_dir).tag_effects
    a = tags.select("tag", F.lit(None).cast("string").alias("genres"), F.col("n").cast("bigint"),
                    "resid_sum", "effect", F.lit(None).cast("double").alias("tag_sum"))
    b = sums.select(F.lit(None).cast("string").alias("tag"), "genres", F.lit(None).cast("bigint").alias("n"),
                    F.lit(None).cast("double").alias("resid_sum"), F.lit(None).cast("double").alias("effect"),
                    "tag_sum")
    return a.unionByName(b)


def baseline_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much item and user effects improve test error over the global mean."""
    m = _model(spark, tables_dir)
    test = m.plain_test_rows("user")
    names = [("mean", "r_mean"), ("item", "r_item"), ("item_user", "r_user")]
    cols = [c for name, r in names for c in rmse_columns(F.col("rating"), F.col("rating") - F.col(r), name)]
    stack = ", ".join(f"{i + 1}, '{n}', `{n}__rmse`, `{n}__unscored`" for i, (n, _) in enumerate(names))
    return (test.agg(*cols).selectExpr(f"stack(3, {stack}) as (position, method, rmse, unscored)")
            .select(F.col("position").cast("int"), "method", "rmse", F.col("unscored").cast("bigint")))


def weekly_residual_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = weekly_series(_model(spark, tables_dir).plain_rows, "r_weekday")
    return s.select(F.timestamp_seconds("week_s").alias("week"), "n", "value")


def span_tuning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mark_best(_model(spark, tables_dir).span_curve.drop("scored_rmse"), "span")


def shrinkage_tuning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mark_best(_model(spark, tables_dir).shrinkage_curve.select("lambda", "rmse"), "lambda")


def tune_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fitted(spark, tables_dir).tuned_parameters


def regularized_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    _, effects, _ = m.tuned
    keys = {"item": "item_id", "user": "user_id", "genre": "genres", "year": "year"}
    parts = [effects[name].select(F.lit(name).alias("effect"), F.col(key).cast("string").alias("level"),
                                  "n", "resid_sum", F.col("effect").alias("value"))
             for name, key in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def time_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    weeks = m.data.clean.select(week_seconds("ts").alias("week_s")).distinct()
    series = m.tuned_series.select("week_s", F.lit(True).alias("in_train"))
    return (weeks.join(series, "week_s", "left").join(m.time_effect, "week_s", "left")
            .select(F.timestamp_seconds("week_s").alias("week"),
                    F.coalesce("in_train", F.lit(False)).alias("in_train"), F.col("f").alias("value")))


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fitted(spark, tables_dir).predictions.select("user_id", "item_id", "rating", "raw", "prediction")


def test_error_by_genre_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _fitted(spark, tables_dir).predictions
    unscored = F.sum(F.when(F.col("prediction").isNull(), 1).otherwise(0))
    return p.groupBy("genres").agg(
        F.count("*").alias("n"), unscored.cast("bigint").alias("unscored"),
        F.when(unscored == 0, F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).alias("rmse"))


def weekday_effect_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).weekday_screen()


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    m.fit_chains(tags=True)
    return m.leaderboard()


def final_validation_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    m.fit_chains()
    return m.final_validation()


def scored_validation_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE over the rows that the development refit can score, with the others counted."""
    _, _, _, scored = _fitted(spark, tables_dir).final_fit
    return scored.agg(*monitoring.error_columns())


def validation_scored_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the final model over the validation rows that it can score, with the others counted."""
    return _fitted(spark, tables_dir).validation_over_scored()


def item_age_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What item and user effects leave, by the years between release and rating, to see whether age matters."""
    return _model(spark, tables_dir).item_age_effect()


def further_effects_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which further effects would lower the test error: frequency of rating, item age, drift over time."""
    return _model(spark, tables_dir).further_effects()


def recommend_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten unrated items with the highest predicted rating for every user."""
    return _model(spark, tables_dir).recommendations()


def joint_effects_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test predictions of effects fitted together, compared with those fitted one at a time."""
    return _model(spark, tables_dir).joint_predictions()


def latent_factor_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test predictions with learned user and item vectors on top of the item and user effects."""
    return _model(spark, tables_dir).factor_predictions()


def rating_model_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, split, compare, tune, refit and report validation error, from the raw tables."""
    m = _model(spark, tables_dir)
    m.fit_chains(tags=True)
    m.tuned_parameters
    board, _ = run_concurrently(lambda: m.ws.write(m.leaderboard(), "model_leaderboard"), lambda: m.final_fit)
    val = m.final_validation().select(F.lit(11).alias("position"), F.lit("validation").alias("method"),
                                      "rmse", "unscored")
    return board.unionByName(val)


def model_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    hist = histogram(m.plain_effect("item"), "effect", 10)
    a = hist.select(F.lit("item_effect").alias("kind"), F.col("center").cast("string").alias("stat"),
                    F.col("count").cast("double").alias("value"))
    raw = m.predictions.where(F.col("raw").isNotNull())
    qs = exact_quantiles(raw, "raw", [0.0, 0.25, 0.5, 0.75, 1.0])
    s = raw.agg(F.avg("raw").alias("mean"),
                F.sum(F.when(F.col("raw") < 0, 1).otherwise(0)).cast("double").alias("below_0"),
                F.sum(F.when(F.col("raw") > 5, 1).otherwise(0)).cast("double").alias("above_5"),
                F.lit(1).alias("_one")) \
        .join(qs.select(F.lit(1).alias("_one"), "q"), "_one", "left")
    b = s.selectExpr("stack(8, 'min', q[0], 'q1', q[1], 'median', q[2], 'mean', mean, 'q3', q[3], "
                     "'max', q[4], 'below_0', below_0, 'above_5', above_5) as (stat, value)") \
        .select(F.lit("prediction").alias("kind"), "stat", "value")
    return a.unionByName(b)




# ---- similar items of the whole catalogue ----


# ---- clustering popular items ---------------------------------------------------


# ---- the rating feed as a stream --------------------------------------------------

# ``job_dir`` is a shared folder that keeps a job's progress. Called again with
# the same one, the job goes on after the last batch that it finished; without
# one, it reads the feed from the start.

def merge_rating_feed(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Stream the feed in, then upsert it into the cleaned ratings; the merged table is written."""
    data = _data(spark, tables_dir)
    out = job_dir or data.ws.table_path("feed_stream")
    stream.land_feed(spark, data.feed_path, out)
    merged = stream.merge_feed(data.clean, stream.landed_valid(spark, out))
    return data.ws.write(merged, "merged_ratings")


def refresh_model(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Refit the model with the feed merged in, and show how far each effect moved.

    Both versions and their effect tables are written. Penalties and span are
    the tuned ones, so that changes come from the new ratings alone.
    """
    model = _fitted(spark, tables_dir)
    out = job_dir or model.ws.table_path("feed_stream")
    stream.land_feed(spark, model.data.feed_path, out)
    merged = stream.merge_feed(model.data.clean, stream.landed_valid(spark, out))
    return model.refresh(model.ws.write_dealt(model.ws.deal(merged, "user_id"), "merged_ratings", "user_id"))


def frozen_model(model: RatingModel) -> stream.FrozenModel:
    """The development refit of the tuned model, as static tables for scoring."""
    mu, effects, time, _ = model.final_fit
    span = time.agg(F.min("week_s").alias("lo"), F.max("week_s").alias("hi")).first()
    return stream.FrozenModel(mu=mu, item=effects["item"], user=effects["user"], genre=effects["genre"],
                              year=effects["year"], time=time, items=model.data.items,
                              week_lo=span["lo"], week_hi=span["hi"])


def score_feed_ratings(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Score every valid feed rating with the final model as the feed streams in."""
    model = _model(spark, tables_dir)
    model.fit_chains()
    frozen = frozen_model(model)
    out = job_dir or model.ws.table_path("scored_feed")
    stream.score_feed(spark, model.data.feed_path, frozen, out)
    return stream.landed_scored(spark, out)


def streaming_weekly_feed_stats(spark: SparkSession, tables_dir: str, job_dir: str | None = None) -> DataFrame:
    """Running weekly count, mean rating and distinct raters of first deliveries of valid feed lines."""
    data = _data(spark, tables_dir)
    out = job_dir or data.ws.table_path("weekly_feed_stats")
    stream.weekly_feed_stats(spark, data.feed_path, out)
    return stream.read_stats(spark, out)


def spline_trend(spark, tables_dir):
    return explore.spline_trend(_data(spark, tables_dir))


def user_frequency_trend(spark, tables_dir):
    return explore.user_frequency_trend(_data(spark, tables_dir))


# ---- monitoring -----------------------------------------------------------------

def rating_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rating facts per reason and month of their time, to watch landing quality."""
    return monitoring.quarantine_by_month(_data(spark, tables_dir).raw_ratings)


def feed_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed lines per reason and day received."""
    feed = classify_feed(_data(spark, tables_dir).raw_feed)
    return monitoring.rejects_by_day(feed.where(F.col("reason").isNotNull()))


def per_user_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error of the tuned model per band of the user's number of training ratings."""
    m = _fitted(spark, tables_dir)
    return monitoring.error_by_activity(m.predictions, m.data.split("train"))


def validation_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation error of the development refit per rounded week of the rating time."""
    m = _fitted(spark, tables_dir)
    _, _, _, scored = m.final_fit
    return monitoring.error_by_week(scored)
