"""The additive rating model: plain effects, tuning, prediction and validation.

``prediction = clamp(mu + item + user + genre set + release year + f(week), 0, 5)``

Effects are fitted once, in order, each on the residual the earlier ones
leave. Train and test rows travel together in one table with a ``split``
label and one residual column per stage, so one aggregation gives both the
training sums of a stage and the test moments its penalty sweep needs.

Item, genre-set, year and weekday effects are no larger than the catalogue or
the calendar, and are applied by broadcast lookups. User effects grow with the
data. They are stored dealt by user, as the ratings are, so that neither is
shuffled or sorted to join them. A residual follows from its rating and a few
lookups, so the rows are never written again with their residuals.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.calendar import SECONDS_PER_WEEK, week_seconds
from ratecraft.operators.effects import (TEST, TRAIN, best_of, clamp, fit_effect, grid, level_moments,
                                         lookup_effect, penalty_curve, rmse_columns, screen_effects)
from ratecraft.operators.factors import inner_products, latent_factors
from ratecraft.operators.joint_effects import joint_effects
from ratecraft.operators.loess import loess
from ratecraft.operators.recommend import recommend_unrated
from ratecraft.operators.versions import compare_levels, model_levels
from ratecraft.plans.prepare import RatingData
from ratecraft.session import run_concurrently

# Effect keys in fitting order, with the names used in reports.
PLAIN_STAGES = [("item_id", "item"), ("user_id", "user"), ("genres", "genre"),
                ("year", "year"), ("weekday", "weekday")]
#: Span of the weekly time effect where no test row can be scored with any.
DEFAULT_SPAN = 0.75
TUNED_STAGES = [("item_id", "item"), ("user_id", "user"), ("genres", "genre"), ("year", "year")]

LAMBDA_GRID = grid(0.0, 10.0, 0.25)
YEAR_LAMBDA_GRID = grid(160.0, 200.0, 1.0)
WEEKDAY_LAMBDA_GRID = grid(0.0, 1e7, 5e5)
FURTHER_LAMBDA_GRID = [10.0 ** i for i in range(8)]
SPANS = [0.05 + 0.85 * j / 9 for j in range(10)]

LEADERBOARD = ["mean", "item", "item_user", "item_user_genre", "item_user_tags", "plus_year",
               "plus_weekday", "plus_time", "regularized", "regularized_clamped"]


def _shrunk(moments: DataFrame, key: str, lam: float) -> DataFrame:
    """Effect table ``key, n, resid_sum, effect`` from per-level moments."""
    return (moments.where(F.col("n") > 0)
            .select(key, F.col("n").cast("bigint").alias("n"), F.col("S").alias("resid_sum"),
                    (F.col("S") / (F.col("n") + F.lit(float(lam)))).alias("effect")))


# The key whose effect table grows with the data and is dealt like the ratings.
# The effects of the other keys are applied as broadcast lookups.
GROWING_KEY = "user_id"


def _subtract(rows: DataFrame, effect: DataFrame, key: str, src: str, dst: str) -> DataFrame:
    if key == GROWING_KEY:  # never null; a plain equality keeps to the way the rows are dealt
        found = rows.join(effect.select(key, F.col("effect").alias("_b")).hint("shuffle_hash"), key, "left")
    else:
        found = lookup_effect(rows, F.broadcast(effect), key, "_b")
    return found.withColumn(dst, F.col(src) - F.col("_b")).drop("_b")


def weekly_series(rows: DataFrame, resid: str) -> DataFrame:
    """Mean training residual per rounded week: ``week_s, n, value``."""
    return (rows.where((F.col("split") == TRAIN) & F.col(resid).isNotNull())
            .groupBy("week_s").agg(F.count("*").alias("n"), F.avg(resid).alias("value")))


def week_grid(series: DataFrame) -> DataFrame:
    """Every Sunday between the first and last week of a series (bounded by the calendar)."""
    return (series.agg(F.min("week_s").alias("lo"), F.max("week_s").alias("hi"))
            .where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.lit(SECONDS_PER_WEEK))).alias("week_s")))


def time_effect_table(series: DataFrame, span: float) -> DataFrame:
    """``week_s, f``: the LOESS of the weekly residual at every week of its range."""
    fits = loess(series.select(F.col("week_s").alias("x"), F.col("value").alias("y")),
                 week_grid(series).select(F.col("week_s").alias("x0")), span)
    return fits.select(F.col("x0").cast("long").alias("week_s"), F.col("fit").alias("f"))


def span_curve(rows: DataFrame, resid: str, spans: list[float]) -> DataFrame:
    """Test RMSE per span of the time effect fitted on the weekly training residual.

    ``rmse`` is null when a test row cannot be scored; ``scored_rmse`` leaves such rows out.
    """
    series = weekly_series(rows, resid)
    test = rows.where(F.col("split") == TEST)
    scored = F.col(resid).isNotNull()
    moments = test.groupBy("week_s").agg(
        F.sum(F.when(scored, 1).otherwise(0)).alias("m"),
        F.sum(F.when(scored, F.col(resid)).otherwise(0.0)).alias("T"),
        F.sum(F.when(scored, F.col(resid) * F.col(resid)).otherwise(0.0)).alias("Q"),
        F.sum(F.when(~scored, 1).otherwise(0)).alias("u"))
    span_list = F.array(*[F.lit(float(s)) for s in spans])
    pts = series.select(F.explode(span_list).alias("span"), F.col("week_s").alias("x"), F.col("value").alias("y"))
    at = moments.select(F.explode(span_list).alias("span"), F.col("week_s").alias("x0"))
    fits = loess(pts, at, "span")
    joined = (moments.select(F.explode(span_list).alias("span"), "*")
              .join(fits.select("span", F.col("x0").cast("long").alias("week_s"), "fit"), ["span", "week_s"], "left"))
    has_f = F.col("fit").isNotNull()
    term = F.col("Q") - 2 * F.col("fit") * F.col("T") + F.col("m") * F.col("fit") * F.col("fit")
    agg = joined.groupBy("span").agg(
        F.sum(F.when(has_f, term).otherwise(0.0)).alias("sse"),
        F.sum(F.when(has_f, F.col("m")).otherwise(0)).alias("M"),
        (F.sum("u") + F.sum(F.when(~has_f, F.col("m")).otherwise(0))).alias("U"))
    scored_rmse = F.when(F.col("M") > 0, F.sqrt(F.greatest(F.col("sse"), F.lit(0.0)) / F.col("M")))
    return agg.select("span", F.when(F.col("U") == 0, scored_rmse).alias("rmse"),
                      F.col("U").cast("bigint").alias("unscored"), scored_rmse.alias("scored_rmse"))


def mark_best(curve: DataFrame, param: str) -> DataFrame:
    """Add ``best``: true on the smallest non-null rmse, smallest parameter on ties."""
    rows = curve.collect()
    value, _ = best_of(rows, param)
    return curve.withColumn("best", F.coalesce(F.col(param) == F.lit(value), F.lit(False))
                            if value is not None else F.lit(False))


class RatingModel:
    """All model stages of one run; every stage is computed at most once."""

    def __init__(self, data: RatingData):
        self.data = data
        self.spark = data.spark
        self.ws = data.ws

    def _ckpt(self, df: DataFrame) -> DataFrame:
        return self.ws.checkpoint(df)

    def _write_effect(self, effect: DataFrame, key: str, name: str) -> DataFrame:
        return self.ws.write_dealt(effect, name, key) if key == GROWING_KEY else self.ws.write(effect, name)

    # ---- base rows and the training mean
    @cached_property
    def mu(self) -> float:
        return self.data.model_rows.where(F.col("split") == TRAIN).agg(F.avg("rating")).first()[0]

    @cached_property
    def counts(self) -> dict:
        r = self.data.model_rows.groupBy("split").count().collect()
        return {x["split"]: x["count"] for x in r}

    @cached_property
    def base(self) -> DataFrame:
        return self.data.model_rows.withColumn("r_mean", F.col("rating") - F.lit(self.mu))

    def fit_chains(self, tags: bool = False) -> None:
        """Fit the plain chain (with the span search) and the penalised chain side by side.

        Both start from the same base residuals and share nothing else, so
        their Spark jobs run concurrently. Each cached stage is touched by one
        branch only.
        """
        self.base

        def plain():
            self.best_span
            if tags:
                self.tag_effects

        run_concurrently(plain, lambda: self.tuned)

    # ---- plain (unpenalised) chain, fitted only as far as a caller needs
    def plain_after(self, name: str) -> DataFrame:
        """Train and test rows with residual columns up to ``r_<name>``; from the user stage on without ``r_item``."""
        names = [n for _, n in PLAIN_STAGES]
        target = names.index(name)
        if not hasattr(self, "_plain_steps"):
            self._plain_steps: list[tuple[DataFrame, DataFrame]] = []
        while len(self._plain_steps) <= target:
            i = len(self._plain_steps)
            key, stage = PLAIN_STAGES[i]
            rows = self._plain_steps[-1][0] if self._plain_steps else self.base
            src = f"r_{PLAIN_STAGES[i - 1][1]}" if i else "r_mean"
            eff = self._write_effect(fit_effect(rows.where(F.col("split") == TRAIN), key, src), key, f"plain_{stage}_effects")
            rows = _subtract(rows, eff, key, src, f"r_{stage}")
            if key == GROWING_KEY:
                rows = rows.drop("r_mean", "r_item").withColumn("r_mean", F.col("rating") - F.lit(self.mu))
            self._plain_steps.append((rows, eff))
        return self._plain_steps[target][0]

    def plain_test_rows(self, name: str) -> DataFrame:
        """Test rows with all residual columns up to ``r_<name>``."""
        test = self.plain_after(name).where(F.col("split") == TEST)
        return test if "r_item" in test.columns else _subtract(test, self.plain_effect("item"), "item_id", "r_mean", "r_item")

    @property
    def plain_rows(self) -> DataFrame:
        return self.plain_after("weekday")

    def plain_effect(self, name: str) -> DataFrame:
        self.plain_after(name)
        return self._plain_steps[[n for _, n in PLAIN_STAGES].index(name)][1]

    @cached_property
    def tag_effects(self) -> tuple[DataFrame, DataFrame]:
        """Per-tag effects on the residual after item and user, and their sum per genre string."""
        train = self.plain_after("user").where((F.col("split") == TRAIN) & F.col("genres").isNotNull())
        per_set = train.groupBy("genres").agg(F.count("*").alias("n"), F.sum("r_user").alias("s"))
        exploded = per_set.select(F.explode(F.split("genres", r"\|")).alias("tag"), "n", "s")
        tags = (exploded.groupBy("tag").agg(F.sum("n").alias("n"), F.sum("s").alias("resid_sum"))
                .withColumn("effect", F.col("resid_sum") / F.col("n")))
        tags = self.ws.write(tags, "tag_effects")
        sums = (per_set.select("genres", F.explode(F.split("genres", r"\|")).alias("tag"))
                .join(tags.select("tag", "effect"), "tag", "left")
                .groupBy("genres").agg(F.sum("effect").alias("tag_sum")))
        return tags, self.ws.write(sums, "tag_sums")

    # ---- time effect on the plain chain, span search
    @cached_property
    def span_curve(self) -> DataFrame:
        return self._ckpt(span_curve(self.plain_rows, "r_weekday", SPANS))

    @cached_property
    def best_span(self) -> tuple[float | None, float | None]:
        return best_of(self.span_curve.collect(), "span")

    # ---- penalty search, one frozen stage after another
    def _curve(self, rows: DataFrame, key: str, src: str, lambdas: list[float]) -> tuple[DataFrame, DataFrame]:
        moments = level_moments(rows, key, src)
        moments = self.ws.write_dealt(moments, f"{src}_{key}_moments", key) if key == GROWING_KEY else self._ckpt(moments)
        return moments, penalty_curve(moments, lambdas)

    @cached_property
    def shrinkage_curve(self) -> DataFrame:
        return self._ckpt(self._curve(self.base, "item_id", "r_mean", LAMBDA_GRID)[1])

    @cached_property
    def tuned(self) -> tuple[DataFrame, dict[str, DataFrame], list[tuple[str, float, float]]]:
        rows, src = self.base, "r_mean"
        effects, choices = {}, []
        for key, name in TUNED_STAGES:
            lambdas = YEAR_LAMBDA_GRID if name == "year" else LAMBDA_GRID
            moments, curve = self._curve(rows, key, src, lambdas)
            lam, rmse = best_of(curve.collect(), "lambda")
            if lam is None:
                lam = lambdas[0]
            eff = self._write_effect(_shrunk(moments, key, lam), key, f"regularized_{name}_effects")
            dst = f"s_{name}"
            rows = _subtract(rows, eff, key, src, dst).drop(src)
            effects[name] = eff
            choices.append((f"lambda_{name}", lam, rmse))
            src = dst
        return rows, effects, choices

    @cached_property
    def span(self) -> float:
        """The span with the least error over the test rows that it can score."""
        span, _ = best_of(self.span_curve.select("span", F.col("scored_rmse").alias("rmse")).collect(), "span")
        return span if span is not None else DEFAULT_SPAN

    @cached_property
    def tuned_parameters(self) -> DataFrame:
        rows = [("span", *self.best_span)] + list(self.tuned[2])
        df = self.spark.createDataFrame(rows, "name string, value double, rmse double")
        return self.ws.write(df, "tuned_parameters")

    def lambdas(self) -> dict[str, float]:
        return {name: value for name, value, _ in self.tuned[2]}

    @cached_property
    def tuned_series(self) -> DataFrame:
        return self._ckpt(weekly_series(self.tuned[0], "s_year"))

    @cached_property
    def time_effect(self) -> DataFrame:
        return self.ws.write(time_effect_table(self.tuned_series, self.span), "time_effect")

    @cached_property
    def predictions(self) -> DataFrame:
        """Test rows with ``raw`` and clamped ``prediction`` of the tuned model."""
        rows = self.tuned[0].where(F.col("split") == TEST)
        f = self.time_effect
        scored = rows.join(f, "week_s", "left")
        raw = F.col("rating") - F.col("s_year") + F.col("f")
        return self._ckpt(scored.select("user_id", "item_id", "rating", "genres", "week_s",
                                        raw.alias("raw"), clamp(raw).alias("prediction")))

    # ---- leaderboard
    @cached_property
    def best_span_effect(self) -> DataFrame:
        return time_effect_table(weekly_series(self.plain_rows, "r_weekday"), self.span)

    def leaderboard(self) -> DataFrame:
        test = self.plain_test_rows("weekday")
        _, tag_sums = self.tag_effects
        test = test.join(tag_sums, test["genres"].eqNullSafe(tag_sums["genres"]), "left").drop(tag_sums["genres"])
        test = test.withColumn("tag_sum", F.when(F.col("genres").isNull(), F.lit(0.0)).otherwise(F.col("tag_sum")))
        test = test.join(self.best_span_effect.withColumnRenamed("f", "f_plain"), "week_s", "left")
        preds = self.predictions.select("user_id", "item_id", "raw", "prediction")
        test = test.join(preds, ["user_id", "item_id"], "left")
        truth = F.col("rating")
        models = {
            "mean": truth - F.col("r_mean"),
            "item": truth - F.col("r_item"),
            "item_user": truth - F.col("r_user"),
            "item_user_genre": truth - F.col("r_genre"),
            "item_user_tags": truth - F.col("r_user") + F.col("tag_sum"),
            "plus_year": truth - F.col("r_year"),
            "plus_weekday": truth - F.col("r_weekday"),
            "plus_time": truth - F.col("r_weekday") + F.col("f_plain"),
            "regularized": F.col("raw"),
            "regularized_clamped": F.col("prediction"),
        }
        cols = [c for name, pred in models.items() for c in rmse_columns(truth, pred, name)]
        one = test.agg(*cols)
        stack = ", ".join(f"{i + 1}, '{m}', `{m}__rmse`, `{m}__unscored`" for i, m in enumerate(LEADERBOARD))
        return one.selectExpr(f"stack({len(LEADERBOARD)}, {stack}) as (position, method, rmse, unscored)") \
            .select(F.col("position").cast("int"), "method", "rmse", F.col("unscored").cast("bigint"))

    # ---- weekday screen
    def weekday_screen(self) -> DataFrame:
        rows = self.tuned[0]
        moments, curve = self._curve(rows, "weekday", "s_year", WEEKDAY_LAMBDA_GRID)
        base = (rows.where(F.col("split") == TEST)
                .agg(*rmse_columns(F.col("rating"), F.col("rating") - F.col("s_year"), "b"))
                .first()["b__rmse"])
        curve = curve.select("lambda", "rmse", F.lit(base).cast("double").alias("baseline_rmse"))
        keep = any(r["rmse"] is not None and base is not None and r["rmse"] < base for r in curve.collect())
        return curve.withColumn("keep", F.lit(keep))

    # ---- refit on development rows and score validation once
    @cached_property
    def final_effects(self) -> tuple[float, dict[str, DataFrame], DataFrame]:
        """``mu, effects, rows`` of the development refit without its time effect; rows hold what is left of each rating."""
        lab = self.data.labelled
        rows = lab.select("user_id", "item_id", "rating", "genres", "year",
                          week_seconds("ts").alias("week_s"),
                          F.when(F.col("split") == "validation", TEST).otherwise(TRAIN).alias("split"))
        return self._penalised_fit(rows, "final")

    def _penalised_fit(self, rows: DataFrame, name: str) -> tuple[float, dict[str, DataFrame], DataFrame]:
        """``mu, effects, rows`` of a fit on the training rows with the tuned penalties; effects are written as ``name_<effect>_effects``."""
        mu = rows.where(F.col("split") == TRAIN).agg(F.avg("rating")).first()[0]
        rows = rows.withColumn("r_mean", F.col("rating") - F.lit(mu))
        lam = self.lambdas()
        src, effects = "r_mean", {}
        for key, stage in TUNED_STAGES:
            eff = self._write_effect(fit_effect(rows.where(F.col("split") == TRAIN), key, src, lam[f"lambda_{stage}"]), key,
                                     f"{name}_{stage}_effects")
            dst = f"s_{stage}"
            rows = _subtract(rows, eff, key, src, dst).drop(src)
            effects[stage] = eff
            src = dst
        return mu, effects, rows

    @cached_property
    def final_fit(self) -> tuple[float, dict[str, DataFrame], DataFrame, DataFrame]:
        """``mu, effects, time effect, scored validation rows`` of the development refit."""
        mu, effects, rows = self.final_effects
        f = self.ws.write(time_effect_table(weekly_series(rows, "s_year"), self.span), "final_time_effect")
        val = (rows.where(F.col("split") == TEST).join(f, "week_s", "left")
               .withColumn("prediction", clamp(F.col("rating") - F.col("s_year") + F.col("f"))))
        return mu, effects, f, val

    def final_validation(self) -> DataFrame:
        _, _, _, val = self.final_fit
        return val.agg(*rmse_columns(F.col("rating"), F.col("prediction"), "v"),
                       F.count("*").alias("n")) \
            .select(F.col("v__rmse").alias("rmse"), F.col("v__unscored").alias("unscored"), "n")

    def validation_over_scored(self) -> DataFrame:
        """Validation error over the rows that the development refit can score, with the others counted."""
        _, _, _, val = self.final_fit
        error = F.col("rating") - F.col("prediction")
        return val.agg(F.count("*").alias("n"), F.count("prediction").alias("scored"),
                       (F.count("*") - F.count("prediction")).alias("unscored"), F.lit(self.span).alias("span"),
                       F.sqrt(F.avg(error * error)).alias("rmse"))

    # ---- refit on all ratings when new ones have arrived
    def fit_version(self, ratings: DataFrame, name: str) -> DataFrame:
        """Fit the tuned model on all ``ratings`` and write it as one table: effect, level, n, value.

        The ratings are read several times, and should be stored dealt by user.
        """
        catalogue = F.broadcast(self.data.items.select("item_id", "genres", "year"))
        rows = ratings.join(catalogue, "item_id", "left").select(
            "user_id", "item_id", "rating", "genres", "year", week_seconds("ts").alias("week_s"), F.lit(TRAIN).alias("split"))
        mu, effects, rows = self._penalised_fit(rows, name)
        series = self._ckpt(weekly_series(rows, "s_year"))
        weeks = series.select("week_s", "n").join(time_effect_table(series, self.span), "week_s", "left")
        levels = [model_levels("week", weeks, "week_s", "f"),
                  series.agg(F.sum("n").alias("n")).select(F.lit("mean").alias("effect"), F.lit(None).cast("string").alias("level"),
                                                           F.coalesce("n", F.lit(0)).alias("n"), F.lit(mu).cast("double").alias("value"))]
        for key, stage in TUNED_STAGES:
            levels.append(model_levels(stage, effects[stage], key, "effect"))
        return self.ws.write(reduce(DataFrame.unionByName, levels), f"{name}_model")

    def refresh(self, current: DataFrame) -> DataFrame:
        """How far each level of the model moves when it is fitted on the ``current`` ratings instead of the cleaned ones."""
        old, new = run_concurrently(lambda: self.fit_version(self.data.clean, "previous"), lambda: self.fit_version(current, "refreshed"))
        return compare_levels(old, new)

    # ---- what else the residuals tell
    def item_age_effect(self) -> DataFrame:
        """Mean training residual after item and user by the years between release and rating."""
        left = self.plain_after("user").where(F.col("split") == TRAIN)
        ages = left.groupBy((F.col("rated") - F.col("year")).alias("age")).agg(
            F.count("*").alias("n"), F.sum("r_user").alias("resid_sum"))
        return ages.select("age", "n", *[F.when(F.abs(c) < 1e-9, 0.0).otherwise(c).alias(name)
                                         for c, name in ((F.col("resid_sum"), "resid_sum"), (F.col("resid_sum") / F.col("n"), "effect"))])

    def further_effects(self, as_of: int = 2018) -> DataFrame:
        """Whether frequency of rating, age, or drift over the years would lower the error that the penalised effects leave."""
        clean = self.data.clean
        of_items = clean.groupBy("item_id").agg(F.count("*").alias("item_rows"))
        of_users = clean.groupBy("user_id", week_seconds("ts").alias("week_s")).agg(F.count("*").alias("week_rows"))
        rows = (self.tuned[0].select("user_id", "item_id", "genres", "year", "week_s", "rated", "split", F.col("s_year").alias("r"))
                .join(F.broadcast(of_items), "item_id").join(of_users, ["user_id", "week_s"]))
        frequency = F.bround(F.when(F.col("year") < as_of, F.col("item_rows") / (F.lit(as_of) - F.col("year"))))
        none = F.lit(None)
        levels = {"item_frequency": (none, frequency), "user_frequency": (none, F.col("week_rows")),
                  "item_age": (none, F.col("rated") - F.col("year")), "item_time": (F.col("item_id"), F.col("rated")),
                  "user_time": (F.col("user_id"), F.col("rated")), "genre_time": (F.col("genres"), F.col("rated"))}
        return screen_effects(rows, levels, FURTHER_LAMBDA_GRID)

    def item_scores(self) -> DataFrame:
        """Catalogue items of the development rows: item_id, title and score, the part of a prediction that is the same for all users."""
        _, effects, _ = self.final_effects
        items = self.data.items.select("item_id", "title", "genres", "year")
        for name, key in (("item", "item_id"), ("genre", "genres"), ("year", "year")):
            items = lookup_effect(items, effects[name], key, f"b_{name}")
        return items.where(F.col("b_item").isNotNull()).select(
            "item_id", "title", (F.col("b_item") + F.col("b_genre") + F.col("b_year")).alias("score"))

    def recommendations(self, k: int = 10) -> DataFrame:
        """The ``k`` items that each user has not rated and would rate highest, by the development refit."""
        mu, effects, _ = self.final_effects
        best = recommend_unrated(self.data.clean, self._ckpt(self.item_scores()), k)
        scored = lookup_effect(best, effects["user"], "user_id", "b_user")
        return scored.select("user_id", "rank", "item_id", "title",
                             clamp(F.lit(mu) + F.col("score") + F.col("b_user")).alias("prediction"))

    def joint_predictions(self, least_penalty: float = 0.25) -> DataFrame:
        """Test predictions of effects that are fitted together, beside those fitted one after another.

        Penalties of 0 are raised, so that one set of effects is best.
        """
        rows, _, _ = self.tuned
        keys = {name: key for key, name in TUNED_STAGES}
        penalties = {keys[name.removeprefix("lambda_")]: value or least_penalty for name, value in self.lambdas().items()}
        train = self.base.where(F.col("split") == TRAIN).withColumnRenamed("r_mean", "r")
        of_items, of_users = joint_effects(train, penalties, self._ckpt)
        of_items = self.ws.write(of_items, "joint_item_side_effects")
        scored = rows.where(F.col("split") == TEST)
        for kind in penalties:
            table = of_users if kind == "user_id" else of_items.where(F.col("kind") == kind).select(
                F.col("level").cast(rows.schema[kind].dataType).alias(kind), "effect")
            scored = lookup_effect(scored, table, kind, f"j_{kind}")
        return scored.select("user_id", "item_id", "rating", sum((F.col(f"j_{kind}") for kind in penalties), F.lit(self.mu)).alias("joint"),
                             (F.col("rating") - F.col("s_year")).alias("sequential"))

    def factor_predictions(self) -> DataFrame:
        """Test predictions of the item and user effects plus the inner product of learned vectors."""
        rows = self.plain_after("user")
        users, items = latent_factors(rows.where(F.col("split") == TRAIN).select("user_id", "item_id", F.col("r_user").alias("r")))
        users, items = self.ws.write(users, "user_vectors"), self.ws.write(items, "item_vectors")
        test = rows.where(F.col("split") == TEST).select("user_id", "item_id", "rating", "r_user")
        scored = inner_products(test, users, items, ("user_id", "item_id"))
        return scored.select("user_id", "item_id", "rating",
                             clamp(F.col("rating") - F.col("r_user") + F.col("product")).alias("prediction"))
