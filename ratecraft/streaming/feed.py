"""Structured Streaming jobs over the rating feed.

Every job reads the feed with a declared schema as a stream and writes
each micro-batch into a folder named by its batch id with ``overwrite``.
Together with the query's checkpoint this is exactly-once: a batch that is
replayed after a stop rewrites the same folder, and a restarted query
resumes after the last committed batch, so nothing is lost or applied
twice, whatever the batch boundaries.

* ``land_feed``: valid typed rows and quarantined rejects.
* ``merge_feed``: upsert of the landed feed into the cleaned ratings, latest
  rating per (user, item) wins; a feed row beats a table row on equal time.
* ``score_feed``: each valid row scored by a frozen model with stream-static
  joins to its effect tables.
* ``weekly_feed_stats``: running weekly counts, means and distinct raters.
  Each batch writes the first delivery of each of its lines; readers keep the
  first of all batches, so neither row order nor batch borders matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.calendar import week_seconds
from ratecraft.operators.effects import clamp
from ratecraft.sources.feed import PARSED_COLUMNS, classify_feed, stream_feed


def _batch_writer(root: str, writes):
    """foreachBatch function that writes each named output to ``root/<name>/batch=<id>``.

    The micro-batch is persisted while its outputs are written, so the
    source is read and parsed once per batch, not once per output.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, make in writes.items():
                make(batch).write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")
        finally:
            batch.unpersist()
    return run


def _run(stream: DataFrame, func, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(func).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    query.awaitTermination()
    return query


def _read_landed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path).drop("batch")
    except Exception as exc:  # nothing landed yet: an empty folder has no files to read
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


VALID_SCHEMA = "line_no bigint, received timestamp, user_id bigint, item_id bigint, rating double, ts bigint"
REJECT_SCHEMA = "line_no bigint, line string, reason string"


def land_feed(spark: SparkSession, feed_path: str, out: str, files_per_trigger: int | None = None) -> None:
    """Stream the feed into ``out/valid`` and ``out/rejects``; resumable from ``out/_checkpoint``."""
    parsed = classify_feed(stream_feed(spark, feed_path, files_per_trigger))
    writes = {
        "valid": lambda b: b.where(F.col("reason").isNull()).select(*PARSED_COLUMNS),
        "rejects": lambda b: b.where(F.col("reason").isNotNull()).select("line_no", "line", "reason"),
    }
    _run(parsed, _batch_writer(out, writes), f"{out}/_checkpoint")


def landed_valid(spark: SparkSession, out: str) -> DataFrame:
    return _read_landed(spark, f"{out}/valid", VALID_SCHEMA)


def landed_rejects(spark: SparkSession, out: str) -> DataFrame:
    return _read_landed(spark, f"{out}/rejects", REJECT_SCHEMA)


def merge_feed(clean: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Latest rating per (user, item) over the table and the feed.

    Larger ts wins; on equal ts a feed row beats a table row and a larger
    line_no beats a smaller one. The feed is first reduced to its latest row
    per pair (an aggregation over the feed only). Each pair then has at most
    one table row and one feed row, so ``2 * ts + source`` (as a decimal, for
    any bigint time) orders them exactly, and the winner's fields are taken
    with ``max_by`` in one fixed-width hash aggregation over the table: no
    sort of the whole table, and hot items and users cost nothing extra.
    """
    latest_feed = (feed_rows.groupBy("user_id", "item_id")
                   .agg(F.max(F.struct("ts", "line_no", "rating")).alias("w"))
                   .select("user_id", "item_id", F.col("w.rating").alias("rating"), F.col("w.ts").alias("ts"),
                           F.lit(1).alias("_src"), F.col("w.line_no").alias("line_no")))
    table = clean.select("user_id", "item_id", "rating", "ts", F.lit(0).alias("_src"),
                         F.lit(None).cast("bigint").alias("line_no"))
    both = table.unionByName(latest_feed)
    order = F.col("ts").cast("decimal(20,0)") * F.lit(2) + F.col("_src").cast("decimal(1,0)")
    won = both.groupBy("user_id", "item_id").agg(
        F.max(order).alias("_k"), F.max_by("rating", order).alias("rating"), F.max_by("line_no", order).alias("line_no"))
    src = (F.col("_k") - F.floor(F.col("_k") / F.lit(2)) * F.lit(2)).cast("int")
    return won.select("user_id", "item_id", "rating", F.floor(F.col("_k") / F.lit(2)).cast("long").alias("ts"),
                      F.when(src == 1, "feed").otherwise("table").alias("source"), "line_no")


@dataclass
class FrozenModel:
    """A fitted additive model: mean, effect tables (key, effect) and the weekly time effect."""
    mu: float
    item: DataFrame
    user: DataFrame
    genre: DataFrame
    year: DataFrame
    time: DataFrame  # week_s, f
    items: DataFrame  # item_id, genres, year
    week_lo: int | None = None  # first and last week of the time effect's range
    week_hi: int | None = None


def score_rows(rows: DataFrame, model: FrozenModel) -> DataFrame:
    """Add ``prediction`` (clamped to [0, 5]) and ``error`` to typed rating rows.

    Time outside the model's week range contributes 0; any unseen user,
    item, genre set or year makes the prediction null.
    """
    def eff(df, key, name):
        return F.broadcast(df.select(F.col(key).alias(f"_{name}_k"), F.col("effect").alias(f"b_{name}")))

    # The catalogue, item, genre-set and year effects and the weekly time effect
    # are bounded by the catalogue and the calendar and are broadcast. User
    # effects grow with the users and are joined on the (never null) user id
    # with a shuffle, or broadcast by the planner while they are small.
    x = (rows.join(F.broadcast(model.items.select("item_id", "genres", "year")), "item_id", "left")
         .withColumn("week_s", week_seconds("ts")))
    x = x.join(model.user.select("user_id", F.col("effect").alias("b_user")), "user_id", "left")
    for df, key, name in [(model.item, "item_id", "item"), (model.genre, "genres", "genre"),
                          (model.year, "year", "year")]:
        e = eff(df, key, name)
        x = x.join(e, x[key].eqNullSafe(e[f"_{name}_k"]), "left").drop(f"_{name}_k")
    x = x.join(F.broadcast(model.time), "week_s", "left")
    in_range = F.lit(False) if model.week_lo is None else \
        (F.col("week_s") >= F.lit(model.week_lo)) & (F.col("week_s") <= F.lit(model.week_hi))
    time = F.when(in_range, F.col("f")).otherwise(0.0)
    raw = F.lit(model.mu) + F.col("b_item") + F.col("b_user") + F.col("b_genre") + F.col("b_year") + time
    pred = clamp(raw)
    return x.select("line_no", "user_id", "item_id", "rating", pred.alias("prediction"),
                    (F.col("rating") - pred).alias("error"))


def score_feed(spark: SparkSession, feed_path: str, model: FrozenModel, out: str,
               files_per_trigger: int | None = None) -> None:
    """Stream the feed and write scored valid rows to ``out/scored``."""
    parsed = classify_feed(stream_feed(spark, feed_path, files_per_trigger))
    writes = {"scored": lambda b: score_rows(b.where(F.col("reason").isNull()).select(*PARSED_COLUMNS), model),
              "rejects": lambda b: b.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")}
    _run(parsed, _batch_writer(out, writes), f"{out}/_checkpoint")


SCORED_SCHEMA = "line_no bigint, user_id bigint, item_id bigint, rating double, prediction double, error double"
DELIVERY_SCHEMA = ("line_hash string, delivery struct<line_no: bigint, valid: boolean, week_s: bigint, "
                   "user_id: bigint, rating: double>")


def first_deliveries(feed: DataFrame) -> DataFrame:
    """The delivery with the smallest line_no of each distinct line, valid or not."""
    delivery = F.struct("line_no", F.col("reason").isNull().alias("valid"), week_seconds("ts").cast("long").alias("week_s"),
                        "user_id", "rating")
    return classify_feed(feed).groupBy(F.sha2("line", 256).alias("line_hash")).agg(F.min(delivery).alias("delivery"))


def weekly_feed_stats(spark: SparkSession, feed_path: str, out: str, files_per_trigger: int | None = None) -> None:
    """Stream the first deliveries of feed lines into ``out/first``; ``read_stats`` reports from them.

    A batch neither reads nor rewrites what earlier ones wrote. Resumable from
    ``out/_checkpoint``.
    """
    _run(stream_feed(spark, feed_path, files_per_trigger), _batch_writer(out, {"first": first_deliveries}), f"{out}/_checkpoint")


def read_stats(spark: SparkSession, out: str) -> DataFrame:
    """One row per week, from the first delivery of each line where that one is valid."""
    landed = _read_landed(spark, f"{out}/first", DELIVERY_SCHEMA)
    first = landed.groupBy("line_hash").agg(F.min("delivery").alias("d")).select("d.*").where("valid")
    stats = first.groupBy("week_s").agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating"),
                                        F.count_distinct("user_id").alias("users"))
    return stats.select(F.timestamp_seconds("week_s").alias("week"), "n", "mean_rating", "users")


def landed_scored(spark: SparkSession, out: str) -> DataFrame:
    return _read_landed(spark, f"{out}/scored", SCORED_SCHEMA)
