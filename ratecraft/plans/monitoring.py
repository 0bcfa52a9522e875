"""Monitoring reports: where input is rejected over time, and where the model errs.

* ``quarantine_by_month``: rejected landed rating facts per reason and calendar
  month of their time, to watch landing quality drift.
* ``rejects_by_day``: rejected feed lines per reason and day received, the
  streaming counterpart.
* ``error_by_activity``: test error per band of the user's training activity,
  to see whether the model is weakest on light users.
* ``error_by_week``: validation error per rounded week, to check the time
  effect at the ends of the rating period.

All are hash aggregations with map-side combine over at most a calendar's
worth of groups; the activity band needs one join of the scored rows with
per-user training counts, itself an aggregation by user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.sources.ratings import rating_quarantine

# User-activity bands by number of training ratings: (position, lowest, highest or None, label).
ACTIVITY_BANDS = [(1, 1, 1, "1"), (2, 2, 5, "2-5"), (3, 6, 20, "6-20"), (4, 21, 100, "21-100"),
                  (5, 101, None, "over 100")]


def quarantine_by_month(ratings: DataFrame) -> DataFrame:
    """``reason, month, n``: rejected facts per reason and UTC month start of ts (null ts: null month)."""
    rejected = rating_quarantine(ratings)
    month = F.date_trunc("month", F.timestamp_seconds("ts"))
    return rejected.groupBy("reason", month.alias("month")).agg(F.count("*").alias("n"))


def rejects_by_day(classified_rejects: DataFrame) -> DataFrame:
    """``reason, day, n``: rejected feed lines per reason and UTC day received."""
    return (classified_rejects.groupBy("reason", F.to_date("received").alias("day"))
            .agg(F.count("*").alias("n")))


def activity_band(count: Column) -> tuple[Column, Column]:
    """Band position and label for a number of training ratings (0 has its own band)."""
    position, label = F.lit(0), F.lit("0")
    for pos, lo, hi, name in ACTIVITY_BANDS:
        inside = count >= lo if hi is None else count.between(lo, hi)
        position = F.when(inside, F.lit(pos)).otherwise(position)
        label = F.when(inside, F.lit(name)).otherwise(label)
    return position.cast("int"), label


def error_columns(truth: str = "rating", prediction: str = "prediction") -> list[Column]:
    """``n``, ``unscored`` and ``rmse`` over the scored rows (null when none is scored)."""
    scored = F.col(prediction).isNotNull()
    return [F.count("*").alias("n"),
            F.sum(F.when(scored, 0).otherwise(1)).cast("bigint").alias("unscored"),
            F.sqrt(F.avg(F.when(scored, F.pow(F.col(truth) - F.col(prediction), 2)))).alias("rmse")]


def error_by_activity(scored: DataFrame, train: DataFrame) -> DataFrame:
    """``position, band, users, n, unscored, rmse`` of scored rows by the user's training activity."""
    activity = train.groupBy("user_id").agg(F.count("*").alias("train_n"))
    rows = scored.join(activity, "user_id", "left").withColumn("train_n", F.coalesce("train_n", F.lit(0)))
    position, label = activity_band(F.col("train_n"))
    return (rows.groupBy(position.alias("position"), label.alias("band"))
            .agg(F.count_distinct("user_id").alias("users"), *error_columns()))


def error_by_week(scored: DataFrame, week_s: str = "week_s") -> DataFrame:
    """``week, n, unscored, rmse`` of scored rows per rounded week."""
    return (scored.groupBy(F.timestamp_seconds(week_s).alias("week")).agg(*error_columns()))
