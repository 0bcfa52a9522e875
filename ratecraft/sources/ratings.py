"""Landed rating facts: validation, quarantine and one current rating per pair.

A fact is valid when its rating is a half star from 0.5 to 5 and its time
is known. Among valid facts the latest one per (user, item) wins, a tie on
time going to the larger rating, so exact repeats collapse and re-ratings
replace older ones. The de-duplication is a hash aggregation on the pair
key with map-side partial aggregation over one packed decimal: a popular
item spreads over many pairs, so no task sees more than its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.text import half_star

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("item_id", T.LongType(), False),
    T.StructField("rating", T.DoubleType(), True),
    T.StructField("ts", T.LongType(), True),
])

#: Times up to this far from the epoch leave a bigint room for a rating.
FAR_TIME = 1 << 58


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed rating table with its declared schema."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(path)


def read_ratings_text(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """Read headerless ``user::item::rating::ts`` text files; an empty field is null and quotes mean nothing."""
    return spark.read.csv(path, sep=sep, schema=RATINGS_SCHEMA, header=False, mode="PERMISSIVE", quote="")


def write_ratings_text(ratings: DataFrame, path: str, sep: str = "::") -> None:
    """Write rating facts as such files, repeated rows included."""
    fields = [F.coalesce(F.col(f.name).cast("string"), F.lit("")) for f in RATINGS_SCHEMA]
    ratings.select(F.concat_ws(sep, *fields)).write.text(path)


def rating_problem(rating="rating", ts="ts"):
    """Reason a fact is rejected, or null when it is valid."""
    r, t = F.col(rating), F.col(ts)
    return (F.when(r.isNull(), F.lit("null_rating"))
            .when(~half_star(r), F.lit("off_grid_rating"))
            .when(t.isNull(), F.lit("null_ts")))


def rating_quarantine(ratings: DataFrame) -> DataFrame:
    """Rejected facts with the first failed rule."""
    return (ratings.withColumn("reason", rating_problem())
            .where(F.col("reason").isNotNull()))


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): the latest valid rating, larger rating on a tie.

    A valid rating is a half star, so ``2 * rating`` is an integer from 1 to
    10 and ``16 * ts + 2 * rating`` orders exactly like (ts, rating). Its
    maximum is a fixed-width hash aggregation (a maximum over a struct would
    sort the whole table instead), and both fields are recovered exactly from
    it. Times too far off for a bigint to hold this have a decimal of their own.
    """
    ts, stars = F.col("ts"), F.col("rating") * 2
    near = ts.between(-FAR_TIME, FAR_TIME)
    packed = F.max(F.when(near, ts * 16 + stars.cast("long"))).alias("_near")
    wide = F.max(F.when(~near, ts.cast("decimal(20,0)") * F.lit(16) + stars.cast("decimal(2,0)"))).alias("_far")
    is_far = F.col("_near").isNull() | (F.col("_far") > 0)
    far_ts = F.floor(F.col("_far") / F.lit(16)).cast("long")
    far_stars = (F.col("_far") - far_ts.cast("decimal(20,0)") * F.lit(16)).cast("double")
    return (ratings.where(rating_problem().isNull())
            .groupBy("user_id", "item_id")
            .agg(packed, wide)
            .select("user_id", "item_id",
                    (F.when(is_far, far_stars).otherwise(F.col("_near").bitwiseAND(15).cast("double")) / 2).alias("rating"),
                    F.when(is_far, far_ts).otherwise(F.shiftright("_near", 4)).alias("ts")))
