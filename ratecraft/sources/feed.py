"""Raw rating-feed lines (``user::item::rating::ts``) into typed rows.

The same expressions serve the batch reader and the streaming reader, so a
line is judged identically however it arrives. Fields are trimmed; a line
is valid when it has four fields, positive decimal ids, a half-star rating
('4' and '4.0' alike) and a time of at most 11 digits that is not after the
moment the line was received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.text import DECIMAL, half_star, positive_id, strip

FEED_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("received", T.TimestampType(), False),
    T.StructField("line", T.StringType(), False),
])

PARSED_COLUMNS = ["line_no", "received", "user_id", "item_id", "rating", "ts"]


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of the feed with its declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``, so a single file can be a stream source.

    The file stream source lists a folder, or the files a glob matches; a
    one-character class on the last character turns any path into such a
    glob without matching anything else.
    """
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]" if p else p


def stream_feed(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the feed file, or of feed files as they land in a folder."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(exact_glob(path))


def classify_feed(feed: DataFrame) -> DataFrame:
    """Add the typed fields and ``reason``, the first failed rule (null when valid)."""
    fields = F.transform(F.split(F.col("line"), "::"), lambda f: strip(f))
    staged = feed.withColumn("_f", fields)
    n = F.size("_f")
    user_id = positive_id(F.get(F.col("_f"), 0))
    item_id = positive_id(F.get(F.col("_f"), 1))
    rating_txt = F.get(F.col("_f"), 2)
    rating = F.when(rating_txt.rlike(DECIMAL), rating_txt.try_cast("double"))
    ts_txt = F.get(F.col("_f"), 3)
    ts = F.when(ts_txt.rlike(r"^[0-9]{1,11}$"), ts_txt.try_cast("bigint"))
    reason = (F.when(n != 4, F.lit("field_count"))
              .when(user_id.isNull() | item_id.isNull(), F.lit("bad_id"))
              .when(rating.isNull() | ~half_star(rating), F.lit("bad_rating"))
              .when(ts.isNull() | (ts > F.unix_seconds(F.col("received"))), F.lit("bad_ts")))
    return staged.withColumns({
        "user_id": user_id, "item_id": item_id, "rating": rating, "ts": ts, "reason": reason,
    }).drop("_f")


def ingest_feed(feed: DataFrame) -> DataFrame:
    """Valid feed rows, one per input row, with their arrival sequence and time."""
    return classify_feed(feed).where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Rejected feed rows with the first failed rule."""
    return (classify_feed(feed).where(F.col("reason").isNotNull())
            .select("line_no", "line", "reason"))
