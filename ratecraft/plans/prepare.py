"""From the three raw tables to the labelled wide rating table.

``RatingData`` is one run over a folder of tables. Each stage is computed
once, written under the run's folder in the shared checkpoint location, and
read back, so later stages start from files: the cleaned ratings and their
quarantine, the parsed catalogue and its rejects, the wide table and the
split labels.

Ratings are dealt to buckets by user when they are cleaned and stay so. The
splits hold no more of a rating than they need: what follows from its time or
its item is attached when it is read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.calendar import round_week, week_seconds, weekday_name
from ratecraft.operators.split import holdout_columns, order_place, repair_by, without_kept_rows
from ratecraft.session import Workspace, prepare_session, run_concurrently, table_path
from ratecraft.sources.catalogue import (catalogue_conflicts, catalogue_rejects, parse_catalogue,
                                         read_catalogue_lines, read_catalogue_text)
from ratecraft.sources.feed import read_feed
from ratecraft.sources.ratings import clean_ratings, rating_quarantine, read_ratings, read_ratings_text

WIDE_COLUMNS = ["user_id", "item_id", "rating", "ts", "title", "year", "genres",
                "date", "weekday", "week"]

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]

VALIDATION_SHARE = 0.1
TEST_SHARE = 0.2
SPLIT_SEED = 1


def widen(clean: DataFrame, items: DataFrame) -> DataFrame:
    """Attach title, year and genres and derive date, weekday and rounded week.

    The catalogue side is small and bounded, and adaptive execution
    broadcasts it once it has measured it; the facts are never shuffled for it.
    """
    catalogue = items.select("item_id", "title", "year", "genres")
    return (clean.join(catalogue, "item_id", "left")
            .select("user_id", "item_id", "rating", "ts", "title", "year", "genres",
                    F.timestamp_seconds("ts").alias("date"),
                    weekday_name("ts").alias("weekday"),
                    round_week("ts").alias("week")))


def wide_from_text(spark: SparkSession, ratings_path: str, catalogue_path: str) -> DataFrame:
    """The wide rating table from the two headerless text files in which such data is published."""
    prepare_session(spark)
    return widen(clean_ratings(read_ratings_text(spark, ratings_path)), parse_catalogue(read_catalogue_text(spark, catalogue_path)))


class RatingData:
    """Lazily materialised stages of one run over a folder of raw tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, workspace: Workspace | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.ws = workspace or Workspace(spark)

    # raw inputs
    @cached_property
    def raw_ratings(self) -> DataFrame:
        return read_ratings(self.spark, table_path(self.tables_dir, "ratings"))

    @cached_property
    def raw_lines(self) -> DataFrame:
        return read_catalogue_lines(self.spark, table_path(self.tables_dir, "movie_lines"))

    @cached_property
    def raw_feed(self) -> DataFrame:
        return read_feed(self.spark, table_path(self.tables_dir, "rating_feed"))

    @property
    def feed_path(self) -> str:
        return table_path(self.tables_dir, "rating_feed")

    # cleaned and parsed tables, written once
    @cached_property
    def placed(self) -> DataFrame:
        """Cleaned ratings with their ``place`` in the order by which the hold-outs are drawn."""
        self.ws.make_room(self.raw_ratings.count())
        clean = clean_ratings(self.ws.deal(self.raw_ratings, "user_id")).withColumn("place", order_place(SPLIT_SEED))
        return run_concurrently(lambda: self.ws.write_dealt(clean, "clean_ratings", "user_id"),
                                lambda: self.ws.write(rating_quarantine(self.raw_ratings), "rating_quarantine"))[0]

    @cached_property
    def clean(self) -> DataFrame:
        return self.placed.select(*RATING_COLUMNS)

    @cached_property
    def items(self) -> DataFrame:
        self.ws.write(catalogue_rejects(self.raw_lines), "catalogue_rejects")
        return self.ws.write(parse_catalogue(self.raw_lines), "items")

    def conflicts(self) -> DataFrame:
        return catalogue_conflicts(self.raw_lines)

    @cached_property
    def wide(self) -> DataFrame:
        return self.ws.write(widen(self.clean, self.items), "wide_ratings")

    @property
    def wide_once(self) -> DataFrame:
        """The wide table for a job that reads it once: nothing is written, and only needed columns are scanned."""
        if "wide" in self.__dict__:
            return self.wide
        return widen(clean_ratings(self.raw_ratings), parse_catalogue(self.raw_lines))

    # split labels
    def _hold_out(self, rows: DataFrame, share: float, name: str) -> Callable[[DataFrame], DataFrame]:
        """Draw a hold-out from ``rows`` and repair it; the result marks these rows in any table that holds them.

        It follows from few numbers and small tables, so the rows are not written again.
        """
        def write(table: DataFrame, by: str) -> DataFrame:
            return self.ws.write_dealt(table, f"{name}{by}", by)

        columns = holdout_columns(rows, share, SPLIT_SEED, place="place")
        lost = without_kept_rows(rows.withColumns(columns), write=write)
        return lambda table: repair_by(table.withColumns(columns), *lost)

    @cached_property
    def stage_validation(self) -> DataFrame:
        """Cleaned ratings with the first hold-out (validation) before and after repair."""
        return self._hold_out(self.placed, VALIDATION_SHARE, "validation")(self.placed)

    @cached_property
    def development(self) -> DataFrame:
        return self.stage_validation.where(~F.col("held_out")).select(*RATING_COLUMNS, "place")

    @cached_property
    def _mark_test(self) -> Callable[[DataFrame], DataFrame]:
        return self._hold_out(self.development, TEST_SHARE, "test")

    @cached_property
    def stage_test(self) -> DataFrame:
        """Development ratings with the second hold-out (test)."""
        return self._mark_test(self.development)

    @cached_property
    def labelled(self) -> DataFrame:
        """Every cleaned rating with its item's year and genres and ``split`` in train, test, validation."""
        # Both hold-outs are marked in one pass; what the second says of validation rows does not count.
        rows = self._mark_test(self.stage_validation.select(*RATING_COLUMNS, "place", F.col("held_out").alias("validation")))
        split = F.when(F.col("validation"), "validation").when(F.col("held_out"), "test").otherwise("train")
        # Broadcast, as the catalogue is small, so that the ratings stay dealt by user.
        catalogue = F.broadcast(self.items.select("item_id", "year", "genres"))
        return self.ws.write_dealt(rows.select(*RATING_COLUMNS, split.alias("split")).join(catalogue, "item_id", "left"),
                                   "labelled_ratings", "user_id")

    def split(self, name: str) -> DataFrame:
        return self.labelled.where(F.col("split") == name)

    @cached_property
    def model_rows(self) -> DataFrame:
        """Train and test rows with the columns the rating model uses."""
        return (self.labelled.where(F.col("split").isin("train", "test"))
                .select("user_id", "item_id", "rating", "genres", "year", weekday_name("ts").alias("weekday"),
                        week_seconds("ts").alias("week_s"), F.year(F.timestamp_seconds("ts")).alias("rated"), "split"))


def week_of(ts_col: str = "ts"):
    return week_seconds(ts_col)
