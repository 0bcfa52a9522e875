"""The item catalogue: raw ``id::title (year)::genres`` lines into typed items.

A line is trimmed, blank lines are dropped, and the rest must split on
``::`` into exactly three fields: a positive decimal id and a non-empty
title and genre string. Bad lines go to a quarantine with a reason. When an
id is listed with several distinct valid lines, the smallest line in
code-point order wins, so the choice does not depend on file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.text import positive_id, split_tags, strip, title_and_year

LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType(), False)])

ITEM_COLUMNS = ["item_id", "raw_title", "title", "year", "genres", "tags"]


def read_catalogue_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed catalogue table of raw lines."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def read_catalogue_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalogue as the plain text file it is published as."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_catalogue_text(lines: DataFrame, path: str) -> None:
    """Write catalogue lines unchanged; one that holds a line break becomes several."""
    lines.select("line").write.text(path)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``trimmed``, the id and the parsed fields, and ``reason`` (null when valid).

    Blank lines get the reason 'blank' so callers can drop them silently.
    """
    trimmed = strip("line")
    fields = F.split(trimmed, "::")
    staged = lines.withColumns({"trimmed": trimmed, "_fields": fields})
    n_fields = F.size("_fields")
    first = F.get(F.col("_fields"), 0)
    title_raw = strip(F.get(F.col("_fields"), 1))
    genres = strip(F.get(F.col("_fields"), 2))
    item_id = positive_id(first)
    reason = (
        F.when(F.col("trimmed") == "", F.lit("blank"))
        .when(n_fields != 3, F.lit("field_count"))
        .when(item_id.isNull(), F.lit("bad_id"))
        .when((title_raw == "") | (genres == ""), F.lit("empty_field"))
    )
    return staged.withColumns({
        "item_id": item_id,
        "raw_title": title_raw,
        "genres": genres,
        "reason": reason,
    }).drop("_fields")


def valid_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with their id and trimmed text, one row per input row."""
    return classify_lines(lines).where(F.col("reason").isNull()).select("item_id", "trimmed")


def parse_catalogue(lines: DataFrame) -> DataFrame:
    """One typed row per item id; the smallest distinct valid line wins a conflict.

    The catalogue is tiny next to the facts, but this is still a plain
    partial aggregation on ``item_id``, so it scales with the catalogue.
    """
    kept = valid_lines(lines).groupBy("item_id").agg(F.min("trimmed").alias("trimmed"))
    fields = F.split("trimmed", "::")
    raw_title = strip(F.get(fields, 1))
    title, year = title_and_year(raw_title)
    genres = strip(F.get(fields, 2))
    return kept.select(
        "item_id",
        raw_title.alias("raw_title"),
        title.alias("title"),
        year.alias("year"),
        genres.alias("genres"),
        split_tags(genres).alias("tags"),
    )


def catalogue_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank lines that cannot become an item, with the first failed rule."""
    return (classify_lines(lines)
            .where(F.col("reason").isNotNull() & (F.col("reason") != "blank"))
            .select("line", "reason"))


def catalogue_conflicts(lines: DataFrame) -> DataFrame:
    """Item ids listed with two or more distinct valid lines, and the one kept."""
    variants = F.array_sort(F.collect_set("trimmed"))
    return (valid_lines(lines)
            .groupBy("item_id")
            .agg(F.count("*").alias("n_lines"), variants.alias("variants"))
            .withColumn("n_variants", F.size("variants").cast("bigint"))
            .where(F.col("n_variants") >= 2)
            .select("item_id", "n_lines", "n_variants", "variants",
                    F.get(F.col("variants"), 0).alias("kept")))
