"""Scalar expressions: calendar rounding, title handling, rounding and clamping."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratecraft.functions.calendar import round_month, round_week, weekday_name
from ratecraft.functions.text import shorten_title, title_and_year
from ratecraft.operators.effects import clamp


def _ts(s):
    return int(dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc).timestamp())


def _one(spark, col, values, schema="v long"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col.alias("o")).collect()]


def test_week_rounds_to_nearest_sunday(spark):
    got = _one(spark, round_week("v"), [_ts("2024-01-10 11:59:59"), _ts("2024-01-10 12:00:00"), 0])
    assert got == [dt.datetime(2024, 1, 7), dt.datetime(2024, 1, 14), dt.datetime(1970, 1, 4)]


def test_month_rounds_midpoint_later(spark):
    pairs = [("2024-01-16 11:59:59", dt.datetime(2024, 1, 1)), ("2024-01-16 12:00:00", dt.datetime(2024, 2, 1)),
             ("2023-02-14 23:59:59", dt.datetime(2023, 2, 1)), ("2023-02-15 00:00:00", dt.datetime(2023, 3, 1)),
             ("2024-02-15 11:59:59", dt.datetime(2024, 2, 1)), ("2024-02-15 12:00:00", dt.datetime(2024, 3, 1))]
    got = _one(spark, round_month("v"), [_ts(a) for a, _ in pairs])
    assert got == [b for _, b in pairs]


def test_weekday_names(spark):
    got = _one(spark, weekday_name("v"), [_ts("2024-01-07 00:00:00"), _ts("2024-01-13 23:59:59"), 0])
    assert got == ["Sun", "Sat", "Thu"]


def test_title_and_year(spark):
    df = spark.createDataFrame([("Harbor (Le Port) (1994)",), ("No Year",), ("Iron (2002) ",)], "t string")
    title, year = title_and_year(F.col("t"))
    got = [tuple(r) for r in df.select(title, year).collect()]
    assert got == [("Harbor (Le Port)", 1994), (None, None), (None, None)]


def test_shorten_title(spark):
    got = _one(spark, shorten_title("v"), ["A: Episode I: Episode II", "abcdefghijklmnopqrstu", "short"],
               "v string")
    assert got == ["A I: Episode II", "abcdefghijklmnopq...", "short"]


def test_bround_half_even_and_clamp(spark):
    assert _one(spark, F.bround("v", 0), [2.5, 3.5], "v double") == [2.0, 4.0]
    assert _one(spark, clamp(F.col("v")), [-0.2, 5.3, None, 2.0], "v double") == [0.0, 5.0, None, 2.0]


@pytest.mark.parametrize("buckets", [1, 3, 256])
def test_dense_ids_are_contiguous_and_unique(spark, buckets):
    from ratecraft.operators.ranking import dense_ids
    # Repeated values and a null: each distinct value gets exactly one number.
    values = [5, 5, 17, -3, 10**12, None, 17, 8] + list(range(100, 160))
    df = spark.createDataFrame([(v,) for v in values], "user_id bigint")
    got = {r["user_id"]: r["idx"] for r in dense_ids(df, "user_id", buckets=buckets).collect()}
    assert set(got) == set(values)
    assert sorted(got.values()) == list(range(len(set(values))))
