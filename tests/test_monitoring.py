"""Error reports by user activity and by week, against hand-computed answers on built rows."""

import math

import pytest

from ratecraft.plans.monitoring import error_by_activity, error_by_week
from ratecraft.plans.prepare import RatingData


def test_error_by_activity_bands_users(spark):
    # User 1 has one training rating, user 2 has six, user 3 none.
    train = spark.createDataFrame([(1,)] + [(2,)] * 6, "user_id bigint")
    scored = spark.createDataFrame(
        [(1, 4.0, 3.0), (1, 2.0, None), (2, 5.0, 4.5), (2, 1.0, 2.0), (3, 3.0, 3.0)],
        "user_id bigint, rating double, prediction double")
    got = {r["band"]: r for r in error_by_activity(scored, train).collect()}
    assert set(got) == {"0", "1", "6-20"}
    assert (got["1"]["position"], got["1"]["users"], got["1"]["n"], got["1"]["unscored"]) == (1, 1, 2, 1)
    assert got["1"]["rmse"] == pytest.approx(1.0)
    assert got["6-20"]["rmse"] == pytest.approx(math.sqrt((0.25 + 1.0) / 2))
    assert (got["0"]["position"], got["0"]["rmse"]) == (0, 0.0)


def test_error_by_week_keeps_unscored_weeks(spark):
    scored = spark.createDataFrame([(0, 4.0, 3.0), (0, 4.0, 5.0), (604800, 3.0, None)],
                                   "week_s bigint, rating double, prediction double")
    rows = sorted(error_by_week(scored).collect(), key=lambda r: r["week"])
    assert [(r["n"], r["unscored"]) for r in rows] == [(2, 0), (1, 1)]
    assert rows[0]["rmse"] == pytest.approx(1.0) and rows[1]["rmse"] is None


def test_single_pass_jobs_write_no_fact_table(spark, data_dir):
    """A lazy wide table gives the same rows as the written one, straight from the raw tables."""
    data = RatingData(spark, f"{data_dir}/sf0.001")
    lazy = data.wide_once
    assert lazy.inputFiles() and not any("ratecraft-run" in f for f in lazy.inputFiles())
    assert sorted(map(tuple, lazy.collect()), key=str) == sorted(map(tuple, data.wide.collect()), key=str)
