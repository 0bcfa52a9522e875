"""Title trends keep the weeks of items without a title, and incomplete distances are an error."""

import datetime as dt

import pytest
from ratecraft.plans.explore import smooth_by_title


def test_null_title_is_a_series(spark):
    start = dt.datetime(2001, 1, 7)
    rows = [(title, start + dt.timedelta(weeks=i), 1, mean) for title, mean in ((None, 2.0), ("A", 4.0)) for i in range(12)]
    trends = spark.createDataFrame(rows, "title string, week timestamp, n bigint, mean_rating double")
    out = smooth_by_title(trends).collect()
    assert len(out) == 24
    assert {(r["title"], round(r["smooth"], 6)) for r in out} == {(None, 2.0), ("A", 4.0)}
