"""What the splits store of a rating, and that work by user does not shuffle them again."""

import os

import pyarrow.dataset as pads
import pytest

from ratecraft.operators.recommend import recommend_unrated
from ratecraft.plans.modelling import RatingModel
from ratecraft.plans.prepare import RatingData


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Made-up ratings and what is computed of them."""
    scratch = tmp_path_factory.mktemp("tables")
    ratings = [(u, i, 0.5 + (u * i) % 10 / 2, 1_000_000_000 + 86_400 * (7 * u + i)) for u in range(30) for i in range(1, 13)]
    spark.createDataFrame(ratings, "user_id long, item_id long, rating double, ts long").write.parquet(f"{scratch}/ratings.parquet")
    lines = [(f"{i}::Title {i} (19{80 + i})::Drama",) for i in range(1, 12)]
    spark.createDataFrame(lines, "line string").write.parquet(f"{scratch}/movie_lines.parquet")
    return ratings, RatingData(spark, str(scratch))


def test_stored_ratings_are_narrow_and_stay_dealt_by_user(stored):
    ratings, data = stored
    assert set(data.labelled.columns) == {"user_id", "item_id", "rating", "ts", "year", "genres", "split"}
    rows = data.labelled.collect()
    assert sorted((r["user_id"], r["item_id"], r["rating"], r["ts"]) for r in rows) == ratings
    assert {(r["item_id"], r["year"], r["genres"]) for r in rows} == {(i, 1980 + i, "Drama") for i in range(1, 12)} | {(12, None, None)}
    assert {r["split"] for r in rows} == {"train", "test", "validation"}

    for by_user in (data.clean.groupBy("user_id").count(), data.labelled.groupBy("user_id").count()):
        assert "Exchange" not in by_user._jdf.queryExecution().executedPlan().toString()
    after_user = RatingModel(data).plain_after("user")
    assert [c for c in after_user.columns if c.startswith("r_")] == ["r_user", "r_mean"]


def test_more_ratings_are_dealt_into_more_buckets(spark, stored, monkeypatch):
    ratings, data = stored
    monkeypatch.setattr("ratecraft.session.BUCKET_ROWS", 5)
    finer = RatingData(spark, data.tables_dir)
    by_user = finer.labelled.groupBy("user_id").count()
    assert by_user.rdd.getNumPartitions() > len(ratings) // 5 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(finer.labelled.collect()) == sorted(data.labelled.collect())


def test_fitting_writes_the_ratings_only_when_they_are_cleaned_and_split(stored):
    ratings, data = stored
    model = RatingModel(data)
    assert model.plain_rows.count() == model.tuned[0].count()
    assert model.refresh(data.clean).where("change != 0").count() == 0
    folder = model.ws.path.removeprefix("file:")
    rows = {name: pads.dataset(f"{folder}/{name}", format="parquet").count_rows() for name in os.listdir(folder)}
    assert {name for name, n in rows.items() if n > len(ratings) // 2} == {"clean_ratings", "labelled_ratings"}


def test_recommending_does_not_shuffle_ratings_that_are_dealt_by_user(spark, stored):
    _, data = stored
    candidates = spark.createDataFrame([(i, float(i)) for i in range(1, 15)], "item_id long, score double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a catalogue that is not tiny
    try:
        best = recommend_unrated(data.clean, candidates)
        plan = best._jdf.queryExecution().executedPlan().toString()
        found = {(r["user_id"], r["rank"], r["item_id"]) for r in best.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(item_id" not in plan and "hashpartitioning(user_id" not in plan
    assert found == {(u, rank, item) for u in range(30) for rank, item in ((1, 14), (2, 13))}
