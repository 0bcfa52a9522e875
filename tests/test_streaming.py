"""Feed streaming survives a stop and restart: no line lost, none applied twice."""

import os
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import compare
from ratecraft.plans.reference_sql import INGEST_RATING_FEED_SQL
from ratecraft.plans.queries import streaming_weekly_feed_stats
from ratecraft.sources.feed import FEED_SCHEMA, ingest_feed, read_feed
from ratecraft.sources.ratings import clean_ratings, read_ratings
from ratecraft.streaming import feed as stream


def _split_feed(src: str, dst: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(dst)
    files = []
    for k in range(parts):
        path = os.path.join(dst, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        files.append(path)
    return files


def test_landing_resumes_without_loss_or_repeats(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    feed_src = os.path.join(tables, "rating_feed.parquet")
    staged = _split_feed(feed_src, f"{scratch}/parts", 4)
    landing = f"{scratch}/incoming"
    os.makedirs(landing)
    out = f"{scratch}/landed"
    # First run sees two files, one per trigger; the rest arrive while it is stopped.
    for path in staged[:2]:
        os.rename(path, os.path.join(landing, os.path.basename(path)))
    stream.land_feed(spark, landing, out, files_per_trigger=1)
    for path in staged[2:]:
        os.rename(path, os.path.join(landing, os.path.basename(path)))
    stream.land_feed(spark, landing, out, files_per_trigger=1)
    stream.land_feed(spark, landing, out, files_per_trigger=1)
    landed = stream.landed_valid(spark, out)
    assert landed.count() == landed.select("line_no").distinct().count()
    assert not compare(landed, tables, INGEST_RATING_FEED_SQL)

    merged = stream.merge_feed(clean_ratings(read_ratings(spark, os.path.join(tables, "ratings.parquet"))), landed)
    assert merged.count() == merged.select("user_id", "item_id").distinct().count()
    batch = ingest_feed(read_feed(spark, feed_src))
    latest = batch.groupBy("user_id", "item_id").agg(F.max("ts").alias("ts"))
    feed_wins = merged.where("source = 'feed'").join(latest, ["user_id", "item_id"])
    assert feed_wins.where(merged.ts != latest.ts).count() == 0


def test_weekly_stats_match_batch(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    feed_src = os.path.join(tables, "rating_feed.parquet")
    staged = _split_feed(feed_src, f"{scratch}/parts", 3)
    out = f"{scratch}/weekly"
    stream.weekly_feed_stats(spark, f"{scratch}/parts", out, files_per_trigger=1)
    got = {r["week"]: (r["n"], r["users"]) for r in stream.read_stats(spark, out).collect()}
    raw = read_feed(spark, feed_src)
    first = raw.groupBy("line").agg(F.min("line_no").alias("line_no"))
    valid = ingest_feed(raw.join(first, ["line", "line_no"]))
    from ratecraft.functions.calendar import round_week
    expected = {r["week"]: (r["n"], r["users"]) for r in
                valid.groupBy(round_week("ts").alias("week"))
                .agg(F.count("*").alias("n"), F.countDistinct("user_id").alias("users")).collect()}
    assert got == expected
    assert len(staged) == 3


def test_first_delivery_counts_in_any_order(spark, scratch):
    """A made-up line comes once before its own time, which is invalid, and again after it."""
    early, late = datetime(2017, 1, 1), datetime(2017, 3, 1)
    line, other = "1::2::3.5::1485900000", "4::2::4.0::1483000000"
    rows = [(1, early, line), (2, late, line), (3, late, other), (4, late, other)]
    for name, batches in {"one": [rows], "turned": [rows[::-1]], "split": [rows[1:3], rows[:1] + rows[3:]]}.items():
        for batch in batches:
            spark.createDataFrame(batch, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}/tables/rating_feed.parquet")
            stats = streaming_weekly_feed_stats(spark, f"{scratch}/{name}/tables", f"{scratch}/{name}/job")
        again = streaming_weekly_feed_stats(spark, f"{scratch}/{name}/tables", f"{scratch}/{name}/job")
        assert [(r["n"], r["mean_rating"], r["users"]) for r in stats.collect()] == [(1, 4.0, 1)]
        assert again.collect() == stats.collect()


def _merge_by_hand(table, feed):
    best = {}
    for u, i, r, t in table:
        best[(u, i)] = ((t, 0, -1), (u, i, r, t, "table", None))
    for ln, u, i, r, t in feed:
        cand = ((t, 1, ln), (u, i, r, t, "feed", ln))
        if (u, i) not in best or cand[0] > best[(u, i)][0]:
            best[(u, i)] = cand
    return sorted(v for _, v in best.values())


def test_merge_matches_brute_force(spark):
    table = [(1, 1, 3.0, 100), (1, 2, 4.0, 100), (2, 1, 2.0, 50), (3, 3, 1.0, -2**63), (4, 4, 5.0, 7)]
    feed = [(10, 1, 1, 3.5, 100),          # same time as the table row: the feed wins
            (11, 1, 2, 1.0, 90),           # late and older than the table row: no change
            (12, 2, 1, 4.5, 60), (13, 2, 1, 1.5, 60),  # equal times in the feed: larger line_no wins
            (14, 3, 3, 2.0, -2**63 + 1),   # near the smallest bigint time
            (15, 5, 5, 4.0, 2**63 - 1)]    # a pair only the feed knows
    t = spark.createDataFrame(table, "user_id bigint, item_id bigint, rating double, ts bigint")
    f = spark.createDataFrame(feed, "line_no bigint, user_id bigint, item_id bigint, rating double, ts bigint")
    got = sorted(tuple(r) for r in stream.merge_feed(t, f).select(
        "user_id", "item_id", "rating", "ts", "source", "line_no").collect())
    assert got == _merge_by_hand(table, feed)
