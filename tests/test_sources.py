"""Catalogue, rating and feed parsing on small invented rows, odd ones included."""

import datetime as dt

from ratecraft.plans.prepare import wide_from_text
from ratecraft.sources.catalogue import catalogue_conflicts, catalogue_rejects, parse_catalogue, write_catalogue_text
from ratecraft.sources.feed import feed_rejects, ingest_feed
from ratecraft.sources.ratings import RATINGS_SCHEMA, clean_ratings, rating_quarantine, read_ratings_text, write_ratings_text

# Invented catalogue lines, with the kinds of damage real feeds carry.
LINES = [
    "1::Harbor (Le Port) (1994)::Comedy|Drama",
    "1::Harbor (Le Port) (1994)::Comedy|Drama",
    "2::No Year::Drama\r",
    "  ",
    "id::title::genres",
    "3::a::b::c",
    "4::Two Fields",
    "5:: ::Drama",
    "x12::Bad (2000)::Drama",
    "6::Zeta (2001)::War",
    "6::Alpha (2001)::War",
]


def test_parse_catalogue(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    items = {r["item_id"]: r for r in parse_catalogue(df).collect()}
    assert sorted(items) == [1, 2, 6]
    assert items[1]["title"] == "Harbor (Le Port)" and items[1]["year"] == 1994
    assert items[1]["tags"] == ["Comedy", "Drama"]
    assert items[2]["title"] is None and items[2]["genres"] == "Drama"
    assert items[6]["raw_title"] == "Alpha (2001)"
    rejects = sorted((r["line"], r["reason"]) for r in catalogue_rejects(df).collect())
    assert rejects == sorted([("id::title::genres", "bad_id"), ("3::a::b::c", "field_count"),
                              ("4::Two Fields", "field_count"), ("5:: ::Drama", "empty_field"),
                              ("x12::Bad (2000)::Drama", "bad_id")])
    conflicts = catalogue_conflicts(df).collect()
    assert [(r["item_id"], r["n_lines"], r["kept"]) for r in conflicts] == [(6, 2, "6::Alpha (2001)::War")]


def test_clean_ratings(spark):
    rows = [(1, 10, 4.0, 100), (1, 10, 4.0, 100), (1, 10, 3.0, 200), (1, 10, 5.0, 200),
            (2, 10, 2.25, 100), (2, 11, None, 100), (2, 12, 3.0, None), (2, 13, 0.0, 5), (3, 10, 0.5, 0)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    got = sorted(tuple(r) for r in clean_ratings(df).collect())
    assert got == [(1, 10, 5.0, 200), (3, 10, 0.5, 0)]
    assert rating_quarantine(df).count() == 4


def test_feed_parsing(spark):
    received = dt.datetime(2017, 1, 1, 12, 0, 0)
    at = int(received.replace(tzinfo=dt.timezone.utc).timestamp())
    # Invented feed lines: padded fields, whole stars, junk and bad values.
    lines = [" 7 :: 42 :: 3.5 :: 1483200000 ", "7::42::4::1483200000", "", "﻿", "7\t42\t3.0\t1483200000",
             "7::42::3.5", "0::42::3.5::1483200000", "7::42::four::1483200000", "7::42::5.5::1483200000",
             "7::42::3.5::1483200000000", f"7::42::3.5::{at + 1}", f"7::42::3.5::{at}", "7::::3.5::1483200000"]
    df = spark.createDataFrame([(i + 1, received, x) for i, x in enumerate(lines)],
                               "line_no long, received timestamp, line string")
    valid = sorted(r["line_no"] for r in ingest_feed(df).collect())
    assert valid == [1, 2, 12]
    reasons = {r["line_no"]: r["reason"] for r in feed_rejects(df).collect()}
    assert reasons == {3: "field_count", 4: "field_count", 5: "field_count", 6: "field_count", 7: "bad_id",
                       8: "bad_rating", 9: "bad_rating", 10: "bad_ts", 11: "bad_ts", 13: "bad_id"}


def test_clean_ratings_keeps_latest_over_the_whole_time_range(spark):
    from ratecraft.sources.ratings import clean_ratings
    lo, hi = -2**63, 2**63 - 1
    rows = [(1, 1, 4.0, 100), (1, 1, 4.5, 100), (1, 1, 5.0, 99),   # tie on time: larger rating
            (2, 1, 0.5, lo), (2, 1, 1.0, lo),                      # smallest bigint time
            (3, 1, 5.0, hi), (3, 1, 4.5, hi),                      # largest bigint time
            (4, 2, 3.0, -5), (4, 2, 2.5, -4),                      # negative times
            (5, 5, None, 7), (5, 5, 2.0, None), (6, 6, 2.25, 1)]   # invalid rows only
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, ts bigint")
    got = sorted(tuple(r) for r in clean_ratings(df).collect())
    assert got == [(1, 1, 4.5, 100), (2, 1, 1.0, lo), (3, 1, 5.0, hi), (4, 2, 2.5, -4)]


def test_text_files_are_read_as_they_are(spark, scratch):
    """Quotes, backslashes, hashes and single colons in made-up titles, and missing fields, survive a round trip."""
    titles = ['"Quoted": A "Tale" (1999)', "#1 \\ Fan\\ (2001)", "Élan: Ώρα 日本 (2010)"]
    lines = spark.createDataFrame([(f"{i}::{t}::Drama|War",) for i, t in enumerate(titles, 1)], "line string")
    rows = [(1, 1, 4.5, 978307200), (1, 2, None, 978307200), (2, 3, 3.0, None), (2, 3, 2.0, -5), (2, 3, 2.0, -5), (3, 2, 5.0, 978307200)]
    write_catalogue_text(lines, f"{scratch}/movies")
    write_ratings_text(spark.createDataFrame(rows, RATINGS_SCHEMA), f"{scratch}/ratings")
    assert sorted(map(tuple, read_ratings_text(spark, f"{scratch}/ratings").collect()), key=repr) == sorted(rows, key=repr)
    wide = wide_from_text(spark, f"{scratch}/ratings", f"{scratch}/movies").collect()
    assert {(r["user_id"], r["item_id"], r["rating"], r["title"], r["year"]) for r in wide} == {
        (1, 1, 4.5, titles[0][:-7], 1999), (2, 3, 2.0, titles[2][:-7], 2010), (3, 2, 5.0, titles[1][:-7], 2001)}
