"""Reference SQL for the jobs whose result SQL can state, over views named
``ratings``, ``movie_lines`` and ``rating_feed``.

Written for DuckDB and used by the tests to check the Spark jobs row by
row. Each constant is the whole query for the job it is named after; the
shared stages (cleaning, catalogue parsing, the wide table and the two
hold-outs) are common table expressions that the constants build on.
"""

from __future__ import annotations

# White space at either end of a string, as the Spark jobs strip it.
_STRIP = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"


def _strip(expr: str) -> str:
    return _STRIP.format(expr)


CLEAN_CTE = """
clean AS (
  SELECT user_id, item_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings
    WHERE rating IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 0.5 AND 5
      AND rating * 2 = floor(rating * 2)
  ) WHERE rn = 1
)"""

CATALOGUE_CTE = f"""
cat_lines AS (
  SELECT line, {_strip('line')} AS trimmed FROM movie_lines
),
cat_fields AS (
  SELECT line, trimmed, string_split(trimmed, '::') AS f FROM cat_lines WHERE trimmed <> ''
),
cat_checked AS (
  SELECT line, trimmed, f,
    CASE WHEN len(f) <> 3 THEN 'field_count'
         WHEN NOT regexp_full_match(f[1], '[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL
              OR TRY_CAST(f[1] AS BIGINT) <= 0 THEN 'bad_id'
         WHEN {_strip('f[2]')} = '' OR {_strip('f[3]')} = '' THEN 'empty_field'
    END AS reason
  FROM cat_fields
),
cat_valid AS (
  SELECT CAST(f[1] AS BIGINT) AS item_id, trimmed FROM cat_checked WHERE reason IS NULL
),
items AS (
  SELECT item_id, raw_title,
    CASE WHEN regexp_full_match(raw_title, '(.*)\\((\\d{{4}})\\)')
         THEN regexp_replace(regexp_extract(raw_title, '^(.*)\\((\\d{{4}})\\)$', 1), '\\s+$', '') END AS title,
    CASE WHEN regexp_full_match(raw_title, '(.*)\\((\\d{{4}})\\)')
         THEN CAST(regexp_extract(raw_title, '^(.*)\\((\\d{{4}})\\)$', 2) AS INTEGER) END AS year,
    genres, string_split(genres, '|') AS tags
  FROM (
    SELECT item_id, {_strip("string_split(trimmed, '::')[2]")} AS raw_title,
           {_strip("string_split(trimmed, '::')[3]")} AS genres
    FROM (SELECT item_id, min(trimmed) AS trimmed FROM cat_valid GROUP BY item_id)
  )
)"""

WIDE_CTE = f"""{CLEAN_CTE},{CATALOGUE_CTE},
wide AS (
  SELECT c.user_id, c.item_id, c.rating, c.ts, i.title, i.year, i.genres,
         epoch_ms(c.ts * 1000) AS date,
         ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][CAST(((floor(c.ts / 86400) + 4) % 7 + 7) % 7 AS BIGINT) + 1]
           AS weekday,
         CAST(floor((c.ts + 43200) / 604800) * 604800 + 259200 AS BIGINT) AS week_s,
         epoch_ms(CAST(floor((c.ts + 43200) / 604800) * 604800 + 259200 AS BIGINT) * 1000) AS week
  FROM clean c LEFT JOIN items i ON c.item_id = i.item_id
)"""


def _holdout(name: str, src: str, p: float) -> str:
    """CTEs ``{name}_h`` (stratum, held before repair) and ``{name}`` (after repair, with moved)."""
    return f"""
{name}_b AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS b FROM {src}
),
{name}_s AS (
  SELECT w.*, 1 + len(list_filter(list_slice(b, 2, len(b) - 1), lambda x: x < w.rating)) AS stratum
  FROM {src} w, {name}_b
),
{name}_h AS (
  SELECT *, rn <= ceil(n * {p}) AS held FROM (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY
             md5(concat_ws(':', '1', CAST(user_id AS VARCHAR), CAST(item_id AS VARCHAR))), user_id, item_id) AS rn,
           count(*) OVER (PARTITION BY stratum) AS n
    FROM {name}_s
  )
),
{name} AS (
  SELECT h.*,
    h.held AND (h.item_id NOT IN (SELECT item_id FROM {name}_h WHERE NOT held)) AS unseen_item,
    h.held AND (h.user_id NOT IN (SELECT user_id FROM {name}_h WHERE NOT held)) AS unseen_user
  FROM {name}_h h
)"""


SPLIT_CTE = f"""{WIDE_CTE},{_holdout('stage_v', 'wide', 0.1)},
dev AS (
  SELECT user_id, item_id, rating, ts, title, year, genres, date, weekday, week_s, week
  FROM stage_v WHERE NOT (held AND NOT (unseen_item OR unseen_user))
),{_holdout('stage_t', 'dev', 0.2)},
labelled AS (
  SELECT user_id, item_id, rating, ts, title, year, genres, weekday, week_s, week, 'validation' AS split
  FROM stage_v WHERE held AND NOT (unseen_item OR unseen_user)
  UNION ALL
  SELECT user_id, item_id, rating, ts, title, year, genres, weekday, week_s, week,
         CASE WHEN held AND NOT (unseen_item OR unseen_user) THEN 'test' ELSE 'train' END
  FROM stage_t
)"""

CLEAN_RATINGS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

PARSE_CATALOGUE_SQL = f"WITH {CATALOGUE_CTE} SELECT * FROM items"

CATALOGUE_REJECTS_SQL = f"WITH {CATALOGUE_CTE} SELECT line, reason FROM cat_checked WHERE reason IS NOT NULL"

CATALOGUE_CONFLICTS_SQL = f"""WITH {CATALOGUE_CTE}
SELECT item_id, count(*) AS n_lines, count(DISTINCT trimmed) AS n_variants,
       list_sort(list_distinct(list(trimmed))) AS variants, min(trimmed) AS kept
FROM cat_valid GROUP BY item_id HAVING count(DISTINCT trimmed) >= 2"""

WIDE_RATINGS_SQL = f"""WITH {WIDE_CTE}
SELECT user_id, item_id, rating, ts, title, year, genres, date, weekday, week FROM wide"""

_FEED_CTE = f"""
feed_f AS (
  SELECT line_no, received, line, list_transform(string_split(line, '::'), lambda x: {_strip('x')}) AS f
  FROM rating_feed
),
feed_c AS (
  SELECT line_no, received, line, f,
    CASE WHEN regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) > 0 THEN TRY_CAST(f[1] AS BIGINT) END AS uid,
    CASE WHEN regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) > 0 THEN TRY_CAST(f[2] AS BIGINT) END AS iid,
    CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(f[3] AS DOUBLE) END AS r,
    CASE WHEN regexp_full_match(f[4], '[0-9]{{1,11}}') THEN TRY_CAST(f[4] AS BIGINT) END AS t
  FROM feed_f
),
feed AS (
  SELECT *, CASE WHEN len(f) <> 4 THEN 'field_count'
                 WHEN uid IS NULL OR iid IS NULL THEN 'bad_id'
                 WHEN r IS NULL OR NOT (r BETWEEN 0.5 AND 5 AND r * 2 = floor(r * 2)) THEN 'bad_rating'
                 WHEN t IS NULL OR t > floor(epoch(received)) THEN 'bad_ts' END AS reason
  FROM feed_c
)"""

INGEST_RATING_FEED_SQL = f"""WITH {_FEED_CTE}
SELECT line_no, received, uid AS user_id, iid AS item_id, r AS rating, t AS ts FROM feed WHERE reason IS NULL"""

FEED_REJECTS_SQL = f"WITH {_FEED_CTE} SELECT line_no, line, reason FROM feed WHERE reason IS NOT NULL"

ORPHAN_RATINGS_SQL = f"""WITH {CLEAN_CTE},{CATALOGUE_CTE}
SELECT item_id, count(*) AS n, count(DISTINCT user_id) AS users, min(ts) AS first_ts, max(ts) AS last_ts
FROM clean WHERE item_id NOT IN (SELECT item_id FROM items) GROUP BY item_id"""

CATALOGUE_TAG_COUNTS_SQL = f"""WITH {CLEAN_CTE},{CATALOGUE_CTE},
per_item AS (SELECT item_id, count(*) AS c FROM clean GROUP BY item_id),
tags AS (SELECT DISTINCT item_id, unnest(tags) AS tag FROM items)
SELECT tag, count(*) AS items, count(c) AS rated_items, CAST(coalesce(sum(c), 0) AS BIGINT) AS ratings
FROM tags LEFT JOIN per_item USING (item_id) GROUP BY tag"""

CATALOGUE_CARDINALITIES_SQL = f"""WITH {WIDE_CTE}
SELECT count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items,
       count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS genre_sets,
       (SELECT count(DISTINCT t) FROM (SELECT unnest(string_split(genres, '|')) AS t FROM wide
                                       WHERE genres IS NOT NULL)) AS tags
FROM wide"""

RATING_DISTRIBUTION_SQL = f"""WITH {WIDE_CTE}
SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM wide GROUP BY rating"""


def _top_titles(desc: bool) -> str:
    cmp = ">" if desc else "<"
    return f"""WITH {WIDE_CTE},
t AS (SELECT title, count(*) AS n FROM wide WHERE title IS NOT NULL GROUP BY title),
r AS (SELECT title, n, CAST(1 + (SELECT count(*) FROM t t2 WHERE t2.n {cmp} t.n) AS INTEGER) AS rank FROM t)
SELECT * FROM r WHERE rank <= 10"""


MOST_RATED_TITLES_SQL = _top_titles(True)
LEAST_RATED_TITLES_SQL = _top_titles(False)


def _genre_sets(desc: bool) -> str:
    cmp = ">" if desc else "<"
    return f"""WITH {WIDE_CTE},
g AS (SELECT genres, count(*) AS n FROM wide WHERE genres IS NOT NULL GROUP BY genres HAVING count(*) > 1000),
r AS (SELECT genres, n, CAST(1 + (SELECT count(*) FROM g g2 WHERE g2.n {cmp} g.n) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 25"""


TOP_GENRE_SETS_SQL = _genre_sets(True)
BOTTOM_GENRE_SETS_SQL = _genre_sets(False)


def _rated_titles(desc: bool) -> str:
    cmp = ">" if desc else "<"
    return f"""WITH {WIDE_CTE},
t AS (SELECT title, count(*) AS n, avg(rating) AS mean_rating FROM wide WHERE title IS NOT NULL
      GROUP BY title HAVING count(*) > 1000),
r AS (SELECT *, CAST(1 + (SELECT count(*) FROM t t2 WHERE t2.mean_rating {cmp} t.mean_rating) AS INTEGER) AS rank
      FROM t)
SELECT * FROM r WHERE rank <= 10"""


BEST_RATED_TITLES_SQL = _rated_titles(True)
WORST_RATED_TITLES_SQL = _rated_titles(False)

GENRE_SET_INTERVALS_SQL = f"""WITH {WIDE_CTE},
g AS (SELECT genres, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS sd
      FROM wide WHERE genres IS NOT NULL GROUP BY genres HAVING count(*) >= 1000)
SELECT genres, n, mean_rating, sd, sd / sqrt(n) AS se, mean_rating - 2 * sd / sqrt(n) AS lower,
       mean_rating + 2 * sd / sqrt(n) AS upper,
       CAST(row_number() OVER (ORDER BY mean_rating, genres) AS INTEGER) AS position
FROM g"""

_TAG_ROWS = "(SELECT unnest(string_split(genres, '|')) AS tag, rating FROM wide WHERE genres IS NOT NULL)"

TAG_VOLUME_SQL = f"""WITH {WIDE_CTE},
t AS (SELECT tag, count(*) AS n FROM {_TAG_ROWS} GROUP BY tag)
SELECT tag, n, CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS position FROM t"""

TAG_INTERVALS_SQL = f"""WITH {WIDE_CTE},
g AS (SELECT tag, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS sd
      FROM {_TAG_ROWS} GROUP BY tag HAVING count(*) >= 1000)
SELECT tag, n, mean_rating, sd, sd / sqrt(n) AS se, mean_rating - 2 * sd / sqrt(n) AS lower,
       mean_rating + 2 * sd / sqrt(n) AS upper,
       CAST(row_number() OVER (ORDER BY mean_rating, tag) AS INTEGER) AS position
FROM g"""

MEDIAN_RATINGS_PER_ITEM_BY_YEAR_SQL = f"""WITH {WIDE_CTE},
c AS (SELECT item_id, year, count(*) AS c FROM wide GROUP BY item_id, year)
SELECT year, count(*) AS items, CAST(median(c) AS DOUBLE) AS median_n FROM c GROUP BY year"""

WEEKLY_RATING_TREND_SQL = f"""WITH {WIDE_CTE}
SELECT week, count(*) AS n, avg(rating) AS mean_rating FROM wide GROUP BY week"""

WEEKDAY_PROFILE_SQL = f"""WITH {WIDE_CTE}
SELECT weekday, CAST(((floor(ts / 86400) + 4) % 7 + 7) % 7 + 1 AS INTEGER) AS day_no,
       count(*) AS n, avg(rating) AS mean_rating
FROM wide GROUP BY 1, 2"""

USER_WEEKLY_ACTIVITY_SQL = f"""WITH {WIDE_CTE}
SELECT user_id, week, count(*) AS freq, avg(rating) AS average FROM wide GROUP BY user_id, week"""

SIMILAR_ITEMS_SQL = f"""WITH {WIDE_CTE},
u AS (SELECT item_id, user_id, rating - avg(rating) OVER (PARTITION BY user_id) AS v FROM wide),
c AS (SELECT item_id, user_id, v - avg(v) OVER (PARTITION BY item_id) AS v FROM u),
p AS (SELECT a.item_id, b.item_id AS neighbour, count(*) AS shared, sum(a.v * b.v) AS ab, sqrt(sum(a.v * a.v) * sum(b.v * b.v)) AS norm
      FROM c a JOIN c b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL HAVING count(*) >= 25),
r AS (SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(ab / norm, 9) DESC, neighbour)::INT AS rank,
             neighbour, shared, ab / norm AS similarity FROM p WHERE norm >= 1e-9)
SELECT * FROM r WHERE rank <= 10"""

TAG_YEARLY_TREND_SQL = f"""WITH {WIDE_CTE}
SELECT tag, year(to_timestamp(ts))::INT AS year, count(*) AS n, avg(rating) AS mean_rating
FROM (SELECT unnest(string_split(genres, '|')) AS tag, ts, rating FROM wide WHERE genres IS NOT NULL)
GROUP BY ALL"""

_MONTH = """CASE WHEN 2 * ts >= epoch(date_trunc('month', date)) + epoch(date_trunc('month', date) + INTERVAL 1 MONTH)
     THEN date_trunc('month', date) + INTERVAL 1 MONTH ELSE date_trunc('month', date) END"""

USER_MONTHLY_ACTIVITY_SQL = f"""WITH {WIDE_CTE}
SELECT user_id, CAST({_MONTH} AS TIMESTAMP) AS month, count(*) AS freq, avg(rating) AS average
FROM wide GROUP BY 1, 2"""


def _velocity(since: int) -> str:
    return f"""t AS (
  SELECT title, arg_min(year, item_id) AS year, count(*) AS n, avg(rating) AS mean_rating
  FROM wide WHERE year >= {since} AND title IS NOT NULL GROUP BY title
), v AS (
  SELECT *, CASE WHEN year < 2018 THEN n / (2018 - year) END AS velocity FROM t
)"""


RATING_VELOCITY_TOP_SQL = f"""WITH {WIDE_CTE},{_velocity(1980)},
r AS (SELECT *, 1 + (SELECT count(*) FROM v v2 WHERE v2.velocity > v.velocity) AS rk FROM v
      WHERE velocity IS NOT NULL)
SELECT title, year, n, velocity, mean_rating FROM r WHERE rk <= 10"""

RATING_BY_VELOCITY_SQL = f"""WITH {WIDE_CTE},{_velocity(1993)}
SELECT CAST(round_even(velocity, 0) AS DOUBLE) AS velocity, count(*) AS titles, avg(mean_rating) AS average
FROM v WHERE velocity IS NOT NULL GROUP BY 1"""

STRATIFIED_HOLDOUT_SQL = f"""WITH {WIDE_CTE},{_holdout('stage_v', 'wide', 0.1)}
SELECT user_id, item_id, CAST(stratum AS INTEGER) AS stratum, held AS held_out FROM stage_v"""

COVERAGE_REPAIR_SQL = f"""WITH {WIDE_CTE},{_holdout('stage_v', 'wide', 0.1)}
SELECT user_id, item_id, held AND NOT (unseen_item OR unseen_user) AS held_out,
       unseen_item OR unseen_user AS moved FROM stage_v"""

HOLDOUT_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT user_id, item_id, split FROM labelled"

SPLIT_SUMMARY_SQL = f"""WITH {SPLIT_CTE}
SELECT split, count(*) AS n, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items,
       avg(rating) AS mean_rating, count(*) / sum(count(*)) OVER () AS share
FROM labelled GROUP BY split"""

COVERAGE_REPAIR_REPORT_SQL = f"""WITH {SPLIT_CTE},
s AS (SELECT 'validation' AS stage, * FROM stage_v UNION ALL
      SELECT 'test', user_id, item_id, rating, ts, title, year, genres, date, weekday, week_s, week,
             stratum, rn, n, held, unseen_item, unseen_user FROM stage_t)
SELECT stage, CAST(sum(CASE WHEN held THEN 1 ELSE 0 END) AS BIGINT) AS held_out,
       CAST(sum(CASE WHEN unseen_item OR unseen_user THEN 1 ELSE 0 END) AS BIGINT) AS moved,
       CAST(sum(CASE WHEN unseen_item THEN 1 ELSE 0 END) AS BIGINT) AS unseen_item,
       CAST(sum(CASE WHEN unseen_user THEN 1 ELSE 0 END) AS BIGINT) AS unseen_user,
       CAST(sum(CASE WHEN held AND NOT (unseen_item OR unseen_user) THEN 1 ELSE 0 END) AS BIGINT) AS kept
FROM s GROUP BY stage"""

_TRAIN_TEST = f"""{SPLIT_CTE},
tr AS (SELECT * FROM labelled WHERE split = 'train'),
te AS (SELECT * FROM labelled WHERE split = 'test'),
mu AS (SELECT avg(rating) AS mu FROM tr),
b_i AS (SELECT item_id, count(*) AS n, sum(rating - mu) AS resid_sum, sum(rating - mu) / count(*) AS effect
        FROM tr, mu GROUP BY item_id),
b_u AS (SELECT user_id, count(*) AS n, sum(rating - mu - i.effect) AS resid_sum,
               sum(rating - mu - i.effect) / count(*) AS effect
        FROM tr JOIN b_i i USING (item_id), mu GROUP BY user_id),
r2 AS (SELECT tr.*, rating - mu - i.effect - u.effect AS r
       FROM tr JOIN b_i i USING (item_id) JOIN b_u u USING (user_id), mu),
b_g AS (SELECT genres, count(*) AS n, sum(r) AS resid_sum, sum(r) / count(*) AS effect FROM r2 GROUP BY genres),
r3 AS (SELECT r2.*, r - g.effect AS r3 FROM r2 JOIN b_g g ON r2.genres IS NOT DISTINCT FROM g.genres),
b_y AS (SELECT year, count(*) AS n, sum(r3) AS resid_sum, sum(r3) / count(*) AS effect FROM r3 GROUP BY year),
r4 AS (SELECT r3.*, r3 - y.effect AS r4 FROM r3 JOIN b_y y ON r3.year IS NOT DISTINCT FROM y.year),
b_wd AS (SELECT weekday, count(*) AS n, sum(r4) AS resid_sum, sum(r4) / count(*) AS effect
         FROM r4 GROUP BY weekday)"""

ITEM_AGE_EFFECT_SQL = f"""WITH {_TRAIN_TEST}
SELECT year(to_timestamp(ts))::INT - year AS age, count(*) AS n, sum(r) AS resid_sum, avg(r) AS effect FROM r2 GROUP BY 1"""

GLOBAL_MEAN_BASELINE_SQL = f"""WITH {_TRAIN_TEST}
SELECT (SELECT mu FROM mu) AS mu, (SELECT count(*) FROM tr) AS train_rows, (SELECT count(*) FROM te) AS test_rows,
       (SELECT sqrt(avg((rating - mu) * (rating - mu))) FROM te, mu) AS rmse"""

ITEM_EFFECTS_SQL = f"WITH {_TRAIN_TEST} SELECT * FROM b_i"
USER_EFFECTS_SQL = f"WITH {_TRAIN_TEST} SELECT * FROM b_u"
GENRE_SET_EFFECTS_SQL = f"WITH {_TRAIN_TEST} SELECT * FROM b_g"
YEAR_EFFECTS_SQL = f"WITH {_TRAIN_TEST} SELECT * FROM b_y"
WEEKDAY_EFFECTS_SQL = f"WITH {_TRAIN_TEST} SELECT * FROM b_wd"

WEEKLY_RESIDUAL_SERIES_SQL = f"""WITH {_TRAIN_TEST}
SELECT week, count(*) AS n, avg(r4 - d.effect) AS value
FROM r4 JOIN b_wd d USING (weekday) GROUP BY week"""

BASELINE_LEADERBOARD_SQL = f"""WITH {_TRAIN_TEST},
p AS (SELECT te.rating, mu AS p_mean, mu + i.effect AS p_item, mu + i.effect + u.effect AS p_iu
      FROM te CROSS JOIN mu LEFT JOIN b_i i USING (item_id) LEFT JOIN b_u u USING (user_id)),
s AS (SELECT
  sqrt(avg((rating - p_mean) ^ 2)) AS a, sum(CASE WHEN p_mean IS NULL THEN 1 ELSE 0 END) AS ua,
  sqrt(avg((rating - p_item) ^ 2)) AS b, sum(CASE WHEN p_item IS NULL THEN 1 ELSE 0 END) AS ub,
  sqrt(avg((rating - p_iu) ^ 2)) AS c, sum(CASE WHEN p_iu IS NULL THEN 1 ELSE 0 END) AS uc FROM p)
SELECT 1 AS position, 'mean' AS method, CASE WHEN ua = 0 THEN a END AS rmse, CAST(ua AS BIGINT) AS unscored FROM s
UNION ALL SELECT 2, 'item', CASE WHEN ub = 0 THEN b END, CAST(ub AS BIGINT) FROM s
UNION ALL SELECT 3, 'item_user', CASE WHEN uc = 0 THEN c END, CAST(uc AS BIGINT) FROM s"""

SHRINKAGE_TUNING_CURVE_SQL = f"""WITH {_TRAIN_TEST},
grid AS (SELECT range * 0.25 AS lam FROM range(0, 41)),
eff AS (SELECT lam, item_id, sum(rating - mu) / (count(*) + lam) AS b
        FROM tr, mu, grid GROUP BY lam, item_id),
sc AS (SELECT g.lam,
              CASE WHEN sum(CASE WHEN e.b IS NULL THEN 1 ELSE 0 END) = 0
                   THEN sqrt(avg((te.rating - mu - e.b) ^ 2)) END AS rmse
       FROM grid g CROSS JOIN te CROSS JOIN mu
       LEFT JOIN eff e ON e.lam = g.lam AND e.item_id = te.item_id GROUP BY g.lam)
SELECT lam AS "lambda", rmse, lam = (SELECT arg_min(lam, (rmse, lam)) FROM sc WHERE rmse IS NOT NULL) AS best
FROM sc"""

RATING_HISTOGRAM_SQL = f"""WITH {WIDE_CTE},
e AS (SELECT min(rating) AS lo, max(rating) AS hi, (max(rating) - min(rating)) / 29 AS w FROM wide),
b AS (SELECT CAST(ceil(rating / w - 0.5) AS BIGINT) AS bin, count(*) AS c FROM wide, e
      WHERE rating IS NOT NULL GROUP BY 1),
g AS (SELECT range AS bin FROM e, range(CAST(ceil(lo / w - 0.5) AS BIGINT), CAST(ceil(hi / w - 0.5) AS BIGINT) + 1))
SELECT g.bin, g.bin * w AS center, CAST(coalesce(c, 0) AS BIGINT) AS count FROM g CROSS JOIN e LEFT JOIN b USING (bin)"""

RATING_PROFILE_SQL = f"""WITH {WIDE_CTE},
v AS (SELECT 'user_id' AS col, CAST(user_id AS DOUBLE) AS v FROM wide UNION ALL
      SELECT 'item_id', CAST(item_id AS DOUBLE) FROM wide UNION ALL
      SELECT 'rating', rating FROM wide UNION ALL
      SELECT 'ts', CAST(ts AS DOUBLE) FROM wide UNION ALL
      SELECT 'year', CAST(year AS DOUBLE) FROM wide)
SELECT col AS "column", count(*) AS n, count(*) - count(v) AS missing,
       quantile_cont(v, 0.0) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       avg(v) AS mean, quantile_cont(v, 0.75) AS q3, quantile_cont(v, 1.0) AS max
FROM v GROUP BY col"""

RATING_QUARANTINE_REPORT_SQL = """
WITH q AS (
  SELECT ts, CASE WHEN rating IS NULL THEN 'null_rating'
                  WHEN NOT (rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)) THEN 'off_grid_rating'
                  WHEN ts IS NULL THEN 'null_ts' END AS reason
  FROM ratings
)
SELECT reason, date_trunc('month', to_timestamp(ts)) AS month, count(*) AS n
FROM q WHERE reason IS NOT NULL GROUP BY ALL"""

FEED_REJECT_SUMMARY_SQL = f"""WITH {_FEED_CTE}
SELECT reason, CAST(received AS DATE) AS day, count(*) AS n FROM feed WHERE reason IS NOT NULL GROUP BY ALL"""

BY_QUERY = {
    "clean_ratings": CLEAN_RATINGS_SQL,
    "parse_catalogue": PARSE_CATALOGUE_SQL,
    "catalogue_rejects": CATALOGUE_REJECTS_SQL,
    "catalogue_conflicts": CATALOGUE_CONFLICTS_SQL,
    "wide_ratings": WIDE_RATINGS_SQL,
    "ingest_rating_feed": INGEST_RATING_FEED_SQL,
    "feed_rejects": FEED_REJECTS_SQL,
    "orphan_ratings": ORPHAN_RATINGS_SQL,
    "catalogue_tag_counts": CATALOGUE_TAG_COUNTS_SQL,
    "catalogue_cardinalities": CATALOGUE_CARDINALITIES_SQL,
    "rating_distribution": RATING_DISTRIBUTION_SQL,
    "most_rated_titles": MOST_RATED_TITLES_SQL,
    "least_rated_titles": LEAST_RATED_TITLES_SQL,
    "best_rated_titles": BEST_RATED_TITLES_SQL,
    "worst_rated_titles": WORST_RATED_TITLES_SQL,
    "top_genre_sets": TOP_GENRE_SETS_SQL,
    "bottom_genre_sets": BOTTOM_GENRE_SETS_SQL,
    "genre_set_intervals": GENRE_SET_INTERVALS_SQL,
    "tag_volume": TAG_VOLUME_SQL,
    "tag_yearly_trend": TAG_YEARLY_TREND_SQL,
    "item_age_effect": ITEM_AGE_EFFECT_SQL,
    "tag_intervals": TAG_INTERVALS_SQL,
    "median_ratings_per_item_by_year": MEDIAN_RATINGS_PER_ITEM_BY_YEAR_SQL,
    "weekly_rating_trend": WEEKLY_RATING_TREND_SQL,
    "weekday_profile": WEEKDAY_PROFILE_SQL,
    "user_weekly_activity": USER_WEEKLY_ACTIVITY_SQL,
    "user_monthly_activity": USER_MONTHLY_ACTIVITY_SQL,
    "rating_velocity_top": RATING_VELOCITY_TOP_SQL,
    "rating_by_velocity": RATING_BY_VELOCITY_SQL,
    "stratified_holdout": STRATIFIED_HOLDOUT_SQL,
    "coverage_repair": COVERAGE_REPAIR_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "split_summary": SPLIT_SUMMARY_SQL,
    "coverage_repair_report": COVERAGE_REPAIR_REPORT_SQL,
    "global_mean_baseline": GLOBAL_MEAN_BASELINE_SQL,
    "item_effects": ITEM_EFFECTS_SQL,
    "user_effects": USER_EFFECTS_SQL,
    "genre_set_effects": GENRE_SET_EFFECTS_SQL,
    "year_effects": YEAR_EFFECTS_SQL,
    "weekday_effects": WEEKDAY_EFFECTS_SQL,
    "weekly_residual_series": WEEKLY_RESIDUAL_SERIES_SQL,
    "baseline_leaderboard": BASELINE_LEADERBOARD_SQL,
    "shrinkage_tuning_curve": SHRINKAGE_TUNING_CURVE_SQL,
    "rating_histogram": RATING_HISTOGRAM_SQL,
    "rating_profile": RATING_PROFILE_SQL,
    "rating_quarantine_report": RATING_QUARANTINE_REPORT_SQL,
    "feed_reject_summary": FEED_REJECT_SUMMARY_SQL,
}
