"""Reproducible, exact stratified hold-outs and the coverage repair after them.

Strata are the intervals between the distinct 0/25/50/75/100% quantiles of
the rating (right-closed, the lowest also left-closed). Within a stratum of
n rows the first ``ceil(n * p)`` rows in the order of
``md5('<seed>:<user_id>:<item_id>')``, user_id, item_id are held out.

Exact per-stratum ranks normally need one sorted window per stratum, which
would put a quarter of all rows into a single task. Instead the first 32 bits
of the hash, the row's place, are cut into two 16-bit digits. Counting rows
per (stratum, first digit) is a tiny aggregation; a running sum over that
table finds the digit where each stratum's quota runs out. Rows on the lower
side are held, rows above are kept, and only rows on the boundary digit are
refined with the next digit. The few remaining boundary rows (1 in 2^32 of a
stratum) are ranked exactly with a window, and the key of the last one held
becomes a threshold. The data is scanned a few times and never shuffled or
joined, whatever its size or skew. A table that is split several times can
store the places, so that each row is hashed once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
_DIGIT_BITS = 16  # of a place, per refinement level


def rating_breaks(df: DataFrame, value: str = "rating") -> list[float]:
    """Distinct exact quantiles of ``value`` (linear interpolation), ascending."""
    counts = df.groupBy(value).agg(F.count("*").alias("n"))
    qs = counts.agg(F.percentile(F.col(value), F.array(*[F.lit(q) for q in QUANTILES]), F.col("n")).alias("q")).first()["q"]
    if qs is None:
        return []
    return sorted(set(float(q) for q in qs))


def stratum_of(value: Column, breaks: list[float]) -> Column:
    """1-based stratum: 1 + number of interior breaks strictly below the value."""
    interior = breaks[1:-1]
    if not interior:
        return F.lit(1)
    return reduce(lambda acc, b: acc + F.when(value > F.lit(b), 1).otherwise(0), interior, F.lit(1)).cast("int")


def order_hash(seed: int, user: str = "user_id", item: str = "item_id") -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(user).cast("string"), F.col(item).cast("string")))


def order_place(seed: int, user: str = "user_id", item: str = "item_id") -> Column:
    """The first 32 bits of ``order_hash`` as an int that orders rows alike."""
    return (F.conv(F.substring(order_hash(seed, user, item), 1, 8), 16, 10).cast("long") - (1 << 31)).cast("int")


def _boundaries(counts: DataFrame, need_col: str) -> dict[int, tuple[int, int]]:
    """Per stratum: (boundary digit, rows still needed inside it), from a small count table."""
    w = Window.partitionBy("stratum").orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("cnt").over(w), F.lit(0))
    rows = (counts.withColumn("before", before)
            .where((F.col("before") < F.col(need_col)) & (F.col(need_col) <= F.col("before") + F.col("cnt")))
            .select("stratum", "digit", (F.col(need_col) - F.col("before")).alias("rest"))
            .collect())
    return {r["stratum"]: (r["digit"], r["rest"]) for r in rows}


def stratified_holdout(df: DataFrame, p: float, seed: int = 1, value: str = "rating",
                       user: str = "user_id", item: str = "item_id",
                       breaks: list[float] | None = None, place: str | None = None) -> DataFrame:
    """Add ``stratum`` and ``held_out`` to every row of ``df`` (keys must be unique).

    ``df`` should be a materialised table: it is scanned several times.
    ``place`` names the column that holds the rows' ``order_place``, if stored.
    """
    return df.withColumns(holdout_columns(df, p, seed, value, user, item, breaks, place))


def holdout_columns(df: DataFrame, p: float, seed: int = 1, value: str = "rating",
                    user: str = "user_id", item: str = "item_id",
                    breaks: list[float] | None = None, place: str | None = None) -> dict[str, Column]:
    """``stratum`` and ``held_out`` of the rows of ``df``, as columns that a table with more rows can carry too."""
    brk = breaks if breaks is not None else rating_breaks(df, value)
    at = F.col(place) if place else order_place(seed, user, item)
    stratum = stratum_of(F.col(value), brk)
    staged = df.withColumns({"stratum": stratum, "_at": at})
    first, second = F.shiftright("_at", _DIGIT_BITS), F.col("_at").bitwiseAND((1 << _DIGIT_BITS) - 1)

    counts0 = staged.groupBy("stratum", first.alias("digit")).agg(F.count("*").alias("cnt"))
    totals = counts0.groupBy("stratum").agg(F.sum("cnt").alias("n"))
    quota = totals.select("stratum", F.ceil(F.col("n") * F.lit(float(p))).alias("need"))
    level0 = _boundaries(counts0.join(quota, "stratum"), "need")

    if not level0:
        return {"stratum": stratum, "held_out": F.lit(False)}

    in_b0 = reduce(lambda a, b: a | b,
                   [(F.col("stratum") == s) & (first == d) for s, (d, _) in level0.items()])
    need1 = F.lit(None).cast("bigint")
    for s, (_, rest) in level0.items():
        need1 = F.when(F.col("stratum") == s, F.lit(rest)).otherwise(need1)
    counts1 = (staged.where(in_b0)
               .groupBy("stratum", second.alias("digit")).agg(F.count("*").alias("cnt"))
               .withColumn("need", need1))
    level1 = _boundaries(counts1, "need")

    # The last boundary place holds about n / 2^32 rows per stratum: rank them
    # exactly and keep the order key of the last row to hold as a threshold, so
    # the full table is never joined or shuffled for it.
    last_place = {s: (level0[s][0] << _DIGIT_BITS) + d for s, (d, _) in level1.items()}
    in_b1 = reduce(lambda a, b: a | b, [(F.col("stratum") == s) & (F.col("_at") == end) for s, end in last_place.items()])
    need2 = F.lit(None).cast("bigint")
    for s, (_, rest) in level1.items():
        need2 = F.when(F.col("stratum") == s, F.lit(rest)).otherwise(need2)
    w = Window.partitionBy("stratum").orderBy("_h", user, item)
    h = order_hash(seed, user, item)
    last = {r["stratum"]: r for r in
            staged.where(in_b1).withColumn("_h", h).withColumn("_rk", F.row_number().over(w))
            .where(F.col("_rk") == need2).select("stratum", "_h", user, item).collect()}

    def of_stratum(values: dict[int, Column]) -> Column:
        return F.coalesce(*[F.when(stratum == s, value) for s, value in values.items()])

    end = of_stratum({s: F.lit(end) for s, end in last_place.items()})
    last_key = of_stratum({s: F.struct(*[F.lit(r[c]).alias(c) for c in ("_h", user, item)]) for s, r in last.items()})
    held = F.coalesce((at < end) | ((at == end) & (F.struct(h.alias("_h"), user, item) <= last_key)), F.lit(False))
    return {"stratum": stratum, "held_out": held}


def strata_table(df: DataFrame, p: float, value: str = "rating",
                 breaks: list[float] | None = None) -> DataFrame:
    """Per stratum: its breaks, row count and held-out count before repair."""
    brk = breaks if breaks is not None else rating_breaks(df, value)
    spark = df.sparkSession
    if len(brk) >= 2:
        bounds = [(i + 1, brk[i], brk[i + 1]) for i in range(len(brk) - 1)]
    else:
        bounds = [(1, brk[0] if brk else None, brk[0] if brk else None)]
    bounds_df = spark.createDataFrame(bounds, "stratum int, lower double, upper double")
    counts = (df.groupBy(stratum_of(F.col(value), brk).alias("stratum"))
              .agg(F.count("*").alias("n")))
    return (bounds_df.join(counts, "stratum", "inner")
            .withColumn("held_out", F.ceil(F.col("n") * F.lit(float(p))).cast("bigint")))


def coverage_repair(df: DataFrame, user: str = "user_id", item: str = "item_id",
                    write: Callable[[DataFrame, str], DataFrame] = lambda table, by: table) -> DataFrame:
    """Move held-out rows whose user or item has no kept row back to the kept side.

    Adds ``moved``, ``unseen_item`` and ``unseen_user`` and rewrites ``held_out``.
    Judged once, against the kept rows before any move. The users and the
    items without kept rows are few; ``write`` may store each of these tables,
    given its key, for a result that is read several times. Rows that lie
    together by user are not shuffled.
    """
    return repair_by(df, *without_kept_rows(df, user, item, write), user, item)


def without_kept_rows(df: DataFrame, user: str = "user_id", item: str = "item_id",
                      write: Callable[[DataFrame, str], DataFrame] = lambda table, by: table) -> tuple[DataFrame, DataFrame]:
    """The items (``_lost_item``) and the users (``_lost_user``) of which every row is held out."""
    def lost(key: str, name: str) -> DataFrame:
        return write(df.groupBy(key).agg(F.min("held_out").alias("_all")).where("_all").select(F.col(key).alias(name)), name)

    return lost(item, "_lost_item"), lost(user, "_lost_user")


def repair_by(df: DataFrame, items: DataFrame, users: DataFrame, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """``coverage_repair`` of rows by the items and users known to have no kept row."""
    checked = (df.join(F.broadcast(items), F.col(item) == F.col("_lost_item"), "left")
               .join(users.hint("shuffle_hash"), F.col(user) == F.col("_lost_user"), "left")
               .withColumns({"unseen_item": F.col("held_out") & (F.col("_lost_item").isNotNull() | F.col(item).isNull()),
                             "unseen_user": F.col("held_out") & (F.col("_lost_user").isNotNull() | F.col(user).isNull())})
               .drop("_lost_item", "_lost_user"))
    moved = F.col("unseen_item") | F.col("unseen_user")
    return checked.withColumn("moved", moved).withColumn("held_out", F.col("held_out") & ~F.col("moved"))
