"""Nearest vectors by cosine, found with cross-polytope hashing and ranked exactly.

A hash rotates a unit vector pseudorandomly, by random signs and Hadamard
transforms, and names the nearest signed axis. Each vector lies in the bucket
of its axis in every table; a query looks into the buckets of its nearest few
axes. Buckets are compared block by block, as products of matrices.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.session import Workspace

TABLES = 8
PROBES = 12
#: Most vectors, on average, that one block holds; larger buckets are split.
BLOCK_VECTORS = 16_384


def _rotated(x: np.ndarray, seed: int) -> np.ndarray:
    """Rows of ``x`` after three rounds of random signs and a Hadamard transform."""
    n, size = x.shape[0], 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, size))
    for round_ in range(3):
        x, half = x * signs[round_], 1
        while half < size:
            pairs = x.reshape(n, -1, 2, half)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(n, size)
            half *= 2
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def buckets(vectors: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """Bucket numbers, one row a vector: the ``probes`` nearest signed axes in each table."""
    out = []
    for table in range(tables):
        x = _rotated(vectors, table)
        x = np.hstack((x, -x))
        out.append(np.argsort(-x, axis=1, kind="stable")[:, :probes] + table * x.shape[1])
    return np.hstack(out)


def _buckets(vector: Column, tables: int, probes: int) -> Column:
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def find(lists: pa.Array) -> pa.Array:
        vectors = lists.to_pylist()
        out = [None] * len(vectors)
        for length in {len(v) for v in vectors}:
            rows = [i for i, v in enumerate(vectors) if len(v) == length]
            for i, found in zip(rows, buckets(np.array([vectors[i] for i in rows], float), tables, probes)):
                out[i] = found
        return pa.array(out, pa.list_(pa.int64()))

    return find(vector)


_PAIR = T.StructType().add("query", T.LongType()).add("content", T.LongType()).add("least_id", T.LongType()).add("score", T.DoubleType())


def _best_of_blocks(k: int) -> Callable[[Column, Column], Column]:
    """The ``k`` nearest vectors of a block for each query of another, by cosine in double precision."""

    @F.arrow_udf(T.ArrayType(_PAIR))
    def best(queries: pa.Array, vectors: pa.Array) -> pa.Array:
        out = []
        for asked, block in zip(queries, vectors):
            (query, q), (content, ids, v) = asked.values.flatten(), block.values.flatten()
            found, sizes, widths = [], *(x.value_lengths().to_numpy(zero_copy_only=False) for x in (q, v))
            for width in np.intersect1d(sizes, widths):
                rows, columns = np.flatnonzero(sizes == width), np.flatnonzero(widths == width)
                a, b = (x.take(pa.array(i)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width) for x, i in ((q, rows), (v, columns)))
                a, b = a / np.linalg.norm(a, axis=1, keepdims=True), b / np.linalg.norm(b, axis=1, keepdims=True)
                smallest, numbers = ids.to_numpy()[columns], content.to_numpy()[columns]
                for row, scores in zip(rows, a @ b.T):
                    near = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))
                    near = near[np.lexsort((smallest[near], -scores[near]))][:k]
                    found += [{"query": query[row].as_py(), "content": int(numbers[i]), "least_id": int(smallest[i]), "score": float(scores[i])}
                              for i in near]
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("query", pa.int64()), ("content", pa.int64()), ("least_id", pa.int64()), ("score", pa.float64())])))

    return best


def _first(df: DataFrame, group: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group."""
    return df.withColumn("_n", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("_n") <= n).drop("_n")


def _blocks(placed: DataFrame, number: str, columns: list[str], name: str) -> DataFrame:
    """The rows of each bucket as one list, or as several where there are many: bucket, ``name``.

    ``placed`` has an array of ``buckets`` for each row. There are only so many
    buckets as the tables have signed axes, so their sizes are broadcast.
    """
    sizes = placed.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.ceil(F.count("*") / BLOCK_VECTORS).alias("parts"))
    rows = placed.select(F.explode("buckets").alias("bucket"), *columns).join(F.broadcast(sizes), "bucket")
    return rows.groupBy("bucket", F.pmod(number, "parts").alias("part")).agg(F.collect_list(F.struct(*columns)).alias(name)).drop("part")


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. A query is not its own neighbour.
    Nearest come first, ties by the smaller vec_id; score is the cosine.
    Vectors that are null, empty, zero or hold null or non-finite components
    take no part, nor do vectors of another length than the query's. Rows that
    repeat a vec_id and embedding count once.

    Equal vectors are searched once, and stand for their ``k + 1`` smallest
    ids. A query with fewer than ``k + 1`` ids in its buckets is compared with
    all vectors.
    """
    work = Workspace(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        plain = F.transform("embedding", lambda x: x.cast("double") + 0.0)
        fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
        return df.select("vec_id", plain.alias("v")).filter("vec_id is not null").filter(fine).withColumn("content", F.xxhash64("v"))

    rows = usable(vectors).distinct()
    parts = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(64)))  # so that no task ranks all copies of one vector
    firsts = _first(_first(parts, ["content", "part"], [F.col("vec_id")], k + 1), ["content"], [F.col("vec_id")], k + 1)
    groups = firsts.groupBy("content").agg(F.first("v").alias("v"), F.array_sort(F.collect_list("vec_id")).alias("ids"))
    groups = work.checkpoint(groups.withColumn("buckets", _buckets(F.col("v"), tables, 1)))
    asked = work.checkpoint(usable(queries).select("vec_id", "content").distinct())
    wanted = groups.join(asked.select("content").distinct(), "content").select(F.col("content").alias("query"), F.col("v").alias("q"))
    wanted = work.checkpoint(wanted.withColumn("buckets", _buckets(F.col("q"), tables, probes)))

    def compared(asked: DataFrame, placed: DataFrame) -> DataFrame:
        """The nearest groups of each query among those in its buckets: query, ids, score.

        Blocks hold each query once for every bucket that it looks into, which is many times the size of the stored
        queries. By that size alone they would be broadcast, and pass through the driver.
        """
        blocks = _blocks(asked, "query", ["query", "q"], "left").join(
            _blocks(placed, "content", ["content", "least_id", "v"], "right").hint("merge"), "bucket")
        best = blocks.select(F.explode(_best_of_blocks(k + 1)(F.col("left"), F.col("right"))).alias("p")).select("p.*")
        best = best.groupBy("query", "content", "least_id").agg(F.max("score").alias("score"))
        best = _first(best, ["query"], [F.col("score").desc(), F.col("least_id")], k + 1)
        return best.join(groups.select("content", "ids"), "content").select("query", "ids", "score")

    vectors_ = groups.select("content", F.element_at("ids", 1).alias("least_id"), "v", "buckets")
    found = work.checkpoint(compared(wanted, vectors_))
    enough = found.groupBy("query").agg(F.sum(F.size("ids")).alias("n")).filter(F.col("n") > k)
    short = wanted.join(enough, "query", "left_anti")
    rest = compared(*(df.withColumn("buckets", F.array(F.lit(0))) for df in (short, vectors_)))
    every = found.join(enough, "query", "left_semi").unionByName(rest)
    ids = asked.withColumnRenamed("vec_id", "query_id").join(every, F.col("content") == F.col("query"))
    ids = ids.select("query_id", "score", F.explode("ids").alias("vec_id")).filter("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return ids.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
