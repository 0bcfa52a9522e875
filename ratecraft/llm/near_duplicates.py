"""Group near-duplicate documents: DartMinHash signatures, a banded join, and an exact check of each candidate pair.

Darts fall at random times on the region that a document's shingles cover,
one unit of height for each unit of weight. Where and when they fall depends
on the shingle alone, so documents share the darts of shared shingles. Each
dart names a coordinate of the signature, which keeps its earliest dart; two
signatures agree in a coordinate with the probability of the weighted Jaccard
similarity.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.llm.components import connected_components
from ratecraft.llm.shingles import distinct, mix, shingles, words
from ratecraft.session import Workspace

BANDS = 24
BAND_ROWS = 6
LEAST_SIMILARITY = 0.8
#: Characters of the texts that one block holds, and those that a text counts besides its own.
BLOCK_CHARS = 8_000_000
TEXT_CHARS = 8_000


def _uniform(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers between 0 and 1."""
    return ((x >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Weighted min-hash of distinct 64-bit elements: ``size`` numbers, or none without elements."""
    if not len(elements):
        return elements
    units = np.ceil(weights).astype(np.int64)
    of = np.repeat(np.arange(len(elements)), units)
    level = np.arange(len(of)) - np.repeat(np.cumsum(units) - units, units)
    regions, room = mix(elements[of] + mix(level.astype(np.uint64))), weights[of] - level
    until = size * (np.log(size) + 4) / weights.sum()  # by then hardly ever a coordinate is without a dart
    while True:
        earliest = np.full(size, np.inf)
        block, number, now, open_ = int(until) + 2, 0, np.zeros(len(regions)), np.arange(len(regions))
        while len(open_):  # the next few darts of each region that may have more in time
            numbers = np.arange(number, number + block, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019)
            dart = mix(regions[open_, None] + numbers)
            time = -np.log(_uniform(dart))
            time[:, 0] += now
            time = time.cumsum(1)  # summed dart by dart, so that a dart's time is the same in every document
            hit = early = time <= until
            if (room < 1).any():
                hit = early & (_uniform(mix(dart ^ np.uint64(0xA5A5A5A5))) < room[open_, None])
            coordinates = (mix(dart[hit] + np.uint64(1)) >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
            np.minimum.at(earliest, coordinates.astype(np.int64), time[hit])
            more = early[:, -1]
            open_, now, number = open_[more], time[more, -1], number + block
        if earliest.max() <= until:
            return earliest.view(np.uint64)  # a dart's time tells it from all others
        until *= 2


@F.arrow_udf(T.StructType().add("content", T.LongType()).add("bands", T.ArrayType(T.LongType())))
def sign(texts: pa.Array) -> pa.Array:
    """Hash of a text's words, and of each band of its signature."""
    contents, bands = [], []
    places = np.arange(BANDS, dtype=np.uint64)
    for text in texts.to_pylist():
        hashes, _ = words(text)
        found = distinct(shingles(hashes))
        contents.append(mix(shingles(hashes, len(hashes)) + np.uint64(len(hashes)))[0] if len(hashes) else 0)
        signature = dart_signature(found, np.ones(len(found)), BANDS * BAND_ROWS).reshape(-1, BAND_ROWS)
        key = places[:len(signature)]
        for column in signature.T:
            key = mix(key + column)
        bands.append(key.astype(np.int64))
    ends = pa.array(np.cumsum([0, *map(len, bands)]), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(np.array(contents, np.uint64).astype(np.int64)),
         pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int64), *bands])))], ["content", "bands"])


@lru_cache(64)
def _distinct_shingles(text: str) -> np.ndarray:
    return distinct(shingles(words(text)[0]))


@F.arrow_udf(T.DoubleType())
def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Jaccard similarity of the distinct five-word shingles of two texts."""
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        x, y = _distinct_shingles(x or ""), _distinct_shingles(y or "")
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(both / max(1, len(x) + len(y) - both))
    return pa.array(out, pa.float64())


def links_among(roots: list[int], texts: list[str], least_similarity: float) -> list[tuple[int, int]]:
    """Pairs of roots that join all classes with similar texts, as few as do so."""
    sets = [_distinct_shingles(text) for text in texts]
    sizes = np.array([len(s) for s in sets])
    values, of = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, of = values[order], of[order]
    new = np.append(True, values[1:] != values[:-1])
    shared = ~(new & np.append(new[1:], True))  # a shingle of one text only adds nothing to the products
    column, of = np.cumsum(new[shared]) - 1, of[shared]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        first, last = np.searchsorted(column, (start, start + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[of[first:last], column[first:last] - start] = 1
        both += has @ has.T
    parent = {root: root for root in roots}

    def top(root: int) -> int:
        while parent[root] != root:
            parent[root] = root = parent[parent[root]]
        return root

    links = []
    for i, row in enumerate(both.astype(float)):
        alike = row[:i] / np.maximum(1, sizes[i] + sizes[:i] - row[:i]) >= least_similarity
        for j in np.flatnonzero(alike).tolist():
            a, b = top(roots[i]), top(roots[j])
            if a != b:
                parent[a] = b
                links.append((a, b))
    return links


_LINK = T.StructType().add("a", T.LongType()).add("b", T.LongType())


def _links_of_blocks(members: Column, least_similarity: float) -> Column:
    @F.arrow_udf(T.ArrayType(_LINK))
    def find(blocks: pa.Array) -> pa.Array:
        out = []
        for block in blocks:
            roots, texts = block.values.flatten()
            out.append([{"a": a, "b": b} for a, b in links_among(roots.to_pylist(), texts.to_pylist(), least_similarity)])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return find(members)


def _links_between_classes(placed: DataFrame, texts: DataFrame, least_similarity: float) -> DataFrame:
    """Links (a, b) between the roots of similar texts that share a bucket: all pairs of its texts are compared.

    ``placed`` has band, content, root and size. Large buckets are dealt into
    parts, and each two parts are compared as one block.
    """
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.ceil(
        F.sum(F.col("size") + TEXT_CHARS) / BLOCK_CHARS).cast("int").alias("parts")).filter("low < high")
    part, other = F.pmod("content", "parts").cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (placed.join(mixed.select("band", "parts"), "band").select("band", "content", "root", "parts", part.alias("part"), other.alias("other"))
             .filter("parts = 1 or part != other")
             .select("band", "content", "root", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")))
    blocks = dealt.join(texts, "content").groupBy("band", "x", "y").agg(F.collect_list(F.struct("root", "text")).alias("members"))
    return blocks.select(F.explode(_links_of_blocks(F.col("members"), least_similarity)).alias("l")).select("l.a", "l.b")


def row_id(docs: DataFrame) -> Column:
    """A number for each document, the same whenever the table is read; rows alike in doc_id and text share it."""
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def near_duplicate_classes(docs: DataFrame, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """The class of near-duplicates that each document belongs to: row, doc_id, class_id, first.

    Documents are linked if their distinct five-word shingles have a Jaccard
    similarity of at least ``least_similarity``; classes are the connected
    groups. class_id is the smallest doc_id of the class, and ``first`` marks
    the one document of it to keep; ``row`` is the document's ``row_id``.

    Texts with the same words are in one class, among them all null, empty and
    blank ones. A text of fewer than five words is one shingle. Rows alike in
    doc_id and text give one row. Columns other than doc_id and text are ignored.

    In each band's bucket, all members are first compared with its smallest and
    its largest one, which links most groups at a cost that grows with the
    members. Where the others are then still in several classes, all of them
    are compared with each other.
    """
    work = Workspace(docs.sparkSession)
    signed = work.checkpoint(docs.select(row_id(docs).alias("row"), "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("size"),
                                         sign(F.col("text")).alias("s")).select("row", "doc_id", "size", "s.*"))
    cells = signed.select("content", "size", F.explode("bands").alias("band"))
    hubs = cells.groupBy("band").agg(F.min("content").alias("low"), F.max("content").alias("high")).filter("low < high")
    pairs = (cells.join(hubs, "band").select("content", F.explode(F.array("low", "high")).alias("hub"))
             .filter("content != hub").select(F.least("content", "hub").alias("a"), F.greatest("content", "hub").alias("b")).distinct())
    pairs = work.checkpoint(pairs)
    needed = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    one = signed.groupBy("content").agg(F.min("row").alias("row")).join(needed, "content")
    texts = work.checkpoint(docs.select(row_id(docs).alias("row"), "text").join(one, "row")
                            .dropDuplicates(["row"]).select("content", "text"))
    links = (pairs.join(texts.select(F.col("content").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("content").alias("b"), F.col("text").alias("text_b")), "b")
             .withColumn("similarity", similarity(F.col("text_a"), F.col("text_b")))
             .filter(F.col("similarity") >= least_similarity).select("a", "b"))
    roots = work.checkpoint(connected_components(links).select(F.col("node").alias("content"), "root"))
    middle = cells.join(hubs, "band").filter("content not in (low, high)").groupBy("band", "content").agg(F.max("size").alias("size"))
    placed = work.checkpoint(middle.join(roots, "content", "left").withColumn("root", F.coalesce("root", "content")))
    joined = connected_components(_links_between_classes(placed, texts, least_similarity)).select("node", F.col("root").alias("top"))
    known = roots.union(joined.select("node", "node")).distinct()
    roots = known.join(joined, F.col("root") == F.col("node"), "left").select("content", F.coalesce("top", "root").alias("root"))
    rooted = work.checkpoint(signed.join(roots, "content", "left").select(
        "row", "doc_id", F.coalesce("root", "content").alias("root")))
    classes = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.min("row").alias("_first"))
    return (rooted.join(classes, "root").select("row", "doc_id", "class_id", (F.col("row") == F.col("_first")).alias("first"))
            .distinct())
