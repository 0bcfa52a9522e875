"""Find passages of 50 words and more that repeat, also with small changes, across documents.

The min-hash of a stretch of word runs is the least of their hashes. A
document's stretches fall into compact windows: all that include run c and
stay between l and r share the min-hash of c. The windows are the nodes of a
Cartesian tree over the hashes. The min-hashes are the keys of a document.

A passage that is similar enough has one changed place at most, apart from its
ends, so one side of it holds ``EQUAL_WORDS`` equal words in a row. These are a
stretch of their own in both documents, and give both the same key. Documents
that share a key are compared word by word with the first of them; those that
have another version of the passage are compared with each other around the key.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.llm.near_duplicates import row_id
from ratecraft.llm.shingles import SHINGLE_WORDS, shingles, words
from ratecraft.session import Workspace

PASSAGE_WORDS = 50
LEAST_SIMILARITY = 0.8
#: Equal words in a row that every passage of the least similarity has: of 46 shingles at least 41 are shared, a change
#: between them takes four or five, and the longer side of it has 21 shingles or more.
EQUAL_WORDS = 25
#: Words whose hash is a key. Longer runs are shared by fewer documents without a common passage, but make more keys.
KEY_WORDS = 18
#: Most places of a key, on average, that one block holds.
BLOCK_PLACES = 1_000


def _least_places(order: np.ndarray, size: int) -> np.ndarray:
    """Places that hold the least value of at least one stretch of ``size`` values; all values differ."""
    least, span = order, 1
    while span * 2 <= size:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    count = len(order) - size + 1
    least = np.minimum(least[:count], least[size - span:][:count])
    return least[np.flatnonzero(np.diff(least, prepend=~least[:1]))]


def compact_windows(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows (l, c, r) of the stretches with ``size`` or more hashes, ascending in c.

    Every stretch that begins in l..c and ends in c..r has its least hash at c.
    """
    bits = np.uint64(len(hashes).bit_length())
    order = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    values = _least_places(order, size)
    places = (values & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    left, right, path = np.zeros(len(places), np.int64), np.full(len(places), len(hashes) - 1), []
    for i, value in enumerate(values.tolist()):  # the path holds the right edge of the tree built so far
        while path and path[-1][0] > value:
            right[path.pop()[1]] = places[i] - 1
        left[i] = places[path[-1][1]] + 1 if path else 0
        path.append((value, i))
    return left, places, right


def window_keys(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The min-hash of every stretch of ``EQUAL_WORDS`` words of a text, and the first shingle of the words that it stands for.

    A text that is too short for a passage has none.
    """
    found = words(text)[0]
    if len(found) < PASSAGE_WORDS:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = shingles(found, KEY_WORDS)
    _, places, _ = compact_windows(runs, EQUAL_WORDS - KEY_WORDS + 1)
    return runs[places], places


@F.arrow_udf(T.ArrayType(T.StructType().add("key", T.LongType()).add("place", T.IntegerType())))
def keys_of(texts: pa.Array) -> pa.Array:
    found = [window_keys(text) for text in texts.to_pylist()]
    ends = pa.array(np.cumsum([0, *(len(keys) for keys, _ in found)]), pa.int32())
    keys = np.concatenate([np.zeros(0, np.uint64), *(keys for keys, _ in found)]).astype(np.int64)
    places = np.concatenate([np.zeros(0, np.int64), *(places for _, places in found)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(keys), pa.array(places)], ["key", "place"]))


@lru_cache(64)
def _known_shingles(text: str) -> np.ndarray:
    return np.unique(shingles(words(text)[0]))


def _enough(size: int) -> int:
    """Shared ones of ``size`` shingles that make the least similarity, as |A & B| / |A | B| with |A| = |B|."""
    return int(np.ceil(size * 2 * LEAST_SIMILARITY / (1 + LEAST_SIMILARITY)))


def shared_passages(text: str, other: str) -> list[tuple[int, int]]:
    """Stretches of ``text``, as (first word, word after the last), that ``other`` has too.

    Of the shingles in every stretch of ``PASSAGE_WORDS`` words inside, so many
    occur in the other text that the similarity is ``LEAST_SIMILARITY``. A
    passage begins and ends with a shared shingle.
    """
    found, known = shingles(words(text)[0]), _known_shingles(other)
    size = PASSAGE_WORDS - SHINGLE_WORDS + 1
    if len(found) < size or not len(known):
        return []
    hit = known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found
    total = np.concatenate(([0], np.cumsum(hit)))
    good = np.flatnonzero(total[size:] - total[:-size] >= _enough(size))
    passages = []
    if len(good):
        cuts = np.flatnonzero(np.diff(good) > size)
        for first, last in zip(good[np.concatenate(([0], cuts + 1))], good[np.concatenate((cuts, [-1]))] + size):
            inside = np.flatnonzero(hit[first:last]) + first
            passages.append((int(inside[0]), int(inside[-1]) + SHINGLE_WORDS))
    return passages


_PASSAGE = T.StructType().add("start", T.LongType()).add("end", T.LongType())


@F.arrow_udf(T.ArrayType(_PASSAGE))
def passages_in(texts: pa.Array, others: pa.Array) -> pa.Array:
    found = [[{"start": a, "end": b} for a, b in shared_passages(x or "", y or "")]
             for x, y in zip(texts.to_pylist(), others.to_pylist())]
    return pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


@F.arrow_udf(T.ArrayType(T.ArrayType(T.LongType())))
def surroundings(texts: pa.Array, places: pa.Array) -> pa.Array:
    """For each place in a text, the shingles of all shortest passages that include it."""
    size, out = PASSAGE_WORDS - SHINGLE_WORDS + 1, []
    for text, around in zip(texts.to_pylist(), places.to_pylist()):
        found = shingles(words(text)[0]).astype(np.int64)
        out.append([found[max(0, place - size + 1):place + size] for place in around])
    return pa.array(out, pa.list_(pa.list_(pa.int64())))


def earlier_versions(rows: np.ndarray, around: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs (row, other) of documents with a common passage in their surroundings of a key; other is the smallest row."""
    size = PASSAGE_WORDS - SHINGLE_WORDS + 1
    order = np.argsort(rows, kind="stable")
    rows, around = rows[order], [around[i] for i in order]
    wide = np.zeros((len(rows), 2 * size - 1), np.int64)
    filled = np.zeros(wide.shape, bool)
    for i, found in enumerate(around):
        wide[i, :len(found)], filled[i, :len(found)] = found, True
    pairs, open_ = [], np.arange(len(rows))
    for i, row in enumerate(rows):
        open_ = open_[rows[open_] > row]
        if not len(open_):
            break
        known = np.unique(around[i])
        hit = (known[np.minimum(np.searchsorted(known, wide[open_]), len(known) - 1)] == wide[open_]) & filled[open_]
        total = np.pad(hit.cumsum(1), ((0, 0), (1, 0)))
        same = (total[:, size:] - total[:, :-size] >= _enough(size)).any(1)
        pairs += [(int(other), int(row)) for other in rows[open_[same]]]
        open_ = open_[~same]
    return pairs


_PAIR = T.StructType().add("row", T.LongType()).add("other", T.LongType())


@F.arrow_udf(T.ArrayType(_PAIR))
def _pairs_of_blocks(members: pa.Array) -> pa.Array:
    out = []
    for block in members:
        rows, around = block.values.flatten()
        offsets, values = around.offsets.to_numpy(), around.values.to_numpy(zero_copy_only=False)
        pairs = earlier_versions(rows.to_numpy(), [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])])
        out.append([{"row": a, "other": b} for a, b in sorted(set(pairs))])
    return pa.array(out, pa.list_(pa.struct([("row", pa.int64()), ("other", pa.int64())])))


def _pairs_among(left: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (row, other) of documents that share a passage around a key: all places of the key are compared.

    ``left`` has key, row and place. The places of a frequent key are dealt into
    parts, and each two parts are compared as one block.
    """
    several = left.groupBy("key").agg(F.min("row").alias("low"), F.max("row").alias("high"), F.ceil(
        F.count("*") / BLOCK_PLACES).cast("int").alias("parts")).filter("low < high")
    places = left.join(several.select("key", "parts"), "key").groupBy("row").agg(F.collect_list(F.struct("key", "parts", "place")).alias("k"))
    around = (places.join(texts.select("row", "text"), "row")
              .select("row", "k", surroundings(F.col("text"), F.col("k.place")).alias("around"))
              .select("row", F.explode(F.arrays_zip("k", "around")).alias("z"))
              .select("row", "z.k.key", "z.k.parts", "z.around"))
    part, other = F.pmod("row", "parts").cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (around.select("row", "key", "around", "parts", part.alias("part"), other.alias("other")).filter("parts = 1 or part != other")
             .groupBy("key", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")))
    blocks = dealt.agg(F.collect_list(F.struct("row", "around")).alias("members"))
    return blocks.select(F.explode(_pairs_of_blocks(F.col("members"))).alias("p")).select("p.row", "p.other").distinct()


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages that a document shares with an earlier one: row, doc_id, start, end, other_doc_id.

    ``start`` and ``end`` count words: the first of the passage, and the one
    after its last. Of all documents with a passage, the one with the smallest
    ``row`` (see ``near_duplicates.row_id``) is the earlier one for the others,
    so that it keeps the passage when the listed ones are cut. Documents whose
    version of a passage differs too much from that one are compared with each
    other in the same way.

    Rows alike in doc_id and text count as one document. Null, empty and
    short texts have no passages. Repeats inside one document are not listed.
    """
    work = Workspace(docs.sparkSession)
    texts = docs.select(row_id(docs).alias("row"), "doc_id", "text")
    # Keys are many times the documents. They are dealt once: the grouping reads the same columns as the join, so that
    # Spark reuses the exchange, and neither needs another.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = texts.select("row", F.explode(keys_of(F.col("text"))).alias("k")).select("row", "k.*").repartition(parts, "key")
    hubs = keyed.groupBy("key").agg(F.min("row").alias("other"), F.max("row").alias("last"), F.min("place").alias("place")).filter(
        "other < last and place >= 0")
    shared_keys = work.checkpoint(keyed.join(hubs.select("key", "other"), "key").filter("row != other"))
    pairs = shared_keys.select("row", "other").distinct()
    needed = pairs.select("row").union(pairs.select("other")).distinct()
    shared = work.checkpoint(texts.join(needed, "row").dropDuplicates(["row"]))
    others = shared.select(F.col("row").alias("other"), F.col("doc_id").alias("other_doc_id"), F.col("text").alias("other_text"))

    def compared(pairs: DataFrame) -> DataFrame:
        return pairs.join(shared, "row").join(others, "other").select(
            "row", "other", "doc_id", "other_doc_id", passages_in(F.col("text"), F.col("other_text")).alias("passages"))

    first = work.checkpoint(compared(pairs))
    has_place = F.exists("passages", lambda p: (p["start"] <= F.col("place")) & (F.col("place") + SHINGLE_WORDS <= p["end"]))
    left = work.checkpoint(shared_keys.join(first.select("row", "other", "passages"), ["row", "other"])
                           .filter(~has_place).select("key", "row", "place"))
    more = _pairs_among(left, shared).join(pairs, ["row", "other"], "left_anti")
    found = first.union(compared(more)).select("row", "doc_id", "other_doc_id", F.explode("passages").alias("p"))
    return found.select("row", "doc_id", "p.start", "p.end", "other_doc_id").distinct()


@F.arrow_udf(T.StringType())
def without_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Texts without the words of the given passages and the white space after them."""
    out = []
    for text, cuts in zip(texts.to_pylist(), passages.to_pylist()):
        if cuts:
            data, starts = (text or "").encode(), words(text)[1].tolist()
            starts.append(len(data))
            kept, at = [], 0
            for cut in sorted(cuts, key=lambda c: c["start"]):
                kept.append(data[at:max(at, starts[cut["start"]])])
                at = max(at, starts[cut["end"]])
            text = b"".join([*kept, data[at:]]).decode()
        out.append(text)
    return pa.array(out, pa.string())


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The same documents and columns, with the listed passages cut from their texts."""
    cuts = passages.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("cuts"))
    # As one column, the documents may have columns of any name.
    joined = docs.select(row_id(docs).alias("row"), F.struct("*").alias("doc")).join(cuts, "row", "left")
    return joined.select(F.col("doc").withField("text", without_passages(F.col("doc.text"), F.col("cuts"))).alias("doc")).select("doc.*")
