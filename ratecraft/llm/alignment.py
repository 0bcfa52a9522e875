"""Align the tokens of two tokenizers over a corpus and count which of their tokens stand for the same text.

Tokens are linked where they cover a common byte. How many documents hold a
link between two ids is counted outside memory: tasks sort the links of some
thousand documents by pair and document and write them as compressed runs.
Each run's pairs, with their number of documents, are dealt by the first
tokenizer's id. Merging them in order gives every pair's count, and, as all
pairs of one id follow each other, the id's highest; both are returned to the
runs, which sum them up for their documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.llm.byte_level import ByteLevelEncoder
from ratecraft.session import Workspace

#: Links and documents after which a task ends a run.
RUN_LINKS, RUN_DOCUMENTS = 1 << 21, 1 << 20
#: Bits of a token id, and of a document's place in its run.
ID_BITS, PLACE_BITS = 20, 24


def _squeeze(values: np.ndarray) -> bytes:
    """Compressed numbers: their first bytes, then their second ones, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _unsqueeze(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers for pairs of ids, in an order that keeps the pairs of one first id together and scatters the first ids."""
    scattered = first.astype(np.uint64) * np.uint64(0x9E375) & np.uint64((1 << ID_BITS) - 1)
    return scattered << np.uint64(ID_BITS) | second.astype(np.uint64)


class Aligner:
    """Aligns the two tokenizers' tokens of a text."""

    def __init__(self, model_json: str, piece_model: bytes):
        self.encoder = ByteLevelEncoder(model_json, plain=True)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [(i, self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())]
        self.piece_bytes = [bytes([int(name[1:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                            for i, name in names]
        self.sizes = [np.array([len(token) for token in tokens]) for tokens in (self.encoder.all_bytes(), self.piece_bytes)]
        self.numbers = [str(i) for i in range(max(map(len, self.sizes)))]

    def _groups(self, ids: tuple[np.ndarray, np.ndarray], ends: list[np.ndarray], common: np.ndarray) -> str:
        """Ids between the bytes at which tokens of both kinds end, as ``a1,a2|b1;a3|b2,b3``."""
        group = np.concatenate([np.searchsorted(common, end) * 2 + side for side, end in enumerate(ends)])
        order = np.argsort(group, kind="stable")
        last = np.diff(group[order], append=-1) != 0
        marks = np.where(last, np.where(group[order] % 2, 2, 1), 0).tolist()
        written = [self.numbers[i] + ",|;"[mark] for i, mark in zip(np.concatenate(ids)[order].tolist(), marks)]
        return "".join(written)[:-1]

    def align(self, text: str | None) -> tuple[str, np.ndarray, int, int, int]:
        """Groups, a key for each link, and the numbers of groups and of tokens of both kinds.

        All are empty or 0 where the text is, or where its tokens' bytes differ from it.
        """
        data = b" " + (text or "").encode()
        second = self.pieces.encode(text) if text else []
        if not second or b"".join(map(self.piece_bytes.__getitem__, second)) != data:
            return "", np.zeros(0, np.uint64), 0, 0, 0
        ids = self.encoder.ids(data.decode()), np.array(second)
        ends = [size[i].cumsum() for size, i in zip(self.sizes, ids)]
        # Between two neighbouring ends lies one token of each kind, and each link once.
        both = np.sort(np.concatenate(ends))
        again = both[1:] == both[:-1]
        common, links = both[1:][again], both[np.append(True, ~again)]
        keys = pair_keys(*(i[np.searchsorted(end, links)] for i, end in zip(ids, ends)))
        return self._groups(ids, ends, common), keys, len(common), len(ids[0]), len(ids[1])


def sorted_run(links: list[np.ndarray], parts: int) -> tuple[list[bytes], bytes]:
    """The links of some documents as a run: its pairs, dealt by their first id, and its records (pair, document, links).

    Each part lists its pairs in ascending order with their number of
    documents; parts and records follow the same order.
    """
    place = np.repeat(np.arange(len(links), dtype=np.uint64), [*map(len, links)])
    keys = np.sort(np.concatenate(links) << np.uint64(PLACE_BITS) | place)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    count, records = np.diff(first, append=len(keys)).astype(np.uint32), keys[first]
    pairs = records >> np.uint64(PLACE_BITS)
    new = np.append(True, pairs[1:] != pairs[:-1])
    starts = np.flatnonzero(new)
    documents, pairs = np.diff(starts, append=len(records)).astype(np.uint64), pairs[starts]
    part = (pairs >> np.uint64(ID_BITS)) * np.uint64(parts) >> np.uint64(ID_BITS)
    bounds = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    dealt = [_squeeze(np.concatenate((np.diff(pairs[a:b], prepend=np.uint64(0)), documents[a:b]))) if a < b else b""
             for a, b in zip(bounds[:-1], bounds[1:])]
    place = (records & np.uint64((1 << PLACE_BITS) - 1)).astype(np.uint32)
    steps = np.where(new, place, np.diff(place, prepend=np.uint32(0)))
    return dealt, _squeeze(np.concatenate((steps << np.uint32(1) | new, count)))


def read_records(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair, by its place among the run's pairs, document and number of links of each record."""
    steps, count = np.split(_unsqueeze(data, np.uint32), 2)
    new, total = steps & 1, np.cumsum(steps >> 1, dtype=np.int64)
    pair = np.cumsum(new, dtype=np.int64) - 1
    starts = np.flatnonzero(new)
    return pair, total - np.append(0, total[starts[1:] - 1])[pair], count.astype(np.int64)


def merge_runs(runs: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each run's pairs, in their order: documents that hold the pair in all runs, and whether no pair of the first id has more."""
    streams, answers = [], []
    for run, data in enumerate(runs):
        steps, documents = np.split(_unsqueeze(data, np.uint64), 2)
        streams.append(zip(np.cumsum(steps, dtype=np.uint64).tolist(), repeat(run), documents.tolist()))
        answers.append(([], []))
    merged = heapq.merge(*streams)
    for _, pairs_of_id in groupby(merged, lambda entry: entry[0] >> ID_BITS):
        counted = []
        for _, entries in groupby(pairs_of_id, itemgetter(0)):
            holders = [(run, documents) for _, run, documents in entries]
            counted.append((sum(documents for _, documents in holders), [run for run, _ in holders]))
        most = max(count for count, _ in counted)
        for count, holders in counted:
            for run in holders:
                answers[run][0].append(count)
                answers[run][1].append(count == most)
    return [(np.array(counts, np.uint64), np.array(best, np.uint64)) for counts, best in answers]


_SUMS = T.StructType().add("n_best", T.LongType()).add("count_sum", T.LongType())


@F.arrow_udf(T.ArrayType(_SUMS))
def _sums_of_documents(records: pa.Array, documents: pa.Array, answers: pa.Array) -> pa.Array:
    """Over each document's links, the pairs' counts and how many of them are the highest of their first id."""
    out = []
    for data, n, parts in zip(records, documents.to_pylist(), answers):
        pair, document, links = read_records(data.as_py())
        found = [np.split(_unsqueeze(part.as_py(), np.uint64), 2) for part in parts.values.field("answer")]
        counts, best = (np.concatenate(column).astype(np.int64) for column in zip(*found))
        sums = np.zeros((2, n), np.int64)
        np.add.at(sums[0], document, best[pair] * links)
        np.add.at(sums[1], document, counts[pair] * links)
        out.append(pa.StructArray.from_arrays([pa.array(s) for s in sums], ["n_best", "count_sum"]))
    ends = np.cumsum([0, *map(len, out)])
    values = pa.concat_arrays(out) if out else pa.array([], pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())]))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _whole(groups: Column) -> Column:
    return groups


def align_tokens(docs: DataFrame, model_json: str, piece_model: bytes, keep: Callable[[Column], Column] = _whole) -> DataFrame:
    """Align the tokens of each text under a byte-level BPE model and a sentencepiece model.

    ``docs`` has doc_id and text; other columns are left out, and repeated rows
    are documents of their own. Returns one row for each:

    * ``n_a``, ``n_b``: tokens of a space and the text under the first model, and of the text under the second
    * ``groups``: the shortest stretches that begin and end with tokens of both, as ``a1,a2|b1;a3|b2,b3``;
      ``keep`` may turn this text into less, such as a digest, before it is written
    * ``n_groups``, ``n_links``: groups, and pairs of tokens that cover a common byte
    * ``count_sum``: over the links, how many documents hold a link of the same two ids
    * ``n_best``: links of which that number is the highest of all pairs with the same first id

    Null and empty texts, and those that a model does not give back exactly,
    have no tokens: their numbers are 0 and their groups an empty text.
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A run's rows are its documents, and one without a place that holds the run itself.
    schema = (T.StructType().add("run", T.LongType()).add("place", T.IntegerType()).add("doc_id", docs.schema["doc_id"].dataType)
              .add("n_a", T.LongType()).add("n_b", T.LongType()).add("n_groups", T.LongType()).add("n_links", T.LongType()).add("groups", T.StringType())
              .add("pairs", T.ArrayType(T.BinaryType())).add("records", T.BinaryType()).add("documents", T.IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, run = Aligner(model_json, piece_model), TaskContext.get().partitionId() << 33
        types = None

        def rows(**columns: list) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type)
                                               for f in types], schema=types)

        def finished(names: list, texts: list[str], links: list[np.ndarray], *numbers: list[int]) -> Iterator[pa.RecordBatch]:
            yield rows(run=[run] * len(names), place=list(range(len(names))), doc_id=names, groups=texts,
                       n_links=[*map(len, links)], **dict(zip(("n_groups", "n_a", "n_b"), numbers)))
            if any(map(len, links)):
                pairs, records = sorted_run(links, parts)
                yield rows(run=[run], pairs=[pairs], records=[records], documents=[len(names)])

        names, found, size = [], [], 0
        for batch in batches:
            types = types or pa.schema([("run", pa.int64()), ("place", pa.int32()), ("doc_id", batch.schema.field(0).type),
                                        *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")), ("groups", pa.string()),
                                        ("pairs", pa.list_(pa.binary())), ("records", pa.binary()), ("documents", pa.int32())])
            for name, text in zip(batch.column(0), batch.column(1)):
                names.append(name.as_py())
                found.append(aligner.align(text.as_py()))
                size += len(found[-1][1])
                if size >= RUN_LINKS or len(names) >= RUN_DOCUMENTS:
                    yield from finished(names, *zip(*found))
                    names, found, size, run = [], [], 0, run + 1
        if names:
            yield from finished(names, *zip(*found))

    read = work.checkpoint(docs.select("doc_id", "text").mapInArrow(encode, schema).withColumn("groups", keep(F.col("groups"))))

    def count(table: pa.Table) -> pa.Table:
        answers = [_squeeze(np.concatenate(answer)) for answer in merge_runs(table["pairs"].to_pylist())]
        return pa.table({"run": table["run"], "part": table["part"], "answer": pa.array(answers, pa.binary())})

    dealt = read.filter("place is null").select("run", F.posexplode("pairs").alias("part", "pairs")).filter(F.length("pairs") > 0)
    answers = dealt.groupBy("part").applyInArrow(count, "run long, part int, answer binary")
    answers = answers.groupBy("run").agg(F.sort_array(F.collect_list(F.struct("part", "answer"))).alias("answers"))
    sums = (read.filter("place is null").select("run", "records", "documents").join(answers, "run")
            .select("run", F.posexplode(_sums_of_documents(F.col("records"), F.col("documents"), F.col("answers"))).alias("place", "s")))
    return read.filter("place is not null").join(sums, ["run", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("s.n_best", F.lit(0)).alias("n_best"),
        F.coalesce("s.count_sum", F.lit(0)).alias("count_sum"), "groups")
