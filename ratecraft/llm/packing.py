"""Pack the tokens of documents into training sequences, almost without padding and with even attention cost.

A sequence of documents that attend only to themselves costs a linear part for
all its tokens and a quadratic part for each document. Documents are assigned
in descending order of their tokens, each to the sequence of lowest cost that
has room for it. One that fits nowhere whole is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ratecraft.llm.byte_level import ByteLevelEncoder

SEQUENCE_TOKENS = 1024
#: Cost of a token's attention to each token of its document, where its other work costs 1: one to six times the model's width.
ATTENTION_COST = 1 / (6 * 1024)
END_TOKEN = 0
#: A task packs its documents in groups that end when they have so many tokens or documents.
GROUP_TOKENS = 1 << 22
GROUP_DOCUMENTS = 1 << 16


def attention_cost(tokens: int) -> float:
    """Estimated cost of a document, or part of one, of that many tokens."""
    return tokens + ATTENTION_COST * tokens * tokens


def sequence_sizes(tokens: int, most: int) -> list[int]:
    """Sizes that add up to ``tokens``: as many of ``most`` as possible, then powers of two, which need no padding."""
    return [most] * (tokens // most) + [1 << b for b in range(most.bit_length(), -1, -1) if tokens % most >> b & 1]


def assign(lengths: np.ndarray, most: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Pieces of documents, as columns (document, start, length, sequence, offset), that fill sequences of ``most`` tokens.

    Full sequences are cut from the front of longer documents; what is left of
    each is assigned by cost. All sequences are full, but for fewer than
    log2(most) + 1 short ones, whose lengths are different powers of two.
    """
    full = lengths // most
    document = np.repeat(np.arange(len(lengths)), full)
    number = np.arange(len(document))
    start = (number - np.repeat(np.cumsum(full) - full, full)) * most
    whole = np.column_stack((document, start, np.full(len(document), most), number, np.zeros_like(number)))

    rest = lengths % most
    sizes = np.array(sequence_sizes(int(rest.sum()), most), np.int64)
    room, cost, pieces = sizes.copy(), np.zeros(len(sizes)), []

    def put(document: int, start: int, tokens: int, sequence: int) -> None:
        pieces.append((document, start, tokens, len(whole) + sequence, sizes[sequence] - room[sequence]))
        room[sequence] -= tokens
        cost[sequence] += attention_cost(tokens)

    for document in np.argsort(-rest, kind="stable")[:np.count_nonzero(rest)].tolist():
        start, left = int(full[document]) * most, int(rest[document])
        while left:
            costs = np.where(room >= left, cost, np.inf)
            sequence = int(costs.argmin())
            if costs[sequence] == np.inf:
                sequence = int(room.argmax())
            tokens = min(left, int(room[sequence]))
            put(document, start, tokens, sequence)
            start, left = start + tokens, left - tokens
    return np.concatenate((whole, np.array(pieces, np.int64).reshape(-1, 5)))


def _groups(batches: Iterator[pa.RecordBatch], encoder: ByteLevelEncoder) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Document ids and token ids of as many documents as are packed together."""
    names, ids, tokens = [], [], 0
    for batch in batches:
        first = 0
        for i, text in enumerate(batch.column(1)):
            ids.append(np.append(encoder.ids(text.as_py() or ""), np.uint32(END_TOKEN)))
            tokens += len(ids[-1])
            if tokens >= GROUP_TOKENS or len(ids) >= GROUP_DOCUMENTS:
                yield pa.concat_arrays([*names, batch.column(0)[first:i + 1]]), ids
                names, ids, tokens, first = [], [], 0, i + 1
        names.append(batch.column(0)[first:])
    if ids:
        yield pa.concat_arrays(names), ids


def pack_documents(docs: DataFrame, model_json: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut documents into pieces and lay these into sequences of at most ``most`` tokens, a power of two.

    ``docs`` has doc_id and text; other columns are left out. A document is its
    text's ids under a byte-level BPE model, then an end token; a null or empty
    text is that token alone. Returns one row per piece: doc_id, start (tokens
    of the document before it), length, doc_tokens, sequence_id, offset (its
    place in the sequence) and ids, as little-endian unsigned 32-bit numbers.
    Repeated rows are documents of their own. An empty table gives no rows.

    Each task packs what it reads, so no text is shuffled. A group of
    documents that is packed together ends in fewer than log2(most) + 1
    sequences shorter than ``most``, each with a power of two of tokens.
    """
    schema = (T.StructType().add("doc_id", docs.schema["doc_id"].dataType).add("start", T.LongType()).add("length", T.LongType())
              .add("doc_tokens", T.LongType()).add("sequence_id", T.LongType()).add("offset", T.LongType()).add("ids", T.BinaryType()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_sequence = TaskContext.get().partitionId() << 33
        for names, ids in _groups(batches, ByteLevelEncoder(model_json)):
            lengths = np.array([len(i) for i in ids])
            pieces = assign(lengths, most)
            pieces = pieces[np.lexsort((pieces[:, 1], pieces[:, 0]))]
            document, start, length, sequence, offset = pieces.T
            cut = [ids[d][s:s + n].astype("<u4").tobytes() for d, s, n in zip(document.tolist(), start.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(document)), *map(pa.array, (start, length, lengths[document], first_sequence + sequence, offset)),
                 pa.array(cut, pa.binary())], names=schema.names)
            first_sequence += int(sequence.max()) + 1

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
