"""Packed sequences hold every token once and need no padding; the texts are made up for the test."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratecraft.llm import byte_pairs, packing, token_counts


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 300), max_size=60))
def test_pieces_fill_their_sequences(lengths):
    pieces = packing.assign(np.array(lengths, np.int64), 64)
    tokens, sequences = defaultdict(list), defaultdict(list)
    for document, start, length, sequence, offset in pieces.tolist():
        assert length > 0
        tokens[document].append((start, start + length))
        sequences[sequence].append((offset, offset + length))
    for spans in (*tokens.values(), *sequences.values()):
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert [max(tokens[i])[1] for i in range(len(lengths))] == lengths
    sizes = [max(spans)[1] for spans in sequences.values()]
    short = [size for size in sizes if size < 64]
    assert all(size & (size - 1) == 0 for size in sizes) and len(set(short)) == len(short)


def test_long_documents_are_spread():
    """Two sequences with room for one long document and small ones each get one."""
    pieces = packing.assign(np.array([40, 40, *[4] * 12]), 64)
    assert {s for d, _, _, s, _ in pieces.tolist() if d == 0} != {s for d, _, _, s, _ in pieces.tolist() if d == 1}


def test_token_ids(spark, monkeypatch):
    with open(byte_pairs.tokenizer_file(token_counts.MODEL_FILE), encoding="utf-8") as file:
        model = file.read()
    known = Tokenizer.from_str(model)
    texts = [None, "", "same", "same", "a <|endoftext|> b", "long " * 3000, " " * 600_000, "ein größerer Text 日本"]
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, length int").coalesce(1)
    rows = packing.pack_documents(docs, model).collect()
    pieces = defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        pieces[r["doc_id"] or 0].append((r["start"], np.frombuffer(r["ids"], "<u4")))
    for i, text in enumerate(texts):
        found = np.concatenate([ids for _, ids in sorted(pieces[i], key=lambda p: p[0])]).tolist()
        assert found == [*known.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN]
    assert packing.pack_documents(docs.limit(0), model).collect() == []
    again = packing.pack_documents(docs.repartition(3), model).collect()
    assert sum(r["length"] for r in again) == sum(r["length"] for r in rows)
    assert len({(r["sequence_id"], r["offset"]) for r in again}) == len(again)

    monkeypatch.setattr(packing, "GROUP_DOCUMENTS", 3)
    batch = pa.record_batch({"doc_id": [*range(8)], "text": texts})
    groups = list(packing._groups(iter([batch, batch[:0], batch]), packing.ByteLevelEncoder(model)))
    assert [names.to_pylist() for names, _ in groups] == [[0, 1, 2], [3, 4, 5], [6, 7, 0], [1, 2, 3], [4, 5, 6], [7]]
    assert [len(ids) for _, ids in groups] == [3, 3, 3, 3, 3, 1]


def test_merges_out_of_order_are_refused():
    model = '{"added_tokens": [], "model": {"vocab": {"a": 0, "ab": 1, "aa": 2, "b": 3}, "merges": ["a a", "a b"]}}'
    with pytest.raises(ValueError):
        packing.ByteLevelEncoder(model)
