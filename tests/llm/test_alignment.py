"""Links and groups of tokens of two tokenizers, against the libraries and plain loops; the texts are made up for the test."""

import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ratecraft.llm import alignment, byte_pairs, token_counts
from ratecraft.llm.queries import PIECE_MODEL_FILE

PARTS = ["a", "the", " ", "  ", "\n", "\t", "'re", "don't", "é", "日本", "😀", "12", "!!", "<|endoftext|>", "Hello", "ing", "_", "\0"]


@pytest.fixture(scope="module")
def models():
    with open(byte_pairs.tokenizer_file(token_counts.MODEL_FILE), encoding="utf-8") as a, open(byte_pairs.tokenizer_file(PIECE_MODEL_FILE), "rb") as b:
        return a.read(), b.read()


def aligned_by_loops(texts, models):
    first = Tokenizer.from_str(models[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    letters, documents, found = token_counts.byte_letters(), Counter(), []
    for text in texts:
        spans = ([], [])
        for side, tokens in enumerate((first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ()):
            at = 0
            for i in tokens:
                size = len(first.id_to_token(i)) if side == 0 else 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())
                spans[side].append((i, at, at + size))
                at += size
        whole = b"".join(bytes(letters[c] for c in first.id_to_token(i)) for i, _, _ in spans[0])
        read = b"".join(bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, second.id_to_piece(i)) for i, _, _ in spans[1]))
        if not text or whole != (" " + text).encode() or read != whole:
            spans = ([], [])
        links = [(a, b) for a, s, e in spans[0] for b, t, f in spans[1] if max(s, t) < min(e, f)]
        documents.update(set(links))
        ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans) for low, high in zip([0, *ends], ends)]
        found.append((len(spans[0]), len(spans[1]), ";".join(groups), len(groups), links))
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    return [(a, b, text, n, len(links), sum(documents[x] for x in links), sum(documents[x] == most[x[0]] for x in links))
            for a, b, text, n, links in found]


def test_equals_plain_loops(spark, models, monkeypatch):
    rng = random.Random(3)
    texts = [None, "", "a▁b", " ", "same words", "same words", "x" * 3000] + ["".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(200)]
    monkeypatch.setattr(alignment, "RUN_LINKS", 100)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, run string, place int").repartition(3)
    rows = {r["doc_id"]: r for r in alignment.align_tokens(docs, *models).collect()}
    for i, expected in enumerate(aligned_by_loops(texts, models)):
        r = rows[i]
        assert (r["n_a"], r["n_b"], r["groups"], r["n_groups"], r["n_links"], r["count_sum"], r["n_best"]) == expected
    assert alignment.align_tokens(docs.limit(0), *models).collect() == []
