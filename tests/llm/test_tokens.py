"""Token ids and counts agree with the public tokenizer libraries, on texts made up for the test."""

import json
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratecraft.llm import byte_pairs, token_counts

PARTS = ["a", "the", " ", "  ", "\n", "\t", "'re", "'ll", "'s", "'", "don't", "é", "日本", "😀", "12", "!!", "<|endoftext|>",
         "<|endof", "|", "\x1c", "\x85", "　", "Hello", "ing", "_", "\xa0", "é", "\0", "x" * 300]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return [None, ""] + ["".join(rng.choices(PARTS, k=rng.randint(1, 9))) for _ in range(300)]


def test_ids_and_round_trip(spark, texts):
    tokens = byte_pairs.read_ranks(byte_pairs.tokenizer_file(byte_pairs.RANKS_FILE))
    known = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(tokens)})
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    ids = df.select("i", byte_pairs.encode_text(F.col("text"), tokens).alias("ids"))
    for row in ids.withColumn("back", byte_pairs.decode_tokens(F.col("ids"), tokens)).collect():
        assert row["ids"] == known.encode_ordinary(texts[row["i"]] or "")
        assert bytes(row["back"]).decode() == (texts[row["i"]] or "")


def test_perfect_hash_is_minimal():
    keys = [str(i).encode() for i in range(5000)]
    assert sorted(map(byte_pairs.MinimalPerfectHash(keys).slot, keys)) == list(range(5000))


def test_counts_of_every_prefix(texts):
    with open(byte_pairs.tokenizer_file(token_counts.MODEL_FILE), encoding="utf-8") as file:
        model = file.read()
    known, counter = Tokenizer.from_str(model), token_counts.PrefixCounter(json.loads(model))
    for text in texts[1:120]:
        found = np.frombuffer(counter.count(text), "<i4").tolist()
        assert found == [len(known.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]


def test_budget(spark):
    counts = spark.range(1).select(F.array(*map(F.lit, (0, 1, 2, 1, 2, 3))).alias("c"))
    row = counts.select(token_counts.longest_prefix_within(F.col("c"), 1).alias("cut"), token_counts.tokens_in(F.col("c")).alias("all"),
                        token_counts.tokens_before(F.col("c"), F.lit(99)).alias("beyond")).first()
    assert tuple(row) == (3, 3, 3)
