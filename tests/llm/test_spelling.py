"""Spelling variants against comparing all pairs of words; the words are made up for the test."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from ratecraft.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text("ab", max_size=6), max_size=25))
def test_composition_finds_each_pair_once(words):
    found = Counter(frozenset(pair) for pair in spelling.pairs_one_edit_apart(sorted(words)))
    assert found == Counter(frozenset((a, b)) for a in words for b in words if a < b and one_edit_apart(a, b))


def expected_variants(counts):
    near = {a: [b for b in counts if one_edit_apart(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(11)
    kinds = {"".join(rng.choices("abÿ", k=rng.randint(4, 9))) for _ in range(500)} | {"x" * 2000, "x" * 2001, "x" * 1999 + "y"}
    words = [w for w in sorted(kinds) for _ in range(rng.choice([1, 5, 6, 30, 200]))]
    table = spark.createDataFrame([(w, i) for i, w in enumerate([*words, None, ""])], "word string, n int")
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 6 and n >= 5}
    rows = spelling.spelling_variants(table).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(rows) == len(counts) and {tuple(r) for r in rows} == expected_variants(counts)
    assert spelling.spelling_variants(table.limit(0)).collect() == []


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Élan VITAL, don't\nvital", 1), (2, None, 1), (3, "12 _", 1), (4, "日本a", 1)], "doc_id int, text string, word int")
    assert sorted(map(tuple, spelling.words_of(docs).collect())) == [(1, "don"), (1, "t"), (1, "vital"), (1, "vital"), (1, "Élan"), (4, "a")]
