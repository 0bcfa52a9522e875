"""Duplicates, passages, mixing, fingerprints, licences, quality and language model on small made-up documents."""

import math
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.llm import (fingerprints, language_model, licences, mixing, near_duplicates, passages, quality, shingles,
                           vector_search)

SCHEMA = "doc_id bigint, text string, source string, row string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base, shared = prose(1, 200), prose(2, 80)
    near = [*base]
    near[50], near[120] = "changed", "too"
    rows = [(1, " ".join(base), "a", "x"), (2, " ".join(base), "b", "x"), (3, " ".join(near), "b", None),
            (4, " ".join(prose(3, 100) + shared), None, "x"), (5, " ".join(shared + prose(4, 70)), "c", "x"),
            (6, None, "a", "x"), (7, "", None, "x"), (8, "two words", "a", "x"), (8, "two words", "a", "x"),
            (None, "no id here\nLicensed under CC BY-NC 4.0.", "a", "x"), (9, "ein größerer Text 日本 " * 3000, "b", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates(docs):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9, None: None}
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).collect() == []


def test_edited_copies_of_one_text_are_one_class(spark):
    base, rng = prose(5, 200), random.Random(6)
    texts = [base]
    for i in range(150):
        texts.append([*base])
        for place in rng.sample(range(200), 3):
            texts[-1][place] = f"edit{i}"
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    assert {r["class_id"] for r in near_duplicates.near_duplicate_classes(rows).collect()} == {0}


def test_all_parts_of_a_large_bucket_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CHARS", 3 * near_duplicates.TEXT_CHARS)
    texts = spark.createDataFrame([(i, " ".join(prose(i % 10, 30))) for i in range(20)], "content bigint, text string")
    placed = texts.select(F.lit(1).alias("band"), "content", F.col("content").alias("root"), F.length("text").alias("size"))
    links = near_duplicates._links_between_classes(placed, texts, 0.8).distinct().collect()
    assert {tuple(sorted(r)) for r in links} == {(i, i + 10) for i in range(10)}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 1 << 63, 800).astype(np.uint64)
    a, b = rng.uniform(0.1, 3, 800), rng.uniform(0.1, 3, 800)
    same = near_duplicates.dart_signature(x, a, 4000) == near_duplicates.dart_signature(x, b, 4000)
    assert abs(same.mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_passages_are_found_and_cut_once(docs):
    found = passages.repeated_passages(docs)
    pairs = {tuple(sorted((r["doc_id"], r["other_doc_id"]))) for r in found.collect()}
    assert (4, 5) in pairs and pairs <= {(1, 2), (1, 3), (2, 3), (4, 5)}
    cut = passages.cut_passages(docs, found)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    texts = [r["text"] or "" for r in cut.collect()]
    assert sum(" ".join(prose(2, 80)) in t for t in texts) == 1


def test_equal_passages_are_found_beside_other_versions(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_PLACES", 5)
    rows = []
    for group in range(20):
        for i in range(12):
            text = prose(1000 + group, 50)
            if i > 1:  # the first two have the same passage, the others versions that are too different
                text[12], text[25], text[38] = f"x{i}", f"y{i}", f"z{i}"
            rows.append((len(rows), " ".join(prose(2000 + len(rows), 40) + text + prose(3000 + len(rows), 40))))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {tuple(sorted((r["doc_id"], r["other_doc_id"]))) for r in found} == {(12 * g, 12 * g + 1) for g in range(20)}
    assert all((r["start"], r["end"]) == (40, 90) for r in found)


def test_passages_with_a_changed_word_share_a_key():
    pool, rng, found = prose(7, 3000), random.Random(8), 0
    for _ in range(400):
        passage = rng.choices(pool, k=50)
        texts = [" ".join(rng.choices(pool, k=60) + words + rng.choices(pool, k=60))
                 for words in (passage, [*passage[:25], "changed", *passage[26:]])]
        assert passages.shared_passages(*texts)
        found += bool(np.intersect1d(*(passages.window_keys(text)[0] for text in texts)).size)
    assert found >= 0.99 * 400


def test_every_passage_that_is_similar_enough_shares_a_key():
    pool, rng = prose(7, 3000), random.Random(9)
    edits = {"replaced": lambda p, i: [*p[:i], "changed", *p[i + 1:]], "added": lambda p, i: [*p[:i], "new", *p[i:]],
             "left out": lambda p, i: [*p[:i], *p[i + 1:]]}
    similar = 0
    for n in range(6000):
        passage = rng.choices(pool, k=50)
        other = edits[rng.choice([*edits])](passage, rng.randrange(50))
        texts = [" ".join(rng.choices(pool, k=10) + words + rng.choices(pool, k=10)) for words in (passage, other)]
        if passages.shared_passages(*texts):
            similar += 1
            assert np.intersect1d(*(passages.window_keys(text)[0] for text in texts)).size
    assert similar > 3000


def test_compact_windows_hold_the_least():
    values = np.random.default_rng(1).permutation(300).astype(np.uint64) << np.uint64(20)
    seen = {}
    for left, place, right in zip(*passages.compact_windows(values, 20)):
        for i in range(max(left, place - 19), min(place, right - 19) + 1):
            seen[i] = place
    assert seen == {i: i + int(values[i:i + 20].argmin()) for i in range(281)}


def test_mix_meets_targets(docs):
    sizes = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    rows = mixing.mix(sizes, mixing.cyclic_weights(docs, (5.0, 2.0, 1.0)), block_words=64).collect()
    assert len(rows) == docs.count() and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    targets = {r["source"]: r["target"] for r in rows}
    taken = Counter()
    for r in rows:
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert math.isclose(sum(targets.values()), sum(r["size"] for r in rows))
    assert mixing.mix(sizes.limit(0), mixing.cyclic_weights(docs.limit(0), (1.0,))).collect() == []


def test_slots_hold_the_words_of_their_blocks(spark):
    """Every slot is filled without gaps; a pass over a source takes each word at most once; large sources use several shards."""
    rng = random.Random(9)
    docs = [(i, i // 2, ["a", "b", None][i % 3], rng.choice([0, 1, 7, 40, 300])) for i in range(120)]
    sizes = spark.createDataFrame(docs, "row long, doc_id long, source string, size long")
    targets = mixing.source_targets(sizes, mixing.cyclic_weights(sizes, (5.0, 1.0)))
    slots, seen, shards = {}, Counter(), set()
    for r in mixing.fill_slots(sizes, targets, block_words=32, shard_words=1000).collect():
        slots.setdefault((r["source"], r["pass"], r["slot"], r["shard"]), []).append((r["start"], r["start"] + r["words"]))
        assert docs[r["row"]][1:3] == (r["doc_id"], r["source"])
        seen.update((r["pass"], r["row"], r["first_word"] + i) for i in range(r["words"]))
        shards.add(r["shard"])
    assert max(seen.values()) == 1 and all(0 <= word < docs[row][3] for _, row, word in seen) and len(shards) > 3
    for stretches in slots.values():
        stretches.sort()
        assert stretches[0][0] == 0 and all(a[1] == b[0] for a, b in zip(stretches, stretches[1:])) and stretches[-1][1] <= 32
    assert len({k[:3] for k in slots}) == len(slots)


def test_permutation(spark):
    out = spark.range(1000).select(mixing.permuted(F.col("id"), F.lit(1000), F.lit("k")).alias("p")).toPandas()["p"]
    assert sorted(out) == list(range(1000)) and list(out) != list(range(1000))


def test_fingerprints(docs):
    rows = {r["doc_id"]: r for r in fingerprints.compare_edited(docs).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert rows[1]["fingerprint"] == rows[2]["fingerprint"] != rows[3]["fingerprint"] and rows[1]["near_next"] == 1.0
    order = [1, 2, 3, 4, 5, 6, 7, 8, 9, None]
    for i, doc in enumerate(order):
        text, following = texts[doc], texts[order[(i + 1) % len(order)]]
        half = len(text) // 2
        assert rows[doc]["edited_text"] == text[:len(text) - half] + following[:half]


def test_roots_differ_for_any_changed_character(spark):
    texts = ["End here. Next part", "End here.\tNext part", "End here.\rNext part", "End here.\nNext part", "End here.Next part",
             "End here.  Next part", "End here. Next part ", "End here. Next part.", "End here. Next part. ", "End here. Next part.\n", "", " ", "\n"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "i int, text string")
    roots = {r["i"]: r["root"] for r in rows.select("i", fingerprints.fingerprint(fingerprints.branches(F.col("text"))).alias("root")).collect()}
    assert len(set(roots.values())) == len(texts) and roots[len(texts)] == roots[texts.index("")]


def test_licences(spark):
    files = [("r/LICENSE", "Released under the MIT License."), ("r/a/b.txt", "nothing"), ("r/c.txt", "x\nThis work is licensed under the GNU General Public License, version 3.\ny"),
             ("other/d.txt", None), (None, ""), ("r/a/e.txt", "He lost his driving licence in version 3 of the story.")]
    found = {r["path"]: (r["licence"], r["found_in"]) for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"r/LICENSE": ("MIT", "r/LICENSE"), "r/a/b.txt": ("MIT", "r/LICENSE"), "r/c.txt": ("GPL-3.0-only", "r/c.txt"),
                     "other/d.txt": (None, None), None: (None, None), "r/a/e.txt": ("MIT", "r/LICENSE")}


def test_whole_licence_texts(spark):
    """Files made up for the test, with the usual wording of licences in other line lengths."""
    def wrapped(text: str, width: int = 60, sign: str = "") -> str:
        return "\n".join(textwrap.fill(part, width, initial_indent=sign, subsequent_indent=sign) if part.strip() else sign
                         for part in text.split("\n\n") for part in (part, ""))

    notice = "Copyright (c) 2001 A. Writer\n\n"
    bsd = licences.BSD_CONDITIONS + licences.BSD_DISCLAIMER
    bsd3 = licences.BSD_CONDITIONS + licences.BSD_THIRD_CONDITION + licences.BSD_DISCLAIMER
    gpl = "\n   GNU GENERAL PUBLIC LICENSE\n     Version 2, June 1991\n\n" + "Everyone is permitted to copy this license document. " * 40
    files = {"LICENSE": notice + wrapped(licences.MIT), "x.c": "int x;", "a/LICENSE": notice + wrapped(bsd3, 72), "a/x.c": "int x;",
             "b/UNLICENSE": wrapped(licences.UNLICENSE), "b/deep/er/x.c": None, "c/COPYING.txt": notice + wrapped(licences.ISC), "c/x.c": "",
             "d/LICENSE-BSD": "BSD license\n" + notice + wrapped(bsd), "d/x.c": "int x;", "e/COPYING": gpl, "e/x.c": "int x;",
             "a/own.py": wrapped(notice + licences.ISC, 70, "# ") + "\nprint(1)\n", "a/own.c": "/*\n" + wrapped(notice + bsd, 70, " * ") + "\n */\nint x;",
             "a/plain.md": "# Heading\n\nNothing about rights.", "f/LICENSE": "Grilled aubergines need salt and time. " * 50}
    found = {r["path"]: r["licence"] for r in licences.scan_licences(spark.createDataFrame(list(files.items()), "path string, text string")).collect()}
    assert found == {"LICENSE": "MIT", "x.c": "MIT", "a/LICENSE": "BSD-3-Clause", "a/x.c": "BSD-3-Clause", "b/UNLICENSE": "Unlicense",
                     "b/deep/er/x.c": "Unlicense", "c/COPYING.txt": "ISC", "c/x.c": "ISC", "d/LICENSE-BSD": "BSD-2-Clause", "d/x.c": "BSD-2-Clause",
                     "e/COPYING": "GPL-2.0-only", "e/x.c": "GPL-2.0-only", "a/own.py": "ISC", "a/own.c": "BSD-2-Clause",
                     "a/plain.md": "BSD-3-Clause", "f/LICENSE": "MIT"}


def test_licence_cosines(spark):
    parts, templates = ["a b b c", "b c d", "e f", "a a"], {"X": ["a b c"], "Y": ["c d", "a"]}
    texts = parts + [t for ts in templates.values() for t in ts]
    df = Counter(w for t in texts for w in set(t.split()))
    vectors = [{w: n * (math.log(len(texts) / df[w]) + 1) for w, n in Counter(t.split()).items()} for t in texts]

    def cosine(a, b):
        return sum(v * b.get(w, 0) for w, v in a.items()) / math.hypot(*a.values()) / math.hypot(*b.values())

    best = {part: max((cosine(vectors[i], vectors[4 + j]), name) for j, name in enumerate("XYY")) for i, part in enumerate(parts)}
    rows = spark.createDataFrame([(p,) for p in parts], "part string").withColumn("digest", F.md5("part"))
    found = licences.match_parts(rows, templates, 0.5).join(rows, "digest").collect()
    assert {r["part"]: r["licence"] for r in found} == {p: name for p, (value, name) in best.items() if value >= 0.5}
    assert all(math.isclose(r["cosine"], best[r["part"]][0]) for r in found)


def test_quality_learns_held_out_texts():
    texts = [" ".join(prose(i, 60)) for i in range(200)]
    labels = [i % 2 for i in range(200)]
    texts = [t if label else t.replace(" ", " $$ ") for t, label in zip(texts, labels)]
    net = quality.fit(texts[:150], labels[:150])
    assert np.mean([(net.score(t) >= 0.5) == label for t, label in zip(texts[150:], labels[150:])]) > 0.95
    assert 0 <= net.score(None) == net.score("") <= 1


def test_language_model_counts_and_base_score(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(12)]
    train = [" ".join(rng.choices(words, weights=range(1, 13), k=rng.randint(1, 15))) for _ in range(60)]
    known = sorted({w for t in train for w in t.split()})
    tests = [f"w11 {w}" for w in [*known, "unseen"]] + ["w11", None]
    rows = [(i, t, False) for i, t in enumerate(train)] + [(1000 + i, t, True) for i, t in enumerate(tests)]
    out = {r["doc_id"]: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id int, text string, held_out boolean")).collect()}
    counts = Counter(w for t in train for w in [*t.split(), "</s>"])
    total = sum(counts.values())
    for i, text in enumerate(tests):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*(text or "").split(), "</s>"])
        assert math.isclose(out[1000 + i]["base_score"], base) and out[1000 + i]["train_tokens"] == total
    assert out[1000 + len(known)]["n_known"] == 2 and all(r["score"] < 0 for r in out.values())


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in rng.normal(size=16)]) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(20)] + [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [1.0])]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    found = {}
    for r in vector_search.nearest_vectors(df.filter("vec_id % 50 = 0"), df).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found[0] == [300, 301, 302, 303, 304] and found[300] == [0, 301, 302, 303, 304] and set(found) == {0, 50, 100, 150, 200, 250, 300}
    good = np.array([v for _, v in vectors[:320]])
    good /= np.linalg.norm(good, axis=1, keepdims=True)
    hits = 0
    for q in (50, 100, 150, 200, 250):
        scores = good @ good[q]
        scores[q] = -9
        hits += len(set(np.lexsort((np.arange(320), -scores.round(12)))[:5].tolist()) & set(found[q]))
    assert hits >= 0.9 * 25


def test_blocks_of_vectors_are_not_broadcast(spark):
    rows = [(i, [float(x) for x in np.random.default_rng(i).normal(size=8)]) for i in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = vector_search.nearest_vectors(vectors.filter("vec_id < 4"), vectors)
    assert re.search(r"SortMergeJoin \[bucket#", found._jdf.queryExecution().executedPlan().toString())


def test_words_ignore_case_and_white_space():
    assert (shingles.words("Ab  cD\n")[0] == shingles.words("aB cd")[0]).all()
