"""Each stage of the corpus pipeline on small documents made up for the test, with odd rows and clashing column names."""

import random

import corpus_pipeline as pipeline
import pytest
from pyspark.sql import functions as F

#: Labelled documents, every other one bad; further ones follow them.
LABELLED = 300
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, doc string, copies int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    shared = prose(5000, 70)
    texts = [prose(i, 120) if i % 2 else prose(i, 120).replace(" ", " $$ ") for i in range(LABELLED)]
    texts += [texts[1], f"{prose(6001, 60)} {shared} {prose(6002, 60)}", f"{prose(6003, 60)} {shared} {prose(6004, 60)}", None, "", ""]
    rows = [(i, text, "en", ["a", "b", None][i % 3], len(text or ""), "x", "y", 7) for i, text in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([*rows, rows[3], (None, texts[5], None, None, None, None, None, None)], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(LABELLED)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    good = pipeline.keep_good(spark, docs, tables)
    kept = {r["doc_id"] for r in good.collect()}
    assert good.columns == docs.columns and len(kept & set(range(1, LABELLED, 2))) >= 0.95 * LABELLED / 2 and len(kept & set(range(0, LABELLED, 2))) <= 0.05 * LABELLED / 2

    single = pipeline.keep_one_of_each_class(spark, docs, tables)
    ids = [r["doc_id"] for r in single.collect()]
    alike = [{1, LABELLED}, {5, None}, {LABELLED + 3, LABELLED + 4, LABELLED + 5}]  # the last have no text
    assert single.columns == docs.columns and len(ids) == len(set(ids)) and all(len(group & set(ids)) == 1 for group in alike)
    assert set(ids).union(*alike) == {r["doc_id"] for r in docs.collect()}

    cut = pipeline.cut_repeated_passages(spark, single, tables)
    texts = {r["doc_id"]: r for r in cut.collect()}
    assert cut.columns == docs.columns and len(texts) == len(ids)
    assert sorted(len((texts[i]["text"]).split()) for i in (LABELLED + 1, LABELLED + 2)) == [120, 190]
    assert all(r["n_chars"] == len(r["text"]) for r in texts.values() if r["text"] is not None)

    mixed = pipeline.mix_sources(spark, cut, tables)
    assert mixed.columns == docs.columns and {r["doc_id"] for r in mixed.collect()} <= set(ids) - alike[2]

    encoded = pipeline.encode(spark, docs, tables)
    assert encoded.count() == docs.count()
    assert encoded.select("doc_id", "text").exceptAll(docs.select("doc_id", F.coalesce("text", F.lit("")))).count() == 0


def test_stages_without_rows(spark, tables):
    none = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for name, stage in pipeline.STAGES[1:]:
        assert stage(spark, none, tables).collect() == [], name
