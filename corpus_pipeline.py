"""Prepare a training corpus from the documents table, stage by stage.

Each stage takes (spark, docs, tables folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of ``docs``, which may have others than the documents
table, of any name. A null text counts as an empty one, a null source as a
source of its own; a table without rows stays empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import byte_pairs, mixing, near_duplicates, passages, quality
from ratecraft.llm.queries import LEAST_QUALITY, SOURCE_WEIGHTS
from ratecraft.session import Workspace, table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that a classifier, learned from the labelled ones, holds for bad.

    Repeated rows have one score, and so does every empty text.
    """
    net = quality.learn_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return docs.filter(quality.quality_score(F.col("text"), net) >= LEAST_QUALITY)


def _as_one_column(docs: DataFrame) -> DataFrame:
    """The documents as ``doc``, beside ``row``, which tells them apart; so their own columns clash with none that a stage adds."""
    return docs.select(near_duplicates.row_id(docs).alias("row"), F.struct("*").alias("doc"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates; repeated rows and empty texts are such classes too."""
    first = near_duplicates.near_duplicate_classes(docs).filter("first").select("row")
    return _as_one_column(docs).join(first, "row").dropDuplicates(["row"]).select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that another document keeps; n_chars follows the text."""
    return passages.cut_passages(docs, passages.repeated_passages(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take whole documents so often that their sources come near their targets.

    A document of which the mix takes, say, 1.3 times its words comes once, and
    once more with a probability of 0.3. One without words is not taken.
    Repeated rows count as one document.
    """
    named = _as_one_column(docs).dropDuplicates(["row"])
    sizes = named.select(F.col("row").alias("doc_id"), "doc.source", mixing.count_words(F.col("doc.text")).alias("size"))
    taken = mixing.mix(sizes, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)).filter("taken > 0")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(F.col("taken") / F.col("size") + draw).cast("int")
    times = taken.select(F.col("doc_id").alias("row"), copies.alias("copies")).filter("copies > 0")
    return named.join(times, "row").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    tokens = byte_pairs.read_ranks(byte_pairs.tokenizer_file(byte_pairs.RANKS_FILE))
    ids = docs.select("doc_id", "lang", "source", byte_pairs.encode_text(F.col("text"), tokens).alias("token_ids"))
    return ids.withColumn("text", byte_pairs.decode_tokens(F.col("token_ids"), tokens).cast("string"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    work = Workspace(spark)
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = work.checkpoint(stage(spark, docs, tables_dir))
    return docs
