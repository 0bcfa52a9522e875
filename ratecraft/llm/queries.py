"""Jobs over the text tables of a folder: each takes (spark, folder of Parquet tables) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import (alignment, byte_pairs, fingerprints, language_model, mixing, near_duplicates, packing, passages,
                            quality, token_counts, vector_search)
from ratecraft.session import table_path

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
TOKEN_LIMIT = 1024
QUERY_EVERY = 50
LEAST_QUALITY = 0.3


PIECE_MODEL_FILE = "piece_bpe_32k.model"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a training mix takes from each document, with its sources weighted 5, 2, 1 in turn."""
    docs = _read(spark, tables_dir, "documents")
    sizes = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    return mixing.mix(sizes, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    tokens = byte_pairs.read_ranks(byte_pairs.tokenizer_file(byte_pairs.RANKS_FILE))
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    ids = docs.select("doc_id", byte_pairs.encode_text(F.col("text"), tokens).alias("ids"))
    both = ids.withColumn("decoded", byte_pairs.decode_tokens(F.col("ids"), tokens))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def _byte_level_model() -> str:
    with open(byte_pairs.tokenizer_file(token_counts.MODEL_FILE), encoding="utf-8") as file:
        return file.read()


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether it has more than a model's context holds."""
    model = _byte_level_model()
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    counts = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                         token_counts.prefix_token_counts(F.col("text"), model).alias("counts"))
    n_tokens = token_counts.tokens_in(F.col("counts")).cast("long")
    return counts.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > TOKEN_LIMIT).alias("over_limit"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of documents, compared with edited versions and with the next document."""
    compared = fingerprints.compare_edited(_read(spark, tables_dir, "documents"))
    return compared.withColumn("edited_sha256", F.sha2("edited_text", 256)).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of each document, named by its smallest doc_id."""
    return near_duplicates.near_duplicate_classes(_read(spark, tables_dir, "documents")).select("doc_id", "class_id")


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that documents share, by word numbers, with the document that keeps each."""
    return passages.repeated_passages(_read(spark, tables_dir, "documents")).drop("row")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to each fiftieth one."""
    vectors = _read(spark, tables_dir, "embeddings")
    return vector_search.nearest_vectors(vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors)


def _remainder(n: int) -> Column:
    """Remainder by ``n`` of the CRC-32 of a doc_id in decimal; 0 for null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n, F.lit(0))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learned from four fifths of the labelled ones."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    net = quality.learn_quality(docs, _read(spark, tables_dir, "labels").filter(_remainder(5) != 0))
    scored = docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), quality.quality_score(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each document under a bigram model of six sevenths of them."""
    docs = _read(spark, tables_dir, "documents")
    return language_model.score_texts(docs.select("doc_id", "text", (_remainder(7) == 2).alias("held_out")))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how usual the pairs of tokens are in all of them."""
    with open(byte_pairs.tokenizer_file(PIECE_MODEL_FILE), "rb") as file:
        pieces = file.read()

    def digest(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    aligned = alignment.align_tokens(_read(spark, tables_dir, "documents"), _byte_level_model(), pieces, digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 1024 tokens, with a checksum of each piece's token ids."""
    packed = packing.pack_documents(_read(spark, tables_dir, "documents"), _byte_level_model())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
