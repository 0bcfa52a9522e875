"""Merkle-tree fingerprints of documents: equal roots mean equal texts, differing branches show where texts differ.

A text's sections are its lines. A section's paragraphs are its clauses,
which end with the white space after a mark of punctuation. Every paragraph
has a hash, which covers that white space too; a section's hash is made from
those, and the root from the sections'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.ordering import number_rows
from ratecraft.session import Workspace

#: An empty match, so that splitting here leaves out no character.
PARAGRAPH_END = r"(?<=[^\p{L}\p{N}\s]\s)"


def branches(text: Column) -> Column:
    """Paragraph hashes of each section, in order; a null text counts as empty, which has one empty paragraph."""
    sections = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    return F.transform(sections, lambda s: F.transform(F.split(s, PARAGRAPH_END, -1), lambda p: F.xxhash64(p)))


def fingerprint(tree: Column) -> Column:
    """The root, a colon, and the sections' hashes with a point between, all in hexadecimal."""
    sections = F.array_join(F.transform(tree, lambda s: F.lower(F.hex(F.xxhash64(s)))), ".")
    return F.element_at(F.transform(F.array(sections), lambda s: F.concat(F.md5(s), F.lit(":"), s)), 1)


def likeness(a: Column, b: Column) -> Column:
    """Share of paragraphs that two trees have in common, from 0 to 1, each distinct one counted once a tree."""
    a, b = F.array_distinct(F.flatten(a)), F.array_distinct(F.flatten(b))
    return 2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def differing_sections(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the sections of ``a`` that ``b`` does not have."""
    return F.filter(F.transform(a, lambda s, i: F.when(~F.array_contains(b, s), i)), lambda i: i.isNotNull())


def next_documents(docs: DataFrame) -> DataFrame:
    """Each document's follower in ascending doc_id, and the first after the last: giver, taker, half.

    ``half`` is half the taker's length in characters, rounded down, and the
    larger one where several rows share its id.
    """
    lengths = docs.groupBy("doc_id").agg(F.max(F.floor(F.length(F.coalesce("text", F.lit(""))) / 2)).alias("half"))
    ids = Workspace(docs.sparkSession).checkpoint(number_rows(lengths, ["doc_id"], "place"))
    n = F.broadcast(ids.agg(F.count("*").alias("n")))  # one row
    takers = ids.join(n).select(F.col("doc_id").alias("taker"), "half", F.pmod(F.col("place") + 1, "n").alias("place"))
    return takers.join(ids.select(F.col("doc_id").alias("giver"), "place"), "place").select("giver", "taker", "half")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint documents, edited versions of them, and the documents that follow.

    The edited text has the last half of the characters replaced by as many
    from the start of the next document, or all that it has. Only doc_id and
    text are read. Returns doc_id, n_chars, edited_text, fingerprint,
    edited_fingerprint, near_edited and near_next, one row for each input row.
    A null text counts as empty. Of rows that share a doc_id, the least text
    stands for the next document; a null id comes last in the order.
    """
    def key(doc_id: str) -> list[Column]:
        """An id as two columns without nulls, by which all steps below are partitioned alike."""
        return [F.coalesce(doc_id, F.lit(0)).alias("id"), F.isnull(doc_id).alias("no_id")]

    # Both joins below read just these columns, so that Spark shuffles the texts once for the two.
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), *key("doc_id"))
    links = next_documents(docs).select(*key("giver"), "taker", "half")
    given = (texts.join(links, ["id", "no_id"])
             .select(*key("taker"), F.struct(F.expr("left(text, cast(half as int))").alias("start"), branches(F.col("text")).alias("tree")).alias("next"))
             .groupBy("id", "no_id").agg(F.min("next").alias("next")))
    n_chars = F.length("text")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))"),
                      F.expr("left(next.start, cast(floor(length(text) / 2) as int))"))
    trees = (texts.join(given, ["id", "no_id"], "left")
             .select(F.when(~F.col("no_id"), F.col("id")).alias("doc_id"), n_chars.cast("long").alias("n_chars"), edited.alias("edited_text"),
                     branches(F.col("text")).alias("_tree"), F.col("next.tree").alias("_next"))
             .withColumn("_edited", branches(F.col("edited_text"))))
    return trees.select("doc_id", "n_chars", "edited_text", fingerprint(F.col("_tree")).alias("fingerprint"),
                        fingerprint(F.col("_edited")).alias("edited_fingerprint"),
                        likeness(F.col("_tree"), F.col("_edited")).alias("near_edited"),
                        likeness(F.col("_tree"), F.col("_next")).alias("near_next"))
