"""Score texts with a bigram language model with Katz backoff.

Counts of up to ``DISCOUNTED`` are lowered as Good and Turing estimate. What
this leaves of a context's probability goes to the words never seen after it,
in proportion to their own probability, so that each context's probabilities
add up to 1 over all training words and one unknown word. Counts, contexts and
probabilities are tables, joined to the words of each text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.llm.shingles import words
from ratecraft.session import Workspace

DISCOUNTED = 5
#: Hashes that stand for the borders of a text.
BEGIN, END = 1, 2
#: Count that each context keeps back for words never seen after it, if discounting leaves less.
KEPT_BACK = 0.5

_PAIR = T.StructType().add("context", T.LongType()).add("word", T.LongType()).add("n", T.IntegerType())


@F.arrow_udf(T.ArrayType(_PAIR))
def word_pairs(texts: pa.Array) -> pa.Array:
    """Each distinct pair of neighbouring words with its count; texts begin and end with a border."""
    parts, ends = [], [0]
    for text in texts.to_pylist():
        hashes = words(text)[0]
        pairs = np.column_stack((np.append(np.uint64(BEGIN), hashes), np.append(hashes, np.uint64(END))))
        order = np.lexsort(pairs.T)
        pairs = pairs[order]
        first = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]).any(1)))
        parts.append((pairs[first], np.diff(first, append=len(pairs))))
        ends.append(ends[-1] + len(first))
    pairs = np.concatenate([p for p, _ in parts] or [np.zeros((0, 2), np.uint64)]).astype(np.int64)
    counts = np.concatenate([n for _, n in parts] or [np.zeros(0, int)]).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(counts)], ["context", "word", "n"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def good_turing(having: dict[int, int], most: int = DISCOUNTED) -> dict[int, float]:
    """What to multiply counts of 1 to ``most`` by, given how many n-grams have each count.

    Factors stay between 0 and 1; where the numbers allow no estimate, as in
    very small tables, half an occurrence is taken off.
    """
    n = [0, *(having.get(r, 0) for r in range(1, most + 2))]
    tail = (most + 1) * n[most + 1] / n[1] if n[1] else 1.0
    factors = {}
    for r in range(1, most + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return factors


def _discounted(counts: DataFrame) -> Column:
    """Discounted value of the column ``c`` of a table of counts."""
    having = {r["c"]: r["having"] for r in counts.filter(F.col("c") <= DISCOUNTED + 1).groupBy("c").agg(F.count("*").alias("having")).collect()}
    factor = F.lit(1.0)
    for r, value in good_turing(having).items():
        factor = F.when(F.col("c") == r, value).otherwise(factor)
    return F.col("c") * factor


def score_texts(docs: DataFrame) -> DataFrame:
    """Score each text with a model of the training texts.

    ``docs`` has doc_id, text and held_out; the model learns from the rows
    where held_out is false. Words stand between ASCII white space, case is
    ignored for A-Z, and a text's end counts as a token. Returns doc_id,
    held_out, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score and score, one row for each input row. ``score`` is the base-10
    logarithm of the text's probability under the model, ``base_score`` the
    same under single words with one added to each count. A null or empty text
    has one token, its end. Without training texts, every word is unknown.
    """
    work = Workspace(docs.sparkSession)
    read = work.checkpoint(docs.select("doc_id", "held_out", word_pairs(F.col("text")).alias("pairs"))
                           .withColumn("row", F.monotonically_increasing_id()))
    cells = read.select("row", "held_out", F.explode("pairs").alias("p")).select("row", "held_out", "p.*")
    seen = F.sum(F.when(F.col("held_out"), 0).otherwise(F.col("n")))
    pairs = work.checkpoint(cells.groupBy("context", "word").agg(seen.alias("c")))

    singles = work.checkpoint(pairs.groupBy("word").agg(F.sum("c").alias("c")).filter("c > 0"))
    total, kinds = singles.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    # The unknown word takes what discounting leaves, so that the probabilities of single words add up to 1.
    single = _discounted(singles) / (total + KEPT_BACK)
    singles = work.checkpoint(singles.select("word", F.col("c").alias("word_count"), single.alias("p")))
    unknown = 1.0 - (singles.agg(F.sum("p")).first()[0] or 0.0)
    known = pairs.join(singles, "word", "left").withColumns({
        "p": F.coalesce("p", F.lit(unknown)), "word_count": F.coalesce("word_count", F.lit(0))})
    known = work.checkpoint(known.withColumn("lowered", _discounted(pairs.filter("c > 0"))))

    contexts = known.filter("c > 0").groupBy("context").agg(
        (F.sum("c") + KEPT_BACK).alias("size"), F.sum("lowered").alias("used"), F.sum("p").alias("covered"))
    left = (1 - F.col("used") / F.col("size")) / (1 - F.col("covered"))
    contexts = contexts.select("context", "size", left.alias("backoff"))
    probability = F.when(F.col("c") > 0, F.col("lowered") / F.col("size")).otherwise(F.coalesce("backoff", F.lit(1.0)) * F.col("p"))
    model = known.join(contexts, "context", "left").select(
        "context", "word", "word_count", F.log10(probability).alias("log_p"),
        F.log10((F.col("word_count") + 1) / F.lit(float(total + kinds + 1))).alias("log_base"))

    n = F.col("n")
    scores = cells.join(model, ["context", "word"]).groupBy("row").agg(
        F.sum(n).alias("n_tokens"), F.sum(F.when(F.col("word_count") > 0, n).otherwise(0)).alias("n_known"),
        F.sum(n * F.col("log_base")).alias("base_score"), F.sum(n * F.col("log_p")).alias("score"))
    return read.select("row", "doc_id", "held_out").join(scores, "row").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
