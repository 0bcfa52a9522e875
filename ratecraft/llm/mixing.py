"""Mix sources to target weights, in fixed-length blocks of words.

Each source's words are packed end to end into blocks. The mix is a list of
slots in output shards, each filled by the stretches of documents of one block. A source has as many slots as its target needs; every slot draws its
output shard, so a shard's counts of each source are multinomial draws given
those totals. A pseudorandom permutation of the source's block numbers says
which block fills a slot, anew in each pass over the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.ordering import number_rows, running_total
from ratecraft.session import Workspace

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 512
MAX_PASSES = 3
SHARD_WORDS = 10_000_000
_ROUNDS = 16
#: Slots that are laid out together.
_CHUNK = 1 << 13


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Give sources, in code point order with null last, the weights of ``cycle`` in turn."""
    place = (F.col("_place") % len(cycle) + 1).cast("int")
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return number_rows(sources.select("source").distinct(), ["source"], "_place").select(
        "source", F.element_at(weights, place).alias("weight"))


def _key(source: Column) -> Column:
    """A source's name that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("null"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Words that the mix should take from each source: source, source_size, target.

    The targets add up to all words and follow the weights, but stop at
    ``max_passes`` times a source's size; the excess goes to the other sources
    by weight until none is above. ``sizes`` has source and size, ``weights``
    has source and a positive weight; sources without a weight get none.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    joined = totals.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    table = Workspace(sizes.sparkSession).checkpoint(
        joined.select("source", "source_size", "weight", (F.col("source_size") * float(max_passes)).alias("_limit")))
    rate = -1.0
    while True:
        full = F.col("_limit") < rate * F.col("weight")
        row = table.agg(F.sum("source_size"), F.sum(F.when(full, F.col("_limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        raised = ((row[0] or 0) - (row[1] or 0.0)) / row[2] if row[2] else rate
        if raised <= rate:
            break
        rate = raised
    target = F.least(F.col("_limit"), F.lit(max(rate, 0.0)) * F.col("weight"))
    return table.select("source", "source_size", target.alias("target"))


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """Where a keyed pseudorandom permutation of 0..size-1 sends ``index``.

    Each round pairs every number with another one, by a keyed reflection, and
    swaps a pair or not as a hash of its larger number says.
    """

    def swap(i: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(r, *key), size) - i, size)
        return F.when(F.pmod(F.xxhash64(F.greatest(i, other), r, *key), F.lit(2)) == 0, i).otherwise(other)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), swap)


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 0) -> DataFrame:
    """The slots of the mix: source, shard, pass, slot, block, words.

    ``words`` is how much of the block is taken, from its start: all of it but
    in a source's last slot, which ends where the target is met.
    """
    whole = F.floor(F.col("source_size") / block_words)
    blocks = F.ceil(F.col("source_size") / block_words)
    n_slots = F.ceil(F.col("_rest") / block_words)
    sources = (targets.filter("source_size > 0")
               .withColumn("_words", F.round("target").cast("long"))
               .withColumn("_passes", F.floor(F.col("_words") / F.col("source_size")))
               .withColumn("_rest", F.col("_words") % F.col("source_size"))
               .withColumn("_slots", F.col("_passes") * blocks + n_slots).filter("_slots > 0"))
    # A large source has very many slots: they are laid out in chunks, dealt to a fixed number of tasks, which Spark does not merge.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (sources.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_slots") - 1) / _CHUNK))))
              .repartition(tasks, "source", "_chunk"))
    first = F.col("_chunk") * _CHUNK
    slots = chunks.withColumn("_slot", F.explode(F.sequence(first, F.least(first + _CHUNK, F.col("_slots")) - 1)))
    turn, slot = F.floor(F.col("_slot") / blocks), F.col("_slot") % blocks
    length = F.when(turn < F.col("_passes"), F.col("source_size")).otherwise(F.col("_rest"))
    shards = targets.agg(F.coalesce(F.ceil(F.sum("target") / shard_words), F.lit(1)).alias("_shards"))
    key = [F.lit(seed), _key(F.col("source")), F.col("pass")]
    return (slots.withColumns({"pass": turn, "slot": slot, "words": F.least(F.lit(block_words), length - slot * block_words)})
            .withColumn("block", F.when(F.col("slot") < whole, permuted(F.col("slot"), whole, *key)).otherwise(F.col("slot")))
            .join(F.broadcast(shards))  # one row
            .withColumn("shard", F.pmod(F.xxhash64(*key, "slot"), F.greatest("_shards", F.lit(1))))
            .select("source", "shard", "pass", "slot", "block", "words"))


def pack_blocks(sizes: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The stretch of each block that each document fills: source_key, block, row, doc_id, start, end, first_word.

    ``sizes`` has row, a number of its own for each document, doc_id, source
    and size. ``start`` and ``end`` count words from the start of the block,
    ``first_word`` from the start of the document. Documents of a source are
    laid end to end in order of doc_id; empty ones fill no block.
    """
    filled = sizes.filter("size > 0").select("row", "doc_id", "size", _key(F.col("source")).alias("source_key"))
    laid = running_total(filled, F.col("size"), ["doc_id", "row"], "_start", group="source_key")
    first = F.floor(F.col("_start") / block_words)
    last = F.floor((F.col("_start") + F.col("size") - 1) / block_words)
    at = F.col("block") * block_words
    return laid.withColumn("block", F.explode(F.sequence(first, last))).select(
        "source_key", "block", "row", "doc_id", F.greatest(F.col("_start") - at, F.lit(0)).alias("start"),
        F.least(F.col("_start") + F.col("size") - at, F.lit(block_words)).alias("end"),
        F.greatest(at - F.col("_start"), F.lit(0)).alias("first_word"))


def fill_slots(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 0) -> DataFrame:
    """The mix itself: shard, source, pass, slot, start, row, doc_id, first_word, words.

    Each row says that from its word ``start`` on, a slot holds ``words`` words
    of a document, from the document's word ``first_word`` on. A shard, sorted
    by source, pass and slot or in any other order, is one output file. For
    ``sizes`` see ``pack_blocks``, for ``targets`` ``source_targets``.
    """
    slots = draw_slots(targets, block_words, shard_words, seed).withColumn("source_key", _key(F.col("source"))).withColumnRenamed("words", "_length")
    words = F.least("_length", "end") - F.col("start")
    # Spark takes the slots for a small table, as they are laid out from few rows, and would broadcast them.
    return (slots.hint("merge").join(pack_blocks(sizes, block_words), ["source_key", "block"]).withColumn("words", words).filter("words > 0")
            .select("shard", "source", "pass", "slot", "start", "row", "doc_id", "first_word", "words"))


def mix(sizes: DataFrame, weights: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """How many words a mix to target weights takes from each document, summed over the slots that it fills.

    ``sizes`` has doc_id, source and size (words, not null); other columns are
    ignored. Returns doc_id, source, size, source_size, target and taken, one
    row for each row of ``sizes``, repeated rows too. A null source is a source
    like others. Empty documents take 0; a table without rows gives none.
    """
    work = Workspace(sizes.sparkSession)
    sizes = work.checkpoint(sizes.select("doc_id", "source", "size").withColumn("row", F.monotonically_increasing_id()))
    targets = work.checkpoint(source_targets(sizes, weights))
    taken = fill_slots(sizes, targets, block_words, seed=seed).groupBy("row").agg(F.sum("words").alias("taken"))
    named = targets.select(F.col("source").alias("_name"), "source_size", "target")
    return (sizes.join(named, F.col("source").eqNullSafe(F.col("_name")), "left").join(taken, "row", "left")
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
