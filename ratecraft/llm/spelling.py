"""Group the spelling variants of the words of a corpus.

Words at a distance of one edit are found by composing automata: an acceptor of
the vocabulary, a transducer that makes one edit, and the acceptor again. As
one of two such words' halves is the same in both, the composition is split by
the state that the acceptor is in after half a word, read from either end: each
group of words with a common half has a small minimised acceptor of its own.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.session import Workspace

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: So many times as often as a word must its main form occur.
FORM_RATIO = 5


class State:
    """A state of an acceptor: whether a word may end here, the next state by letter, and how many endings it accepts."""

    __slots__ = ("final", "arcs", "endings")

    def __init__(self):
        self.final, self.arcs, self.endings = False, {}, 0


def minimised_acceptor(words: list[str]) -> State:
    """The smallest deterministic acceptor of distinct words, which are given in ascending order."""
    known: dict[tuple, State] = {}
    path, previous = [State()], ""

    def close(depth: int) -> None:
        """Replace finished states below ``depth`` by equal ones that are known."""
        while len(path) > depth + 1:
            state = path.pop()
            state.endings = state.final + sum(s.endings for s in state.arcs.values())
            same = known.setdefault((state.final, *((c, id(s)) for c, s in state.arcs.items())), state)
            path[-1].arcs[previous[len(path) - 1]] = same

    for word in words:
        shared = 0
        while shared < len(previous) and shared < len(word) and word[shared] == previous[shared]:
            shared += 1
        close(shared)
        path += [State() for _ in range(len(word) - shared)]
        path[-1].final = True
        previous = word
    close(0)
    path[0].endings = path[0].final + sum(s.endings for s in path[0].arcs.values())
    return path[0]


def common_endings(one: State, other: State) -> Iterator[str]:
    """What both states accept: the composition after the edit."""
    open_ = [(one, other, "")]
    while open_:
        one, other, read = open_.pop()
        if one.final and other.final:
            yield read
        for letter in one.arcs.keys() & other.arcs.keys():
            open_.append((one.arcs[letter], other.arcs[letter], read + letter))


def edits_at(state: State) -> list[tuple[str, str]]:
    """Pairs of endings of a state that differ by an edit of the first letter; a shorter ending comes first.

    A letter that is inserted beside equal ones counts as the last of them, so that no pair comes twice.
    """
    arcs, found = list(state.arcs.items()), []
    for i, (letter, after) in enumerate(arcs):
        found += [(rest, letter + rest) for rest in common_endings(state, after) if not rest.startswith(letter)]
        for other, after_other in arcs[i + 1:]:
            found += [(letter + rest, other + rest) for rest in common_endings(after, after_other)]
    return found


def pairs_one_edit_apart(words: list[str]) -> Iterator[tuple[str, str]]:
    """All pairs of the given words, distinct and ascending, with exactly one letter inserted, deleted or replaced."""
    edits: dict[int, list[tuple[str, str]]] = {}
    open_ = [(minimised_acceptor(words), "")]
    while open_:
        state, read = open_.pop()
        if state.endings < 2:
            continue  # one word alone has no partner
        if id(state) not in edits:
            edits[id(state)] = edits_at(state)
        for one, other in edits[id(state)]:
            yield read + one, read + other
        open_ += [(after, read + letter) for letter, after in state.arcs.items()]


@F.arrow_udf(T.ArrayType(T.StructType().add("a", T.StringType()).add("b", T.StringType())))
def _pairs_in_groups(groups: pa.Array, shortest: pa.Array) -> pa.Array:
    """Pairs in each group of words; those of two longer words belong to another group."""
    out = []
    for words, least in zip(groups, shortest.to_pylist()):
        pairs = pairs_one_edit_apart(sorted(words.as_py()))
        out.append([{"a": a, "b": b} for a, b in pairs if len(a) == least or len(b) == least])
    return pa.array(out, pa.list_(pa.struct([("a", pa.string()), ("b", pa.string())])))


def words_of(docs: DataFrame) -> DataFrame:
    """Each occurrence of a word in the whole texts, with the other columns of ``docs``: longest runs of letters, A-Z in lower case.

    Null and empty texts have no words.
    """
    others = [c for c in docs.columns if c not in ("text", "word")]
    runs = docs.select(*others, F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS})"), F.lit(1))).alias("word"))
    return runs.withColumn("word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct words that are one edit apart, each pair once.

    Two words of n letters, or of n and n + 1, share their first or their last
    n // 2 letters. So each word is dealt into groups by either half, once
    with the words as long or longer by one, once with those shorter by one.
    """
    n, half = F.length("word"), F.floor(F.col("shorter") / 2).cast("int")
    dealt = (words.select("word", F.explode(F.array(n, n - 1)).alias("shorter")).filter("shorter > 0")
             .select("shorter", F.explode(F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("letters")),
                                                  F.struct(F.lit(True).alias("back"), F.reverse("word").alias("letters")))).alias("w"))
             .select("shorter", "w.back", half.alias("half"), "w.letters")
             .select("shorter", "back", "half", F.expr("substring(letters, 1, half)").alias("start"),
                     F.expr("substring(letters, half + 1)").alias("rest")))
    # Words take little space but much work, so their number of partitions is not left to their size.
    by, parts = ["shorter", "back", "half", "start"], int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = dealt.repartition(parts, *by).groupBy(*by).agg(F.collect_list("rest").alias("rests")).filter(F.size("rests") > 1)
    pairs = groups.select("back", "half", "start", F.explode(_pairs_in_groups(F.col("rests"), F.col("shorter") - F.col("half"))).alias("p"))
    one, other = F.concat("start", "p.a"), F.concat("start", "p.b")
    read = pairs.select("back", "half", F.when(F.col("back"), F.reverse(one)).otherwise(one).alias("a"),
                        F.when(F.col("back"), F.reverse(other)).otherwise(other).alias("b"))
    # Words that share both halves are paired in the group of the first.
    return read.filter("not back or substring(a, 1, half) != substring(b, 1, half)").select("a", "b")


def _roots(forms: DataFrame, work: Workspace) -> DataFrame:
    """Follow each word's form to the last: word, root. Every step doubles how far the links reach."""
    links = forms
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = work.checkpoint(links.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if links.filter("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Relate rare spellings to the frequent words that they are one edit away from: word, form, root, n, n_near, form_n.

    ``words`` has one row per occurrence, in the column ``word``; nulls are
    ignored. Words are counted over all rows; those that are shorter or rarer
    than the limits are left out. A word's ``form`` is the most frequent word one
    edit away, the first in code-point order on a tie, if it occurs at least
    ``FORM_RATIO`` times as often; ``root`` follows the forms to the last.
    """
    work = Workspace(words.sparkSession)
    counted = work.checkpoint(words.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                              .filter(F.col("n") >= least_count))
    both = work.checkpoint(near_words(counted).select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
                           .select("p.*"))
    most = both.join(counted.select(F.col("word").alias("b"), "n"), "b").groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("minus_n"), "b")).alias("form"))
    found = work.checkpoint(counted.join(most, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("form.minus_n") >= FORM_RATIO * F.col("n"), F.col("form")).alias("form")))
    roots = _roots(found.filter("form is not null").select("word", F.col("form.b").alias("root")), work)
    return found.join(roots, "word", "left").select(
        "word", F.col("form.b").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", (-F.col("form.minus_n")).alias("form_n"))
