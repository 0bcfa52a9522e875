"""Token counts of every prefix of a text, so that cuts and budgets need no further encoding.

The counts come from a dynamic programme over the prefixes of each pre-token.
The last token of a prefix's encoding is the one that may follow the last
token of the prefix before it; its count is one more than that prefix's.
"""

from __future__ import annotations

import json
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ratecraft.llm.byte_pairs import (ID_BITS, MEMO_ENTRIES, MEMO_PIECES, PairMerger, find_pieces, find_stretches, int_bytes,
                                       int_lists, leading_space)

MODEL_FILE = "byte_bpe_50k.json"
_CONTRACTIONS = ("'re", "'ve", "'ll")


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class PrefixCounter:
    """Counts tokens at every prefix, under a byte-level BPE model with its merges and special strings."""

    def __init__(self, model: dict):
        letters = byte_letters()
        vocabulary = model["model"]["vocab"]
        self.tokens = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        self.bytes = {i: token for token, i in self.tokens.items()}
        self.endings = ahocorasick.Automaton()  # lists the tokens that end at each byte, longest first
        for token, i in self.tokens.items():
            self.endings.add_word(token.decode("latin-1"), (i, len(token)))
        self.endings.make_automaton()
        pairs, self.split = {}, {}
        for priority, merge in enumerate(model["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            left, right, token = vocabulary[left], vocabulary[right], vocabulary[left + right]
            pairs[PairMerger.pair(left, right)] = PairMerger.merge(priority, token)
            self.split.setdefault(token, (priority, left, right))
        self.merger = PairMerger([self.tokens[bytes([b])] for b in range(256)], pairs)
        self.special = [t["content"] for t in model["added_tokens"]]
        self.whole: dict[int, bool] = {}
        self.follows: dict[int, bool] = {}
        self.pieces: dict[str, list[int]] = {}
        self.memo: dict[str, bytes] = {}

    def _is_whole(self, token: int) -> bool:
        """Whether a token's own bytes are encoded as that token."""
        if token not in self.whole:
            self.whole[token] = self.merger.encode(self.bytes[token]) == [token]
        return self.whole[token]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are how their joined bytes are encoded.

        While the bytes merge, the left token ends in ever larger parts, and
        the right one begins with such. The tokens stay apart if no two parts
        that meet at the border merge before one of them joins its own side.
        """
        split, find, never = self.split.get, self.merger.pairs.get, 1 << 40
        left_joins = right_joins = never
        while True:
            merged = find(PairMerger.pair(left, right))
            if merged is not None and (merged := PairMerger.priority(merged)) < left_joins and merged <= right_joins:
                return False
            a, b = split(left), split(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[0] > b[0]:  # undo the later of the two merges
                left_joins, left = a[0], a[2]
            else:
                right_joins, right = b[0], b[1]

    def _piece(self, piece: str) -> list[int]:
        """Tokens in the first 1, 2, ... characters of one pre-token."""
        known = self.pieces.get(piece)
        if known is not None:
            return known
        data = piece if piece.isascii() else piece.encode().decode("latin-1")  # a letter for each byte
        follows, last, counts = self.follows, [-1], [0]
        for end, (token, length) in self.endings.iter(data):
            if end + 1 < len(last):
                continue  # a longer token fits here
            start = end + 1 - length
            if start == 0:
                fits = self._is_whole(token)
            else:
                pair = last[start] << ID_BITS | token
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self._may_follow(last[start], token)
            if fits:
                last.append(token)
                counts.append(counts[start] + 1)
        if len(data) > len(piece):
            counts = [counts[e] for e in accumulate((len(c.encode()) for c in piece), initial=0)]
        del counts[0]
        if len(piece) < 100:
            self.pieces[piece] = counts
        return counts

    def stretch(self, stretch: str) -> list[int]:
        """Tokens in the first 1, 2, ... characters of white space and the word after it.

        A cut text may split otherwise than the whole: white space at its end
        stays in one piece, and a cut contraction leaves its apostrophe alone.
        """
        pieces = find_pieces(stretch)
        if len(pieces) == 1 and stretch not in _CONTRACTIONS:
            return self._piece(stretch)
        space = leading_space(stretch).end()
        out = list(self._piece(stretch[:space])) if space else []
        done, at = 0, 0
        for piece in pieces:
            counts = self._piece(piece)
            if piece in _CONTRACTIONS:
                counts = [counts[0], 2, counts[2]]
            out += [done + c for c in counts[max(0, len(out) - at):]]
            done, at = done + counts[-1], at + len(piece)
        return out

    def _steps(self, stretch: str) -> bytes:
        counts = self.stretch(stretch)
        steps = int_bytes([b - a for a, b in zip([0, *counts], counts)])
        if len(stretch) < 100:
            self.memo[stretch] = steps
        return steps

    def count(self, text: str) -> bytes:
        """Tokens in the first 0, 1, 2, ... characters of a text, as int32 bytes."""
        for remembered in (self.memo, self.pieces, self.follows):
            if len(remembered) > (MEMO_ENTRIES if remembered is self.memo else MEMO_PIECES):
                remembered.clear()
        out, known = [b"\0\0\0\0"], self.memo.get
        while text:
            at, special = min(((i, s) for s in self.special if s and (i := text.find(s)) >= 0), default=(len(text), ""))
            stretches = find_stretches(text[:at])
            out += [known(s) or self._steps(s) for s in stretches]
            if special:
                before = stretches[-1] if stretches else ""
                counts = self.stretch(before + special)  # as long as the special string is not whole, it is ordinary text
                whole = self.stretch(before)[-1] if before else 0
                counts = [whole, *counts[len(before):-1], whole + 1]
                out.append(int_bytes([b - a for a, b in zip(counts, counts[1:])]))
            text = text[at + len(special):]
        return np.frombuffer(b"".join(out), "<i4").cumsum(dtype="<i4").tobytes()


_counters: dict[str, PrefixCounter] = {}


def prefix_token_counts(text: Column, model_json: str) -> Column:
    """For each text an array whose element k + 1 is the number of tokens in its first k characters.

    The last element counts the whole text; a null or empty text has the one
    element 0. Special strings inside a text count as one token each, and no
    begin, end or padding tokens are added.
    """

    @F.arrow_udf("array<int>")
    def count(texts: pa.Array) -> pa.Array:
        if model_json not in _counters:
            _counters[model_json] = PrefixCounter(json.loads(model_json))
        return int_lists([_counters[model_json].count(t or "") for t in texts.to_pylist()])

    return count(text)


def tokens_in(counts: Column) -> Column:
    """Number of tokens in the whole text."""
    return F.element_at(counts, -1)


def tokens_before(counts: Column, n_chars: Column) -> Column:
    """Number of tokens in the first ``n_chars`` characters, or in all where the text is shorter."""
    return F.element_at(counts, F.least(n_chars + 1, F.size(counts)).cast("int"))


def longest_prefix_within(counts: Column, budget: int) -> Column:
    """Most characters that a cut text may have so that it takes no more than ``budget`` tokens."""
    fits = F.transform(counts, lambda c, i: F.when(c <= budget, i))
    return F.coalesce(F.array_max(fits), F.lit(0))
