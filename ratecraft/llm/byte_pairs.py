"""Byte-level BPE: encode texts to token ids and decode them back.

An encoder splits a text into pre-tokens and looks each one up in two tiers.
A minimal perfect hash over the vocabulary resolves pre-tokens that are one
token; the others are merged from their bytes with a heap of mergeable pairs
over a linked list, so that a very long pre-token costs n log n steps.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

#: Unicode white space, as in the split pattern's \s.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space with the word after it. Pre-tokens never span two stretches, and a stretch splits alike in any text.
find_stretches = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall
leading_space = re.compile(f"[{_SPACE}]*").match
find_pieces = regex.compile(SPLIT_PATTERN).findall

ID_BITS = 20
_ID_MASK = (1 << ID_BITS) - 1
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
#: Stretches and pre-tokens that a worker remembers before it starts anew.
MEMO_ENTRIES = 300_000
MEMO_PIECES = 600_000


def int_bytes(values: list[int]) -> bytes:
    """Values as little-endian int32 bytes."""
    return struct.pack(f"<{len(values)}i", *values)


class MinimalPerfectHash:
    """Maps n distinct byte strings to the slots 0..n-1, by hashing and displacing.

    Keys are dealt into small buckets; each bucket, largest first, gets the
    first displacement that sends all its keys to free slots. A bucket of one
    key stores its slot outright, as a negative displacement.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        self.n_buckets = self.n // 4 + 1
        buckets: list[list[int]] = [[] for _ in range(self.n_buckets)]
        for key in keys:
            h = xxhash.xxh3_64_intdigest(key)
            buckets[h % self.n_buckets].append(h)
        self.displacements = [0] * self.n_buckets
        taken = bytearray(self.n)
        order = sorted(range(self.n_buckets), key=lambda b: -len(buckets[b]))
        free = None
        for b in order:
            hashes = buckets[b]
            if len(hashes) > 1:
                d, slots = 0, set()
                while len(slots) < len(hashes):
                    d += 1
                    slots.clear()
                    for h in hashes:
                        slot = self._slot(h, d)
                        if taken[slot] or slot in slots:
                            break
                        slots.add(slot)
                for slot in slots:
                    taken[slot] = 1
                self.displacements[b] = d
            elif hashes:
                free = free or iter([s for s in range(self.n) if not taken[s]])
                self.displacements[b] = -next(free) - 1

    def _slot(self, h: int, d: int) -> int:
        return (((h >> 20) ^ (d * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF) % self.n

    def slot(self, key: bytes) -> int:
        """The slot of a known key; any slot for another string."""
        h = xxhash.xxh3_64_intdigest(key)
        d = self.displacements[h % self.n_buckets]
        return -d - 1 if d < 0 else self._slot(h, d)


class PairMerger:
    """Merges the bytes of a pre-token, always the pair of lowest priority first, leftmost on a tie."""

    def __init__(self, byte_ids: list[int], pairs: dict[int, int]):
        self.byte_ids = byte_ids
        self.pairs = pairs

    @staticmethod
    def pair(left: int, right: int) -> int:
        return left << ID_BITS | right

    @staticmethod
    def merge(priority: int, token: int) -> int:
        return priority << ID_BITS | token

    @staticmethod
    def priority(merged: int) -> int:
        return merged >> ID_BITS

    def encode(self, piece: bytes) -> list[int]:
        find, n = self.pairs.get, len(piece)
        ids = [*map(self.byte_ids.__getitem__, piece)]
        found = [find(left << ID_BITS | right) for left, right in zip(ids, ids[1:])]  # merge of each token with the next
        heap = [merged << _POSITION_BITS | i for i, merged in enumerate(found) if merged is not None]
        if not heap:
            return ids
        found.append(None)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heapify(heap)
        while heap:
            top = heappop(heap)
            i = top & _POSITION_MASK
            merged = found[i]
            if merged is None or merged != top >> _POSITION_BITS:
                continue  # one of the two has merged with another neighbour
            j = after[i]
            k = after[i] = after[j]
            token = ids[i] = merged & _ID_MASK
            ids[j] = found[j] = found[i] = None
            if k < n:
                before[k] = i
                if (merged := find(token << ID_BITS | ids[k])) is not None:
                    found[i] = merged
                    heappush(heap, merged << _POSITION_BITS | i)
            h = before[i]
            if h >= 0:
                found[h] = merged = find(ids[h] << ID_BITS | token)
                if merged is not None:
                    heappush(heap, merged << _POSITION_BITS | h)
        return [t for t in ids if t is not None]


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by id, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    return [token for _, token in ranked]


class Encoder:
    """Token ids of whole texts, as little-endian int32 bytes; made in each worker from the token list."""

    def __init__(self, tokens: list[bytes]):
        ids = {token: i for i, token in enumerate(tokens)}
        pairs = {}
        for token, i in ids.items():
            for cut in range(1, len(token)):
                left, right = ids.get(token[:cut]), ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[PairMerger.pair(left, right)] = PairMerger.merge(i, i)
        self.merger = PairMerger([ids[bytes([b])] for b in range(256)], pairs)
        self.hash = MinimalPerfectHash(tokens)
        self.slots: list[tuple[bytes, int]] = [(b"", 0)] * len(tokens)
        for token, i in ids.items():
            self.slots[self.hash.slot(token)] = token, i
        self.memo: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: bytes) -> list[int]:
        token, i = self.slots[self.hash.slot(piece)]
        return [i] if token == piece else self.merger.encode(piece)

    def _stretch(self, stretch: str) -> bytes:
        out = []
        for piece in find_pieces(stretch):
            found = self.pieces.get(piece)
            if found is None:
                found = int_bytes(self._piece(piece.encode()))
                if len(piece) < 100:
                    self.pieces[piece] = found
            out.append(found)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        memo = self.memo
        if len(memo) > MEMO_ENTRIES:
            memo.clear()
        if len(self.pieces) > MEMO_PIECES:
            self.pieces.clear()
        out = []
        for stretch in find_stretches(text):
            found = memo.get(stretch)
            if found is None:
                found = self._stretch(stretch)
                if len(stretch) < 100:
                    memo[stretch] = found
            out.append(found)
        return b"".join(out)


_encoders: dict[str, Encoder] = {}


def int_lists(parts: list[bytes]) -> pa.Array:
    """An Arrow array of int32 lists from the bytes of each list."""
    ends = np.cumsum([0, *map(len, parts)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def encode_text(text: Column, tokens: list[bytes]) -> Column:
    """Token ids of each whole text under the given vocabulary, without special tokens.

    A null or empty text has no tokens. The result equals what the ranks give
    when every match of the split pattern is encoded by itself.
    """
    key = xxhash.xxh3_64_hexdigest(b"\n".join(tokens))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        if key not in _encoders:
            _encoders[key] = Encoder(tokens)
        return int_lists([_encoders[key].encode(t.as_py() or "") for t in texts])

    return encode(text)


def decode_tokens(token_ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that a list of token ids stands for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        find = tokens.__getitem__
        # One document at a time: as Python numbers, the ids of a whole batch would take hundreds of megabytes.
        texts = (b"".join(map(find, ids.values.drop_null().to_numpy().tolist())) if ids.is_valid else b"" for ids in lists)
        return pa.array(texts, pa.binary(), size=len(lists))

    return decode(token_ids)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in the given folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
