"""Encode with a byte-level BPE model from its JSON file, with the speed of a compiled encoder."""

from __future__ import annotations

import json

import numpy as np
import tiktoken
import tokenizers

from ratecraft.llm.byte_pairs import SPLIT_PATTERN
from ratecraft.llm.token_counts import byte_letters


class ByteLevelEncoder:
    """Ids of whole texts, without begin, end or padding tokens.

    Special strings in a text are one token each, or with ``plain`` ordinary
    text. The merges of the model must be listed in the order of their ids.
    """

    def __init__(self, model_json: str, plain: bool = False):
        model, letters = json.loads(model_json), byte_letters()
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        vocabulary = {token: i for token, i in model["model"]["vocab"].items() if token not in special}
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["model"]["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:])):
            raise ValueError("the merges are not in the order of their ids")
        self._ranks = ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        self._encoding = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._special = set() if plain else "all"
        self._model_json, self._plain = model_json, plain

    def ids(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, allowed_special=self._special, disallowed_special=())
        except ValueError:  # the split pattern gives up on hundreds of thousands of white-space characters in a row
            slow = tokenizers.Tokenizer.from_str(self._model_json)
            slow.encode_special_tokens = self._plain
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)

    def all_bytes(self) -> list[bytes]:
        """The bytes of each id, which special tokens and free ids lack."""
        found = {i: token for token, i in self._ranks.items()}
        return [found.get(i, b"") for i in range(max(found) + 1)]
