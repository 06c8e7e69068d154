"""Byte-level tokenizers from their vocabulary files.

The vocabulary of a tokenizer file is merged by rank, which gives that file's ids several
times faster than the tokenizers library. As every token stands for known bytes, token
offsets follow from the ids.
"""

from __future__ import annotations

import json

import numpy as np

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Byte-level vocabularies write a byte as the character of its number if that prints, else as one from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _PRINTED} | {
    chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in _PRINTED)}


class Vocabulary:
    """Encodes and decodes texts; ``special`` names the tokens that stand for themselves, ``sizes`` the bytes of each id."""

    def __init__(self, tokenizer_json: str):
        import tiktoken
        spec = json.loads(tokenizer_json)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(_BYTE_OF.__getitem__, token)): n for token, n in spec["model"]["vocab"].items()
                 if token not in self.special}
        self._coding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.plain = self._coding.encode_ordinary
        self.decode = self._coding.decode_bytes
        self.sizes = np.zeros(1 + max([*ranks.values(), *self.special.values()]), np.int64)
        for token, n in [*ranks.items(), *((t.encode(), n) for t, n in self.special.items())]:
            self.sizes[n] = len(token)

    def encode(self, text: str) -> list[int]:
        """The ids of a text in which special tokens count as such."""
        return self._coding.encode(text, allowed_special="all")

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """(first byte, end) of each token in the encoded text."""
        ends = np.cumsum(self.sizes[ids])
        return np.column_stack([ends - self.sizes[ids], ends])
