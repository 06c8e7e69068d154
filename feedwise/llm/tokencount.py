"""Token counts of texts under a byte-level pair-merging vocabulary, without making the tokens.

Texts are cut where no token can cross, and each distinct piece is counted once per task. The
new pieces of a batch are merged together: their symbols lie in one ragged array, and each
step applies to every sequence the pair that comes first in the vocabulary's order, wherever
it stands there. What is left when no pair fits any more is the number of tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedwise.llm.vocabulary import _BYTE_OF, PATTERN
from feedwise.llm.wordhash import text_slices

CACHED_PIECES = 400_000
STRETCH = 1 << 20
SLICE = 4 << 20
NEVER = np.iinfo(np.int32).max
# A space with white space on both sides: pieces must not be cut there.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
SAFE_CUT = re.compile(r"(?<=\S) ")
# Letters up to here are the same in every Unicode version that a tokenizer may know.
NEWER = re.compile("[^\0-ԯ]")


class PairMerges:
    """The merges of a vocabulary, applied to many byte strings at once."""

    def __init__(self, model: dict):
        ids = model["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in _BYTE_OF.items():
            self.byte_ids[byte] = ids[char]
        self.width = max(ids.values()) + 1
        key = np.array([ids[a] * self.width + ids[b] for a, b in pairs], np.int64)
        self.order = np.argsort(key)
        self.key = np.append(key[self.order], np.iinfo(np.int64).max)
        self.made = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.adjacent = np.zeros((256, 256), bool)
        for a, b in pairs:
            self.adjacent[_BYTE_OF[a[-1]], _BYTE_OF[b[0]]] = True

    def _ranks(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The place in the order of merges of each symbol's pair with the next one; ``last`` symbols have none."""
        key = symbols * self.width
        key[:-1] += symbols[1:]
        at = np.searchsorted(self.key, key)
        fits = (self.key[at] == key) & ~last
        return np.where(fits, self.order[np.minimum(at, len(self.order) - 1)], NEVER)

    def count(self, words: list[bytes]) -> np.ndarray:
        """The number of symbols left of each non-empty byte string."""
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.array([len(w) for w in words], np.int64)
        first = np.zeros(len(data), bool)
        first[np.cumsum(sizes) - sizes] = True
        # Bytes that no merge brings together split a sequence, so long ones need few steps.
        first[1:] |= ~self.adjacent[data[:-1], data[1:]]
        word, symbols = np.repeat(np.arange(len(words)), sizes), self.byte_ids[data]
        left = np.zeros(len(words), np.int64)
        while len(symbols):
            starts = np.flatnonzero(first)
            length = np.diff(np.append(starts, len(symbols)))
            last = np.append(first[1:], True)
            rank = self._ranks(symbols, last)
            least = np.minimum.reduceat(rank, starts)
            done = least == NEVER
            np.add.at(left, word[starts[done]], length[done])
            hit = (rank == np.repeat(least, length)) & (rank != NEVER)
            # In a run of equal symbols each second pair overlaps the one before it.
            place = np.arange(len(hit))
            begins = hit.copy()
            begins[1:] &= ~hit[:-1]
            hit &= (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0
            symbols[hit] = self.made[rank[hit]]
            keep = np.repeat(~done, length)
            keep[1:] &= ~hit[:-1]
            symbols, word, first = symbols[keep], word[keep], first[keep]
        return left


class TokenCounter:
    """Counts the tokens of texts; special strings inside a text are one token each."""

    def __init__(self, tokenizer_json: str):
        import regex
        from tokenizers import pre_tokenizers
        spec = json.loads(tokenizer_json)
        marks = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.marks = re.compile("|".join(map(re.escape, marks)) or "(?!)")
        self.merges = PairMerges(spec["model"])
        self.words = regex.compile(PATTERN).findall
        self.library = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._forget()

    def _forget(self) -> None:
        self.whole: dict[str, int] = {}
        self.spaced: dict[str, int] = {}
        self.merged: dict[str, int] = {}

    def _words(self, text: str) -> list[str]:
        """The stretches of a text that are merged each on its own."""
        if NEWER.search(text):
            return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]
        return self.words(text)

    def _learn(self, known: dict[str, int], pieces: set[str], lead: str) -> None:
        new = pieces - known.keys()
        # Letters only are one word, which saves splitting most pieces.
        single = [p for p in new if p.isalpha() and not NEWER.search(p)]
        others = list(new.difference(single))
        words = [self._words(lead + p) for p in others]
        unmerged = list({lead + p for p in single}.union(*words) - self.merged.keys())
        self.merged.update(zip(unmerged, self.merges.count([w.encode() for w in unmerged]).tolist()))
        count = self.merged.__getitem__
        known.update(zip(single, [count(lead + p) for p in single]))
        known.update(zip(others, [sum(map(count, own)) for own in words]))

    @staticmethod
    def _stretches(text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > STRETCH and (cut := SAFE_CUT.search(text, start + STRETCH)):
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def _pieces(self, text: str) -> tuple[list[str], list[str]]:
        """Pieces as they stand, and pieces that follow a space."""
        if INNER_SPACE.search(text):
            return self._words(text), []
        opening, *spaced = text.split(" ")
        return [opening], spaced

    def _add(self, out: list[int], group: list[tuple[int, str]]) -> None:
        if len(self.whole) + len(self.spaced) > CACHED_PIECES:
            self._forget()
        pieces = [self._pieces(s) for _, s in group]
        self._learn(self.whole, set(chain.from_iterable(p[0] for p in pieces)), "")
        self._learn(self.spaced, set(chain.from_iterable(p[1] for p in pieces)), " ")
        for (n, _), (whole, spaced) in zip(group, pieces):
            out[n] += sum(map(self.whole.__getitem__, whole)) + sum(map(self.spaced.__getitem__, spaced))

    def count(self, texts: list[str]) -> list[int]:
        out, group, size = [0] * len(texts), [], 0
        for n, text in enumerate(texts):
            parts = self.marks.split(text)
            out[n] = len(parts) - 1
            for stretch in chain.from_iterable(map(self._stretches, parts)):
                group.append((n, stretch))
                size += len(stretch)
                if size >= SLICE:
                    self._add(out, group)
                    group, size = [], 0
        self._add(out, group)
        return out


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens, over_limit) of every row of ``docs``.

    n_tokens is what the tokenizer file gives without added tokens; over_limit tells whether it exceeds
    ``limit``. A null or empty text has no tokens. Each row stands for itself, also where keys repeat or are null.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(spec)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1), SLICE):
                raw, ends = data.tobytes(), offsets.tolist()
                tokens = np.array(counter.count([raw[a:b].decode() for a, b in zip(ends[:-1], ends[1:])]), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(tokens)), pa.array(np.diff(offsets)), pa.array(tokens), pa.array(tokens > limit)],
                    [key, "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
