"""Language-model scores of texts: prediction by partial matching over bytes, and a word-count model.

The byte model is a trie of contexts of up to ``ORDER`` bytes with the counts of what
follows them. A byte is predicted by the longest known context; if it never followed
there, an escape is paid and the next shorter context predicts it, with the bytes that
the longer context knew left out. Counts are gathered by Spark over all training texts
and all are kept: each distinct gram of the texts to score is looked up once, in a task
that holds the part of the trie below the gram's last two context bytes. The answers for
the most frequent grams are sent to the scoring tasks; the rest meet theirs in a join.

The word model gives every word its smoothed share of all training tokens. Words that
make up a fixed fraction of the tokens are sent to the tasks; the rest meet their counts
in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedwise.llm.wordhash import Words, text_slices
from feedwise.session import checkpoint_dir

ORDER = 4
BITS = np.uint64(9)
END = 256
NODE_SHARE = 1 << 20
WORD_SHARE = 1 << 20
SENT_GRAMS = 1 << 20
END_WORD = 0
SLICE = 1 << 19


def grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Every byte of consecutive texts and one end per text, each with the ``ORDER`` symbols before it.

    A symbol takes ``BITS`` bits, the predicted one the lowest; a text starts after ends only.
    """
    count = len(offsets) - 1
    symbols = np.full(len(data) + ORDER * (count + 1), END, np.uint64)
    own = np.arange(len(data)) + ORDER * (1 + np.repeat(np.arange(count), np.diff(offsets)))
    symbols[own] = data
    out = symbols[ORDER:].copy()
    for k in range(1, ORDER + 1):
        out |= symbols[ORDER - k:len(symbols) - k] << (BITS * np.uint64(k))
    keep = np.ones(len(out), bool)
    ends = offsets[1:] + ORDER * np.arange(count)
    for k in range(1, ORDER):
        keep[ends[:-1] + k] = False
    return out[:int(ends[-1]) + 1][keep[:int(ends[-1]) + 1]] if count else out[:0]


def _suffix(values: np.ndarray, symbols: int) -> np.ndarray:
    return values & np.uint64((1 << int(BITS) * symbols) - 1)


@dataclass
class Level:
    """Kept nodes of one context length: sorted grams with counts, and sums by context."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    kept: np.ndarray
    distinct: np.ndarray
    escape: np.ndarray
    covered: np.ndarray


def _find(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, values), max(len(keys) - 1, 0))
    return at, (keys[at] == values) if len(keys) else np.zeros(len(values), bool)


class ByteModel:
    """The trie, from the kept nodes: for each context length, grams of one symbol more and their counts."""

    def __init__(self, nodes: list[tuple[np.ndarray, np.ndarray]], total: int):
        self.levels: list[Level] = []
        for k, (keys, counts) in enumerate(nodes):
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order].astype(float)
            contexts, first = np.unique(keys >> BITS, return_index=True)
            kept = np.add.reduceat(counts, first) if len(first) else np.zeros(0)
            distinct = np.diff(np.append(first, len(keys))).astype(float)
            if k == 0:
                seen, covered = np.full(len(contexts), float(total)), np.zeros(len(contexts))
            else:
                below = self.levels[k - 1]
                at, known = _find(below.grams, contexts)
                seen = np.where(known, below.counts[at], kept)
                at, _ = _find(below.grams, _suffix(keys, k))
                covered = np.add.reduceat(below.counts[at], first) if len(first) else np.zeros(0)
            self.levels.append(Level(keys, counts, contexts, kept, distinct,
                                     np.maximum(seen - kept, 0) + distinct, covered))

    def log10(self, values: np.ndarray) -> np.ndarray:
        """log10 of the probability of each gram's last symbol after its context."""
        out, open_ones = np.zeros(len(values)), np.arange(len(values))
        covered, excluded = np.zeros(len(values)), np.zeros(len(values))
        for k in range(len(self.levels) - 1, -1, -1):
            level, gram = self.levels[k], _suffix(values[open_ones], k + 1)
            at, known = _find(level.contexts, gram >> BITS)
            if not known.any():
                continue
            node, found = _find(level.grams, gram)
            escape = np.maximum(level.escape[at] - excluded[open_ones], 1)
            mass = np.maximum(level.kept[at] - covered[open_ones], 0) + escape
            share = np.where(found, level.counts[node], escape) / mass
            out[open_ones] += np.where(known, np.log10(share), 0)
            covered[open_ones] = np.where(known, level.covered[at], covered[open_ones])
            excluded[open_ones] = np.where(known, level.distinct[at], excluded[open_ones])
            open_ones = open_ones[~(known & found)]
        out[open_ones] -= np.log10(END + 1 - excluded[open_ones])
        return out


class Answers:
    """log10 of the probabilities of known grams; NaN for others."""

    def __init__(self, grams: np.ndarray, logs: np.ndarray):
        order = np.argsort(grams)
        self.grams, self.logs = grams[order], np.append(logs[order], np.nan)

    def log10(self, values: np.ndarray) -> np.ndarray:
        at, known = _find(self.grams, values)
        return self.logs[np.where(known, at, -1)]


class Remembered:
    """``log10`` of a model with a table of earlier answers; grams that share a slot displace each other."""

    def __init__(self, model: ByteModel | Answers, bits: int = 20):
        self.model, self.shift = model, np.uint64(64 - bits)
        self.keys, self.values = np.full(1 << bits, ~np.uint64(0)), np.zeros(1 << bits)

    def log10(self, values: np.ndarray) -> np.ndarray:
        slot = (values * np.uint64(0x9E3779B97F4A7C15)) >> self.shift
        out = self.values[slot]
        new = np.flatnonzero(self.keys[slot] != values)
        if len(new):
            unique, first, back = np.unique(values[new], return_index=True, return_inverse=True)
            found = self.model.log10(unique)
            out[new] = found[back]
            at = slot[new[first]]
            self.keys[at], self.values[at] = unique, found
        return out


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Counts by key of several (keys, counts)."""
    keys, counts = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _counted(docs: DataFrame, text: str, keys_of) -> DataFrame:
    """(key, n): how often each key occurs in all texts; ``keys_of`` gives the keys of a slice of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        empty = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                held.append(np.unique(keys_of(data, offsets), return_counts=True))
                size += len(held[-1][0])
                if size > 1 << 21:
                    held = [_merged(held)]
                    size = len(held[0][0])
                    if size > 1 << 20:
                        yield _rows(*held[0])
                        held, size = [], 0
        yield _rows(*_merged([empty, *held]))

    return docs.select(text).mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))], ["key", "n"])


def train_bytes(docs: DataFrame, text: str = "text", node_share: int = NODE_SHARE) -> ByteModel:
    """A model that one process can hold: only nodes seen at least once in ``node_share`` symbols are kept."""
    counts = _counted(docs, text, grams).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    levels = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col("key").bitwiseAND((1 << int(BITS) * (k + 1)) - 1)
                                          .alias("gram")) for k in range(ORDER + 1)])).alias("level")
    kept = (counts.select("n", levels).groupBy("level.k", "level.gram").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= total / node_share).toArrow())
    k, gram, n = (kept.column(c).to_numpy() for c in ("k", "gram", "n"))
    return ByteModel([(gram[k == j].astype(np.uint64), n[k == j]) for j in range(ORDER + 1)], total)


def gram_scores(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """(gram, n, log): each distinct gram of ``docs``, how often it occurs, and log10 of its probability.

    The model holds every gram of ``training``. Contexts of two and more symbols are dealt to tasks by
    their last two symbols; the shorter ones, 257 at most, are sent to all tasks.
    """
    trained = _counted(training, text, grams).checkpoint()
    total = trained.agg(F.sum("n")).first()[0] or 0
    short = []
    for k in (0, 1):
        gram = F.col("key").bitwiseAND((1 << int(BITS) * (k + 1)) - 1)
        table = trained.groupBy(gram.alias("gram")).agg(F.sum("n").alias("n")).toArrow()
        short.append((table.column("gram").to_numpy().astype(np.uint64), table.column("n").to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[b.column(c).to_numpy(zero_copy_only=False) for c in ("key", "n", "known")] for b in batches]
        if not held:
            return
        key, n, known = map(np.concatenate, zip(*held))
        key, known = key.astype(np.uint64), known.astype(bool)
        longer = [_merged([(_suffix(key[known], k + 1), n[known])]) for k in range(2, ORDER + 1)]
        model = ByteModel([*short, *longer], total)
        key, n = key[~known], n[~known]
        for first in range(0, len(key), SLICE):
            part = key[first:first + SLICE]
            yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), pa.array(n[first:first + SLICE]),
                                              pa.array(model.log10(part))], ["gram", "n", "log"])

    both = trained.withColumn("known", F.lit(True)).unionByName(_counted(docs, text, grams).withColumn("known", F.lit(False)))
    dealt = both.repartition(F.shiftright("key", int(BITS)).bitwiseAND((1 << 2 * int(BITS)) - 1))
    return dealt.mapInArrow(run, "gram bigint, n bigint, log double")


def _most_frequent(answers: DataFrame, most: int) -> int:
    """The smallest power of two so that at most ``most`` rows have a greater or equal n."""
    sizes = {r["size"]: r["count"] for r in answers.groupBy(F.length(F.bin("n")).alias("size")).count().collect()}
    least = max(sizes, default=0) + 1
    while least > 1 and sum(c for s, c in sizes.items() if s >= least - 1) <= most:
        least -= 1
    return 1 << least - 1


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all texts of ``docs`` by models learned from the texts of ``training``.

    Returns key, n_tokens (words and one end), n_known, train_tokens, base_score (word model)
    and score (byte model), both log10 of the text's probability. A null text is empty. Rows that
    repeat a key are scored each on its own.
    """
    checkpoint_dir(docs.sparkSession)
    answers = gram_scores(docs, training, text).checkpoint()
    often = F.col("n") >= _most_frequent(answers, SENT_GRAMS)
    sent = answers.where(often).select("gram", "log").toArrow()
    model = Answers(sent.column("gram").to_numpy().astype(np.uint64), sent.column("log").to_numpy())

    def words_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        own = Words(data, offsets).hashes(lower=True)
        return np.concatenate([own, np.full(len(offsets) - 1, END_WORD, np.uint64)])

    counts = _counted(training, text, words_of).checkpoint()
    tokens, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    common = counts.where(F.col("n") >= max(1, tokens / WORD_SHARE)).toArrow()
    frequent = common.column("key").to_numpy().view(np.uint64)
    order = np.argsort(frequent)
    frequent, seen = frequent[order], common.column("n").to_numpy()[order]
    logs = np.log10(seen + 0.5)
    names = ["row", "word", "gram", "times", key, "n_tokens", "n_known", "base", "score"]

    def looked_up(batch: pa.RecordBatch, rows: pa.Array, keys: np.ndarray, gram: bool) -> pa.RecordBatch:
        """A row for each word or gram that is not at hand and meets its count or answer in the join."""
        columns = [rows, pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), gram)), pa.array(np.ones(len(keys), np.int64))]
        columns += [pa.nulls(len(keys), t) for t in (batch.column(1).type, pa.int64(), pa.int64(), pa.float64(), pa.float64())]
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_grams = Remembered(model)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(2), SLICE):
                size = len(offsets) - 1
                own = grams(data, offsets)
                logs_of = known_grams.log10(own)
                score = np.add.reduceat(np.nan_to_num(logs_of), offsets[:-1] + np.arange(size))
                open_ones = np.flatnonzero(np.isnan(logs_of))
                if len(open_ones):
                    in_text = np.searchsorted(offsets[1:] + np.arange(size), open_ones)
                    yield looked_up(batch, batch.column(0).slice(first, size).take(pa.array(in_text)), own[open_ones], True)
                words = Words(data, offsets)
                text_of = np.repeat(np.arange(size), np.diff(words.bounds))
                hashes = words.hashes(lower=True)
                at, known = _find(frequent, hashes)
                _, ended = _find(frequent, np.full(1, END_WORD, np.uint64))
                end = logs[np.searchsorted(frequent, END_WORD)] if ended[0] else None
                base = np.bincount(text_of[known], logs[at[known]], size).astype(float) + (end or 0)
                n_known = np.bincount(text_of[known], minlength=size) + (end is not None)
                rows = batch.column(0).slice(first, size)
                spread = _spread(rows.to_numpy())
                nothing = np.zeros(size, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array(spread), pa.array(nothing == 1), pa.array(nothing), batch.column(1).slice(first, size),
                     *map(pa.array, (np.diff(words.bounds) + 1, n_known, base, score))], names)
                rare = hashes[~known], text_of[~known]
                if end is None:
                    rare = np.append(rare[0], np.full(size, END_WORD, np.uint64)), np.append(rare[1], np.arange(size))
                if len(rare[0]):
                    yield looked_up(batch, rows.take(pa.array(rare[1])), rare[0], False)

    kind = docs.schema[key].dataType.simpleString()
    parts = docs.select(F.monotonically_increasing_id().alias("row"), key, text).mapInArrow(
        run, f"row bigint, word bigint, gram boolean, times bigint, `{key}` {kind}, n_tokens bigint, n_known bigint, base double, score double")
    n = F.coalesce(F.col("n"), F.lit(0))
    known = counts.select(F.col("key").alias("word"), F.lit(False).alias("gram"), "n", F.lit(None).cast("double").alias("log"))
    rest = answers.where(~often).select(F.col("gram").alias("word"), F.lit(True).alias("gram"), F.lit(0).cast("bigint").alias("n"), "log")
    joined = parts.join(known.unionByName(rest), ["word", "gram"], "left")
    summed = joined.groupBy("row").agg(
        F.max(key).alias(key), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.sum(F.when(n > 0, F.col("times")).otherwise(0))).alias("n_known"),
        (F.max("base") + F.sum(F.when(F.col("gram"), 0).otherwise(F.col("times") * F.log10(n + 0.5)))).alias("base_score"),
        (F.max("score") + F.sum(F.coalesce("log", F.lit(0)))).alias("score"))
    each = float(np.log10(tokens + 0.5 * (distinct + 1)))
    return summed.select(key, "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"),
                         (F.col("base_score") - F.col("n_tokens") * each).alias("base_score"), "score")


def _spread(rows: np.ndarray) -> np.ndarray:
    """Keys that meet no word, so that the rows of whole texts spread over all tasks of the join."""
    return (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)).view(np.int64)
