"""Language identification with a sparse linear model on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams. A multinomial logistic
regression is trained on them with follow-the-regularised-leader steps under an
elastic-net penalty, and a temperature fitted on labelled texts that took no
part in training turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

UNKNOWN = "und"
BITS = 14
SIZES = (1, 2, 3)
PIECE_CHARS = 1 << 20


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed character n-gram occurs in the lower-cased text, words padded by one blank."""
    counts = np.zeros(1 << BITS)
    words = " " + " ".join(text.lower().split()) + " "
    reach = max(SIZES) - 1
    for start in range(0, len(words), PIECE_CHARS):
        piece = words[start:start + PIECE_CHARS + reach]
        chars = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        value, own = np.zeros(len(chars), np.uint32), min(PIECE_CHARS, len(words) - start)
        for n in range(1, reach + 2):
            value = (value[:len(chars) - n + 1] + chars[n - 1:]) * np.uint32(0x9E3779B1) + np.uint32(n)
            if n in SIZES:
                counts += np.bincount((value[:own] ^ (value[:own] >> 15)) >> np.uint32(32 - BITS),
                                      minlength=1 << BITS)
    return counts


def features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indices and values of the text's TF-IDF vector, of length one."""
    counts = ngram_counts(text)
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * idf[at]
    return at, values / (np.sqrt(np.dot(values, values)) or 1.0)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        at, values = features(text, self.idf)
        return values @ self.weights[at]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; ``und`` and 0 without letters or a trained language."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = softmax(self.logits(text)[None] / self.temperature)[0]
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, size: int,
             alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.5, passes: int = 3,
             seed: int = 7) -> np.ndarray:
    """Weights (size, classes) of the follow-the-regularised-leader steps over all rows, ``passes`` times."""
    z, n = np.zeros((size, classes)), np.zeros((size, classes))

    def weights(at):
        raw = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) > l1, raw, 0.0)

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            at, values = rows[k]
            w = weights(at)
            error = softmax((values @ w)[None])[0]
            error[labels[k]] -= 1
            step = values[:, None] * error
            grown = np.sqrt(n[at] + step * step)
            z[at] += step - (grown - np.sqrt(n[at])) / alpha * w
            n[at] += step * step
    return weights(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back labels are most likely, from 1/64 to 16."""
    if not len(labels):
        return 1.0
    grid = 2.0 ** (np.arange(-24, 17) / 4)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
          per_language: int = 800) -> LanguageModel:
    """Fit a model on labelled texts.

    Document frequencies count every labelled text. The regression is fitted on at most
    ``per_language`` texts of each language, the ones with the smallest hash of their key.
    Rows without text or label are left out; without any, the model knows no language.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(key, text, label)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for value in batch.column(0).to_pylist():
                seen += ngram_counts(value) > 0
                total += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, 1 << BITS), pa.int64()),
                                          pa.array(np.concatenate([[total], seen]))], ["gram", "n"])

    counted = (labelled.select(text).mapInArrow(frequencies, "gram bigint, n bigint")
               .groupBy("gram").agg(F.sum("n").alias("n")).collect())
    frequency = np.zeros((1 << BITS) + 1)
    for row in counted:
        frequency[row["gram"] + 1] = row["n"]
    idf = np.log((1 + frequency[0]) / (1 + frequency[1:])) + 1

    by_hash = Window.partitionBy(label).orderBy(F.xxhash64(key), key)
    chosen = (labelled.select(key, label).withColumn("_n", F.row_number().over(by_hash))
              .where(F.col("_n") <= per_language).select(key, "_n").groupBy(key).agg(F.min("_n").alias("_n")))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(value, idf) for value in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([r[0] for r in rows], pa.list_(pa.int64())),
                 pa.array([r[1] for r in rows], pa.list_(pa.float64()))], ["place", "label", "at", "value"])

    sample = (labelled.join(F.broadcast(chosen), key).select("_n", F.col(label).alias("label"), text)
              .mapInArrow(vectors, "place int, label string, at array<bigint>, value array<double>")
              .orderBy("label", "place").toArrow())
    names = sample.column("label").to_pylist()
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], idf, np.zeros((1 << BITS, 0)))
    labels = np.array([languages.index(x) for x in names])
    rows = [(a.values.to_numpy(), v.values.to_numpy()) for a, v in zip(sample.column("at"), sample.column("value"))]
    held = np.array(sample.column("place").to_pylist()) % 5 == 0
    weights = fit_ftrl([r for r, h in zip(rows, held) if not h], labels[~held], len(languages), 1 << BITS)
    logits = np.array([v @ weights[a] for (a, v), h in zip(rows, held) if h]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(logits, labels[held]))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score: the language of each whole text and its probability."""
    fields = [f for f in docs.schema if f.name not in ("lang_pred", "score")]
    at = [f.name for f in fields].index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(value) for value in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return docs.select(*[f"`{f.name}`" for f in fields]).mapInArrow(run, schema + ", lang_pred string, score double")


def fold(key: Column, folds: int) -> Column:
    """A fixed fold of each key, from 0 to ``folds - 1``."""
    return F.pmod(F.crc32(F.encode(key.cast("string"), "utf-8")), F.lit(folds))
