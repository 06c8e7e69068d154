"""Secrets in texts: fixed rules, and a character network for strings that resemble what the rules find.

Every long run of key-like characters is a candidate. A small convolutional
network reads its characters and those around it. It is trained on all distinct
candidates, labelled by the rules: tasks improve copies of it on their own shares,
and after each pass the copies are averaged. Its scores are calibrated on labels
it has not seen, and the threshold is the lowest that adds no false alarm to the
strictest one which still keeps a given share of the known secrets.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedwise.session import checkpoint_dir

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
CANDIDATE = re.compile("[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "model")
SPANS = "array<struct<kind:string,start:int,end:int>>"
BEFORE, AFTER, PIECE, WIDTH, CLASSES = 24, 8, 256, 5, 193
# A task trains on about this many candidates, or fewer if they are long.
SHARE_ROWS, SHARE_CHARS, STEP_ROWS = 20_000, 1 << 24, 64


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the fixed rules find, by start and then kind as listed."""
    found = []
    if any(w in text.lower() for w in ASSIGN_WORDS):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, bool, bool]]:
    """(start, end, whether a rule span overlaps it, whether rule spans cover it whole) of every candidate."""
    runs: list[list[int]] = []
    for start, end, _ in known:
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    out = []
    for m in CANDIDATE.finditer(text):
        before = bisect_right(runs, m.end() - 1, key=lambda run: run[0])
        start, end = runs[before - 1] if before else (0, 0)
        out.append((m.start(), m.end(), end > m.start(), start <= m.start() and end >= m.end()))
    return out


def coded(text: str, start: int, end: int) -> np.ndarray:
    """Character classes of a candidate and its surroundings; those inside the candidate count apart."""
    first = max(0, start - BEFORE)
    around = text[first:end + AFTER]
    chars = np.minimum(np.frombuffer(around.encode("utf-32-le", "surrogatepass"), np.uint32), 127).astype(np.int64)
    chars = np.maximum(chars - 31, 0) % 96
    chars[start - first:end - first] += 96
    return chars + 1


def _adam(w: np.ndarray, g: np.ndarray, state: list[np.ndarray], t: int, rate: float) -> None:
    state[0] += 0.1 * (g - state[0])
    state[1] += 0.01 * (g * g - state[1])
    w -= rate * (state[0] / (1 - 0.9 ** t)) / (np.sqrt(state[1] / (1 - 0.99 ** t)) + 1e-8)


@dataclass
class SecretModel:
    """Filters over character classes, the greatest response of each, and a logistic output."""

    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 2.0

    def responses(self, chars: np.ndarray) -> np.ndarray:
        """Filter responses (rows, positions, filters) of rows of equal length."""
        size = chars.shape[1] - WIDTH + 1
        return np.maximum(sum(self.filters[j][chars[:, j:j + size]] for j in range(WIDTH)) + self.bias, 0)

    def pooled(self, coded_rows: list[np.ndarray]) -> np.ndarray:
        """The greatest response of each filter over each whole candidate."""
        out = np.zeros((len(coded_rows), len(self.bias)))
        for rows, chars in pieces(coded_rows):
            np.maximum.at(out, rows, self.responses(chars).max(axis=1))
        return out

    def peaks(self, coded_rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The greatest responses as in ``pooled``, and the characters (rows, filters, WIDTH) that gave them."""
        top = np.zeros((len(coded_rows), len(self.bias)))
        seen = np.zeros((*top.shape, WIDTH), np.int64)
        for rows, chars in pieces(coded_rows):
            responses = self.responses(chars)
            best = responses.argmax(axis=1)
            values = np.take_along_axis(responses, best[:, None], 1)[:, 0]
            for n, value, at, own in zip(rows, values, best, chars):
                higher = value > top[n]
                top[n, higher] = value[higher]
                seen[n, higher] = own[at[higher, None] + np.arange(WIDTH)]
        return top, seen

    def grade(self, coded_rows: list[np.ndarray]) -> np.ndarray:
        """The output before calibration, in whole thousandths, so that equal grades can be counted."""
        raw = self.pooled(coded_rows) @ self.output[:-1] + self.output[-1]
        return np.rint(np.clip(raw, -50, 50) * 1000).astype(np.int64)

    def probability(self, grades: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * grades / 1000 + self.scale[1], -50, 50)))

    def score(self, coded_rows: list[np.ndarray]) -> np.ndarray:
        """The calibrated probability that each candidate is a secret."""
        return self.probability(self.grade(coded_rows))


def pieces(coded_rows: list[np.ndarray]) -> Iterator[tuple[list[int], np.ndarray]]:
    """Whole candidates in pieces of bounded length, as batches of row numbers and characters."""
    cut = [(n, r[k:k + PIECE + WIDTH - 1]) for n, r in enumerate(coded_rows) for k in range(0, len(r), PIECE)]
    cut.sort(key=lambda piece: len(piece[1]))
    for k in range(0, len(cut), 256):
        yield [n for n, _ in cut[k:k + 256]], padded([chars for _, chars in cut[k:k + 256]])


def padded(rows: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(rows), max(map(len, rows)) + WIDTH - 1), np.int64)
    for k, r in enumerate(rows):
        out[k, :len(r)] = r
    return out


def untrained(filters: int = 16, seed: int = 5) -> SecretModel:
    """A model with random filters that accepts no candidate."""
    rng = np.random.default_rng(seed)
    return SecretModel(rng.normal(0, 0.1, (WIDTH, CLASSES, filters)), np.zeros(filters), rng.normal(0, 0.3, filters + 1))


def improve(model: SecretModel, batches: Iterable[tuple[list[np.ndarray], np.ndarray]], known: float,
            rng: np.random.Generator) -> None:
    """Take one training step for each batch of candidates and labels.

    ``known`` is the share of secrets among all rows; both labels weigh the same in all. Half of the rows
    hide what surrounds the candidate, so that its own characters count too.
    """
    own = [model.filters, model.bias, model.output]
    states = [[np.zeros_like(w), np.zeros_like(w)] for w in own]
    for t, (rows, labels) in enumerate(batches, 1):
        hidden = rng.random(len(rows)) < 0.5
        top, seen = model.peaks([np.where(r <= 96, 0, r) if hide else r for r, hide in zip(rows, hidden)])
        guess = 1 / (1 + np.exp(-np.clip(top @ model.output[:-1] + model.output[-1], -50, 50)))
        error = (guess - labels) * np.where(labels, 0.5 / known, 0.5 / (1 - known)) / len(rows)
        back = error[:, None] * model.output[:-1] * (top > 0)
        grads = [np.zeros_like(w) for w in own]
        for j in range(WIDTH):
            np.add.at(grads[0][j], (seen[:, :, j], np.arange(len(model.bias))), back)
        grads[1][:] = back.sum(axis=0)
        grads[2][:-1], grads[2][-1] = top.T @ error, error.sum()
        for w, g, s in zip(own, grads, states):
            _adam(w, g, s, t, 0.01)


def calibrate(model: SecretModel, grades: np.ndarray, known: np.ndarray, rows: np.ndarray, recall: float) -> None:
    """Set scale and threshold by the number of ``rows`` of each grade and label; both labels weigh the same."""
    weight = rows / np.where(known, rows[known].sum(), rows[~known].sum()) / 2
    scale, moments = np.array([1.0, 0.0]), [np.zeros(2), np.zeros(2)]
    for t in range(1, 301):
        model.scale = (float(scale[0]), float(scale[1]))
        error = (model.probability(grades) - known) * weight
        _adam(scale, np.array([(error * grades / 1000).sum(), error.sum()]), moments, t, 0.02)
    model.scale = (float(scale[0]), float(scale[1]))
    sure = model.probability(grades)
    order = np.flatnonzero(known)[np.argsort(sure[known])]
    missed = np.floor((1 - recall) * (rows[known].sum() - 1))
    most = float(sure[order[np.searchsorted(np.cumsum(rows[order]), missed, side="right")]])
    below = sure[~known & (sure < most)].max(initial=0.0)
    model.threshold = min(most, max(0.5, (below + most) / 2 if below > 0.5 else 0.5))


def fit(rows: list[np.ndarray], labels: np.ndarray, recall: float = 0.95, filters: int = 16, passes: int = 4,
        seed: int = 5) -> SecretModel:
    """Train on four fifths of the labelled candidates at hand; calibrate and set the threshold on the rest.

    Without both kinds of label there is nothing to tell apart and the model accepts no candidate.
    """
    model, rng = untrained(filters, seed), np.random.default_rng(seed)
    held = np.arange(len(rows)) % 5 == 0
    if min(labels[held].sum(), (~labels[held]).sum(), labels[~held].sum(), (~labels[~held]).sum()) < 1:
        return model
    orders = (rng.permutation(np.flatnonzero(~held)) for _ in range(passes))
    picks = (order[k:k + STEP_ROWS] for order in orders for k in range(0, len(order), STEP_ROWS))
    improve(model, (([rows[i] for i in pick], labels[pick]) for pick in picks), labels[~held].mean(), rng)
    calibrate(model, model.grade([r for r, h in zip(rows, held) if h]), labels[held], np.ones(held.sum()), recall)
    return model


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The candidates of texts with their surroundings, and whether a rule knows them."""
    for batch in batches:
        rows = []
        for value in batch.column(0).to_pylist():
            if value:
                rows += [(value[max(0, a - BEFORE):b + AFTER], min(a, BEFORE), b - a, known)
                         for a, b, known, _ in candidates(value, rule_spans(value))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], kind) for k, kind in
             enumerate((pa.string(), pa.int64(), pa.int64(), pa.bool_()))], ["around", "lead", "size", "label"])


def _coded_rows(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    around, lead, size = (rows.column(c).to_pylist() for c in ("around", "lead", "size"))
    return [coded(text, a, a + n) for text, a, n in zip(around, lead, size)]


def _improved(rows: DataFrame, model: SecretModel, known: float, seed: int) -> SecretModel:
    """The average of copies of ``model``, each improved by one pass over the rows of one ``part``."""
    shapes = [w.shape for w in (model.filters, model.bias, model.output)]

    def learn(part: pa.Table) -> pa.Table:
        part = part.sort_by([("place", "ascending"), ("label", "ascending")])
        copy = SecretModel(model.filters.copy(), model.bias.copy(), model.output.copy())
        cuts = (part.slice(k, STEP_ROWS) for k in range(0, len(part), STEP_ROWS))
        improve(copy, ((_coded_rows(cut), np.array(cut["label"].to_pylist(), bool)) for cut in cuts), known,
                np.random.default_rng([seed, part["part"][0].as_py()]))
        flat = np.concatenate([w.ravel() for w in (copy.filters, copy.bias, copy.output)])
        return pa.table({"at": np.arange(len(flat)), "weight": flat})

    copies = rows.groupBy("part").applyInArrow(learn, "at bigint, weight double")
    # Decimals add up to the same sum in any order.
    total = F.sum(F.col("weight").cast("decimal(38,18)")).cast("double")
    found = copies.groupBy("at").agg((total / F.count("*")).alias("weight")).toPandas().sort_values("at")
    ends = np.cumsum([int(np.prod(shape)) for shape in shapes])[:-1]
    return SecretModel(*[w.reshape(shape) for w, shape in zip(np.split(found["weight"].to_numpy(), ends), shapes)])


def train(docs: DataFrame, text: str = "text", recall: float = 0.95, filters: int = 16, passes: int = 4,
          seed: int = 5) -> SecretModel:
    """Train on four fifths of the distinct candidates of all documents; calibrate on all the others.

    Without both kinds of label there is nothing to tell apart and the model accepts no candidate.
    """
    checkpoint_dir(docs.sparkSession)
    found = docs.select(text).mapInArrow(_labelled, "around string, lead bigint, size bigint, label boolean").distinct()
    rows = found.withColumn("place", F.xxhash64("around", "lead", "size")).checkpoint()
    held = F.pmod("place", F.lit(5)) == 0
    sizes = {(r["held"], r["label"]): r for r in rows.groupBy(held.alias("held"), "label").agg(
        F.count("*").alias("n"), F.sum(F.length("around")).alias("chars")).collect()}
    model = untrained(filters, seed)
    if len(sizes) < 4:
        return model
    secret, other = sizes[False, True], sizes[False, False]
    n, chars = secret["n"] + other["n"], secret["chars"] + other["chars"]
    part = F.pmod(F.xxhash64("place"), F.lit(max(n // SHARE_ROWS, chars // SHARE_CHARS) + 1))
    shares = rows.where(~held).withColumn("part", part)
    for k in range(passes):
        model = _improved(shares, model, secret["n"] / n, seed + k)

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.grade(_coded_rows(batch))), batch.column("label")], ["grade", "label"])

    counts = rows.where(held).mapInArrow(graded, "grade bigint, label boolean").groupBy("grade", "label").count().toPandas()
    calibrate(model, counts["grade"].to_numpy(), counts["label"].to_numpy(bool), counts["count"].to_numpy(), recall)
    return model


def secret_spans(texts: list[str], model: SecretModel) -> list[list[tuple[int, int, str]]]:
    """All spans of each text: those of the rules, and the candidates that the network accepts.

    Only candidates that rule spans cover whole are left out, so no rest of a longer secret stays behind.
    """
    found = [rule_spans(t) for t in texts]
    open_ones = [(n, a, b) for n, t in enumerate(texts) for a, b, _, covered in candidates(t, found[n]) if not covered]
    for k in range(0, len(open_ones), 4096):
        group = open_ones[k:k + 4096]
        for (n, a, b), p in zip(group, model.score([coded(texts[n], a, b) for n, a, b in group])):
            if p >= model.threshold:
                found[n].append((a, b, "model"))
    return [sorted(s, key=lambda x: (x[0], KINDS.index(x[2]))) for s in found]


def find_secrets(docs: DataFrame, model: SecretModel, text: str = "text") -> DataFrame:
    """``docs`` with secrets: (kind, start, end) of every span, in code points; none in a null or empty text."""
    fields = [f for f in docs.schema if f.name != "secrets"]
    at = [f.name for f in fields].index(text)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = secret_spans([t or "" for t in batch.column(at).to_pylist()], model)
            column = pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in s] for s in spans], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "secrets"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return docs.select(*[f"`{f.name}`" for f in fields]).mapInArrow(run, f"{schema}, secrets {SPANS}")


def redact(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Documents with the spans in ``secrets`` replaced by ``mark``; overlapping spans give one mark."""
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))

    def add(state, s):
        gap = F.substring(F.col(text), state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] >= state["at"], F.struct(s["end"].alias("at"), F.concat(state["kept"], gap, F.lit(mark)).alias("kept"))) \
            .otherwise(F.struct(F.greatest(s["end"], state["at"]).alias("at"), state["kept"].alias("kept")))

    clean = F.aggregate("secrets", state, add, lambda s: F.concat(s["kept"], F.substring(F.col(text), s["at"] + 1, 2**31 - 1)))
    return docs.withColumn(text, F.when(F.size("secrets") > 0, clean).otherwise(F.col(text))).drop("secrets")
