"""Conversations as training text with a loss mask that fits the tokens exactly.

A whole conversation is rendered once and tokenized once with the offsets of its tokens.
The mark between roles and texts is the tokenizer's end-of-text token, which no
token can cross; the same characters inside a text are escaped, reversibly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedwise.llm.vocabulary import Vocabulary

MARK = "<|endoftext|>"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and where each turn's own text stands in it, in bytes."""
    parts, spans, at = [MARK], [], len(MARK)
    for role, text in turns:
        role, text = escape(role), escape(text)
        start = at + len(role.encode()) + len(MARK)
        end = start + len(text.encode())
        spans.append((start, end))
        parts += [role, MARK, text, MARK]
        at = end + len(MARK)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    parts = [unescape(p) for p in formatted.split(MARK)[1:-1]]
    return list(zip(parts[::2], parts[1::2]))


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in the spans; both are sorted, so each span finds its tokens by binary search."""
    mask = np.zeros(len(offsets), bool)
    for start, end in spans:
        first = np.searchsorted(offsets[:, 1], start, "right")
        mask[first:np.searchsorted(offsets[:, 0], end, "left")] = True
    return mask


def format_conversations(turns: DataFrame, tokenizer_path: str, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: conv_id, formatted text, token ids, and the loss mask over the tokens.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by number, ties by role and text; a
    null role or text is empty. The mask covers the texts of the ``learned`` roles.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    one = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(one)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(spec)
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                talks = [[(t["role"], t["text"]) for t in talk] for talk in part.column(1).to_pylist()]
                made = [render(talk) for talk in talks]
                coded = [np.array(vocabulary.encode(text), np.int32) for text, _ in made]
                masks = [loss_mask(vocabulary.offsets(ids), [s for s, t in zip(m[1], talk) if t[0] in learned])
                         for ids, m, talk in zip(coded, made, talks)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([m[0] for m in made]), pa.array(coded, pa.list_(pa.int32())),
                     pa.array(masks, pa.list_(pa.bool_()))], ["conv_id", "formatted", "ids", "loss_mask"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(run, f"conv_id {kind}, formatted string, ids array<int>, loss_mask array<boolean>")


def read_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """What formatted conversations hold: conv_id, turns (role, text), loss_text and formatted_chars.

    ``loss_text`` is decoded from the tokens under the mask, each stretch unescaped, nothing between.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(spec)
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns = [[{"role": r, "text": t} for r, t in read_turns(f)] for f in batch.column(1).to_pylist()]
            learned = []
            for ids, mask in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                edges = np.flatnonzero(np.diff(np.array([False, *mask, False]).astype(np.int8)))
                learned.append("".join(unescape(vocabulary.decode(ids[a:b]).decode())
                                       for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(turns, kind), pa.array(learned, pa.string()),
                 pa.array([len(f) for f in batch.column(1).to_pylist()], pa.int64())],
                ["conv_id", "turns", "loss_text", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(run, f"conv_id {kind}, turns array<struct<role:string,text:string>>, "
                                     "loss_text string, formatted_chars bigint")
