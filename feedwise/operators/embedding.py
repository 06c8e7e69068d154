"""Batch text embedding with a pluggable encoder, run on executors over Arrow batches.

``embed_texts`` streams each partition's texts through ``mapInPandas`` in
batches; the encoder is built once per Python worker by a factory, so a
pretrained model (for example an ONNX export of a BERT encoder) is loaded
once and reused. Texts are truncated to ``max_tokens`` tokens by the
encoder's own tokenizer. A null text gets a null vector.

``HashingEncoder`` is a deterministic stand-in used when no pretrained model
is available: signed feature hashing of the first ``max_tokens`` word tokens,
L2-normalised. It keeps the job's shape and cost profile, not a model's
semantics.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import regex

_WORD = regex.compile(r"[\p{L}\p{N}_]+")


class HashingEncoder:
    """Signed hashing of lower-cased word tokens into ``dim`` dimensions."""

    def __init__(self, dim: int = 32, max_tokens: int = 512):
        self.dim = dim
        self.max_tokens = max_tokens

    def tokens(self, text: str) -> list[str]:
        return _WORD.findall(text.lower())[: self.max_tokens]

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        import xxhash
        out: list[np.ndarray | None] = []
        for text in texts:
            if text is None:
                out.append(None)
                continue
            vec = np.zeros(self.dim, dtype=np.float32)
            for tok in self.tokens(text):
                h = xxhash.xxh64_intdigest(tok)
                vec[h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
            norm = float(np.linalg.norm(vec))
            out.append(vec / norm if norm > 0 else vec)
        return out


# Executors get this module's code inside the task, so the job runs even where the
# package is not installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENCODERS: dict[int, object] = {}


def embed_texts(df: DataFrame, key: str = "post_id", text: str = "text",
                encoder_factory: Callable[[], object] = HashingEncoder, batch_rows: int = 256) -> DataFrame:
    """(key, embedding array<float>) for every row; the encoder must provide ``encode(list) -> list``."""
    factory_id = id(encoder_factory)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _ENCODERS.get(factory_id)
        if encoder is None:
            encoder = _ENCODERS[factory_id] = encoder_factory()
        for frame in batches:
            for start in range(0, len(frame), batch_rows):
                part = frame.iloc[start:start + batch_rows]
                texts = [None if pd.isna(t) else str(t) for t in part[text]]
                vectors = encoder.encode(texts)
                yield pd.DataFrame({key: part[key].to_numpy(),
                                    "embedding": [None if v is None else np.asarray(v, dtype=np.float32).tolist()
                                                  for v in vectors]})

    return df.select(key, text).mapInPandas(run, f"{key} bigint, embedding array<float>")
