import os
import random
import zlib

import numpy as np
import pytest

from feedwise.llm.packing import UnitEncoder, pack_documents, packing_patterns

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = ["", " ", "  a", "a   b \n c", "a\n\n  b ", "x   y  z", " lead", "trail   ", "it's  we'll\t\tgo", "é è\n \n ü",
       "1 22  333", "word " * 3000, "z" * 5000, "<|endoftext|> a <|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(PATH)


def test_unit_encoding_equals_whole_text_encoding(tokenizer):
    rnd = random.Random(3)
    texts = ODD + ["".join(rnd.choice("ab'é1.  \n\t ") for _ in range(60)) for _ in range(400)]
    ids, counts = UnitEncoder(open(PATH, encoding="utf-8").read(), 0).encode(texts)
    want = [tokenizer.encode(t, add_special_tokens=False).ids + [0] for t in texts]
    got = np.split(ids, np.cumsum(counts)[:-1])
    for text, a, b in zip(texts, got, want):
        assert a.tolist() == b, repr(text)


def test_patterns_hold_every_piece_and_waste_little():
    rnd = random.Random(1)
    histogram = {n: rnd.randrange(1, 40) for n in range(1, 1025)}
    patterns = packing_patterns(histogram, 1024)
    held = {}
    for pattern, count in patterns:
        assert sum(pattern) <= 1024 and count > 0
        for n in pattern:
            held[n] = held.get(n, 0) + count
    assert held == histogram
    used = sum(n * c for n, c in histogram.items())
    assert used / (1024 * sum(c for _, c in patterns)) > 0.97
    assert packing_patterns({}, 1024) == []
    assert sum(c for _, c in packing_patterns({100: 1001}, 1024)) == 101


def test_packed_pieces_cover_each_document_once(documents, tokenizer):
    rows = list(enumerate(ODD)) + [(100, None), (101, "same"), (102, "same"), (102, "same")]
    got = pack_documents(documents(rows), PATH, max_tokens=64).collect()
    texts = dict(rows)
    for doc_id in texts:
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in got if r.doc_id == doc_id), key=lambda r: (r.start, r.sequence_id))
        own = own[::2] if doc_id == 102 else own
        assert [r.start for r in own] == list(np.cumsum([0] + [r.length for r in own])[:-1])
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        for r in own:
            part = np.array(ids[r.start:r.start + r.length], "<u4")
            assert zlib.crc32(part.tobytes()) == r.ids_crc32
            assert r.ids == part.tolist()
    by_sequence = {}
    for r in got:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_no_documents_give_no_pieces(documents):
    assert pack_documents(documents([]), PATH).count() == 0
