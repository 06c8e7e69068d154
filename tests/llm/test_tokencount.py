import os
import random

import pytest

from feedwise.llm import tokencount

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return pytest.importorskip("tokenizers").Tokenizer.from_file(PATH)


def made_texts():
    """Texts made up for the test: words, runs of white space, special strings, rare letters and long words."""
    rnd = random.Random(4)
    parts = ["the", "it's", "'re", "Häuser", "é", "日本語", "😀", "12345", "...", "<|endoftext|>", "<|endof", "՘", "꟒", "\x1c",
             " ", " ", "  ", "   ", "\n", "\t", " ", "　", "aaaaaaa", "zqxjk", "antidisestablishment", "&amp;", "́", "\0"]
    texts = ["".join(rnd.choice(parts) + rnd.choice(["", " ", " "]) for _ in range(rnd.randrange(60))) for _ in range(600)]
    texts += ["", " ", "  ", " \n", "a" * 5001, "ab" * 3000, "".join(rnd.choice("abcdefghij") for _ in range(20000)), " " * 999]
    return texts


def test_counts_equal_the_library(library, monkeypatch):
    texts = made_texts()
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    with open(PATH, encoding="utf-8") as file:
        spec = file.read()
    assert tokencount.TokenCounter(spec).count(texts) == want
    monkeypatch.setattr(tokencount, "STRETCH", 50)
    monkeypatch.setattr(tokencount, "SLICE", 500)
    monkeypatch.setattr(tokencount, "CACHED_PIECES", 100)
    assert tokencount.TokenCounter(spec).count(texts) == want


def test_every_row_is_counted(documents, library):
    rows = [(1, None), (2, ""), (3, "Hello world"), (3, "Hello world"), (None, "a b c"), (5, "word " * 600)]
    docs = documents(rows).selectExpr("*", "7 as n_tokens", "true as over_limit").repartition(3)
    got = sorted(map(tuple, tokencount.count_tokens(docs, PATH).collect()), key=str)
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert got == sorted([(*w, w[2] > 512) for w in want], key=str)
    assert tokencount.count_tokens(documents([]), PATH).count() == 0
