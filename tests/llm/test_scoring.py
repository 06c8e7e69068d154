import math
import random
import re
from collections import Counter

import numpy as np

from feedwise.llm import scoring


def symbols(text):
    return [scoring.END] * scoring.ORDER + list(text.encode()) + [scoring.END]


def test_grams_hold_each_symbol_with_its_context():
    texts = ["", "ab", "é", "", "abcdefg"]
    column = scoring.pa.array(texts)
    (_, data, offsets), = scoring.text_slices(column)
    want = []
    for text in texts:
        s = symbols(text)
        want += [sum(s[i - k] << (9 * k) for k in range(scoring.ORDER + 1)) for i in range(scoring.ORDER, len(s))]
    assert scoring.grams(data, offsets).tolist() == want


def test_probabilities_of_all_symbols_sum_to_one(documents):
    rnd = random.Random(3)
    texts = ["".join(rnd.choice(["the ", "tion", "a", "é", "x"]) for _ in range(80)) for _ in range(60)]
    for share in (1 << 40, 200):
        model = scoring.train_bytes(documents(enumerate(texts)), node_share=share)
        for _ in range(40):
            s = symbols(rnd.choice(texts) if rnd.random() < 0.8 else "zq\x00ab")
            at = rnd.randrange(scoring.ORDER, len(s))
            context = sum(s[at - k] << (9 * k) for k in range(1, scoring.ORDER + 1))
            p = 10 ** model.log10(np.array([context + x for x in range(257)], np.uint64))
            assert abs(p.sum() - 1) < 1e-9


def test_word_scores_equal_plain_counts_and_contexts_help(spark):
    from tests.conftest import data_dir
    from feedwise.llm.jobs import score_corpus
    rows = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()
    got = {r.doc_id: r for r in score_corpus(spark, data_dir("sf0.001")).collect()}
    tokens = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) + [None] for r in rows}
    seen = Counter(t for k, ts in tokens.items() if not got[k].held_out for t in ts)
    n = sum(seen.values())
    for k, ts in tokens.items():
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(ts), sum(seen[t] > 0 for t in ts), n)
        base = sum(math.log10((seen[t] + 0.5) / (n + 0.5 * (len(seen) + 1))) for t in ts)
        assert math.isclose(got[k].base_score, base, rel_tol=1e-9)
    held = [(r.text or "").encode() for r in rows if got[r.doc_id].held_out]
    single = Counter(b for r in rows if not got[r.doc_id].held_out for b in (r.text or "").encode())
    plain = sum(math.log10((single[b] + 0.5) / (sum(single.values()) + 128)) for text in held for b in text)
    assert sum(r.score for r in got.values() if r.held_out) > 0.75 * plain


def test_rare_contexts_count_however_large_the_corpus(documents, monkeypatch):
    rnd = random.Random(5)
    texts = ["".join(rnd.choice(["the ", "tion", "a", "é", "x"]) for _ in range(80)) for _ in range(40)] + ["", "quiz", "quiz"]
    docs = documents(enumerate(texts))
    training = docs.where("doc_id % 3 > 0")
    whole = scoring.train_bytes(training, node_share=1 << 40)
    want = {}
    for k, text in enumerate(texts):
        s = symbols(text)
        own = [sum(s[i - j] << (9 * j) for j in range(scoring.ORDER + 1)) for i in range(scoring.ORDER, len(s))]
        want[k] = whole.log10(np.array(own, np.uint64)).sum()
    monkeypatch.setattr(scoring, "NODE_SHARE", 50)
    for sent in (1 << 20, 30, 0):
        monkeypatch.setattr(scoring, "SENT_GRAMS", sent)
        got = {r.doc_id: r.score for r in scoring.score_texts(docs, training).collect()}
        assert got.keys() == want.keys() and all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_odd_rows(documents, monkeypatch):
    monkeypatch.setattr(scoring, "WORD_SHARE", 2)
    docs = documents([(1, None), (2, ""), (3, "a b"), (3, "a b"), (4, "long " * 100_000)])
    rows = sorted(scoring.score_texts(docs, docs.where("doc_id < 4")).collect())
    assert [(r.doc_id, r.n_tokens, r.n_known) for r in rows] == [(1, 1, 1), (2, 1, 1), (3, 3, 3), (3, 3, 3), (4, 100_001, 1)]
    assert rows[0].score == rows[1].score and rows[2] == rows[3] and all(r.score < 0 for r in rows)
    assert {r.n_known for r in scoring.score_texts(docs, documents([])).collect()} == {0}
    assert scoring.score_texts(documents([]), docs).count() == 0
