import random
import re

from feedwise.llm import repeats


def brute(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone, own = set(), []
        for k in range(len(words) - window + 1):
            run = tuple(words[k:k + window])
            if run in seen:
                gone.update(range(k, k + window))
            seen.add(run)
        out[doc_id] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def test_equals_a_scan_in_document_order(documents, monkeypatch):
    rnd = random.Random(8)
    word = lambda: rnd.choice(["a", "b", "é😀", "the", "X"]) + rnd.choice(["", "1", "2", "3"])
    shared = [[word() for _ in range(rnd.randrange(5, 60))] for _ in range(6)]
    rows = {1000: None, 1001: "", 1002: "\t\n "}
    for k in range(150):
        parts = [rnd.choice(shared) if rnd.random() < 0.5 else [word() for _ in range(rnd.randrange(40))] for _ in range(5)]
        rows[k * 7 - 30] = rnd.choice([" ", "\n", " \t "]).join(w for p in parts for w in p)
    rows[2000] = "x y " * 5000
    monkeypatch.setattr(repeats, "PART_WORDS", 3000)
    got = repeats.remove_repeats(documents(rows.items()).repartition(5)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == brute(rows, 20)


def test_repeated_rows_and_empty_tables(documents):
    text = " ".join(map(str, range(30)))
    got = repeats.remove_repeats(documents([(1, text), (1, text), (2, text)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (1, 0), (2, 30)]
    assert repeats.remove_repeats(documents([])).count() == 0


def test_rows_without_a_key_come_last(documents):
    text = " ".join(map(str, range(30)))
    got = repeats.remove_repeats(documents([(None, text), (5, text), (None, "a b")])).collect()
    assert {(r.doc_id, r.n_words, r.n_removed) for r in got} == {(None, 30, 30), (5, 30, 0), (None, 2, 0)}
