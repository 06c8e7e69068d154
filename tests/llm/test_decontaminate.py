import random

import numpy as np

from feedwise.llm import decontaminate as dc


def plain_align(a, b):
    h = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            h[i + 1, j + 1] = max(0, h[i, j] + (2 if x == y else -1), h[i, j + 1] - 1, h[i + 1, j] - 1)
    return h.max()


def test_alignment_equals_the_full_table():
    rnd = np.random.default_rng(1)
    for _ in range(200):
        a, b = rnd.integers(0, 5, rnd.integers(1, 30)), rnd.integers(0, 5, rnd.integers(1, 20))
        assert dc.align(a, b) == plain_align(a, b)


def test_copies_and_edits_are_found_and_others_left(spark, documents, monkeypatch):
    rnd = random.Random(6)
    text = lambda n: [f"w{rnd.randrange(800)}" for _ in range(n)]
    items = {k: text(rnd.randrange(15, 60)) for k in range(30)}
    rows, want = [(900, None), (901, ""), (902, "?!")], set()
    for k in range(240):
        words, item = text(200), list(items[k % 30])
        if k % 3 == 0:
            for at in range(k % 7, len(item), 9):
                item[at] = "edited"
            words[50:50] = [w.upper() + "!!" for w in item]
            want.add((k, k % 30))
        elif k % 3 == 1:
            words[50:50] = item[:5]
        rows.append((k, " ".join(words)))
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()] + [(77, None), (78, "")], "item_id bigint, text string")
    for size in (8 << 20, 900):
        monkeypatch.setattr(dc, "BLOCK_CHARS", size)
        got = dc.find_leaks(documents(rows), bench).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want
    assert dc.find_leaks(documents(rows), bench.limit(0)).count() == 0
    assert dc.find_leaks(documents([]), bench).count() == 0


def test_an_edited_copy_is_found_beside_whole_copies(spark, documents):
    item = [f"w{k}" for k in range(38)]
    edited = [w if k % 4 or k > 30 else "edited" for k, w in enumerate(item)]
    rows = [(k, " ".join(["before"] * 9 + item)) for k in range(3)] + [(9, " ".join(["before"] * 9 + edited))]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    got = {r.doc_id: r.similarity for r in dc.find_leaks(documents(rows), bench).collect()}
    assert got.keys() == {0, 1, 2, 9} and got[0] == 1 and 0.5 <= got[9] < 1


def test_every_passage_similar_enough_is_found():
    rnd = random.Random(4)
    similar = 0
    for _ in range(1500):
        item = [f"w{k}" for k in range(rnd.choice([6, 10, 15, 20, 38]))]
        changed, dropped, added = (rnd.random() * most for most in (0.4, 0.3, 1))
        copy = []
        for word in item:
            if rnd.random() >= dropped:
                copy.append("other" if rnd.random() < changed else word)
            if rnd.random() < added:
                copy.append("more")
        text = " ".join(["before"] * rnd.randrange(80) + copy + ["after"] * rnd.randrange(80))
        words, passage = dc.item_words([" ".join(item), text])
        want = dc.align(passage, words) / (2 * len(item))
        data = np.frombuffer(text.encode(), np.uint8)
        found = dc.Matcher([words], 0.5).find(data, np.array([0, len(data)]))[2]
        assert found.max(initial=0) == (want if want >= 0.5 else 0)
        similar += want >= 0.5
    assert similar > 300


def test_a_copy_with_every_fifth_word_changed_is_found(spark, documents):
    item = [f"w{k}" for k in range(15)]
    edited = [w if k % 5 != 4 else "edited" for k, w in enumerate(item)]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    assert dc.find_leaks(documents([(5, " ".join(edited))]), bench).count() == 1
