import random
import re

import numpy as np

from feedwise.llm import jaccard


def brute(rows):
    sets = {}
    for doc_id, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[k:k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    root = {d: d for d in sets}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {d: (len(s), top(d)) for d, s in sets.items()}


def made_rows():
    rnd = random.Random(11)
    rows = [(900, None), (901, ""), (902, " "), (903, "One"), (904, "one"), (905, "one two"), (906, "x y " * 3000)]
    for base in range(25):
        words = [f"w{rnd.randrange(3000)}" for _ in range(rnd.choice([5, 12, 13, 14, 20, 40, 80, 200, 300]))]
        for _ in range(rnd.randrange(1, 14)):
            own = list(words)
            for _ in range(rnd.choice([0, 1, 1, 2, 3, 5])):
                own[rnd.choice([0, -1, rnd.randrange(len(own))])] = f"n{rnd.randrange(9999)}"
            own = own[:len(own) - rnd.choice([0, 0, 1, 2])]
            rows.append((len(rows) + 1, " ".join(own)))
    return rows


def test_groups_equal_all_pairs(documents, monkeypatch):
    rows = made_rows()
    want = brute(rows)
    assert len({c for _, c in want.values()}) < len(rows) - 40
    for tile in (1024, 4):
        monkeypatch.setattr(jaccard, "TILE", tile)
        got = jaccard.near_duplicates(documents(rows).repartition(6)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_common_shingles_take_the_dense_product(monkeypatch):
    rnd = random.Random(2)
    sets = [sorted(rnd.sample(range(60), rnd.randrange(40, 60))) for _ in range(50)]
    text = jaccard.np.concatenate([[k] * len(s) for k, s in enumerate(sets)])
    gram = jaccard.np.concatenate(sets).astype(jaccard.np.uint64)
    got = jaccard.links(text, gram, 50, 0.8)
    for a in range(50):
        for b in range(50):
            x, y = set(sets[a]), set(sets[b])
            assert a == b or got[a, b] == (100 * len(x & y) >= 80 * len(x | y))


def test_repeated_rows_and_empty_tables(documents):
    got = jaccard.near_duplicates(documents([(2, "a b c d"), (2, "a b c d"), (1, "a b c d")])).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (2, 1), (2, 1)]
    assert jaccard.near_duplicates(documents([])).count() == 0


def test_no_link_of_small_sets_is_lost():
    """Every way in which sets of up to 12 shingles can link leaves them a shared shingle."""
    np, rnd = jaccard.np, jaccard.np.random.default_rng(5)
    common = np.zeros(1 << jaccard.COUNTED_BITS, bool)
    for least in (0.8, 0.9):
        percent = round(100 * least)
        for both in range(1, 13):
            for a in range(4):
                for b in range(4):
                    if 100 * both < percent * (both + a + b):
                        continue
                    held = rnd.integers(1, 2**63, (200, both + a + b), dtype=np.uint64)
                    frequency = rnd.integers(0, 3, held.shape)
                    sets = [np.hstack([held[:, :both], held[:, both:both + a]]), np.hstack([held[:, :both], held[:, both + a:]])]
                    sent = []
                    for s in sets:
                        n, size = s.shape
                        owner, key, spare = jaccard.signs(np.repeat(np.arange(n), size), s.ravel(), np.full(n, size), common, least)
                        sent.append([set(key[owner == k].tolist()) for k in range(n)])
                    for k in range(200):
                        order = dict(zip(held[k].tolist(), frequency[k].tolist()))
                        shared = sent[0][k] & sent[1][k]
                        # The frequent shingles come last in both sets, whatever else they share with third ones.
                        left = [sorted(own[k], key=lambda g: (order[g], g))[:len(own[k]) - int(spare[0])] for own in sent]
                        assert shared and set(left[0]) & set(left[1])


def test_repeated_and_missing_keys_do_not_follow_row_order(documents):
    rows = [(1, "a b c d"), (3, "a b c d"), (3, "x y z w"), (2, "x y z w"), (None, "x y z w"), (None, "only here now")]
    want = [("1", 1), ("3", 1), ("3", 2), ("2", 2), ("None", 2), ("None", None)]
    for order in (rows, rows[::-1]):
        got = [(str(r.doc_id), r.component_id) for r in jaccard.near_duplicates(documents(order)).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_frequent_shingles_are_counted_over_all_documents(spark):
    texts = ["often said here"] * 331 + ["less often said"] * 330 + [f"only {k} once" for k in range(27339)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    common = jaccard._common(docs, 3)
    data = [jaccard.shingle_sets(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]), 3)[1] for t in (texts[0], texts[331])]
    assert [bool(common[jaccard._range_of(gram)][0]) for gram in data] == [True, False]
