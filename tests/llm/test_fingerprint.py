import random

from feedwise.llm import fingerprint as fp


def words(seed, n):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randrange(2, 9))) for _ in range(n))


def test_anchors_are_closed_syncmers():
    text = words(1, 30)
    framed = "\x02" * (fp.K - 1) + text + "\x03" * (fp.K - 1)
    chars = fp.np.array([ord(c) + 1 for c in framed], fp.np.uint64)
    inner, own = fp._runs(chars, fp.S).tolist(), fp._runs(chars, fp.K).tolist()
    want = {}
    for k in range(len(own)):
        group = inner[k:k + fp.K - fp.S + 1]
        if min(group) in (group[0], group[-1]):
            want.setdefault(own[k], k)
    assert [tuple(map(int, a)) for a in fp.anchors(text)] == sorted(want.items())[:fp.KEPT]


def test_likeness_follows_the_shared_part(monkeypatch):
    near, far = [], []
    for seed in range(60):
        a, b = words(seed, 200), words(seed + 1000, 200)
        edited = a[:len(a) - len(a) // 4] + b[:len(a) // 4]
        near.append(fp.likeness(fp.fingerprint(a), fp.fingerprint(edited)))
        far.append(fp.likeness(fp.fingerprint(a), fp.fingerprint(b)))
    assert 0.68 < sum(near) / 60 < 0.82 and min(near) > 0.5 and max(far) < 0.1
    whole = fp.fingerprint(words(9, 500))
    monkeypatch.setattr(fp, "PIECE_CHARS", 101)
    assert fp.fingerprint(words(9, 500)) == whole


def test_odd_rows(documents):
    docs = documents([(1, None), (2, ""), (3, "a"), (4, "a"), (5, "é😀" * 100_000)]).withColumn("next", fp_lit("a"))
    rows = {r.doc_id: r for r in fp.fingerprint_texts(docs, "text", ("next",)).collect()}
    assert rows[1].fingerprint == rows[2].fingerprint == "" and rows[1].near_next == 0
    assert rows[3].fingerprint == rows[4].fingerprint and rows[3].near_next == 1 and rows[5].near_next == 0
    assert fp.fingerprint_texts(documents([])).count() == 0


def fp_lit(value):
    from pyspark.sql import functions as F
    return F.lit(value)
