import random
import re

from feedwise.llm.personal import find_personal_data


def luhn(v):
    d = [int(c) for c in v if c.isdigit()][::-1]
    return sum(n if i % 2 == 0 else n * 2 - 9 * (n > 4) for i, n in enumerate(d)) % 10 == 0


# The plain rules for the basic kinds.
RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= sum(c.isdigit() for c in v) <= 19 and luhn(v)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= sum(c.isdigit() for c in v) <= 15),
}


def plain(text):
    return [(k, m.start(), m.end()) for k, (p, ok) in RULES.items() for m in re.finditer(p, text or "") if ok(m[0])]


def test_basic_kinds_equal_the_plain_rules(documents):
    rnd = random.Random(5)
    # Made-up personal data, and noise of the characters that the patterns care about.
    texts = [None, "", "a.b@c.de_x@y.zz é 1.2.3.4.5.6.7.8 😀 300.1.1.1 001.002.003.255 10.0.0.1 0.0.00.000", "4111 1111 1111 1111 x 4111-1111-1111-1112",
             "+1 (555) 010-9999 tel +12 +1-2-3-4-5-6-7-8-9", "a@b@c.d", "9" * 5000, "x" * 50_000 + "@", "4242424242424242"]
    texts += ["".join(rnd.choice("ab@.+- ()0123456789é😀") for _ in range(rnd.randrange(90))) for _ in range(600)]
    texts += ["".join(rnd.choice("0123456789 -") for _ in range(70)) for _ in range(300)]
    rows = find_personal_data(documents(enumerate(texts)).repartition(4)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = [(f.kind, f.start, f.end) for f in r.findings if f.kind in RULES]
        assert got == plain(r.text), repr(r.text)


def test_checksums_and_context_decide_other_kinds(documents):
    # Made-up numbers; the first account number has a valid check, the second has not.
    texts = ["pay to DE89 3704 0044 0532 0130 00 now", "pay to DE88 3704 0044 0532 0130 00 now", "ssn 123-45-6789", "part 123-45-6789"]
    rows = {r.doc_id: [f.kind for f in r.findings] for r in find_personal_data(documents(enumerate(texts))).collect()}
    assert rows == {0: ["iban"], 1: [], 2: ["ssn"], 3: []}
    assert find_personal_data(documents([])).count() == 0
