"""Personal data in texts. All addresses and numbers are made up for the test."""

import hashlib
import random
import re

from quayside.llm.personal_data import KINDS, find_personal_data, luhn, strict_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    """The patterns as they stand, and the checks of each kind."""
    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind == "ip" and all(int(part) < 256 for part in found.split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    return [(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m.group())]


def test_strict_spans_equal_the_plain_patterns():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    r = random.Random(4)
    for _ in range(20_000):
        text = "".join(r.choices("0123456789012345..  --()+@ab@.+1é", k=40))
        assert [(KINDS[s.kind], s.start, s.end) for s in strict_spans(text)] == plain(text), text


def test_likely_spans_are_added(spark):
    r = random.Random(5)

    def number(*sizes):
        return ["".join(r.choices("123456789", k=size)) for size in sizes]

    full = ["Please call +1 (%s) %s-%s today" % tuple(number(3, 3, 4)) for _ in range(150)]
    short = ["Phone (0%s) %s-%s is free" % tuple(number(2, 3, 4)) for _ in range(30)]
    orders = ["The order id=%s_ was sent" % number(11)[0] for _ in range(150)]
    odd = [None, "", "no data", "4111 1111 1111 1111", "x" * 100_000 + "@", "a@b.example " * 2000]
    texts = [*full, *short, *orders, *odd, full[0]]
    docs = spark.createDataFrame([(i, text, "") for i, text in enumerate(texts)], "doc_id long, text string, spans string")
    found = sorted(find_personal_data(docs).collect())
    assert len(found) == len(texts)
    for row, text in zip(found, texts, strict=True):
        base = plain(text or "")
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for k, *_ in base) for kind in KINDS]
        names = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert row.base_sha256 == hashlib.sha256(names.encode()).hexdigest()
        if text in short:
            assert row.spans == f"phone:{text.index('(')}:{text.index(' is')}"
        else:
            assert row.spans == names


def test_no_documents(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
