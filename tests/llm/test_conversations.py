"""Conversation repair against an exhaustive search. All chat turns are made up for the test."""

import hashlib
import heapq
import random

from quayside.llm import conversations
from quayside.llm.conversations import END, START, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, paths string"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def search_all(codes):
    """Takes the least (cost, audit) first from all edits, at each place once."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(codes) and last in ("", "a"):
            return cost, audit
        for role in "ua":
            if (last, role) in NEXT:
                heapq.heappush(heap, (cost + 2, audit + "I", at, NEXT[last, role]))
        if at < len(codes):
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last))
            if codes[at] not in "-=":
                cut = codes[at].isupper()
                if (last, codes[at].lower()) in NEXT:
                    heapq.heappush(heap, (cost + cut, audit + "K", at + 1, NEXT[last, codes[at].lower()]))
                for role in "ua":
                    if (last, role) in NEXT:
                        heapq.heappush(heap, (cost + 2 + cut, audit + "R", at + 1, NEXT[last, role]))


def test_search_finds_the_cheapest_edits():
    r = random.Random(1)
    for _ in range(300):
        codes = "".join(r.choices("sSuUaAoO-=", k=r.randrange(8)))
        assert cheapest_edits(codes) == search_all(codes), codes


def test_search_of_one_speaker_stays_small():
    cost, audit = cheapest_edits("u" * 501, START, END)
    assert cost == 502 and audit.startswith("KIKR")


def repaired(spark, rows, ids=None):
    named = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA), named).collect()}


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repaired_text(spark):
    rows = [(1, 2, "assistant", "Yes.", ""), (1, 0, "user", "Hello?", ""), (1, 5, "user", "And", ""), (1, 5, "user", "And", ""),
            (2, None, None, None, ""), (3, 0, "system", "Be kind.", ""), (3, 1, "tool", "42.", ""), (3, 2, "assistant", "It is 42. \n", "")]
    found = repaired(spark, rows, ids=[1, 2, 3, 4, None])
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (3, 0, 1, 1, 1)
    assert (one.cost, one.audit) == (6, "KKDD") and one.repaired_sha256 == digest("user:Hello?", "assistant:Yes.")
    assert (found[2].gaps, found[2].blank, found[2].audit, found[2].repaired_sha256) == (0, 1, "D", digest(""))
    assert found[3].audit == "KRK" and found[3].repaired_sha256 == digest("system:Be kind.", "user:42.", "assistant:It is 42. \n")
    for i in (4, None):
        assert tuple(found[i])[1:] == (0, 0, 0, 0, 0, 0, "", digest(""))


def test_segments_join_to_the_same_repair(spark):
    r = random.Random(2)
    rows = [(i % 3, i, r.choice(["user", "assistant", "system", None]), r.choice(["Yes.", "No", "", f"{i}.", f"{i}!"]), "") for i in range(90)]
    whole = repaired(spark, rows)
    split = []
    for conv_id in range(3):
        codes = []
        seen = set()
        for _, _, role, text, _ in rows[conv_id::3]:
            initial = role[0] if role else "o"
            code = "-" if not text else "=" if (role, text) in seen else initial if text[-1] in ".!" else initial.upper()
            seen.add((role, text))
            codes.append(code)
        best = conversations._Conversation(conv_id)
        for at in range(0, 30, 7):
            part, last = "".join(codes[at:at + 7]), at + 7 >= 30
            paths = [(a, b, cheapest_edits(part, a, b)) for a in conversations.STATES for b in ([END] if last else conversations.STATES)]
            best.add_segment(part, [{"enter": a, "leave": b, "cost": e[0], "audit": e[1]} for a, b, e in paths if e])
        split.append((best.cost, best.audit))
        assert split[-1] == search_all("".join(codes))
    assert split == [(whole[i].cost, whole[i].audit) for i in range(3)]


def test_no_messages(spark):
    assert repaired(spark, []) == {}
