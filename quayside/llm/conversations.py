"""Repair of damaged conversations by the cheapest edits that restore the order of speakers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.scratch import Scratch

KEEP_CUT, DELETE, INSERT, REROLE = 1, 3, 2, 2
#: Longer conversations are searched in segments of this many messages.
SEGMENT_MESSAGES = 512

WHITE = " \t\n\x0b\f\r"
NEVER = float("inf")

# Who spoke last: nobody, the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: A conversation may end before anyone spoke or after the assistant.
END = -1
_FINAL = (START, ASSISTANT)
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_ANSWER = (USER, USER, ASSISTANT, USER)
_NAMES = {USER: "user", ASSISTANT: "assistant"}

Edits = tuple[float, str]


def _choices(code: str, state: int) -> list[tuple[str, int, int]]:
    """Edits that take up one message: letter, cost and who spoke last afterwards.

    A message's code is the initial of its role, in upper case if its text is cut off, or
    ``-`` or ``=`` for a blank or repeated message, which can only be deleted.
    """
    found = [("D", DELETE, state)]
    if code not in "-=":
        cut = KEEP_CUT if code.isupper() else 0
        after = _KEPT.get((state, code.lower()))
        found += [] if after is None else [("K", cut, after)]
        found.append(("R", REROLE + cut, _ANSWER[state]))
    return found


def suffix_bounds(codes: str, leave: int) -> list[list[float]]:
    """For each message and state, a cost that no way from there to the end can undercut."""
    def with_inserts(least: list[float]) -> list[float]:
        for state in (USER, ASSISTANT, START, SYSTEM):
            least[state] = min(least[state], INSERT + least[_ANSWER[state]])
        return least

    accepted = _FINAL if leave == END else (leave,)
    bounds = [with_inserts([0 if state in accepted else NEVER for state in STATES])]
    for code in reversed(codes):
        after = bounds[-1]
        bounds.append(with_inserts([min(cost + after[to] for _, cost, to in _choices(code, state)) for state in STATES]))
    return bounds[::-1]


@lru_cache(maxsize=200_000)
def cheapest_edits(codes: str, enter: int = START, leave: int = END) -> Edits | None:
    """The least ``(cost, audit)`` that turns the messages into a legal order, by branch and bound.

    The search goes depth first on an explicit stack, the most promising edit on top. A
    prefix is dropped if its cost and the bound of the rest exceed the best answer so far,
    or if another prefix reached the same place for a lower ``(cost, audit)``. When the
    stack is empty, the answer is proved.
    """
    bounds = suffix_bounds(codes, leave)
    accepted = _FINAL if leave == END else (leave,)
    best: Edits = (NEVER, "")
    reached: dict[tuple[int, int], Edits] = {}
    stack: list[tuple[int, int, int, str]] = [(0, enter, 0, "")]
    while stack:
        at, state, cost, audit = stack.pop()
        least = cost + bounds[at][state]
        if least == NEVER or least > best[0] or (least == best[0] and audit > best[1]):
            continue
        if reached.get((at, state), (NEVER, "")) <= (cost, audit):
            continue
        reached[at, state] = (cost, audit)
        if at == len(codes) and state in accepted:
            best = min(best, (cost, audit))
        steps = [(at, _ANSWER[state], cost + INSERT, audit + "I")]
        if at < len(codes):
            steps += [(at + 1, to, cost + price, audit + letter) for letter, price, to in _choices(codes[at], state)]
        stack += sorted(steps, key=lambda step: (step[2] + bounds[step[0]][step[1]], step[3]), reverse=True)
    return None if best[0] == NEVER else best


def _last_visible(text: Column) -> Column:
    return F.right(F.rtrim(text, F.lit(WHITE)), F.lit(1))


_PATHS = "array<struct<enter:int,leave:int,cost:long,audit:string>>"
_ORDER = ("turn", "role", "digest")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Searches the ordered messages of one partition, in segments.

    A conversation may go on in the partitions before and after. Its segments there are
    searched from and to every state, to be joined later.
    """
    out: list[dict] = []
    codes: list[str] = []
    first: dict = {}
    last = None
    opened, fresh, number = False, False, 0

    def close(ended: bool) -> None:
        nonlocal number
        text, number = "".join(codes), number + 1
        routes = product((START,) if fresh else STATES, (END,) if ended else STATES)
        found = [(enter, leave, cheapest_edits(text, enter, leave)) for enter, leave in routes]
        paths = [{"enter": a, "leave": b, "cost": edits[0], "audit": edits[1]} for a, b, edits in found if edits]
        out.append({**first, "seq": number, "codes": text, "paths": paths})
        codes.clear()

    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("digest", pa.int64()),
                        ("seq", pa.int64()), ("codes", pa.string()), ("paths", pa.list_(pa.struct(
                            [("enter", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])))])
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "digest", "code")]
        for conv_id, turn, role, digest, code in zip(*columns, strict=True):
            key = (conv_id, turn, role, digest)
            if codes and (conv_id != last[0] or len(codes) == SEGMENT_MESSAGES):
                close(conv_id != last[0])
                fresh = conv_id != last[0]
            if not codes:
                first = dict(zip(("conv_id", *_ORDER), key, strict=True))
            codes.append("=" if key == last and code != "-" else code)
            last, opened = key, True
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)
            out.clear()
    if opened:
        close(False)
        yield pa.RecordBatch.from_pylist(out, schema)


class _Conversation:
    """One conversation as its segments, then its messages, come by in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.edits: dict[int, Edits] = {START: (0, "")}
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.audit, self.cost, self.at = "", 0, 0
        self.initial: str | None = None
        self.state, self.empty = START, True
        self.lowest = self.highest = None
        self.hash = hashlib.sha256()

    def add_segment(self, codes: str, paths: list[dict]) -> None:
        """Goes on from the best edits of each state. At one state, equal costs never make one audit the start of another."""
        after: dict[int, Edits] = {}
        for path in paths:
            if path["enter"] in self.edits:
                cost, audit = self.edits[path["enter"]]
                known = after.get(path["leave"], (NEVER, ""))
                after[path["leave"]] = min(known, (cost + path["cost"], audit + path["audit"]))
        self.edits = after
        self.blank += codes.count("-")
        self.duplicate += codes.count("=")
        self.truncated += sum(map(str.isupper, codes))
        self.cost, self.audit = min(self.edits[state] for state in (END, *_FINAL) if state in self.edits)

    def _write(self, role: str, text: str) -> None:
        self.hash.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def _insert(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self.state, self.at = _ANSWER[self.state], self.at + 1
            self._write(_NAMES[self.state], "")

    def add_message(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            self.turns += turn != self.highest
            self.lowest, self.highest = turn if self.lowest is None else self.lowest, turn
        self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        self._insert()
        letter, self.at = self.audit[self.at], self.at + 1
        if letter == "K":
            self.state = _KEPT[self.state, role[0]]
            self._write(role, text)
        elif letter == "R":
            self.state = _ANSWER[self.state]
            self._write(_NAMES[self.state], text)

    def result(self) -> tuple:
        self._insert()
        gaps = 0 if self.lowest is None else self.highest - self.lowest + 1 - self.turns
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost, self.audit, self.hash.hexdigest())


_RESULT = {"conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
           "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * len(_RESULT)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _RESULT.values(), strict=True)], list(_RESULT))

    current: _Conversation | None = None
    for batch in batches:
        done = []
        for conv_id, kind, turn, role, text, paths in zip(
                *[batch.column(c).to_pylist() for c in ("conv_id", "kind", "turn", "role", "text", "paths")], strict=True):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    done.append(current.result())
                current = _Conversation(conv_id)
            if kind == "1 segment":
                current.add_segment(text, paths)
            elif kind == "2 message":
                current.add_message(turn, role, text)
        yield table(done)
    if current is not None:
        yield table([current.result()])


def repair_conversations(messages: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``messages`` (``conv_id, turn, role, text``).

    Messages are taken by ``turn``, nulls first; equal turns by role, then by a hash of the
    text. A null role or text counts as one space. The first fault of a message counts:
    blank (only white space), duplicate (role and text came before in the conversation) or
    truncated (not ended by ``.``, ``!`` or ``?``).

    A repaired conversation has at most one opening system message, then pairs of user and
    assistant, or nothing at all. Keeping a message is free, changing its role costs 2,
    deleting it 3, inserting an empty one 2; truncated messages that stay cost 1 more, and
    blank and duplicate ones must go. ``audit`` holds the initials of the cheapest edits in
    order, the least string of equal cost. ``repaired_sha256`` is the hash of the repaired
    ``role:text`` lines, so that two repairs can be compared without their texts.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours in a wrong order.

    ``ids`` (``conv_id``) names conversations to report even if no message of them is left.
    Null ids form one conversation. A long conversation is searched by many tasks; only
    its hash, which depends on every earlier character, is made by one, message by message.
    """
    scratch = Scratch(messages.sparkSession, "conversations")
    told = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                           F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.xxhash64("text"))
    visible, initial = _last_visible(F.col("text")), F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(visible == "", "-").when(visible.isin(".", "!", "?"), known).otherwise(F.upper(known))
    marks = scratch.save("marks", told.select("conv_id", *_ORDER, code.alias("code")))
    repeats = marks.groupBy("conv_id", "role", "digest").agg(
        F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1").alias("repeats")
    same = [F.col(f"marks.{c}").eqNullSafe(F.col(f"repeats.{c}")) for c in ("conv_id", "role", "digest")]
    later = F.coalesce(F.struct("marks.turn") > F.col("first"), F.lit(False)) & (F.col("code") != "-")
    coded = scratch.save("coded", marks.alias("marks").join(repeats, same, "left").select(
        "marks.conv_id", *[f"marks.{c}" for c in _ORDER], F.when(later, "=").otherwise(F.col("code")).alias("code")))
    ordered = coded.repartitionByRange("conv_id", *_ORDER).sortWithinPartitions("conv_id", *_ORDER)
    segments = scratch.save("segments", ordered.mapInArrow(
        _segments, f"conv_id long, turn long, role string, digest long, seq long, codes string, paths {_PATHS}"))

    nothing = F.lit(None)
    stream = segments.select("conv_id", F.lit("1 segment").alias("kind"), *_ORDER, "seq", F.col("codes").alias("text"), "paths").union(
        told.select("conv_id", F.lit("2 message"), *_ORDER, nothing.cast("long"), "text", nothing.cast(_PATHS)))
    if ids is not None:
        stream = stream.union(ids.select("conv_id").distinct().select(
            "conv_id", F.lit("0 id"), nothing.cast("long"), nothing.cast("string"), nothing.cast("long"), nothing.cast("long"),
            nothing.cast("string"), nothing.cast(_PATHS)))
    return stream.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *_ORDER, "seq").mapInArrow(
        _repair, ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in _RESULT.items()))
