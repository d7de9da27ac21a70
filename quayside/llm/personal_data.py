"""Personal data in texts: strict patterns, and further spans that weak labelers agree on."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.scratch import Scratch
from quayside.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: A span beyond the strict patterns is added from this probability on.
LEAST_PROBABILITY = 0.9

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SPELT_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]{1,64}(?: ?(?:\(dot\)|\[dot\]| dot ) ?[A-Za-z0-9-]{1,64})+")
# Numbers of all kinds lie within runs of these characters; a phone number has a plus before its run.
_NUMBERS = re.compile(r"[0-9][\x20().0-9-]*")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[^\W\d_]+")

# Words that announce each kind, in English, German, French and Spanish.
CUES = {
    "email": {"mail", "email", "contact", "kontakt", "courriel", "correo", "write", "schreiben"},
    "ip": {"ip", "host", "server", "client", "login", "adresse", "address"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "karte", "kreditkarte", "carte", "tarjeta"},
    "phone": {"phone", "tel", "call", "fax", "mobile", "telefon", "handy", "anrufen", "téléphone", "portable", "teléfono", "móvil", "llamar"},
}
# Words that announce other numbers.
OTHER_NUMBERS = {"isbn", "issn", "version", "order", "invoice", "id", "sku", "page", "part", "serial", "article", "price", "total"}
# Common top-level domains.
TOP_LEVEL = {"com", "org", "net", "edu", "gov", "io", "info", "de", "fr", "es", "uk", "eu", "ch", "at", "us"}


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = [2 * int(d) - 9 * (d > "4") for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_card(text: str) -> bool:
    digits = _NOT_DIGITS.sub("", text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in text.split("."))


def strict_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers in their full form, by kind and place."""
    found, last = [], 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        if start < domain.start():
            found.append(Span(0, start, domain.end()))
            last = domain.end()
    for run in _NUMBERS.finditer(text):
        start, end = run.span()
        if end - start < 7:
            continue
        found += [Span(1, *m.span()) for m in _IP.finditer(text, start, end) if _is_ip(m.group())]
        found += [Span(2, *m.span()) for m in _CARD.finditer(text, start, end) if _is_card(m.group())]
        if start and text[start - 1] == "+":
            number = run.group().rstrip(" ().-")
            if len(number) > 2 and 9 <= len(_NOT_DIGITS.sub("", number)) <= 15:
                found.append(Span(3, start - 1, start + len(number)))
    return sorted(found)


def loose_spans(text: str) -> list[Span]:
    """Stretches that may be personal data in another form, such as a phone number without its plus."""
    found = [Span(0, *m.span()) for m in _SPELT_ADDRESS.finditer(text)] if "dot" in text else []
    for run in _NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        number = run.group().rstrip(" ().-")
        parts = _NOT_DIGITS.split(number)
        digits = sum(map(len, parts))
        start = run.start() - (text[run.start() - 1:run.start()] == "(")
        if number.count(".") == 3 and len(parts) == 4:
            found.append(Span(1, run.start(), run.start() + len(number)))
        elif 13 <= digits <= 19:
            found.append(Span(2, run.start(), run.start() + len(number)))
        elif 7 <= digits <= 15:
            found.append(Span(3, start, run.start() + len(number)))
    return found


def votes(text: str, span: Span) -> str:
    """What each labeler says of a span: ``+`` personal, ``-`` not, ``0`` nothing.

    Two labelers judge its form, one looks it up in lists, two judge the words and the
    characters around it.
    """
    kind, body = KINDS[span.kind], text[span.start:span.end]
    parts = _NOT_DIGITS.split(body.strip("+( "))
    digits = "".join(parts)
    if kind == "email":
        form, shape = "@" in body or "(" in body or "[" in body, body.islower()
        listed = re.split(r"[^A-Za-z]+", body)[-1].lower() in TOP_LEVEL
    elif kind == "ip":
        form, shape = _is_ip(body), not any(len(part) > 1 and part[0] == "0" for part in parts)
        listed = parts[0].isdigit() and len(parts[0]) < 4 and 0 < int(parts[0]) < 224
    elif kind == "card":
        form, shape = luhn(digits), len(parts) == 1 or all(len(part) == 4 for part in parts[:-1])
        listed = digits[:1] in "3456"
    else:
        form, shape = 9 <= len(digits) <= 15, 3 <= len(parts) <= 5 and len(parts[-1]) >= 2
        listed = body[0] in "+(0"
    before = set(_WORD.findall(text[max(0, span.start - 40):span.start].lower())[-4:])
    cue = "+" if before & CUES[kind] else "-" if before & OTHER_NUMBERS else "0"
    around = text[max(0, span.start - 1):span.start] + text[span.end:span.end + 1]
    apart = not any(c.isalnum() or c in "=_%$€£/#" for c in around)
    return "".join("+" if vote else "-" for vote in (form, shape, listed)) + cue + ("+" if apart else "-")


def describe(text: str, span: Span) -> str:
    """Kind, votes and size of a span: all that the classifier sees. There are some thousand descriptions."""
    body = text[span.start:span.end]
    digits = sum(c.isdigit() for c in body)
    return f"{span.kind}{votes(text, span)}{min(digits // 4, 5)}{min(len(_NOT_DIGITS.findall(body)), 5)}"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("description", pa.string())]))
    for batch in batches:
        strict, loose = [], []
        for text in batch.column("text").to_pylist():
            sure = strict_spans(text or "")
            strict.append([{**span._asdict(), "description": describe(text, span)} for span in sure])
            ends = [-1, *accumulate((span.end for span in sorted(sure, key=lambda span: span.start)), max)]
            starts = np.array(sorted(span.start for span in sure))
            # A loose span stays if every strict one that begins before its end has ended by its start.
            loose.append([{**span._asdict(), "description": describe(text, span)} for span in loose_spans(text or "")
                          if ends[np.searchsorted(starts, span.end)] <= span.start])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(strict, spans), pa.array(loose, spans)], ["doc_id", "strict", "loose"])


def estimate_labels(descriptions: list[str], counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that spans of each description are personal data, by expectation-maximisation.

    Each labeler has a chance of each vote for personal data and for other text; each kind
    has its own share of personal data. At first the majority of the votes is believed.
    """
    ballots = np.array([["-0+".index(vote) for vote in d[1:6]] for d in descriptions])
    kinds = np.array([int(d[0]) for d in descriptions])
    personal = 1 / (1 + np.exp(-(ballots - 1).sum(axis=1).astype(float)))
    for _ in range(rounds):
        logs = np.zeros((2, len(descriptions)))
        for side, belief in enumerate((1 - personal, personal)):
            weight = counts * belief
            share = (np.bincount(kinds, weight, len(KINDS)) + 1) / (np.bincount(kinds, counts, len(KINDS)) + 2)
            logs[side] = np.log(share[kinds])
            for column in ballots.T:
                chance = np.bincount(column, weight, 3) + 1
                logs[side] += np.log(chance / chance.sum())[column]
        personal = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
    return personal


def train_classifier(descriptions: list[str], counts: np.ndarray, personal: np.ndarray, steps: int = 25) -> np.ndarray:
    """Probabilities of a logistic model of all features of a description, fitted to ``personal``.

    The labelers' votes carry over to sizes and forms that they do not look at.
    """
    cells = np.array([[f"{i}{kind}{c}" for i, c in enumerate(d)] + [f"{i}{c}" for i, c in enumerate(d)]
                      for d in descriptions for kind in d[0]])
    names = {name: i for i, name in enumerate(sorted(set(cells.ravel())))}
    features = np.zeros((len(descriptions), len(names)))
    for row, cell in zip(features, cells, strict=True):
        row[[names[name] for name in cell]] = 1
    weights = np.zeros(len(names))
    for _ in range(steps):  # Newton's method; the penalty keeps it solvable
        guess = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (personal - guess)) - weights
        curve = (features * (counts * guess * (1 - guess))[:, None]).T @ features + np.eye(len(names))
        weights += np.linalg.solve(curve, slope)
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def _report(accepted: frozenset[str]):
    def joined(spans: list[dict]) -> str:
        return ",".join(f"{KINDS[s['kind']]}:{s['start']}:{s['end']}" for s in sorted(spans, key=lambda s: (s["kind"], s["start"])))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict, loose = batch.column("strict").to_pylist(), batch.column("loose").to_pylist()
            counts = [pa.array([sum(s["kind"] == kind for s in spans) for spans in strict], pa.int64()) for kind in range(len(KINDS))]
            digests = [hashlib.sha256(joined(spans).encode()).hexdigest() for spans in strict]
            every = [joined(sure + [s for s in more if s["description"] in accepted]) for sure, more in zip(strict, loose, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(digests, pa.string()), pa.array(every, pa.string())],
                                             ["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"])

    return report


def find_personal_data(documents: DataFrame) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in each document.

    ``spans`` lists them as ``kind:start:end`` in code points, by kind and start. Those in
    full form (:func:`strict_spans`) always count: ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone`` are their numbers, ``base_sha256`` the hash of their list. Others, such as a
    phone number without its country code, are added if a classifier finds them likely.
    It learns from labelers that look at form, lists and context, none of them always
    right: how far each can be trusted is estimated from where they agree in all documents.

    Only the number of spans of each description, some thousand at most, reaches the
    driver. Null and empty texts have no spans; repeated documents are each reported.
    """
    scratch = Scratch(documents.sparkSession, "personal-data")
    span = "array<struct<kind:int,start:long,end:long,description:string>>"
    found = scratch.save("found", documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _find, f"doc_id long, strict {span}, loose {span}"))
    seen = found.select(F.explode(F.concat("strict", "loose")).alias("span")).groupBy("span.description").count().orderBy("description").collect()
    accepted: frozenset[str] = frozenset()
    if seen:
        descriptions, counts = [row["description"] for row in seen], np.array([row["count"] for row in seen], float)
        probable = train_classifier(descriptions, counts, estimate_labels(descriptions, counts))
        accepted = frozenset(d for d, p in zip(descriptions, probable, strict=True) if p >= LEAST_PROBABILITY)
    return found.mapInArrow(_report(accepted), ", ".join(
        ["doc_id long", *[f"n_{kind} long" for kind in KINDS], "base_sha256 string", "spans string"]))


def run_find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    return find_personal_data(read_table(spark, root, "documents"))
