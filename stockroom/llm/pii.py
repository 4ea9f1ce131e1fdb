"""Personal data in texts: patterns, and a semi-Markov model for what they miss.

Patterns find addresses and numbers that stand apart. They miss numbers that
touch, as in ``+1 (269) 555-0100 4000...``, and phone numbers without a plus
sign. A semi-Markov conditional random field takes such a stretch of digits and
weighs every span as every kind of number and as none, by its form, check digit
and neighbouring words. It is trained on numbers that the patterns found in the
same corpus, on made-up ones, and on digits that are no personal data.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice, takewhile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.text import read_corpus
from stockroom.session import materialize

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "ip": re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Found numbers of each kind that the model is trained on, at most.
TRAINING_SPANS = 1_000
#: Digits of the longest entity; longer spans are no candidates.
MOST_DIGITS = 19
#: Tokens of the longest candidate: digits may all stand apart, with a few marks between.
MOST_TOKENS = 4 * MOST_DIGITS
#: Kinds of numbers among which the model chooses.
NUMBERS = ("card", "phone", "ip")
#: Words before phone numbers, before cards, and before numbers that are neither.
CUES = (frozenset("call phone tel telephone fax mobile cell dial text ring whatsapp".split()),
        frozenset("card visa mastercard amex credit debit".split()),
        frozenset("order invoice id isbn serial part version ticket item account reference ref tracking".split()))
#: Features of a span, and of all kinds with those of a token outside.
FORMS = 16
SIZE = 3 + FORMS * len(NUMBERS)
#: Characters before a stretch in which its words are looked up.
AROUND = 30
#: Tokens, the true ``(start, end, kind)``, and the text before and after.
Example = tuple[list[str], set[tuple[int, int, str]], str, str]
#: Characters of the part of an e-mail address before the @, and what follows.
_NAME = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_WORD = re.compile(r"[a-z]+")
_STRETCH = re.compile(r"[+(]{0,2}[0-9][0-9+() .-]*[0-9]")
_TOKEN = re.compile(r"[0-9]+|[^0-9]")
_DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    total = 0
    for at, digit in enumerate(map(int, reversed(digits))):
        total += digit if at % 2 == 0 else 2 * digit - 9 * (digit > 4)
    return total % 10 == 0


def holds(kind: str, found: str) -> bool:
    """The check behind a pattern: sizes of numbers, and a card's check digit."""
    if kind == "ip":
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in found.split(".")))
    digits = "".join(_DIGIT.findall(found))
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the e-mail pattern, found from each ``@`` so that long runs of letters cost no more."""
    start = 0
    while (at := text.find("@", start)) >= 0:
        name = start + len(text[start:at].rstrip(_NAME))
        domain = _DOMAIN.match(text, at) if name < at else None
        if domain:
            yield name, domain.end()
        start = domain.end() if domain else at + 1


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all pattern matches that hold, by kind and start."""
    found: list[tuple[str, int, int]] = []
    if not text:
        return found
    has_digit = _DIGIT.search(text) is not None
    for kind, mark in zip(KINDS, (None, None, None, "+")):
        if kind == "email":
            found += [(kind, *span) for span in _emails(text)]
        elif has_digit and (mark is None or mark in text):
            found += [(kind, *m.span()) for m in PATTERNS[kind].finditer(text) if holds(kind, m[0])]
    return found


def open_stretches(text: str | None, spans: list[tuple[str, int, int]]) -> list[tuple[int, str, str, str]]:
    """``(start, digits, before, after)``: stretches outside ``spans`` that are long enough
    for a number, with the text around them."""
    out = []
    if text and _DIGIT.search(text):
        taken, first = sorted((a, b) for _, a, b in spans), 0
        for m in _STRETCH.finditer(text):
            if m.end() - m.start() < 10:
                continue
            at = m.start()
            while first < len(taken) and taken[first][1] <= at:
                first += 1
            inside = takewhile(lambda span: span[0] < m.end(), islice(taken, first, None))
            for a, b in chain((s for s in inside if s[1] > m.start()), [(m.end(), m.end())]):
                part = text[at:a]
                if len(_DIGIT.findall(part)) >= 9:
                    out.append((at, part, text[max(0, at - AROUND):at], text[a:a + 1]))
                at = max(at, b)
    return out


@dataclass(frozen=True)
class Segment:
    """A candidate: tokens ``start`` to ``end`` as one span of a kind, or a single token outside."""

    start: int
    end: int
    kind: str | None


def _form(tokens: list[str], start: int, end: int, before: str, after: str) -> list[float]:
    """What speaks for or against a span, whatever its kind."""
    span = "".join(tokens[start:end])
    groups = [t for t in tokens[start:end] if t.isdigit()]
    sizes, digits = [len(g) for g in groups], "".join(groups)
    left = tokens[start - 1] if start else before[-1:]
    right = tokens[end] if end < len(tokens) else after
    said = _WORD.findall(before.lower())[-3:]
    return [1, *(PATTERNS[k].fullmatch(span) is not None and holds(k, span) for k in NUMBERS),
            13 <= len(digits) <= 19 and luhn(digits), sizes[-3:] == [3, 3, 4] and (len(sizes) == 3 or len(sizes) == 4 and sizes[0] <= 3),
            len(sizes) == 1, 9 <= len(digits) <= 15, 10 <= len(digits) <= 11, span[0] == "0", span.count("(") != span.count(")"),
            left.isalnum() or right.isalnum(), left in tuple("+(-.)") or right in tuple("-)") or end < len(tokens) and right == ".",
            *(any(w in words for w in said) for words in CUES)]


def segments(tokens: list[str], before: str = "", after: str = "") -> tuple[list[Segment], np.ndarray]:
    """All candidates of a stretch and their features. Every span of 7 to :data:`MOST_DIGITS`
    digits (4 for addresses) that ends at a digit competes as each kind of number."""
    parts, rows = [], []
    for start, first in enumerate(tokens):
        parts.append(Segment(start, start + 1, None))
        outside = np.zeros(SIZE)
        outside[:3] = 1, first.isdigit(), len(first) / 10 if first.isdigit() else 0
        rows.append(outside)
        if not (first in "+(" or first.isdigit()):
            continue
        digits = 0
        for end in range(start + 1, min(len(tokens), start + MOST_TOKENS) + 1):
            last = tokens[end - 1]
            digits += len(last) if last.isdigit() else 0
            if digits > MOST_DIGITS or (end > start + 1 and last == "+"):
                break
            if not last.isdigit() or digits < 4:
                continue
            form = _form(tokens, start, end, before, after)
            for n, kind in enumerate(NUMBERS):
                if digits >= 7 or kind == "ip":
                    whole = np.zeros(SIZE)
                    whole[3 + n * FORMS:3 + (n + 1) * FORMS] = form
                    parts.append(Segment(start, end, kind))
                    rows.append(whole)
    return parts, np.array(rows)


def _add(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high if low == -math.inf else high + math.log1p(math.exp(low - high))


def train(examples: list[Example], rounds: int = 30, rate: float = 2.0) -> np.ndarray:
    """Weights that maximise the likelihood of the examples' segmentations."""
    weights, moved = np.zeros(SIZE), np.full(SIZE, 1e-6)
    made = []
    for tokens, truth, before, after in examples:
        parts, features = segments(tokens, before, after)
        covered = {k for a, b, _ in truth for k in range(a, b)}
        right = np.array([(p.start, p.end, p.kind) in truth if p.kind else p.start not in covered for p in parts], float)
        made.append((len(tokens), [(p.start, p.end) for p in parts], features, right))
    for _ in range(rounds):
        gradient = -0.001 * weights * len(made)
        for size, parts, features, right in made:
            score = (features @ weights).tolist()
            ahead, back = [0.0] + [-math.inf] * size, [-math.inf] * size + [0.0]
            # candidates are in order of their starts
            for (a, b), s in zip(parts, score):
                ahead[b] = _add(ahead[b], ahead[a] + s)
            for (a, b), s in zip(reversed(parts), reversed(score)):
                back[a] = _add(back[a], back[b] + s)
            likely = np.array([math.exp(min(0.0, ahead[a] + s + back[b] - ahead[size])) for (a, b), s in zip(parts, score)])
            gradient += (right - likely) @ features
        gradient /= max(1, len(made))
        moved += gradient ** 2
        weights += rate * gradient / np.sqrt(moved)
    return weights


def decode(weights: np.ndarray, text: str, before: str = "", after: str = "") -> list[tuple[str, int, int]]:
    """The best segmentation's entities in a stretch, as ``(kind, start, end)``."""
    tokens = _TOKEN.findall(text)
    parts, features = segments(tokens, before, after)
    best: list[tuple[float, Segment | None]] = [(0.0, None)] + [(-np.inf, None)] * len(tokens)
    for p, s in zip(parts, (features @ weights).tolist()):
        if best[p.start][0] + s > best[p.end][0]:
            best[p.end] = best[p.start][0] + s, p
    edges, out, at = np.cumsum([0] + [len(t) for t in tokens]), [], len(tokens)
    while at:
        p = best[at][1]
        if p.kind:
            out.append((p.kind, int(edges[p.start]), int(edges[p.end])))
        at = p.start
    return out[::-1]


def made_up(seed: int = 2, size: int = 60) -> list[Example]:
    """Training stretches of invented numbers: phones as written within a country, and
    digits that are no personal data, such as dates, order numbers and parts of keys."""
    draw = random.Random(seed)

    def digits(n: int) -> str:
        return str(draw.randrange(1, 10)) + "".join(str(draw.randrange(10)) for _ in range(n - 1))

    out: list[Example] = []

    def add(text: str, kind: str | None, before: str = "", after: str = " ") -> None:
        tokens = _TOKEN.findall(text)
        out.append((tokens, {(0, len(tokens), kind)} if kind else set(), before, after))

    for _ in range(size):
        a, b, c = digits(3), digits(3), digits(4)
        say = [draw.choice(sorted(words)) + " " for words in CUES]
        for form in (f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"1-{a}-{b}-{c}"):
            add(form, "phone", draw.choice((say[0], "it ", "")))
        add(a + b + c, "phone", say[0])
        add(f"0{digits(2)} {c} {digits(4)}", "phone", say[0])
        most = digits(15)
        card = next(most + last for last in "0123456789" if luhn(most + last))
        add(card, "card", draw.choice((say[1], "it ", "")))
        wrong = card[:-1] + str((int(card[-1]) + draw.randrange(1, 10)) % 10)
        add(draw.choice((wrong, " ".join(wrong[i:i + 4] for i in range(0, 16, 4)))), None, draw.choice((say[1], "it ", "")))
        add(digits(draw.randrange(9, 20)), None, "key a", draw.choice("f "))
        add(card, None, "key c", "e")
        add(digits(draw.randrange(9, 13)), None, draw.choice((say[2], "it ", "")))
        add(f"{a}-{b}-{c}", None, say[2])
        add(f"20{digits(2)}-0{digits(1)}-1{digits(1)} 1{digits(1)}", None, "on ")
        add(f"{digits(2)}.{digits(2)}.{digits(2)}.{draw.randrange(256, 999)}", None, "it ")
        add(" ".join(digits(draw.randrange(1, 6)) for _ in range(5)), None, "it ")
    return out


def side_by_side(numbers: list[tuple[str, str]], seed: int = 1) -> list[Example]:
    """Training stretches: known numbers in random order with a space between, some
    with short other numbers among them."""
    draw = random.Random(seed)
    out: list[Example] = []
    for first in numbers:
        row = [first] + [draw.choice(numbers) for _ in range(draw.choice((0, 1, 1, 2)))]
        if draw.random() < 0.3:
            row.append(("", str(draw.randrange(1, 10 ** draw.randrange(1, 9)))))
        draw.shuffle(row)
        tokens: list[str] = []
        truth = set()
        for kind, text in row:
            tokens += [" "] if tokens else []
            start = len(tokens)
            tokens += _TOKEN.findall(text)
            if kind:
                truth.add((start, len(tokens), kind))
        out.append((tokens, truth, " ", " "))
    return out


_SPAN = "array<struct<kind:string,start:long,end:long>>"


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans, added)``: pattern matches and what the model adds.

    One row for every row of ``docs``. Starts and ends count code points of the
    whole text, ends exclusive. Null and empty texts have no spans. Texts are
    read once; the model sees only stretches of digits without a match.
    """

    @F.pandas_udf(f"spans {_SPAN}, known array<struct<kind:string,value:string>>, open array<struct<at:long,value:string,before:string,after:string>>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                spans = pattern_spans(text)
                rows.append(([{"kind": k, "start": a, "end": b} for k, a, b in spans],
                             [{"kind": k, "value": text[a:b]} for k, a, b in spans if k in ("card", "phone")],
                             [{"at": a, "value": t, "before": b, "after": c} for a, t, b, c in open_stretches(text, spans)]))
            yield pd.DataFrame(rows, columns=["spans", "known", "open"])

    scanned = materialize(docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*"))
    known = scanned.select(F.explode("known").alias("number")).select("number.*").distinct()
    sample = [r for kind in ("card", "phone") for r in known.where(F.col("kind") == kind)
              .orderBy(F.xxhash64("value"), "value").limit(TRAINING_SPANS).collect()]
    weights = train(side_by_side([(r["kind"], r["value"]) for r in sample]) + made_up())

    @F.pandas_udf(_SPAN)
    def add(stretches: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s["at"] + a, "end": s["at"] + b}
                           for s in row for k, a, b in decode(weights, s["value"], s["before"], s["after"])] for row in stretches])

    nothing = F.array().cast(_SPAN)
    return (scanned.where(F.size("open") > 0).select("doc_id", "spans", add("open").alias("added"))
            .unionByName(scanned.where(F.size("open") == 0).select("doc_id", "spans", nothing.alias("added"))))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in all documents.

    ``n_`` columns count pattern matches, ``base_sha256`` is a digest of them,
    and ``spans`` lists these and the model's as ``kind:start:end``.
    """
    found = personal_data(read_corpus(spark, base))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        in_order = F.array_sort(F.transform(spans, lambda s: F.struct(
            F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["start"].alias("start"),
            s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.array_join(F.transform(in_order, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
                        listed(F.concat("spans", "added")).alias("spans"), F.size("added").cast("long").alias("n_added"))
