"""Personal data in texts: fixed formats, and boosted trees for the forms that those miss."""

from __future__ import annotations

import random
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.llm.boosted_trees import BoostedTrees, fitted_trees
from orderscope.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Runs of digits and separators, and addresses with their signs in words.
NUMBER = re.compile(r"(?<![\w.])[(\[]?[0-9][0-9 ()\[\].,/-]{6,}")
DIGITS = re.compile("[0-9]+")
SEPARATORS = " ()[].,/-"
CLOSING = {"(": ")", "[": "]"}
WORDED_AT = re.compile(r"\s?[(\[{]\s?(?:at|@)\s?[)\]}]\s?|\sat\s(?=[\w-]+\sdot\s)", re.IGNORECASE)
WORDED_HOST = re.compile(r"[A-Za-z0-9-]+(?:(?:\s?[(\[{]\s?(?:dot|\.)\s?[)\]}]\s?|\sdot\s|\.)[A-Za-z0-9-]+)+", re.IGNORECASE)
CUES = (
    re.compile(r"mail|contact|write to", re.IGNORECASE),
    re.compile(r"\bip\b|server|host|address", re.IGNORECASE),
    re.compile(r"card|visa|credit|payment|iban", re.IGNORECASE),
    re.compile(r"phone|call|tel\b|mobile|fax|whatsapp", re.IGNORECASE),
)
CUE_REACH = 40


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive); sorts by place, then kind as listed."""

    start: int
    kind: int
    end: int


def fixed_format_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that pass its check, in order."""
    spans, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            spans.append(Span(start, EMAIL, host.end()))
        done = host.end() if host else at + 1
        at = text.find("@", done)
    for match in IP_ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append(Span(match.start(), IP, match.end()))
    for match in CARD_NUMBER.finditer(text):
        if 14 <= match.end() - match.start() and 14 <= len(digits := _digits(match[0])) <= 19 and _passes_luhn(digits):
            spans.append(Span(match.start(), CARD, match.end()))
    if "+" in text:
        for match in PHONE_NUMBER.finditer(text):
            if 10 <= len(_digits(match[0])) <= 15:
                spans.append(Span(match.start(), PHONE, match.end()))
    return sorted(spans)


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]+", text))


def _passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(doubled) + sum(int(digit) for digit in digits[::-2])) % 10 == 0


def proposed_spans(text: str) -> list[Span]:
    """Everything that might be personal data in another form; most of it isn't, and spans overlap."""
    spans = []
    for match in NUMBER.finditer(text):
        spans += _number_spans(text, [group.span() for group in DIGITS.finditer(text, match.start(), match.end())])
    for sign in WORDED_AT.finditer(text):
        start = sign.start()
        while start and text[start - 1] in LOCAL_PART:
            start -= 1
        host = WORDED_HOST.match(text, sign.end())
        if start < sign.start() and host:
            spans.append(Span(start, EMAIL, host.end()))
    return spans


def _number_spans(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    """Every sequence of neighbouring groups of digits with as many digits as a kind has."""
    for first, (start, _) in enumerate(groups):
        size = 0
        for last in range(first, len(groups)):
            end = groups[last][1]
            size += end - groups[last][0]
            if size > 19:
                break
            if last - first == 3 and size <= 12:
                yield Span(start, IP, end)
            if 9 <= size <= 15:
                yield Span(_phone_start(text, start, end), PHONE, end)
            if 14 <= size:
                yield Span(start, CARD, end)


def _phone_start(text: str, start: int, end: int) -> int:
    """Where a phone number starts, with the bracket around its first digits and its plus sign."""
    closing = CLOSING.get(text[start - 1 : start])
    if closing and text.find(closing, start, end) >= 0:
        start -= 1
    return start - (text[start - 1 : start] == "+")


def span_features(text: str, span: Span) -> list[float]:
    """The format of a proposed span and what stands around it."""
    inside = text[span.start : span.end]
    groups = re.findall("[0-9]+", inside)
    digits = "".join(groups)
    # By length, then the last three digits: 3255 stands for 255.
    largest = max((min(len(group.lstrip("0")), 4) * 1000 + int(group[-3:]) for group in groups), default=0)
    separators = set(re.findall(r"[^\w\s]|\s", inside))
    before = text[max(0, span.start - CUE_REACH) : span.start]
    after = text[span.end : span.end + CUE_REACH]
    last_label = re.split(r"[^A-Za-z0-9-]+", inside)[-1]
    return [
        *[float(span.kind == kind) for kind in range(len(KINDS))],
        float(len(digits)),
        float(len(groups)),
        float(max(map(len, groups), default=0)),
        float(len(groups[-1]) if groups else 0),
        float(largest),
        float(len(groups) == 4 and largest <= 3255),
        float(bool(digits) and _passes_luhn(digits)),
        float(len(separators)),
        float(inside[0] in "(0"),
        float(bool(re.search(r"[(\[{]", inside))),
        float(last_label.isalpha() and 2 <= len(last_label) <= 6),
        float(bool(CUES[span.kind].search(before))),
        float(after[:1].isalnum()),
        float(inside[0] == "+"),
        float("." in inside),
        float(_digits_at_end(before.rstrip(SEPARATORS))),
        float(_digits_at_end(after.lstrip(SEPARATORS)[::-1])),
    ]


def _digits_at_end(text: str) -> int:
    return len(text) - len(text.rstrip("0123456789"))


class SpanModel(NamedTuple):
    """Trees over span features and the probability from which each kind is accepted."""

    trees: BoostedTrees
    thresholds: np.ndarray

    def accepted(self, text: str, taken: list[Span]) -> list[Span]:
        """Proposed spans that pass, the likeliest first where they overlap, none over ``taken``."""
        covered = Covered(taken)
        proposed = [span for span in proposed_spans(text) if covered.leaves(span)]
        if not proposed:
            return []
        chances = self.trees.probability(np.array([span_features(text, span) for span in proposed]))
        passing = [(-chance, span) for chance, span in zip(chances, proposed, strict=True) if chance >= self.thresholds[span.kind]]
        chosen = []
        for _, span in sorted(passing):
            if covered.leaves(span):
                covered.add(span)
                chosen.append(span)
        return sorted(chosen)


class Covered:
    """Parts of a text that are taken, as separate stretches in order."""

    def __init__(self, spans: list[Span]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for span in sorted(spans):
            if self.ends and span.start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], span.end)
            else:
                self.starts.append(span.start)
                self.ends.append(span.end)

    def leaves(self, span: Span) -> bool:
        """Whether the span is free of all stretches."""
        after = bisect(self.starts, span.start)
        return not (after and self.ends[after - 1] > span.start) and not (
            after < len(self.starts) and self.starts[after] < span.end
        )

    def add(self, span: Span) -> None:
        """Take a free span."""
        at = bisect(self.starts, span.start)
        self.starts.insert(at, span.start)
        self.ends.insert(at, span.end)


#: Thresholds are multiples of one part in so many.
CHANCE_STEPS = 10_000


def fitted_spans(docs: DataFrame, precision: float = 0.99) -> SpanModel | None:
    """Learn from all documents what else is personal data.

    No document is labelled, so examples are made from the fixed formats: each match is
    rewritten where it stands in forms that those formats miss (true), and in the same forms
    with wrong check digits, parts or grouping (false). Equal examples are kept once, with
    their number as weight. Four fifths of the examples fit the trees; on the rest each kind
    gets the lowest threshold with at least ``precision``.

    None if there is too little to learn from; then only the fixed formats count.
    """
    example = ["features", "label", "kind", "part"]

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter((tuple(features), *others) for text in batch["text"] for features, *others in _made_examples(text or ""))
            yield pd.DataFrame([(*row, float(count)) for row, count in found.items()], columns=[*example, "weight"])

    made = docs.select("text").mapInPandas(examples, "features array<double>, label double, kind int, part int, weight double")
    made = stored(made.groupBy(*example).agg(F.sum("weight").alias("weight")), "span-examples")
    fit_on, rest = made.where("part > 0"), made.where("part = 0")
    if fit_on.select("label").distinct().count() < 2 or rest.isEmpty():
        return None
    trees = fitted_trees(fit_on, depth=5)

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                steps = np.floor(trees.probability(np.stack(batch["features"])) * CHANCE_STEPS).astype(int)
                yield pd.DataFrame({"kind": batch["kind"], "step": steps, "right": batch["label"] * batch["weight"], "all": batch["weight"]})

    steps = rest.mapInPandas(judged, "kind int, step int, right double, all double").groupBy("kind", "step")
    # At most one row per kind and step.
    steps = steps.agg(F.sum("right").alias("right"), F.sum("all").alias("all")).toPandas().sort_values("step", ascending=False)
    thresholds = np.full(len(KINDS), np.inf)
    for kind, own in steps.groupby("kind"):
        good = own["step"][own["right"].cumsum() >= precision * own["all"].cumsum()]
        if len(good):
            thresholds[kind] = max(0.5, good.iloc[-1] / CHANCE_STEPS)
    return SpanModel(trees, thresholds)


def _made_examples(text: str) -> list[tuple[list[float], float, int, int]]:
    rows = []
    for span in fixed_format_spans(text):
        value = text[span.start : span.end]
        chance = random.Random(value)  # a repeated task makes the same examples
        part = chance.randrange(5)
        rewritten, spoiled = _rewritten(span.kind, value, chance), _spoiled(span.kind, value, chance)
        made = [(rewritten, [Span(0, span.kind, len(rewritten))]), (spoiled, [])]
        if span.kind != EMAIL:
            made += [_among_others(span.kind, value, chance) for _ in range(12)]
        before, after = text[max(0, span.start - CUE_REACH) : span.start], text[span.end : span.end + 1]
        for form, true in made:
            around, at = f"{before}{form}{after}", len(before)
            taken = Covered(fixed_format_spans(around))
            rows += [
                (span_features(around, found), float(found._replace(start=found.start - at, end=found.end - at) in true), found.kind, part)
                for found in proposed_spans(around)
                if found.start < at + len(form) and at < found.end and taken.leaves(found)
            ]
    return rows


def _among_others(kind: int, value: str, chance: random.Random) -> tuple[str, list[Span]]:
    """The value in a row with one or two invented numbers, and which parts are personal data."""
    numbers = [(kind, value), *[_invented(chance) for _ in range(chance.randint(1, 2))]]
    chance.shuffle(numbers)
    between, row, true = chance.choice((" ", " ", ", ", " / ")), "", []
    for one, number in numbers:
        row += between if row else ""
        if one is not None:
            true.append(Span(len(row), one, len(row) + len(number)))
        row += number
    return row, true


def _invented(chance: random.Random) -> tuple[int | None, str]:
    """A number of some kind, or of none: amounts, or a card number with a wrong check digit."""
    kind = chance.choice((IP, CARD, PHONE, None))
    if kind == IP:
        return kind, ".".join(str(chance.randint(0, 255)) for _ in range(4))
    if kind == PHONE:
        return kind, f"+{chance.randint(1, 99)} ({chance.randint(200, 999)}) {chance.randint(200, 999)}-{chance.randint(1000, 9999)}"
    if kind is None and chance.random() < 0.7:
        count = chance.choice((1, 5, 15))
        most = 10 ** chance.randint(1, 12 if count == 1 else 3)
        return kind, chance.choice((" ", ", ")).join(str(chance.randrange(most)) for _ in range(count))
    digits = str(chance.randint(10**14, 10**15 - 1))
    right = next(digit for digit in "0123456789" if _passes_luhn(digits + digit))
    digits += right if kind == CARD else str((int(right) + chance.randint(1, 9)) % 10)
    return kind, chance.choice(("", " ", "-")).join(re.findall("[0-9]{4}", digits))


def _rewritten(kind: int, value: str, chance: random.Random) -> str:
    """The same data in a form that the fixed formats don't know."""
    if kind == EMAIL:
        local, host = value.split("@")
        sign, dot = chance.choice(((" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."), ("(at)", ".")))
        return f"{local}{sign}{host.replace('.', dot)}"
    if kind == IP:
        return value.replace(".", chance.choice(("[.]", " . ", "(.)")))
    digits = _digits(value)
    if kind == CARD:
        return chance.choice((".", "/", " - ")).join(re.findall("[0-9]{1,4}", digits))
    area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return chance.choice((f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"{area} {first} {last}"))


def _spoiled(kind: int, value: str, chance: random.Random) -> str:
    """Something that looks alike but isn't personal data: amounts, dates, versions, failed checks."""
    if kind == EMAIL:
        host = re.sub("[^0-9.]", "7", value.split("@")[1])
        return f"{value.split('@')[0]} (at) {host}"
    if kind == IP:
        parts = value.split(".")
        parts[chance.randrange(4)] = str(chance.randint(256, 999))
        return chance.choice(("[.]", " . ", "(.)")).join(parts)
    digits = _digits(value)
    if kind == CARD:
        wrong = digits[:-1] + str((int(digits[-1]) + chance.randint(1, 9)) % 10)
        return chance.choice((".", "/", " - ")).join(re.findall("[0-9]{1,4}", wrong))
    day = f"20{digits[-2:]}-{chance.randint(1, 12):02}-{chance.randint(1, 28):02}"
    amount = ",".join(re.findall("[0-9]{3}", digits + digits)[:4])
    return chance.choice((day + " " + day, day.replace("-", "/") + " - " + day[:4], amount, digits, f"{digits[:2]}.{digits[2:]}"))


def personal_spans(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """All personal data in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``fixed`` (matches of the fixed formats, which may overlap
    between kinds) and ``spans`` (those and the further ones that ``model`` accepts). Both
    are arrays of ``(kind, start, end)`` by place; offsets are code points. NULL and empty
    texts have none; an empty table gives no rows.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fixed = [fixed_format_spans(text or "") for text in batch["text"]]
            every = [_all_spans(text or "", own, model) for text, own in zip(batch["text"], fixed, strict=True)]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fixed": map(_rows, fixed), "spans": map(_rows, every)})

    span = "array<struct<kind: string, start: int, end: int>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(find, f"doc_id long, fixed {span}, spans {span}")


def _all_spans(text: str, fixed: list[Span], model: SpanModel | None) -> list[Span]:
    return sorted(fixed + model.accepted(text, fixed)) if model else fixed


def _rows(spans: list[Span]) -> list[dict]:
    return [{"kind": KINDS[span.kind], "start": span.start, "end": span.end} for span in spans]


def redacted(text: Column, model: SpanModel | None) -> Column:
    """The text with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]`` in place of personal data.

    Overlapping spans are replaced together, by the kind of the first. NULL stays NULL.
    """

    def redact(text: str | None) -> str | None:
        if not text:
            return text
        parts, done = [], 0
        for span in _all_spans(text, fixed_format_spans(text), model):
            if span.start >= done:
                parts += [text[done : span.start], f"[{KINDS[span.kind].upper()}]"]
            done = max(done, span.end)
        return "".join([*parts, text[done:]])

    @F.pandas_udf("string")
    def redact_all(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(text) for text in texts], dtype=object)

    return redact_all(text)
