"""Personal data in text: patterns, and candidates judged by boosted trees.

Four patterns find e-mail addresses, IP addresses, payment cards and
international phone numbers. They miss what is written differently or runs into
its neighbours. So further generators propose candidates freely, overlapping
ones included: number groups, account numbers and spelled-out addresses.
Gradient-boosted trees score each candidate by its format and the words before
it. The threshold of each generator is set on held-out examples so that nearly
all candidates above it are right.

The training examples are written by ``labelled_examples`` from format rules
and random digits, since no corpus of labelled spans is at hand.

A span is ``kind:start:end`` in code points, end exclusive. Defined results for
odd input: a NULL text is empty and has no spans; repeated rows each get a
result; other columns do not matter.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.boosting import BoostedTrees
from ledgerline.llm.common import map_texts, read_table

KINDS = ("email", "ip", "card", "phone", "other")

EMAIL_TAIL = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
EMAIL_HEAD = re.compile(r"[A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

GENERATORS = (
    re.compile(r"(?<![\w+.-])\(?\+?[0-9]{1,4}\)?(?:[\x20.-]?\(?[0-9]{2,4}\)?){1,3}[\x20.-]?[0-9]{3,4}(?![\w-])"),
    re.compile(r"(?<!\w)[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?!\w)"),
    re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)"),
    re.compile(r"(?<!\w)[a-z0-9._-]{2,40}\x20?[\[(]at[\])]\x20?[a-z0-9-]{1,40}\x20?(?:\.|[\[(]dot[\])])\x20?[a-z]{2,10}", re.I),
)
SPELLED_OUT = re.compile(r"[\[(]at[\])]", re.I)
CUES = re.compile(r"phone|tel\b|tel[.:]|call|mobile|fax|contact|card|visa|iban|account|ssn|social|mail|reach", re.I)
COUNTER_CUES = re.compile(r"order|invoice|version|isbn|price|total|page|date|ref|serial|part|model|article|\bno\b|#", re.I)
CONTEXT_CHARS = 24
MIN_PRECISION = 0.95


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the four patterns as (kind, start, end), leftmost and not overlapping within a kind."""
    spans, done = [], 0
    for tail in EMAIL_TAIL.finditer(text):
        start = tail.start()
        while start > done and EMAIL_HEAD.match(text, start - 1):
            start -= 1
        if start < tail.start():
            spans.append((0, start, tail.end()))
            done = tail.end()
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m.group().split(".")):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = _digits(m.group())
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(_digits(m.group())) <= 15:
            spans.append((3, *m.span()))
    return spans


def _account_rest(text: str) -> int:
    """What an international account number leaves when divided by 97: 1 if its check digits are right."""
    packed = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in packed[4:] + packed[:4])) % 97


def features(text: str, generator: int, start: int, end: int) -> tuple[int, ...]:
    """Format and context of one candidate."""
    span, before = text[start:end], text[max(0, start - CONTEXT_CHARS) : start]
    digits = _digits(span)
    groups = re.findall(r"[0-9]+", span) or [""]
    return (
        generator,
        len(digits),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        "(" in span,
        span.startswith("+"),
        len(digits) >= 13 and luhn(digits),
        generator == 2 and _account_rest(span) == 1,
        bool(CUES.search(before)),
        bool(COUNTER_CUES.search(before)),
        len(set(digits)),
    )


def labelled_examples(seed: int = 7, n: int = 3000) -> list[tuple[str, int, int, int, int]]:
    """Made-up candidates in context: (text, generator, start, end, label).

    True ones follow phone, card and account formats; false ones are the dates,
    part numbers, amounts and counters that the generators also pick up.
    """
    draw = random.Random(seed)

    def number(shape: str) -> str:
        return "".join(str(draw.randrange(10)) if c == "9" else c for c in shape)

    def card() -> str:
        body = number("4" + "9" * 14)
        digits = next(body + str(d) for d in range(10) if luhn(body + str(d)))
        return draw.choice((digits, " ".join(digits[i : i + 4] for i in range(0, 16, 4))))

    def account() -> str:
        country, shape = draw.choice((("DE", "9" * 18), ("GB", "A" * 4 + "9" * 14), ("NL", "A" * 4 + "9" * 10), ("FR", "9" * 23)))
        body = "".join(draw.choice("ABCDEFGHKLMNPRSTW") if c == "A" else c for c in number(shape))
        whole = f"{country}{98 - _account_rest(f'{country}00{body}'):02d}{body}"
        return draw.choice((whole, " ".join(whole[i : i + 4] for i in range(0, len(whole), 4))))

    phones = ("+1 (999) 555-9999", "(999) 555-9999", "999-555-9999", "01999 999999", "+44 20 7999 9999", "999 555 9999")
    others = ("2099-09-09", "99.99.2029", "9999 9999", "1999 2009", "999-99999-9", "9999999", "9999 9999 9999 9999", "99999999")
    cues = ("phone ", "call ", "tel: ", "contact ", "mobile ", "card ", "account ")
    counters = ("order ", "invoice no ", "part ", "isbn ", "version ", "total ", "ref ", "page ")
    plain = ("the ", "and so ", "with this ", "in ", "we saw ")
    rows = []
    while len(rows) < n:
        label = draw.randrange(2)
        if label:
            body = draw.choice((lambda: number(draw.choice(phones)), card, account, lambda: "jo.doe [at] mail [dot] com"))()
            lead = draw.choice(cues + plain)
        else:
            body = draw.choice((number(draw.choice(others)), number("AB99 9999 9999 99")))
            lead = draw.choice(counters + plain)
        text = f"{lead}{body} then"
        for generator, pattern in enumerate(GENERATORS):
            rows += [(text, generator, *m.span(), label) for m in pattern.finditer(text) if len(m.group()) > 0.8 * len(body)]
    return rows


def train(seed: int = 7) -> tuple[BoostedTrees, list[float]]:
    """The candidate model and one threshold per generator, calibrated on examples it has not seen."""
    rows = labelled_examples(seed)
    x = np.array([features(*row[:4]) for row in rows], float)
    y = np.array([row[4] for row in rows], float)
    held = np.arange(len(rows)) % 3 == 0
    model = BoostedTrees().fit(x[~held], y[~held])
    scores = np.array([model.score(row) for row in x[held]])
    thresholds = []
    for generator in range(len(GENERATORS)):
        own = x[held][:, 0] == generator
        edges = [e for e in np.arange(0.5, 1.0, 0.01) if y[held][own & (scores >= e)].mean() >= MIN_PRECISION] if own.any() else []
        thresholds.append(float(edges[0]) if edges else 1.0)
    return model, thresholds


def find_personal_data(text: str, model: BoostedTrees, thresholds: list[float]) -> list[tuple[int, int, int]]:
    """All spans of a text as (kind, start, end), sorted; ``kind`` counts along ``KINDS``."""
    spans = pattern_spans(text)
    proposed = []
    for generator, pattern in enumerate(GENERATORS if SPELLED_OUT.search(text) else GENERATORS[:3]):
        for m in pattern.finditer(text):
            score = model.score(features(text, generator, *m.span()))
            if score >= thresholds[generator]:
                proposed.append((m.start() - m.end(), -score, *m.span()))
    if proposed:
        covered = bytearray(len(text))
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        # The longest goes first, so that no part of a number stands for all of it.
        for _, _, start, end in sorted(proposed):
            if covered.find(1, start, end) < 0:
                covered[start:end] = b"\1" * (end - start)
                spans.append((4, start, end))
    return sorted(spans)


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): counts of the pattern spans, their digest and all spans."""
    model, thresholds = train()

    def make() -> Callable[[str], tuple]:
        def describe(text: str) -> tuple:
            spans = find_personal_data(text, model, thresholds)
            base = [span for span in spans if span[0] < 4]
            counts = [sum(span[0] == kind for span in base) for kind in range(4)]
            return *counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)

        return describe

    schema = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return map_texts(docs.select("doc_id", "text"), make, schema, ["doc_id"])


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    return scan_personal_data(read_table(spark, root, "documents"))
