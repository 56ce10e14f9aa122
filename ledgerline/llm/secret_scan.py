"""Secret scanning: credentials and high-entropy strings in text.

Three patterns find assigned credentials, access-key ids and long hexadecimal
strings. Beyond them, every long run of key characters is a candidate. A window
slides over the candidate's stretches of each character class, and the Shannon
entropy of the window follows from counts that change by one character in and
one out. Windows above the class's threshold make a span. Parts
that look random and are harmless, such as UUIDs, dates and placeholders, are cut
out first; what stands beside them is scanned.

A span is ``kind:start:end`` in code points, end exclusive. Defined results for
odd input: a NULL text is empty and has no spans; repeated rows each get a
result; other columns do not matter.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.common import map_texts, read_table

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: Per character class: its characters, the window length, the least entropy in
#: bits, and character kinds that a window must mix to be a key and not a word.
CLASSES = (
    (re.compile(r"[0-9a-fA-F]+"), 20, 2.8, (str.isdigit, str.isalpha)),
    (re.compile(r"[A-Z0-9]+"), 20, 3.3, (str.isdigit, str.isupper)),
    (re.compile(r"[a-z0-9]+"), 20, 3.3, (str.isdigit, str.islower)),
    (re.compile(r"[A-Za-z0-9+/_-]+"), 20, 3.6, (str.isdigit, str.isupper, str.islower)),
)
#: Harmless parts that look random, with a separator on each side: UUIDs, dates, counting sequences, placeholders.
HARMLESS = re.compile(
    r"[-_/]?(?:(?<![a-z0-9])[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}(?![a-z0-9])"
    r"|(?:19|20)[0-9]{2}[-/][01][0-9][-/][0-3][0-9]"
    r"|example|placeholder|changeme|0123456789|abcdefgh|x{4,})[-_/]?",
    re.IGNORECASE,
)
#: Names and paths made of words, each perhaps with a number at its end.
WORDY = re.compile(r"([a-z]*[0-9]{0,4}[-_/])+[a-z]*[0-9]{0,4}", re.IGNORECASE)


def suspect_parts(run: str) -> list[tuple[int, str]]:
    """What is left of ``run`` without its harmless parts, each piece with its start."""
    edges = [0, *(edge for m in HARMLESS.finditer(run) for edge in m.span()), len(run)]
    parts = [(start, run[start:end]) for start, end in zip(edges[::2], edges[1::2])]
    return [(start, part) for start, part in parts if part and not part.isalpha() and not WORDY.fullmatch(part)]


def random_stretches(run: str) -> list[tuple[int, int]]:
    """Stretches of ``run`` that windows of high entropy cover, by character class, merged."""
    found = []
    for characters, width, least, mixed in CLASSES:
        terms = [0.0, *(n * math.log2(n) for n in range(1, width + 1))]
        for part in characters.finditer(run):
            text = part.group()
            if len(text) < width:
                continue
            counts = Counter(text[:width])
            total = sum(terms[n] for n in counts.values())
            for end in range(width, len(text) + 1):
                if end > width:
                    gone, come = text[end - width - 1], text[end - 1]
                    total += terms[counts[gone] - 1] - terms[counts[gone]]
                    counts[gone] -= 1
                    total += terms[counts[come] + 1] - terms[counts[come]]
                    counts[come] += 1
                if math.log2(width) - total / width >= least:
                    window = text[end - width : end]
                    if all(any(map(kind, window)) for kind in mixed):
                        found.append((part.start() + end - width, part.start() + end))
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """All spans of a text as (start, kind, end), sorted; ``kind`` counts along ``KINDS``."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m.group()) >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted((start, end) for start, _, end in spans)
    starts, reached = [start for start, _ in known], list(accumulate((end for _, end in known), max))
    for candidate in CANDIDATE.finditer(text):
        for offset, part in suspect_parts(candidate.group()):
            at = candidate.start() + offset
            for start, end in random_stretches(part):
                before = bisect_right(starts, at + start)
                if not before or reached[before - 1] < at + end:
                    spans.append((at + start, 3, at + end))
    return sorted(spans)


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _describe() -> Callable[[str], tuple]:
    def describe(text: str) -> tuple:
        spans = find_secrets(text)
        base = [span for span in spans if span[1] < 3]
        counts = [sum(span[1] == kind for span in base) for kind in range(3)]
        return *counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)

    return describe


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): counts of the pattern spans, their digest and all spans."""
    schema = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(docs.select("doc_id", "text"), _describe, schema, ["doc_id"])


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document of the corpus."""
    return scan_secrets(read_table(spark, root, "documents"))
