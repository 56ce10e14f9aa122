"""Removal of long repeated strings, by bucket passes over text suffixes.

A byte goes if a string of ``LENGTH`` bytes that covers it starts anywhere else
in the corpus too. That is a question about suffixes sorted by their first
``LENGTH`` bytes: equal neighbours are the repeated strings. The sort is a
radix sort by most significant digits that stops at that depth, and a suffix
leaves it as soon as its bucket holds nothing else. Three passes suffice:

1. Suffixes are bucketed by one digit: the ``DIGIT``-byte string inside their
   first ``LENGTH`` bytes that has the smallest hash. Equal strings have the same
   one at the same place. Neighbouring suffixes share it, so they travel as one
   run, and about one row in a hundred bytes is shuffled. Most buckets hold one run.
2. Runs are bucketed by all the bytes that their suffixes cover. Equal runs are
   repeated as a whole, which settles the inside of every copy.
3. What is left lies at the edges of copies. One run of each kind is resolved
   suffix by suffix, bucketed by all ``LENGTH`` bytes.

Strings are compared by two 64-bit hashes, of the digit and of the whole. Hot
strings are counted before they are shuffled, and no bucket is collected in one
place. Each step's tables are removed once the next step is stored.

Defined results for odd input: a NULL text is empty; texts shorter than
``LENGTH`` bytes stay whole; a repeated row repeats its whole text and so loses
it; other columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import StepTables, read_table

LENGTH = 200
DIGIT = 56
#: Bytes that a task hashes at once; longer texts are taken in overlapping stretches.
BYTES_AT_ONCE = 1 << 20

_random = np.random.default_rng(20240301)
_VALUES = _random.integers(0, 1 << 64, 256, np.uint64, endpoint=False)
_BASE = 0x9E3779B97F4A7C15
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)
_HIGH = np.uint64(0xFFFFFFFF00000000)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_UP = _powers(_BASE, 2 * BYTES_AT_ONCE + 2 * LENGTH)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 2 * BYTES_AT_ONCE + 2 * LENGTH)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _SPREAD
    return values ^ (values >> np.uint64(29))


class Hashes:
    """Hashes of all substrings of a byte buffer, from one running sum."""

    def __init__(self, data: bytes):
        values = _VALUES[np.frombuffer(data, np.uint8)]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _UP[: len(values)])))

    def of(self, starts: np.ndarray, length) -> np.ndarray:
        return _mixed((self.sums[starts + length] - self.sums[starts]) * _DOWN[starts])


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def suffix_runs(data: bytes) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes with the same digit: first start, count, digit hash and covered-bytes hash."""
    hashes = Hashes(data)
    digits = hashes.of(np.arange(len(data) - DIGIT + 1), DIGIT)
    places = np.arange(len(digits), dtype=np.uint64)
    least = _window_minimum((digits & _HIGH) | places, LENGTH - DIGIT + 1) & ~_HIGH
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    count = np.diff(np.concatenate((first, [len(least)])))
    at = least[first].astype(np.int64)
    covered = hashes.of(first, count + LENGTH - 1)
    return first, count, digits[at], _mixed(covered + (at - first).astype(np.uint64) * _SPREAD)


def _stretches(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Overlapping stretches of a text that together hold each of its long strings once."""
    for start in range(0, len(data) - LENGTH + 1, BYTES_AT_ONCE):
        yield start, data[start : start + BYTES_AT_ONCE + LENGTH - 1]


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with a key of the whole row, so equal ids with different texts stay apart."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")


def _bytes(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode("utf-8", "replace")


def _all_runs(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                parts = []
                for key, text in zip(batch.column(0)[at : at + 500].to_numpy(), batch.column(1)[at : at + 500]):
                    for start, data in _stretches(_bytes(text)):
                        first, count, digit, covered = suffix_runs(data)
                        parts.append((np.full(len(first), key), first + start, count, digit, covered))
                if parts:
                    keys, first, count, digit, covered = map(np.concatenate, zip(*parts))
                    columns = [keys, first, count.astype(np.int32), digit.view(np.int64), covered.view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "first", "n", "digit", "covered"])

    return _keyed(docs).select("key", "text").mapInArrow(run, "key long, first long, n int, digit long, covered long")


def _suffixes(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Every suffix of the given runs, with the hash of its first ``LENGTH`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, own in zip(*batch.columns):
                data, parts = _bytes(text), []
                for piece in own.as_py():
                    first, n = piece["first"], piece["n"]
                    marks = Hashes(data[first : first + n + LENGTH - 1]).of(np.arange(n), LENGTH)
                    same = [np.full(n, piece[name]) for name in ("digit", "copied")]
                    parts.append((np.arange(first, first + n), marks, *same))
                starts, marks, digits, copied = map(np.concatenate, zip(*parts))
                columns = [np.full(len(starts), key.as_py()), starts, digits, marks.view(np.int64), copied]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "first", "digit", "mark", "copied"])

    listed = runs.groupBy("key").agg(F.collect_list(F.struct("first", "n", "digit", "copied")).alias("runs"))
    joined = _keyed(docs).join(listed, "key").select("key", "text", "runs")
    return joined.mapInArrow(run, "key long, first long, digit long, mark long, copied boolean")


def repeated_runs(docs: DataFrame, steps: StepTables) -> DataFrame:
    """``key``, ``first`` and ``n``: starts ``first`` to ``first + n - 1`` of repeated strings, by text."""
    runs = steps.keep(_all_runs(docs), "runs")
    shared = runs.groupBy("digit").agg(
        F.count("*").alias("members"), F.min("covered").alias("low"), F.max("covered").alias("high")
    )
    # Stored first: a join can split a hot key only if neither side is still being aggregated by it.
    shared = shared.where("members > 1").select("digit", (F.col("low") == F.col("high")).alias("alike"))
    alive = steps.keep(runs.join(steps.keep(shared, "shared-digits"), "digit"), "shared-runs")
    steps.drop("runs", "shared-digits")
    whole = alive.where("alike").select("key", "first", "n")

    mixed = alive.where("not alike")
    kinds = mixed.groupBy("digit", "covered").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "first", "n")).alias("one")
    )
    kinds = steps.keep(kinds.select("digit", "covered", "one.*", (F.col("copies") > 1).alias("copied")), "kinds")
    copied = kinds.where("copied").select("digit", "covered")
    whole = whole.unionByName(mixed.join(copied, ["digit", "covered"], "left_semi").select("key", "first", "n"))
    whole = steps.keep(whole, "whole-runs")
    steps.drop("shared-runs")

    suffixes = steps.keep(_suffixes(docs, kinds), "suffixes")
    steps.drop("kinds")
    # The suffixes of copied runs are settled; they only show which others they repeat.
    repeated = suffixes.groupBy("digit", "mark").agg(F.count("*").alias("members")).where("members > 1")
    repeated = steps.keep(repeated.select("digit", "mark"), "repeated-strings")
    edges = suffixes.where("not copied").join(repeated, ["digit", "mark"], "left_semi")
    edges = steps.keep(edges.select("key", "first", F.lit(1).alias("n")), "edges")
    steps.drop("suffixes", "repeated-strings")
    return whole.unionByName(edges)


def _kept_parts(size: int, runs: list[dict]) -> tuple[list[tuple[int, int]], int]:
    """The stretches of a text that no repeated string covers, and the number of removed stretches."""
    kept, done, spans = [], 0, 0
    end = -1
    for start, stop in sorted((r["first"], r["first"] + r["n"] + LENGTH - 1) for r in runs):
        if start > end:
            spans += 1
            if start > done:
                kept.append((done, start))
        end = max(end, stop)
        done = end
    if done < size:
        kept.append((done, size))
    return kept, spans


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): sizes, removed spans and the bytes that stay (``kept``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column(1), batch.column(2)):
                data = _bytes(text)
                parts, spans = _kept_parts(len(data), runs.as_py() or [])
                kept = b"".join(data[a:b] for a, b in parts)
                rows.append((len(data), len(data) - len(kept), spans, kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    steps = StepTables(docs.sparkSession, "repeated-strings")
    found = repeated_runs(docs, steps).groupBy("key").agg(F.collect_set(F.struct("first", "n")).alias("runs"))
    found = steps.keep(found, "found")
    steps.drop("whole-runs", "edges")
    joined = _keyed(docs).join(found, "key", "left").select(F.col("doc_id").cast("long"), "text", "runs")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated strings leaves of every document of the corpus."""
    cleaned = remove_repeats(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
