"""Quality scores from a kernel ridge model over document statistics.

A text is reduced to ``STATISTICS``: shares of character classes, lengths and
repetition of words and lines. Random Fourier features approximate a Gaussian
kernel over them, so a linear ridge regression on these features bends with the
data. Its normal equations are sums over documents: every task adds up its own
rows, and the driver solves one system of fixed size. Part of the training
documents stays out of the fit and calibrates the scores to probabilities by
isotonic regression over a histogram of fixed size.

All labelled training documents count; a third of the documents, by a checksum of
their id, is held out. Labels, language, source and id are no inputs of a score.
The texts are read once: training and scoring use the stored statistics.

Defined results for odd input: NULL and blank texts get the score of a text without
words; labels of unknown documents and NULL labels are ignored, and of repeated labels the
highest counts; if the labels are all equal, every score is their value, and 0.5
without labels; repeated rows each get a result; other columns do not matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import map_texts, read_table, written
from ledgerline.llm.toxicity import is_held_out

STATISTICS = (
    "log_bytes", "log_words", "word_length", "distinct_words", "distinct_runs", "distinct_lines", "line_words",
    "upper", "digits", "other_bytes", "spaces", "stops", "commas", "symbols", "marks", "brackets", "top_word",
)
N_FEATURES = 256
RIDGE = 1e-3
#: One training document in so many calibrates the scores instead of fitting them.
CALIBRATED = 4
BINS = 1024
#: Scores within one step of the calibration keep this much of their own order.
OWN_ORDER = 0.01
GOOD_FROM = 0.5

_CLASSES = {
    "upper": range(65, 91), "digits": range(48, 58), "other_bytes": range(128, 256), "spaces": b" \t\n\r\x0b\x0c", "stops": b".?!",
    "commas": b",;:", "symbols": b"#*$%&|<>@^~=+_\\/", "marks": b"!", "brackets": b"()[]{}",
}
_IN_CLASS = np.array([[byte in members for byte in range(256)] for members in _CLASSES.values()], float)


def statistics_of(text: bytes | str | None) -> np.ndarray:
    """The ``STATISTICS`` of a UTF-8 text."""
    found = np.zeros(len(STATISTICS))
    words = text.split() if text else []
    if not words:
        return found
    n = len(words)
    codes = np.fromiter(map(hash, words), np.int64, n)
    _, uses = np.unique(codes, return_counts=True)
    runs = codes[:-2] * 31 + codes[1:-1] * 17 + codes[2:]
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    classes = _IN_CLASS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    found[:7] = (
        np.log1p(len(text)), np.log1p(n), np.log1p(sum(map(len, words)) / n), len(uses) / n,
        len(np.unique(runs)) / len(runs) if len(runs) else 1, len(set(lines)) / len(lines), np.log1p(n / len(lines)),
    )
    # Most classes are rare, and their first occurrences tell most.
    found[7:-1] = np.sqrt(classes)
    found[-1] = uses.max() / n
    return found


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` (packed doubles) of every document."""

    def make() -> Callable[[bytes], tuple]:
        return lambda text: (statistics_of(text).tobytes(),)

    return map_texts(docs.select("doc_id", F.col("text").cast("binary")), make, "stats binary", ["doc_id"])


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), len(STATISTICS))


def summed(rows: DataFrame, add: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of what ``add`` gives for the statistics and labels of a batch: ``size`` numbers.

    Each task adds up its own batches, so only ``size`` numbers a task are shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += add(_unpacked(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "part"])

    total = np.zeros(size)
    parts = rows.select("stats", "label").mapInArrow(run, "place long, part double")
    # Rounding to exact decimals makes the sum the same in any order.
    for row in parts.groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,10)")).cast("double").alias("part")).collect():
        total[row.place] = row.part
    return total


class QualityModel:
    """Ridge regression on random Fourier features, then an isotonic map to probabilities."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        self.mean, self.spread = mean, spread
        self.waves = random.normal(0, 1 / np.sqrt(len(mean)), (len(mean), N_FEATURES))
        self.shifts = random.uniform(0, 2 * np.pi, N_FEATURES)
        self.weights = np.zeros(N_FEATURES + 1)
        self.places, self.chances = np.array([0.0]), np.array([0.5])

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.mean) / self.spread @ self.waves + self.shifts) * np.sqrt(2 / N_FEATURES)
        return np.column_stack([waves, np.ones(len(stats))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, -0.5, 1.5)

    def equations(self, stats: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The rows' part of the normal equations: the features' products with each other and with the labels."""
        rows = self.features(stats)
        return (rows.T @ np.column_stack([rows, labels])).ravel()

    def solve(self, sums: np.ndarray) -> None:
        system = sums.reshape(N_FEATURES + 1, N_FEATURES + 2)
        n_rows = system[-1, -2]
        self.weights = np.linalg.solve(system[:, :-1] + RIDGE * n_rows / N_FEATURES * np.eye(N_FEATURES + 1), system[:, -1])

    def histogram(self, stats: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Per bin of raw scores, the number of rows and the sum of their labels."""
        bins = ((self.raw(stats) + 0.5) / 2 * (BINS - 1)).astype(int)
        return np.concatenate([np.bincount(bins, minlength=BINS), np.bincount(bins, labels, BINS)])

    def calibrate(self, histogram: np.ndarray) -> None:
        """Isotonic regression: pool neighbouring bins until the share of label 1 never falls."""
        blocks: list[list[float]] = []
        for at, (rows, good) in enumerate(zip(histogram[:BINS], histogram[BINS:])):
            if rows:
                blocks.append([rows, good, rows * (at / (BINS - 1) * 2 - 0.5)])
                while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
                    last = blocks.pop()
                    blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
        if blocks:
            rows, good, places = np.array(blocks).T
            self.places, self.chances = places / rows, good / rows

    def score(self, stats: np.ndarray) -> np.ndarray:
        raw = self.raw(stats)
        return (1 - OWN_ORDER) * np.interp(raw, self.places, self.chances) + OWN_ORDER * (raw + 0.5) / 2


def train(stats: DataFrame, labels: DataFrame) -> QualityModel | float:
    """Learn from all labelled documents that are not held out; a single number if the labels are all equal."""
    marked = labels.where(F.col("quality").isNotNull() & ~is_held_out(F.col("doc_id")))
    marked = marked.groupBy("doc_id").agg((F.max("quality") > 0).cast("double").alias("label"))
    rows = written(stats.join(marked, "doc_id"), "labelled-statistics")
    width = len(STATISTICS)
    sums = summed(rows, lambda x, y: np.concatenate([[len(y), y.sum()], x.sum(axis=0), (x**2).sum(axis=0)]), 2 + 2 * width)
    n_rows, good = sums[:2]
    if good in (0, n_rows):
        return good / n_rows if n_rows else 0.5
    mean = sums[2 : 2 + width] / n_rows
    spread = np.sqrt(np.maximum(sums[2 + width :] / n_rows - mean**2, 1e-6))
    model = QualityModel(mean, spread)
    calibrated = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATED)) == 0
    model.solve(summed(rows.where(~calibrated), model.equations, (N_FEATURES + 1) * (N_FEATURES + 2)))
    model.calibrate(summed(rows.where(calibrated), model.histogram, 2 * BINS))
    return model


def score_quality(stats: DataFrame, model: QualityModel | float) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``document_statistics``."""
    if isinstance(model, float):
        return stats.select("doc_id", F.lit(model).alias("score"))
    shared = stats.sparkSession.sparkContext.broadcast(model)  # fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(_unpacked(batch.column(1))) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(run, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double")


def quality_score_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document of the corpus, by a model trained on its labels."""
    stats = written(document_statistics(read_table(spark, root, "documents")), "document-statistics")
    scored = score_quality(stats, train(stats, read_table(spark, root, "labels")))
    good = (F.col("score") >= GOOD_FROM).cast("int")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", good.alias("predicted"))
