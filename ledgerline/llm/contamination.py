"""Benchmark decontamination: find documents that carry test items.

Every word trigram of a test item is a seed: an edit breaks the trigrams that it
touches, and nothing tells beforehand which ones a copy keeps. The stretch of a
document around shared seeds is aligned with the item by Smith-Waterman over
words, which tolerates replaced, added and removed words. The score is the best
local alignment (one for an equal word, minus a half for a different, added or
removed one) over the item's length. A copy without three words in a row of its
item has no seed and is not found.

The corpus is scanned once. A bitmap of fixed size tells the scan which trigrams
matter at all; exact joins follow, so a full bitmap costs time and never results.

Words are compared in lower case and without outer punctuation. Defined results
for odd input: NULL and blank texts, and items of fewer than three words, match
nothing; repeated documents give one row per id and item; other columns do not
matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table, row_key, written

GRAM_WORDS = 3
MIN_SCORE = 0.4
DIFFERENT = 0.5

#: The bitmap has this many 64-bit cells (8 MB), whatever the size of the benchmark.
BITMAP_CELLS = 1 << 20
REMEMBERED_WORDS = 1 << 18
#: Words of document stretches that a task holds before it passes them on.
WORDS_AT_ONCE = 1 << 18

_MIX = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_OUTER = " .,;:!?\"'()[]{}<>|*#$%&-_"


class WordMarks(dict):
    """Hashes of words as they are compared; 0 for bare punctuation. Keeps recent words only."""

    def __missing__(self, word: str) -> int:
        bare = word.lower().strip(_OUTER)
        mark = self[word] = xxhash.xxh64_intdigest(bare.encode("utf-8", "replace")) if bare else 0
        return mark

    def of(self, text: str | None) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        words = (text or "").split()
        marks = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        return marks[marks != 0]


_marks = WordMarks()


def grams_of(marks: np.ndarray) -> np.ndarray:
    """A hash for each run of three words."""
    if len(marks) < GRAM_WORDS:
        return np.zeros(0, np.uint64)
    mixed = marks[:-2] * _MIX[0] + marks[1:-1] * _MIX[1] + marks[2:] * _MIX[2]
    return (mixed ^ (mixed >> np.uint64(29))) * _MIX[1]


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """The best local alignment score of two word sequences."""
    steps = DIFFERENT * np.arange(1, len(passage) + 1)
    scores, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        row = np.maximum(scores[:-1] + np.where(passage == word, 1.0, -DIFFERENT), scores[1:] - DIFFERENT)
        row = np.maximum(np.maximum.accumulate(np.maximum(row, 0.0) + steps) - steps, 0.0)
        scores[1:] = row
        best = max(best, float(row.max()))
    return best


def _bitmap(grams: DataFrame) -> np.ndarray:
    """One bit per trigram hash, by its upper 26 bits; at most ``BITMAP_CELLS`` rows reach the driver."""
    cell = F.shiftrightunsigned("gram", 44)
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(gram, 38) & 63 as int))")
    cells = grams.groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bitmap = np.zeros(BITMAP_CELLS, np.uint64)
    bitmap[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def _listed(bitmap: np.ndarray, grams: np.ndarray) -> np.ndarray:
    cells = bitmap[(grams >> np.uint64(44)).astype(np.int64)]
    return (cells >> ((grams >> np.uint64(38)) & np.uint64(63))) & np.uint64(1) == 1


def _item_words(items: DataFrame) -> DataFrame:
    """``item_id`` and ``words`` (hashes) of each test item."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = [_marks.of(text).view(np.int64) for text in frame["text"]]
            yield pd.DataFrame({"item_id": frame["item_id"], "words": words})

    return items.select(F.col("item_id").cast("long"), "text").mapInPandas(run, "item_id long, words array<long>")


def _item_grams(words: DataFrame) -> DataFrame:
    """``item_id`` and ``gram`` for every trigram of the test items."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for item, marks in zip(frame["item_id"], frame["words"]):
                grams = grams_of(np.asarray(marks, np.int64).view(np.uint64))
                yield pd.DataFrame({"item_id": item, "gram": grams.view(np.int64)})

    return words.mapInPandas(run, "item_id long, gram long").distinct()


def _reach(n_words: int, min_score: float) -> int:
    """How far a copy of an item can stretch: beyond that, added words cost more than the score allows."""
    return math.ceil(n_words * (3 - 2 * min_score))


def _seed_stretches(docs: DataFrame, bitmap: np.ndarray, reach: int) -> DataFrame:
    """Stretches of documents with listed trigrams (``grams`` at ``places``) and ``reach`` words on both sides."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    names = ["doc_id", "passage", "grams", "places"]
    kinds = [pa.int64(), *[pa.list_(pa.int64())] * 3]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for doc, text in zip(batch.column(0), batch.column(1)):
                marks = _marks.of(text.as_py())
                grams = grams_of(marks)
                places = np.flatnonzero(_listed(shared.value, grams))
                while len(places):
                    part, places = np.split(places, [np.searchsorted(places, places[0] + reach, "right")])
                    start = max(0, part[0] - reach)
                    passage = marks[start : part[-1] + GRAM_WORDS + reach]
                    rows.append((doc.as_py(), passage.view(np.int64), grams[part].view(np.int64), part - start))
                    held += len(passage)
                    if held >= WORDS_AT_ONCE:
                        yield packed(rows)
                        rows, held = [], 0
            if rows:
                yield packed(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, passage array<long>, grams array<long>, places array<long>"
    )


def find_contamination(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id``, ``item_id`` and ``score`` for each test item that a document carries.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    """

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            scores = []
            for words, passage, first, last in zip(frame["words"], frame["passage"], frame["first"], frame["last"]):
                reach = _reach(len(words), min_score)
                near = passage[max(0, first - reach) : last + GRAM_WORDS + reach]
                # No alignment has more equal words than the passage shares with the item.
                most = np.isin(words, near).sum() / len(words)
                scores.append(align(words, near) / len(words) if most >= min_score else 0.0)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "item_id": frame["item_id"], "score": scores})

    words = written(_item_words(items), "item-words")
    grams = written(_item_grams(words), "item-grams")
    longest = words.agg(F.coalesce(F.max(F.size("words")), F.lit(0))).first()[0]
    stretches = _seed_stretches(docs, _bitmap(grams), _reach(longest, min_score))
    stretches = written(stretches.withColumn("stretch", F.monotonically_increasing_id()), "seed-stretches")
    hits = stretches.select("stretch", F.explode(F.arrays_zip(F.col("grams").alias("gram"), F.col("places").alias("place"))).alias("hit"))
    pairs = hits.select("stretch", "hit.*").join(grams, "gram").groupBy("stretch", "item_id")
    pairs = pairs.agg(F.min("place").alias("first"), F.max("place").alias("last"))
    pairs = pairs.join(stretches.select("stretch", "doc_id", "passage"), "stretch").join(words, "item_id")
    scored = pairs.select("doc_id", "item_id", "words", "passage", "first", "last").mapInPandas(
        score, "doc_id long, item_id long, score double"
    )
    scored = scored.where(F.col("score") >= min_score)
    return scored.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def drop_contaminated(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that carry no test item."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    found = find_contamination(keyed, items, min_score).select(F.col("doc_id").alias("found_key")).distinct()
    return docs.join(found, row_key() == F.col("found_key"), "left_anti")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus that carries a benchmark item, with the item and the score."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
