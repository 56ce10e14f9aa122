"""Importance resampling: draw the documents that look most like a target text collection.

Runs of one to three terms are hashed into ``BUCKETS`` buckets. The gain of a
bucket is the logarithm of how much more often the target uses it than the
corpus does, and a document's weight is the sum of the gains of its runs. Adding
noise from a Gumbel distribution to the weights and taking the highest scores
draws documents without replacement, in proportion to their importance. The
noise is a hash of the document's id, so reruns draw the same documents.

Nothing is sorted to find the draw. The scores are stored, and exact counts of
the rows above a few thresholds narrow down the lowest score drawn, then the last
id among the documents with that score. Only the drawn rows are partitioned by
range and ranked.

Defined results for odd input: NULL and blank texts have no runs and weight 0; a
NULL id adds noise as an empty id does and ranks last among equal scores; repeated rows each
get a result, and ranks among rows of equal score and id are arbitrary; an empty target gives
gains from the corpus alone; other columns do not matter.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import map_texts, read_table, written
from ledgerline.llm.terms import terms_of
from ledgerline.operators.common import assign_sequential_ids

BUCKETS = 10_000
RUN_TERMS = 3
MIN_TERMS = 20
DRAWN_PERCENT = 5
SEED = 42
#: Terms whose runs are hashed at once; bounds the memory that a long text takes.
TERMS_AT_ONCE = 1 << 16
#: Thresholds that one count job tries.
CUTS = 31


def run_buckets(terms: list[bytes]) -> Iterator[np.ndarray]:
    """The buckets of all runs of one to ``RUN_TERMS`` terms.

    The checksum of a run continues that of the run without its last term.
    """
    for start in range(0, len(terms), TERMS_AT_ONCE):
        part = terms[start : start + TERMS_AT_ONCE + RUN_TERMS - 1]
        spaced = [b" " + term for term in part]
        sums = list(map(crc32, part))
        for n in range(RUN_TERMS):
            if n:
                sums = list(map(crc32, spaced[n:], sums))
            yield np.array(sums[:TERMS_AT_ONCE], np.int64) % BUCKETS


def count_runs(texts: DataFrame) -> np.ndarray:
    """How many runs of all ``text`` values fall in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for buckets in run_buckets(terms_of(text.as_py())):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "runs"])

    found = texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, runs long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():  # a row per bucket at most
        counts[row.bucket] = row.runs
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    corpus_all, target_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([
        math.floor(1000 * math.log((t + 1) * corpus_all / ((s + 1) * target_all))) for s, t in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, from a hash of the id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def score_documents(docs: DataFrame, target: DataFrame, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_terms``, ``n_features`` (runs), ``weight`` and ``score`` of every document."""
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(count_runs(docs), count_runs(target)))  # fixed size

    def make() -> Callable[[bytes], tuple]:
        def weigh(text: bytes) -> tuple:
            terms = terms_of(text)
            n_runs = weight = 0
            for buckets in run_buckets(terms):
                n_runs += len(buckets)
                weight += int(gains.value[buckets].sum())
            return len(terms), n_runs, weight

        return weigh

    texts = docs.select("doc_id", F.col("text").cast("binary"))
    weighed = map_texts(texts, make, "n_terms long, n_features long, weight long", ["doc_id"])
    return weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))


def threshold(rows: DataFrame, value: Column, wanted: int) -> int:
    """The largest number that the ``value`` (long) of at least ``wanted`` rows reaches, for 1 to all rows."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        cuts = sorted({low + max(1, (high - low) * i // (CUTS + 1)) for i in range(1, CUTS + 1)} | {high})
        reached = rows.agg(*[F.count(F.when(value >= cut, 1)) for cut in cuts]).first()
        passed = sum(count >= wanted for count in reached)
        low, high = cuts[passed - 1] if passed else low, cuts[passed] - 1 if passed < len(cuts) else high
    return low


def draw(scored: DataFrame, wanted: int) -> DataFrame:
    """``scored`` with ``rank`` 1 to ``wanted`` for the rows of the highest ``score``, ties by ``doc_id``; else NULL.

    ``scored`` is a stored table, since it is counted repeatedly. Rows whose
    ``eligible`` column is false are never drawn.
    """
    eligible = scored.where("eligible")
    unranked = F.lit(None).cast("long")
    if wanted < 1:
        return scored.withColumn("rank", unranked)
    lowest = threshold(eligible, F.col("score"), wanted)
    above = eligible.where(F.col("score") > lowest).count()
    # Among equal scores, smaller ids come first.
    early = -F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    last = threshold(eligible.where(F.col("score") == lowest), early, wanted - above)
    drawn = F.col("eligible") & ((F.col("score") > lowest) | ((F.col("score") == lowest) & (early >= last)))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = assign_sequential_ids(scored.where(drawn), order, 0, "rank", persist=written)
    # Repeats of the last id may reach beyond the number wanted.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", unranked))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_terms: int = MIN_TERMS) -> DataFrame:
    """Scores of all documents, and ranks of the ``percent`` of those with ``min_terms`` terms that are drawn."""
    scored = score_documents(docs, target).withColumn("eligible", F.col("n_terms") >= min_terms)
    scored = written(scored, "importance-scores")
    return draw(scored, percent * scored.where("eligible").count() // 100)


def resampling_report(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every document of the corpus for the benchmark's kind of text, and the twentieth drawn."""
    drawn = resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
