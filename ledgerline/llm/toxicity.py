"""Toxicity scores from a factorization machine over hashed terms.

The terms of a document are its words and their first letters, hashed into a
table of fixed size. Besides a weight, each term has a short vector, and the
products of two terms' vectors are their joint effect: an insult next to the
mention of a group weighs more than both apart, which additive weights miss.

The model learns from a bounded sample of the labelled training documents
(``TRAINING_DOCUMENTS``, chosen by hash); every document is scored on its whole
text. A third of the documents, by a checksum of their id, is held out of the
training. Labels, language, source and id are no inputs of a score.

Defined results for odd input: NULL and blank texts get the score of a text
without terms; labels of unknown documents and NULL labels are ignored; repeated
rows each get a result; other columns do not matter.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import map_texts, read_table

TERM_BITS = 18
PREFIXES = (4, 5)
N_FACTORS = 4
TRAINING_DOCUMENTS = 8192
MIN_ASSOCIATION = 20.0
EPOCHS = 40
BATCH = 128
RATE = 0.1
DECAY = 1e-4
TOXIC_FROM = 0.7
REMEMBERED_WORDS = 1 << 18

_OUTER = ".,;:!?\"'()[]{}<>|*#$%&-_"


class WordTerms(dict):
    """The table places of a word's terms, packed into one integer; keeps recent words only."""

    def __missing__(self, word: str) -> int:
        bare = word.lower().strip(_OUTER)
        terms = [f"={bare}", *(f"{n}{bare[:n]}" for n in PREFIXES)]
        packed = 0
        for term in terms:
            packed = packed << TERM_BITS | xxhash.xxh32_intdigest(term.encode("utf-8", "replace")) & (1 << TERM_BITS) - 1
        self[word] = packed
        return packed

    def of(self, text: str) -> np.ndarray:
        """The distinct terms of a text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        words = set(text.split())
        packed = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        mask = (1 << TERM_BITS) - 1
        return np.unique(np.concatenate([packed >> shift * TERM_BITS & mask for shift in range(1 + len(PREFIXES))]))


_terms = WordTerms()


def associated_terms(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Which terms go with the label beyond chance, by the log-likelihood ratio of their counts.

    Most of the terms in a few thousand documents are rare words that would fit
    the training labels by accident.
    """
    owner = np.repeat(labels, [len(row) for row in rows])
    terms = np.concatenate(rows)
    total = np.bincount(terms, minlength=1 << TERM_BITS).astype(float)
    toxic = np.bincount(terms, owner, 1 << TERM_BITS)
    share = labels.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = toxic * np.log(toxic / (total * share))
        ratio = np.nan_to_num(ratio) + np.nan_to_num((total - toxic) * np.log((total - toxic) / (total * (1 - share))))
    return 2 * ratio >= MIN_ASSOCIATION


class FactorizationMachine:
    """Logistic model of single terms and of term pairs, the latter through factor vectors."""

    def __init__(self, seed: int = 11):
        self.bias = 0.0
        self.weights = np.zeros(1 << TERM_BITS, np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.01, (1 << TERM_BITS, N_FACTORS)).astype(np.float32)
        self.known = np.zeros(1 << TERM_BITS, bool)

    def margin(self, terms: np.ndarray) -> float:
        terms = terms[self.known[terms]]
        vectors = self.factors[terms]
        pairs = 0.5 * float((vectors.sum(axis=0) ** 2).sum() - (vectors**2).sum())
        return self.bias + float(self.weights[terms].sum()) + pairs

    def score(self, terms: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(terms), -30, 30))))

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, seed: int = 11) -> FactorizationMachine:
        """Mini-batch AdaGrad over the terms that are associated with the label."""
        if not len(rows):
            return self
        self.known = associated_terms(rows, labels)
        rows = [row[self.known[row]] for row in rows]
        share = np.clip(labels.mean(), 0.001, 0.999)
        self.bias = float(np.log(share / (1 - share)))
        seen_weights = np.full(len(self.weights), 1e-6, np.float32)
        seen_factors = np.full(self.factors.shape, 1e-6, np.float32)
        order = np.random.default_rng(seed)
        for _ in range(EPOCHS):
            shuffled = order.permutation(len(rows))
            for at in range(0, len(rows), BATCH):
                chosen = shuffled[at : at + BATCH]
                sizes = [len(rows[i]) for i in chosen]
                terms, owner = np.concatenate([rows[i] for i in chosen]), np.repeat(np.arange(len(chosen)), sizes)
                vectors = self.factors[terms]
                sums = np.stack([np.bincount(owner, vectors[:, f], len(chosen)) for f in range(N_FACTORS)], axis=1)
                squares = np.bincount(owner, (vectors**2).sum(axis=1), len(chosen))
                margins = self.bias + np.bincount(owner, self.weights[terms], len(chosen))
                margins += 0.5 * ((sums**2).sum(axis=1) - squares)
                error = 1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[chosen]
                touched, place = np.unique(terms, return_inverse=True)
                slope = np.bincount(place, error[owner], len(touched)) / len(chosen) + DECAY * self.weights[touched]
                seen_weights[touched] += slope**2
                self.weights[touched] -= RATE * slope / np.sqrt(seen_weights[touched])
                for f in range(N_FACTORS):
                    pull = error[owner] * (sums[owner, f] - vectors[:, f])
                    slope = np.bincount(place, pull, len(touched)) / len(chosen) + DECAY * self.factors[touched, f]
                    seen_factors[touched, f] += slope**2
                    self.factors[touched, f] -= 0.1 * RATE * slope / np.sqrt(seen_factors[touched, f])
                self.bias -= RATE * float(error.mean())
        return self


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _collect_terms() -> Callable[[str], tuple]:
    return lambda text: (_terms.of(text).astype("<i4").tobytes(),)


def train(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Learn from at most ``TRAINING_DOCUMENTS`` labelled documents that are not held out."""
    marked = labels.where(F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id")))
    marked = marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "toxic", "text")
    rows = map_texts(texts, _collect_terms, "terms binary", ["doc_id", "toxic"]).orderBy("doc_id").collect()
    terms = [np.frombuffer(row.terms, "<i4").astype(np.int64) for row in rows]
    return FactorizationMachine().fit(terms, np.array([float(row.toxic > 0) for row in rows]))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # tables of fixed size

    def make() -> Callable[[str], tuple]:
        return lambda text: (shared.value.score(_terms.of(text)),)

    return map_texts(docs.select("doc_id", "text"), make, "score double", ["doc_id"])


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document of the corpus, by a model trained on its labels."""
    docs = read_table(spark, root, "documents")
    scored = score_toxicity(docs, train(docs, read_table(spark, root, "labels")))
    toxic = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", toxic.alias("predicted"))
