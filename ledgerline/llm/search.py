"""Ranked lexical search: the highest-scoring documents for each query text.

A document's score adds up the impacts of the query terms that it holds. An
impact grows with how rare the term is in the corpus and with its count in the
document, and falls with the document's length; all of it is integer arithmetic.

The corpus is read once per block of queries, and the counts of the queries'
terms are stored. Tasks then index a few thousand documents at a time and answer
every query by MaxScore. Terms are taken from common to rare. As long as the most
that the common ones can add together stays below what a document needs to get
into the results, documents that hold only these are never looked at. Common
terms rarely reach their highest impacts in one document, so each index also
intersects the lists of neighbouring common terms and keeps the highest joint
impact. A query's bound combines single and joint maxima to the least sum, which
skips more than the single maxima do. Nothing in the results is approximate.

What a document needs is known from the start: a slice of the corpus is
searched first, and its results bound the final ones from below.

Defined results for odd input: NULL and blank texts match nothing; query rows that
share an id are one query with all their terms; a query without known terms has no
results; repeated documents each take a rank, and documents without an id come last
among equal scores; other columns do not matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table, written
from ledgerline.llm.terms import terms_of

RESULTS = 50
#: A block of queries has about this many terms (with repeats across queries), which bounds what tasks hold.
BLOCK_TERMS = 1 << 20
#: Documents in one index.
INDEXED_DOCS = 4096
#: So many of a query's most common terms are paired with their neighbour.
PAIRED_TERMS = 12
#: One document in so many is searched first.
SLICE = 16
#: Terms of documents that a task holds while it counts them.
TERMS_AT_ONCE = 1 << 20
NO_ID = (1 << 63) - 1


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id`` and ``term`` for every distinct term of the query texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1)):
                terms = sorted(set(terms_of(text.as_py())))
                yield pa.RecordBatch.from_arrays([pa.repeat(item, len(terms)), pa.array(terms, pa.binary())], ["item_id", "term"])

    texts = queries.select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "item_id long, term binary").distinct()


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``length`` in terms, and ``terms`` with their ``counts`` for each document with a term.

    Only terms in ``numbers`` are counted and stand under their numbers, which start at 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(numbers)  # bounded by the block of queries
    names = ["doc_id", "length", "terms", "counts"]

    def packed(ids: list, lengths: list[int], found: list[list[int]]) -> pa.RecordBatch:
        sizes = [len(terms) for terms in found]
        owner = np.repeat(np.arange(len(found)), sizes)
        flat = np.fromiter((term for terms in found for term in terms), np.int64, len(owner))
        keys, counts = np.unique(owner << 32 | flat, return_counts=True)
        ends = np.searchsorted(keys >> 32, np.arange(len(found) + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (keys & 0xFFFFFFFF, counts)]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), *lists], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            ids, lengths, found, held = [], [], [], 0
            for doc, text in zip(batch.column(0), batch.column(1)):
                terms = terms_of(text.as_py())
                if not terms:
                    continue
                ids.append(doc.as_py())
                lengths.append(len(terms))
                found.append(list(filter(None, map(number, terms))))
                held += len(found[-1])
                if held >= TERMS_AT_ONCE:
                    yield packed(ids, lengths, found)
                    ids, lengths, found, held = [], [], [], 0
            if ids:
                yield packed(ids, lengths, found)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<int>")


class Ranking:
    """What is needed to score documents for a block of queries."""

    def __init__(self, n_docs: int, n_terms: int, holders: np.ndarray, queries: dict[int | None, list[int]]):
        """``holders`` gives for each term number how many documents hold the term."""
        self.n_docs, self.n_terms = n_docs, n_terms
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()]
        self.weights = np.array(weights, np.int64)
        # A query's terms from common to rare; unknown terms and weightless ones never add to a score.
        self.queries = {
            item: sorted((t for t in terms if holders[t] and weights[t]), key=lambda t: (weights[t], t))
            for item, terms in queries.items()
        }
        self.pairs = sorted({pair for terms in self.queries.values() for pair in pairwise(terms[:PAIRED_TERMS])})
        self.needed = dict.fromkeys(queries, 1)

    def impacts(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        size = 50 + 50 * lengths * self.n_docs // self.n_terms
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * size))


class Index:
    """Lists of documents and impacts per term for a few thousand documents, with single and joint maxima."""

    def __init__(self, ranking: Ranking, docs: np.ndarray, lengths: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        self.docs = docs
        owner = np.repeat(np.arange(len(docs)), np.diff(ends))
        impacts = ranking.impacts(terms, counts.astype(np.int64), lengths[owner])
        order = np.argsort(terms, kind="stable")
        terms, owner, impacts = terms[order], owner[order], impacts[order]
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        self.lists = {
            int(terms[a]): (owner[a:b], impacts[a:b]) for a, b in zip(starts, [*starts[1:], len(terms)])
        }
        self.most = {term: int(impacts.max()) for term, (_, impacts) in self.lists.items()}
        self.joint = {}
        place = np.zeros(len(docs), np.int64)
        for first, second in ranking.pairs:
            if first in self.lists and second in self.lists:
                (docs_1, impacts_1), (docs_2, impacts_2) = self.lists[first], self.lists[second]
                place[docs_1] = impacts_1
                both = place[docs_2]
                shared = both > 0
                together = int((both[shared] + impacts_2[shared]).max()) if shared.any() else 0
                self.joint[first, second] = max(together, self.most[first], self.most[second])
                place[docs_1] = 0

    def bounds(self, terms: list[int]) -> list[int]:
        """For each number of leading ``terms``, the most that they can add to one document's score."""
        most = [0]
        for at, term in enumerate(terms):
            bound = most[-1] + self.most[term]
            if at and (terms[at - 1], term) in self.joint:
                bound = min(bound, most[-2] + self.joint[terms[at - 1], term])
            most.append(bound)
        return most

    def search(self, terms: list[int], needed: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents that score ``needed`` or more, and their scores."""
        terms = [term for term in terms if term in self.lists]
        bounds = self.bounds(terms)
        skipped = sum(bound < needed for bound in bounds[1:])  # bounds never fall
        scores = np.zeros(len(self.docs), np.int64)
        for term in terms[skipped:]:
            docs, impacts = self.lists[term]
            scores[docs] += impacts
        found = np.flatnonzero((scores > 0) & (scores + bounds[skipped] >= needed))
        for at in range(skipped - 1, -1, -1):
            if not len(found):
                break
            docs, impacts = self.lists[terms[at]]
            places = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            scores[found] += np.where(docs[places] == found, impacts[places], 0)
            found = found[scores[found] + bounds[at] >= needed]
        return self.docs[found], scores[found]


def best_of(docs: np.ndarray, scores: np.ndarray, n_results: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, -scores))[:n_results]
    return docs[order], scores[order]


def best_documents(counted: DataFrame, ranking: Ranking, n_results: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score``: each task's best documents, which hold the best of all."""
    shared = counted.sparkSession.sparkContext.broadcast(ranking)  # bounded by the block of queries

    def indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[Index]:
        for batch in batches:
            for start in range(0, len(batch), INDEXED_DOCS):
                docs, lengths, terms, counts = batch.slice(start, INDEXED_DOCS).columns
                ends = terms.offsets.to_numpy()
                flat = [x.values.to_numpy()[ends[0] : ends[-1]] for x in (terms, counts)]
                yield Index(shared.value, docs.fill_null(NO_ID).to_numpy(), lengths.to_numpy(), ends, *flat)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = dict(shared.value.needed)
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in needed}
        for index in indexes(batches):
            for item, terms in shared.value.queries.items():
                docs, scores = index.search(terms, needed[item])
                if len(docs):
                    docs, scores = best_of(*map(np.concatenate, zip(best[item], (docs, scores))), n_results)
                    best[item] = docs, scores
                    if len(docs) == n_results:
                        needed[item] = max(needed[item], int(scores[-1]))
        for item, (docs, scores) in best.items():
            ids = pa.array(docs, mask=docs == NO_ID)
            items = pa.array([item] * len(docs), pa.int64())
            yield pa.RecordBatch.from_arrays([items, ids, pa.array(scores)], ["item_id", "doc_id", "score"])

    return counted.mapInArrow(run, "item_id long, doc_id long, score long")


def ranked(found: DataFrame, n_results: int) -> DataFrame:
    """``found`` with ``rank`` 1 to ``n_results`` within each query."""
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_results)


def search_block(docs: DataFrame, terms: DataFrame, n_results: int) -> DataFrame:
    """The best documents for the queries whose ``item_id`` and ``term`` rows are given."""
    queries: dict[int | None, list[int]] = {}
    numbers: dict[bytes, int] = {}
    for row in terms.collect():  # one block
        queries.setdefault(row.item_id, []).append(numbers.setdefault(bytes(row.term), len(numbers) + 1))
    counted = written(count_terms(docs, numbers), "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(numbers) + 1, np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row.term] = row["count"]
    ranking = Ranking(n_docs, n_terms, holders, queries)
    first = counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(SLICE)) == 0)
    lowest = ranked(best_documents(first, ranking, n_results), n_results).where(F.col("rank") == n_results)
    ranking.needed.update({row.item_id: row.score for row in lowest.collect()})
    return ranked(best_documents(counted, ranking, n_results), n_results)


def search(docs: DataFrame, queries: DataFrame, n_results: int = RESULTS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``n_results`` best documents for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.
    """
    terms = written(query_terms(queries), "query-terms")
    blocks = max(1, math.ceil(terms.count() / BLOCK_TERMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = search_block(docs, terms.where(block == 0), n_results)
    for number in range(1, blocks):
        found = found.unionByName(search_block(docs, terms.where(block == number), n_results))
    return found.select("item_id", "rank", "doc_id", "score")


def search_report(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the corpus that rank highest for each benchmark item."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
