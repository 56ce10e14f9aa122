"""Search and resampling against brute force, and the quality model on held-out labels, on small rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import quality_model, resampling, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
COMMON = ["the", "of", "and", "über", "ÜBER", "to", "in", "7"]


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def made_up_text(rng, size):
    words = [COMMON[int(i)] if i < len(COMMON) else f"Word{int(i)}" for i in rng.zipf(1.3, size) % 400]
    return "-".join(words[: size // 2]) + "\n" + " ".join(words[size // 2 :])


@pytest.fixture(scope="module")
def rows():
    """Made-up texts, with NULL, empty, term-less, equal and very long ones."""
    rng = np.random.default_rng(5)
    texts = [made_up_text(rng, int(n)) for n in rng.integers(1, 120, 700)]
    texts += [None, "", " \n.!", "İ ß K", "word9 " * 90_000, made_up_text(rng, 70_000)] + [texts[3]] * 60
    return [(i * 3 - 50, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    clashing = "doc_id long, text string, term string, item_id string, rank string, label string, weight string"
    return spark.createDataFrame([(*row, "x", "x", "x", "x", "x") for row in rows], clashing).repartition(5)


def brute_search(rows, queries, n_results):
    counts = {doc: Counter(terms(text)) for doc, text in rows if terms(text)}
    n_docs, n_terms = len(counts), sum(c.total() for c in counts.values())
    holders = Counter(t for c in counts.values() for t in c)
    for item, text in queries:
        scores = []
        for doc, c in counts.items():
            size = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * size))
                for t in set(terms(text)) if c[t]
            )
            scores += [(-score, doc)] * (score > 0)
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:n_results], 1))


@pytest.fixture(scope="module")
def queries(rows):
    rng = np.random.default_rng(8)
    found = [(i, made_up_text(rng, int(n))) for i, n in enumerate(rng.integers(1, 60, 25))]
    return [*found, (90, rows[3][1]), (91, None), (92, "nowhere"), (93, "the of and")]


def test_search_matches_brute_force(spark, rows, docs, queries, monkeypatch):
    items = spark.createDataFrame(queries, "item_id int, text string")
    expected = sorted(brute_search(rows, queries, 7))
    assert sorted(tuple(row) for row in search.search(docs, items, 7).collect()) == expected
    # Many small indexes and several blocks of queries give the same.
    monkeypatch.setattr(search, "BLOCK_TERMS", 150)
    assert sorted(tuple(row) for row in search.search(docs, items, 7).collect()) == expected


def test_search_of_odd_tables(spark, docs, queries):
    items = spark.createDataFrame(queries, "item_id long, text string")
    assert search.search(docs.where("false"), items).count() == 0
    assert search.search(docs, items.where("false")).count() == 0
    same = spark.createDataFrame([(None, "one two"), (5, "one two"), (5, "one two"), (6, "three")], "doc_id long, text string")
    parts = spark.createDataFrame([(None, "one"), (None, "two")], "item_id long, text string")
    found = [(row.item_id, row["rank"], row.doc_id) for row in search.search(same, parts).orderBy("rank").collect()]
    assert found == [(None, 1, 5), (None, 2, 5), (None, 3, None)]


def test_joint_maxima_skip_more_than_single_ones():
    # Term 1 weighs much in the first document and term 2 in the second, but no document has both in full.
    ranking = search.Ranking(100, 1000, np.array([0, 60, 50, 1]), {0: [1, 2, 3]})
    ends, lengths = np.array([0, 2, 4, 5]), np.array([10, 10, 10])
    index = search.Index(ranking, np.arange(3), lengths, ends, np.array([1, 2, 1, 2, 3]), np.array([50, 1, 1, 50, 1]))
    assert index.bounds([1, 2])[2] < index.most[1] + index.most[2]
    docs, scores = index.search([1, 2, 3], 1)
    for needed in (1, int(scores.max()), int(np.sort(scores)[1])):
        found = index.search([1, 2, 3], needed)
        assert sorted(zip(*found)) == sorted((d, s) for d, s in zip(docs, scores) if s >= needed)


def brute_resampling(rows, targets, percent, min_terms):
    def buckets(text):
        words = terms(text)
        return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    corpus, target = Counter(b for _, text in rows for b in buckets(text)), Counter(b for text in targets for b in buckets(text))
    corpus_all, target_all = corpus.total() + 10_000, target.total() + 10_000
    made = {}
    for doc, text in rows:
        gains = [math.floor(1000 * math.log((target[b] + 1) * corpus_all / ((corpus[b] + 1) * target_all))) for b in buckets(text)]
        drawn = (int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        made[doc] = [len(gains), sum(gains), sum(gains) + math.floor(-1000 * math.log(-math.log(drawn))), None]
    eligible = sorted((-made[doc][2], doc) for doc, text in rows if len(terms(text)) >= min_terms)
    for rank, (_, doc) in enumerate(eligible[: percent * len(eligible) // 100], 1):
        made[doc][3] = rank
    return {doc: tuple(values) for doc, values in made.items()}


@pytest.mark.parametrize("percent,min_terms", [(5, 20), (100, 0), (0, 20)])
def test_resampling_matches_brute_force(spark, rows, docs, queries, percent, min_terms):
    target = spark.createDataFrame(queries, "item_id long, text string")
    drawn = resampling.resample(docs, target, percent, min_terms)
    got = {row.doc_id: (row.n_features, row.weight, row.score, row["rank"]) for row in drawn.collect()}
    assert got == brute_resampling(rows, [text for _, text in queries], percent, min_terms)


def test_draw_with_ties_repeats_and_missing_ids(spark):
    rows = [(1, 5), (2, 5), (2, 5), (2, 5), (None, 5), (3, 4), (4, 9), (9, -7)]
    scored = spark.createDataFrame([(*row, True) for row in rows], "doc_id long, score long, eligible boolean")
    for wanted in range(len(rows) + 1):
        drawn = resampling.draw(scored, wanted).where("rank is not null").orderBy("rank").collect()
        in_order = [(4, 9), (1, 5), (2, 5), (2, 5), (2, 5), (None, 5), (3, 4), (9, -7)]
        assert [(row.doc_id, row.score) for row in drawn] == in_order[:wanted]
    assert resampling.resample(scored.selectExpr("doc_id", "'' as text").where("false"), scored.selectExpr("'a' as text")).count() == 0


def test_quality_model_on_held_out_labels(spark):
    # Made-up texts: good ones are sentences; bad ones repeat, shout, or are all symbols.
    rng = np.random.default_rng(2)
    made = []
    for i in range(3000):
        words = [f"w{int(n)}" for n in rng.integers(0, 500, int(rng.integers(20, 200)))]
        bad = i % 5 == 0
        if bad:
            words = [[w.upper() + "!" for w in words], words[:4] * 30, [w + " #$" for w in words]][i // 5 % 3]
        made.append((i, " ".join(words) + ".", int(not bad)))
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in made] + [(-1, None, "x"), (-2, "", "x")], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, label) for i, _, label in made] + [(1, None), (-9, 1)], "doc_id long, quality int")
    stats = quality_model.document_statistics(docs)
    scores = {row.doc_id: row.score for row in quality_model.score_quality(stats, quality_model.train(stats, labels)).collect()}
    assert len(scores) == len(made) + 2 and all(0 <= score <= 1 for score in scores.values())
    held_out = [(scores[i] >= 0.5) == bool(label) for i, _, label in made if zlib.crc32(str(i).encode()) % 3 == 1]
    assert len(held_out) > 900 and np.mean(held_out) > 0.97


def test_quality_model_without_two_labels(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(9)], "doc_id long, text string")
    stats = quality_model.document_statistics(docs)
    for value, expected in ((1, 1.0), (0, 0.0), (None, 0.5)):
        labels = docs.selectExpr("doc_id", f"cast({'null' if value is None else value} as int) as quality")
        scored = quality_model.score_quality(stats, quality_model.train(stats, labels))
        assert {row.score for row in scored.collect()} == {expected}
    assert quality_model.score_quality(stats.where("false"), quality_model.train(stats.where("false"), labels)).count() == 0


def test_calibration_never_falls():
    rng = np.random.default_rng(4)
    stats = rng.normal(size=(4000, len(quality_model.STATISTICS)))
    labels = (stats[:, 0] ** 2 + rng.normal(size=4000) > 1).astype(float)
    model = quality_model.QualityModel(stats.mean(axis=0), stats.std(axis=0))
    model.solve(model.equations(stats[:2000], labels[:2000]))
    model.calibrate(model.histogram(stats[2000:], labels[2000:]))
    assert len(model.chances) > 2 and (np.diff(model.chances) > 0).all() and (np.diff(model.places) > 0).all()
    order = np.argsort(model.raw(stats))
    assert (np.diff(model.score(stats)[order]) >= 0).all()
