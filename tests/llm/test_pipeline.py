"""The corpus pipeline on a small corpus, from raw documents to token files."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_drops_what_each_stage_is_for(spark, scratch):
    # Made-up prose: 200 clean documents, copies and near copies of the first, symbols only, and one with a test item.
    rng = random.Random(9)

    def prose(words):
        return " ".join(rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("lmnrst") * rng.randint(1, 2) + rng.choice("aeiou") for _ in range(words)) + "."

    item = prose(40)
    rows = [(i, prose(200)) for i in range(200)]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (302, "# $ % | " * 100), (303, f"{prose(90)} {item} {prose(90)}"), (304, None), (None, prose(200))]
    docs = spark.createDataFrame([(i, text, "en", f"s{n % 3}", len(text or "")) for n, (i, text) in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).orderBy("start").collect()
    ids = {row.doc_id for row in found}
    assert not ids & {302, 303, 304} and len(ids & {0, 300, 301}) <= 1
    assert len(ids) > 100 and all(row.n_tokens > 100 for row in found)
    assert [row.start for row in found] == [sum(row.n_tokens for row in found[:n]) for n in range(len(found))]
    # The mix is not in the order of the ids.
    order = [row.doc_id or -1 for row in found]
    assert order != sorted(order)


def test_pipeline_of_an_empty_corpus(spark, scratch):
    docs = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], docs).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
