"""Corpus preparation: from raw documents to token files, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written to the shared folder and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.common import read_table, stored_order, written
from ledgerline.llm.contamination import drop_contaminated
from ledgerline.llm.mixing import repeat_documents
from ledgerline.llm.quality import keep_good_documents
from ledgerline.llm.simhash import drop_near_duplicates
from ledgerline.llm.tokens import encode_corpus


def clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return keep_good_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that carry no benchmark item."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the source weights take them, in the order of the mix."""
    return repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the corpus in the order of the mix; the result lists each document's place in them."""
    return encode_corpus(docs, order=stored_order())


STAGES = [
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
    ("token files", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
