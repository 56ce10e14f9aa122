"""Line-first quality rules.

Every line of a document is judged by three rules: too many symbols or runs of
exclamation marks (punctuation), link lists (navigation), and licence or cookie
notices (boilerplate). Failing lines are removed. A document is rejected when
it is very short, when most of its words repeat three-word windows, or when the
line rules removed more than half of its text.

Everything is a built-in column expression, so the rules run inside the scan
stage and shuffle nothing.

Defined results for odd input: a NULL or blank text has no words and fails; a
repeated row is judged like any other; rows keep all their columns, whatever
their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD, read_table, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50

SYMBOLS = r"[#*$%&|<>]"
LOUD_MARKS = r"[#*$%&<>{}\\]|[!?]{2,}"
#: Headings, list items, prices and closing braces have a few marks at most.
QUIET_MARKS = 3
LINK_SEPARATORS = r"[|»›•·]"

# Phrases of licence, copyright, cookie and sharing notices, matched in lower case.
BOILERPLATE = (
    r"all rights reserved|licensed under|released under the|terms of (?:use|service)|privacy policy"
    r"|cookie policy|uses cookies|enable javascript|share on|subscribe to our|click here"
)
MAX_NOTICE_WORDS = 25


def line_fails(line: Column) -> Column:
    """Whether one line breaks the punctuation, navigation or boilerplate rule."""
    n_words = F.regexp_count(line, F.lit(WORD))
    marks = F.regexp_count(line, F.lit(LOUD_MARKS))
    too_loud = (marks > QUIET_MARKS) & (marks * 3 > n_words)
    separators = F.regexp_count(line, F.lit(LINK_SEPARATORS))
    navigation = (separators >= 3) & (separators * 5 >= n_words)
    notice = F.lower(line).rlike(BOILERPLATE) & (n_words <= MAX_NOTICE_WORDS)
    return (n_words > 0) & (too_loud | navigation | notice)


def _repeated_words(grams: Column) -> Column:
    """Words inside three-word windows that occur at least twice.

    Windows are sorted by hash with their positions, so equal windows are
    neighbours. A repeated window covers three words less its overlap with the
    next repeated one.
    """
    ordered = F.sort_array(F.transform(grams, lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))))
    with_ordered = F.transform(
        F.array(ordered),
        lambda rows: F.sort_array(
            F.transform(
                F.filter(
                    rows,
                    lambda row, i: (row["gram"] == F.coalesce(F.get(rows, i - 1)["gram"], F.bitwise_not(row["gram"])))
                    | (row["gram"] == F.coalesce(F.get(rows, i + 1)["gram"], F.bitwise_not(row["gram"]))),
                ),
                lambda row: row["at"],
            )
        ),
    )
    covered = F.transform(
        with_ordered,
        lambda places: F.aggregate(
            F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3)))),
            F.lit(0),
            lambda total, step: total + step,
        ),
    )
    return F.get(covered, F.lit(0))


def judge_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each input row as ``row``, with its counts, verdicts and cleaned text.

    ``clean_text`` holds the lines that pass, in order, with blank lines kept.
    ``kept`` is the verdict on the whole document.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    parts = docs.select(F.struct("*").alias("row"), whole.alias("body"), words_of(F.col(text)).alias("words"))
    parts = parts.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "lines": F.split("body", "\n"),
            "grams": F.when(
                F.size("words") >= 3,
                F.transform(
                    F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0))),
                    lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
                ),
            ).otherwise(F.array().cast("array<bigint>")),
        }
    )
    parts = parts.withColumns(
        {
            "passing": F.filter("lines", lambda line: ~line_fails(line)),
            "worded": F.filter("lines", lambda line: line.rlike(WORD)),
        }
    )
    has_repeats = F.size(F.array_distinct("grams")) < F.size("grams")
    parts = parts.select(
        "row",
        "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        F.when(has_repeats, _repeated_words(F.col("grams"))).otherwise(0).cast("long").alias("n_repeat_words"),
        F.array_join("passing", "\n").alias("clean_text"),
        F.length("body").alias("n_before"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    lost = 100 * (F.col("n_before") - F.length("clean_text")) > MAX_LOST_PERCENT * F.col("n_before")
    return parts.withColumn("base_failed", failed).withColumn("kept", ~failed & ~lost).drop("n_before")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with failing lines removed and ``n_chars`` counted anew.

    The verdict is applied inside a generator. A plain filter would be pushed
    below the projections, with a copy of their expressions at every mention.
    """
    judged = judge_documents(docs).select(F.array(F.struct("row", "clean_text", "kept")).alias("judged"))
    passed = judged.select(F.inline(F.filter("judged", lambda document: document["kept"])))
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return passed.select(
        *[changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns]
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdicts for every document of the corpus."""
    judged = judge_documents(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
