"""Applying cleaned form posts (saves and deletes) to a ledger table, set-based.

Posts apply in ``post_id`` order. Read one id at a time, that order means:

* a valid save without an id inserts a new row; new ids count up from the
  table's high-water mark in post order;
* an id is known from the start (it is in the table) or from the post that
  inserted it; a post naming an id that is not known at that moment changes
  nothing (``ignored``);
* a valid save on a known id replaces all columns, NULLs included
  (``updated``, or ``unchanged`` when the values are the same as before);
* the first valid delete of a known id removes it (``deleted``); later posts
  on that id are ignored, since a deleted id never comes back;
* a save with validation errors is ``rejected`` and goes to quarantine; a
  delete names its row and nothing else, so its other fields are not checked
  unless the table's rules ask for it.

All of this is joins and grouped aggregates keyed by id. The final state of
an id is the ``max`` of a (post_id, values) struct, a partial aggregate. What a
state replaced is found by numbering all states in order of id and post and
joining each number to the one before, so an id with a very long history is
spread over tasks like any other rows. The sets of touched ids are joined
without a hint: adaptive execution measures them at run time and broadcasts
them when they are small. Exact repeated rows count once.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.common import assign_sequential_ids, checkpointed

Persist = Callable[[DataFrame, str], DataFrame]
#: Stands for the post of a row that was in the table before any post.
STORED = -1


class Replay(NamedTuple):
    """What the posts did, row by row.

    ``states`` holds every state of each touched row: ``id``, ``post_id``
    (``STORED`` for the row as stored), the row's columns, and ``_before``, the
    columns it replaced (NULL for a row's first state).
    """

    states: DataFrame
    deletes: DataFrame
    valid: DataFrame
    rejected: DataFrame


def value_columns(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c != "id"]


def replay_posts(table: DataFrame, posts: DataFrame, start_after: int, persist: Persist = checkpointed,
                 checked_deletes: bool = False) -> Replay:
    """Every state that ``posts`` put a row of ``table`` into, and the deletes that took effect."""
    values = value_columns(table)
    unique = persist(posts.distinct(), "posts")
    fine = F.size("errors") == 0
    if not checked_deletes:
        fine = fine | (F.col("action") == "delete")
    valid = unique.where(fine)

    inserts = assign_sequential_ids(
        valid.where((F.col("action") == "save") & F.col("id").isNull()).drop("id"), "post_id", start_after, "id", persist=persist)
    # The rows that posts name are taken from the table once; the steps below read only these.
    named = persist(table.join(valid.select("id").distinct(), "id", "left_semi"), "named")
    born = named.select("id", F.lit(STORED).cast("bigint").alias("born")).unionByName(
        inserts.select("id", F.col("post_id").alias("born")))

    events = valid.where(F.col("id").isNotNull()).join(born, "id", "inner").where(F.col("post_id") > F.col("born"))
    first_delete = events.where(F.col("action") == "delete").groupBy("id").agg(F.min("post_id").alias("_del"))
    timed = persist(events.join(first_delete, "id", "left"), "events")
    in_time = F.col("_del").isNull() | (F.col("post_id") <= F.col("_del"))
    saves = timed.where((F.col("action") == "save") & in_time)
    deletes = timed.where((F.col("action") == "delete") & (F.col("post_id") == F.col("_del"))).select("id", "post_id")

    touched = timed.select("id").distinct()
    states = (
        named.join(touched, "id", "left_semi").select("id", F.lit(STORED).cast("bigint").alias("post_id"), *values)
        .unionByName(inserts.select("id", "post_id", *values))
        .unionByName(saves.select("id", "post_id", *values))
    )
    numbered = assign_sequential_ids(states, [F.col("id"), F.col("post_id")], 0, "_state", persist=persist)
    before = numbered.select((F.col("_state") + 1).alias("_state"), F.col("id").alias("_of"), F.struct(*values).alias("_values"))
    linked = numbered.join(before, "_state", "left").select(
        "id", "post_id", *values, F.when(F.col("_of") == F.col("id"), F.col("_values")).alias("_before"))
    return Replay(persist(linked, "states"), deletes, valid, unique.where(~fine))


def apply_posts(table: DataFrame, posts: DataFrame, start_after: int, persist: Persist = checkpointed,
                checked_deletes: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return (next table, outcome per post, rejected posts).

    ``posts`` holds ``post_id``, ``action``, ``id`` (NULL for a new row),
    ``errors`` and every non-key column of ``table``. ``start_after`` is the
    high-water mark for new ids. With ``checked_deletes`` a delete with errors
    is rejected like a save. ``persist(df, name)`` may store an intermediate
    result and return it read back (a written table), so that it is computed
    once and shared by the three results.
    """
    values = value_columns(table)
    states, deletes, valid, rejected = replay_posts(table, posts, start_after, persist, checked_deletes)

    last = states.groupBy("id").agg(F.max(F.struct("post_id", *values)).alias("_s"))
    finals = last.select("id", *[F.col(f"_s.{c}").alias(c) for c in values])
    untouched = table.join(last.select("id"), "id", "left_anti")
    next_table = untouched.unionByName(finals.join(deletes.select("id"), "id", "left_anti")).select(*table.columns)

    applied = states.where(F.col("post_id") > STORED).select(
        "post_id", "id",
        F.when(F.col("_before").isNull(), F.lit("inserted"))
        .when(F.col("_before").eqNullSafe(F.struct(*values)), F.lit("unchanged"))
        .otherwise(F.lit("updated")).alias("outcome"),
    ).unionByName(deletes.select("post_id", "id", F.lit("deleted").alias("outcome")))
    ignored = valid.join(applied.select("post_id"), "post_id", "left_anti").select(
        "post_id", "id", F.lit("ignored").alias("outcome"))
    refused = rejected.select("post_id", "id", F.lit("rejected").alias("outcome"))
    return next_table, applied.unionByName(ignored).unionByName(refused), rejected


def version_history(table: DataFrame, posts: DataFrame, posted: DataFrame, start_after: int,
                    persist: Persist = checkpointed, checked_deletes: bool = False) -> DataFrame:
    """Every version of each row of ``table`` as ``posts`` changed it, with its time of validity.

    ``posted`` has ``post_id`` and ``posted_at``. Version 1 of a row is its
    stored state or the one that a post inserted; each save that changes a
    column starts the next. ``post_id`` and ``valid_from`` tell which post
    started the version (NULL for a stored row), ``valid_to`` when the next
    version or a delete ended it (NULL while it stands).
    """
    values = value_columns(table)
    states, deletes, _, _ = replay_posts(table, posts, start_after, persist, checked_deletes)
    times = posted.groupBy("post_id").agg(F.min("posted_at").alias("valid_from"))
    changed = states.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct(*values))).drop("_before")
    # Versions are numbered over all rows in order, so the next version of a row has the next number.
    numbered = assign_sequential_ids(changed.join(times, "post_id", "left"), [F.col("id"), F.col("post_id")], 0, "_n", persist=persist)
    first = numbered.groupBy("id").agg(F.min("_n").alias("_first"))
    following = numbered.select((F.col("_n") - 1).alias("_n"), F.col("id").alias("_of"), F.col("valid_from").alias("_next"))
    removed = deletes.join(times, "post_id").select("id", F.col("valid_from").alias("_removed"))
    versions = numbered.join(first, "id").join(following, "_n", "left").join(removed, "id", "left").select(
        "id", (F.col("_n") - F.col("_first") + 1).cast("int").alias("version"),
        F.when(F.col("post_id") > STORED, F.col("post_id")).alias("post_id"), "valid_from",
        F.when(F.col("_of") == F.col("id"), F.col("_next")).otherwise(F.col("_removed")).alias("valid_to"), *values)
    moment = F.lit(None).cast("timestamp")
    untouched = table.join(states.select("id").distinct(), "id", "left_anti").select(
        "id", F.lit(1).alias("version"), F.lit(None).cast("bigint").alias("post_id"), moment.alias("valid_from"),
        moment.alias("valid_to"), *values)
    return untouched.unionByName(versions)
