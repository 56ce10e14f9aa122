"""Finding clients entered more than once, and moving their invoices and users to the one kept.

Clients that share an email address or a phone number are the same, and so are
clients linked through others. Each address or number links its clients to the
smallest id among them, so one shared by thousands gives thousands of links and
no pairs. Groups then grow over the links in a number of rounds that follows the
logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import text
from ledgerline.operators.common import checkpointed

#: Phone numbers of this many digits or fewer are extensions or typing errors and match nothing.
SHORT_PHONE = 8


def contact_points(clients: DataFrame) -> DataFrame:
    """``id`` and ``point`` for each email address (in lower case) and canonical phone number of a client."""
    emails = F.transform(text.email_list(F.col("email")), lambda x: F.concat(F.lit("@"), F.lower(x)))
    phones = F.array(text.canonical_phone(F.col("telephone")), text.canonical_phone(F.col("mobile")))
    points = F.concat(emails, F.filter(phones, lambda x: F.length(x) > SHORT_PHONE))
    return clients.select("id", F.explode(F.array_distinct(points)).alias("point"))


def shared_point_links(points: DataFrame) -> DataFrame:
    """``a`` and ``b``: each client and the smallest id it shares a contact point with."""
    lowest = points.groupBy("point").agg(F.min("id").alias("b"), F.max("id").alias("_high")).where("b < _high")
    return points.join(lowest.select("point", "b"), "point").where("id <> b").select(F.col("id").alias("a"), "b").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``kept_id``, the smallest id of its group, for every id in ``links`` (``a``, ``b``).

    Every id points at one of its group, at first itself. In each round an id
    and the id it points at take the smallest id that its neighbours' targets point
    at, and pointers are shortened, until nothing changes.
    """
    both = checkpointed(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    state = both.select(F.col("a").alias("id")).distinct().select("id", F.col("id").alias("up"), F.col("id").alias("top"))
    moved = True
    while moved:
        near = both.join(state.select(F.col("id").alias("b"), "top"), "b").groupBy("a").agg(F.min("top").alias("near"))
        seen = state.join(near, state["id"] == near["a"])
        ups = seen.select("id", F.least("up", "top", "near").alias("up")).unionByName(
            seen.select(F.col("up").alias("id"), F.col("near").alias("up"))).groupBy("id").agg(F.min("up").alias("up"))
        tops = ups.select(F.col("id").alias("up"), F.col("up").alias("top"))
        before = state.select("id", F.col("top").alias("_top"))
        stepped = ups.join(tops, "up").join(before, "id")
        stepped = checkpointed(stepped.select("id", "up", "top", (F.col("top") != F.col("_top")).alias("_moved")))
        moved = not stepped.where("_moved").isEmpty()
        state = stepped.select("id", "up", "top")
    return state.select("id", F.col("top").alias("kept_id"))


def duplicate_clients(clients: DataFrame) -> DataFrame:
    """``id`` and ``kept_id`` of every client; a client that matches nobody is kept itself."""
    groups = connected_groups(shared_point_links(contact_points(clients)))
    return clients.select("id").join(groups, "id", "left").select("id", F.coalesce("kept_id", "id").alias("kept_id"))


def repoint_clients(table: DataFrame, merged: DataFrame) -> DataFrame:
    """``table`` with each merged ``client_id`` replaced by the one kept; NULL, 0 and unknown clients stay."""
    moves = merged.where("id <> kept_id").select(F.col("id").alias("client_id"), F.col("kept_id").alias("_kept"))
    joined = table.join(moves, "client_id", "left")
    return joined.select(*[F.coalesce("_kept", "client_id").alias(c) if c == "client_id" else F.col(c) for c in table.columns])


def kept_clients(clients: DataFrame, merged: DataFrame) -> DataFrame:
    """The clients that stay, as they are stored."""
    return clients.join(merged.where("id <> kept_id").select("id"), "id", "left_anti").select(*clients.columns)
