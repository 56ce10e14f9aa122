"""Country names from a downloaded code-to-name JSON feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def countries_from_feed(feed: DataFrame) -> DataFrame:
    """(country_code, country) pairs from the newest feed row's JSON object.

    JSON ``\\u`` escapes decode to Unicode. The newest row is picked by a
    global ``max`` of (fetched_at, body), not by sorting the feed.
    """
    latest = feed.agg(F.max(F.struct("fetched_at", "body")).alias("f"))
    mapping = latest.select(F.from_json(F.col("f.body"), "map<string,string>").alias("m"))
    return mapping.select(F.explode("m").alias("country_code", "country"))


def read_country_file(spark: SparkSession, path: str) -> DataFrame:
    """The same pairs from a JSON file holding one object (as downloaded)."""
    body = spark.read.text(path, wholetext=True).select(F.col("value").alias("body"))
    feed = body.select(F.current_timestamp().alias("fetched_at"), "body")
    return countries_from_feed(feed)


def attach_countries(clients: DataFrame, feed: DataFrame) -> DataFrame:
    """Each client's country name; matching is exact, unknown or NULL codes give NULL."""
    names = countries_from_feed(feed).groupBy("country_code").agg(F.min("country").alias("country"))
    joined = clients.join(names, clients["country"] == names["country_code"], "left")
    return joined.select(clients["id"], clients["country"], names["country"].alias("country_name"))
