"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are put in a fixed shuffled order and cut into blocks of
equal word counts. The mix is a sequence of block slots. Slots are the points of
a van der Corput sequence mapped through the cumulative slot counts of the
sources, so every stretch of the mix holds each source close to its weight. The
k-th slot of a source, in schedule order, takes the source's k-th block and
starts again from the first one after the last.

Weights are shares of all words. A source is taken at most ``MAX_PASSES`` times:
what its weight asks beyond that goes to the other sources by their weights.

Only DataFrame operations are used. Hot sources are split throughout: running
sums are taken inside buckets of bounded size, and only the bucket totals of one
source ever meet in one task.

Defined results for odd input: NULL and blank texts have size 0 and are taken 0
times; documents without a source form one source, the last in order; repeated
rows are separate documents; other columns do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD, read_table, row_key, written

WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
BLOCK_WORDS = 1024
MIN_BLOCKS = 256
BUCKET_WORDS = 1 << 18
SLOTS_PER_CHUNK = 1 << 14
SHUFFLE_SEED = 20240229


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source: its size, target words, blocks and slots.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, NULL
    last, take the weights in turn. The targets fill up like water: sources are
    ordered by the level at which they reach their limit, and the level of the
    rest follows from running totals. All windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = F.row_number().over(by_name)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place - 1) % len(weights) + 1)
    limit = F.col("source_size") * float(MAX_PASSES)
    ranked = totals.select("source", "source_size", place.alias("place"), weight.alias("weight"), limit.alias("limit"))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    leveled = ranked.select(
        "*",
        (
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            / F.sum("weight").over(onward)
        ).alias("level"),
    )
    # The first source whose limit lies above the level of the rest sets the common level.
    common = F.min(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.struct(F.col("limit") / F.col("weight"), "place", "level")))
    target = F.least("limit", F.coalesce(common.over(everything)["level"] * F.col("weight"), F.col("limit")))
    blocks = F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.least(F.col("source_size"), F.lit(MIN_BLOCKS)))
    planned = leveled.select("source", "source_size", "place", target.alias("target"), blocks.cast("long").alias("n_blocks"))
    slots = F.when(
        F.col("n_blocks") > 0,
        F.least(F.round(F.col("target") * F.col("n_blocks") / F.col("source_size")), F.col("n_blocks") * MAX_PASSES),
    ).otherwise(0)
    planned = planned.withColumn("n_slots", slots.cast("long"))
    first = F.coalesce(F.sum("n_slots").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return planned.select("*", first.alias("first_slot"), F.sum("n_slots").over(everything).alias("all_slots"))


def _reversed_bits(value: Column, width: Column) -> Column:
    """The ``width`` low bits of ``value`` in reverse: the van der Corput point's index."""
    return F.conv(F.reverse(F.lpad(F.bin(value), width, F.lit("0"))), 2, 10).cast("long")


def slot_schedule(targets: DataFrame) -> DataFrame:
    """The slots of the mix: ``slot`` (schedule order), ``place`` (source), ``turn`` and ``block``.

    With 2^k points in a full van der Corput period, every value j / 2^k occurs
    once, at the index that has the bits of j reversed. So a source that owns
    the values from ``first_slot`` on lists its own points, and no search over
    the cumulative weights is needed. A large source lists them in chunks.
    """
    width = F.greatest(F.length(F.bin(F.greatest(F.col("all_slots") - 1, F.lit(0)))), F.lit(1))
    active = targets.where("n_slots > 0").select("place", "n_blocks", "n_slots", "first_slot", width.alias("width"))
    chunks = active.select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("n_slots") - 1) / SLOTS_PER_CHUNK))).alias("chunk")
    ).repartition("place", "chunk")
    start = F.col("chunk") * SLOTS_PER_CHUNK
    points = chunks.select(
        "place",
        "n_blocks",
        "width",
        F.explode(F.sequence(start, F.least(start + SLOTS_PER_CHUNK, F.col("n_slots")) - 1)).alias("own"),
        "first_slot",
        "n_slots",
    )
    slot = _reversed_bits(F.col("first_slot") + F.col("own"), F.col("width"))
    # Stretches of the schedule that hold about one chunk of this source's slots.
    stretches = F.floor((F.col("n_slots") - 1) / SLOTS_PER_CHUNK) + 1
    stretch = F.floor(F.col("slot") * F.col("stretches") / F.pow(F.lit(2.0), F.col("width")))
    points = points.select("place", "n_blocks", "width", slot.alias("slot"), stretches.alias("stretches"))
    points = points.select("place", "n_blocks", "slot", stretch.alias("stretch"))
    counts = points.groupBy("place", "stretch").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("place").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("place", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("place", "stretch").orderBy("slot")) - 1
    ranked = points.select("*", within.alias("within")).join(offsets, ["place", "stretch"])
    turn = F.col("earlier") + F.col("within")
    return ranked.select("slot", "place", turn.alias("turn"), (turn % F.col("n_blocks")).alias("block"))


def _laid_out(docs: DataFrame, weights: tuple[int, ...]) -> tuple[DataFrame, DataFrame]:
    """The documents of each source in shuffled order with the words before them (``start``), and the source targets."""
    order = F.xxhash64(F.lit(SHUFFLE_SEED), "doc_id", "text")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sizes = written(docs.select("doc_id", "source", size.alias("size"), order.alias("position")), "mix-sizes")
    targets = written(source_targets(sizes, weights).coalesce(1), "mix-targets")

    # Buckets of the shuffled order, about BUCKET_WORDS each, give running sums without one task per source.
    share = F.pmod("position", F.lit(1 << 30)) / float(1 << 30)
    buckets = F.floor(F.col("source_size") / BUCKET_WORDS) + 1
    placed = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "position", "place", "source_size", "target", "n_blocks",
        sizes["source"].alias("source"), F.floor(share * buckets).alias("bucket"),
    )
    totals = placed.groupBy("place", "bucket").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("place").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("place", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("place", "bucket").orderBy("position", "doc_id", "size")
    running = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rows = placed.select("*", running.alias("running"), F.row_number().over(inside).alias("seat"))
    return rows.join(offsets, ["place", "bucket"]).withColumn("start", F.col("earlier") + F.col("running")), targets


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per document with ``size``, ``source_size``, ``target``, ``taken`` words and its first ``slot``.

    ``docs`` has ``doc_id``, ``source`` and ``text``. ``slot`` is NULL for documents that are not taken.
    """
    rows, targets = _laid_out(docs, weights)

    # Block b of n holds the words from floor(b * size / n) on, so blocks differ by one word at most.
    def edge(block: Column) -> Column:
        return F.floor(block * F.col("source_size") / F.col("n_blocks"))

    first = F.floor(F.col("start") * F.col("n_blocks") / F.col("source_size"))
    last = F.floor((F.col("start") + F.col("size") - 1) * F.col("n_blocks") / F.col("source_size"))
    keys = ["place", "bucket", "seat"]
    carried = ["doc_id", "source", "size", "source_size", "target"]
    pieces = rows.where("size > 0").select(
        *keys, *carried, "start", "n_blocks", F.explode(F.sequence(first, last + 1)).alias("block")
    )
    words = F.least(F.col("start") + F.col("size"), edge(F.col("block") + 1)) - F.greatest("start", edge(F.col("block")))
    pieces = pieces.withColumn("words", words).where("words > 0")
    takes = slot_schedule(targets).groupBy("place", "block").agg(F.count("*").alias("takes"), F.min("slot").alias("slot"))
    taken = (
        pieces.join(takes, ["place", "block"], "left")
        .groupBy(*keys, *carried)
        .agg(F.sum(F.col("words") * F.coalesce("takes", F.lit(0))).alias("taken"), F.min("slot").alias("slot"))
    )
    empty = rows.where("size = 0").select(*carried, F.lit(0).cast("long").alias("taken"), F.lit(None).cast("long").alias("slot"))
    return taken.select(*carried, "taken", "slot").unionByName(empty)


def repeat_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mixed corpus in the order of its slots: each document once per slot that takes its middle word's block.

    Written to files, every stretch of the result holds the sources close to
    their weights. Documents are told apart by id and text together.
    """
    rows, targets = _laid_out(docs.select(row_key().alias("doc_id"), "source", "text"), weights)
    middle = F.floor((2 * F.col("start") + F.col("size")) * F.col("n_blocks") / (2 * F.col("source_size")))
    middle = F.least(middle, F.col("n_blocks") - 1)
    # Repeated rows lie next to each other; the first one's block counts for all.
    blocks = rows.where("size > 0").groupBy(F.col("doc_id").alias("mixed_key")).agg(F.min(F.struct("place", middle.alias("block"))).alias("at"))
    slots = slot_schedule(targets).select("place", "block", "slot")
    copies = blocks.select("mixed_key", "at.*").join(slots, ["place", "block"]).select("mixed_key", "slot")
    mixed = docs.select(F.struct("*").alias("row"), row_key().alias("own_key")).join(copies, F.col("own_key") == F.col("mixed_key"))
    mixed = mixed.repartitionByRange("slot", "own_key").sortWithinPartitions("slot", "own_key")
    return mixed.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of the whole corpus takes, and where it comes first."""
    mixed = mix_documents(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "slot")
