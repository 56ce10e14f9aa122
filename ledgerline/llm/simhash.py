"""Near-duplicate detection with SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; documents link when theirs differ in few of them.
All links are found through vantage-point trees: a branch splits fingerprints
by their Hamming distance to a vantage point. By the triangle inequality two
fingerprints within ``slack`` of each other can only be parted when both lie
near the boundary, so the fingerprints just outside it also go to the inner
branch. Every link then has both ends in one leaf.

Distances over all 64 bits crowd around 32, which makes boundaries thick. Two
trees avoid that: if three bits differ, one half of the fingerprint differs in
one bit at most, so each tree looks at one half, where the boundary is one
distance wide.

The upper levels of the trees are laid out on a bounded sample of fingerprints;
every fingerprint is then routed through them to its leaves. Large leaves are
split further where they are searched.

Defined results for odd input: NULL and blank texts have fingerprint 0 and link
like any other; repeated rows each get a result; other columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table, row_key, written
from ledgerline.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

#: Fingerprints that lay out the upper tree levels, at most.
SAMPLE_SIZE = 8192
#: Sampled fingerprints in a leaf of the upper levels, and fingerprints compared with each other at once.
SAMPLE_LEAF = 64
COMPARED_AT_ONCE = 1024

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_HALVES = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000))
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text: bit i is set if more than half the shingle hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    size = min(shingle_words, len(words))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[s : e - 1], HASH_SEED) for s, e in zip(starts, ends[size - 1 :])),
        np.dtype("<u8"),
        len(words) - size + 1,
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little")
        counts += part.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``key`` (of the row) and ``fp`` (the fingerprint as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(2)), np.uint64, len(batch))
            columns = [batch.column(0), batch.column(1), pa.array(marks.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "fp"])

    keyed = docs.select(F.col("doc_id").cast("long"), row_key().alias("key"), "text")
    return keyed.mapInArrow(run, "doc_id long, key long, fp long")


class Branch:
    """One split: distance to ``point`` over the bits of ``mask``, up to ``radius`` inside."""

    __slots__ = ("inner", "mask", "outer", "point", "radius", "slack")

    def __init__(self, point, mask, radius, slack, inner=None, outer=None):
        self.point, self.mask, self.radius, self.slack = point, mask, radius, slack
        self.inner, self.outer = inner, outer

    def parts(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which fingerprints go inside, which outside; those near the boundary do both."""
        far = np.bitwise_count((marks ^ self.point) & self.mask)
        return far <= self.radius + self.slack, far > self.radius


def best_split(marks: np.ndarray, half: np.uint64, half_slack: int, max_bits: int) -> Branch | None:
    """The split that leaves the fewest pairs to compare, or None if none saves a tenth of them.

    A few members serve as trial vantage points. Besides the tree's own half the
    other half may be used, where linked fingerprints can differ in ``max_bits``.
    """
    n = len(marks)
    best, least = None, 0.9 * n * n
    for point in marks[:: max(1, n // 6)][:6]:
        for mask, slack in ((half, half_slack), (_ALL ^ half, max_bits)):
            upto = np.cumsum(np.bincount(np.bitwise_count((marks ^ point) & mask), minlength=40)).astype(float)
            inside = upto[np.minimum(np.arange(40) + slack, 39)]
            pairs = inside**2 + (n - upto) ** 2
            pairs[(inside >= n) | (upto >= n)] = np.inf
            radius = int(np.argmin(pairs))
            if pairs[radius] < least:
                best, least = Branch(point, mask, radius, slack), pairs[radius]
    return best


def layout(marks: np.ndarray, half: np.uint64, half_slack: int, max_bits: int, leaf_size: int) -> Branch | None:
    """A tree over sampled fingerprints; None stands for a leaf."""
    split = best_split(marks, half, half_slack, max_bits) if len(marks) > leaf_size else None
    if split is not None:
        inside, outside = split.parts(marks)
        split.inner = layout(marks[inside], half, half_slack, max_bits, leaf_size)
        split.outer = layout(marks[outside], half, half_slack, max_bits, leaf_size)
    return split


def route(tree: Branch | None, marks: np.ndarray, name: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves of ``tree`` that the fingerprints reach, each with a number and its fingerprints."""
    if not len(marks):
        return
    if tree is None:
        yield name, marks
        return
    inside, outside = tree.parts(marks)
    yield from route(tree.inner, marks[inside], hash((name, 0)))
    yield from route(tree.outer, marks[outside], hash((name, 1)))


class Groups:
    """Union-find over positions; the smallest position leads its group."""

    def __init__(self, n: int):
        self.lead = np.arange(n)

    def leaders(self) -> np.ndarray:
        while True:
            above = self.lead[self.lead]
            if np.array_equal(above, self.lead):
                return self.lead
            self.lead = above

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            lead = self.leaders()
            a, b = lead[left], lead[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.lead, np.maximum(a, b), np.minimum(a, b))


def link(marks: np.ndarray, order: np.ndarray, groups: Groups, half: np.uint64, half_slack: int, max_bits: int) -> None:
    """Join all linked fingerprints among ``marks``; ``order`` holds their positions in ``groups``."""
    if len(marks) > COMPARED_AT_ONCE:
        split = best_split(marks, half, half_slack, max_bits)
        if split is not None:
            for side in split.parts(marks):
                link(marks[side], order[side], groups, half, half_slack, max_bits)
            return
    for at in range(0, len(marks), COMPARED_AT_ONCE):
        rows = marks[at : at + COMPARED_AT_ONCE]
        for other in range(at, len(marks), COMPARED_AT_ONCE):
            columns = marks[other : other + COMPARED_AT_ONCE]
            left, right = np.nonzero(np.bitwise_count(rows[:, None] ^ columns[None, :]) <= max_bits)
            groups.join(order[at + left], order[other + right])


def near_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all of the distinct fingerprints ``fp`` within ``max_bits`` of each other.

    Chains replace the pairs of a group: the links connect what the pairs would,
    and there are fewer of them than fingerprints in the leaves.
    """
    slack = max_bits // 2
    by_hash = marks.orderBy(F.xxhash64("fp")).limit(SAMPLE_SIZE)
    sample = np.array([row.fp for row in by_hash.collect()], np.int64).view(np.uint64)
    trees = [layout(sample, half, slack, max_bits, SAMPLE_LEAF) for half in _HALVES]

    def to_leaves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = frame["fp"].to_numpy().view(np.uint64)
            for half, tree in enumerate(trees):
                for leaf, part in route(tree, own):
                    yield pd.DataFrame({"half": half, "leaf": leaf, "fp": part.view(np.int64)})

    def search(leaf: pd.DataFrame) -> pd.DataFrame:
        own = np.sort(leaf["fp"].to_numpy().view(np.uint64))
        groups = Groups(len(own))
        link(own, np.arange(len(own)), groups, _HALVES[int(leaf["half"].iloc[0])], slack, max_bits)
        lead = groups.leaders()
        linked = lead != np.arange(len(own))
        return pd.DataFrame({"a": own[linked].view(np.int64), "b": own[lead[linked]].view(np.int64)})

    leaves = marks.select("fp").mapInPandas(to_leaves, "half int, leaf long, fp long")
    return leaves.groupBy("half", "leaf").applyInPandas(search, "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``key``, ``fp``, ``root`` (a fingerprint that names the group) and ``component_id`` of every document."""
    own = written(fingerprints(docs, shingle_words), "fingerprints")
    marks = written(own.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(written(near_links(marks, max_bits), "fingerprint-links"))
    linked = marks.join(roots, marks["fp"] == roots["node"]).select("fp", "root", "first_id")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "root").select("fp", "root", "component_id")
    component = F.coalesce("component_id", "first_id").alias("component_id")
    groups = marks.join(named, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"), component)
    return own.join(written(groups, "fingerprint-groups"), "fp")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links reach from the
    document, itself included.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group: the one with the smallest ``doc_id``.

    A document without an id stays only if none of its group has one. Of
    repeated rows one stays.
    """
    members = _grouped(docs, shingle_words, max_bits).groupBy("root", "doc_id", "key").agg(F.count("*").alias("copies"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "copies")
    firsts = members.groupBy("root").agg(F.min(order).alias("first"))
    firsts = firsts.select(F.col("first.key").alias("kept_key"), "first.copies")
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    rows = rows.join(firsts, F.col("key") == F.col("kept_key"))
    single = rows.where("copies = 1").select("row.*")
    repeated = rows.where("copies > 1").dropDuplicates(["key"]).select("row.*")
    return single.unionByName(repeated)


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and duplicate group of every document of the corpus."""
    groups = near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
