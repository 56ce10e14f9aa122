"""Token-id files: a corpus encoded with a public tokenizer and stored as Parquet.

Each row holds one document: its id, its number of token ids and the ids as a
list. Rows are in ascending ``doc_id`` order across and inside the files, or in one that the caller gives. Token
ids use dictionary pages (a vocabulary fits one page, so an id takes about two
bytes); document ids and counts use delta encoding. Row groups and pages are
small enough that the page indexes let a reader fetch a range of documents, or
only the counts, without reading the rest.

Defined results for odd input: a NULL text is an empty one and has only the end
id; rows with a NULL ``doc_id`` come first; rows with the same ``doc_id`` are
neighbours in a fixed order; other columns are not stored.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from ledgerline.llm.common import read_table
from ledgerline.session import run_folder

END_ID = 1
#: How the vocabulary marks the last piece of a word.
WORD_END = "</w>"
TOKENIZER_FILE = "word_bpe_49k.json"

#: Parquet settings of the token files. Sizes are in bytes.
FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.enable.dictionary#before": "false",
    "compression": "zstd",
}
FILE_SCHEMA = "doc_id long, part int, before long, n_tokens long, token_ids array<int>"

#: Latin and Cyrillic letters that stay one letter when the tokenizer cleans a text up (a dotted capital I does not).
_RANGES = [(0xC0, 0xD7), (0xD8, 0xF7), (0xF8, 0x130), (0x131, 0x250), (0x400, 0x482), (0x48A, 0x500)]
LETTERS = string.ascii_letters + "".join(chr(code) for start, stop in _RANGES for code in range(start, stop))

#: Pieces of text whose ids a worker remembers, and bytes of text encoded at once.
REMEMBERED_PIECES = 1 << 19
BYTES_AT_ONCE = 8 << 20
#: Documents that Spark hands to a worker at once. Its default of 10,000 whole texts takes much memory on both sides.
ROWS_AT_ONCE = 500
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


class WordEncoder:
    """Encodes texts word by word and remembers the ids of recent words.

    The tokenizer splits at white space before it merges anything, so a text's
    ids are those of its words in order. It also lower-cases, and parts letters
    from punctuation, so a word of letters and the punctuation after it are two
    pieces with ids of their own. Arrow finds the distinct pieces and puts the
    ids together; only unseen pieces go through the tokenizer. Ids are
    little-endian unsigned 32-bit integers in a binary value.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Words of LETTERS need no other clean-up than lower case, and no further split.
        self.letter_tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letter_tokenizer.normalizer = Lowercase()
        self.letter_tokenizer.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.large_binary())
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[place for piece, place in vocabulary.items() if piece.endswith(WORD_END)]] = True

    def _learn(self, unseen: pa.Array, ids_of: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        """Encode a few hundred pieces at a time, and part their ids at the edges."""
        pieces, learned = unseen.to_numpy(zero_copy_only=False).tolist(), []
        for at in range(0, len(pieces), 512):
            ids, edges = ids_of(pieces[at : at + 512])
            places, packed = (edges * 4).tolist(), ids.tobytes()
            learned += [packed[a:b] for a, b in zip(places, places[1:])]
        self.known = pa.concat_arrays([self.known, unseen])
        self.known_ids = pa.concat_arrays([self.known_ids, pa.array(learned, pa.large_binary())])

    def _letter_edges(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and edges of words of letters: each has one last id, which the vocabulary marks."""
        (encoded,) = self.letter_tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (ids, np.concatenate(([0], ends))) if len(ends) == len(words) else self._edges(words)

    def _edges(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and edges of any pieces, by where their ids stand in the text."""
        encoded = self.tokenizer.encode(" ".join(pieces), add_special_tokens=False)
        starts = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
        places = np.fromiter((start for start, _ in encoded.offsets), np.int64, len(encoded))
        return np.array(encoded.ids, "<u4"), np.searchsorted(places, starts)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece."""
        if len(self.known) > REMEMBERED_PIECES:
            half = len(self.known) // 2
            self.known, self.known_ids = self.known[half:], self.known_ids[half:]
        distinct = pieces.dictionary_encode()
        unseen = distinct.dictionary.filter(pc.is_null(pc.index_in(distinct.dictionary, self.known)))
        letters = pc.and_(pc.equal(pc.utf8_ltrim(unseen, characters=LETTERS), ""), pc.not_equal(unseen, ""))
        self._learn(unseen.filter(letters), self._letter_edges)
        self._learn(unseen.filter(pc.invert(letters)), self._edges)
        return self.known_ids.take(pc.index_in(distinct.dictionary, self.known)).take(distinct.indices)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word, those of letters and of punctuation after them looked up apart."""
        stems = pc.ascii_rtrim(words, characters=string.punctuation)
        marks = pc.utf8_ltrim(words, characters=LETTERS)
        parted = pc.equal(pc.add(pc.binary_length(stems), pc.binary_length(marks)), pc.binary_length(words))
        stems = pc.if_else(parted, pc.ascii_lower(stems), words)
        ids = self._look_up(pa.concat_arrays([stems, pc.if_else(parted, marks, "")]))
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], pa.scalar(b"", pa.large_binary()))

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the edges between the texts; NULL has none."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        known = self._word_ids(words.dictionary.cast(pa.string()))
        sizes = pc.binary_length(known).to_numpy() // 4
        edges = np.concatenate(([0], np.cumsum(sizes[words.indices.to_numpy()])))[split.offsets.to_numpy()]
        packed = known.take(words.indices).buffers()[2]
        return np.frombuffer(packed or b"", "<u4", edges[-1]), edges

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        ids, edges = self.encode_column(pa.array(texts, pa.string()))
        return [ids[a:b].tobytes() for a, b in zip(edges, edges[1:])]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, which has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(tokenizer_json)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a bounded size, or with one longer text."""
    held, size = [], 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist()
        start = 0
        for at, length in enumerate(lengths):
            if size and size + length > BYTES_AT_ONCE:
                yield pa.concat_batches([*held, batch.slice(start, at - start)])
                held, size, start = [], 0, at
            size += length
        held.append(batch.slice(start))
    if held:
        yield pa.concat_batches(held)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                      order: list[Column] | None = None) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into Parquet files under ``path``; the stored rows.

    Rows are stored in ascending order of ``doc_id`` unless ``order`` says otherwise.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary file, a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(model.value), TaskContext.get().partitionId(), 0
        for batch in _stretches(batches):
            ids, edges = encoder.encode_column(batch.column(1))
            ids = np.insert(ids, edges[1:], end_id)
            edges += np.arange(len(edges))
            columns = [
                batch.column(0),
                pa.array(np.full(batch.num_rows, part, np.int32)),
                pa.array(before + edges[:-1]),
                pa.array(np.diff(edges)),
                pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids.view("<i4"))),
            ]
            before += int(edges[-1])
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "before", "n_tokens", "token_ids"])

    order = order or [F.col("doc_id").cast("long"), F.xxhash64("text")]
    places = [f"place_{i}" for i in range(len(order))]
    ordered = docs.select(F.col("doc_id").cast("long"), "text", *[column.alias(place) for column, place in zip(order, places)])
    ordered = ordered.repartitionByRange(*places).sortWithinPartitions(*places).select("doc_id", "text")
    settings = docs.sparkSession.conf
    before = settings.get(BATCH_ROWS)
    settings.set(BATCH_ROWS, str(ROWS_AT_ONCE))
    try:
        ordered.mapInArrow(run, FILE_SCHEMA).write.options(**FILE_OPTIONS).parquet(path)
    finally:
        settings.set(BATCH_ROWS, before)
    return docs.sparkSession.read.schema(FILE_SCHEMA).parquet(path)


def with_starts(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` that describe stored ones, with ``start``: the ids of all documents before the row.

    Rows know their place inside their part, so only one total per part is summed up.
    """
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return rows.join(offsets, "part").withColumn("start", F.col("offset") + F.col("before"))


def token_manifest(stored: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document, from the stored ids.

    The ids are summed up where they are read, so the join for ``start`` moves only short rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            edges = lists.offsets.to_numpy()
            ids = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(edges.tolist(), edges[1:].tolist())]
            columns = [*batch.columns[:3], pa.array(np.diff(edges).astype(np.int64)), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "before", "n_tokens", "ids_crc32"])

    columns = stored.select("doc_id", "part", "before", "token_ids")
    described = columns.mapInArrow(run, "doc_id long, part int, before long, n_tokens long, ids_crc32 long")
    return with_starts(described, stored).select("doc_id", "start", "n_tokens", "ids_crc32")


def encode_corpus(docs: DataFrame, tokenizer_file: str | None = None, order: list[Column] | None = None) -> DataFrame:
    """Write token files for ``docs`` to the shared folder and describe them per document.

    The tokenizer is ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names, unless a file is given.
    """
    chosen = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = os.path.join(run_folder(docs.sparkSession, "token-files"), "documents")
    return token_manifest(write_token_files(docs, path, chosen, order=order))


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Positions and checksums of every document's stored token ids."""
    return encode_corpus(read_table(spark, root, "documents"))
