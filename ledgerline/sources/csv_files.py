"""One named CSV file per key, written by all tasks of a single job.

Rows are spread over tasks by ranges of the key and the wanted order, so a key
with a large share of all rows is sorted and written by many tasks. A task
writes the keys that lie wholly within its range as finished files. The first and the
last key of a range may go on in the neighbouring ranges; they become pieces, and
a second job appends each such key's pieces in order. A task holds one batch of rows at a
time. Files get their name only when they are complete, so a task that runs
again replaces what it wrote.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.common import checkpointed
from ledgerline.session import run_folder
from ledgerline.sources.csv_sink import CSV_OPTIONS

COPY_BYTES = 1 << 20
WRITTEN = pa.schema([("file_name", pa.string()), ("lines", pa.int64()), ("part", pa.int64()), ("piece", pa.string()), ("skip", pa.int64())])
WRITTEN_COLUMNS = "file_name string, lines long, part long, piece string, skip long"


def csv_line(*columns: Column) -> Column:
    """The columns as one CSV line."""
    return F.to_csv(F.struct(*columns), CSV_OPTIONS)


class RangeWriter:
    """Writes the lines of one range of rows, in order of file name, and lists what it wrote."""

    def __init__(self, pieces: str, folder: str, header: bytes):
        self.store, self.pieces = fs.FileSystem.from_uri(pieces)
        self.folder, self.header = fs.FileSystem.from_uri(folder)[1], header
        self.store.create_dir(self.pieces)
        self.store.create_dir(self.folder)
        self.name = self.out = None
        self.written: list[dict] = []

    def add(self, name: str, lines: list[str], part: int) -> None:
        if name != self.name:
            self.close()
            # The range's first file may have lines in earlier ranges, so its header comes later.
            header = self.header if self.written else b""
            self.name, path = name, f"{self.pieces}/{uuid.uuid4().hex}"
            self.written.append({"file_name": name, "lines": 0, "part": part, "piece": path, "skip": len(header)})
            self.out = self.store.open_output_stream(path)
            self.out.write(header)
        self.out.write(("\n".join(lines) + "\n").encode())
        self.written[-1]["lines"] += len(lines)

    def close(self, is_last: bool = False) -> None:
        """End the open file; unless it is the range's first or last, it is complete and gets its name."""
        if self.out is None:
            return
        self.out.close()
        if len(self.written) > 1 and not is_last:
            self.store.move(self.written[-1]["piece"], f"{self.folder}/{self.name}")
            self.written[-1]["piece"] = None


def _write_ranges(pieces: str, folder: str, header: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = RangeWriter(pieces, folder, header)
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            for (name, part), same in groupby(rows, key=lambda row: (row[0], row[2])):
                writer.add(name, [line for _, line, _ in same], part)
        writer.close(is_last=True)
        yield pa.RecordBatch.from_pylist(writer.written, WRITTEN)

    return run


def _join_pieces(folder: str, header: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, pieces in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                path = f"{os.path.dirname(pieces[0]['piece'])}/{uuid.uuid4().hex}"
                with store.open_output_stream(path) as out:
                    out.write(header)
                    for piece in pieces:
                        with store.open_input_stream(piece["piece"]) as source:
                            source.read(piece["skip"])
                            while block := source.read(COPY_BYTES):
                                out.write(block)
                store.move(path, f"{root}/{name}")
            yield pa.RecordBatch.from_arrays([batch.column(0)], ["file_name"])

    return run


def write_csv_files(rows: DataFrame, order: list[Column], folder: str, header: list[str]) -> DataFrame:
    """Write the ``line`` values of ``rows`` to ``folder``, one file per ``file_name``; return ``file_name`` and ``lines``.

    ``order`` sorts the lines within a file. ``folder`` is a path or address that
    every machine of the cluster can write to.
    """
    spark = rows.sparkSession
    first_line = (",".join(header) + "\n").encode()
    pieces = run_folder(spark, "csv-pieces")
    order = [F.col("file_name"), *order]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.select("file_name", "line", F.spark_partition_id().cast("long").alias("part"))
    made = checkpointed(ranged.mapInArrow(_write_ranges(pieces, folder, first_line), WRITTEN_COLUMNS))
    # One piece per range at most: a short list.
    split = made.where("piece is not null").groupBy("file_name").agg(
        F.array_sort(F.collect_list(F.struct("part", "piece", "skip"))).alias("pieces"))
    checkpointed(split.mapInArrow(_join_pieces(folder, first_line), "file_name string"))
    return made.groupBy("file_name").agg(F.sum("lines").alias("lines"))
