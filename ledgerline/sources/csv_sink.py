"""Header-led CSV reports, each one a single named file.

Spark sorts and writes the rows in parallel as header-less parts in the shared
folder. The bytes of the parts are then appended in order to the named file, a
buffer at a time, so no task sorts or holds a whole report. A rerun replaces the
file. An empty report writes no file. Fields keep their white space, quotes are
doubled, and an empty text (``""``) stays apart from a NULL (nothing).
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.session import run_folder

FORMAT = {"quote": '"', "escape": '"', "lineSep": "\n", "dateFormat": "yyyy-MM-dd"}
CSV_OPTIONS = FORMAT | {"header": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Stands for an absent field while reading, so that a quoted empty text is not taken for NULL.
ABSENT = "\x00absent\x00"
READ_OPTIONS = FORMAT | {"multiLine": "true", "nullValue": ABSENT}


class CsvReport(NamedTuple):
    """A written report: its file, and the folder of parts it was made from."""

    path: str
    parts: str


def report_name(business_slug: str, kind: str, start, end_exclusive) -> str:
    """'<business>-<kind>-<start>-<exclusive end>.csv'."""
    return f"{business_slug}-{kind}-{start.isoformat()}-{end_exclusive.isoformat()}.csv"


def write_csv_report(rows: DataFrame, folder: str, name: str) -> CsvReport | None:
    """Write ``rows`` (already ordered) as the file ``folder/name``; None when there are none."""
    spark = rows.sparkSession
    parts = os.path.join(run_folder(spark, "csv-parts"), name)
    rows.write.options(**CSV_OPTIONS).csv(parts)

    hadoop = spark._jvm.org.apache.hadoop
    conf = spark._jsc.hadoopConfiguration()
    source = hadoop.fs.Path(parts)
    files = source.getFileSystem(conf)
    written = [s.getPath() for s in files.listStatus(source) if s.getLen() and s.getPath().getName().startswith("part-")]
    if not written:
        return None
    target = hadoop.fs.Path(os.path.join(folder, name))
    out = target.getFileSystem(conf).create(target, True)
    try:
        out.write(bytearray((",".join(rows.columns) + "\n").encode()))
        for part in sorted(written, key=lambda p: (len(p.getName()), p.getName())):
            stream = files.open(part)
            try:
                hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
            finally:
                stream.close()
    finally:
        out.close()
    return CsvReport(target.toString(), parts)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read a report back with its declared column types; its parts have no header."""
    return spark.read.schema(schema).options(**READ_OPTIONS, header=header).csv(path)
