"""Readers for the raw inputs.

Every reader returns a DataFrame with a declared schema; no schema inference
runs over the data.
"""

from __future__ import annotations

import codecs
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp_ntz, timestamp_type int"
)
BYTE_ORDER_MARK = codecs.BOM_UTF8


def table_path(base_dir: str, name: str) -> str:
    return "%s/%s.parquet" % (base_dir.rstrip("/"), name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the raw Parquet tables stored under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files below ``path`` with the file it came from.

    Reads both the hourly tree ``<day>/<HH>.txt`` and the flat
    ``<day>_<HH>.txt`` layout. Returns ``file_path, value``.
    """
    lines = (spark.read.option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.txt").text(path))
    return lines.select(F.col("_metadata.file_path").alias("file_path"), "value")


def files_with_lines(spark: SparkSession, path: str) -> DataFrame:
    """The ``file_path`` of every file that ``read_line_files`` finds lines in.

    Sizes tell this without reading the files. Only those small enough to hold a lone
    byte order mark, which is no line, are looked into.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.txt").load(path))
    large = F.col("length") > len(BYTE_ORDER_MARK)
    small = ~large & (F.col("length") > 0) & (F.col("content") != F.lit(BYTE_ORDER_MARK))
    file_path = F.col("_metadata.file_path").alias("file_path")
    return files.where(large).select(file_path).union(files.where(small).select(file_path))


def day_range_predicates(start: str, end: str, days_per_range: int = 7,
                         column: str = "day") -> list[str]:
    """WHERE clauses that split an inclusive day range into slices.

    Each clause becomes one JDBC partition, so a long history is read by
    many tasks in parallel instead of one query over the whole table.
    """
    first = dt.date.fromisoformat(start)
    last = dt.date.fromisoformat(end)
    out = []
    lo = first
    while lo <= last:
        hi = min(lo + dt.timedelta(days=days_per_range - 1), last)
        out.append("%s BETWEEN '%s' AND '%s'" % (column, lo.isoformat(), hi.isoformat()))
        lo = hi + dt.timedelta(days=1)
    return out


def read_relational_table(spark: SparkSession, url: str, table: str, start: str, end: str,
                          properties: dict[str, str] | None = None,
                          days_per_range: int = 7) -> DataFrame:
    """A table of the project's relational database, read in day slices.

    Used for the snapshot (``basedata``), title (``tfidfdata``) and hourly
    (``room_hot_analsis``) tables, which all carry a ``day`` column.
    """
    return spark.read.jdbc(url, table,
                           predicates=day_range_predicates(start, end, days_per_range),
                           properties=properties or {})
