"""Document lengths in flat token files that have no index.

A token file is nothing but ids of fixed size, with a separator id behind each
document. Files are read in blocks of bytes, each by one task, so that a file
can be of any length. Spark's line reader makes the blocks, as it reads every
store that Spark does; its lines end at the separator's bytes, wherever they
stand, and the bytes are put together again before the search.

A vectorised search finds the separators. What is open at a block's end goes on
in the next block, or in the next file by name: a prefix sum over one row a
block gives each its first document's number and the tokens carried into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomheat.llm.storage import stored

BLOCK_TOKENS = 1 << 20
COLUMNS = ["url", "block", "in_block", "start", "n_tokens", "complete"]
#: The line reader leaves these bytes out at a file's start.
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def separators(tokens: np.ndarray, separator: int, block: int = BLOCK_TOKENS) -> np.ndarray:
    """Positions of the separator, searched in blocks."""
    found = [np.flatnonzero(tokens[at:at + block] == separator) + at
             for at in range(0, len(tokens), block)]
    return np.concatenate([np.empty(0, np.int64), *found])


def end_of_line(separator: bytes) -> bytes:
    """The separator, or its first byte if two of it can overlap: lines would depend on the start."""
    overlaps = any(separator.startswith(separator[n:]) for n in range(1, len(separator)))
    return separator[:1] if overlaps else separator


def in_blocks(batches: Iterator[pa.RecordBatch], line_end: bytes) -> Iterator[tuple]:
    """Each block's file and start, with its bytes in parts; the last line may gain an end."""
    def parts():
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("url", "block", "content")))
            for key, lines in groupby(rows, lambda row: row[:2]):
                yield key, b"".join(line + line_end for *_, line in lines)

    for key, found in groupby(parts(), lambda part: part[0]):
        yield key, (part for _, part in found)


def layout(blocks: list, length: int, size: int, line_end: bytes) -> Iterator[tuple]:
    """How to read the blocks of one file, given as rows of ``url, block, head, n_bytes``.

    An id belongs to the block that its first byte is in. Yields each block's
    key with: bytes to put before it, bytes to skip, bytes to take, bytes of
    later blocks that complete its last id, and the number of its first id.
    """
    excess = sum(b["n_bytes"] for b in blocks) - length
    before = b"" if excess in (0, len(line_end)) else BYTE_ORDER_MARK
    excess += len(before)
    if excess not in (0, len(line_end)):
        raise ValueError("%s is not a plain file of %d bytes" % (blocks[0]["url"], length))
    taken = [b["n_bytes"] for b in blocks]
    taken[-1] -= excess
    at = 0
    for n, (block, take) in enumerate(zip(blocks, taken)):
        skip, end = -at % size, at + len(before) + take
        behind = b""
        for later, most in zip(blocks[n + 1:n + 1 + size], taken[n + 1:]):
            behind += later["head"][:most]
        behind = behind[:-end % size] if at + skip < end else b""
        yield (block["url"], block["block"]), (before, skip, take, behind, (at + skip) // size)
        at, before = end, b""


def count_tokens(spark: SparkSession, folder: str, separator: int,
                 dtype: str = "<u2") -> DataFrame:
    """One row a document of the token files in ``folder``.

    Returns ``document`` (numbered from 0 in the order of the files' names),
    ``path`` and ``start`` (where its last part begins), ``n_tokens`` without
    the separator, and ``complete``, false for tokens behind the very last
    separator. Empty files hold no document. Bytes at a file's end that do not
    fill an id are ignored.
    """
    size = np.dtype(dtype).itemsize
    line_end = end_of_line(np.array([separator], dtype).tobytes())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (url, block), parts in in_blocks(batches, line_end):
            head, n_bytes = b"", 0
            for part in parts:
                head, n_bytes = (head + part[:size])[:size], n_bytes + len(part)
            yield pa.RecordBatch.from_pylist(
                [{"url": url, "block": block, "head": head, "n_bytes": n_bytes}])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, parts in in_blocks(batches, line_end):
            raw, skip, left, behind, position = plan[key]
            start, count = position, 0

            def rows(ends, starts, complete):
                n = len(ends)
                return pa.RecordBatch.from_arrays(
                    [pa.array([key[0]] * n), pa.array([key[1]] * n), pa.array(np.arange(n) + count),
                     pa.array(starts), pa.array(ends - starts), pa.array([complete] * n)], COLUMNS)

            def content():
                nonlocal left
                for part in parts:
                    yield part[:left]
                    left -= min(left, len(part))
                yield behind

            for part in content():
                raw += part
                raw, skip = raw[skip:], max(0, skip - len(raw))
                tokens = np.frombuffer(raw, dtype, count=len(raw) // size)
                ends = separators(tokens, separator) + position
                if len(ends):
                    yield rows(ends, np.append(start, ends[:-1] + 1), True)
                    start, count = int(ends[-1]) + 1, count + len(ends)
                position, raw = position + len(tokens), raw[len(tokens) * size:]
            yield rows(np.array([position]), np.array([start]), False)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = {r["url"]: r for r in files.select(
        F.col("_metadata.file_path").alias("url"), "path", "length").where("length > 0").collect()}
    lines = (spark.read.option("recursiveFileLookup", "true").option("encoding", "ISO-8859-1")
             .option("lineSep", line_end.decode("latin-1")).text(folder)
             .select(F.col("_metadata.file_path").alias("url"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.col("value").cast("binary").alias("content")))
    measured = lines.mapInArrow(measure, "url string, block long, head binary, n_bytes long")
    blocks = sorted(measured.collect(), key=lambda r: (files[r["url"]]["path"], r["block"]))
    plan = {}
    for url, rows_of_file in groupby(blocks, lambda r: r["url"]):
        plan.update(layout(list(rows_of_file), files[url]["length"], size, line_end))
    found = stored(lines.mapInArrow(run, "url string, block long, in_block long, start long, "
                                         "n_tokens long, complete boolean"), "tokens")
    open_ends = {(r["url"], r["block"]): r for r in found.where("not complete").collect()}
    first, carried, begin, last, per_block = 0, 0, 0, None, []
    for key in plan:
        row = open_ends[key]
        if last is None or last[0] != key[0]:
            begin = 0
        per_block.append((*key, files[key[0]]["path"], first, carried, begin))
        first += row["in_block"]
        carried = row["n_tokens"] + (0 if row["in_block"] else carried)
        begin = row["start"] if row["in_block"] else begin
        last = key
    url, block = last if carried else (None, None)
    known = spark.createDataFrame(
        per_block, "url string, block long, path string, first long, carried long, begin long")
    goes_on = F.col("in_block") == 0
    return (found.join(known, ["url", "block"])
            .where(F.col("complete") | (F.col("url").eqNullSafe(F.lit(url))
                                        & F.col("block").eqNullSafe(F.lit(block))))
            .select((F.col("first") + F.col("in_block")).alias("document"), "path",
                    F.when(goes_on, F.col("begin")).otherwise(F.col("start")).alias("start"),
                    (F.col("n_tokens") + F.when(goes_on, F.col("carried"))
                     .otherwise(0)).alias("n_tokens"), "complete"))
