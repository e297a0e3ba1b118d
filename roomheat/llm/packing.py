"""Packing of token ids into fixed windows by concatenating and cutting.

All documents form one long stream of ids, an end id behind each. A first
pass encodes the documents and notes where each starts within its task; prefix
sums over the tasks' totals turn those into positions in the whole stream. A
second pass cuts every document where a window ends. Only the totals, one
number a task, reach the driver, and no document is moved.

The stream's last ``length % width`` ids are cut into windows whose widths are
powers of two, so that no window needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomheat.llm.bpe import (encode_texts, read_tokenizer, small_batches, tokenizer_path,
                              transducer)
from roomheat.llm.storage import documents, stored

WIDTH = 4096
END_ID = 2
ID_BYTES = 4
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def task_positions(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Ids with the end id behind them: ``doc_id, ids, task, position``, position within the task."""
    spec, end = read_tokenizer(tokenizer), end_id.to_bytes(ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, position = TaskContext.get().partitionId(), 0
        for doc_ids, coded in encode_texts(batches, spec):
            ids = [x + end for x in coded]
            starts = []
            for x in ids:
                starts.append(position)
                position += len(x) // ID_BYTES
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(ids, pa.binary()),
                 pa.array([task] * len(ids), pa.int32()), pa.array(starts, pa.int64())],
                ["doc_id", "ids", "task", "position"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids binary, task int, position long")


def tail_windows(total: int, width: int) -> list[tuple[int, int]]:
    """Start and width of the windows behind the last full one, the widest first."""
    start, out = total - total % width, []
    while start < total:
        size = 1 << (total - start).bit_length() - 1
        out.append((start, size))
        start += size
    return out


def cut(start: int, length: int, width: int,
        tail: list[tuple[int, int]], full: int) -> Iterator[tuple[int, int, int, int]]:
    """(offset in the document, length, window, offset in the window) of each piece."""
    at, end = start, start + length
    while at < end:
        window, first, size = at // width, at - at % width, width
        if window >= full:
            n, (first, size) = next((n, w) for n, w in enumerate(tail) if at < w[0] + w[1])
            window = full + n
        stop = min(end, first + size)
        yield at - start, stop - at, window, at - first
        at = stop


def cut_documents(batches: Iterator[pa.RecordBatch], first: dict[int, int], width: int,
                  tail: list[tuple[int, int]], full: int) -> Iterator[pa.RecordBatch]:
    """The pieces of encoded documents; ``first`` has the position of each task's first id.

    Python workers outlive the tasks that encoded, so the tokenizer and the pieces of
    text that it remembers are let go here, before the memory is needed elsewhere.
    """
    transducer.cache_clear()
    for batch in batches:
        for part in small_batches(batch):
            rows = []
            for x in part.to_pylist():
                n = len(x["ids"]) // ID_BYTES
                for start, length, window, offset in cut(
                        first[x["task"]] + x["position"], n, width, tail, full):
                    ids = x["ids"][start * ID_BYTES:(start + length) * ID_BYTES]
                    rows.append((x["doc_id"], start, length, ids, n, window, offset))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], NAMES)


def pack_texts(docs: DataFrame, tokenizer: str, width: int = WIDTH,
               end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents: where each lies in its document and in which window.

    ``docs`` has ``doc_id`` and ``text``. Each row is a document of its own, also
    when its id repeats; a null or empty text still has its end id. An empty
    table gives no pieces. Returns ``doc_id, start, length, ids, doc_tokens,
    sequence_id, offset``, with ``ids`` as little-endian unsigned 32-bit integers.
    """
    placed = stored(task_positions(docs, tokenizer, end_id), "packing")
    totals = (placed.groupBy("task")
              .agg(F.max(F.col("position") + F.octet_length("ids") / ID_BYTES).cast("long")
                   .alias("total")).orderBy("task").collect())
    first, total = {}, 0
    for row in totals:
        first[row["task"]] = total
        total += row["total"]
    tail, full = tail_windows(total, width), total // width

    return placed.mapInArrow(
        lambda batches: cut_documents(batches, first, width, tail, full), PIECES)


NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces in sequences of up to 4096 ids, with a checksum of their ids."""
    return pack_texts(documents(spark, sf_dir), tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
