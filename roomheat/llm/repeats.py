"""Removal of long byte strings that occur more than once in a collection.

A byte goes if any string of ``length`` bytes that covers it also starts
somewhere else. Sorting all suffixes would tell, but moves every byte of the
collection many times. So the suffix array is sparse: only positions chosen by
the text around them are ranked, and equal strings have theirs at equal places.

Each window of ``length`` bytes belongs to the position in its first part whose
next bytes hash lowest; neighbouring windows with the same position form a
block. Prefix doubling then ranks the positions. They are sorted by the name of
their first bytes and the name of as many bytes behind them; a position that is
unique at either step is done. Of the rest, blocks are compared as a whole: a
block found twice is repeated in all its windows. Where different blocks share
a position's rank, one of each kind is written out window by window, which is
past the threshold, and equal windows are found exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomheat.llm.shingles import BASE, mix, powers
from roomheat.llm.storage import documents, stored

LENGTH = 400
GRAM = 8
SLICE_BITS = 20
#: Windows of a block, less one, fit in these bits below the block's start.
WIDTH_BITS = 12
#: Slots of the table that tells which texts need not be moved; its size is fixed.
SLOTS = 1 << 20
BLOCKS = "text_key long, place long, near long, far long, block long"


class Fingerprints:
    """Hashes of any stretches of a byte string, each in constant time."""

    weights = unweights = np.empty(0, np.uint64)

    def __init__(self, raw: np.ndarray):
        if len(self.weights) < len(raw):
            Fingerprints.weights = powers(len(raw) + 1024)
            Fingerprints.unweights = powers(len(raw) + 1024, pow(BASE, -1, 1 << 64))
        sums = np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * self.weights[:len(raw)])
        self.sums = np.concatenate([[np.uint64(0)], sums])

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + size] - self.sums[start]) * self.unweights[start])


def reach(length: int) -> int:
    """How many starts compete for a window's position: a power of two."""
    return 1 << max(0, (length // 3).bit_length() - 1)


def slices(raw: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches of a text that between them hold each window once."""
    for start in range(0, len(raw) - length + 1, 1 << SLICE_BITS):
        yield start, raw[start:start + (1 << SLICE_BITS) + length - 1]


def blocks(raw: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """First window, last window, and names ``near``, ``far`` and ``block`` of each block."""
    bits = np.uint64(SLICE_BITS + 1)
    for begin, part in slices(raw, length):
        prints = Fingerprints(part)
        places = np.arange(len(part) - GRAM + 1)
        lowest = prints.of(places, GRAM) >> bits << bits | places.astype(np.uint64)
        covered = 1
        while covered < reach(length):
            lowest = np.minimum(lowest[:-covered], lowest[covered:])
            covered *= 2
        chosen = lowest[:len(part) - length + 1] & ((np.uint64(1) << bits) - np.uint64(1))
        chosen = chosen.astype(np.int64)
        change = np.flatnonzero(np.diff(chosen)) + 1
        first, last = np.append(0, change), np.append(change - 1, len(chosen) - 1)
        at, core = chosen[first], length - reach(length) + 1
        whole = prints.of(first, last + length - first)
        shape = (at - first) * (1 << WIDTH_BITS) + last - first + 1
        yield (begin + first, begin + last, prints.of(at, core // 2),
               prints.of(at + core // 2, core - core // 2),
               mix(whole + shape.astype(np.uint64) * np.uint64(BASE)))


def raw_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def text_key() -> Column:
    return F.xxhash64(F.length("text"), "text")


def text_blocks(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [(np.full(len(b[0]), key), b[0] << WIDTH_BITS | b[1] - b[0],
                          *(name.view(np.int64) for name in b[2:]))
                         for key, text in zip(part.column("key").to_pylist(), part.column("text"))
                         for b in blocks(raw_bytes(text.as_py()), length)]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) for c in zip(*found)],
                        ["text_key", "place", "near", "far", "block"])

    return (docs.where(F.octet_length("text") >= length)
            .select(text_key().alias("key"), "text").mapInArrow(run, BLOCKS))


def may_hold(keys: DataFrame) -> Column:
    """False for texts whose key is certainly not in ``keys``.

    The table behind it has a fixed size; the fuller it is, the more texts pass.
    """
    table = np.zeros(SLOTS, bool)
    slots = keys.select(F.pmod("text_key", F.lit(SLOTS)).cast("int").alias("slot")).distinct()
    table[slots.toPandas()["slot"].to_numpy(int)] = True
    packed = np.packbits(table)
    look_up = F.pandas_udf(lambda slot: pd.Series(
        packed[slot // 8] >> (7 - slot % 8).to_numpy() & 1 == 1), "boolean")
    return look_up(F.pmod(text_key(), F.lit(SLOTS)).cast("int"))


def window_names(texts: DataFrame, length: int) -> DataFrame:
    """``window, text_key, place, block`` for each window of the blocks listed in ``places``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for n in range(batch.num_rows) for r in batch.slice(n, 1).to_pylist()):
                raw = raw_bytes(row["text"])
                first = np.array(row["places"], np.int64) >> WIDTH_BITS
                count = (np.array(row["places"], np.int64) & (1 << WIDTH_BITS) - 1) + 1
                at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                for begin, part in slices(raw, length):
                    here = at[(at >= begin) & (at < begin + (1 << SLICE_BITS))]
                    if len(here):
                        names = Fingerprints(part).of(here - begin, length)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(names.view(np.int64)),
                             pa.array(np.full(len(here), row["text_key"])),
                             pa.array(here << WIDTH_BITS)], ["window", "text_key", "place"])

    return texts.mapInArrow(run, "window long, text_key long, place long")


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``text_key, place``: runs of windows that also occur elsewhere."""
    rank = Window.partitionBy("near", "far")
    same = Window.partitionBy("near", "far", "block")
    # Sorted once by near, far and block; each count reads on in that order.
    ranked = (text_blocks(docs, length).repartition("near")
              .withColumn("alike", F.count("*").over(same))
              .withColumn("first", F.min(F.struct("text_key", "place")).over(same))
              .withColumn("shared", F.count("*").over(rank)).where("shared > 1")
              .withColumn("mixed", F.min("block").over(rank) != F.max("block").over(rank)))
    ranked = stored(ranked.select(
        "text_key", "place", (F.col("alike") > 1).alias("repeated"),
        (F.col("mixed") & (F.col("first") == F.struct("text_key", "place"))).alias("open")),
        "repeats")
    to_open = stored(ranked.where("open").groupBy("text_key").agg(
        F.collect_set("place").alias("places")), "repeats")
    texts = (docs.where(F.octet_length("text") >= length).where(may_hold(to_open))
             .select(text_key().alias("text_key"), "text").join(to_open, "text_key")
             .dropDuplicates(["text_key"]))
    windows = window_names(texts, length)
    found = (windows.withColumn("n", F.count("*").over(Window.partitionBy("window")))
             .where("n > 1").select("text_key", "place"))
    return ranked.where("repeated").select("text_key", "place").union(found)


def cut_repeats(text: str | None, places: list[int], length: int) -> tuple[bytes, int, int]:
    """What is left of a text, how many bytes went, and in how many runs."""
    raw = raw_bytes(text)
    runs = np.sort(np.array(places, np.int64))
    first = runs >> WIDTH_BITS
    steps = np.zeros(len(raw) + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + (runs & (1 << WIDTH_BITS) - 1) + length, -1)
    gone = np.cumsum(steps[:-1]) > 0
    return (raw[~gone].tobytes(), int(gone.sum()),
            int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row of ``docs`` with its repeated strings cut out of the text.

    Adds ``kept``, the remaining bytes, ``n_removed`` and ``n_spans``, the
    number of separate runs removed, next to the columns of ``docs`` in a
    struct ``row``. Strings are judged on the texts as given and never reach
    over two documents. A null text counts as empty; a text shorter than
    ``length`` is left as it is; repeated rows lose all of their text if it is
    at least that long.
    """
    places = stored(repeated_windows(docs, length).groupBy("text_key").agg(
        F.collect_set("place").alias("places")), "repeats")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    long_enough = F.coalesce(F.octet_length("text") >= length, F.lit(False))
    rows = rows.withColumn("touched", long_enough & may_hold(places))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_repeats(t, [] if p is None else p, length)
                             for t, p in zip(texts, places)],
                            columns=["kept", "n_removed", "n_spans"])

    touched = (rows.where("touched").withColumn("text_key", text_key())
               .join(places, "text_key", "left").select("row", cut("text", "places").alias("cut"))
               .select("row", "cut.*"))
    whole = rows.where("not touched").select(
        "row", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("kept"),
        F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    return touched.union(whole)


def repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats, and a digest of what is left."""
    return remove_repeats(documents(spark, sf_dir)).select(
        "row.doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame, length: int) -> DataFrame:
    """The rows of ``docs`` with their repeated strings cut out, and ``n_chars`` to match.

    A character that a cut has split goes with it.
    """
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    cut = remove_repeats(docs, length).select("row.*", text.alias("rest"))
    return cut.select(*(
        F.col("rest").alias("text") if name == "text"
        else F.length("rest").cast(kind).alias("n_chars") if name == "n_chars" else F.col(name)
        for name, kind in docs.dtypes))
