"""Removal of word sequences that an earlier document has already.

Every window of ``width`` words gets a Rabin-Karp hash, and Spark finds the first
document of each hash. A window that also starts in an earlier document goes, and
neighbouring ones merge into one removal.

Most windows stand in one text only. Windows are the same only if the lowest hash
among the short runs of words in them is, and neighbouring windows mostly share
theirs. So these anchors, about one for twenty words, are compared first, and only
windows whose anchor stands in different texts are counted. Copies of a whole text
need no windows: all but the first of them lose every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomheat.llm.bpe import small_batches
from roomheat.llm.repeats import Fingerprints, may_hold, text_key
from roomheat.llm.storage import documents, stored
from roomheat.llm.words import hashed_words

WIDTH = 50
#: Words of the short runs that anchor a window.
RUN = 8
#: Texts that are read together.
TEXTS = 64
SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def windows_of(texts: list[bytes], width: int) -> tuple[Fingerprints, np.ndarray, np.ndarray]:
    """Hashes over all words, the windows that lie within a text, and each text's first word."""
    words, first = hashed_words([t.translate(SPACES) for t in texts])
    whole = np.zeros(max(len(words) - width + 1, 0), bool)
    for start, end in zip(first[:-1], first[1:]):
        whole[start:max(end - width + 1, start)] = True
    return Fingerprints(words), np.flatnonzero(whole), first


def lowest_of(values: np.ndarray, count: int) -> np.ndarray:
    """The least of every ``count`` values in a row."""
    reach = 1
    while 2 * reach <= count:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - count + reach], values[count - reach:])


def text_anchors(docs: DataFrame, width: int) -> DataFrame:
    """``anchor, text_key, doc_id, first, size``: neighbouring windows with one anchor."""
    run = min(RUN, width)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in small_batches(b, TEXTS)):
            prints, at, first = windows_of(batch.column("text").to_pylist(), width)
            if not len(at):
                continue
            runs = prints.of(np.arange(len(prints.sums) - run), run)
            lowest = lowest_of(runs, width - run + 1)[at]
            text = np.searchsorted(first, at, "right") - 1
            new = np.append(True, (np.diff(lowest) != 0) | (np.diff(text) != 0))
            begin = np.flatnonzero(new)
            text = text[begin]
            yield pa.RecordBatch.from_arrays(
                [pa.array(lowest[begin].view(np.int64)), batch.column("text_key").take(text),
                 batch.column("doc_id").take(text), pa.array(at[begin] - first[text]),
                 pa.array(np.diff(np.append(begin, len(at))))],
                ["anchor", "text_key", "doc_id", "first", "size"])

    return docs.select(F.col("text").cast("binary").alias("text"), text_key().alias("text_key"),
                       F.col("doc_id").cast("long")).mapInArrow(
        find, "anchor long, text_key long, doc_id long, first long, size long")


def chosen_windows(texts: DataFrame, width: int) -> DataFrame:
    """``window, text_key, doc_id, place`` for the windows listed in ``places``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in small_batches(b, TEXTS)):
            prints, _, begin = windows_of(batch.column("text").to_pylist(), width)
            places = batch.column("places")
            text = np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy())
            first, size = (places.flatten().field(n).to_numpy() for n in ("first", "size"))
            text, at = np.repeat(text, size), np.repeat(first - np.cumsum(size) + size, size)
            at = at + np.arange(len(at))
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints.of(at + begin[text], width).view(np.int64)),
                 batch.column("text_key").take(text), batch.column("doc_id").take(text),
                 pa.array(at)], ["window", "text_key", "doc_id", "place"])

    return texts.select(F.col("text").cast("binary").alias("text"), "text_key", "doc_id",
                        "places").mapInArrow(
        find, "window long, text_key long, doc_id long, place long")


def repeated_places(docs: DataFrame, width: int) -> DataFrame:
    """``text_key, place``: windows that start in an earlier document than the text's first."""
    anchors = stored(text_anchors(docs, width), "repeated-words")
    shared = (anchors.groupBy("anchor")
              .agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"))
              .where("low != high").select("anchor"))
    suspects = stored(anchors.join(shared, "anchor").groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.collect_set(F.struct("first", "size")).alias("places")),
        "repeated-words")
    texts = (docs.where(may_hold(suspects)).withColumn("text_key", text_key())
             .select("text", "text_key", F.col("doc_id").cast("long"))
             .join(suspects, ["text_key", "doc_id"]))
    windows = stored(chosen_windows(texts, width), "repeated-words")
    # Stored, so that the join may split a window that very many texts share.
    firsts = stored(windows.groupBy("window")
                    .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .where("first < last").select("window", "first"), "repeated-words")
    return windows.join(firsts, "window").where("doc_id > first").select("text_key", "place")


def cut_words(text: bytes | None, places: np.ndarray, width: int, copy: bool) -> tuple:
    """What is left of a text with one space between words, its words and how many went."""
    words = (text or b"").split()
    if copy and len(words) >= width:
        return b"", len(words), len(words)
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, places, 1)
    np.add.at(steps, places + width, -1)
    gone = np.cumsum(steps[:-1]) > 0
    left = [w for w, g in zip(words, gone.tolist()) if not g] if len(places) else words
    return b" ".join(left), len(words), int(gone.sum())


def remove_repeated_words(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Every row of ``docs`` without the words that an earlier document has in the same order.

    A word goes if a window of ``width`` words that covers it also starts in a
    document with a smaller ``doc_id``. Windows are judged on the texts as given and
    never reach over two documents. Returns the columns of ``docs`` in a struct
    ``row``, with ``kept``, the remaining words with one space between them,
    ``n_words`` and ``n_removed``. A null text has no words. Rows with one id don't
    remove each other's words. Rows without an id lose nothing and cost others nothing.
    """
    known = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= 2 * width - 1))
    copies = (known.groupBy(text_key().alias("text_key"))
              .agg(F.min("doc_id").cast("long").alias("original"),
                   F.max("doc_id").alias("last")).where("original < last"))
    found = repeated_places(known, width)
    repeats = stored(
        found.select("text_key", "place", F.lit(None).cast("long").alias("original"))
        .union(copies.select("text_key", F.lit(None).cast("long"), "original"))
        .groupBy("text_key").agg(F.min("original").alias("original"),
                                 F.collect_set("place").alias("places")), "repeated-words")

    @F.pandas_udf("kept binary, n_words long, n_removed long")
    def cut(texts: pd.Series, places: pd.Series, copy: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [cut_words(t, np.array([] if p is None else p, np.int64), width, bool(c))
             for t, p, c in zip(texts, places, copy)], columns=["kept", "n_words", "n_removed"])

    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col("text").cast("binary").alias("raw"),
        F.when(F.col("doc_id").isNotNull() & may_hold(repeats), text_key()).alias("text_key"))
    touched = rows.where("text_key is not null").join(repeats, "text_key", "left")
    whole = rows.where("text_key is null").select(
        "row", "raw", F.lit(None).cast("array<long>").alias("places"), F.lit(False).alias("copy"))
    return (touched.select("row", "raw", "places", F.coalesce(
        F.col("row.doc_id") > F.col("original"), F.lit(False)).alias("copy")).union(whole)
        .select("row", cut("raw", "places", "copy").alias("cut")).select("row", "cut.*"))


def repeated_word_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document an earlier one has, and a digest of the rest."""
    return remove_repeated_words(documents(spark, sf_dir)).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
