"""Drawing documents that resemble a target collection.

A document's features are its runs of up to ``longest_run`` words, each put into
one of a fixed number of buckets by a checksum. How much more frequent a bucket is
in the target than in the documents is its gain. Documents are drawn without
replacement by their mean gain plus Gumbel noise that depends on their ids.

Texts are read with an Aho-Corasick automaton. Its keys are distinct words between
two delimiters, and each carries the word's checksum and length. One scan gives
these for every word in turn, and those of neighbours are composed into the
checksums of longer runs, without reading a character again. A task takes its keys
from the first texts it gets, so the automaton stays small; words that it does not
know are summed up directly, with the same result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomheat.llm.bpe import small_batches
from roomheat.llm.storage import documents, stored
from roomheat.llm.words import stretches, word_edges
from roomheat.sources.tables import table_path

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
#: Digits, letters and all bytes beyond ASCII belong to words; A-Z count as a-z.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Words in one automaton at most.
KNOWN_WORDS = 1 << 16
CHECKSUM_BITS = 32
SPACE_CHECKSUM = zlib.crc32(b" ")


def zero_steps() -> np.ndarray:
    """What 1, 2, 4 and more zero bytes behind a text do to its checksum.

    ``steps[k][p][b]`` is the effect of 2 ** k zero bytes on byte ``b`` at place ``p``
    of the checksum; the effects of its four bytes are combined by exclusive or.
    """
    def apply(step: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce([step[p][sums >> 8 * p & 0xFF] for p in range(4)])

    single = np.arange(256) << np.arange(0, 32, 8)[:, None]
    table = np.arange(256)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ 0xEDB88320, table >> 1)
    steps = [table[single & 0xFF] ^ single >> 8]
    while len(steps) < CHECKSUM_BITS:
        steps.append(apply(steps[-1], steps[-1]))
    return np.array(steps)


ZERO_STEPS = zero_steps()


def joined(left: np.ndarray, right: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """The checksums of texts made of two parts, from those of the parts."""
    left = left.copy()
    for k in range(int(right_size.max(initial=0)).bit_length()):
        moved = np.flatnonzero(right_size >> k & 1)
        sums = left[moved]
        left[moved] = np.bitwise_xor.reduce(
            [ZERO_STEPS[k][p][sums >> 8 * p & 0xFF] for p in range(4)])
    return left ^ right


class WordScanner:
    """Finds the checksum and length of every word of a text."""

    def __init__(self, examples: list[bytes]):
        words = {word for text in examples for word in text.translate(FOLD).split()}
        words = list(islice(words, KNOWN_WORDS))
        # An automaton's own numbers have 32 bits, so it holds places in a list of payloads.
        self.payloads = np.array([zlib.crc32(w) | len(w) << CHECKSUM_BITS for w in words], np.int64)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for place, word in enumerate(words):
            self.automaton.add_word(" %s " % word.decode("latin-1"), place)
        self.automaton.make_automaton()

    def scan(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Checksums and lengths of all words, and where each text's first word stands."""
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        starts, sums, sizes = ([np.empty(0, np.int64)] for _ in range(3))
        for at, part in stretches(b" ".join(texts).translate(FOLD)):
            first, end = word_edges(np.frombuffer(part, np.uint8))
            values = np.zeros(len(first), np.int64)
            if len(self.automaton):
                # With a space in front, the place of a key's last space is one behind the word's end.
                hits = np.array(list(self.automaton.iter(" %s " % part.decode("latin-1"))),
                                np.int64).reshape(-1, 2)
                values[np.searchsorted(end, hits[:, 0] - 1)] = self.payloads[hits[:, 1]]
            for n in np.flatnonzero(values == 0).tolist():
                word = part[first[n]:end[n]]
                values[n] = zlib.crc32(word) | len(word) << CHECKSUM_BITS
            starts.append(first + at)
            sums.append(values & (1 << CHECKSUM_BITS) - 1)
            sizes.append(values >> CHECKSUM_BITS)
        return (np.concatenate(sums), np.concatenate(sizes),
                np.searchsorted(np.concatenate(starts), begins))

    def features(self, texts: list[bytes], longest_run: int) -> Iterator[tuple]:
        """For each length of run: the checksums of all runs, and the text of each."""
        word, size, first = self.scan(texts)
        text = np.searchsorted(first, np.arange(len(word)), "right") - 1
        run = word
        for length in range(1, longest_run + 1):
            if length > 1:
                behind = slice(length - 1, None)
                spaced = joined(run[:-1], np.full(len(run) - 1, SPACE_CHECKSUM),
                                np.ones(len(run) - 1, np.int64)) if len(run) else run
                run = joined(spaced, word[behind], size[behind])
            inside = text[:len(run)] == text[length - 1:]
            yield run[inside], text[:len(run)][inside]


def text_buckets(docs: DataFrame, longest_run: int, buckets: int) -> DataFrame:
    """``doc_id, n_words, buckets``: the bucket of every feature, as unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = None
        for batch in (part for b in batches for part in small_batches(b)):
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            scanner = scanner or WordScanner(texts)
            found = [(sums % buckets, text) for sums, text in scanner.features(texts, longest_run)]
            value, text = (np.concatenate(x) for x in zip(*found))
            value = value[np.argsort(text, kind="stable")].astype("<u4")
            ends = np.cumsum(np.bincount(text, minlength=len(texts)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array(np.bincount(found[0][1], minlength=len(texts))),
                 pa.array([x.tobytes() for x in np.split(value, ends[:-1])], pa.binary())],
                ["doc_id", "n_words", "buckets"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, n_words long, buckets binary")


def bucket_totals(found: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds; tasks add up their own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column("buckets"):
                total += np.bincount(np.frombuffer(value.as_buffer(), "<u4"), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)],
                                         ["bucket", "n"])

    sums = found.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[sums["bucket"].to_numpy(int)] = sums["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over that in the source.

    One is added to every bucket, so that none is empty.
    """
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def mean_gains(found: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight``, the weight rounded down and 0 without features."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(v.as_buffer(), "<u4") for v in batch.column("buckets")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array([len(r) for r in rows]),
                 pa.array([int(gains[r].sum()) // max(len(r), 1) for r in rows], pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])

    return found.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """Noise in thousandths that depends on ``doc_id`` and ``seed`` alone."""
    name = F.concat(F.lit("%d:" % seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their place from 1 in the whole table's ``order`` as ``place``.

    Every task sorts one range of the rows; the sizes of the ranges before it, one
    number a task, give the rest.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The number of a row holds its task above these bits and its place in the task below.
    bits = 33
    numbered = stored(rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
                      .withColumn("place", F.monotonically_increasing_id()), "resampling")
    task = F.shiftright("place", bits)
    sizes = numbered.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (numbered.join(F.broadcast(offsets), task == F.col("task"))
            .withColumn("place", F.col("place").bitwiseAND((1 << bits) - 1) + F.col("before") + 1)
            .drop("task", "before"))


def resample(docs: DataFrame, target: DataFrame, longest_run: int = LONGEST_RUN,
             buckets: int = BUCKETS, least_words: int = LEAST_WORDS,
             percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """Draw the ``percent`` of ``docs`` that resemble the texts of ``target`` most.

    Only documents of ``least_words`` words or more are drawn from. Returns ``doc_id,
    n_words, n_features, weight, score, rank`` for every row of ``docs``; rows that
    are not drawn have no rank. A null text has no words. Each repeated row is drawn
    for itself; a missing id counts as an empty one. An empty target weighs every
    bucket by how rare it is among the documents, and empty ``docs`` give no rows.
    """
    found = stored(text_buckets(docs.select(F.col("doc_id").cast("long"), "text"), longest_run,
                                buckets), "resampling")
    wanted = text_buckets(target.select(F.lit(0).cast("long").alias("doc_id"), "text"),
                          longest_run, buckets)
    gains = bucket_gains(bucket_totals(found, buckets), bucket_totals(wanted, buckets))
    scored = stored(mean_gains(found, gains)
                    .withColumn("score", F.col("weight") + gumbel_noise(seed)), "resampling")
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    placed = ranked(scored.withColumn("eligible", eligible), F.desc("eligible"), F.desc("score"),
                    F.asc("doc_id"))
    return placed.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def benchmark_resample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's weight against the benchmark texts, and the ranks of those drawn."""
    target = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return resample(documents(spark, sf_dir), target).select(
        "doc_id", "n_features", "weight", "score", "rank")
