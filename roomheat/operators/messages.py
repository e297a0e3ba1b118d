"""Messages of the room-heat topic: decoding, sorting out bad ones, and checks.

Each message value is expected to hold one snapshot line in UTF-8. These
operators take the message source's columns (``key, value, topic,
partition, offset, timestamp``) and work the same on a streaming micro-batch
or on a stored table of messages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomheat.functions import lines as L
from roomheat.functions.web import utf8_text
from roomheat.operators.snapshots import classify_snapshot_lines

POSITION = ("topic", "partition", "offset")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Keys and values as UTF-8 text, null where the bytes are not valid UTF-8."""
    return messages.select(*POSITION, "timestamp", utf8_text(F.col("key")).alias("key_text"),
                           utf8_text(F.col("value")).alias("text"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with its decoded text, parsed snapshot columns and ``reason``.

    ``reason`` is ``not_utf8``, ``empty`` or ``bad_line`` for a rejected
    message and null for an accepted one.
    """
    decoded = messages.select(*POSITION, "timestamp", utf8_text(F.col("value")).alias("text"),
                              (F.length("value") == 0).alias("_empty"))
    parsed = classify_snapshot_lines(decoded, keep=(*POSITION, "timestamp", "_empty"),
                                     value="text")
    reason = (F.when(F.col("value").isNull(), F.lit("not_utf8"))
              .when(F.col("_empty"), F.lit("empty"))
              .when(F.col("reason").isNotNull(), F.lit("bad_line")))
    return parsed.select(*POSITION, "timestamp", F.col("value").alias("text"),
                         *L.SNAPSHOT_COLUMNS, reason.alias("reason"))


def accepted_snapshots(classified: DataFrame) -> DataFrame:
    """Snapshot rows of accepted messages with their topic position and timestamp."""
    return classified.where(F.col("reason").isNull()) \
        .select(*POSITION, "timestamp", *L.SNAPSHOT_COLUMNS)


def quarantined(classified: DataFrame) -> DataFrame:
    """Rejected messages with the reason and their text (null when not UTF-8)."""
    return classified.where(F.col("reason").isNotNull()) \
        .select(*POSITION, "timestamp", "reason", "text")


def lateness_minutes(timestamp: Column, day: Column, hour: Column) -> Column:
    """Whole minutes from the start of a line's round to the message timestamp."""
    start = day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)
    return F.floor(F.timestamp_diff("SECOND", start, timestamp) / 60).cast("bigint")


def late_message_report(snapshots: DataFrame, min_minutes: int = 120) -> DataFrame:
    """Per round, messages arriving ``min_minutes`` or more after the round began."""
    late = lateness_minutes(F.col("timestamp"), F.col("day"), F.col("hour"))
    return (snapshots.select("day", "hour", late.alias("_late"))
            .where(F.col("_late") >= min_minutes)
            .groupBy("day", "hour")
            .agg(F.count(F.lit(1)).alias("n_late"), F.max("_late").alias("max_late_minutes")))


def retry_duplicates(messages: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Producer retries: the same key and value at a later offset within the window.

    A message is a retry of the largest earlier offset of its topic partition
    holding an equal key (nulls equal) and byte-equal value whose timestamp
    is at most ``window_seconds`` before its own. Copies meet within a time
    bucket of ``window_seconds`` that also holds those of the bucket before.
    Nearly always the copy just before is the original; only where its time
    doesn't fit are all earlier copies of the bucket compared.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    bucket = F.floor(F.timestamp_diff("SECOND", epoch, F.col("timestamp")) / window_seconds)
    same = ["topic", "partition", "key", "value", "_bucket"]
    copies = (messages.select(*POSITION, "key", "value", "timestamp", bucket.alias("_own"))
              .select("*", F.explode(F.array("_own", F.col("_own") + 1)).alias("_bucket")))
    before = F.lag(F.struct("offset", "timestamp")).over(Window.partitionBy(*same).orderBy("offset"))
    followers = (copies.withColumn("_before", before)
                 .where((F.col("_own") == F.col("_bucket")) & F.col("_before").isNotNull()))

    def gap(earlier: str) -> Column:
        return F.timestamp_diff("MICROSECOND", F.col(earlier), F.col("timestamp"))

    def fits(earlier: str) -> Column:
        return gap(earlier).between(0, window_seconds * 1_000_000)

    def retries(rows: DataFrame, offset: str, timestamp: str) -> DataFrame:
        return rows.select(*POSITION, F.col(offset).alias("original_offset"),
                           F.floor(gap(timestamp) / 1_000_000).cast("bigint").alias("seconds_after"))

    near = retries(followers.where(fits("_before.timestamp")), "_before.offset", "_before.timestamp")
    earlier = copies.select(*[F.col(c).alias("e_" + c) for c in (*same, "offset", "timestamp")])
    match = [F.col(c).eqNullSafe(F.col("e_" + c)) for c in same]
    pairs = followers.where(~fits("_before.timestamp")).join(
        earlier, reduce(Column.__and__, match) & (F.col("e_offset") < F.col("offset"))
        & fits("e_timestamp"))
    best = (pairs.groupBy(*POSITION, "timestamp")
            .agg(F.max(F.struct("e_offset", "e_timestamp")).alias("_e")))
    return near.unionByName(retries(best, "_e.e_offset", "_e.e_timestamp"))


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Offset range each topic partition delivered, end exclusive."""
    return (messages.groupBy("topic", "partition")
            .agg(F.min("offset").alias("from_offset"),
                 (F.max("offset") + 1).alias("until_offset")))
