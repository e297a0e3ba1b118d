"""The message stream: source, micro-batch handler and the tables it keeps.

One streaming query consumes the topic and, for every micro-batch, writes six small
tables below its output folder:

* ``snapshots``  accepted snapshot rows with their topic position;
* ``quarantine`` rejected messages with a reason;
* ``ledger``     the offset range each topic partition delivered;
* ``raw``        the messages as received (the landing zone);
* ``hourly``     partial hourly rollups (max, sum, count per day, hour, category);
* ``late``       partial counts of messages arriving two hours or more after their round.

A batch counts once the store's index names all of its folders, so a crash leaves
either all of it or nothing. Progress lives in the query's checkpoint; a batch that
is handed over again after it was finished is passed over. The hourly table is the
merge of all partial rollups, which counts late messages in their own hour without
any streaming state or watermark.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomheat.functions import lines as L
from roomheat.operators import hourly as H
from roomheat.operators import messages as M
from roomheat.sources.tables import MESSAGE_SCHEMA
from roomheat.sources.store import FILE_BYTES, TableStore

#: Tables whose merged files are kept by day.
DAILY = ("snapshots",)
#: Batches between two merges: an hour of five-second batches.
MERGE_EVERY = 720


def message_source(spark: SparkSession, topic: str, *, bootstrap_servers: str | None = None,
                   path: str | None = None, file_glob: str | None = None,
                   starting_offsets: str = "earliest",
                   max_files_per_trigger: int = 1000,
                   max_offsets_per_trigger: int = 5_000_000) -> DataFrame:
    """A streaming DataFrame of the topic with the Kafka source's columns.

    A backlog is read in batches of at most so many files or messages.

    With ``bootstrap_servers`` it subscribes to Kafka (the connector must be
    on the classpath). Otherwise it reads Parquet files of messages with the
    same columns as they land in ``path``.
    """
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets)
                  .option("maxOffsetsPerTrigger", max_offsets_per_trigger))
        raw = reader.load()
        return raw.select("key", "value", "topic", "partition", "offset",
                          F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
                          F.col("timestampType").alias("timestamp_type"))
    reader = (spark.readStream.schema(MESSAGE_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path).where(F.col("topic") == F.lit(topic))


def starting_offsets_json(topic: str, positions: dict[int, int]) -> str:
    """Kafka ``startingOffsets`` for resuming ``topic`` at saved positions."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(positions.items())}})


def unread(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Messages whose position is not in ``stored``, of which only their offset range is read."""
    low, high = messages.agg(F.min("offset"), F.max("offset")).first()
    return messages.join(stored.where(F.col("offset").between(low, high)), list(M.POSITION),
                         "left_anti")


def handle_batch(batch: DataFrame, batch_id: int, store: TableStore, topic: str,
                 run: str = "run") -> None:
    """Store one micro-batch's outputs, all of them or none.

    ``run`` names the checkpoint, for which batches are numbered from 0. Over all
    checkpoints, the ledger numbers finished batches in turn. Messages that other
    runs have stored are passed over.

    The batch and its classification are each kept for the duration of the
    handler, so the source is read once and every line parsed once.
    """
    index = store.index()
    if batch_id <= index["runs"].get(run, -1):
        return
    number = index["batches"]
    received = batch.persist()
    batch = received
    if set(index["runs"]) - {run}:
        others = store.read("raw").where(F.col("run") != run).select(*M.POSITION)
        batch = unread(received, others).persist()
    classified = M.classify_messages(batch).persist()
    try:
        accepted = M.accepted_snapshots(classified)
        outputs = {
            "snapshots": accepted,
            "quarantine": M.quarantined(classified),
            "ledger": M.offset_ranges(batch).withColumn("batch_id", F.lit(number).cast("bigint")),
            "hourly": accepted.groupBy("day", "hour", "game_name").agg(
                F.max("room_hot").alias("max_hot"), F.sum("room_hot").alias("sum_hot"),
                F.count(F.lit(1)).alias("room_count")),
            "late": M.late_message_report(accepted),
            "raw": batch.select("topic", "partition", "offset", "key", "value", "timestamp",
                                F.lit(run).alias("run")),
        }
        folders = {name: store.write(df, name) for name, df in outputs.items()}
    finally:
        classified.unpersist()
        batch.unpersist()
        received.unpersist()

    store.finish(number, run, batch_id, folders, topic)


def process_batches(stream: DataFrame, handler, checkpoint_dir: str, seconds: int = 5,
                    available_now: bool = False,
                    output_mode: str = "append") -> StreamingQuery:
    """Hand every micro-batch of ``stream`` to ``handler(batch_df, batch_id)``.

    Batches run every ``seconds`` seconds, or with ``available_now`` over
    all data available at start and then the query stops. Progress is kept
    in ``checkpoint_dir``; a handler that overwrites per batch id makes a
    replayed batch harmless.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler) \
        .option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="%d seconds" % seconds)
    return writer.start()


def run_name(checkpoint_dir: str) -> str:
    """The name under which a store's index knows the checkpoint."""
    return "run-" + hashlib.sha256(checkpoint_dir.encode()).hexdigest()[:12]


def start_ingest(stream: DataFrame, topic: str, out_dir: str, checkpoint_dir: str | None = None,
                 seconds: int = 5, available_now: bool = False,
                 merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Start consuming ``stream`` into ``out_dir``.

    Runs five-second micro-batches, or with ``available_now`` everything
    available in as many batches as the source allows, then stops. With a new
    checkpoint, messages that an earlier run has stored are passed over. After every
    ``merge_every`` batches their files are merged; the small ones stay until the
    next merge, for readers that have them open. Refuses to start when earlier runs
    recorded positions for another topic.
    """
    store = TableStore(stream.sparkSession, out_dir)
    others = [t for t in store.index()["topics"] if t != topic]
    if others:
        raise ValueError("saved positions in %s belong to topic %s, not %s"
                         % (out_dir, ", ".join(others), topic))
    checkpoint_dir = checkpoint_dir or os.path.join(out_dir, "_checkpoint")
    run = run_name(checkpoint_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        handle_batch(batch, batch_id, store, topic, run)
        if (batch_id + 1) % merge_every == 0:
            store.remove_replaced()
            store.merge(DAILY, combine=COMBINED)

    return process_batches(stream, handle, checkpoint_dir, seconds, available_now)


def merge_stream_history(spark: SparkSession, out_dir: str, file_bytes: int = FILE_BYTES) -> None:
    """Merge all finished batches below ``out_dir`` into few files, one a day for snapshots.

    Small files that this process wrote are removed; those of others stay unread.
    """
    store = TableStore(spark, out_dir)
    store.merge(DAILY, everything=True, file_bytes=file_bytes, combine=COMBINED)
    store.remove_replaced()


def _read(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return TableStore(spark, out_dir).read(name)


def stream_files_by_day(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored snapshots per day and the data files that hold them."""
    return (_read(spark, out_dir, "snapshots")
            .groupBy("day", F.input_file_name().alias("file")).agg(F.count("*").alias("n"))
            .groupBy("day").agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_files")))


def stream_snapshots(spark: SparkSession, out_dir: str, with_timestamp: bool = False) -> DataFrame:
    """Accepted snapshot rows of every committed batch."""
    cols = list(M.POSITION) + (["timestamp"] if with_timestamp else []) + list(L.SNAPSHOT_COLUMNS)
    return _read(spark, out_dir, "snapshots").select(*cols)


def stream_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, out_dir, "quarantine").select(*M.POSITION, "timestamp", "reason", "text")


def stream_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, out_dir, "ledger").select(
        "batch_id", "topic", "partition", "from_offset", "until_offset")


def stream_raw(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, out_dir, "raw").select("topic", "partition", "offset", "key", "value",
                                               "timestamp")


def merged_late(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day", "hour").agg(
        F.sum("n_late").alias("n_late"), F.max("max_late_minutes").alias("max_late_minutes"))


def merged_hourly(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day", "hour", "game_name").agg(
        F.max("max_hot").alias("max_hot"), F.sum("sum_hot").alias("sum_hot"),
        F.sum("room_count").alias("room_count"))


#: Partial results that merges add up.
COMBINED = {"late": merged_late, "hourly": merged_hourly}


def stream_late_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Late messages per round, merged from every batch's partial counts."""
    return merged_late(_read(spark, out_dir, "late"))


def stream_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hourly category table merged from every batch's partial rollup."""
    merged = merged_hourly(_read(spark, out_dir, "hourly"))
    return merged.select("day", "hour", "game_name", *H.rollup_columns(
        F.col("max_hot"), F.col("sum_hot"), F.col("room_count")))
