"""The room board: every room's newest known state, kept by a streaming aggregation.

The query's state holds one row per room. Each micro-batch stores the rooms it
changed, with their whole new state, so the latest row of a room is its current
state. Every so many batches these are merged into one row per room.
State, progress and folders live below one path: a restart goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomheat.operators import messages as M
from roomheat.streaming.messages import MERGE_EVERY, process_batches
from roomheat.sources.store import TableStore

SHOWN = ("day", "hour", "game_name", "room_name", "nick", "room_hot")
RUN = "board"


def newest_sightings(messages: DataFrame) -> DataFrame:
    """Per room, its newest sighting by round, then by arrival, and its accepted messages.

    A late message counts, but doesn't replace the sighting of a later round.
    """
    newest = F.max_by(F.struct(*SHOWN), F.struct("day", "hour", "timestamp", *M.POSITION))
    return (M.accepted_snapshots(M.classify_messages(messages)).groupBy("room_id")
            .agg(newest.alias("_newest"), F.count(F.lit(1)).alias("n_messages"))
            .select("room_id", "_newest.*", "n_messages"))


def newest_states(changes: DataFrame) -> DataFrame:
    """One row per room: the state that the latest batch gave it."""
    state = F.max_by(F.struct(*SHOWN, "n_messages", "batch"), "batch")
    return changes.groupBy("room_id").agg(state.alias("_s")).select("room_id", "_s.*")


def start_board(stream: DataFrame, out_dir: str, seconds: int = 5, available_now: bool = False,
                merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the board below ``out_dir`` up to date with ``stream``."""
    board = TableStore(stream.sparkSession, out_dir)

    def store(changed: DataFrame, batch_id: int) -> None:
        index = board.index()
        if batch_id > index["runs"].get(RUN, -1):
            number = index["batches"]
            rooms = board.write(changed.withColumn("batch", F.lit(number).cast("bigint")), "rooms")
            board.finish(number, RUN, batch_id, {"rooms": rooms})
        if (batch_id + 1) % merge_every == 0:
            board.remove_replaced()
            board.merge(everything=True, combine={"rooms": newest_states})

    return process_batches(newest_sightings(stream), store, out_dir + "/_checkpoint", seconds,
                           available_now, output_mode="update")


def read_board(spark: SparkSession, out_dir: str) -> DataFrame:
    """The board as of the last finished batch, one row per room."""
    return newest_states(TableStore(spark, out_dir).read("rooms")).drop("batch")
