"""Live answers to the message stream: heat alerts, and tiers predicted by a stored model.

Both read what was prepared beforehand from a stored place, and write a small table
that grows by one folder a micro-batch. A batch counts all at once or not at all, so a
restart neither loses nor repeats anything.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomheat.operators import alerts as A
from roomheat.operators import messages as M
from roomheat.operators import models as ML
from roomheat.operators.tiers import assign_heat_tiers
from roomheat.sources.store import TableStore
from roomheat.streaming.messages import MERGE_EVERY, process_batches, run_name, unread

ALERTS, SCORES = "alerts", "scores"


def start_answers(stream: DataFrame, out_dir: str, table: str,
                  answer: Callable[[DataFrame], DataFrame], *,
                  combine: Callable[[DataFrame], DataFrame] | None = None,
                  checkpoint_dir: str | None = None, seconds: int = 5,
                  available_now: bool = False, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Store what ``answer`` makes of the snapshots in each micro-batch of ``stream``.

    ``combine`` adds up the answers of several batches, where that is possible. Without
    it, answers have their message's position, and with a new checkpoint, messages that
    were answered before are passed over. Small files are merged every so many batches.
    """
    store = TableStore(stream.sparkSession, out_dir)
    checkpoint_dir = checkpoint_dir or os.path.join(out_dir, "_checkpoint")
    run = run_name(checkpoint_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        index = store.index()
        if batch_id > index["runs"].get(run, -1):
            if combine is None and set(index["runs"]) - {run}:
                batch = unread(batch, store.read(table).select(*M.POSITION))
            rows = answer(M.accepted_snapshots(M.classify_messages(batch)))
            store.finish(index["batches"], run, batch_id, {table: store.write(rows, table)})
        if (batch_id + 1) % merge_every == 0:
            store.remove_replaced()
            store.merge(everything=True, combine={table: combine} if combine else None)

    return process_batches(stream, handle, checkpoint_dir, seconds, available_now)


def start_alerts(stream: DataFrame, usual_path: str, out_dir: str, factor: float = 2,
                 **options) -> StreamingQuery:
    """Store an alert for each room and hour whose heat is over ``factor`` times the usual.

    ``usual_path`` holds a stored table of ``usual_heat``; a newer one is used from the
    next start on. ``options`` are those of ``start_answers``.
    """
    usual = stream.sparkSession.read.parquet(usual_path)
    return start_answers(stream, out_dir, ALERTS, lambda rows: A.heat_alerts(rows, usual, factor),
                         combine=A.merged_alerts, **options)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerts of all finished batches, one row per room, day and hour."""
    return A.merged_alerts(TableStore(spark, out_dir).read(ALERTS))


def start_scoring(stream: DataFrame, model_path: str, out_dir: str, **options) -> StreamingQuery:
    """Predict the heat tier of every message with the model stored at ``model_path``.

    Nothing is trained here. ``options`` are those of ``start_answers``.
    """
    model = PipelineModel.load(model_path)

    def score(rows: DataFrame) -> DataFrame:
        return ML.score_rows(model, assign_heat_tiers(rows)).select(
            *M.POSITION, "room_id", "day", "hour", "label", "prediction")

    return start_answers(stream, out_dir, SCORES, score, **options)


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per scored message, with its true and its predicted tier."""
    return TableStore(spark, out_dir).read(SCORES)
