"""What a stream has stored survives crashes, new checkpoints and merges."""

import os

import pytest
from pyspark.sql import functions as F

from roomheat.sources.tables import read_table
from roomheat.streaming import board as B
from roomheat.streaming import messages as M
from roomheat.sources.store import TableStore

TOPIC = "room-heat"
POSITION = ["topic", "partition", "offset"]


@pytest.fixture(scope="module")
def landing(spark, sf001, tmp_path_factory):
    """The stored messages in six files, as they would arrive one after another."""
    folder = str(tmp_path_factory.mktemp("landing"))
    (read_table(spark, sf001, "messages").repartitionByRange(6, "offset")
     .write.parquet(folder + "/all"))
    # Files arrive in the order of their times.
    for n, name in enumerate(sorted(f for f in os.listdir(folder + "/all") if f.startswith("part"))):
        os.utime(os.path.join(folder, "all", name), (1_600_000_000 + n, 1_600_000_000 + n))
    return folder + "/all"


def consume(spark, landing, out, checkpoint, **options):
    stream = M.message_source(spark, TOPIC, path=landing, max_files_per_trigger=1)
    M.start_ingest(stream, TOPIC, out, checkpoint, available_now=True, **options).awaitTermination()


def contents(spark, out):
    """Everything that readers see, in a fixed order."""
    tables = [M.stream_snapshots(spark, out, with_timestamp=True), M.stream_quarantine(spark, out),
              M.stream_ledger(spark, out), M.stream_raw(spark, out), M.stream_hourly(spark, out),
              M.stream_late_report(spark, out)]
    return [sorted(map(repr, t.collect())) for t in tables]


def check_ledger(spark, out, expected):
    rows = M.stream_ledger(spark, out).collect()
    assert len({(r.batch_id, r.topic, r.partition) for r in rows}) == len(rows)
    for part in {r.partition for r in rows}:
        mine = sorted((r.batch_id, r.from_offset, r.until_offset) for r in rows if r.partition == part)
        assert all(a[2] <= b[1] for a, b in zip(mine, mine[1:]))
    kept = M.stream_snapshots(spark, out).select(POSITION).union(
        M.stream_quarantine(spark, out).select(POSITION))
    assert sorted(map(tuple, kept.collect())) == expected


@pytest.mark.parametrize("lost", [0, 3, 5, 6])
def test_a_crash_and_a_new_checkpoint_repeat_and_lose_nothing(spark, landing, tmp_path, monkeypatch,
                                                              lost):
    """The third batch breaks off at its first, fourth or last table, or before it is finished."""
    out, written = str(tmp_path / "out"), []
    whole = TableStore.write
    finish = TableStore.finish

    def write(self, rows, table, *kind):
        written.append(table)
        if len(written) == 2 * 6 + lost + 1:
            raise OSError("made up for the test")
        return whole(self, rows, table, *kind)

    def finish_or_fail(self, number, *others):
        if lost == 6 and number == 2:
            raise OSError("made up for the test")
        finish(self, number, *others)

    monkeypatch.setattr(TableStore, "write", write)
    monkeypatch.setattr(TableStore, "finish", finish_or_fail)
    with pytest.raises(Exception, match="made up"):
        consume(spark, landing, out, str(tmp_path / "first"))
    monkeypatch.undo()
    assert M.stream_ledger(spark, out).select("batch_id").distinct().count() == 2
    consume(spark, landing, out, str(tmp_path / "second"))
    messages = spark.read.parquet(landing).where(F.col("topic") == TOPIC)
    check_ledger(spark, out, sorted(map(tuple, messages.select(POSITION).collect())))


def test_merging_changes_nothing_for_readers(spark, landing, tmp_path):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    consume(spark, landing, out, checkpoint)
    before = contents(spark, out)
    small = TableStore(spark, out).index()["folders"]
    M.merge_stream_history(spark, out)
    assert contents(spark, out) == before
    days = M.stream_files_by_day(spark, out)
    assert days.where("n_files > 1").count() == 0
    assert days.agg(F.sum("n_rows")).first()[0] == len(before[0])
    merged = TableStore(spark, out).index()
    assert not any(os.path.exists(os.path.join(out, f)) for fs in small.values() for f in fs)
    M.merge_stream_history(spark, out)
    assert TableStore(spark, out).index() == merged
    consume(spark, landing, out, checkpoint)
    consume(spark, landing, out, str(tmp_path / "other"))
    assert contents(spark, out)[0] == before[0]


def test_large_days_get_several_files(spark, landing, tmp_path):
    out = str(tmp_path / "out")
    consume(spark, landing, out, None)
    rows = M.stream_snapshots(spark, out).count()
    M.merge_stream_history(spark, out, file_bytes=100)
    days = M.stream_files_by_day(spark, out)
    assert days.agg(F.max("n_files")).first()[0] > 1 and M.stream_snapshots(spark, out).count() == rows


def test_the_stream_merges_its_own_batches(spark, landing, tmp_path):
    plain, merging = str(tmp_path / "plain"), str(tmp_path / "merging")
    consume(spark, landing, plain, None)
    consume(spark, landing, merging, None, merge_every=2)
    assert contents(spark, merging) == contents(spark, plain)
    assert len(TableStore(spark, merging).index()["folders"]["raw"]) == 3


def test_an_unfinished_index_is_passed_over(spark, landing, tmp_path):
    out = str(tmp_path / "out")
    consume(spark, landing, out, None)
    store = TableStore(spark, out)
    before, version = store.index(), store._versions()[-1]
    with open("%s/_index/%010d.json" % (out, version + 1), "w") as torn:
        torn.write('{"batches": 1')
    assert store.index() == before
    store.change(lambda index: None)
    assert store.index() == before and store._versions()[-1] == version + 2


def test_the_board_is_merged_to_one_row_a_room(spark, landing, tmp_path):
    def board(out, every):
        stream = M.message_source(spark, TOPIC, path=landing, max_files_per_trigger=1)
        B.start_board(stream, out, available_now=True, merge_every=every).awaitTermination()
        return sorted(map(repr, B.read_board(spark, out).collect()))

    merged = str(tmp_path / "merged")
    rooms = board(merged, 6)
    assert rooms == board(str(tmp_path / "plain"), 100)
    assert TableStore(spark, merged).read("rooms").count() == len(rooms)
