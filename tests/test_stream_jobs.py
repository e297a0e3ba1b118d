import pytest
from pyspark.sql import functions as F

from roomheat.plans import stream_jobs as J
from roomheat.streaming import messages as S
from tests.oracle import assert_matches, duck_rows

CASES = ["stream_snapshot_ingest", "stream_malformed_message_quarantine",
         "stream_hourly_category_stats", "stream_late_message_report", "stream_retry_duplicates",
         "decode_messages", "parse_offset_log", "offset_log_coverage_check",
         "resume_stream_from_offsets", "stream_room_board"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf01, name):
    df = getattr(J, name)(spark, sf01)
    n = assert_matches(df, sf01, getattr(J, name.upper() + "_SQL"))
    assert n > 0


def test_offset_ledger_laws(spark, sf01):
    ledger = J.offset_ledger(spark, sf01)
    rows = ledger.collect()
    _, totals = duck_rows(sf01, J.OFFSET_LEDGER_TOTALS_SQL)
    for topic, part, lo, hi in totals:
        mine = sorted((r.batch_id, r.from_offset, r.until_offset) for r in rows
                      if r.topic == topic and r.partition == part)
        assert mine[0][1] == lo and max(m[2] for m in mine) == hi
        for a, b in zip(mine, mine[1:]):
            assert a[2] <= b[1]


def _message_files(spark, sf01, folder, n_files):
    """Splits the stored messages into files by offset, as a broker would deliver them."""
    msgs = spark.read.parquet(sf01 + "/messages.parquet")
    bounds = msgs.agg(F.min("offset"), F.max("offset")).first()
    step = (bounds[1] - bounds[0]) // n_files + 1
    for i in range(n_files):
        lo = bounds[0] + i * step
        (msgs.where((F.col("offset") >= lo) & (F.col("offset") < lo + step)).coalesce(1)
         .write.mode("overwrite").parquet("%s/part-%02d" % (folder, i)))
    return msgs.count()


def test_restart_resumes_exactly_once(spark, sf01, tmp_path):
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    total = _message_files(spark, sf01, landing, 4)

    def run():
        src = (spark.readStream.schema(
            "key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp_ntz, timestamp_type int")
            .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
            .parquet(landing).where(F.col("topic") == "room-heat"))
        q = S.start_ingest(src, "room-heat", out, available_now=True)
        q.awaitTermination()

    run()
    first = S.stream_snapshots(spark, out).count() + S.stream_quarantine(spark, out).count()
    run()  # a restart with nothing new adds nothing
    second = S.stream_snapshots(spark, out).count() + S.stream_quarantine(spark, out).count()
    assert first == second == total
    keys = S.stream_snapshots(spark, out).groupBy("topic", "partition", "offset").count()
    assert keys.where("count > 1").count() == 0
    assert S.stream_ledger(spark, out).select("batch_id").distinct().count() >= 4
    with pytest.raises(ValueError):
        S.start_ingest(spark.readStream.schema(
            "key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp_ntz, timestamp_type int").parquet(landing), "other-topic", out,
            available_now=True)


def test_resumed_stream_starts_at_saved_positions(spark, sf01, tmp_path):
    log = spark.read.parquet(sf01 + "/offset_log.parquet")
    positions = J.resume_positions(log)
    stream = J.resumed_message_stream(spark, log, path=sf01, file_glob="messages.parquet")
    q = (stream.writeStream.format("memory").queryName("resumed")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.sql("SELECT partition, min(offset) AS lo, count(*) AS n FROM resumed "
                    "GROUP BY partition").collect()
    batch = J.resume_stream_from_offsets(spark, sf01)
    assert sum(r.n for r in got) == batch.count()
    assert all(r.lo >= positions.get(r.partition, -1) for r in got)
    assert S.starting_offsets_json("t", {1: 5, 0: -2}) == '{"t": {"0": -2, "1": 5}}'


def test_resume_refuses_other_topic(spark):
    # Saved positions made up for the test: partition 0's latest record names another topic.
    log = spark.createDataFrame(
        [(1, "2020-01-01 00:00:00", '{"topic": "room-heat", "partition": 0, "fromOffset": 0, '
                                    '"untilOffset": 5}'),
         (2, "2020-01-02 00:00:00", '{"topic": "room-heat-test", "partition": 0, '
                                    '"fromOffset": 5, "untilOffset": 9}')],
        "record_id bigint, saved_at string, record string") \
        .selectExpr("record_id", "CAST(saved_at AS TIMESTAMP_NTZ) AS saved_at", "record")
    with pytest.raises(ValueError):
        J.resume_positions(log)


def test_timed_micro_batches_pick_up_new_files(spark, sf01, tmp_path):
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    total = _message_files(spark, sf01, landing, 2)
    src = (spark.readStream.schema(
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp_ntz, timestamp_type int")
        .option("recursiveFileLookup", "true").parquet(landing))
    q = S.start_ingest(src, "room-heat", out, seconds=1)
    try:
        q.processAllAvailable()
        first = S.stream_ledger(spark, out).count()
        more = spark.read.parquet(landing + "/part-00").limit(5)
        more.write.mode("overwrite").parquet(landing + "/part-99")
        q.processAllAvailable()
    finally:
        q.stop()
    assert first >= 1
    assert S.stream_snapshots(spark, out).count() + S.stream_quarantine(spark, out).count() \
        == total + 5
