"""Stored tables keep what earlier runs put there."""

import datetime as dt
import os

from pyspark.sql import functions as F

from roomheat.operators import listings as G
from roomheat.operators.offsets import classify_offset_records
from roomheat.operators.tiers import kmeans_heat_tiers
from roomheat.plans import listing_jobs
from roomheat.plans.common import snapshots
from roomheat.plans.history import merge_snapshot_feeds
from roomheat.plans.listing_jobs import store_rounds
from roomheat.plans.snapshot_jobs import store_snapshot_lines
from roomheat.sources.tables import read_table
from roomheat.streaming import messages as M

LINE = "%s&21&Games&1&title&%d&nick&100"


def load(spark, path, name, lines):
    rows = spark.createDataFrame([(name, x) for x in lines], "file_path string, value string")
    return store_snapshot_lines(rows, path)


def test_a_late_line_adds_to_its_day(spark, tmp_path):
    path = str(tmp_path / "table")
    first = "file:/data/2020-01-05/21.txt", [LINE % ("2020-01-05", n) for n in range(5)]
    second = "file:/data/2020-01-06/00.txt", [LINE % ("2020-01-05", 9), LINE % ("2020-01-06", 1)]
    table, rejected = load(spark, path, *first)
    assert (table.count(), rejected.count()) == (5, 0)
    for _ in range(2):
        table, _ = load(spark, path, *second)
        assert table.count() == 7
    assert load(spark, path, *first)[0].count() == 7


def test_a_first_round_without_rows(spark, tmp_path):
    failed = spark.createDataFrame(
        [(1, "u?gameId=1&page=1", 500, dt.datetime(2020, 1, 5, 21), None)],
        "response_id long, url string, status int, fetched_at timestamp_ntz, body string")
    assert store_rounds(failed, str(tmp_path / "rounds")).count() == 0


def test_listing_elements_are_parsed_one_by_one(spark):
    # Bodies made up for the test, two of them deliberately broken.
    good = '{"data":{"datas":[1,{"nick":"a","totalCount":5}]}}'
    bodies = [good, good + '{"x":1}', good + " junk }", good + ',{"end":1}', good + "]", "",
              "{'data':{'datas':[{'nick':'b'}]}}", '{"data":{"datas":[{"nick":"c"}]}}<html>']
    rows = spark.createDataFrame(
        [(n, "u?gameId=1&page=1", 200, dt.datetime(2020, 1, 5, 21), b)
         for n, b in enumerate(bodies)],
        "response_id long, url string, status int, fetched_at timestamp_ntz, body string")
    found = G.flatten_listings(rows).orderBy("elem").collect()
    assert [(r.response_id, r.elem, r.nick, r.room_hot) for r in found] == [
        (0, 0, None, None), (0, 1, "a", 5)]
    health = G.listing_fetch_health(rows).first()
    assert (health.n_bad_body, health.n_rooms) == (7, 2)


def test_each_listing_and_each_room_is_parsed_once(spark, tmp_path):
    # Responses made up for the test, among them rooms without heat and an element that is null.
    body = ('{"data":{"datas":[null,{"nick":"a","totalCount":"5"},{"nick":"b","totalCount":0},'
            '{"nick":null,"totalCount":-1},{"nick":"c","totalCount":"much"}]}}')
    path = str(tmp_path / "responses")
    spark.createDataFrame(
        [(n, "u?gameId=1&page=2", status, dt.datetime(2020, 1, 5, 21), text)
         for n, (status, text) in enumerate([(200, body), (200, None), (500, body), (200, "{}")])],
        "response_id long, url string, status int, fetched_at timestamp_ntz, body string"
    ).write.parquet(path)
    rows = G.listing_snapshots(spark.read.parquet(path))
    assert sorted((r.nick or "", r.room_hot, r.page) for r in rows.collect()) == [
        ("", -1, 2), ("a", 5, 2)]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 2


def test_a_day_range_reaches_the_scan(spark, sf001):
    day = "2020-01-15"
    some = snapshots(spark, sf001, day, day)
    every = snapshots(spark, sf001).where(F.col("day") == day)
    assert some.exceptAll(every).count() == every.exceptAll(some).count() == 0
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(value,2020-01-15)" in plan


def test_a_new_checkpoint_repeats_and_loses_nothing(spark, sf001, tmp_path):
    out, source = str(tmp_path / "out"), str(tmp_path / "source")
    read_table(spark, sf001, "messages").repartition(1).write.parquet(source)
    topic = spark.read.parquet(source).first().topic
    for name in ("first", "second"):
        stream = M.message_source(spark, topic, path=source)
        M.start_ingest(stream, topic, out, str(tmp_path / name), available_now=True
                       ).awaitTermination()
    stored = M.stream_raw(spark, out)
    assert stored.count() == spark.read.parquet(source).count()
    assert stored.select("partition", "offset").distinct().count() == stored.count()


def test_a_new_checkpoint_stores_what_an_earlier_run_began_behind(spark, sf001, tmp_path):
    out, source = str(tmp_path / "out"), str(tmp_path / "source")
    read_table(spark, sf001, "messages").repartition(1).write.parquet(source)
    messages = spark.read.parquet(source)
    topic, middle = messages.first().topic, messages.agg(F.median("offset")).first()[0]
    for name, start in (("first", middle), ("second", 0)):
        stream = M.message_source(spark, topic, path=source).where(F.col("offset") >= start)
        M.start_ingest(stream, topic, out, str(tmp_path / name), available_now=True
                       ).awaitTermination()
    position = ["topic", "partition", "offset"]
    stored, expected = M.stream_raw(spark, out).select(position), messages.select(position)
    assert stored.exceptAll(expected).count() == expected.exceptAll(stored).count() == 0


def test_close_heats_are_told_apart_beside_a_far_one(spark):
    heats = [100000, 100001, 100002, 100003, 100004, 9 * 10 ** 17]
    rows = spark.createDataFrame([(n, dt.date(2020, 1, 5), 1, h) for n, h in enumerate(heats)],
                                 "room_id long, day date, hour int, room_hot long")
    labels = {r.room_hot: r.label for r in kmeans_heat_tiers(rows).collect()}
    assert [labels[h] for h in heats] == [0, 4, 3, 1, 5, 2]


def test_a_rerun_replaces_the_whole_history(spark, sf001, tmp_path):
    fewer, path = str(tmp_path / "fewer"), str(tmp_path / "history")
    os.mkdir(fewer)
    for name in ("listing_responses", "messages"):
        os.symlink("%s/%s.parquet" % (sf001, name), "%s/%s.parquet" % (fewer, name))
    lines = read_table(spark, sf001, "snapshot_lines").where(F.col("value") < "2020-02")
    lines.write.parquet(fewer + "/snapshot_lines.parquet")
    first = merge_snapshot_feeds(spark, sf001, path)
    assert first.agg(F.sum("n_lines")).first()[0] == snapshots(spark, sf001).count()
    again = merge_snapshot_feeds(spark, fewer, path)
    assert again.agg(F.sum("n_lines")).first()[0] == snapshots(spark, fewer).count() > 0
    # What the first run returned can still be read until the next one.
    assert first.count() > again.count()


def test_a_large_round_is_written_by_several_tasks(spark, sf001, tmp_path, monkeypatch):
    responses = read_table(spark, sf001, "listing_responses").withColumn(
        "fetched_at", F.lit(dt.datetime(2020, 1, 5, 21)).cast("timestamp_ntz"))
    whole = store_rounds(responses, str(tmp_path / "whole"))
    monkeypatch.setattr(listing_jobs, "RESPONSES_PER_FILE", 1)
    split = store_rounds(responses, str(tmp_path / "split"))
    assert whole.exceptAll(split).count() == split.exceptAll(whole).count() == 0
    files = [rows.select("day", "hour", F.input_file_name()).distinct().groupBy("day", "hour")
             .count().agg(F.max("count")).first()[0] for rows in (whole, split)]
    assert files[0] == 1 < files[1]


def test_offset_records_end_with_the_record(spark):
    # Records made up for the test, all but the first and the last deliberately broken.
    good = '{"topic":"t","partition":0,"fromOffset":0,"untilOffset":5}'
    records = [good, good + " junk", good + "{}", good + ",1", good + "]", "", None,
               " %s\n" % good]
    log = spark.createDataFrame(list(enumerate(records)), "record_id long, record string").withColumn(
        "saved_at", F.lit(dt.datetime(2020, 1, 5)))
    found = classify_offset_records(log).where("valid").select("record_id").collect()
    assert [r.record_id for r in found] == [0, len(records) - 1]
