"""Jobs that read text files, merge feeds, or go on from what they stored."""

import datetime as dt

from pyspark.sql import functions as F

from roomheat.operators import messages as M
from roomheat.plans import hourly_reports, snapshot_jobs, stream_jobs, uploads
from roomheat.streaming import board as B
from roomheat.streaming import messages as S


def test_archive_replaces_its_days_and_keeps_others(spark, tmp_path):
    # Hourly files made up for the test, with blank and repeated lines and all three line ends.
    source, target = tmp_path / "source", str(tmp_path / "archive")
    for day, hour, text in [("2020-01-05", "00", "a\r\n\na\n"), ("2020-01-05", "01", "b\rc"),
                            ("2020-01-06", "00", "d\n")]:
        (source / "n0" / day).mkdir(parents=True, exist_ok=True)
        (source / "n0" / day / (hour + ".txt")).write_bytes(text.encode())

    def run(path):
        rows = snapshot_jobs.archive_hourly_files(spark, str(path), target).collect()
        return sorted((str(r.day), r.n_files, r.n_lines) for r in rows)

    want = [("2020-01-05", 2, 5), ("2020-01-06", 1, 1)]
    assert run(source) == run(source) == want
    later = tmp_path / "later" / "n0" / "2020-01-07"
    later.mkdir(parents=True)
    (later / "03.txt").write_text("e\n")
    assert run(tmp_path / "later") == [("2020-01-07", 1, 1)]
    held = snapshot_jobs.read_daily_files(spark, target).where(F.col("day") < "2020-01-07")
    assert sorted(r.value for r in held.collect()) == ["", "a", "a", "b", "c", "d"]


def test_archive_counts_files_with_lines_without_reading_them_again(spark, tmp_path):
    # Hourly files made up for the test: an empty one, a lone byte order mark, a blank line.
    source = tmp_path / "source"
    texts = {"00": b"", "01": b"\xef\xbb\xbf", "02": b"\n", "03": b"abc", "04": b"\xef\xbb\xbfa\n"}
    for day, hours in (("2020-01-05", texts), ("2020-01-06", ["00", "01"])):
        folder = source / "n 0%" / day
        folder.mkdir(parents=True)
        for hour in hours:
            (folder / (hour + ".txt")).write_bytes(texts[hour])
    (source / "n 0%" / "2020-01-05" / "24.txt").write_text("no such hour\n")
    files = snapshot_jobs.archive_hourly_files(spark, str(source), str(tmp_path / "archive"))
    assert [(str(r.day), r.n_files, r.n_lines) for r in files.collect()] == [("2020-01-05", 3, 3)]
    plan = files._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(" text") == 1


def test_uploaded_files_are_reported_and_replaced(spark, tmp_path):
    # Uploads made up for the test; the second line has a bad heat.
    folder, table = tmp_path / "uploads", str(tmp_path / "table")
    folder.mkdir()
    line = "2020-01-01&07&%s&title&1&nick&%s\n"
    (folder / "1.txt").write_text(line % ("A", 200000) + line % ("A", "much"))
    (folder / "2.txt").write_text(line % ("B", 300000) * 2 + "\n")
    for path in (folder, folder / "2.txt"):
        report = uploads.report_uploaded_files(spark, str(path), table, min_rows=1)
        assert sorted(tuple(r) for r in report.collect()) == [
            ("1.txt", "A", 1, 200000, 200000.0), ("2.txt", "B", 2, 600000, 300000.0)]
    stored = spark.read.schema(uploads.STORED_UPLOAD_SCHEMA).parquet(table)
    rejected = stored.where(F.col("reason").isNotNull()).collect()
    assert stored.count() == 5
    assert sorted((r.file_name, r.reason) for r in rejected) == [
        ("1.txt", "bad_heat"), ("2.txt", "wrong_fields")]


def test_reports_read_the_stored_hourly_table(spark, sf001, tmp_path):
    path = str(tmp_path / "hourly")
    hourly_reports.hourly_category_stats(spark, sf001, path)
    for report in (hourly_reports.category_daily_trend, hourly_reports.category_heat_by_day,
                   hourly_reports.weekly_category_report):
        stored = report(spark, "no such folder", stored=path)
        assert sorted(map(tuple, stored.collect()), key=str) == sorted(
            map(tuple, report(spark, sf001).collect()), key=str)


def test_board_goes_on_after_a_restart(spark, sf001, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "board")
    messages = spark.read.parquet(sf001 + "/messages.parquet")
    for part in (1, 0):
        (messages.where(F.pmod("offset", F.lit(2)) == part).coalesce(1)
         .write.mode("append").parquet(landing))
        for _ in range(2):
            stream = S.message_source(spark, stream_jobs.TOPIC, path=landing)
            B.start_board(stream, out, available_now=True).awaitTermination()
    got = sorted(map(tuple, B.read_board(spark, out).collect()))
    assert got == sorted(map(tuple, B.newest_sightings(messages).collect()))
    assert got


def test_retries_whose_last_copy_is_out_of_time(spark):
    # Copies made up for the test: seconds after noon, in the order of their offsets.
    seconds = [0, 10, 300, 20, 71, 71]
    rows = [("t", 0, n, None, b"v", dt.datetime(2020, 1, 1, 12) + dt.timedelta(seconds=s))
            for n, s in enumerate(seconds)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, "
                                     "value binary, timestamp timestamp_ntz")
    got = sorted((r.offset, r.original_offset, r.seconds_after)
                 for r in M.retry_duplicates(df).collect())
    assert got == [(1, 0, 10), (3, 1, 10), (4, 3, 51), (5, 4, 0)]
