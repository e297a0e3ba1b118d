import datetime as dt

from roomheat.operators import hourly as H
from roomheat.operators import snapshots as S
from roomheat.plans.hourly_reports import refresh_hourly_table, store_hourly_table


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, value string")


def test_refresh_replaces_only_days_with_new_files(spark, tmp_path):
    # Line files made up for the test.
    old = [("r/2020-01-01/07.txt", "2020-01-01&07&A&1&t&1&n&100"),
           ("r/2020-01-02/07.txt", "2020-01-02&07&A&1&t&1&n&200")]
    path = str(tmp_path / "hourly")
    earlier = _lines(spark, old)
    store_hourly_table(H.hourly_category_stats(S.parse_snapshot_lines(earlier)), path)
    # a new file for day 1, and a line added to day 2's known file (stays stale)
    now = _lines(spark, old + [("r/2020-01-01/08.txt", "2020-01-01&08&A&1&t&2&n&50"),
                               ("r/2020-01-01/08.txt", "2020-01-01&07&A&1&t&3&n&10"),
                               ("r/2020-01-02/07.txt", "2020-01-02&07&A&1&t&4&n&999")])
    known = earlier.select("file_path")
    after = sorted(tuple(r) for r in refresh_hourly_table(now, path, known).collect())
    got = [(str(r[0]), r[1], r[5], r[6]) for r in after]
    assert got == [("2020-01-01", 7, 110, 2), ("2020-01-01", 8, 50, 1), ("2020-01-02", 7, 200, 1)]
    again = refresh_hourly_table(now, path, known)
    assert sorted(tuple(r) for r in again.collect()) == after
    unchanged = refresh_hourly_table(now, path, now.select("file_path"))
    assert sorted(tuple(r) for r in unchanged.collect()) == after


def test_refresh_parses_only_lines_of_its_days(spark, tmp_path, monkeypatch):
    # Line files made up for the test; the new one also has lines that are no sightings.
    line = "%s&07&A&1&t&1&n&100"
    old = [("r/2020-01-0%d/07.txt" % n, line % ("2020-01-0%d" % n)) for n in range(1, 6)]
    new = [("r/2020-01-05/08.txt", v) for v in (
        line % "2020-01-05", line % "2020-01-02" + "\r", line % "9999-12-31", "2020-01-04", "",
        line % "2020-01-03" + "&", line % "2020-02-30", " " + line % "2020-01-01")]
    path = str(tmp_path / "hourly")
    store_hourly_table(H.hourly_category_stats(S.parse_snapshot_lines(_lines(spark, old))), path)
    parsed, parse = [], S.parse_snapshot_lines
    monkeypatch.setattr(S, "parse_snapshot_lines", lambda rows: parsed.append(rows) or parse(rows))
    known = _lines(spark, old).select("file_path")
    after = refresh_hourly_table(_lines(spark, old + new), path, known).collect()
    assert sorted((str(r.day), r.room_count) for r in after) == [
        ("2020-01-01", 1), ("2020-01-02", 2), ("2020-01-03", 1), ("2020-01-04", 1),
        ("2020-01-05", 2), ("9999-12-31", 1)]
    assert {r.value[:10] for r in parsed[-1].collect()} == {"2020-01-02", "2020-01-05", "9999-12-31"}


def test_the_days_of_lines_reach_the_scan(spark, tmp_path):
    path = str(tmp_path / "lines")
    _lines(spark, [("f", "2020-01-05&07&A&1&t&1&n&100")]).write.parquet(path)
    some = S.lines_of_days(spark.read.parquet(path), [dt.date(2020, 1, 7), dt.date(2020, 1, 5)])
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(value,2020-01-05), LessThan(value,2020-01-07~)" in plan
    assert some.count() == 1
