"""Stored outputs: what is written equals what is returned, and reruns replace."""

from pyspark.sql import functions as F

from roomheat.plans import corpus_jobs, snapshot_jobs


def test_load_accounts_for_every_line(spark, sf01, tmp_path):
    lines = spark.read.parquet(sf01 + "/snapshot_lines.parquet")
    path = str(tmp_path / "snapshots")
    table, quarantine = snapshot_jobs.store_snapshot_lines(lines, path)
    n_table, n_quarantine = table.count(), quarantine.count()
    assert n_table + n_quarantine == lines.count()
    assert quarantine.where("reason IS NULL").count() == 0
    again, _ = snapshot_jobs.store_snapshot_lines(lines, path)
    assert again.count() == n_table


def test_written_corpus_equals_returned_lines(spark, sf01, tmp_path):
    out = str(tmp_path / "corpus")
    lines = corpus_jobs.build_title_corpus(spark, sf01, out_dir=out)
    written = spark.read.option("lineSep", "\n").text(out)
    got = sorted((r.game_name, r.value) for r in written.collect())
    want = sorted((r.game_name, r.value) for r in lines.collect())
    assert got == want and got
    corpus_jobs.write_title_corpus(lines, out)
    assert spark.read.option("lineSep", "\n").text(out).count() == len(want)
    one = lines.where(F.col("game_name") == want[0][0])
    corpus_jobs.write_title_corpus(one.where("batch = 0"), out)
    after = spark.read.option("lineSep", "\n").text(out)
    assert after.where(F.col("game_name") == want[0][0]).count() == 1
    assert after.count() == len(want) - one.count() + 1


def test_load_line_files_from_text_tree(spark, tmp_path):
    # Line files made up for the test, in both layouts, with one bad line.
    day = tmp_path / "files" / "n00" / "2020-01-05"
    day.mkdir(parents=True)
    (day / "21.txt").write_text("2020-01-05&21&A&1&t&101&n&5\r\nbad line\n", encoding="utf-8")
    flat = tmp_path / "files" / "n00" / "flat"
    flat.mkdir()
    (flat / "2020-01-05_22.txt").write_text("2020-01-05&22&A&2&t&102&n&7\n", encoding="utf-8")
    table = snapshot_jobs.load_line_files(spark, str(tmp_path / "files"), str(tmp_path / "t"))
    rows = sorted((r.hour, r.room_id, r.room_hot, r.file_path.rsplit("/", 1)[1])
                  for r in table.collect())
    assert rows == [(21, 101, 5, "21.txt"), (22, 102, 7, "2020-01-05_22.txt")]
