from roomheat.sources.tables import day_range_predicates, read_line_files


def test_day_range_predicates_cover_range_once():
    preds = day_range_predicates("2020-01-01", "2020-01-20", days_per_range=7)
    assert preds == ["day BETWEEN '2020-01-01' AND '2020-01-07'",
                     "day BETWEEN '2020-01-08' AND '2020-01-14'",
                     "day BETWEEN '2020-01-15' AND '2020-01-20'"]
    assert day_range_predicates("2020-01-01", "2020-01-01") == [
        "day BETWEEN '2020-01-01' AND '2020-01-01'"]


def test_read_line_files_both_layouts(spark, tmp_path):
    # Line files made up for the test.
    tree = tmp_path / "n00" / "2020-01-05"
    tree.mkdir(parents=True)
    (tree / "21.txt").write_text("a&b\nc&d\n", encoding="utf-8")
    flat = tmp_path / "n00" / "flat"
    flat.mkdir()
    (flat / "2020-01-05_22.txt").write_text("e\n", encoding="utf-8")
    rows = sorted((r.file_path.rsplit("n00", 1)[1], r.value)
                  for r in read_line_files(spark, str(tmp_path)).collect())
    assert rows == [("/2020-01-05/21.txt", "a&b"), ("/2020-01-05/21.txt", "c&d"),
                    ("/flat/2020-01-05_22.txt", "e")]


def test_session_settings_size_partitions():
    from roomheat.session import session_settings
    s = session_settings(input_bytes=100 * 2 ** 40, checkpoint_dir="hdfs:///ck")
    assert s["spark.sql.shuffle.partitions"] == str(100 * 2 ** 40 // (256 * 2 ** 20))
    assert s["spark.checkpoint.dir"] == "hdfs:///ck"
    assert s["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_job_dirs_are_new_folders_below_the_checkpoint_dir(spark):
    from roomheat.sources.workspace import job_dir, work_root
    root = work_root(spark)
    a, b = job_dir(spark, "hourly"), job_dir(spark, "hourly")
    assert a != b and a.startswith(root.rstrip("/") + "/hourly-")


def test_command_line_usage_without_arguments(capsys):
    from roomheat.__main__ import main
    assert main([]) == 2
    assert "python -m roomheat" in capsys.readouterr().out
