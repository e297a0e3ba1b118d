"""Checks on physical plans: pruned scans, per-group limits, single parse."""

from roomheat.plans import common, snapshot_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_reads_only_the_line_column(spark, sf01):
    plan = _plan(snapshot_jobs.parse_snapshot_lines(spark, sf01))
    assert "ReadSchema: struct<value:string>" in plan
    assert "file_path" not in plan


def test_parse_runs_once_per_line(spark, sf01):
    text = _plan(common.snapshots(spark, sf01).where("day = DATE'2020-01-15'"))
    assert text.count("split(regexp_replace") == 1
