"""Jobs behind the hourly category reports.

All of them read the hourly rollup. ``hourly_category_stats`` stores it
partitioned by day. The report jobs read that table where ``stored`` gives its
path; otherwise they compute the rows they need from the raw lines, so each can
also be run on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomheat.operators import hourly as H
from roomheat.operators import snapshots as S
from roomheat.plans.common import (HOURLY_SQL, MAIN_CATEGORY, PERIOD_END, PERIOD_START,
                                   REPORT_DAY, REPORT_HOUR, WATCH_LIST, hourly, snapshots)
from roomheat.sources.sinks import cluster_by, write_partitions
from roomheat.sources.workspace import job_dir


def store_hourly_table(hourly_rows: DataFrame, path: str) -> DataFrame:
    """Store hourly rows partitioned by day and return the stored table.

    A day holds at most 24 rows per category, so each day is written as one file.
    """
    write_partitions(cluster_by(hourly_rows, ["day"]), path, ["day"])
    stored = hourly_rows.sparkSession.read.schema(hourly_rows.schema).parquet(path)
    return stored.select(*H.HOURLY_COLUMNS)


def hourly_category_stats(spark: SparkSession, base_dir: str,
                          path: str | None = None) -> DataFrame:
    """Roll every snapshot up to the hourly table and store it by day, at ``path`` if given."""
    rows = H.hourly_category_stats(snapshots(spark, base_dir))
    return store_hourly_table(rows, path or job_dir(spark, "hourly"))


HOURLY_CATEGORY_STATS_SQL = "WITH" + HOURLY_SQL + "\nSELECT * FROM hourly"


def refresh_hourly_table(lines: DataFrame, table_path: str, known_paths: DataFrame) -> DataFrame:
    """Refresh a stored hourly table for the days that received new line files.

    ``lines`` holds every current ``file_path, value``; ``known_paths`` the
    ``file_path`` of each file the table was built from. The refreshed days
    are the line days of parsed lines in files not known before; each is
    recomputed from all current lines of that day and its partition
    replaced. Other days keep their stored rows, stale or not. Returns the
    stored table afterwards.
    """
    new_lines = lines.join(known_paths.select("file_path").distinct(), "file_path", "left_anti")
    days = S.parse_snapshot_lines(new_lines.select("value")).select("day").distinct()
    spark = lines.sparkSession
    refreshed = [r.day for r in days.collect()]
    if refreshed:
        rows = S.parse_snapshot_lines(S.lines_of_days(lines.select("value"), refreshed))
        write_partitions(cluster_by(H.hourly_category_stats(rows), ["day"]), table_path, ["day"])
    return spark.read.parquet(table_path).select(*H.HOURLY_COLUMNS)


def category_day_summary(spark: SparkSession, base_dir: str, day: str = REPORT_DAY,
                         above: int = 250,
                         stored: str | None = None) -> DataFrame:
    """The daily category report for ``day`` over its busy category-hours."""
    return H.category_day_summary(hourly(spark, base_dir, day, day, stored), day, above)


CATEGORY_DAY_SUMMARY_SQL = "WITH" + HOURLY_SQL + """
SELECT game_name, max(max_hot) AS max_hot,
       round_even(round(avg(avg_hot), 6), 0) AS avg_hot,
       CAST(sum(sum_hot) AS BIGINT) AS sum_hot, CAST(sum(room_count) AS BIGINT) AS room_count
FROM hourly
WHERE day = DATE '%s' AND room_count > 250
GROUP BY game_name
ORDER BY room_count DESC, game_name""" % REPORT_DAY


def category_daily_trend(spark: SparkSession, base_dir: str, game_name: str = MAIN_CATEGORY,
                         start: str = PERIOD_START, end: str = PERIOD_END,
                         stored: str | None = None) -> DataFrame:
    """Daily statistics of one category over a day range."""
    return H.category_daily_trend(hourly(spark, base_dir, start, end, stored), game_name, start, end)


CATEGORY_DAILY_TREND_SQL = "WITH" + HOURLY_SQL + """
SELECT day, max(max_hot) AS max_hot, round_even(round(avg(avg_hot), 6), 0) AS avg_hot,
       CAST(sum(sum_hot) AS BIGINT) AS sum_hot, CAST(sum(room_count) AS BIGINT) AS room_count
FROM hourly
WHERE game_name = '%s' AND day BETWEEN DATE '%s' AND DATE '%s'
GROUP BY day ORDER BY day""" % (MAIN_CATEGORY, PERIOD_START, PERIOD_END)


def category_heat_by_day(spark: SparkSession, base_dir: str, categories=WATCH_LIST,
                         start: str = PERIOD_START, end: str = PERIOD_END,
                         stored: str | None = None) -> DataFrame:
    """Total heat per day for the watch list of categories."""
    return H.category_heat_by_day(hourly(spark, base_dir, start, end, stored), categories, start, end)


def _sql_list(names) -> str:
    return ", ".join("'%s'" % n.replace("'", "''") for n in names)


CATEGORY_HEAT_BY_DAY_SQL = "WITH" + HOURLY_SQL + """
SELECT day, game_name, CAST(sum(sum_hot) AS BIGINT) AS sum_hot
FROM hourly
WHERE game_name IN (%s) AND day BETWEEN DATE '%s' AND DATE '%s'
GROUP BY day, game_name""" % (_sql_list(WATCH_LIST), PERIOD_START, PERIOD_END)


def category_heat_matrix(spark: SparkSession, base_dir: str, categories=WATCH_LIST,
                         start: str = PERIOD_START, end: str = PERIOD_END,
                         stored: str | None = None) -> DataFrame:
    """The watch-list totals as one row per category and one column per day."""
    return H.category_heat_matrix(hourly(spark, base_dir, start, end, stored), categories, start, end)


def share_of_day_heat(spark: SparkSession, base_dir: str, day: str = REPORT_DAY,
                      above: int = 250,
                      stored: str | None = None) -> DataFrame:
    """Each category's share of the heat shown in the daily report."""
    report = H.category_day_summary(hourly(spark, base_dir, day, day, stored), day, above)
    return H.share_of_total(report.select("game_name", "sum_hot"), "sum_hot")


SHARE_OF_DAY_HEAT_SQL = "WITH" + HOURLY_SQL + """,
report AS (
    SELECT game_name, CAST(sum(sum_hot) AS BIGINT) AS sum_hot
    FROM hourly WHERE day = DATE '%s' AND room_count > 250 GROUP BY game_name
)
SELECT game_name, sum_hot,
       CASE WHEN sum(sum_hot) OVER () = 0 THEN NULL
            ELSE 100.0 * sum_hot / sum(sum_hot) OVER () END AS pct
FROM report""" % REPORT_DAY


def rank_hour_categories(spark: SparkSession, base_dir: str, day: str = REPORT_DAY,
                         hour: int = REPORT_HOUR, k: int = 100,
                         ascending: bool = True,
                         stored: str | None = None) -> DataFrame:
    """The categories with the lowest mean heat in one hour of one day."""
    return H.rank_hour_categories(hourly(spark, base_dir, day, day, stored), day, hour, k, ascending)


RANK_HOUR_CATEGORIES_SQL = "WITH" + HOURLY_SQL + """
SELECT *, CAST(row_number() OVER (ORDER BY avg_hot, game_name) AS INTEGER) AS rank
FROM hourly WHERE day = DATE '%s' AND hour = %d
ORDER BY avg_hot, game_name LIMIT 100""" % (REPORT_DAY, REPORT_HOUR)


def slice_hourly(spark: SparkSession, base_dir: str, categories=WATCH_LIST,
                 start: str = PERIOD_START, end: str = PERIOD_END,
                 hour: int | None = REPORT_HOUR,
                 stored: str | None = None) -> DataFrame:
    """Hourly rows of the watch list in a day range, at one hour of the day."""
    return H.slice_hourly(hourly(spark, base_dir, start, end, stored), categories=categories, start=start,
                          end=end, hour=hour)


SLICE_HOURLY_SQL = "WITH" + HOURLY_SQL + """
SELECT * FROM hourly
WHERE game_name IN (%s) AND day BETWEEN DATE '%s' AND DATE '%s' AND hour = %d""" % (
    _sql_list(WATCH_LIST), PERIOD_START, PERIOD_END, REPORT_HOUR)


def filter_busy_hours(spark: SparkSession, base_dir: str, above: int = 250,
                      stored: str | None = None) -> DataFrame:
    """Hourly rows with more than ``above`` sightings."""
    return H.filter_busy_hours(hourly(spark, base_dir, stored=stored), above)


FILTER_BUSY_HOURS_SQL = "WITH" + HOURLY_SQL + "\nSELECT * FROM hourly WHERE room_count > 250"


def weekly_category_report(spark: SparkSession, base_dir: str,
                           stored: str | None = None) -> DataFrame:
    """Weekly heat per category with the change from the week before.

    Without ``stored``, the hourly table is built and stored first.
    """
    if not stored:
        stored = job_dir(spark, "hourly")
        hourly_category_stats(spark, base_dir, stored)
    return H.weekly_category_report(hourly(spark, base_dir, stored=stored))


WEEKLY_CATEGORY_REPORT_SQL = "WITH" + HOURLY_SQL + """,
weeks AS (
    SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, game_name, max(max_hot) AS max_hot,
           round_even(round(avg(avg_hot), 6), 0) AS avg_hot,
           CAST(sum(sum_hot) AS BIGINT) AS sum_hot, CAST(sum(room_count) AS BIGINT) AS room_count
    FROM hourly GROUP BY ALL
)
SELECT w.*, p.sum_hot AS prev_sum_hot,
       100.0::DOUBLE * (w.sum_hot - p.sum_hot) / nullif(p.sum_hot, 0) AS change_pct
FROM weeks w LEFT JOIN weeks p ON p.game_name = w.game_name AND p.week_start = w.week_start - 7"""
