"""Inputs shared by many jobs, and the SQL views their checks start from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomheat.operators import hourly as H
from roomheat.operators import snapshots as S
from roomheat.sources.tables import read_table

# Report settings used when a job is run without arguments. The period
# covered by the data is 2019-12-19 to 2020-04-07.
REPORT_DAY = "2020-01-15"
PERIOD_START = "2020-01-01"
PERIOD_END = "2020-01-31"
REPORT_HOUR = 20
# The largest category, and a watch list of the busiest ones (one name
# repeated, which must count once).
MAIN_CATEGORY = "星光秀场"
WATCH_LIST = ("星光秀场", "星海远征", "幻境突围", "铁甲前线", "云端农场", "荒野行者",
              "剑影江湖", "机甲风暴", "深海探险", "萌宠乐园", "极速飞车", "末日求生",
              "星光秀场")


def snapshot_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "snapshot_lines")


def snapshots(spark: SparkSession, base_dir: str, start: str | None = None,
              end: str | None = None) -> DataFrame:
    """Typed snapshot rows of every well-formed line of ``snapshot_lines``.

    With the first and last day wanted, lines of other days are left out
    before parsing: a well-formed line begins with its day, so the scan can
    skip row groups by the text itself. Rows of those days are complete.
    """
    lines = snapshot_lines(spark, base_dir).select("value")
    if start and end:
        after = dt.date.fromisoformat(end) + dt.timedelta(days=1)
        lines = lines.where((F.col("value") >= start) & (F.col("value") < after.isoformat()))
    return S.parse_snapshot_lines(lines)


def hourly(spark: SparkSession, base_dir: str, start: str | None = None,
           end: str | None = None, stored: str | None = None) -> DataFrame:
    """The hourly category rollup of the snapshots of a range of days, or of all.

    With ``stored``, the path of an hourly table, its rows are read instead of the lines.
    """
    if stored:
        return spark.read.schema(H.HOURLY_SCHEMA).parquet(stored).select(*H.HOURLY_COLUMNS)
    return H.hourly_category_stats(snapshots(spark, base_dir, start, end))


# DuckDB form of the snapshot parser, used by the SQL checks of the jobs.
SNAPSHOTS_SQL = r"""
snap_fields AS (
    SELECT string_split(regexp_replace(value, '\r$', ''), '&') AS f, value, file_path
    FROM snapshot_lines
),
snap_typed AS (
    SELECT file_path, value, len(f) AS n_fields,
           CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(f[1] AS DATE) END AS day,
           CASE WHEN regexp_full_match(f[2], '[0-9]+') AND try_cast(f[2] AS INTEGER) BETWEEN 0 AND 23
                THEN try_cast(f[2] AS INTEGER) END AS hour,
           f[3] AS game_name,
           CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN try_cast(f[4] AS INTEGER) END AS page,
           f[5] AS room_name,
           CASE WHEN regexp_full_match(f[6], '[0-9]+') THEN try_cast(f[6] AS BIGINT) END AS room_id,
           f[7] AS nick,
           CASE WHEN regexp_full_match(f[8], '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*')
                THEN try_cast(regexp_extract(f[8], '([+-]?[0-9]+)', 1) AS BIGINT) END AS room_hot
    FROM snap_fields
),
snapshots_with_path AS (
    SELECT file_path, day, hour, game_name, page, room_name, room_id, nick, room_hot
    FROM snap_typed
    WHERE n_fields = 8 AND day IS NOT NULL AND hour IS NOT NULL AND page IS NOT NULL
      AND room_id IS NOT NULL AND room_hot IS NOT NULL
),
snapshots AS (
    SELECT day, hour, game_name, page, room_name, room_id, nick, room_hot
    FROM snapshots_with_path
)"""

HOURLY_SQL = SNAPSHOTS_SQL + r""",
hourly AS (
    SELECT day, hour, game_name, max(room_hot) AS max_hot,
           CAST(sum(room_hot) AS DOUBLE) / count(*) AS avg_hot,
           CAST(sum(room_hot) AS BIGINT) AS sum_hot, count(*) AS room_count
    FROM snapshots GROUP BY day, hour, game_name
)"""
