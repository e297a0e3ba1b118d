"""Jobs over the crawler's snapshot lines: loading, exporting, compacting and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomheat.functions import lines as L
from roomheat.functions.paths import file_day_hour, tree_root_day
from roomheat.operators import snapshots as S
from roomheat.plans.common import SNAPSHOTS_SQL, snapshot_lines, snapshots
from roomheat.sources.sinks import write_partitions, write_text_partitions
from roomheat.sources.tables import files_with_lines, read_line_files, read_table
from roomheat.sources.workspace import checkpointed, exists, job_dir


def parse_snapshot_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed snapshot rows of every well-formed eight-field line."""
    return snapshots(spark, base_dir)


PARSE_SNAPSHOT_LINES_SQL = "WITH" + SNAPSHOTS_SQL + "\nSELECT * FROM snapshots"


def store_snapshot_lines(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``file_path, value`` lines into a snapshot table and a quarantine.

    Both outputs come from one scan and one write: accepted rows land under
    ``kind=snapshot`` partitioned by the line's day, rejected lines under
    ``kind=quarantine`` partitioned by the day of their file, with the raw
    line and the reason. Writing replaces only the days present. Rows that
    those days already hold from other files are kept, so a late line adds to
    its day, and loading the same files again changes nothing. Returns the
    stored ``(snapshots, quarantine)`` tables; either may be empty.
    """
    classified = S.classify_snapshot_lines(lines, keep=("file_path",))
    file_day, _ = file_day_hour(F.col("file_path"))
    ok = F.col("reason").isNull()
    stored = classified.select(
        F.when(ok, F.lit("snapshot")).otherwise(F.lit("quarantine")).alias("kind"),
        F.when(ok, F.col("day")).otherwise(file_day).alias("day"),
        "file_path", F.when(~ok, F.col("value")).alias("value"),
        *[c for c in L.SNAPSHOT_COLUMNS if c != "day"], "reason")
    spark = lines.sparkSession
    if exists(spark, path):
        # Put aside first: Spark does not overwrite folders that it is reading.
        earlier = (spark.read.schema(stored.schema).parquet(path)
                   .join(stored.select("kind", "day").distinct(), ["kind", "day"], "left_semi")
                   .join(lines.select("file_path").distinct(), "file_path", "left_anti")
                   .select(*stored.columns))
        stored = stored.unionByName(checkpointed(earlier))
    write_partitions(stored, path, ["kind", "day"])
    written = spark.read.schema(stored.schema).parquet(path)
    table, quarantine = (written.where(F.col("kind") == kind) for kind in ("snapshot", "quarantine"))
    return (table.select("file_path", *L.SNAPSHOT_COLUMNS),
            quarantine.select("file_path", "value", "reason"))


def load_snapshot_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every line file into the stored snapshot table; returns its rows.

    Lines are parsed and written by the task that reads them: line files
    cover one round each, so a reading task holds few days and writes few
    files per day, with no shuffle of the largest table.
    """
    lines = read_table(spark, base_dir, "snapshot_lines")
    table, _ = store_snapshot_lines(lines, job_dir(spark, "snapshots"))
    return table


def load_line_files(spark: SparkSession, files_path: str, table_path: str) -> DataFrame:
    """Load the crawler's text files below ``files_path`` (tree or flat layout).

    Returns the stored snapshot rows; the quarantine is stored beside them.
    """
    table, _ = store_snapshot_lines(read_line_files(spark, files_path), table_path)
    return table


LOAD_SNAPSHOT_LINES_SQL = "WITH" + SNAPSHOTS_SQL + "\nSELECT * FROM snapshots_with_path"


def stamp_from_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with the day and hour named by its file path."""
    return S.stamp_from_path(snapshot_lines(spark, base_dir))


STAMP_SQL = r"""
stamped AS (
    SELECT file_path, value,
           try_cast(regexp_extract(file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})[/_]([0-9]{2})\.txt$', 1)
                    AS DATE) AS d,
           try_cast(regexp_extract(file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})[/_]([0-9]{2})\.txt$', 2)
                    AS INTEGER) AS h
    FROM snapshot_lines
),
stamps AS (
    SELECT file_path, value,
           CASE WHEN d IS NOT NULL AND h BETWEEN 0 AND 23 THEN d END AS file_day,
           CASE WHEN d IS NOT NULL AND h BETWEEN 0 AND 23 THEN h END AS file_hour
    FROM stamped
)"""

STAMP_FROM_PATH_SQL = "WITH" + STAMP_SQL + "\nSELECT * FROM stamps"


def late_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose own round differs from their file's round, counted by both."""
    return S.late_line_report(snapshot_lines(spark, base_dir))


LATE_LINE_REPORT_SQL = "WITH" + SNAPSHOTS_SQL + r""",
lines_stamped AS (
    SELECT t.*,
           try_cast(regexp_extract(t.file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})[/_]([0-9]{2})\.txt$', 1) AS DATE) AS d,
           try_cast(regexp_extract(t.file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})[/_]([0-9]{2})\.txt$', 2) AS INTEGER) AS h
    FROM snapshots_with_path t
),
valid AS (
    SELECT day, hour, d AS file_day, h AS file_hour FROM lines_stamped
    WHERE d IS NOT NULL AND h BETWEEN 0 AND 23
)
SELECT file_day, file_hour, day, hour,
       CAST((file_day - day) * 24 + file_hour - hour AS BIGINT) AS lag_hours,
       count(*) AS n_lines
FROM valid
WHERE day <> file_day OR hour <> file_hour
GROUP BY file_day, file_hour, day, hour"""


def missing_crawl_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of hours in which a crawler node wrote no file."""
    return S.missing_crawl_rounds(snapshot_lines(spark, base_dir))


MISSING_CRAWL_ROUNDS_SQL = "WITH" + STAMP_SQL + r""",
rounds AS (
    SELECT DISTINCT CASE WHEN file_path LIKE '%/____-__-__/__.txt' THEN left(file_path, -18)
                         ELSE regexp_replace(left(file_path, -18), '/flat$', '') END AS node,
           CAST(file_day AS TIMESTAMP) + to_hours(file_hour) AS t
    FROM stamps WHERE file_day IS NOT NULL
),
steps AS (SELECT node, t, lag(t) OVER (PARTITION BY node ORDER BY t) AS p FROM rounds)
SELECT node, p + INTERVAL 1 HOUR AS gap_start, t - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', p, t) - 1 AS n_hours
FROM steps WHERE date_diff('hour', p, t) > 1"""


def export_snapshot_lines(spark: SparkSession, base_dir: str,
                          destination: str | None = None) -> DataFrame:
    """Write snapshots back as eight-field text lines, one file per day and hour.

    A rerun to the same ``destination`` replaces the rounds it writes. Returns
    the lines as read back from the written files.
    """
    out = destination or job_dir(spark, "export")
    lines = S.export_snapshot_lines(snapshots(spark, base_dir))
    write_text_partitions(lines, out, ["day", "hour"])
    written = spark.read.option("lineSep", "\n").text(out)
    return written.select(F.col("day").cast("date"), F.col("hour").cast("int"), "value")


EXPORT_SNAPSHOT_LINES_SQL = "WITH" + SNAPSHOTS_SQL + """
SELECT day, hour, concat_ws('&', strftime(day, '%Y-%m-%d'), lpad(CAST(hour AS VARCHAR), 2, '0'),
       game_name, CAST(page AS VARCHAR), room_name, CAST(room_id AS VARCHAR), nick,
       CAST(room_hot AS VARCHAR)) AS value
FROM snapshots"""


def read_daily_files(spark: SparkSession, path: str) -> DataFrame:
    """``root, day, value`` of every line in the daily files below ``path``."""
    files = spark.read.schema("value string, root string, day date").option("lineSep", "\n")
    return files.text(path).select("root", "day", "value")


def compact_daily_files(spark: SparkSession, base_dir: str,
                        destination: str | None = None) -> DataFrame:
    """Merge each day's hourly files of the tree layout into one daily file.

    Every line is kept, repeats included. A rerun to the same ``destination``
    replaces the daily files it writes. Returns ``root, day, value`` as read
    back from the daily files.
    """
    out = destination or job_dir(spark, "daily")
    write_text_partitions(S.hourly_tree_lines(snapshot_lines(spark, base_dir)), out, ["root", "day"])
    return read_daily_files(spark, out)


def archive_hourly_files(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Merge the text files ``<root>/<day>/<HH>.txt`` below ``source`` into daily files.

    Each root and day becomes one file at ``destination``, replacing what an
    earlier run wrote for it; other days stay, and so does the source. Returns
    per daily file written its ``root`` and ``day``, the hourly files merged
    and the lines it now holds.
    """
    lines = read_line_files(spark, source)
    write_text_partitions(S.hourly_tree_lines(lines), destination, ["root", "day"])
    root, day = tree_root_day(F.col("file_path"))
    merged = (files_with_lines(spark, source).select(root.alias("root"), day.alias("day"))
              .where(F.col("day").isNotNull()).groupBy("root", "day")
              .agg(F.count(F.lit(1)).alias("n_files")))
    held = read_daily_files(spark, destination).groupBy("root", "day").agg(
        F.count(F.lit(1)).alias("n_lines"))
    return merged.join(held, ["root", "day"])


COMPACT_DAILY_FILES_SQL = r"""
WITH t AS (
    SELECT regexp_extract(file_path, '^(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})\.txt$', 1) AS root,
           try_cast(regexp_extract(file_path, '^(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})\.txt$', 2) AS DATE) AS day,
           try_cast(regexp_extract(file_path, '^(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})\.txt$', 3) AS INTEGER) AS h,
           value
    FROM snapshot_lines
)
SELECT root, day, value FROM t WHERE day IS NOT NULL AND h BETWEEN 0 AND 23"""


def duplicate_sightings_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rooms written more than once in the same round."""
    return S.duplicate_sightings_report(snapshots(spark, base_dir))


DUPLICATE_SIGHTINGS_REPORT_SQL = "WITH" + SNAPSHOTS_SQL + """,
d AS (SELECT day, hour, room_id, count(*) AS n_rows,
             count(DISTINCT (day, hour, game_name, page, room_name, room_id, nick, room_hot))
               AS n_distinct_rows,
             count(DISTINCT page) AS n_pages
      FROM snapshots GROUP BY day, hour, room_id HAVING count(*) > 1)
SELECT *, n_rows > n_distinct_rows AS exact_repeat FROM d"""


def category_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category names that differ only in surrounding white space or case."""
    return S.category_name_variants(snapshots(spark, base_dir))


CATEGORY_NAME_VARIANTS_SQL = "WITH" + SNAPSHOTS_SQL + r""",
c AS (
    SELECT lower(regexp_replace(game_name,
             '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
             '', 'g')) AS canonical,
           game_name, count(*) AS n_rows
    FROM snapshots GROUP BY game_name
)
SELECT canonical, game_name, n_rows FROM c
WHERE canonical <> '' AND canonical <> 'none'
  AND canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(*) >= 2)"""
