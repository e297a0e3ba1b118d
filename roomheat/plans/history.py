"""Snapshot histories: one of all feeds together, and a cleaned one of the crawler's files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomheat.functions.text import UNICODE_WHITE_SPACE
from roomheat.operators.cleaning import clean_sightings, recover_lines
from roomheat.operators.listings import listing_snapshots
from roomheat.operators.snapshots import merge_feeds
from roomheat.plans.common import snapshot_lines, snapshots
from roomheat.plans.listing_jobs import INGEST_LISTING_RESPONSES_SQL
from roomheat.plans.snapshot_jobs import PARSE_SNAPSHOT_LINES_SQL
from roomheat.plans.stream_jobs import STREAM_SNAPSHOT_INGEST_SQL, stream_snapshot_ingest
from roomheat.sources.sinks import spread_by
from roomheat.sources.store import TableStore
from roomheat.sources.tables import read_table
from roomheat.sources.workspace import job_dir


def merge_snapshot_feeds(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Every distinct sighting with its number of rows in each feed, stored by day.

    A rerun to the same ``path`` replaces the whole history at once.
    """
    merged = merge_feeds({
        "n_responses": listing_snapshots(read_table(spark, base_dir, "listing_responses")),
        "n_lines": snapshots(spark, base_dir),
        "n_messages": stream_snapshot_ingest(spark, base_dir)})
    store = TableStore(spark, path or job_dir(spark, "history"))
    days = store.write_days(spread_by(merged, ["day"]), "history")
    store.replace({"history": days})
    return store.read("history", days) if days else merged.limit(0)


_SIGHTING = "day, hour, game_name, room_name, room_id, nick, room_hot"

MERGE_SNAPSHOT_FEEDS_SQL = """
WITH feeds AS (
    SELECT %(s)s, 'response' AS feed FROM (%(responses)s)
    UNION ALL SELECT %(s)s, 'line' FROM (%(lines)s)
    UNION ALL SELECT %(s)s, 'message' FROM (%(messages)s)
)
SELECT %(s)s, count(*) FILTER (WHERE feed = 'response') AS n_responses,
       count(*) FILTER (WHERE feed = 'line') AS n_lines,
       count(*) FILTER (WHERE feed = 'message') AS n_messages
FROM feeds GROUP BY ALL""" % {
    "s": _SIGHTING, "responses": INGEST_LISTING_RESPONSES_SQL, "lines": PARSE_SNAPSHOT_LINES_SQL,
    "messages": STREAM_SNAPSHOT_INGEST_SQL}


def clean_snapshot_history(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Every sighting in the crawler's lines once, with one spelling a category, stored by day.

    A rerun to the same ``path`` replaces the whole history, and the lines set aside
    with it, at once.
    """
    lines = recover_lines(snapshot_lines(spark, base_dir))
    clean = clean_sightings(lines.where(F.col("reason").isNull()))
    aside = lines.where(F.col("reason").isNotNull()).select("file_path", "value", "reason")
    store = TableStore(spark, path or job_dir(spark, "clean-history"))
    days = store.write_days(spread_by(clean, ["day"]), "history")
    store.replace({"history": days, "set_aside": [store.write(aside, "set_aside")]})
    return store.read("history", days) if days else clean.limit(0)


def lines_set_aside(spark: SparkSession, path: str) -> DataFrame:
    """Lines that the clean history at ``path`` leaves out: ``file_path, value, reason``."""
    return TableStore(spark, path).read("set_aside")


CLEAN_SNAPSHOT_HISTORY_SQL = r"""
WITH split AS (SELECT string_split(regexp_replace(value, '\r$', ''), '&') AS f FROM snapshot_lines),
whole AS (
    SELECT CASE WHEN len(f) > 8
                THEN f[1:4] || [array_to_string(f[5:len(f) - 3], '&')] || f[len(f) - 2:len(f)]
                ELSE f END AS f
    FROM split
),
typed AS (
    SELECT CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(f[1] AS DATE) END AS day,
           CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN try_cast(f[2] AS INTEGER) END AS hour,
           regexp_replace(f[3], '^[%(space)s]+|[%(space)s]+$', '', 'g') AS spelling,
           f[5] AS room_name,
           CASE WHEN regexp_full_match(f[6], '[0-9]+') THEN try_cast(f[6] AS BIGINT) END AS room_id,
           f[7] AS nick,
           CASE WHEN regexp_full_match(f[8], '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*')
                THEN try_cast(regexp_extract(f[8], '([+-]?[0-9]+)', 1) AS BIGINT) END AS room_hot
    FROM whole
    WHERE len(f) = 8 AND regexp_full_match(f[4], '[0-9]+') AND try_cast(f[4] AS INTEGER) IS NOT NULL
),
accepted AS (
    SELECT *, lower(spelling) AS canonical FROM typed
    WHERE day IS NOT NULL AND hour BETWEEN 0 AND 23 AND room_id IS NOT NULL AND room_hot <> 0
),
names AS (
    SELECT canonical, spelling AS game_name FROM accepted
    WHERE canonical NOT IN ('', 'none') GROUP BY canonical, spelling
    QUALIFY row_number() OVER (PARTITION BY canonical ORDER BY count(*) DESC, spelling) = 1
)
SELECT %(s)s, count(*) AS n_lines FROM accepted LEFT JOIN names USING (canonical)
GROUP BY ALL""" % {"s": _SIGHTING, "space": UNICODE_WHITE_SPACE}
