"""Jobs of the hourly crawl: directory pages, listing requests and snapshot ingest."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomheat.operators import listings as G
from roomheat.plans.common import REPORT_DAY
from roomheat.sources.sinks import cluster_by, spread_by, write_partitions
from roomheat.sources.tables import read_table
from roomheat.sources.workspace import checkpointed, job_dir

#: A round of more responses is stored as several files.
RESPONSES_PER_FILE = 20_000


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    # The directory is one page per fetch, a small table: parse it where it is read.
    return read_table(spark, base_dir, "directory_pages")


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listing_responses")


def extract_category_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered category ids of every directory page fetched successfully."""
    return G.extract_category_ids(_pages(spark, base_dir)).select("fetch_id", "pos", "gid")


def expand_listing_pages(spark: SparkSession, base_dir: str, n_pages: int = 29) -> DataFrame:
    """The listing request list built from every directory page."""
    return G.expand_listing_pages(G.extract_category_ids(_pages(spark, base_dir)), n_pages)


def category_directory_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each category id was first and last listed in the directory."""
    return G.category_directory_changes(G.extract_category_ids(_pages(spark, base_dir)))


def flatten_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Room entries of every successful listing response."""
    return G.flatten_listings(_responses(spark, base_dir))


LISTINGS_SQL = r"""
ok_bodies AS (
    SELECT response_id, url, fetched_at, body FROM listing_responses
    WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
),
with_datas AS (
    SELECT *, json_extract(body, '$.data.datas') AS datas FROM ok_bodies
    WHERE json_type(json_extract(body, '$.data.datas')) = 'ARRAY'
),
entries AS (
    SELECT response_id, CAST(i AS INTEGER) AS elem, url, fetched_at,
           json_extract(datas, '$[' || i || ']') AS e
    FROM with_datas, range(CAST(json_array_length(datas) AS BIGINT)) t(i)
),
flat AS (
    SELECT response_id, elem, url, fetched_at,
           json_extract_string(e, '$.gameFullName') AS game_name,
           json_extract_string(e, '$.roomName') AS room_name,
           CASE WHEN regexp_full_match(json_extract_string(e, '$.profileRoom'), '[+-]?[0-9]+')
                THEN try_cast(json_extract_string(e, '$.profileRoom') AS BIGINT) END AS room_id,
           json_extract_string(e, '$.nick') AS nick,
           CASE WHEN regexp_full_match(json_extract_string(e, '$.totalCount'), '[+-]?[0-9]+')
                THEN try_cast(json_extract_string(e, '$.totalCount') AS BIGINT) END AS room_hot
    FROM entries
),
stamped AS (
    SELECT response_id, elem, CAST(fetched_at AS DATE) AS day, CAST(hour(fetched_at) AS INTEGER) AS hour,
           CASE WHEN regexp_full_match(regexp_extract(url, '[?&]page=([^&#]*)', 1), '[+-]?[0-9]+')
                THEN try_cast(regexp_extract(url, '[?&]page=([^&#]*)', 1) AS INTEGER) END AS page,
           game_name, room_name, room_id, nick, room_hot
    FROM flat
),
kept AS (SELECT * FROM stamped WHERE room_hot IS NOT NULL AND room_hot <> 0)"""

FLATTEN_LISTINGS_SQL = "WITH" + LISTINGS_SQL + "\nSELECT * FROM flat"


def stamp_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Room entries stamped with their round's day and hour and their page."""
    return G.stamp_snapshots(G.flatten_listings(_responses(spark, base_dir)))


STAMP_SNAPSHOTS_SQL = "WITH" + LISTINGS_SQL + "\nSELECT * FROM stamped"


def drop_zero_heat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stamped room entries without zero or unreadable heat."""
    return G.drop_zero_heat(G.stamp_snapshots(G.flatten_listings(_responses(spark, base_dir))))


DROP_ZERO_HEAT_SQL = "WITH" + LISTINGS_SQL + "\nSELECT * FROM kept"


def store_rounds(responses: DataFrame, path: str) -> DataFrame:
    """Store the responses' snapshots by day and hour, replacing those rounds.

    A round is one file, or several where it has very many responses. Counting them
    reads one column; their bodies are parsed once.
    """
    pieces = (responses.groupBy(F.to_date("fetched_at").alias("day"),
                                F.hour("fetched_at").cast("int").alias("hour"))
              .agg(F.ceil(F.count("*") / RESPONSES_PER_FILE).alias("_pieces")))
    rows = G.listing_snapshots(responses).join(F.broadcast(pieces), ["day", "hour"])
    piece = F.pmod(F.xxhash64("room_id", "page"), F.col("_pieces"))
    rows = cluster_by(rows.withColumn("_piece", piece), ["day", "hour", "_piece"])
    write_partitions(rows.select(*G.SNAPSHOT_COLUMNS), path, ["day", "hour"])
    return read_snapshot_table(responses.sparkSession, path)


def read_snapshot_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored rounds; a table without any row yet is empty."""
    return spark.read.schema(G.SNAPSHOT_SCHEMA).parquet(path).select(*G.SNAPSHOT_COLUMNS)


def ingest_listing_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly ingest: listing responses into the snapshot table by day and hour."""
    return store_rounds(_responses(spark, base_dir), job_dir(spark, "rounds"))


INGEST_LISTING_RESPONSES_SQL = "WITH" + LISTINGS_SQL + """
SELECT day, hour, game_name, page, room_name, room_id, nick, room_hot FROM kept"""


def reload_rounds(responses: DataFrame, table_path: str,
                  rounds: Iterable[tuple[str, int]]) -> DataFrame:
    """Recompute the chosen rounds from ``responses`` and replace them in the table.

    Rounds with recomputed rows are replaced with a dynamic partition
    overwrite; a chosen round that now has no rows is emptied with a static
    partition overwrite. Other rounds are not touched. Returns the table.
    """
    spark = responses.sparkSession
    chosen = sorted({(dt.date.fromisoformat(d), int(h)) for d, h in rounds})
    if not chosen:
        return read_snapshot_table(spark, table_path)
    keys = spark.createDataFrame(chosen, "day date, hour int")
    days = F.to_date("fetched_at").between(chosen[0][0], chosen[-1][0])
    fresh = checkpointed(G.listing_snapshots(responses.where(days))
                         .join(F.broadcast(keys), ["day", "hour"], "left_semi"))
    present = {(r.day, r.hour) for r in fresh.select("day", "hour").distinct().collect()}
    write_partitions(spread_by(fresh, ["day", "hour"]), table_path, ["day", "hour"])
    empty = [r for r in chosen if r not in present]
    if empty:
        view = "snapshot_rounds_%s" % uuid.uuid4().hex[:8]
        spark.sql("CREATE TEMPORARY VIEW %s USING parquet OPTIONS (path '%s')"
                  % (view, table_path.replace("'", "\\'")))
        try:
            for day, hour in empty:
                spark.sql(
                    "INSERT OVERWRITE TABLE %s PARTITION (day = DATE'%s', hour = %d) "
                    "SELECT CAST(NULL AS STRING) AS game_name, CAST(NULL AS INT) AS page, "
                    "CAST(NULL AS STRING) AS room_name, CAST(NULL AS BIGINT) AS room_id, "
                    "CAST(NULL AS STRING) AS nick, CAST(NULL AS BIGINT) AS room_hot WHERE false"
                    % (view, day.isoformat(), hour))
        finally:
            spark.catalog.dropTempView(view)
    return read_snapshot_table(spark, table_path)


def reload_round_overwrite(spark: SparkSession, base_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Ingest all responses, then reload every round of ``day`` twice over.

    The result is the table after both reloads, which equals a single ingest.
    """
    responses = _responses(spark, base_dir)
    path = job_dir(spark, "rounds")
    store_rounds(responses, path)
    rounds = [(day, h) for h in range(24)]
    reload_rounds(responses, path, rounds)
    return reload_rounds(responses, path, rounds)


RELOAD_ROUND_OVERWRITE_SQL = INGEST_LISTING_RESPONSES_SQL


def listing_fetch_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing fetches per category id and day, counted by outcome."""
    return G.listing_fetch_health(_responses(spark, base_dir))


LISTING_FETCH_HEALTH_SQL = r"""
WITH r AS (
    SELECT CASE WHEN regexp_full_match(regexp_extract(url, '[?&]gameId=([^&#]*)', 1), '[+-]?[0-9]+')
                THEN try_cast(regexp_extract(url, '[?&]gameId=([^&#]*)', 1) AS BIGINT) END AS gid,
           CAST(fetched_at AS DATE) AS day, status = 200 AS ok,
           CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body)
                     AND json_type(json_extract(body, '$.data.datas')) = 'ARRAY'
                THEN json_array_length(json_extract(body, '$.data.datas')) END AS n
    FROM listing_responses
)
SELECT gid, day, count(*) AS n_fetches, count(*) FILTER (WHERE ok) AS n_ok,
       count(*) FILTER (WHERE NOT ok) AS n_error,
       count(*) FILTER (WHERE ok AND n IS NULL) AS n_bad_body,
       count(*) FILTER (WHERE ok AND n = 0) AS n_empty,
       CAST(coalesce(sum(n) FILTER (WHERE ok), 0) AS BIGINT) AS n_rooms
FROM r GROUP BY gid, day"""


def retried_fetch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing requests stored more than once for the same round."""
    return G.retried_fetch_report(_responses(spark, base_dir))


RETRIED_FETCH_REPORT_SQL = """
SELECT url, fetched_at, count(*) AS n_copies, count(DISTINCT body) AS n_bodies,
       (count(body) = 0 OR (count(body) = count(*) AND count(DISTINCT body) = 1)) AS same_body,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT status) AS n_status
FROM listing_responses GROUP BY url, fetched_at HAVING count(*) > 1"""
