"""The hourly crawl: directory pages, listing requests and listing responses.

A crawl round reads the category directory, requests pages 1-29 of every
category listed there, and turns each listing response's ``data.datas``
array into snapshot rows. Everything here runs row by row without a
shuffle, except the monitoring reports, which aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomheat.functions.html import attribute_values_udf
from roomheat.functions.web import INTEGER, query_integer
from roomheat.operators.snapshots import evaluate_once

LISTING_URL = ("https://www.live.example/cache.php?m=LiveList&do=getLiveListByPage"
               "&gameId=%d&tagAll=0&page=%d")

# Declared schema of a listing body. Every room field is read as a string so
# that numbers and quoted numbers both survive; they are cast afterwards.
# Elements are parsed one by one, so that an odd one does not lose the others.
# A body is read as the first of two elements: one that ends early, or goes on
# behind its end, does not leave the second in its place.
LISTING_BODY_SCHEMA = "array<struct<data: struct<datas: array<string>>, end: int>>"
LISTING_ROOM_SCHEMA = ("totalCount string, nick string, gameFullName string, roomName string, "
                       "profileRoom string")
STRICT_JSON = {"allowSingleQuotes": "false"}

SNAPSHOT_COLUMNS = ("day", "hour", "game_name", "page", "room_name", "room_id", "nick",
                    "room_hot")
SNAPSHOT_SCHEMA = ("game_name string, page int, room_name string, room_id bigint, nick string, "
                   "room_hot bigint, day date, hour int")


def _integer(text):
    return F.when(text.rlike(INTEGER), text.try_cast("bigint"))


def extract_category_ids(pages: DataFrame) -> DataFrame:
    """Category ids listed on each successfully fetched directory page, in order.

    One row per matching anchor, ``pos`` counting from 0; a repeated id gives
    a repeated row. ``gid`` is null when the attribute is not an integer.
    """
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    found = ok.select("fetch_id", "fetched_at",
                      attribute_values_udf()(F.col("html")).alias("_gids"))
    return found.select("fetch_id", "fetched_at", F.posexplode("_gids").alias("pos", "_gid")) \
                .select("fetch_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
                        _integer(F.col("_gid")).alias("gid"))


def expand_listing_pages(category_ids: DataFrame, n_pages: int = 29,
                         template: str = LISTING_URL) -> DataFrame:
    """The listing requests of a round: pages ``1..n_pages`` of every listed id."""
    return (category_ids.where(F.col("gid").isNotNull())
            .select("fetch_id", "pos", "gid",
                    F.explode(F.sequence(F.lit(1), F.lit(n_pages))).alias("page"))
            .select("fetch_id", "pos", "gid", F.col("page").cast("int"),
                    F.format_string(template, F.col("gid"), F.col("page")).alias("url")))


def listing_rooms(responses: DataFrame) -> DataFrame:
    """The ``data.datas`` array of each response, as JSON texts; null when the body is unusable.

    A body that goes on behind its closing brace is no JSON.
    """
    body = F.from_json(F.concat(F.lit("["), "body", F.lit(',{"end":1}]')), LISTING_BODY_SCHEMA,
                       STRICT_JSON)
    read = F.col("_read")
    whole = (F.size(read) == 2) & (F.get(read, F.lit(1))["end"] == 1)
    datas = F.when(whole, F.get(read, F.lit(0))["data"]["datas"])
    return evaluate_once(responses, responses.columns, {"_read": body}) \
        .select(*responses.columns, datas.alias("_datas"))


def flatten_listings(responses: DataFrame) -> DataFrame:
    """One typed row per room entry of every successful listing response.

    No heat filter is applied here. Text fields are kept exactly; JSON nulls
    stay null. Heat and room id are null when they are not integers.
    """
    parsed = listing_rooms(responses.where(F.col("status") == 200))
    rooms = parsed.select("response_id", "url", "fetched_at",
                          F.posexplode("_datas").alias("elem", "room"))
    rooms = evaluate_once(rooms, ("response_id", "elem", "url", "fetched_at"),
                          {"r": F.from_json("room", LISTING_ROOM_SCHEMA, STRICT_JSON)})
    r = F.col("r")
    return rooms.select(
        "response_id", F.col("elem").cast("int"), "url", "fetched_at",
        r["gameFullName"].alias("game_name"), r["roomName"].alias("room_name"),
        _integer(r["profileRoom"]).alias("room_id"), r["nick"].alias("nick"),
        _integer(r["totalCount"]).alias("room_hot"))


def stamp_snapshots(rooms: DataFrame) -> DataFrame:
    """Adds the round's day and hour (from the round start) and the listing page."""
    return rooms.select(
        "response_id", "elem",
        F.to_date("fetched_at").alias("day"), F.hour("fetched_at").cast("int").alias("hour"),
        query_integer(F.col("url"), "page", "int").alias("page"),
        "game_name", "room_name", "room_id", "nick", "room_hot")


def drop_zero_heat(rows: DataFrame) -> DataFrame:
    """Drops rooms whose heat is zero or unreadable; negative heat passes."""
    return rows.where(F.col("room_hot").isNotNull() & (F.col("room_hot") != 0))


def listing_snapshots(responses: DataFrame) -> DataFrame:
    """Snapshot rows of listing responses, exactly as the crawler writes a round."""
    return drop_zero_heat(stamp_snapshots(flatten_listings(responses))) \
        .select(*SNAPSHOT_COLUMNS)


def listing_fetch_health(responses: DataFrame) -> DataFrame:
    """Per category id and day, listing fetches counted by outcome."""
    parsed = listing_rooms(responses)
    ok = F.col("status") == 200
    datas = F.col("_datas")
    return (parsed.select(query_integer(F.col("url"), "gameId").alias("gid"),
                          F.to_date("fetched_at").alias("day"), ok.alias("_ok"), datas)
            .groupBy("gid", "day")
            .agg(F.count(F.lit(1)).alias("n_fetches"),
                 F.count_if(F.col("_ok")).alias("n_ok"),
                 F.count_if(~F.col("_ok")).alias("n_error"),
                 F.count_if(F.col("_ok") & datas.isNull()).alias("n_bad_body"),
                 F.count_if(F.col("_ok") & (F.size(datas) == 0)).alias("n_empty"),
                 F.coalesce(F.sum(F.when(F.col("_ok"), F.size(datas))), F.lit(0))
                 .cast("bigint").alias("n_rooms")))


def category_directory_changes(category_ids: DataFrame) -> DataFrame:
    """First and last day each category id was listed, and how often."""
    rows = category_ids.where(F.col("gid").isNotNull()) \
        .select("gid", "fetch_id", F.to_date("fetched_at").alias("day"))
    return (rows.groupBy("gid")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.countDistinct("day").alias("n_days"),
                 F.countDistinct("fetch_id").alias("n_fetches")))


def retried_fetch_report(responses: DataFrame) -> DataFrame:
    """Listing requests stored more than once for one round, and whether copies agree."""
    body = F.sha2("body", 256)
    return (responses.groupBy("url", "fetched_at")
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.countDistinct(body).alias("n_bodies"),
                 F.count(body).alias("_with_body"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"),
                 F.countDistinct("status").alias("n_status"))
            .where(F.col("n_copies") > 1)
            .select("url", "fetched_at", "n_copies", "n_bodies",
                    ((F.col("_with_body") == 0) |
                     ((F.col("_with_body") == F.col("n_copies")) & (F.col("n_bodies") == 1)))
                    .alias("same_body"),
                    "first_received", "last_received", "n_status"))
