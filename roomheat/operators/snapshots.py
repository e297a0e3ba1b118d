"""Parsing the crawler's snapshot lines, and checks over the parsed rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomheat.functions import lines as L
from roomheat.functions.paths import crawler_node, file_day_hour, tree_root_day
from roomheat.functions.text import canonical_name


def evaluate_once(df: DataFrame, keep: Sequence[str], columns: dict) -> DataFrame:
    """Project ``keep`` plus ``columns``, computing each line's columns exactly once.

    The columns go through a one-element ``inline`` generator, which the
    optimizer does not push later filters through; a filter on a derived
    column (such as a reject reason) then reads the computed value instead
    of re-running the whole parse inside the filter.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(*keep, F.inline(F.array(row)))


def classify_snapshot_lines(lines: DataFrame, n_fields: int = L.SNAPSHOT_FIELDS,
                            keep: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Every line with its typed snapshot columns and a ``reason``.

    ``reason`` is null for a well-formed line and names the first failing
    check otherwise. ``keep`` lists input columns carried through unchanged.
    """
    fields = lines.select(*keep, L.split_fields(F.col(value)).alias("_fields"),
                          F.col(value).alias("_value"))
    parsed = L.snapshot_fields(F.col("_fields"))
    reason = L.snapshot_reject_reason(F.col("_fields"), parsed, n_fields)
    columns = {"value": F.col("_value"), **parsed, "reason": reason}
    return evaluate_once(fields, keep, columns)


def parse_snapshot_lines(lines: DataFrame, n_fields: int = L.SNAPSHOT_FIELDS,
                         keep: Sequence[str] = ()) -> DataFrame:
    """Typed snapshot rows of the well-formed lines; other lines are dropped.

    A line is kept when, after one trailing carriage return is removed, it
    splits on ``&`` into exactly ``n_fields`` fields with a real date, an
    hour of 0-23, digit-only page and room id, and an integer heat. Repeated
    lines stay repeated; text fields are kept exactly as written.
    """
    return (classify_snapshot_lines(lines, n_fields, keep)
            .where(F.col("reason").isNull())
            .select(*keep, *L.SNAPSHOT_COLUMNS))


def lines_of_days(lines: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """The lines that begin with one of ``days``, among them all well-formed ones of these days.

    The range of days reaches the scan, which skips files and row groups outside of it.
    """
    texts = sorted(day.isoformat() for day in days)
    value = F.col("value")
    # A day is followed by "&", which sorts before "~".
    near = (value >= texts[0]) & (value < texts[-1] + "~")
    return lines.where(near & F.substring(value, 1, 10).isin(texts))


def stamp_from_path(lines: DataFrame) -> DataFrame:
    """Adds ``file_day`` and ``file_hour``, the round named by the file's path."""
    day, hour = file_day_hour(F.col("file_path"))
    return lines.select("file_path", "value", day.alias("file_day"), hour.alias("file_hour"))


def merge_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every distinct sighting of several snapshot feeds, whatever its page.

    Each feed gives a column of its name: how many of its rows are that sighting.
    """
    sighting = [c for c in L.SNAPSHOT_COLUMNS if c != "page"]
    rows = reduce(DataFrame.unionByName,
                  [df.select(*sighting, F.lit(name).alias("_feed")) for name, df in feeds.items()])
    return rows.groupBy(*sighting).agg(
        *[F.count_if(F.col("_feed") == name).alias(name) for name in feeds])


def late_line_report(lines: DataFrame) -> DataFrame:
    """Counts lines whose own round differs from the round of the file holding them.

    ``lag_hours`` is positive when the file is later than the line, as for a
    line appended to the next hour's file.
    """
    day, hour = file_day_hour(F.col("file_path"))
    rows = parse_snapshot_lines(
        lines.select("value", day.alias("file_day"), hour.alias("file_hour")),
        keep=("file_day", "file_hour"))
    lag = (F.datediff("file_day", "day") * 24 + F.col("file_hour") - F.col("hour")).cast("bigint")
    return (rows.where(F.col("file_day").isNotNull()
                       & ((F.col("day") != F.col("file_day")) | (F.col("hour") != F.col("file_hour"))))
            .groupBy("file_day", "file_hour", "day", "hour")
            .agg(F.count(F.lit(1)).alias("n_lines"))
            .select("file_day", "file_hour", "day", "hour", lag.alias("lag_hours"), "n_lines"))


def missing_crawl_rounds(lines: DataFrame) -> DataFrame:
    """Runs of hours for which a crawler node has no file, between its first and last one.

    Only the paths are read. A node's tree and flat files count together.
    """
    path = F.col("file_path")
    day, hour = file_day_hour(path)
    start = day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)
    rounds = (lines.select("file_path").distinct()
              .select(crawler_node(path).alias("node"), start.alias("_at"))
              .where(F.col("_at").isNotNull()).distinct())
    before = F.lag("_at").over(Window.partitionBy("node").orderBy("_at"))
    one_hour = F.make_dt_interval(hours=F.lit(1))
    return (rounds.withColumn("_before", before)
            .select("node", (F.col("_before") + one_hour).alias("gap_start"),
                    (F.col("_at") - one_hour).alias("gap_end"),
                    (F.timestamp_diff("HOUR", F.col("_before"), F.col("_at")) - 1).alias("n_hours"))
            .where(F.col("n_hours") > 0))


def hourly_tree_lines(lines: DataFrame) -> DataFrame:
    """Lines of files in the hourly tree layout with their ``root`` and ``day``."""
    root, day = tree_root_day(F.col("file_path"))
    return (lines.select(root.alias("root"), day.alias("day"), "value")
            .where(F.col("day").isNotNull()))


def export_snapshot_lines(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows rendered back to eight-field lines: ``day, hour, value``."""
    c = F.col
    return snapshots.select(
        "day", "hour",
        L.encode_snapshot_line(c("day"), c("hour"), c("game_name"), c("page"), c("room_name"),
                               c("room_id"), c("nick"), c("room_hot")).alias("value"))


def duplicate_sightings_report(snapshots: DataFrame) -> DataFrame:
    """Rooms written more than once in the same round.

    Exact repeats are counted by first collapsing identical rows, so the
    distinct count needs no per-room list of rows.
    """
    distinct_rows = (snapshots.groupBy(*L.SNAPSHOT_COLUMNS)
                     .agg(F.count(F.lit(1)).alias("copies")))
    return (distinct_rows.groupBy("day", "hour", "room_id")
            .agg(F.sum("copies").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_distinct_rows"),
                 F.countDistinct("page").alias("n_pages"))
            .where(F.col("n_rows") > 1)
            .select("day", "hour", "room_id", "n_rows", "n_distinct_rows", "n_pages",
                    (F.col("n_rows") > F.col("n_distinct_rows")).alias("exact_repeat")))


def category_name_variants(snapshots: DataFrame) -> DataFrame:
    """Spellings of one category that differ only in surrounding space or case."""
    counts = (snapshots.groupBy("game_name").agg(F.count(F.lit(1)).alias("n_rows"))
              .select(canonical_name(F.col("game_name")).alias("canonical"), "game_name", "n_rows")
              .where((F.col("canonical") != "") & (F.col("canonical") != "none")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (counts.withColumn("_spellings", spellings)
            .where(F.col("_spellings") >= 2)
            .select("canonical", "game_name", "n_rows"))
