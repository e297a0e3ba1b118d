"""The hourly category rollup and the reports that read it.

``hourly_category_stats`` is a stored partial aggregate: one row per day,
hour and category with max, mean, sum and count of heat. The daily reports
finish the aggregation from those rows, which keeps them cheap however many
snapshots a day holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOURLY_COLUMNS = ("day", "hour", "game_name", "max_hot", "avg_hot", "sum_hot", "room_count")
HOURLY_SCHEMA = ("day date, hour int, game_name string, max_hot bigint, avg_hot double, "
                 "sum_hot bigint, room_count bigint")


def rollup_columns(max_hot: Column, sum_hot: Column, room_count: Column) -> list[Column]:
    return [max_hot.alias("max_hot"),
            (sum_hot.cast("double") / room_count).alias("avg_hot"),
            sum_hot.alias("sum_hot"),
            room_count.alias("room_count")]


def hourly_category_stats(snapshots: DataFrame) -> DataFrame:
    """Max, mean, sum and count of heat per day, hour and category.

    Repeated rows count each time and names are compared exactly. The mean is
    ``sum_hot / room_count``; ``room_count`` counts sightings, not rooms.
    """
    agg = (snapshots.groupBy("day", "hour", "game_name")
           .agg(F.max("room_hot").alias("_max"), F.sum("room_hot").alias("_sum"),
                F.count(F.lit(1)).alias("_n")))
    return agg.select("day", "hour", "game_name",
                      *rollup_columns(F.col("_max"), F.col("_sum"), F.col("_n")))


def slice_hourly(hourly: DataFrame, categories: Iterable[str] | None = None,
                 day: str | None = None, start: str | None = None, end: str | None = None,
                 hour: int | None = None) -> DataFrame:
    """Hourly rows matching every given predicate; absent ones impose nothing."""
    cond = F.lit(True)
    if categories is not None:
        cond = cond & F.col("game_name").isin(sorted(set(categories)))
    if day is not None:
        cond = cond & (F.col("day") == F.lit(day).cast("date"))
    if start is not None:
        cond = cond & (F.col("day") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("day") <= F.lit(end).cast("date"))
    if hour is not None:
        cond = cond & (F.col("hour") == F.lit(hour))
    return hourly.where(cond)


def filter_busy_hours(hourly: DataFrame, above: int = 250) -> DataFrame:
    """Category-hours with strictly more than ``above`` sightings."""
    return hourly.where(F.col("room_count") > F.lit(above))


def _daily_measures(weighted: bool = False) -> list[Column]:
    if weighted:
        mean = F.sum("sum_hot").cast("double") / F.sum("room_count")
    else:
        mean = F.avg("avg_hot")
    return [F.max("max_hot").alias("max_hot"),
            F.bround(F.round(mean, 6), 0).alias("avg_hot"),
            F.sum("sum_hot").alias("sum_hot"),
            F.sum("room_count").alias("room_count")]


def category_day_summary(hourly: DataFrame, day: str, above: int = 250,
                         weighted: bool = False) -> DataFrame:
    """Per category, heat statistics over the busy category-hours of one day.

    Only hourly rows with more than ``above`` sightings take part; the filter
    applies before grouping. ``avg_hot`` is the unweighted mean of hourly
    means, rounded half to even (``weighted=True`` gives sum over count).
    Ordered by sighting count descending, then name.
    """
    rows = filter_busy_hours(slice_hourly(hourly, day=day), above)
    return (rows.groupBy("game_name").agg(*_daily_measures(weighted))
            .orderBy(F.desc("room_count"), F.asc("game_name")))


def category_daily_trend(hourly: DataFrame, game_name: str, start: str, end: str,
                         weighted: bool = False) -> DataFrame:
    """One category's daily statistics over an inclusive day range, in day order.

    Unlike the daily summary there is no busy-hour filter.
    """
    rows = slice_hourly(hourly, categories=[game_name], start=start, end=end)
    return rows.groupBy("day").agg(*_daily_measures(weighted)).orderBy("day")


def weekly_category_report(hourly: DataFrame) -> DataFrame:
    """Each category's statistics per week from Monday, and the change from the week before."""
    week = F.date_sub("day", F.weekday("day"))
    weeks = hourly.groupBy(week.alias("week_start"), "game_name").agg(*_daily_measures())
    earlier = Window.partitionBy("game_name").orderBy("week_start")
    follows = F.lag("week_start").over(earlier) == F.date_sub("week_start", 7)
    previous = F.col("prev_sum_hot")
    return (weeks.withColumn("prev_sum_hot", F.when(follows, F.lag("sum_hot").over(earlier)))
            .withColumn("change_pct", F.try_divide(
                100.0 * (F.col("sum_hot") - previous), previous.cast("double"))))


def category_heat_by_day(hourly: DataFrame, categories: Iterable[str], start: str,
                         end: str) -> DataFrame:
    """Total heat per day for a watch list of categories."""
    rows = slice_hourly(hourly, categories=categories, start=start, end=end)
    return rows.groupBy("day", "game_name").agg(F.sum("sum_hot").alias("sum_hot"))


def category_heat_matrix(hourly: DataFrame, categories: Iterable[str], start: str,
                         end: str) -> DataFrame:
    """The watch-list totals pivoted to one row per category, one column per day.

    The day columns come from the requested range, not from the data, so the
    pivot needs no extra pass; a category-day without rows is null.
    """
    import datetime as dt

    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]
    by_day = category_heat_by_day(hourly, categories, start, end)
    return (by_day.withColumn("day", F.date_format("day", "yyyy-MM-dd"))
            .groupBy("game_name").pivot("day", days).agg(F.sum("sum_hot")))


def share_of_total(df: DataFrame, value: str = "sum_hot",
                   by: Sequence[str] = ()) -> DataFrame:
    """Adds ``pct``: each row's percentage of ``value`` over the rows given.

    With ``by`` empty the total is over the whole (small) report; the caller
    passes a report, not a fact table.
    """
    window = Window.partitionBy(*by) if by else Window.partitionBy()
    total = F.sum(value).over(window)
    return df.withColumn("pct", F.try_divide(F.col(value) * 100.0, total))


def rank_hour_categories(hourly: DataFrame, day: str, hour: int, k: int = 100,
                         ascending: bool = True) -> DataFrame:
    """The ``k`` categories with the lowest (or highest) mean heat in one hour."""
    rows = slice_hourly(hourly, day=day, hour=hour)
    order = F.asc("avg_hot") if ascending else F.desc("avg_hot")
    top = rows.orderBy(order, F.asc("game_name")).limit(k)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(order, F.asc("game_name"))).cast("int"))
