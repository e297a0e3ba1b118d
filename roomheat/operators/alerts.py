"""Rooms whose heat is far above what is usual for them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usual_heat(snapshots: DataFrame) -> DataFrame:
    """What each room's past says from the day after ``after_day`` to ``until_day``.

    ``past_hot`` and ``past_n`` are the sum and number of its heats up to ``after_day``.
    The next day it was live ends the range; the last range is open (null). So there is
    at most one row for a room and a day, and no past is added up twice.
    """
    days = snapshots.groupBy("room_id", "day").agg(
        F.sum(F.col("room_hot").cast("decimal(19,0)")).alias("hot"), F.count("room_hot").alias("n"))
    by_day = Window.partitionBy("room_id").orderBy("day")
    return days.select("room_id", F.col("day").alias("after_day"),
                       F.lead("day").over(by_day).alias("until_day"),
                       F.sum("hot").over(by_day).cast("decimal(30,0)").alias("past_hot"),
                       F.sum("n").over(by_day).alias("past_n"))


def heat_alerts(snapshots: DataFrame, usual: DataFrame, factor: float = 2) -> DataFrame:
    """Rooms and hours with a heat above ``factor`` times the mean of earlier days.

    Only the greatest heat of a room's hour is looked up: if that is no alert, none is.
    Means are compared as whole numbers, without rounding.
    """
    peaks = snapshots.groupBy("room_id", "day", "hour").agg(F.max("room_hot").alias("room_hot"))
    known = peaks.join(usual, "room_id").where(
        (F.col("day") > F.col("after_day"))
        & (F.col("until_day").isNull() | (F.col("day") <= F.col("until_day"))))
    times_n = F.col("room_hot").cast("decimal(19,0)") * F.col("past_n").cast("decimal(19,0)")
    above = times_n > F.col("past_hot") * F.lit(Decimal(str(factor)))
    return known.where((F.col("past_hot") > 0) & above).select(
        "room_id", "day", "hour", "room_hot",
        (F.col("past_hot").cast("double") / F.col("past_n")).alias("usual_hot"))


def merged_alerts(alerts: DataFrame) -> DataFrame:
    """One alert per room and hour, that of its greatest heat."""
    top = F.max(F.struct("room_hot", "usual_hot")).alias("_top")
    return alerts.groupBy("room_id", "day", "hour").agg(top).select(
        "room_id", "day", "hour", "_top.*")
