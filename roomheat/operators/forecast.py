"""Forecasting the heat tier that a live room will have in the next hour.

A case is a room in one hour. It is described by its heat then, by the change since the
hour before, and by the time of day; the answer is its tier one hour later. Heat is
rounded to a quarter of a doubling, so that cases collapse to a table of weighted,
distinct ones whose size doesn't grow with the number of rooms.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomheat.operators.tiers import DEFAULT_SPLITS, assign_heat_tiers, bucket_of
from roomheat.sources.workspace import checkpointed

FEATURES = ("warmth", "heat_step", "change", "next_hour")
#: Changes beyond so many steps an hour count as that many.
MOST_CHANGE = 9


def next_hour_cases(snapshots: DataFrame) -> DataFrame:
    """Each room's hours, in any category, with ``FEATURES`` and the tier one hour later.

    ``next_day`` and ``next_hour`` name that later hour. Its tier, ``label``, is null where
    the room wasn't seen then.
    """
    hours = (snapshots.where(F.col("room_hot").isNotNull()).groupBy("room_id", "day", "hour")
             .agg(F.max("room_hot").alias("room_hot")))
    slot = F.datediff("day", F.lit(dt.date(1970, 1, 1))) * 24 + F.col("hour")
    step = F.floor(4 * F.log2(F.greatest("room_hot", F.lit(1)))).cast("int")
    hours = assign_heat_tiers(hours).select(
        "*", slot.alias("slot"), step.alias("heat_step"),
        bucket_of(F.col("room_hot"), DEFAULT_SPLITS).alias("warmth"))
    room = Window.partitionBy("room_id").orderBy("slot")

    def neighbour(column: str, by: int):
        there = F.lag("slot", by).over(room) == F.col("slot") - by
        return F.when(there, F.lag(column, by).over(room))

    change = F.coalesce(F.col("heat_step") - neighbour("heat_step", 1), F.lit(0))
    return hours.select(
        "room_id", "day", "hour", "warmth", "heat_step",
        F.greatest(F.least(change, F.lit(MOST_CHANGE)), F.lit(-MOST_CHANGE)).alias("change"),
        F.when(F.col("hour") == 23, F.date_add("day", 1)).otherwise(F.col("day")).alias("next_day"),
        F.pmod(F.col("hour") + 1, F.lit(24)).alias("next_hour"),
        neighbour("label", -1).alias("label"))


def fit_forecaster(cases: DataFrame, seed: int = 42) -> PipelineModel:
    """A random forest on the cases whose answer is known."""
    table = (cases.where(F.col("label").isNotNull()).groupBy(*FEATURES, "label")
             .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    forest = RandomForestClassifier(
        labelCol="label", weightCol="weight", maxDepth=8, numTrees=40, maxBins=256,
        featureSubsetStrategy="all", minWeightFractionPerNode=0.002, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]) \
        .fit(checkpointed(table))


def forecast(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """``room_id``, the forecast ``day`` and ``hour``, the true ``label`` if known, ``prediction``."""
    return model.transform(cases).select(
        "room_id", F.col("next_day").alias("day"), F.col("next_hour").alias("hour"), "label",
        F.col("prediction").cast("int").alias("prediction"))


def forecast_coming_hour(model: PipelineModel, snapshots: DataFrame) -> DataFrame:
    """Forecasts for the hour after the newest round, for every room live in it.

    Of the history, only the newest day and the one before are looked at.
    """
    newest = snapshots.agg(F.max(F.struct("day", "hour")).alias("r")).select("r.*").first()
    if newest.day is None:
        newest = (dt.date.min + dt.timedelta(days=1), 0)
    day, hour = newest
    cases = next_hour_cases(snapshots.where(F.col("day") >= day - dt.timedelta(days=1)))
    return forecast(model, cases.where((F.col("day") == day) & (F.col("hour") == hour))).drop("label")
