"""Cleaning the crawler's line history: whole titles, one spelling a category, no repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomheat.functions import lines as L
from roomheat.functions.text import canonical_name, trimmed_name
from roomheat.operators.snapshots import evaluate_once


def recover_lines(lines: DataFrame) -> DataFrame:
    """Every line with its snapshot columns, and why it can't be used, else null.

    Unlike in ``parse_snapshot_lines``, a title may hold the separator. Lines without
    heat are no sightings.
    """
    fields = lines.select("file_path", "value",
                          L.rejoin_title(L.split_fields(F.col("value"))).alias("_fields"))
    parsed = L.snapshot_fields(F.col("_fields"))
    reason = F.coalesce(L.snapshot_reject_reason(F.col("_fields"), parsed),
                        F.when(parsed["room_hot"] == 0, F.lit("no_heat")))
    return evaluate_once(fields, ("file_path", "value"), {**parsed, "reason": reason})


def category_spellings(counts: DataFrame) -> DataFrame:
    """The commonest spelling, ``game_name``, of each ``canonical`` category.

    Takes ``game_name`` and ``n_lines``. Names that say nothing are left out.
    """
    spellings = (counts.groupBy(canonical_name(F.col("game_name")).alias("canonical"),
                                trimmed_name(F.col("game_name")).alias("spelling"))
                 .agg(F.sum("n_lines").alias("n"))
                 .where(~F.col("canonical").isin("", "none")))
    first = F.min(F.struct(-F.col("n"), F.col("spelling")))
    return spellings.groupBy("canonical").agg(first["spelling"].alias("game_name"))


def clean_sightings(snapshots: DataFrame) -> DataFrame:
    """Distinct sightings, whatever their page, with ``n_lines``, the rows behind each.

    Repeats are counted before the spellings are looked up, and both steps use that
    one shuffle. Each category gets its commonest spelling, or null if it has no name.
    """
    sighting = [c for c in L.SNAPSHOT_COLUMNS if c != "page"]
    distinct = snapshots.groupBy(*sighting).agg(F.count(F.lit(1)).alias("n_lines"))
    spelled = (distinct.withColumn("canonical", canonical_name(F.col("game_name"))).drop("game_name")
               .join(category_spellings(distinct), "canonical", "left"))
    return spelled.groupBy(*sighting).agg(F.sum("n_lines").alias("n_lines"))
