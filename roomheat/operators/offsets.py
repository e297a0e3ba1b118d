"""Saved stream positions: validating the offset log and planning a resume.

Each record is a JSON object ``{"topic", "partition", "fromOffset",
"untilOffset"}`` with an exclusive end. Writes were not atomic, so records
may be truncated; those are set aside rather than trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def classify_offset_records(log: DataFrame) -> DataFrame:
    """Every record with its parsed fields and a ``valid`` flag."""
    # Parsed as the first of two elements: text behind the record would leave one or three.
    pair = F.try_parse_json(F.concat(F.lit("["), "record", F.lit(",1]")))
    two = (F.try_variant_get(pair, "$[1]", "variant").isNotNull()
           & F.try_variant_get(pair, "$[2]", "variant").isNull())
    v = F.when(two, F.try_variant_get(pair, "$[0]", "variant"))

    def kind(path: str):
        return F.schema_of_variant(F.try_variant_get(v, path, "variant"))

    def integer(path: str, type_name: str):
        return F.when(kind(path).isin(*INTEGER_TYPES), F.try_variant_get(v, path, type_name))

    parsed = log.select(
        "record_id", "saved_at", "record",
        F.when(kind("$.topic") == "STRING", F.try_variant_get(v, "$.topic", "string")).alias("topic"),
        integer("$.partition", "int").alias("partition"),
        integer("$.fromOffset", "bigint").alias("from_offset"),
        integer("$.untilOffset", "bigint").alias("until_offset"),
        F.schema_of_variant(v).startswith("OBJECT").alias("_object"))
    valid = (F.coalesce(F.col("_object"), F.lit(False)) & F.col("topic").isNotNull()
             & F.col("partition").isNotNull() & F.col("from_offset").isNotNull()
             & F.col("until_offset").isNotNull()
             & (F.col("from_offset") <= F.col("until_offset")))
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_object")


def valid_offset_records(log: DataFrame) -> DataFrame:
    return classify_offset_records(log).where("valid")


def invalid_offset_records(log: DataFrame) -> DataFrame:
    """Records that cannot be trusted (truncated or mistyped), for quarantine."""
    return classify_offset_records(log).where(~F.col("valid")) \
        .select("record_id", "saved_at", "record")


def _latest(valid: DataFrame, keys) -> DataFrame:
    best = F.max(F.struct("saved_at", "until_offset", "topic"))
    return valid.groupBy(*keys).agg(best.alias("_l"), F.count(F.lit(1)).alias("n_records"))


def parse_offset_log(log: DataFrame) -> DataFrame:
    """Per topic and partition, the offset to resume from and when it was saved.

    The latest valid record has the greatest ``saved_at``, ties broken by
    the larger ``untilOffset``; its end is the next offset to read.
    """
    latest = _latest(valid_offset_records(log), ["topic", "partition"])
    return latest.select("topic", "partition",
                         F.col("_l.until_offset").alias("resume_offset"),
                         F.col("_l.saved_at").alias("last_saved_at"), "n_records")


def latest_positions(log: DataFrame) -> DataFrame:
    """Per partition number, the latest valid record whatever topic it names."""
    latest = _latest(valid_offset_records(log), ["partition"])
    return latest.select("partition", F.col("_l.topic").alias("topic"),
                         F.col("_l.until_offset").alias("resume_offset"))


def offset_log_coverage_check(log: DataFrame) -> DataFrame:
    """Gaps and overlaps between consecutive saved ranges of each partition."""
    ranges = valid_offset_records(log) \
        .select("topic", "partition", "from_offset", "until_offset").distinct()
    w = Window.partitionBy("topic", "partition").orderBy("from_offset", "until_offset")
    paired = ranges.select("topic", "partition", F.lag("until_offset").over(w).alias("prev_until"),
                           F.col("from_offset").alias("next_from"))
    return (paired.where(F.col("prev_until").isNotNull()
                         & (F.col("prev_until") != F.col("next_from")))
            .withColumn("kind", F.when(F.col("next_from") > F.col("prev_until"), F.lit("gap"))
                        .otherwise(F.lit("overlap"))))
