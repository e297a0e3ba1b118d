"""Uploaded line files and the hot-category summary built from them.

Upload lines have seven fields, ``day&HH&category&title&room_id&nick&heat``;
only the category (field 2) and the heat (last field) are read. Lines of the
crawler's eight-field layout are rejected by the field count, as are titles
holding ``&``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomheat.functions import lines as L
from roomheat.operators.snapshots import evaluate_once


def classify_upload_lines(uploads: DataFrame, n_fields: int = L.UPLOAD_FIELDS,
                          keep: Sequence[str] = ("upload_id", "line_no")) -> DataFrame:
    """Every uploaded line with the ``keep`` columns, ``game_name``, ``room_hot`` and a ``reason``.

    ``reason`` is ``wrong_fields`` for a field count other than ``n_fields``,
    ``bad_heat`` for a last field that is not an integer, null otherwise.
    """
    fields = uploads.select(*keep, L.split_fields(F.col("value")).alias("_f"))
    heat = L.signed_integer(F.element_at(F.col("_f"), -1))
    reason = (F.when(F.size("_f") != n_fields, F.lit("wrong_fields"))
              .when(heat.isNull(), F.lit("bad_heat")))
    return evaluate_once(fields, keep, {
        "game_name": F.get(F.col("_f"), 2), "room_hot": heat, "reason": reason})


def parse_upload_lines(uploads: DataFrame, n_fields: int = L.UPLOAD_FIELDS) -> DataFrame:
    """Category and heat of each well-formed uploaded line."""
    return (classify_upload_lines(uploads, n_fields)
            .where(F.col("reason").isNull())
            .select("upload_id", "line_no", "game_name", "room_hot"))


def filter_min_heat(rows: DataFrame, above: int = 100000) -> DataFrame:
    """Rows whose heat is strictly above ``above``."""
    return rows.where(F.col("room_hot") > F.lit(above))


def hot_category_summary(rows: DataFrame, above: int = 100000, min_rows: int = 350,
                         file: str | None = "upload_id") -> DataFrame:
    """Count, total and mean heat of hot lines per file and category.

    ``file`` names the column that tells files apart; without it, all count together.

    Only rows with heat above ``above`` count, and only groups with at least
    ``min_rows`` of them are kept. Each group is aggregated by its own key,
    so equal counts or sums in different categories never mix.
    """
    keys = [file, "game_name"] if file else ["game_name"]
    return (filter_min_heat(rows, above).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("room_count"), F.sum("room_hot").alias("sum_hot"))
            .where(F.col("room_count") >= F.lit(min_rows))
            .withColumn("avg_hot", F.col("sum_hot").cast("double") / F.col("room_count")))


def upload_file_validation(uploads: DataFrame, n_fields: int = L.UPLOAD_FIELDS) -> DataFrame:
    """Per uploaded file, lines accepted and lines rejected by reason."""
    reason = F.col("reason")
    return (classify_upload_lines(uploads, n_fields).groupBy("upload_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(reason.isNull()).alias("n_accepted"),
                 F.count_if(reason == "wrong_fields").alias("n_wrong_fields"),
                 F.count_if(reason == "bad_heat").alias("n_bad_heat")))
