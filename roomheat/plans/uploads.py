"""Jobs over uploaded line files: the table ``uploaded_lines``, or the files themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomheat.operators import uploads as U
from roomheat.sources.sinks import write_partitions
from roomheat.sources.tables import read_table
from roomheat.sources.workspace import job_dir


def _uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "uploaded_lines")


def parse_upload_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category and heat of every well-formed seven-field uploaded line."""
    return U.parse_upload_lines(_uploads(spark, base_dir))


UPLOADS_SQL = r"""
up_fields AS (
    SELECT upload_id, line_no, string_split(regexp_replace(value, '\r$', ''), '&') AS f
    FROM uploaded_lines
),
up_typed AS (
    SELECT upload_id, line_no, len(f) AS n_fields, f[3] AS game_name,
           CASE WHEN regexp_full_match(f[len(f)], '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*')
                THEN try_cast(regexp_extract(f[len(f)], '([+-]?[0-9]+)', 1) AS BIGINT) END AS room_hot
    FROM up_fields
),
uploads AS (
    SELECT upload_id, line_no, game_name, room_hot FROM up_typed
    WHERE n_fields = 7 AND room_hot IS NOT NULL
)"""

PARSE_UPLOAD_LINES_SQL = "WITH" + UPLOADS_SQL + "\nSELECT * FROM uploads"


def filter_min_heat(spark: SparkSession, base_dir: str, above: int = 100000) -> DataFrame:
    """Parsed uploaded lines with heat strictly above ``above``."""
    return U.filter_min_heat(U.parse_upload_lines(_uploads(spark, base_dir)), above)


FILTER_MIN_HEAT_SQL = "WITH" + UPLOADS_SQL + "\nSELECT * FROM uploads WHERE room_hot > 100000"


def hot_category_summary(spark: SparkSession, base_dir: str, above: int = 100000,
                         min_rows: int = 350) -> DataFrame:
    """The upload report: hot categories of each uploaded file."""
    return U.hot_category_summary(U.parse_upload_lines(_uploads(spark, base_dir)),
                                  above, min_rows)


HOT_CATEGORY_SUMMARY_SQL = "WITH" + UPLOADS_SQL + """
SELECT upload_id, game_name, count(*) AS room_count, CAST(sum(room_hot) AS BIGINT) AS sum_hot,
       CAST(sum(room_hot) AS DOUBLE) / count(*) AS avg_hot
FROM uploads WHERE room_hot > 100000
GROUP BY upload_id, game_name HAVING count(*) >= 350"""


def upload_file_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and rejected line counts of every uploaded file."""
    return U.upload_file_validation(_uploads(spark, base_dir))


UPLOAD_FILE_VALIDATION_SQL = "WITH" + UPLOADS_SQL + """
SELECT upload_id, count(*) AS n_lines,
       count(*) FILTER (WHERE n_fields = 7 AND room_hot IS NOT NULL) AS n_accepted,
       count(*) FILTER (WHERE n_fields <> 7) AS n_wrong_fields,
       count(*) FILTER (WHERE n_fields = 7 AND room_hot IS NULL) AS n_bad_heat
FROM up_typed GROUP BY upload_id"""


STORED_UPLOAD_SCHEMA = ("value string, game_name string, room_hot bigint, reason string, "
                        "file_name string")


def store_uploaded_files(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Take in one text file, or all files below a folder, and return the stored lines.

    Accepted lines are stored as category and heat, rejected ones as text with
    a ``reason``, all under their file's name. Taking in a file again replaces
    its lines.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .select(F.col("_metadata.file_name").alias("file_name"), "value"))
    rows = U.classify_upload_lines(lines, keep=("file_name", "value")).select(
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "game_name", "room_hot", "reason", "file_name")
    write_partitions(rows, table_path, ["file_name"])
    return spark.read.schema(STORED_UPLOAD_SCHEMA).parquet(table_path)


def report_uploaded_files(spark: SparkSession, path: str, table_path: str | None = None,
                          above: int = 100000, min_rows: int = 350) -> DataFrame:
    """The upload report straight from text files: hot categories of each stored file."""
    stored = store_uploaded_files(spark, path, table_path or job_dir(spark, "uploads"))
    accepted = stored.where(F.col("reason").isNull())
    return U.hot_category_summary(accepted, above, min_rows, file="file_name")
