"""Jobs over the room-heat message topic and its saved stream positions.

The stream jobs consume the stored ``messages`` table as a file stream with
the Kafka source's columns, run it to the end of the available data, and
return what the stream wrote. Pointed at a broker instead, the same handler
runs in five-second micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomheat.operators import messages as M
from roomheat.operators import offsets as O
from roomheat.operators.alerts import usual_heat
from roomheat.plans.common import SNAPSHOTS_SQL, snapshots
from roomheat.plans.model_jobs import store_logistic_tiers
from roomheat.sources.tables import read_table, table_path
from roomheat.sources.workspace import job_dir
from roomheat.streaming import board as B
from roomheat.streaming import live
from roomheat.streaming import messages as S

TOPIC = "room-heat"


def stored_messages(spark: SparkSession, base_dir: str, topic: str = TOPIC) -> DataFrame:
    """The ``messages`` table as a stream, whether it is one file or a folder of files."""
    # Braces make the path a pattern; a stream takes a plain path for a folder only.
    return S.message_source(spark, topic, path=table_path(base_dir, "{messages}"))


def run_message_stream(spark: SparkSession, base_dir: str, topic: str = TOPIC,
                       out_dir: str | None = None) -> str:
    """Consume every stored message of ``topic`` through the streaming handler."""
    out = out_dir or job_dir(spark, "stream")
    source = stored_messages(spark, base_dir, topic)
    query = S.start_ingest(source, topic, out, available_now=True)
    query.awaitTermination()
    return out


def stream_snapshot_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot rows of every accepted message, with their topic positions."""
    return S.stream_snapshots(spark, run_message_stream(spark, base_dir))


def offset_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per micro-batch and topic partition, the offset range delivered."""
    return S.stream_ledger(spark, run_message_stream(spark, base_dir))


def stream_hourly_category_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly category table kept up to date by the stream."""
    return S.stream_hourly(spark, run_message_stream(spark, base_dir))


def stream_malformed_message_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages the stream could not decode or parse, with the reason."""
    return S.stream_quarantine(spark, run_message_stream(spark, base_dir))


def stream_late_message_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per round, accepted messages that arrived two hours or more after it began."""
    return S.stream_late_report(spark, run_message_stream(spark, base_dir))


def stream_retry_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Producer retries among the messages the stream received."""
    return M.retry_duplicates(S.stream_raw(spark, run_message_stream(spark, base_dir)))


def stream_room_board(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every room's newest known state after consuming all stored messages."""
    out = out_dir or job_dir(spark, "board")
    source = stored_messages(spark, base_dir)
    B.start_board(source, out, available_now=True).awaitTermination()
    return B.read_board(spark, out)


def stream_heat_alerts(spark: SparkSession, base_dir: str, factor: float = 2,
                       out_dir: str | None = None) -> DataFrame:
    """Rooms and hours in the stream with far more heat than the room's earlier days had.

    What is usual comes from the crawler's lines and is stored before the stream starts.
    """
    usual = job_dir(spark, "usual-heat")
    usual_heat(snapshots(spark, base_dir)).write.parquet(usual)
    out = out_dir or job_dir(spark, "alerts")
    source = stored_messages(spark, base_dir)
    live.start_alerts(source, usual, out, factor, available_now=True).awaitTermination()
    return live.read_alerts(spark, out)


def stream_tier_scoring(spark: SparkSession, base_dir: str, model_path: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Every accepted message with its heat tier and the one that a stored model predicts.

    Without ``model_path``, a regression is first trained on the crawler's lines and stored.
    """
    model_path = model_path or store_logistic_tiers(spark, base_dir)
    out = out_dir or job_dir(spark, "scores")
    source = stored_messages(spark, base_dir)
    live.start_scoring(source, model_path, out, available_now=True).awaitTermination()
    return live.read_scores(spark, out)


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message keys and values as UTF-8 text."""
    return M.decode_messages(read_table(spark, base_dir, "messages"))


def parse_offset_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The offset to resume from for every topic partition in the offset log.

    Records that fail validation are stored in a quarantine table first.
    """
    log = read_table(spark, base_dir, "offset_log")
    O.invalid_offset_records(log).write.mode("overwrite").parquet(
        job_dir(spark, "offset-quarantine"))
    return O.parse_offset_log(log)


def offset_log_coverage_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps and overlaps between the saved offset ranges."""
    return O.offset_log_coverage_check(read_table(spark, base_dir, "offset_log"))


def resume_positions(offset_log: DataFrame, topic: str = TOPIC) -> dict[int, int]:
    """Saved resume offset per partition; fails if any names another topic.

    Only one row per partition number reaches the driver.
    """
    latest = O.latest_positions(offset_log).collect()
    others = sorted({r.topic for r in latest if r.topic != topic})
    if others:
        raise ValueError("saved positions name topic %s, not %s" % (", ".join(others), topic))
    return {r.partition: r.resume_offset for r in latest}


def at_positions(messages: DataFrame, topic: str, positions: dict[int, int]) -> DataFrame:
    """Messages of ``topic`` at or after each partition's saved offset, all columns kept.

    Partitions without a saved position are read from their earliest offset.
    The positions (one per partition) become a literal map, so no join runs.
    """
    rows = messages.where(F.col("topic") == F.lit(topic))
    if positions:
        start = F.coalesce(
            F.try_element_at(F.create_map(*[x for p, o in sorted(positions.items())
                                            for x in (F.lit(p), F.lit(o))]),
                             F.col("partition")),
            F.lit(None).cast("bigint"))
        rows = rows.where(start.isNull() | (F.col("offset") >= start))
    return rows


def messages_from_positions(messages: DataFrame, topic: str,
                            positions: dict[int, int]) -> DataFrame:
    """``at_positions`` with the columns a resumed consumer reads."""
    return at_positions(messages, topic, positions) \
        .select("topic", "partition", "offset", "timestamp", "value")


def resumed_message_stream(spark: SparkSession, offset_log: DataFrame, topic: str = TOPIC, *,
                           bootstrap_servers: str | None = None, n_partitions: int | None = None,
                           path: str | None = None, file_glob: str | None = None) -> DataFrame:
    """A message stream that starts at the positions saved in ``offset_log``.

    Fails before reading anything if a partition's latest saved position
    names another topic. With Kafka, every one of the topic's
    ``n_partitions`` partitions is given a start (earliest, ``-2``, where
    nothing was saved), as the source requires; a file stream is filtered
    to the same positions instead.
    """
    positions = resume_positions(offset_log, topic)
    if bootstrap_servers:
        starts = {p: -2 for p in range(n_partitions or 0)}
        starts.update(positions)
        return S.message_source(spark, topic, bootstrap_servers=bootstrap_servers,
                                starting_offsets=S.starting_offsets_json(topic, starts)
                                if starts else "earliest")
    stream = S.message_source(spark, topic, path=path, file_glob=file_glob)
    return at_positions(stream, topic, positions)


def resume_stream_from_offsets(spark: SparkSession, base_dir: str,
                               topic: str = TOPIC) -> DataFrame:
    """Messages to consume when restarting from the saved positions."""
    positions = resume_positions(read_table(spark, base_dir, "offset_log"), topic)
    return messages_from_positions(read_table(spark, base_dir, "messages"), topic, positions)


MESSAGES_SQL = r"""
decoded AS (
    SELECT topic, "partition", "offset", timestamp, try(decode(value)) AS text,
           octet_length(value) = 0 AS empty
    FROM messages WHERE topic = 'room-heat'
),
snap_fields AS (
    SELECT topic, "partition", "offset", timestamp, text, empty,
           string_split(regexp_replace(text, '\r$', ''), '&') AS f
    FROM decoded
),
snap_typed AS (
    SELECT topic, "partition", "offset", timestamp, text, empty, len(f) AS n_fields,
           CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(f[1] AS DATE) END AS day,
           CASE WHEN regexp_full_match(f[2], '[0-9]+') AND try_cast(f[2] AS INTEGER) BETWEEN 0 AND 23
                THEN try_cast(f[2] AS INTEGER) END AS hour,
           f[3] AS game_name,
           CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN try_cast(f[4] AS INTEGER) END AS page,
           f[5] AS room_name,
           CASE WHEN regexp_full_match(f[6], '[0-9]+') THEN try_cast(f[6] AS BIGINT) END AS room_id,
           f[7] AS nick,
           CASE WHEN regexp_full_match(f[8], '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*')
                THEN try_cast(regexp_extract(f[8], '([+-]?[0-9]+)', 1) AS BIGINT) END AS room_hot
    FROM snap_fields
),
msg_classified AS (
    SELECT *, CASE WHEN text IS NULL THEN 'not_utf8' WHEN empty THEN 'empty'
                   WHEN n_fields = 8 AND day IS NOT NULL AND hour IS NOT NULL AND page IS NOT NULL
                        AND room_id IS NOT NULL AND room_hot IS NOT NULL THEN NULL
                   ELSE 'bad_line' END AS reason
    FROM snap_typed
),
msg_snapshots AS (
    SELECT topic, "partition", "offset", timestamp, day, hour, game_name, page, room_name,
           room_id, nick, room_hot
    FROM msg_classified WHERE reason IS NULL
)"""

STREAM_SNAPSHOT_INGEST_SQL = "WITH" + MESSAGES_SQL + """
SELECT topic, "partition", "offset", day, hour, game_name, page, room_name, room_id, nick, room_hot
FROM msg_snapshots"""

STREAM_ROOM_BOARD_SQL = "WITH" + MESSAGES_SQL + """,
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY room_id) AS n_messages,
           row_number() OVER (PARTITION BY room_id
                              ORDER BY day DESC, hour DESC, timestamp DESC, topic DESC,
                                       "partition" DESC, "offset" DESC) AS age
    FROM msg_snapshots
)
SELECT room_id, day, hour, game_name, room_name, nick, room_hot, n_messages FROM ranked WHERE age = 1"""

# The lines' own steps have the names of the messages' steps, so they stay in a subquery.
STREAM_HEAT_ALERTS_SQL = "WITH" + MESSAGES_SQL + """,
history AS (SELECT * FROM (WITH""" + SNAPSHOTS_SQL + """ SELECT room_id, day, room_hot FROM snapshots)),
compared AS (
    SELECT m.room_id, m.day, m.hour, m."partition", m."offset", m.room_hot,
           sum(h.room_hot) AS past_hot, count(*) AS past_n
    FROM msg_snapshots m JOIN history h ON h.room_id = m.room_id AND h.day < m.day
    GROUP BY ALL
)
SELECT room_id, day, hour, max(room_hot) AS room_hot,
       CAST(any_value(past_hot) AS DOUBLE) / any_value(past_n) AS usual_hot
FROM compared WHERE past_hot > 0 AND CAST(room_hot AS HUGEINT) * past_n > 2 * past_hot
GROUP BY room_id, day, hour"""

STREAM_MALFORMED_MESSAGE_QUARANTINE_SQL = "WITH" + MESSAGES_SQL + """
SELECT topic, "partition", "offset", timestamp, reason, text FROM msg_classified
WHERE reason IS NOT NULL"""

STREAM_HOURLY_CATEGORY_STATS_SQL = "WITH" + MESSAGES_SQL + """
SELECT day, hour, game_name, max(room_hot) AS max_hot,
       CAST(sum(room_hot) AS DOUBLE) / count(*) AS avg_hot,
       CAST(sum(room_hot) AS BIGINT) AS sum_hot, count(*) AS room_count
FROM msg_snapshots GROUP BY day, hour, game_name"""

STREAM_LATE_MESSAGE_REPORT_SQL = "WITH" + MESSAGES_SQL + """,
l AS (SELECT day, hour,
             CAST(floor(date_diff('second', CAST(day AS TIMESTAMP) + to_hours(hour), timestamp) / 60)
                  AS BIGINT) AS late
      FROM msg_snapshots)
SELECT day, hour, count(*) AS n_late, max(late) AS max_late_minutes
FROM l WHERE late >= 120 GROUP BY day, hour"""

STREAM_RETRY_DUPLICATES_SQL = """
WITH m AS (SELECT * FROM messages WHERE topic = 'room-heat'),
pairs AS (
    SELECT r.topic, r."partition", r."offset", o."offset" AS o_offset,
           date_diff('microsecond', o.timestamp, r.timestamp) AS gap
    FROM m r JOIN m o
      ON o.topic = r.topic AND o."partition" = r."partition" AND o.value = r.value
     AND o.key IS NOT DISTINCT FROM r.key AND o."offset" < r."offset"
    WHERE date_diff('microsecond', o.timestamp, r.timestamp) BETWEEN 0 AND 60000000
),
best AS (SELECT topic, "partition", "offset", arg_max(gap, o_offset) AS gap, max(o_offset) AS o
         FROM pairs GROUP BY ALL)
SELECT topic, "partition", "offset", o AS original_offset,
       CAST(floor(gap / 1000000) AS BIGINT) AS seconds_after
FROM best"""

OFFSET_LEDGER_TOTALS_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM messages WHERE topic = 'room-heat' GROUP BY ALL"""

DECODE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", timestamp, try(decode(key)) AS key_text,
       try(decode(value)) AS text
FROM messages"""

OFFSET_RECORDS_SQL = """
recs AS (
    SELECT record_id, saved_at, record,
           coalesce(try(json_type(record)) = 'OBJECT', false) AS is_obj
    FROM offset_log
),
typed AS (
    SELECT record_id, saved_at,
           CASE WHEN is_obj AND try(json_type(record, '$.topic')) = 'VARCHAR'
                THEN try(json_extract_string(record, '$.topic')) END AS topic,
           CASE WHEN is_obj AND try(json_type(record, '$.partition')) IN ('UBIGINT', 'BIGINT')
                THEN try_cast(try(json_extract_string(record, '$.partition')) AS INTEGER) END AS "partition",
           CASE WHEN is_obj AND try(json_type(record, '$.fromOffset')) IN ('UBIGINT', 'BIGINT')
                THEN try_cast(try(json_extract_string(record, '$.fromOffset')) AS BIGINT) END AS from_offset,
           CASE WHEN is_obj AND try(json_type(record, '$.untilOffset')) IN ('UBIGINT', 'BIGINT')
                THEN try_cast(try(json_extract_string(record, '$.untilOffset')) AS BIGINT) END AS until_offset
    FROM recs
),
valid AS (
    SELECT * FROM typed
    WHERE topic IS NOT NULL AND "partition" IS NOT NULL AND from_offset IS NOT NULL
      AND until_offset IS NOT NULL AND from_offset <= until_offset
)"""

PARSE_OFFSET_LOG_SQL = "WITH" + OFFSET_RECORDS_SQL + """
SELECT topic, "partition", arg_max(until_offset, (saved_at, until_offset)) AS resume_offset,
       max(saved_at) AS last_saved_at, count(*) AS n_records
FROM valid GROUP BY topic, "partition\""""

OFFSET_LOG_COVERAGE_CHECK_SQL = "WITH" + OFFSET_RECORDS_SQL + """,
r AS (SELECT DISTINCT topic, "partition", from_offset, until_offset FROM valid),
p AS (SELECT topic, "partition",
             lag(until_offset) OVER (PARTITION BY topic, "partition"
                                     ORDER BY from_offset, until_offset) AS prev_until,
             from_offset AS next_from
      FROM r)
SELECT topic, "partition", prev_until, next_from,
       CASE WHEN next_from > prev_until THEN 'gap' ELSE 'overlap' END AS kind
FROM p WHERE prev_until IS NOT NULL AND prev_until <> next_from"""

RESUME_STREAM_FROM_OFFSETS_SQL = "WITH" + OFFSET_RECORDS_SQL + """,
latest AS (SELECT "partition", arg_max(until_offset, (saved_at, until_offset)) AS resume
           FROM valid GROUP BY "partition")
SELECT m.topic, m."partition", m."offset", m.timestamp, m.value
FROM messages m LEFT JOIN latest l USING ("partition")
WHERE m.topic = 'room-heat' AND (l.resume IS NULL OR m."offset" >= l.resume)"""

