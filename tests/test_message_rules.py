"""Hand-built messages and saved positions for the stream's decoding and checks."""

import datetime as dt

from roomheat.operators import messages as M
from roomheat.operators import offsets as O

T0 = dt.datetime(2020, 1, 1, 10, 0, 0)
SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
          "timestamp timestamp_ntz, timestamp_type int")


def _messages(spark, rows):
    return spark.createDataFrame([(k, v, "room-heat", p, o, T0 + dt.timedelta(seconds=s), 0)
                                  for k, v, p, o, s in rows], SCHEMA)


def test_decoding_and_reasons(spark):
    # Message payloads made up for the test, including invalid UTF-8 on purpose.
    line = "2020-01-01&09&A&1&t&101&n&500".encode()
    rows = [(b"101", line, 0, 1, 0), (None, b"\xff\xfe", 0, 2, 0), (b"\xc0", b"", 0, 3, 0),
            (b"k", b"1577872800.5", 0, 4, 0), (b"k", "中&".encode(), 0, 5, 0),
            (b"102", "2020-01-01&07&A&1&t&102&n&9".encode(), 0, 6, 0)]
    df = _messages(spark, rows)
    decoded = {r.offset: (r.key_text, r.text) for r in M.decode_messages(df).collect()}
    assert decoded == {1: ("101", line.decode()), 2: (None, None), 3: (None, ""),
                       4: ("k", "1577872800.5"), 5: ("k", "中&"),
                       6: ("102", "2020-01-01&07&A&1&t&102&n&9")}
    reasons = {r.offset: r.reason for r in M.classify_messages(df).collect()}
    assert reasons == {1: None, 2: "not_utf8", 3: "empty", 4: "bad_line", 5: "bad_line",
                       6: None}
    # hour 09 arrives 60 minutes in (not late), hour 07 arrives 180 minutes in
    late = M.late_message_report(M.accepted_snapshots(M.classify_messages(df))).collect()
    assert [(r.hour, r.n_late, r.max_late_minutes) for r in late] == [(7, 1, 180)]


def test_retry_rules(spark):
    # Producer retries made up for the test.
    rows = [(b"a", b"x", 0, 10, 0),     # original
            (b"a", b"x", 0, 11, 0),     # equal timestamp counts: retry of 10
            (b"a", b"x", 0, 12, 60),    # 60 s after 11: retry of 11
            (b"a", b"x", 0, 13, 121),   # 61 s after 12: not a retry
            (None, b"x", 0, 14, 1),     # null key differs from b"a"
            (None, b"x", 0, 15, 2),     # null keys are equal: retry of 14
            (b"a", b"x", 1, 16, 0),     # other partition
            (b"a", b"x", 0, 17, 100),   # 13 lies after it in time: retry of 12, 40 s later
            ]
    got = {r.offset: (r.original_offset, r.seconds_after)
           for r in M.retry_duplicates(_messages(spark, rows)).collect()}
    assert got == {11: (10, 0), 12: (11, 60), 15: (14, 1), 17: (12, 40)}


def test_offset_log_rules(spark):
    # Saved positions made up for the test, with a truncated and a mistyped record.
    recs = [
        (1, T0, '{"topic": "t", "partition": 0, "fromOffset": 0, "untilOffset": 5}'),
        (2, T0 + dt.timedelta(hours=1), '{"topic": "t", "partition": 0, "fromOffset": 7, '
                                        '"untilOffset": 9}'),
        (3, T0 + dt.timedelta(hours=1), '{"topic": "t", "partition": 0, "fromOffset": 4, '
                                        '"untilOffset": 8}'),
        (4, T0 + dt.timedelta(hours=2), '{"topic": "t", "partition": 0, "fromOff'),
        (5, T0 + dt.timedelta(hours=3), '{"topic": "t", "partition": "0", "fromOffset": 9, '
                                        '"untilOffset": 12}'),
        (6, T0, '{"topic": "t", "partition": 1, "fromOffset": 3, "untilOffset": 2}'),
    ]
    log = spark.createDataFrame(recs, "record_id bigint, saved_at timestamp_ntz, record string")
    parsed = [tuple(r) for r in O.parse_offset_log(log).collect()]
    assert parsed == [("t", 0, 9, T0 + dt.timedelta(hours=1), 3)]
    assert sorted(r.record_id for r in O.invalid_offset_records(log).collect()) == [4, 5, 6]
    gaps = sorted((r.prev_until, r.next_from, r.kind)
                  for r in O.offset_log_coverage_check(log).collect())
    assert gaps == [(5, 4, "overlap"), (8, 7, "overlap")]
