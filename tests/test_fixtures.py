"""Small hand-built inputs that pin down thresholds, rounding and edge cases."""

import datetime as dt
import json
from roomheat.operators import hourly as H
from roomheat.operators import listings as G
from roomheat.operators import snapshots as S

D1, D2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)


def _hourly(spark):
    rows = [(D1, 10, "A", 9000, 100.0, 30000, 300), (D1, 11, "A", 7000, 201.0, 120600, 600),
            (D1, 12, "A", 99999, 1000.0, 250000, 250), (D1, 10, "B", 500, 50.0, 12550, 251),
            (D2, 10, "A", 300, 80.0, 800, 10)]
    return spark.createDataFrame(rows, "day date, hour int, game_name string, max_hot bigint, "
                                       "avg_hot double, sum_hot bigint, room_count bigint")


def test_daily_summary_threshold_and_rounding(spark):
    got = [tuple(r) for r in H.category_day_summary(_hourly(spark), "2020-01-01").collect()]
    # 250 is excluded, 150.5 rounds half to even, the mean is unweighted
    assert got == [("A", 9000, 150.0, 150600, 900), ("B", 500, 50.0, 12550, 251)]
    weighted = H.category_day_summary(_hourly(spark), "2020-01-01", weighted=True).first()
    assert weighted.avg_hot == 167.0


def test_trend_has_no_count_filter(spark):
    got = [tuple(r) for r in
           H.category_daily_trend(_hourly(spark), "A", "2020-01-01", "2020-01-02").collect()]
    assert got == [(D1, 99999, 434.0, 400600, 1150), (D2, 300, 80.0, 800, 10)]


def test_heat_matrix_missing_cell_is_null(spark):
    m = H.category_heat_matrix(_hourly(spark), ["A", "B", "A"], "2020-01-01", "2020-01-02")
    got = {r.game_name: (r["2020-01-01"], r["2020-01-02"]) for r in m.collect()}
    assert got == {"A": (400600, 800), "B": (12550, None)}


def test_share_covers_rows_shown(spark):
    report = H.category_day_summary(_hourly(spark), "2020-01-01")
    got = {r.game_name: round(r.pct, 2) for r in H.share_of_total(report).collect()}
    assert got == {"A": 92.31, "B": 7.69}


def test_rank_hour_ascending(spark):
    got = [r.game_name for r in H.rank_hour_categories(_hourly(spark), "2020-01-01", 10, k=3)
           .collect()]
    assert got == ["B", "A"]


def _predictions(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (0, 1), (1, 1), (1, 5), (3, 2), (5, 5), (5, 0)]
    return spark.createDataFrame([("r", 1, D1, 0, a, b) for a, b in pairs],
                                 "run string, room_id bigint, day date, hour int, "
                                 "label int, prediction int")


# Crawler lines made up for the test, including deliberately malformed ones.
LINES = [
    "2020-01-01&07&A&1&今晚上分&101&n1&150000",
    "2020-01-01&07&A&2&今晚上分&101&n1&150000",
    "2020-01-01&07&A&2&今晚上分&101&n1&150500",
    '2020-01-01&10&A&1&say "hi&101&n1&90000',
    "2020-01-01&07&A&2&Q&A&103&n3&900",
    "2020-01-01&24&A&1&t&104&n&1",
    "2020-02-30&07&A&1&t&104&n&1",
    "2020-01-01&07&A&1&t&vanity&n&1",
    "2020-01-01&07&A&1&t&105&n&1.2万",
    "2020-01-01&07&None&1&None&106& n &None",
    "2020-01-01&07& B&1&t&107&n& -5 \r",
    "",
]


def test_parse_keeps_only_well_formed_lines(spark):
    df = spark.createDataFrame([(v,) for v in LINES], "value string")
    rows = S.parse_snapshot_lines(df).collect()
    assert [r.room_id for r in rows] == [101, 101, 101, 101, 107]
    assert rows[-1].game_name == " B" and rows[-1].room_hot == -5
    assert S.parse_snapshot_lines(df, n_fields=7).count() == 0
    reasons = [r.reason for r in S.classify_snapshot_lines(df).collect()]
    assert reasons[4:] == ["wrong_field_count", "bad_hour", "bad_day", "bad_room_id", "bad_heat",
                           "bad_heat", None, "wrong_field_count"]


def test_export_round_trip(spark):
    df = S.parse_snapshot_lines(spark.createDataFrame([(v,) for v in LINES], "value string"))
    back = S.parse_snapshot_lines(S.export_snapshot_lines(df).select("value"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_flatten_listing_fixture(spark):
    # A listing response made up for the test; the third body copy is cut short on purpose.
    body = json.dumps({"data": {"datas": [
        {"totalCount": "150000", "nick": "n1", "gameFullName": "A", "roomName": "今晚上分",
         "profileRoom": "101"},
        {"totalCount": 0, "nick": "n2", "gameFullName": "A", "roomName": "idle", "profileRoom": 102},
        {"totalCount": 900, "nick": None, "gameFullName": "A", "roomName": "Q&A",
         "profileRoom": "vanity"}]}}, ensure_ascii=False)
    url = "https://live.example/list?gameId=1&page=2"
    at = dt.datetime(2020, 1, 1, 7, 59)
    responses = spark.createDataFrame(
        [(1, url, 200, at, body), (2, url, 500, at, body), (3, url, 200, at, body[:40]),
         (4, url, 200, at, '{"data": {"datas": []}}')],
        "response_id bigint, url string, status int, fetched_at timestamp_ntz, body string")
    flat = G.flatten_listings(responses).orderBy("elem").collect()
    assert [(r.room_id, r.room_hot, r.nick) for r in flat] == [
        (101, 150000, "n1"), (102, 0, "n2"), (None, 900, None)]
    snaps = G.listing_snapshots(responses).collect()
    assert [(r.day, r.hour, r.page, r.room_hot) for r in snaps] == [
        (D1, 7, 2, 150000), (D1, 7, 2, 900)]
    health = G.listing_fetch_health(responses).first()
    assert (health.gid, health.n_fetches, health.n_ok, health.n_error, health.n_bad_body,
            health.n_empty, health.n_rooms) == (1, 4, 3, 1, 1, 1, 3)
