import pytest

from roomheat.plans import listing_jobs as J
from tests.oracle import assert_matches

CASES = ["flatten_listings", "stamp_snapshots", "drop_zero_heat", "ingest_listing_responses",
         "reload_round_overwrite", "listing_fetch_health", "retried_fetch_report"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf01, name):
    df = getattr(J, name)(spark, sf01)
    n = assert_matches(df, sf01, getattr(J, name.upper() + "_SQL"))
    assert n > 0


def test_reload_replaces_chosen_rounds_only(spark, tmp_path):
    import datetime as dt
    import json

    from roomheat.operators import listings as G

    def response(rid, hour, heat):
        # Listing responses made up for the test.
        body = json.dumps({"data": {"datas": [{"totalCount": heat, "nick": "n", "gameFullName": "A",
                                               "roomName": "t", "profileRoom": rid}]}})
        return (rid, "https://x/?gameId=1&page=1", 200, dt.datetime(2020, 1, 1, hour, 5), body)

    schema = "response_id bigint, url string, status int, fetched_at timestamp_ntz, body string"
    before = spark.createDataFrame([response(1, 7, 10), response(2, 8, 20), response(3, 9, 30)],
                                   schema)
    path = str(tmp_path / "rounds")
    J.store_rounds(before, path)
    # round 7 now has new heat, round 8 lost its rows, round 9 is not reloaded
    now = spark.createDataFrame([response(1, 7, 11), response(3, 9, 31)], schema)
    rounds = [("2020-01-01", 7), ("2020-01-01", 8)]
    after = sorted((r.hour, r.room_hot) for r in J.reload_rounds(now, path, rounds).collect())
    assert after == [(7, 11), (9, 30)]
    again = sorted((r.hour, r.room_hot) for r in J.reload_rounds(now, path, rounds).collect())
    assert again == after
