"""The cleaned line history: recovered titles, one spelling a category, reruns."""

from collections import Counter

import pytest

from roomheat.operators.corpus import title_word_lift
from roomheat.plans import history
from tests.oracle import assert_matches

# Lines made up for the test.
LINES = [
    "2020-01-05&07& Chess&1&a & b&&c&11&nick&500",     # title with separators
    "2020-01-05&07&Chess&2&a & b&&c&11&nick&500\r",    # the same sighting on another page
    "2020-01-05&07&CHESS&1&t&12&nick&7",
    "2020-01-06&08&go&1&t&13&nick&7",
    "2020-01-06&08&Go　&1&t&13&nick&7",            # as common as "go", and before it
    "2020-01-06&08&None&1&t&14&nick&-3",
    "2020-01-06&08& &1&t&14&nick&-3",                  # no name either: the same sighting
]
ASIDE = {
    "2020-01-06&08&go&1&t&13&nick&0": "no_heat",
    "2020-01-06&08&go&t&13&nick&9": "wrong_field_count",
    "2020-01-06&08&go&x&1&t&13&nick&9": "bad_page",
    "": "wrong_field_count",
}


def _store(spark, folder, lines):
    df = spark.createDataFrame([("f/2020-01-05/07.txt", v) for v in lines],
                               "file_path string, value string")
    df.write.parquet("%s/snapshot_lines.parquet" % folder)
    return str(folder)


def _rows(df):
    return sorted(((r.day.day, r.game_name, r.room_name, r.room_id, r.n_lines)
                   for r in df.collect()), key=str)


def test_history_is_clean_and_replaced_by_reruns(spark, tmp_path):
    out = str(tmp_path / "history")
    first = _store(spark, tmp_path / "first", [*LINES, *ASIDE])
    want = sorted([(5, "Chess", "a & b&&c", 11, 2), (5, "Chess", "t", 12, 1), (6, "Go", "t", 13, 2),
                   (6, None, "t", 14, 2)], key=str)
    for _ in range(2):
        assert _rows(history.clean_snapshot_history(spark, first, out)) == want
        aside = history.lines_set_aside(spark, out).collect()
        assert {r.value: r.reason for r in aside} == ASIDE and len(aside) == len(ASIDE)
    fewer = _store(spark, tmp_path / "fewer", LINES[2:3])
    assert _rows(history.clean_snapshot_history(spark, fewer, out)) == [(5, "CHESS", "t", 12, 1)]
    assert history.lines_set_aside(spark, out).count() == 0


def test_no_usable_line_gives_an_empty_history(spark, tmp_path):
    bad = _store(spark, tmp_path / "bad", list(ASIDE))
    df = history.clean_snapshot_history(spark, bad, str(tmp_path / "history"))
    assert df.count() == 0 and "n_lines" in df.columns


def test_every_line_is_accepted_or_set_aside(spark, sf001, tmp_path):
    out = str(tmp_path / "history")
    clean = history.clean_snapshot_history(spark, sf001, out)
    assert assert_matches(clean, sf001, history.CLEAN_SNAPSHOT_HISTORY_SQL) > 0
    accepted = sum(r.n_lines for r in clean.collect())
    lines = spark.read.parquet(sf001 + "/snapshot_lines.parquet").count()
    assert accepted + history.lines_set_aside(spark, out).count() == lines


@pytest.mark.parametrize("scale", [1, 1000])
def test_word_lift_compares_rooms_with_themselves(spark, scale):
    # Room 1 is three times as hot with "hot"; room 2 never goes without it. Made up for the test.
    rows = [(1, "hot hot!", 600), (1, "hot", 300), (1, "calm", 150), (1, "calm", 0),
            (2, "hot", 9_000), (3, "calm", 10), (3, "", 40)]
    df = spark.createDataFrame([(room, title, hot * (scale if room == 1 else 1))
                                for room, title, hot in rows],
                               "room_id long, room_name string, room_hot long")
    got = Counter({r.term: (r.n_rooms, round(r.lift, 9)) for r in title_word_lift(df).collect()})
    assert got == {"hot": (1, 3.0), "calm": (2, round((1 / 3 + 1 / 4) / 2, 9))}
