"""Property: exporting snapshot rows to lines and parsing them back is lossless."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roomheat.operators import snapshots as S

# Text fields made up for the test: any text without '&' and without a line break.
TEXT = st.text(alphabet=st.characters(blacklist_characters="&\r\n", blacklist_categories=("Cs",)),
               max_size=12)
ROW = st.tuples(
    st.dates(min_value=dt.date(2019, 12, 19), max_value=dt.date(2020, 4, 7)),
    st.integers(0, 23), TEXT, st.integers(0, 10_000), TEXT,
    st.integers(0, 2 ** 62), TEXT, st.integers(-2 ** 62, 2 ** 62))

SCHEMA = ("day date, hour int, game_name string, page int, room_name string, room_id bigint, "
          "nick string, room_hot bigint")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=30))
def test_export_then_parse_returns_the_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    back = S.parse_snapshot_lines(S.export_snapshot_lines(df).select("value"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
