import pytest

from roomheat.plans import uploads as J
from tests.oracle import assert_matches

CASES = ["parse_upload_lines", "filter_min_heat", "hot_category_summary",
         "upload_file_validation"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf01, name):
    df = getattr(J, name)(spark, sf01)
    n = assert_matches(df, sf01, getattr(J, name.upper() + "_SQL"))
    assert n > 0 or name == "hot_category_summary"


def test_summary_rules(spark):
    from roomheat.operators import uploads as U
    # Uploaded lines made up for the test, with a bad heat and an eight-field line.
    rows = [(1, i + 1, v) for i, v in enumerate([
        "2020-01-01&07&A&t&1&n&100000", "2020-01-01&07&A&t&2&n&100001",
        "2020-01-01&07&A&t&3&n&200000", "2020-01-01&07&B&t&4&n&300000",
        "2020-01-01&07&B&t&5&n&500000", "2020-01-01&07&C&t&6&n&900000",
        "2020-01-01&07&C&t&7&n&oops", "2020-01-01&07&C&1&t&7&n&900000",
        "2020-01-01&07&C&t&7&n& +900000\r"])]
    df = spark.createDataFrame(rows, "upload_id bigint, line_no int, value string")
    out = U.hot_category_summary(U.parse_upload_lines(df), min_rows=2)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, "A", 2, 300001, 150000.5), (1, "B", 2, 800000, 400000.0),
                   (1, "C", 2, 1800000, 900000.0)]
    v = U.upload_file_validation(df).collect()[0]
    assert (v.n_lines, v.n_accepted, v.n_wrong_fields, v.n_bad_heat) == (9, 7, 1, 1)
