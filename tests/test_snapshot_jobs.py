import pytest
from roomheat.plans import snapshot_jobs as J
from tests.oracle import assert_matches

CASES = [(J, n) for n in ["parse_snapshot_lines", "load_snapshot_lines", "stamp_from_path",
                          "late_line_report", "export_snapshot_lines", "compact_daily_files",
                          "duplicate_sightings_report", "category_name_variants",
                          "missing_crawl_rounds"]]


@pytest.mark.parametrize("mod,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf01, mod, name):
    df = getattr(mod, name)(spark, sf01)
    n = assert_matches(df, sf01, getattr(mod, name.upper() + "_SQL"))
    assert n > 0
