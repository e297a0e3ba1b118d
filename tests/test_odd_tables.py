"""Every job that has SQL, run over the small tables with nulls and repeated keys."""

import inspect
import os

import pytest

from roomheat.plans import ( listing_jobs, model_jobs,
                            stream_jobs)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


NO_SQL = [
    (listing_jobs, "extract_category_ids", ["fetch_id", "pos", "gid"]),
    (listing_jobs, "expand_listing_pages", ["fetch_id", "pos", "gid", "page", "url"]),
    (listing_jobs, "category_directory_changes",
     ["gid", "first_day", "last_day", "n_days", "n_fetches"]),
    (model_jobs, "kmeans_heat_tiers", ["room_id", "day", "hour", "room_hot", "x", "label"]),
    (stream_jobs, "offset_ledger",
     ["batch_id", "topic", "partition", "from_offset", "until_offset"]),
]


@pytest.mark.parametrize("mod,name,columns", NO_SQL, ids=[j[1] for j in NO_SQL])
def test_odd_tables_run_jobs_without_sql(spark, odd, mod, name, columns):
    df = getattr(mod, name)(spark, odd)
    assert df.columns == columns
    assert df.count() > 0
