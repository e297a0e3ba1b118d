"""Jobs on the message stream give the same rows for one file and for a folder of files."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roomheat.plans import history
from roomheat.plans import stream_jobs as J

JOBS = [
    history.merge_snapshot_feeds,
    J.offset_ledger,
    J.stream_heat_alerts,
    J.stream_hourly_category_stats,
    J.stream_late_message_report,
    J.stream_malformed_message_quarantine,
    J.stream_retry_duplicates,
    J.stream_snapshot_ingest,
    J.stream_room_board,
    J.stream_tier_scoring,
]


def _write(rows, schema, folder, name, n_files):
    """Stores ``rows`` as the table ``name``: one file, or a folder of ``n_files``."""
    table = pa.Table.from_pylist(rows, pa.schema(schema))
    path = folder / (name + ".parquet")
    if n_files == 1:
        return pq.write_table(table, path)
    path.mkdir()
    for i in range(n_files):
        pq.write_table(table.slice(i * len(rows) // n_files, len(rows) // n_files),
                       path / ("part-%d.parquet" % i))


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    """The same tables twice, with messages in one file and in three; all are made up."""
    at = dt.datetime(2020, 3, 2, 10, 5)
    line = "2020-03-02&10&game%d&1&room&%d&nick&%d"
    values = [(line % (i % 2, 100 + i, 5000 * i)).encode() for i in range(1, 10)]
    values += [values[8], b"\xff", b"no line"]
    messages = [{"key": b"k", "value": v, "topic": J.TOPIC, "partition": i % 2 if i < 8 else 0,
                 "offset": i, "timestamp": at + dt.timedelta(hours=3 * (i < 3), seconds=i),
                 "timestamp_type": 0} for i, v in enumerate(values)]
    lines = [{"file_path": "2020-03-01/10.txt",
              "value": "2020-03-01&10&game%d&1&room&%d&nick&%d" % (i % 2, 100 + i, 1000 + 9000 * (i % 2))}
             for i in range(1, 10)]
    responses = [{"response_id": 1, "fetched_at": at, "url": "none", "status": 404, "body": None}]
    made = []
    for n_files in (1, 3):
        folder = tmp_path_factory.mktemp("tables")
        _write(messages, [("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                          ("partition", pa.int32()), ("offset", pa.int64()),
                          ("timestamp", pa.timestamp("us")), ("timestamp_type", pa.int32())],
               folder, "messages", n_files)
        _write(lines, [("file_path", pa.string()), ("value", pa.string())], folder,
               "snapshot_lines", 1)
        _write(responses, [("response_id", pa.int64()), ("fetched_at", pa.timestamp("us")),
                           ("url", pa.string()), ("status", pa.int32()), ("body", pa.string())],
               folder, "listing_responses", 1)
        made.append(str(folder))
    return made


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_one_file_or_a_folder(spark, folders, job):
    one, several = (sorted(map(repr, job(spark, folder).collect())) for folder in folders)
    assert one and one == several
