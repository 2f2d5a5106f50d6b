"""The command-line launcher on landed files that arrive between its runs. Payments are made up for the test."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from streamtally import __main__ as launcher
from streamtally.sources.envelopes import ENVELOPE_SCHEMA
from streamtally.streaming import jobs

LONG_AGO = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _land(folder: str, name: str, messages: list[tuple[int, int]]) -> None:
    """A file of payments with these (partition, offset), all with an old record time."""
    rows = [
        {
            "key": None,
            "value": b'{"merchant_id":"m%d","amount":%d}' % (partition, offset),
            "topic": "payments-card",
            "partition": partition,
            "offset": offset,
            "timestamp": LONG_AGO,
            "timestampType": 0,
        }
        for partition, offset in messages
    ]
    types = [pa.binary(), pa.binary(), pa.string(), pa.int32(), pa.int64(), pa.timestamp("us", "UTC"), pa.int32()]
    schema = pa.schema(list(zip(ENVELOPE_SCHEMA.fieldNames(), types, strict=True)))
    pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(folder, name))


@pytest.fixture
def launch(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(launcher, "configured_session", lambda name: spark)
    landing = tmp_path / "landing"
    landing.mkdir()

    def run(job: str, *options: str) -> jobs.JobFolder:
        launcher.main([job, "--files", str(landing), "--out", str(tmp_path / job), "--once", *options])
        return jobs.JobFolder(str(tmp_path / job))

    return str(landing), run


def test_tail_from_now_on_gets_exactly_the_later_messages(spark, launch):
    landing, run = launch
    _land(landing, "a.parquet", [(0, 1), (0, 2), (1, 7)])
    folder = run("payments-archive")
    archive = jobs.archived(folder.results(spark), "rows", jobs.PAYMENTS_TEXT)
    assert archive.count() == 0
    _land(landing, "b.parquet", [(0, 3), (1, 9), (2, 0)])
    run("payments-archive")
    _land(landing, "c.parquet", [(0, 4)])
    run("payments-archive", "--max-files-per-trigger", "1")
    archive = jobs.archived(folder.results(spark), "rows", jobs.PAYMENTS_TEXT)
    got = sorted((r.partition, r.offset, r.merchant_id, r.amount) for r in archive.collect())
    assert got == [(0, 3, "m0", "3"), (0, 4, "m0", "4"), (1, 9, "m1", "9"), (2, 0, "m2", "0")]


def test_given_start_reads_what_came_since(spark, launch):
    landing, run = launch
    _land(landing, "a.parquet", [(0, 1), (0, 2)])
    folder = run("sliding-totals", "--start", "2025-03-01T00:00:00Z")
    totals = jobs.window_totals(folder.results(spark)).collect()
    assert [r.total_amount for r in totals] == [3, 3]
