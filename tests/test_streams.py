"""Streaming jobs: final stored results against plain Python, and crash/restart safety."""

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from tests import brute
from streamtally.plans import payments as payment_plans
from streamtally.plans import streams
from streamtally.plans.tables import error_log, offset_commits
from streamtally.sources.envelopes import read_envelopes, stream_envelopes
from streamtally.sources.positions import offset_bounds, tail_from
from streamtally.streaming import jobs
from streamtally.streaming.results import StoreBatch
from streamtally.operators import logs as log_ops

EPOCH = dt.datetime(1970, 1, 1)


def _expected_running_counts(data_dir, level=None):
    pos = brute.stored_positions(data_dir, brute.LOG_TOPIC)
    src = brute.rows(data_dir, "log_messages")
    fresh = brute.unique_by_id(
        [r for r in src if r["topic"] == brute.LOG_TOPIC and r["offset"] >= pos.get((r["topic"], r["partition"]), -1)]
    )
    want = Counter({r["log_time"]: r["log_count"] for r in brute.rows(data_dir, "error_log")})
    for r in fresh:
        p = brute.parse_log(r["value"])
        if p and (level is None or p[1] == level):
            want[brute.minute(p[0])] += 1
    return dict(want)


def test_running_log_counts_job(spark, data_dir):
    got = {r.log_time: r.log_count for r in streams.running_log_counts_job(spark, data_dir).collect()}
    assert got == _expected_running_counts(data_dir)


def test_running_error_counts_job(spark, sf001):
    got = {r.log_time: r.log_count for r in streams.running_error_counts_job(spark, sf001).collect()}
    assert got == _expected_running_counts(sf001, "ERROR")


def test_merge_minute_counts(spark, data_dir):
    want = Counter({r["log_time"]: r["log_count"] for r in brute.rows(data_dir, "error_log")})
    for r in brute.rows(data_dir, "log_messages"):
        p = brute.parse_log(r["value"])
        if p:
            want[brute.minute(p[0])] += 1
    got = {r.log_time: r.log_count for r in streams.merge_minute_counts(spark, data_dir).collect()}
    assert got == dict(want)


def test_commit_offsets(spark, data_dir):
    want = brute.stored_positions(data_dir)
    pos = brute.stored_positions(data_dir, brute.LOG_TOPIC)
    for r in brute.rows(data_dir, "log_messages"):
        k = (r["topic"], r["partition"])
        if r["offset"] >= pos.get(k, -1):
            want[k] = max(want.get(k, -1) if k not in pos else pos[k], r["offset"] + 1, want.get(k, -1))
    got = {(r.topic, r.partition): r.offset for r in streams.commit_offsets(spark, data_dir).collect()}
    assert got == want


def test_sliding_job_tails_and_counts_each_message_once(spark, data_dir):
    want = defaultdict(lambda: None)
    for r in brute.unique_by_id(brute.tail_rows(data_dir)):
        m, a, _ = brute.payment_typed(r["value"])
        s = (brute.utc(r["timestamp"]) - EPOCH) // dt.timedelta(seconds=1)
        first = (s - 120) // 300 * 300 + 120
        for start in (first, first - 300):
            k = (m, EPOCH + dt.timedelta(seconds=start))
            want[k] = (want[k] or 0) + a if a is not None else want[k]
    got = {(r.merchant_id, r.window_start): r.total_amount for r in streams.sliding_merchant_totals_job(spark, data_dir).collect()}
    assert got == dict(want)


def test_payments_archive_job(spark, data_dir):
    want = Counter()
    for r in brute.unique_by_id(brute.tail_rows(data_dir)):
        want[(r["topic"], r["partition"], r["offset"])] += 1
    got = Counter(tuple(r[:3]) for r in streams.payments_archive_job(spark, data_dir).collect())
    assert got == want
    assert spark.sql("SELECT count(*) FROM payments_archive").first()[0] == sum(want.values())


def test_log_table_archive_job(spark, data_dir):
    want = Counter()
    for r in brute.unique_by_id(brute.rows(data_dir, "log_messages")):
        p = brute.parse_log(r["value"])
        if p:
            want[(r["topic"], r["partition"], r["offset"], *p)] += 1
    got = Counter(tuple(r) for r in streams.log_table_archive_job(spark, data_dir).collect())
    assert got == want


def test_payment_load_job(spark, data_dir):
    want, open_ids = Counter(), set()
    for r in brute.unique_by_id(brute.rows(data_dir, "payment_messages")):
        e = brute.payment_elements(r["value"])
        if e == "open":
            open_ids.add((r["topic"], r["partition"], r["offset"]))
            continue
        for el in e:
            want[(r["topic"], r["partition"], r["offset"], *el)] += 1
    got = Counter(tuple(r) for r in streams.payment_load_job(spark, data_dir).collect() if tuple(r[:3]) not in open_ids)
    assert got == want


def _as_dict(df, key, value):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def _same_totals(a: dict, b: dict) -> bool:
    """Equal keys, equal nulls, doubles equal up to summation order."""
    import math

    if a.keys() != b.keys():
        return False
    for k, x in a.items():
        y = b[k]
        if (x is None) != (y is None):
            return False
        if x is not None and not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
            return False
    return True


def test_stream_forms_equal_batch_forms(spark, sf001):
    key = ("merchant_id", "window_start")
    assert _same_totals(
        _as_dict(streams.trailing_merchant_totals_job(spark, sf001), key, "total_amount"),
        _as_dict(payment_plans.merchant_trailing_totals(spark, sf001), key, "total_amount"),
    )
    assert _same_totals(
        _as_dict(streams.stream_merchant_totals(spark, sf001), ("merchant_id",), "total_amount"),
        _as_dict(payment_plans.merchant_totals(spark, sf001), ("merchant_id",), "total_amount"),
    )
    from streamtally.plans import logs as log_plans

    assert _as_dict(streams.stream_lines_per_minute(spark, sf001), ("log_time",), "log_count") == _as_dict(
        log_plans.lines_per_minute(spark, sf001), ("log_time",), "log_count"
    )
    replayed = Counter(tuple(r) for r in streams.replay_payment_topics(spark, sf001).collect())
    assert replayed == Counter(tuple(r) for r in payment_plans.replay_payment_topics_batch(spark, sf001).collect())


def test_tail_payment_topic(spark, data_dir):
    want = Counter((r["topic"], r["partition"], r["offset"]) for r in brute.tail_rows(data_dir))
    got = Counter((r.topic, r.partition, r.offset) for r in streams.tail_payment_topic(spark, data_dir).collect())
    assert got == want


def test_live_totals_hold_a_batch_in_all_windows_of_its_arrival(spark, sf001):
    windows = defaultdict(list)
    for r in streams.live_trailing_merchant_totals(spark, sf001).collect():
        windows[(r.merchant_id,)].append(r.total_amount)
    totals = _as_dict(payment_plans.merchant_totals(spark, sf001), ("merchant_id",), "total_amount")
    assert all(len(w) == 15 for w in windows.values())
    assert _same_totals({k: w[0] for k, w in windows.items()}, totals)


def test_watermarked_totals_are_those_of_closed_windows(spark, sf001):
    last = max(brute.utc(r["timestamp"]) for r in brute.rows(sf001, "payment_messages"))
    closed = {tuple(r) for r in payment_plans.merchant_sliding_totals(spark, sf001).collect() if brute.utc(r.window_end) <= last - dt.timedelta(minutes=10)}
    assert {tuple(r) for r in streams.merchant_sliding_totals_watermarked(spark, sf001).collect()} == closed


def test_stream_offset_ranges_and_timed_text(spark, data_dir):
    offsets = defaultdict(list)
    for r in brute.rows(data_dir, "log_messages"):
        offsets[r["topic"], r["partition"]].append(r["offset"])
    got = {tuple(r) for r in streams.stream_offset_ranges(spark, data_dir).collect()}
    assert got == {(*k, min(o), max(o) + 1, 0) for k, o in offsets.items()}
    want = Counter((r["topic"], r["partition"], r["offset"], brute.text(r["value"]), brute.utc(r["timestamp"])) for r in brute.rows(data_dir, "payment_messages"))
    assert Counter((*r[:4], brute.utc(r[4])) for r in payment_plans.timed_message_text(spark, data_dir).collect()) == want


# -- crash and restart ------------------------------------------------------------------------
def _land_in_pieces(data_dir: str, pieces: int) -> str:
    """Split the log table into files in offset order per partition, as a consumer reads them."""
    table = pq.read_table(f"{data_dir}/log_messages.parquet")
    rows = sorted(table.to_pylist(), key=lambda r: (r["partition"], r["offset"]))
    by_part = defaultdict(list)
    for r in rows:
        by_part[r["partition"]].append(r)
    files = [[] for _ in range(pieces)]
    for part_rows in by_part.values():
        n = len(part_rows)
        for i, r in enumerate(part_rows):
            files[i * pieces // n].append(r)
    landing = tempfile.mkdtemp(prefix="landing-")
    for i, f in enumerate(files):
        pq.write_table(pa.Table.from_pylist(f, schema=table.schema), os.path.join(landing, f"part-{i:03d}.parquet"))
    return landing


def _run_counts(spark, landing, root, data_dir, files_per_batch):
    folder = jobs.JobFolder(root)
    results = folder.results(spark)
    jobs.seed_minute_counts(results, error_log(spark, data_dir), offset_commits(spark, data_dir))
    starts = jobs.log_starts(results, lambda: offset_bounds(read_envelopes(spark, landing)), folder)
    stream = tail_from(stream_envelopes(spark, landing, max_files_per_trigger=files_per_batch), starts)
    jobs.running_log_counts(stream, folder).awaitTermination()
    return {r.log_time: r.log_count for r in jobs.minute_counts(results).collect()}


def test_any_batching_gives_the_same_counts(spark, sf001):
    landing = _land_in_pieces(sf001, 4)
    want = _expected_running_counts(sf001)
    base = tempfile.mkdtemp(prefix="job-")
    assert _run_counts(spark, landing, f"{base}/one", sf001, 1) == want
    assert _run_counts(spark, landing, f"{base}/two", sf001, 3) == want


def test_failures_and_restarts_change_no_count(spark, sf001):
    landing = _land_in_pieces(sf001, 4)
    want = _expected_running_counts(sf001)
    root = tempfile.mkdtemp(prefix="job-") + "/run"
    folder = jobs.JobFolder(root)
    results = folder.results(spark)
    jobs.seed_minute_counts(results, error_log(spark, sf001), offset_commits(spark, sf001))
    seeded = {(r.topic, r.partition): r.offset for r in results.positions().collect()}
    first = spark.read.parquet(os.path.join(landing, "part-000.parquet"))
    first = first.where("false" if not seeded else " or ".join(
        f"partition = {p} and offset >= {seeded.get((brute.LOG_TOPIC, p), 0)}" for p in range(64)
    ))
    count = lambda fresh: {"counts": log_ops.counts_per_minute(fresh)}
    # 1. failure while writing: without its mark of success, what was written does not count
    StoreBatch(results, count)(first, 0)
    after_first = {(r.topic, r.partition): r.offset for r in results.positions().collect()}
    os.remove(f"{results.root}/run=batch/batch_id=0/_SUCCESS")
    assert {(r.topic, r.partition): r.offset for r in results.positions().collect()} == seeded
    assert {r.log_time: r.log_count for r in jobs.minute_counts(results).collect()} == {
        r["log_time"]: r["log_count"] for r in brute.rows(sf001, "error_log")
    }
    # 2. failure after the write, before the stream records the batch: the rerun adds nothing
    StoreBatch(results, count)(first, 0)
    StoreBatch(results, count)(first, 0)
    assert {(r.topic, r.partition): r.offset for r in results.positions().collect()} == after_first
    # 3. the stream then starts from batch 0 again, over every file
    assert _run_counts(spark, landing, root, sf001, 1) == want
    # 4. a restart with a new checkpoint and other batch boundaries rereads nothing
    import shutil

    shutil.move(folder.checkpoint, folder.checkpoint + "-old")
    assert _run_counts(spark, landing, root, sf001, 2) == want
    # positions end one past the last offset of each log partition
    last = defaultdict(int)
    for r in brute.rows(sf001, "log_messages"):
        last[r["partition"]] = max(last[r["partition"]], r["offset"] + 1)
    pos = {(r.topic, r.partition): r.offset for r in results.positions().collect() if r.topic == brute.LOG_TOPIC}
    assert pos == {(brute.LOG_TOPIC, p): o for p, o in last.items()}


def test_sliding_job_in_batches_equals_one_run(spark, sf001):
    """Replacing upserts over several batches give the totals of a single batch."""
    table = pq.read_table(f"{sf001}/payment_messages.parquet")
    rows = sorted(table.to_pylist(), key=lambda r: (r["topic"], r["partition"], r["offset"]))
    by_part = defaultdict(list)
    for r in rows:
        by_part[(r["topic"], r["partition"])].append(r)
    files = [[] for _ in range(3)]
    for part_rows in by_part.values():
        for i, r in enumerate(part_rows):
            files[i * 3 // len(part_rows)].append(r)
    landing = tempfile.mkdtemp(prefix="landing-")
    for i, f in enumerate(files):
        pq.write_table(pa.Table.from_pylist(f, schema=table.schema), os.path.join(landing, f"part-{i:03d}.parquet"))
    folder = jobs.JobFolder(tempfile.mkdtemp(prefix="job-") + "/sliding")
    jobs.sliding_merchant_totals(stream_envelopes(spark, landing, max_files_per_trigger=1), folder).awaitTermination()
    got = {(r.merchant_id, r.window_start): r.total_amount for r in jobs.window_totals(folder.results(spark)).collect()}
    want = defaultdict(lambda: None)
    for r in brute.unique_by_id(rows):
        m, a, _ = brute.payment_typed(r["value"])
        s = (brute.utc(r["timestamp"]) - EPOCH) // dt.timedelta(seconds=1)
        first = (s - 120) // 300 * 300 + 120
        for start in (first, first - 300):
            k = (m, EPOCH + dt.timedelta(seconds=start))
            want[k] = (want[k] or 0) + a if a is not None else want[k]
    assert got == dict(want)
