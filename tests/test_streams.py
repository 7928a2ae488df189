"""Streaming jobs equal their batch counterparts, across several files and a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from duesbook.operators import reports as R
from duesbook.sources.requests import parse_requests
from duesbook.sources.tables import read_table
from duesbook.streaming import ledger_stream, request_processor, request_streams
from tests.conftest import data_root


def _split_copy(spark, src_root, dst_root, table, parts, order):
    """Write ``table`` as ``parts`` files ordered by ``order`` under dst_root/<table>.parquet/."""
    df = read_table(spark, src_root, table)
    ranged = df.repartitionByRange(parts, order).sortWithinPartitions(order)
    tmp = os.path.join(dst_root, f"_{table}_parts")
    ranged.write.parquet(tmp)
    files = sorted(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.makedirs(os.path.join(dst_root, f"{table}.parquet"))
    return tmp, files


def _publish(tmp, files, dst_root, table):
    """Make the files visible in arrival order (file streams order files by modification time)."""
    for f in files:
        i = int(f.split("-")[1])
        target = os.path.join(dst_root, f"{table}.parquet", f)
        os.link(os.path.join(tmp, f), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _own_ledger(spark, src_root):
    """A ledger with the given accounts and audit log, to which no other test adds anything."""
    root = tempfile.mkdtemp(prefix="run-")
    for table in ("users", "audit_logs"):
        os.symlink(os.path.join(src_root, f"{table}.parquet"), os.path.join(root, f"{table}.parquet"))
    return root


@pytest.fixture(scope="module")
def split_requests(spark):
    src = data_root("sf0.001")
    dst = tempfile.mkdtemp(prefix="run-")
    tmp, files = _split_copy(spark, src, dst, "requests", 3, "received_at")
    return src, dst, tmp, files


def test_ingest_equals_parse_across_restart(spark, split_requests):
    src, dst, tmp, files = split_requests
    out, ck = tempfile.mkdtemp(prefix="run-") + "/t", tempfile.mkdtemp(prefix="run-") + "/c"
    _publish(tmp, files[:2], dst, "requests")
    request_streams.ingest_requests(spark, dst, out, ck, max_files_per_trigger=1)
    _publish(tmp, files[2:], dst, "requests")
    got = request_streams.ingest_requests(spark, dst, out, ck, max_files_per_trigger=1)
    want = parse_requests(read_table(spark, src, "requests"))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_stream_monthly_totals_equals_batch(spark):
    src = data_root("sf0.001")
    dst = tempfile.mkdtemp(prefix="run-")
    for t in ("monthly_contributions", "penalties", "expenses"):
        tmp, files = _split_copy(spark, src, dst, t, 2, "id")
        _publish(tmp, files, dst, t)
    # Replay the first dues file under another name: its rows must count once.
    dues_dir = os.path.join(dst, "monthly_contributions.parquet")
    first = sorted(os.listdir(dues_dir))[0]
    os.link(os.path.join(dues_dir, first), os.path.join(dues_dir, "replay-" + first))
    got = ledger_stream.stream_monthly_totals(spark, dst)
    want = R.monthly_totals_all_months(read_table(spark, src, "monthly_contributions"),
                                       read_table(spark, src, "penalties"),
                                       read_table(spark, src, "expenses"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_route_volume_counts_every_timely_request(spark):
    root = data_root("sf0.001")
    got = request_streams.request_volume_by_route(spark, root)
    parsed = parse_requests(read_table(spark, root, "requests"))
    late = parsed.filter(F.col("received_at") > F.date_trunc("hour", "ts") + F.expr("INTERVAL 25 HOURS"))
    total = got.agg(F.sum("requests")).first()[0]
    assert total == parsed.count() - late.count()


def test_same_batch_registration_is_visible_only_afterwards(spark):
    import json as _json

    from duesbook.sources.tables import REQUESTS

    src = data_root("sf0.001")
    high = read_table(spark, src, "users").agg(F.max("id")).first()[0]
    t0 = __import__("datetime").datetime(2030, 1, 1, 12, 0, 0)
    sec = __import__("datetime").timedelta(seconds=1)

    def req(i, body, ok=None, hash_=None):
        ts = t0 + i * sec
        return (i, ts, ts, "POST", None, _json.dumps(body), hash_, ok, "10.9.9.9", "test-agent")

    # Made-up requests for the test: a login before the account exists, the
    # registration, then a login and a session check that must see it.
    rows = [req(1, {"action": "login", "username": "zed_q", "password": "secret99"}, ok=True),
            req(2, {"action": "register", "username": "zed_q", "password": "secret99",
                    "full_name": "Zed Q"}, hash_="hash-for-test"),
            req(3, {"action": "login", "username": "ZED_Q ", "password": "secret99"}, ok=True),
            req(4, {"action": "validate", "user_id": high + 1, "username": "zed_q"})]
    batch = spark.createDataFrame(rows, REQUESTS.schema)
    state = tempfile.mkdtemp(prefix="run-")
    request_processor.RequestProcessor(spark, src, state)(batch, 0)
    got = {r.request_id: (r.success, r.message, r.user_id)
           for r in spark.read.parquet(os.path.join(state, "outcomes", "batch=0")).collect()}
    assert got == {1: (False, "Invalid username or password", None),
                   2: (True, "Registration successful! You can now login.", high + 1),
                   3: (True, "Login successful", high + 1),
                   4: (True, None, high + 1)}


def test_windows_count_files_that_arrive_after_newer_ones(spark):
    src, dst = data_root("sf0.001"), tempfile.mkdtemp(prefix="run-")
    tmp, files = _split_copy(spark, src, dst, "requests", 5, "received_at")
    work = tempfile.mkdtemp(prefix="run-")
    users = read_table(spark, src, "users")
    for run in ([1, 2], [0], [3, 4]):
        _publish(tmp, [files[i] for i in run], dst, "requests")
        request_streams.ingest_requests(spark, dst, f"{work}/typed", f"{work}/typed_progress")
        volume = request_streams.request_volume(spark, f"{work}/typed", f"{work}/volume", f"{work}/volume_progress")
        alerts = request_streams.login_alerts(spark, f"{work}/typed", users, f"{work}/logins", f"{work}/logins_progress",
                                              f"{work}/alerts")
        rows = spark.read.parquet(f"{work}/typed")
        want = request_streams._route_counts(rows).select("window.start", "route", "requests")
        assert sorted(volume.collect()) == sorted(want.collect())
        want = request_streams.alerts_from_counts(request_streams._login_counts(rows),
                                                  request_streams.accounts_by_folded_name(users))
        assert sorted(alerts.collect()) == sorted(want.collect())


def test_windows_survive_a_stop_before_the_run_is_noted(spark):
    """Stopped at its very end, a run is repeated; windows still open then take later rows in."""
    # Made-up times for the test: all requests within four days, so open windows hold many.
    time = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("request_id") % 5_000 * 60)
    parsed = parse_requests(read_table(spark, data_root("sf0.001"), "requests")).withColumns({"ts": time, "received_at": time})
    work = tempfile.mkdtemp(prefix="run-")

    def stop(closed, batch_id):
        if batch_id == -1:
            raise RuntimeError("stopped")

    for batch, stopped in ((0, True), (None, False), (1, False), (2, True), (None, False)):
        if batch is not None:
            parsed.where(F.col("request_id") % 3 == batch).write.parquet(f"{work}/typed/batch={batch}")
        run = [spark, f"{work}/typed", request_streams._route_counts, f"{work}/volume", f"{work}/volume_progress"]
        if stopped:
            with pytest.raises(RuntimeError, match="stopped"):
                request_streams._closed_then_open(*run, on_closed=stop)
            continue
        got = request_streams._closed_then_open(*run).select("window", "route", "requests")
        want = request_streams._route_counts(spark.read.parquet(f"{work}/typed")).select("window", "route", "requests")
        assert sorted(got.collect()) == sorted(want.collect())
