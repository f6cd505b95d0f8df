"""Keyed streams on rows made up for these tests, with random micro-batch borders and late rows."""

import os
import random
import subprocess
import sys
import time
from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import brute
import pytest
from pyspark import cloudpickle
from pyspark.sql import Row

from eventlens.sources.logs import LOG_SCHEMAS
from eventlens.streaming import arrival, keyed


class Feed:
    """A log's folder and the streams behind it; each call of ``run`` starts them again from their checkpoints."""

    def __init__(self, spark, root, log):
        self.spark, self.root, self.log, self.files = spark, str(root), log, 0
        self.source, self.clocked, self.result = (f"{root}/{name}" for name in ("source", "clocked", "result"))

    def add(self, rows):
        self.spark.createDataFrame(rows, LOG_SCHEMAS[self.log]).coalesce(1).write.mode("append").parquet(self.source)
        self.files += 1
        for name in os.listdir(self.source):  # files are taken in order of their time
            if name.endswith(".parquet") and os.path.getmtime(f"{self.source}/{name}") > 2000:
                os.utime(f"{self.source}/{name}", (1000 + self.files, 1000 + self.files))

    def run(self, start_job, name="job"):
        arrival.start_clock(self.spark, self.source, self.log, f"{self.root}/clock", self.clocked, max_files_per_trigger=1).awaitTermination()
        start_job(self.spark, self.clocked, f"{self.root}/{name}", f"{self.result}-{name}").awaitTermination()

    def rows(self, job, name="job"):
        return [tuple(row) for row in self.spark.read.schema(job.OUT).parquet(f"{self.result}-{name}").collect()]


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_and_alerts_do_not_depend_on_batches(spark, tmp_path, seed):
    random.seed(seed)
    rows = [(seq, random.choice("ab"), 100 + seq // 3 - random.choice([0, 0, 0, 1, 2, 3, 9, 30]), random.choice([None, *range(9)]), None)
            for seq in range(1, 160)]
    feed = Feed(spark, tmp_path, "sensor_log")
    cuts = [0, *sorted(random.sample(range(1, len(rows)), 2)), len(rows)]
    for first, end in zip(cuts, cuts[1:]):
        feed.add(rows[max(first - 2, 0):end])  # the last rows of the file before come again
        if end == len(rows):
            feed.add([(10 ** 17, None, keyed.CLOSING, None, None)])
        feed.run(keyed.start_sessions, "sessions")
        feed.run(keyed.start_rising_alerts, "alerts")
    assert sorted(feed.rows(keyed.Sessions, "sessions"), key=str) == sorted(brute.sessions([row[:4] for row in rows], 5, 2), key=str)
    kept = brute.kept_by_watermark([(seq, id_, vc, ts) for seq, id_, ts, vc, _ in rows], 2)
    assert sorted(feed.rows(keyed.RisingAlerts, "alerts")) == sorted(brute.rising_alerts(
        [(seq, id_, ts, vc) for seq, id_, vc, ts in kept if vc is not None], 5))


def test_an_alert_comes_out_though_its_gauge_stays_silent(spark, tmp_path):
    feed = Feed(spark, tmp_path, "sensor_log")
    feed.add([(1, "a", 100, 5, None), (2, "b", 108, None, None)])  # no level, but it shows the time
    feed.run(keyed.start_rising_alerts)
    assert feed.rows(keyed.RisingAlerts) == [("a", 105, 1)]


def test_a_failure_at_the_watermark_is_part_of_a_burst(spark, tmp_path):
    feed = Feed(spark, tmp_path, "login_log")
    start = lambda *to: keyed.start_login_pattern(*to, keyed.FailureBursts(2))
    feed.add([(1, 7, "", "fail", 97), (2, 8, "", "success", 100)])
    feed.run(start)
    feed.add([(3, 7, "", "fail", 98), (4, None, None, None, keyed.CLOSING)])
    feed.run(start)
    assert feed.rows(keyed.FailureBursts) == [(7, 1, 3, 97, 98, 2)]


def test_a_live_session_closes_in_silence(spark, tmp_path):
    feed = Feed(spark, tmp_path, "sensor_log")
    now = datetime.now(timezone.utc)
    feed.add([(1, "a", 100, 5, now - timedelta(seconds=1)), (2, "a", 101, 6, now)])
    feed.run(keyed.start_arrival_sessions)
    assert feed.rows(keyed.ArrivalSessions) == []
    running = [
        arrival.start_heartbeats(spark, feed.source, "sensor_log", f"{tmp_path}/beats"),
        arrival.start_clock(spark, feed.source, "sensor_log", f"{tmp_path}/clock", feed.clocked, available_now=False),
        keyed.start_arrival_sessions(spark, feed.clocked, f"{tmp_path}/job", f"{feed.result}-job", available_now=False)]
    try:
        end = time.time() + 90
        while not feed.rows(keyed.ArrivalSessions) and time.time() < end:
            time.sleep(1)
        time.sleep(3)
    finally:
        for query in running:
            query.stop()
    (id_, start, stop, readings, total), = feed.rows(keyed.ArrivalSessions)
    assert (id_, stop - start, readings, total) == ("a", 6_000_000, 2, 11)


@pytest.fixture
def default_store(spark):
    """The state store of a session that names none."""
    own = spark.conf.get(keyed.STATE_STORE)
    spark.conf.set(keyed.STATE_STORE, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    yield spark.conf.get(keyed.STATE_STORE)
    spark.conf.set(keyed.STATE_STORE, own)


NOON = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)
MICROS = int(NOON.timestamp()) * 1_000_000
STARTED = {
    "login_failure_bursts": (
        "login_log", lambda *to: keyed.start_login_pattern(*to, keyed.FailureBursts(2)), keyed.FailureBursts,
        [(1, 7, "", "fail", 97), (2, 7, "", "fail", 98), (3, None, None, None, keyed.CLOSING)], (7, 1, 2, 97, 98, 2)),
    "order_timeouts": (
        "order_log", keyed.start_order_timeouts, keyed.OrderTimeouts,
        [(1, 5, "create", "", 100), (2, 5, "pay", "x", 110), (3, None, None, None, keyed.CLOSING)], (5, 1, 100, "paid", 2, 110)),
    "pattern_followed_by_any": (
        "login_log", lambda *to: keyed.start_login_pattern(*to, keyed.FailureThenSuccess(60)), keyed.FailureThenSuccess,
        [(1, 7, "", "fail", 97), (2, 7, "", "success", 98), (3, None, None, None, keyed.CLOSING)], (7, 1, 2, 97, 98)),
    "rising_alert": (
        "sensor_log", keyed.start_rising_alerts, keyed.RisingAlerts,
        [(1, "a", 100, 5, None), (2, None, keyed.CLOSING, None, None)], ("a", 105, 1)),
    "window_session_arrival": (
        "sensor_log", keyed.start_arrival_sessions, keyed.ArrivalSessions,
        [(1, "a", 100, 5, NOON), (2, None, keyed.CLOSING, None, None)], ("a", MICROS, MICROS + 5_000_000, 1, 5)),
    "window_session_event": (
        "sensor_log", keyed.start_sessions, keyed.Sessions,
        [(1, "a", 100, 5, None), (2, None, keyed.CLOSING, None, None)], ("a", 100, 105, 1, 5)),
}


@pytest.mark.parametrize("name", STARTED)
def test_jobs_run_in_a_session_with_the_default_state_store(spark, tmp_path, default_store, name):
    log, start, job, rows, result = STARTED[name]
    feed = Feed(spark, tmp_path, log)
    feed.add(rows)
    feed.run(start)
    assert feed.rows(job) == [result]
    assert spark.conf.get(keyed.STATE_STORE) == default_store


def test_reconciliation_runs_in_a_session_with_the_default_state_store(spark, tmp_path, default_store):
    orders, receipts = Feed(spark, tmp_path / "orders", "order_log"), Feed(spark, tmp_path / "receipts", "receipt_log")
    orders.add([(1, 5, "pay", "x", 100), (10 ** 17, None, None, None, keyed.CLOSING)])
    receipts.add([(2, "x", "card", 103), (10 ** 17, None, None, keyed.CLOSING)])
    keyed.start_reconciliation(spark, orders.source, receipts.source, f"{tmp_path}/job", f"{orders.result}-job").awaitTermination()
    assert orders.rows(keyed.Reconciliation) == [("x", 5, 1, 100, 2, 103, "card")]


def test_a_job_loads_where_the_package_is_missing(tmp_path):
    code = "import pickle, sys; print(pickle.load(sys.stdin.buffer).gap, 'eventlens' in sys.modules)"
    done = subprocess.run([sys.executable, "-I", "-c", code], input=cloudpickle.dumps(keyed.Sessions(5, 2)), capture_output=True, cwd=tmp_path)
    assert done.stdout.split() == [b"5", b"False"], done.stderr.decode()


def test_a_record_counts_though_the_clock_stands_still(spark, tmp_path):
    feed = Feed(spark, tmp_path, "sensor_log")
    start = lambda *to: keyed.start_windows(*to, delay=0)
    feed.add([(1, "a", 100, 5, None), (2, "a", 101, 5, None)])
    feed.run(start)
    feed.add([(3, "a", 101, 5, None), (4, None, keyed.CLOSING, None, None)])
    feed.run(start)
    assert feed.rows(keyed.Windows) == [("a", 100, 105, 3)]


class Kept:
    """Stands in for a key's state and timers; notes what is written."""

    def __init__(self):
        self.rows, self.timers, self.writes = {}, set(), []

    def getListState(self, name, schema):
        def put(rows):
            self.writes.append(name)
            self.rows[name] = rows

        return SimpleNamespace(get=lambda: iter(self.rows.get(name, [])), put=put, clear=lambda: put([]))

    def registerTimer(self, time):
        self.timers.add(time)

    def deleteTimer(self, time):
        self.timers.remove(time)

    def listTimers(self):
        return iter(self.timers)


def test_records_that_their_own_batch_settles_do_not_wait():
    kept, job = Kept(), keyed.OrderTimeouts(900)
    job.init(kept)
    came = Row("order_id", "ts", "seq", "event_type", "_passed")
    times = SimpleNamespace(getCurrentWatermarkInMs=lambda: 0)
    rows = job.handleInputRows((5,), iter([came(5, 100, 1, "create", 5000), came(5, 110, 2, "pay", 5000)]), times)
    assert [tuple(row) for row in rows] == [(5, 1, 100, "paid", 2, 110)]
    assert kept.writes == [] and not kept.timers
    assert list(job.handleInputRows((5,), iter([came(5, 4990, 3, "create", 5000)]), times)) == []
    assert kept.writes == ["memory"] and kept.timers == {5_890_001}  # open until its time limit
    later = SimpleNamespace(getCurrentWatermarkInMs=lambda: 5_890_001)
    assert [tuple(row) for row in job.handleExpiredTimer((5,), later, None)] == [(5, 3, 4990, "timeout", None, None)]
    assert kept.rows["memory"] == [] and not kept.timers


def test_every_record_tells_the_clock_at_the_end_of_its_batch(spark, tmp_path):
    feed = Feed(spark, tmp_path, "sensor_log")
    feed.add([(1, "a", 100, 5, None), (2, "a", 109, 5, None), (3, "b", 104, 5, None)])
    feed.add([(3, "b", 104, 5, None), (4, "b", 103, 5, None)])
    arrival.start_clock(spark, feed.source, feed.log, f"{tmp_path}/clock", feed.clocked, max_files_per_trigger=1).awaitTermination()
    rows = spark.read.parquet(f"{feed.clocked}/batch-*").orderBy("seq").select("seq", "after").collect()
    assert [tuple(row) for row in rows] == [(1, 109), (2, 109), (3, 109), (4, 109)]
