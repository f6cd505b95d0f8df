"""Keyed streaming jobs with timers, on Spark's own keyed state.

A job is a small processor: what one more record of a key does to what is
remembered of it, and what the passing of time alone does. Records wait in
Spark's state until the watermark says that none before them can still come,
and timers wake a key that stays silent. Results do not depend on where
micro-batches begin and end.

Event-time jobs read a log that has the shared clock in every record
(``streaming.arrival``). A record is late when it lies more than the delay
behind that clock. As a micro-batch holds whole folders of that log, a key with
new records is brought up to the clock at their end at once; only what is still
open then stays in state. A record at time ``CLOSING`` ends the input: it makes every
key deliver what is still open, and is in no result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from eventlens.operators.transforms import route_by_tag
from eventlens.session import ship_package, work_dir
from eventlens.sources.logs import read_log_stream
from eventlens.streaming.arrival import read_clocked
from eventlens.streaming.common import drop_repeats, start

CLOSING = 253_402_300_799  # the last second of the year 9999
PASSED = "_passed"  # in a record: the time that its micro-batch settles, in units of the job's first column; may be null
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Spark also loads a job in a Python process beside the driver, which gets no shipped packages: the classes travel whole.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


class Keyed(StatefulProcessor):
    """Base of the jobs: keeps records until they are settled, then hands them on in order.

    ``RECORD`` lists a record's columns; the first two give the order, and the
    first is what the watermark settles. ``MEMORY`` is the schema of what
    ``follow`` remembers of a key, ``OUT`` that of the results.
    """

    RECORD = "ts bigint, seq bigint"
    MEMORY = "ts bigint, seq bigint"
    OUT = ""
    PER_MILLISECOND = 0.001  # units of the first column in a millisecond

    def follow(self, memory: list, record: tuple) -> Iterator[tuple]:
        """Take in the next record; change ``memory`` and yield results."""
        yield from ()

    def pass_time(self, memory: list, clock: int) -> Iterator[tuple]:
        """No record at or before ``clock`` can come any more, but for one at ``clock`` itself."""
        yield from ()

    def due(self, memory: list) -> int | None:
        """The clock at which ``pass_time`` has something to do."""
        return None

    def settled(self, record: tuple, clock: int) -> bool:
        return record[0] <= clock

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", self.RECORD)
        self.memory = handle.getListState("memory", self.MEMORY)

    def _timer(self, waiting: list, memory: list) -> int | None:
        """When to wake the key, in milliseconds. It follows from what is kept, so the timer set last is known too."""
        times = [time for time in (waiting[0][0] if waiting else None, self.due(memory)) if time is not None]
        return int(min(times) / self.PER_MILLISECOND) + 1 if times else None

    def _advance(self, key: tuple, new: list[tuple], clock: int) -> Iterator[Row]:
        # Every call to the state is a round trip to the JVM, so only what changes is written.
        kept = [[tuple(row) for row in state.get()] for state in (self.waiting, self.memory)]
        waiting, memory = sorted(kept[0] + new, key=lambda row: row[:2]), list(kept[1])
        ready = [row for row in waiting if self.settled(row, clock)]
        waiting = [row for row in waiting if not self.settled(row, clock)]
        out = [row for record in ready for row in self.follow(memory, record)]
        out += self.pass_time(memory, clock)
        for state, before, now in zip((self.waiting, self.memory), kept, (waiting, memory)):
            if now != before:
                state.put(now) if now else state.clear()
        before, now = self._timer(*kept), self._timer(waiting, memory)
        if now != before:
            if before is not None:
                self.handle.deleteTimer(before)
            if now is not None:
                self.handle.registerTimer(now)
        result = Row(*_names(self.OUT))
        yield from (result(*key, *row) for row in out)

    def _clock(self, times) -> int:
        return int(times.getCurrentWatermarkInMs() * self.PER_MILLISECOND)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        names, clock, new = _names(self.RECORD), self._clock(timerValues), []
        for row in rows:
            new.append(tuple(row[name] for name in names))
            if row[PASSED] is not None:
                clock = max(clock, row[PASSED])
        yield from self._advance(key, new, clock)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._advance(key, [], self._clock(timerValues))

    def close(self) -> None:
        pass


class Sessions(Keyed):
    """Event-time sessions: a record joins all open sessions that its span touches, and may link them."""

    RECORD = "seq bigint, before bigint, ts bigint, vc int"
    MEMORY = "session_start bigint, session_end bigint, readings bigint, vc_sum bigint"
    OUT = "id string, session_start bigint, session_end bigint, readings bigint, vc_sum bigint"

    def __init__(self, gap: int, delay: int):
        self.gap, self.delay = gap, delay

    def settled(self, record, clock):
        return True  # each record brings the clock at its arrival

    def follow(self, memory, record):
        _, before, ts, vc = record
        yield from self.pass_time(memory, before - self.delay)
        start, end, readings, total = ts, ts + self.gap, 1, vc
        joined = [session for session in memory if session[0] <= end and ts <= session[1]]
        if not joined and end <= before - self.delay:
            return
        for session in joined:
            memory.remove(session)
            start, end, readings = min(start, session[0]), max(end, session[1]), readings + session[2]
            if session[3] is not None:
                total = session[3] + (total or 0)
        memory.append((start, end, readings, total))

    def pass_time(self, memory, clock):
        yield from sorted(session for session in memory if session[1] <= clock)
        memory[:] = [session for session in memory if session[1] > clock]

    def due(self, memory):
        return min((session[1] for session in memory), default=None)


class ArrivalSessions(Sessions):
    """Sessions on the collector's clock, in microseconds; it never goes back, so no record is late."""

    PER_MILLISECOND = 1000

    def pass_time(self, memory, clock):
        yield from super().pass_time(memory, clock - 1)  # a record that arrives just at a session's end joins it


class Windows(Sessions):
    """Readings in each tumbling window. A record is late when its window has closed."""

    OUT = "id string, window_start bigint, window_end bigint, readings bigint"

    def follow(self, memory, record):
        _, before, ts, _ = record
        yield from self.pass_time(memory, before - self.delay)
        start = ts // self.gap * self.gap
        same = [window for window in memory if window[0] == start]
        if same:
            memory.remove(same[0])
        if start + self.gap > before - self.delay:
            memory.append((start, start + self.gap, 1 + sum(window[2] for window in same), None))

    def pass_time(self, memory, clock):
        yield from (window[:3] for window in super().pass_time(memory, clock))


class RisingAlerts(Keyed):
    """An alert when the level has kept rising for ``duration`` seconds; also for a gauge that falls silent."""

    RECORD = "ts bigint, seq bigint, vc int"
    MEMORY = "vc int, deadline bigint, armed_seq bigint"
    OUT = "id string, alert_ts bigint, armed_seq bigint"

    def __init__(self, duration: int):
        self.duration = duration

    def follow(self, memory, record):
        ts, seq, vc = record
        yield from self.pass_time(memory, ts)
        last, deadline, armed = memory[0] if memory else (None, None, None)
        if last is not None and vc <= last:
            deadline = armed = None
        elif deadline is None:
            deadline, armed = ts + self.duration, seq
        memory[:] = [(vc, deadline, armed)]

    def pass_time(self, memory, clock):
        if memory and memory[0][1] is not None and memory[0][1] <= clock:
            yield memory[0][1:]
            memory[:] = [(memory[0][0], None, None)]

    def due(self, memory):
        return memory[0][1] if memory else None


class Logins(Keyed):
    """Base of the login patterns: remembers failures for ``limit`` seconds."""

    RECORD = "ts bigint, seq bigint, event_type string"

    def __init__(self, limit: int):
        self.limit = limit

    def pass_time(self, memory, clock):
        memory[:] = [failure for failure in memory if failure[0] + self.limit > clock]
        yield from ()

    def due(self, memory):
        return memory[0][0] + self.limit if memory else None


class FailureBursts(Logins):
    """Every run of two or more neighbouring failures that lasts less than ``limit`` seconds."""

    OUT = "user_id bigint, first_seq bigint, last_seq bigint, first_ts bigint, last_ts bigint, fails int"

    def follow(self, memory, record):
        ts, seq, kind = record
        if kind != "fail":
            memory.clear()
            return
        yield from super().pass_time(memory, ts)
        for i, (first_ts, first_seq) in enumerate(memory):
            yield first_seq, seq, first_ts, ts, len(memory) - i + 1
        memory.append((ts, seq))


class FailureThenSuccess(Logins):
    """Every failure with every later success less than ``limit`` seconds after it."""

    OUT = "user_id bigint, a_seq bigint, b_seq bigint, a_ts bigint, b_ts bigint"

    def follow(self, memory, record):
        ts, seq, kind = record
        yield from super().pass_time(memory, ts)
        if kind == "success":
            for first_ts, first_seq in memory:
                yield first_seq, seq, first_ts, ts
        elif kind == "fail":
            memory.append((ts, seq))


class FailureRuns(Logins):
    """Every run of successive failures, one or more, that lasts less than ``limit`` seconds; other logins may lie between."""

    OUT = "user_id bigint, seqs array<bigint>, first_ts bigint, last_ts bigint"

    def follow(self, memory, record):
        ts, seq, kind = record
        if kind == "fail":
            yield from super().pass_time(memory, ts)
            memory.append((ts, seq))
            for i, (first_ts, _) in enumerate(memory):
                yield [one for _, one in memory[i:]], first_ts, ts


class FailureTimeouts(Logins):
    """Each failure with the first success less than ``limit`` seconds after it, or its time-out."""

    OUT = "user_id bigint, a_seq bigint, status string, b_seq bigint, end_ts bigint"

    def follow(self, memory, record):
        ts, seq, kind = record
        yield from self.pass_time(memory, ts)
        if kind == "success":
            for _, first in memory:
                yield first, "matched", seq, ts
            memory.clear()
        elif kind == "fail":
            memory.append((ts, seq))

    def pass_time(self, memory, clock):
        for ts, seq in [failure for failure in memory if failure[0] + self.limit <= clock]:
            yield seq, "timeout", None, ts + self.limit
        yield from super().pass_time(memory, clock)


class OrderTimeouts(Keyed):
    """A creation is paid if the order's next record is a payment within ``limit`` seconds, and expires without one."""

    RECORD = "ts bigint, seq bigint, event_type string"
    OUT = "order_id bigint, create_seq bigint, create_ts bigint, status string, pay_seq bigint, pay_ts bigint"

    def __init__(self, limit: int):
        self.limit = limit

    def follow(self, memory, record):
        ts, seq, kind = record
        yield from self.pass_time(memory, ts)
        if memory and kind == "pay":
            yield memory[0][1], memory[0][0], "paid", seq, ts
        memory[:] = [(ts, seq)] if kind == "create" else []

    def pass_time(self, memory, clock):
        if memory and memory[0][0] + self.limit <= clock:
            yield memory[0][1], memory[0][0], "timeout", None, None
            memory.clear()

    def due(self, memory):
        return memory[0][0] + self.limit if memory else None


class Reconciliation(Keyed):
    """Payments and receipts of one transaction, matched in arrival order.

    One row waits for the other side; a newer one of its own side takes its
    place. Rows are settled once both logs have passed their ``seq``.
    """

    RECORD = "seq bigint, side int, order_id bigint, ts bigint, pay_channel string"
    MEMORY = RECORD
    OUT = ("tx_id string, order_id bigint, pay_seq bigint, pay_ts bigint, receipt_seq bigint, receipt_ts bigint, "
           "pay_channel string")
    PER_MILLISECOND = 1000

    def follow(self, memory, record):
        if memory and memory[0][1] != record[1]:
            pay, receipt = sorted([memory.pop(), record], key=lambda row: row[1])
            yield pay[2], pay[0], pay[3], receipt[0], receipt[3], receipt[4]
        else:
            memory[:] = [record]


def append_keyed(records: DataFrame, key: str, job: Keyed, checkpoint: str, result: str, available_now: bool = True):
    """Run ``job`` for every ``key`` of records that have a watermark and append its results to ``result``.

    Of Spark's state stores only RocksDB can hold several states and timers of
    a key. A query keeps the settings that it starts with, so the session gets
    its own store back.
    """
    spark = records.sparkSession
    ship_package(spark)
    found = records.groupBy(key).transformWithState(job, job.OUT, "append", "eventTime")
    store = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return start(found.writeStream.outputMode("append").format("parquet").option("path", result), checkpoint, available_now)
    finally:
        spark.conf.set(STATE_STORE, store)


def start_keyed(rows: DataFrame, key: str, job: Keyed, keep: Column, clock: Column, delay: str, checkpoint: str,
                result: str, available_now: bool = True, passed: Column | None = None):
    """Run ``job`` for every ``key`` of the rows to ``keep`` and append its results to ``result``.

    ``clock`` is a timestamp that never goes back along the stream; the
    watermark stays ``delay`` and a millisecond behind it. ``passed`` is a time
    that no record of a later micro-batch can lie at or before.
    """
    # Spark drops a record at the watermark itself, but the clock may stand still from one micro-batch to the next.
    timed = rows.withColumn("_clock", clock).withWatermark("_clock", f"{delay} 1 millisecond")
    # All rows move the watermark, then only those to keep go further. One condition on the clock holds
    # both, as Spark would move a filter that leaves the clock out to before the watermark.
    open_ = F.col("_clock") < F.timestamp_seconds(F.lit(CLOSING))
    records = timed.filter(F.when(open_, keep & F.col("seq").isNotNull()).otherwise(False)).select(
        key, *_names(job.RECORD), "_clock", (F.lit(None) if passed is None else passed).cast("bigint").alias(PASSED))
    return append_keyed(records, key, job, checkpoint, result, available_now)


def _start_clocked(spark: SparkSession, clocked: str, log: str, key: str, job: Keyed, delay: int, keep: Column,
                   checkpoint: str, result: str, available_now: bool):
    clock = F.timestamp_seconds(F.greatest("before", "ts", F.lit(0)))
    passed = F.col("after") - delay - 1  # a later record may lie just the delay behind
    return start_keyed(read_clocked(spark, clocked, log), key, job, keep, clock, f"{delay} seconds", checkpoint, result, available_now, passed)


def _on_time(delay: int) -> Column:
    return F.col("before") - F.col("ts") <= delay


def start_sessions(spark, clocked, checkpoint, result, gap: int = 5, delay: int = 2, available_now=True):
    """Sessions per gauge in event time, each delivered once, when the watermark passes its end."""
    return _start_clocked(spark, clocked, "sensor_log", "id", Sessions(gap, delay), delay, F.lit(True), checkpoint, result, available_now)


def start_arrival_sessions(spark, clocked, checkpoint, result, gap: int = 5, available_now=True):
    """Sessions per gauge in arrival time, each delivered once, when its silence has lasted ``gap`` seconds.

    Any later record shows that time has passed. ``arrival.start_heartbeats``
    shows it when no gauge sends anything.
    """
    rows = read_clocked(spark, clocked, "sensor_log")
    clock = F.when(F.col("ts") >= CLOSING, F.timestamp_seconds("ts")).otherwise(F.col("arrival_ts"))
    arrived = F.unix_micros("arrival_ts")
    rows = rows.select("seq", "id", "vc", clock.alias("clock"), arrived.alias("before"), arrived.alias("ts"))
    return start_keyed(rows, "id", ArrivalSessions(gap * 1_000_000, 0), F.lit(True), F.col("clock"), "0 seconds", checkpoint, result, available_now)


def read_arrival_sessions(spark: SparkSession, result: str) -> DataFrame:
    """The sessions of ``start_arrival_sessions`` with timestamps."""
    rows = spark.read.schema(ArrivalSessions.OUT).parquet(result)
    return rows.withColumns({name: F.timestamp_micros(name) for name in ("session_start", "session_end")})


def start_windows(spark, clocked, checkpoint, result, size: int = 5, delay: int = 2, available_now=True):
    """Readings per gauge and tumbling window, each window delivered once, when it closes."""
    return _start_clocked(spark, clocked, "sensor_log", "id", Windows(size, delay), delay, F.lit(True), checkpoint, result, available_now)


def start_rising_alerts(spark, clocked, checkpoint, result, duration: int = 5, delay: int = 2, available_now=True):
    """Alerts for gauges whose level keeps rising. Readings without a level only move the clock."""
    return _start_clocked(spark, clocked, "sensor_log", "id", RisingAlerts(duration), delay,
                          _on_time(delay) & F.col("vc").isNotNull(), checkpoint, result, available_now)


def start_login_pattern(spark, clocked, checkpoint, result, job: Logins, delay: int = 2, available_now=True):
    """A login pattern (``FailureBursts``, ``FailureThenSuccess``, ``FailureRuns``, ``FailureTimeouts``) per user."""
    return _start_clocked(spark, clocked, "login_log", "user_id", job, delay, _on_time(delay), checkpoint, result, available_now)


def start_order_timeouts(spark, clocked, checkpoint, result, limit: int = 900, delay: int = 2, available_now=True):
    """Paid and timed-out order creations; a timeout comes out once the watermark passes it."""
    return _start_clocked(spark, clocked, "order_log", "order_id", OrderTimeouts(limit), delay, _on_time(delay), checkpoint, result, available_now)


def order_timeout_outputs(spark: SparkSession, result: str) -> dict[str, DataFrame]:
    """The paid and the timed-out creations of ``start_order_timeouts`` as two outputs."""
    rows = spark.read.schema(OrderTimeouts.OUT).parquet(result)
    return route_by_tag(rows, ["paid", "timeout"], work_dir(spark, "tagged"), "status")


def start_reconciliation(spark: SparkSession, orders: str, receipts: str, checkpoint: str, result: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Match payments to receipts from two logs, each read as a stream in seq order.

    The watermark is the position that both logs have reached, so rows of the
    two meet in the order of their arrival although the streams advance apart.
    """
    pays = drop_repeats(read_log_stream(spark, orders, "order_log", max_files_per_trigger))
    paid = (F.col("event_type") == "pay") & (F.col("tx_id") != "")
    pays = pays.filter(paid | (F.col("ts") >= CLOSING)).select(
        "tx_id", "seq", F.lit(0).alias("side"), "order_id", "ts", F.lit(None).cast("string").alias("pay_channel"), "_arrival")
    came = drop_repeats(read_log_stream(spark, receipts, "receipt_log", max_files_per_trigger)).select(
        "tx_id", "seq", F.lit(1).alias("side"), F.lit(None).cast("bigint").alias("order_id"), "ts", "pay_channel", "_arrival")
    rows = pays.unionByName(came).filter(F.col("_arrival") < F.timestamp_seconds(F.lit(CLOSING))).drop("_arrival").withColumn(PASSED, F.lit(None).cast("bigint"))
    return append_keyed(rows, "tx_id", Reconciliation(), checkpoint, result, available_now)
