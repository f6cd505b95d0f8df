"""Water-gauge jobs over ``sensor_log`` (``id`` gauge, ``ts`` seconds, ``vc`` level).

Arrival order is ``seq``. Gauge ids compare exactly as stored. Rolling jobs
ignore readings with a null level; window jobs count every reading.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import tumbling_start
from eventlens.operators import rolling, windows
from eventlens.operators.alerts import rising_alerts
from eventlens.operators.ordered import Aggregate, Fold, aggregate_in_order, fold_rows
from eventlens.operators.scan import Step, scan
from eventlens.operators.transforms import (keep_listed, parity_key, rebalance, route_by_tag,
                                            shuffle_by_seed)
from eventlens.session import work_dir
from eventlens.sources.logs import read_log, records

SIZE = 5
SLIDE = 2
GAP = 5
DELAY = 2
JUMP_LIMIT = 10
ORDER = ["seq"]
# Gauge ids used by the collection job: repeats and an id absent from the logs included.
LISTED_GAUGES = ["ws-000001", "ws-000004", "ws-000004", "WS-000001", "ws-000010", "ws-999999"]

_RECORDS = "SELECT DISTINCT seq, id, ts, vc, arrival_ts FROM sensor_log"
_LEVELS = "SELECT DISTINCT seq, id, ts, vc FROM sensor_log WHERE vc IS NOT NULL"
_RUN = "OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

ROLLING_MAX_SQL = f"""
SELECT seq, id, first_value(ts) {_RUN} AS ts, max(vc) {_RUN} AS vc FROM ({_LEVELS}) s
"""

ROLLING_MAX_BY_SQL = f"""
SELECT seq, id, m.s AS max_seq, m.t AS max_ts, m.v AS max_vc FROM (
  SELECT seq, id, max({{'v': vc, 'n': -seq, 's': seq, 't': ts}}) {_RUN} AS m FROM ({_LEVELS}) s) x
"""

ROLLING_REDUCE_SQL = f"""
SELECT seq, id, first_value(ts) {_RUN} AS ts, CAST(sum(vc) {_RUN} AS BIGINT) AS vc_sum FROM ({_LEVELS}) s
"""

RUNNING_SUM_SQL = f"""
SELECT seq, id, CAST(sum(vc) {_RUN} AS BIGINT) AS running_sum FROM ({_LEVELS}) s
"""

RUNNING_AVG_SQL = f"""
SELECT seq, id, CAST(sum(vc) {_RUN} AS DOUBLE) / count(vc) {_RUN} AS running_avg FROM ({_LEVELS}) s
"""

RUNNING_TOP_K_SQL = f"""
SELECT seq, id, list_slice(list_sort(list(vc) {_RUN}, 'DESC'), 1, 3) AS top FROM ({_LEVELS}) s
"""

JUMP_ALERT_SQL = f"""
SELECT seq, id, ts, vc, prev_vc FROM (
  SELECT seq, id, ts, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM ({_LEVELS}) s) x
WHERE abs(vc - prev_vc) > 10
"""

SIDE_OUTPUT_SQL = f"""
SELECT 'main' AS tag, seq, id, vc FROM ({_LEVELS}) s
UNION ALL
SELECT 'alert' AS tag, seq, id, vc FROM (
  SELECT seq, id, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM ({_LEVELS}) s) x
WHERE abs(vc - prev_vc) > 10
"""

KEY_BY_SQL = f"""
SELECT seq, id, vc, CASE WHEN vc IS NULL THEN NULL WHEN vc % 2 = 0 THEN 'even' ELSE 'odd' END AS parity
FROM ({_RECORDS}) s
"""

KEYED_PROCESS_SQL = f"SELECT id AS key, seq, vc FROM ({_RECORDS}) s"

ALL_RECORDS_SQL = _RECORDS

SOURCE_COLLECTION_SQL = f"""
SELECT * FROM ({_RECORDS}) s WHERE id IN ('ws-000001', 'ws-000004', 'WS-000001', 'ws-000010', 'ws-999999')
"""

WINDOW_TUMBLING_EVENT_SQL = f"""
SELECT id, CAST(floor(ts / 5) * 5 AS BIGINT) AS window_start, CAST(floor(ts / 5) * 5 + 5 AS BIGINT) AS window_end,
       COUNT(*) AS readings
FROM ({_RECORDS}) s GROUP BY 1, 2, 3
"""

WINDOW_SLIDING_EVENT_SQL = f"""
SELECT id, window_start, window_start + 5 AS window_end, COUNT(*) AS readings FROM (
  SELECT id, CAST(floor(ts / 2) * 2 - 2 * k AS BIGINT) AS window_start, ts
  FROM ({_RECORDS}) s, range(0, 3) r(k)) x
WHERE window_start > ts - 5
GROUP BY 1, 2
"""

WINDOW_REDUCE_SQL = f"""
SELECT id, CAST(floor(ts / 5) * 5 AS BIGINT) AS window_start, CAST(floor(ts / 5) * 5 + 5 AS BIGINT) AS window_end,
       CAST(SUM(vc) AS BIGINT) AS vc_sum
FROM ({_LEVELS}) s GROUP BY 1, 2, 3
"""

WINDOW_AGGREGATE_SQL = f"""
SELECT id, CAST(floor(ts / 5) * 5 AS BIGINT) AS window_start, CAST(floor(ts / 5) * 5 + 5 AS BIGINT) AS window_end,
       COUNT(*) AS readings, CAST(SUM(vc) AS BIGINT) AS vc_sum, CAST(SUM(vc) AS DOUBLE) / COUNT(*) AS vc_avg
FROM ({_LEVELS}) s GROUP BY 1, 2, 3
"""

WINDOW_PROCESS_SQL = f"""
SELECT id, CAST(floor(ts / 5) * 5 AS BIGINT) AS window_start, CAST(floor(ts / 5) * 5 + 5 AS BIGINT) AS window_end,
       COUNT(*) AS readings, list(vc ORDER BY ts, seq) AS vcs
FROM ({_RECORDS}) s GROUP BY 1, 2, 3
"""

WINDOW_APPLY_SQL = f"""
SELECT seq, id, ts, vc, CAST(floor(ts / 5) * 5 AS BIGINT) AS window_start,
       CAST(floor(ts / 5) * 5 + 5 AS BIGINT) AS window_end
FROM ({_RECORDS}) s
"""

WINDOW_SESSION_EVENT_SQL = f"""
SELECT id, min(ts) AS session_start, max(ts) + 5 AS session_end, COUNT(*) AS readings,
       CAST(SUM(vc) AS BIGINT) AS vc_sum
FROM (
  SELECT *, SUM(CASE WHEN prev_ts IS NULL OR ts > prev_ts + 5 THEN 1 ELSE 0 END)
            OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
  FROM (SELECT *, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS prev_ts FROM ({_RECORDS}) s) a) b
GROUP BY id, sess
"""

WINDOW_SESSION_DYNAMIC_SQL = f"""
SELECT id, min(ts) AS session_start, max(ts + vc) AS session_end, COUNT(*) AS readings
FROM (
  SELECT *, SUM(CASE WHEN end_before IS NULL OR ts > end_before THEN 1 ELSE 0 END)
            OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
  FROM (SELECT *, max(ts + vc) OVER (PARTITION BY id ORDER BY ts, seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS end_before
        FROM ({_RECORDS}) s WHERE vc > 0) a) b
GROUP BY id, sess
"""

WINDOW_COUNT_TUMBLING_SQL = f"""
SELECT id, CAST((rn - 1) // 5 + 1 AS BIGINT) AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(SUM(vc) AS BIGINT) AS vc_sum
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM ({_RECORDS}) s) x
GROUP BY 1, 2 HAVING COUNT(*) = 5
"""

WINDOW_COUNT_SLIDING_SQL = f"""
SELECT id, seq AS last_seq, CAST(cnt AS BIGINT) AS readings, CAST(vsum AS BIGINT) AS vc_sum FROM (
  SELECT id, seq, row_number() OVER w AS rn,
         COUNT(*) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS cnt,
         SUM(vc) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS vsum
  FROM ({_RECORDS}) s WINDOW w AS (PARTITION BY id ORDER BY seq)) x
WHERE rn % 2 = 0
"""

_WATERMARK = f"""
SELECT seq, id, ts, CAST(floor(ts / 5) * 5 AS BIGINT) AS window_start,
       max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ts
FROM ({_RECORDS}) s
"""

LATE_DATA_DROP_SQL = f"""
SELECT seq, id, ts, window_start, watermark_ts FROM ({_WATERMARK}) x WHERE watermark_ts >= window_start + 7
"""

WATERMARK_BOUNDED_SQL = f"""
SELECT id, window_start, window_start + 5 AS window_end, COUNT(*) AS readings FROM ({_WATERMARK}) x
WHERE watermark_ts IS NULL OR watermark_ts < window_start + 7 GROUP BY 1, 2, 3
"""

WATERMARK_MONOTONIC_SQL = f"""
SELECT id, window_start, window_start + 5 AS window_end, COUNT(*) AS readings FROM ({_WATERMARK}) x
WHERE watermark_ts IS NULL OR watermark_ts < window_start + 5 GROUP BY 1, 2, 3
"""

WINDOW_SLIDING_ARRIVAL_SQL = f"""
SELECT id, window_start, window_start + INTERVAL 5 SECOND AS window_end, COUNT(*) AS readings,
       CAST(SUM(vc) AS BIGINT) AS vc_sum FROM (
  SELECT id, vc, arrival_ts,
         make_timestamp(CAST((floor(epoch_us(arrival_ts) / 2000000) * 2 - 2 * k) * 1000000 AS BIGINT)) AS window_start
  FROM ({_RECORDS}) s, range(0, 3) r(k)) x
WHERE window_start + INTERVAL 5 SECOND > arrival_ts
GROUP BY 1, 2
"""

WINDOW_SESSION_ARRIVAL_SQL = f"""
SELECT id, min(arrival_ts) AS session_start, max(arrival_ts) + INTERVAL 5 SECOND AS session_end,
       COUNT(*) AS readings, CAST(SUM(vc) AS BIGINT) AS vc_sum
FROM (
  SELECT *, SUM(CASE WHEN prev IS NULL OR arrival_ts > prev + INTERVAL 5 SECOND THEN 1 ELSE 0 END)
            OVER (PARTITION BY id ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
  FROM (SELECT *, lag(arrival_ts) OVER (PARTITION BY id ORDER BY arrival_ts, seq) AS prev FROM ({_RECORDS}) s) a) b
GROUP BY id, sess
"""


def sensor_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw readings (copies included); order-aware jobs drop copies inside their scans."""
    return read_log(spark, base_dir, "sensor_log")


def levels(spark: SparkSession, base_dir: str, with_ts: bool = True) -> DataFrame:
    """Readings with a level, for the rolling jobs.

    Order-aware jobs pass only the columns they use, so the scan's summary
    branch reads exactly what the main branch reads and shares its shuffle.
    """
    cols = ["seq", "id", "ts", "vc"] if with_ts else ["seq", "id", "vc"]
    return sensor_log(spark, base_dir).select(*cols).filter(F.col("vc").isNotNull())


def rolling_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running maximum level per gauge; ts stays that of the gauge's first reading."""
    d = rolling.rolling_max(levels(spark, base_dir), ["id"], "vc", ORDER, keep_first=["ts"])
    return d.select("seq", "id", "ts", "vc")


def rolling_max_by(spark: SparkSession, base_dir: str, first: bool = True) -> DataFrame:
    """The reading holding the highest level so far per gauge (earliest on ties unless first=False)."""
    d = rolling.rolling_max_by(levels(spark, base_dir), ["id"], "vc", ORDER, carry=["seq", "ts"], first=first)
    return d.select("seq", "id", "max_seq", "max_ts", "max_vc")


def rolling_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gauge fold: first reading's ts and the running level sum."""
    d = rolling.rolling_reduce(levels(spark, base_dir), ["id"], "vc", ORDER, keep_first=["ts"])
    return d.select("seq", "id", "ts", "vc_sum")


def running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level sum per gauge after each reading (bigint)."""
    return rolling.running_sum(levels(spark, base_dir, False), ["id"], "vc", ORDER).select("seq", "id", "running_sum")


def running_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean level per gauge after each reading."""
    return rolling.running_avg(levels(spark, base_dir, False), ["id"], "vc", ORDER).select("seq", "id", "running_avg")


def running_top_k(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The gauge's k highest levels so far after each reading, descending, duplicates kept."""
    return rolling.running_top_k(levels(spark, base_dir, False), ["id"], "vc", ORDER, k=k).select("seq", "id", "top")


def jump_alert(spark: SparkSession, base_dir: str, limit: int = JUMP_LIMIT) -> DataFrame:
    """Readings whose level differs from the gauge's previous reading by more than ``limit``."""
    d = rolling.jump_alerts(levels(spark, base_dir), ["id"], "vc", ORDER, limit)
    return d.select("seq", "id", "ts", "vc", "prev_vc")


def side_output(spark: SparkSession, base_dir: str, limit: int = JUMP_LIMIT) -> DataFrame:
    """Every reading tagged 'main', jump alerts also tagged 'alert', from one pass."""
    d = rolling.previous_value(levels(spark, base_dir, False), ["id"], "vc", ORDER, "prev_vc")
    jump = F.abs(F.col("vc").cast("bigint") - F.col("prev_vc")) > F.lit(limit)
    tags = F.when(jump, F.array(F.lit("main"), F.lit("alert"))).otherwise(F.array(F.lit("main")))
    return d.select(F.explode(tags).alias("tag"), "seq", "id", "vc")


def side_outputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The 'main' and 'alert' outputs of ``side_output``, written in one pass and read apart."""
    return route_by_tag(side_output(spark, base_dir), ["main", "alert"], work_dir(spark, "tagged"))


def key_by(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """Each reading with its parity key; with ``partitions`` rows of a key share a partition."""
    d = parity_key(records(spark, base_dir, "sensor_log", "id", "vc"), "vc", "parity", partitions)
    return d.select("seq", "id", "vc", "parity")


def keyed_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading tagged with the gauge key it is grouped under."""
    return records(spark, base_dir, "sensor_log", "id", "vc").select(F.col("id").alias("key"), "seq", "vc")


def shuffle_rows(spark: SparkSession, base_dir: str, partitions: int = 16, seed: int = 7) -> DataFrame:
    """Readings spread over ``partitions`` by a seeded hash of seq (stable under retries)."""
    return shuffle_by_seed(records(spark, base_dir, "sensor_log"), partitions, seed)


def rebalance_rows(spark: SparkSession, base_dir: str, partitions: int = 12) -> DataFrame:
    """Readings spread evenly over ``partitions`` partitions."""
    return rebalance(records(spark, base_dir, "sensor_log"), partitions)


def source_collection(spark: SparkSession, base_dir: str, ids: list[str] | None = None) -> DataFrame:
    """Readings of the gauges named in a literal list (exact match)."""
    ids = LISTED_GAUGES if ids is None else ids
    return keep_listed(records(spark, base_dir, "sensor_log"), "id", ids)


def _all(spark, base_dir):
    return records(spark, base_dir, "sensor_log")


def window_tumbling_event(spark: SparkSession, base_dir: str, size: int = SIZE) -> DataFrame:
    """Readings per gauge in tumbling event-time windows of ``size`` seconds."""
    d = windows.tumbling(_all(spark, base_dir), ["id"], "ts", size, [F.count(F.lit(1)).alias("readings")])
    return d.select("id", "window_start", "window_end", "readings")


def window_sliding_event(spark: SparkSession, base_dir: str, size: int = SIZE, slide: int = SLIDE) -> DataFrame:
    """Readings per gauge in event-time windows of ``size`` s sliding every ``slide`` s."""
    d = windows.sliding(_all(spark, base_dir), ["id"], "ts", size, slide, [F.count(F.lit(1)).alias("readings")])
    return d.select("id", "window_start", "window_end", "readings")


def window_reduce(spark: SparkSession, base_dir: str, size: int = SIZE) -> DataFrame:
    """Level sum per gauge and tumbling window (readings with a level)."""
    d = windows.tumbling(levels(spark, base_dir).dropDuplicates(["seq"]), ["id"], "ts", size,
                         [F.sum(F.col("vc").cast("bigint")).alias("vc_sum")])
    return d.select("id", "window_start", "window_end", "vc_sum")


def window_aggregate(spark: SparkSession, base_dir: str, size: int = SIZE) -> DataFrame:
    """Count, total and mean level per gauge and tumbling window (readings with a level)."""
    d = windows.tumbling(levels(spark, base_dir).dropDuplicates(["seq"]), ["id"], "ts", size,
                         [F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")])
    return d.select("id", "window_start", "window_end", "readings", "vc_sum",
                    (F.col("vc_sum").cast("double") / F.col("readings")).alias("vc_avg"))


def window_process(spark: SparkSession, base_dir: str, size: int = SIZE) -> DataFrame:
    """At each window's close: the gauge, bounds, count and levels ordered by (ts, seq), nulls in place."""
    items = F.struct("ts", "seq", "vc")
    d = windows.tumbling(_all(spark, base_dir), ["id"], "ts", size,
                         [F.count(F.lit(1)).alias("readings"), F.sort_array(F.collect_list(items)).alias("_rows")])
    return d.select("id", "window_start", "window_end", "readings",
                    F.transform("_rows", lambda r: r["vc"]).alias("vcs"))


def _reemit(pdf: pd.DataFrame) -> pd.DataFrame:
    """Whole-window function: re-emit each reading with its window bounds (any number of windows)."""
    return pdf[["seq", "id", "ts", "vc", "window_start", "window_end"]]


def window_apply(spark: SparkSession, base_dir: str, size: int = SIZE) -> DataFrame:
    """A whole-window pandas function per gauge and window, re-emitting each reading with its window."""
    schema = "seq bigint, id string, ts bigint, vc int, window_start bigint, window_end bigint"
    return windows.apply_per_window(_all(spark, base_dir).select("seq", "id", "ts", "vc"), ["id"], "ts",
                                    size, _reemit, schema)


def window_session_event(spark: SparkSession, base_dir: str, gap: int = GAP) -> DataFrame:
    """Event-time sessions per gauge: readings up to ``gap`` seconds apart share a session."""
    d = windows.sessions(sensor_log(spark, base_dir).select("seq", "id", "ts", "vc"), ["id"], F.col("ts"),
                         F.col("ts") + F.lit(gap),
                         ["ts", "seq"], [F.count(F.lit(1)).alias("readings"),
                                         F.sum(F.col("vc").cast("bigint")).alias("vc_sum")])
    return d.select("id", "session_start", "session_end", "readings", "vc_sum")


def _dynamic_gap_ok(gap_col: str):
    return F.col(gap_col).isNotNull() & (F.col(gap_col) > 0)


def window_session_dynamic(spark: SparkSession, base_dir: str, gap_col: str = "vc") -> DataFrame:
    """Event-time sessions per gauge where each reading's span is [ts, ts + its gap column)."""
    ok = (sensor_log(spark, base_dir).filter(_dynamic_gap_ok(gap_col))
          .select("seq", "id", "ts", (F.col("ts") + F.col(gap_col).cast("bigint")).alias("_span_end")))
    d = windows.sessions(ok, ["id"], F.col("ts"), F.col("_span_end"),
                         ["ts", "seq"], [F.count(F.lit(1)).alias("readings")], consumed=("_span_end",))
    return d.select("id", "session_start", "session_end", "readings")


def window_session_dynamic_errors(spark: SparkSession, base_dir: str, gap_col: str = "vc") -> DataFrame:
    """Readings left out of dynamic sessions because their gap is null or not positive."""
    return records(spark, base_dir, "sensor_log").filter(~F.coalesce(_dynamic_gap_ok(gap_col), F.lit(False)))


def window_count_tumbling(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Level sums over each run of ``size`` consecutive readings per gauge; incomplete runs never fire."""
    d = windows.count_windows_tumbling(sensor_log(spark, base_dir).select("seq", "id", "vc"), ["id"], ORDER, size,
                                       [F.sum(F.col("vc").cast("bigint")).alias("vc_sum")])
    return d.select("id", "window_no", "first_seq", "last_seq", "vc_sum")


def window_count_sliding(spark: SparkSession, base_dir: str, size: int = 5, slide: int = 2) -> DataFrame:
    """On every ``slide``-th reading of a gauge, the level sum over its last ``size`` readings."""
    d = windows.count_windows_sliding(sensor_log(spark, base_dir).select("seq", "id", "vc"), ["id"], ORDER, size, slide,
                                      [F.sum(F.col("vc").cast("bigint")).alias("vc_sum")])
    return d.select("id", "last_seq", "readings", "vc_sum")


def late_data_drop(spark: SparkSession, base_dir: str, size: int = SIZE, delay: int = DELAY) -> DataFrame:
    """Readings that arrive after their window closed under a shared watermark of ``delay`` s."""
    d = windows.late_rows(sensor_log(spark, base_dir).select("seq", "id", "ts"), "ts", size, delay, ORDER)
    return d.select("seq", "id", "ts", "window_start", "watermark_ts")


def _watermarked_counts(spark, base_dir, size, delay):
    kept = windows.on_time_rows(sensor_log(spark, base_dir).select("seq", "id", "ts"), "ts", size, delay, ORDER)
    return (kept.groupBy("id", "window_start").agg(F.count(F.lit(1)).alias("readings"))
            .select("id", "window_start", (F.col("window_start") + size).alias("window_end"), "readings"))


def watermark_bounded(spark: SparkSession, base_dir: str, size: int = SIZE, delay: int = DELAY) -> DataFrame:
    """Readings per gauge and window, tolerating ``delay`` s of disorder and dropping later rows."""
    return _watermarked_counts(spark, base_dir, size, delay)


def watermark_monotonic(spark: SparkSession, base_dir: str, size: int = SIZE) -> DataFrame:
    """Readings per gauge and window when no disorder is allowed."""
    return _watermarked_counts(spark, base_dir, size, 0)


def window_sliding_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and level sum per gauge in arrival-time windows of 5 s sliding every 2 s."""
    d = windows.time_windows(_all(spark, base_dir), ["id"], "arrival_ts", "5 seconds", "2 seconds",
                             [F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")])
    return d.select("id", "window_start", "window_end", "readings", "vc_sum")


def window_session_arrival(spark: SparkSession, base_dir: str, gap_seconds: int = GAP) -> DataFrame:
    """Arrival-time sessions per gauge with a ``gap_seconds`` gap: count and level sum."""
    raw = sensor_log(spark, base_dir).select("seq", "id", "vc", F.unix_micros("arrival_ts").alias("_arr_us"))
    d = windows.sessions(raw, ["id"], F.col("_arr_us"), F.col("_arr_us") + F.lit(gap_seconds * 1_000_000),
                         ["_arr_us", "seq"], [F.count(F.lit(1)).alias("readings"),
                                              F.sum(F.col("vc").cast("bigint")).alias("vc_sum")])
    return d.select("id", F.timestamp_micros("session_start").alias("session_start"),
                    F.timestamp_micros("session_end").alias("session_end"), "readings", "vc_sum")


RISE_SECONDS = 5


def rising_alert(spark: SparkSession, base_dir: str, duration: int = RISE_SECONDS) -> DataFrame:
    """Alerts when a gauge's level keeps rising for ``duration`` seconds with no flat or falling reading."""
    d = rising_alerts(levels(spark, base_dir), "id", "vc", "ts", "seq", duration)
    return d.select(F.col("key").alias("id"), "alert_ts", "armed_seq")


def rising_alert_outputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The readings and, as a separate side output, the rising alerts."""
    return {"readings": records(spark, base_dir, "sensor_log"), "alerts": rising_alert(spark, base_dir)}


ROLLING_FOLD_SQL = f"""
SELECT seq, id, first_value(ts) {_RUN} AS ts, vc AS last_vc, CAST(sum(greatest(vc::BIGINT - before, 0)) {_RUN} AS BIGINT) AS climb
FROM (SELECT *, coalesce(lag(vc) OVER (PARTITION BY id ORDER BY seq), vc) AS before FROM ({_LEVELS}) s) x
"""

CLIMB = Fold(
    "ts bigint, last_vc int, climb bigint",
    start=lambda reading: (reading.ts, reading.vc, 0),
    step=lambda state, reading: (state[0], reading.vc, state[2] + max(reading.vc - state[1], 0)))


def rolling_fold(spark: SparkSession, base_dir: str, fold: Fold = CLIMB, **kw) -> DataFrame:
    """A gauge's folded state after each reading in arrival order; here, how far the level has climbed in all."""
    levels = read_log(spark, base_dir, "sensor_log").select("seq", "id", "ts", "vc").filter("vc is not null")
    out = fold_rows(levels, ["id"], ORDER, fold, **kw)
    return out.select("seq", "id", *[c for c in out.columns if c not in ("seq", "id")])


FLAT_STRETCHES_SQL = f"""
WITH r AS (SELECT *, ts - ((ts % 3600) + 3600) % 3600 AS h FROM ({_LEVELS}) s),
     m AS (SELECT *, CASE WHEN vc = lag(vc) OVER w THEN 0 ELSE 1 END AS new FROM r WINDOW w AS (PARTITION BY id, h ORDER BY ts, seq)),
     g AS (SELECT *, sum(new) OVER (PARTITION BY id, h ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS n FROM m),
     f AS (SELECT id, h, n, min(ts) AS a, max(ts) - min(ts) AS len, any_value(vc) AS vc, count(*) AS c FROM g GROUP BY ALL)
SELECT id, h AS window_start, h + 3600 AS window_end, CAST(sum(c) AS BIGINT) AS readings, arg_min(a, (-len, n)) AS flat_start,
       max(len) AS flat_seconds, arg_min(vc, (-len, n)) AS flat_vc
FROM f GROUP BY id, h
"""


def _join_flats(a: tuple, b: tuple) -> tuple:
    """Join two neighbouring stretches of readings; see ``LONGEST_FLAT``."""
    readings = a[0] + b[0]
    if a[2][2] != b[1][2]:
        return readings, a[1], b[2], max(a[3], b[3], key=lambda flat: flat[1] - flat[0])
    joined = (a[2][0], b[1][1], b[1][2])
    first = joined if a[1] == a[2] else a[1]
    last = joined if b[1] == b[2] else b[2]
    return readings, first, last, max(a[3], joined, b[3], key=lambda flat: flat[1] - flat[0])


def _one_reading(reading) -> tuple:
    flat = (reading.ts, reading.ts, reading.vc)
    return 1, flat, flat, flat


# The number of readings, and the first, the last and the longest flat stretch, each as (from, to, level).
LONGEST_FLAT = Aggregate(
    "n bigint, a array<bigint>, z array<bigint>, longest array<bigint>",
    "readings bigint, flat_start bigint, flat_seconds bigint, flat_vc int",
    start=_one_reading,
    add=lambda state, reading: _join_flats(state, _one_reading(reading)),
    merge=lambda one, other: _join_flats(*((s[0], *map(tuple, s[1:])) for s in (one, other))),
    finish=lambda state: (state[0], state[3][0], state[3][1] - state[3][0], state[3][2]))


def flat_stretches(spark: SparkSession, base_dir: str, aggregate: Aggregate = LONGEST_FLAT, size: int = 3600) -> DataFrame:
    """The longest time each gauge's level stood still in every hour, or another aggregate over its readings in order."""
    levels = read_log(spark, base_dir, "sensor_log").select("seq", "id", "ts", "vc").filter("vc is not null")
    levels = levels.withColumn("window_start", F.col("ts") - F.pmod("ts", F.lit(size)))
    out = aggregate_in_order(levels, ["id", "window_start"], ["ts", "seq"], aggregate)
    rest = [c for c in out.columns if c not in ("id", "window_start")]
    return out.select("id", "window_start", (F.col("window_start") + size).alias("window_end"), *rest)


WATERMARK_TRADEOFF_SQL = f"""
WITH n AS (SELECT greatest(coalesce(watermark_ts - window_start - 5, -1) + 1, 0) AS delay, count(*) AS n FROM ({_WATERMARK}) x GROUP BY 1)
SELECT delay, CAST(sum(n) OVER () - sum(n) OVER (ORDER BY delay) AS BIGINT) AS lost, 1 - sum(n) OVER (ORDER BY delay) / sum(n) OVER () AS lost_share FROM n
"""


def watermark_tradeoff(spark: SparkSession, base_dir: str, size: int = SIZE, **kw) -> DataFrame:
    """Readings that each watermark delay would lose; one row per delay that loses fewer than a shorter one.

    Each reading has a smallest delay that keeps it: how long its window was
    over when it arrived. One pass finds it for all readings, and all delays are
    read off the counts per smallest delay. ``kw`` goes to the blocked scans.
    """
    readings = windows.watermark_before(sensor_log(spark, base_dir).select("seq", "ts"), "ts", ORDER, **kw)
    over = F.col("watermark_ts") - tumbling_start("ts", size) - size
    needed = F.greatest(F.coalesce(over + 1, F.lit(0)), F.lit(0)).alias("delay")
    counts = readings.groupBy(needed).agg(F.count(F.lit(1)).alias("n"))
    kept = scan(counts, [], ["delay"], [Step("kept", "sum", F.col("n"))], dedupe_on=None, **kw)
    total = counts.agg(F.sum("n")).scalar()
    lost = total - F.col("kept")
    return kept.select("delay", lost.alias("lost"), (lost / total).alias("lost_share"))


HOURLY_LEVELS_SQL = f"""
WITH r AS (SELECT id, ts, vc, lead(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS until FROM ({_LEVELS}) s),
     h AS (SELECT *, unnest(range(CAST(floor(ts / 3600) * 3600 AS BIGINT), greatest(coalesce(until, ts), ts + 1), 3600)) AS hour_start FROM r),
     p AS (SELECT *, least(coalesce(until, ts), hour_start + 3600) - greatest(ts, hour_start) AS s FROM h)
SELECT id, hour_start, count(*) FILTER (ts >= hour_start) AS readings, CAST(sum(s) AS BIGINT) AS seconds, sum(vc::BIGINT * s) / sum(s) AS mean_level
FROM p GROUP BY id, hour_start HAVING sum(s) > 0
"""


def hourly_levels(spark: SparkSession, base_dir: str, size: int = 3600, **kw) -> DataFrame:
    """Mean level of each gauge in every hour, weighted by how long each level held; silent hours included.

    A level holds until the gauge's next reading in event time. Only a reading
    whose level outlasts its hour becomes several rows, one for each hour of the
    result. ``kw`` goes to the blocked scan.
    """
    levels = read_log(spark, base_dir, "sensor_log").select("seq", "id", "ts", "vc").filter("vc is not null")
    held = scan(levels, ["id"], ["ts", "seq"], [Step("until", "next", F.col("ts"))], **kw)
    last_second = F.greatest(F.coalesce(F.col("until") - 1, F.col("ts")), F.col("ts"))
    hours = F.sequence(tumbling_start("ts", size), tumbling_start(last_second, size), F.lit(size).cast("bigint"))
    parts = held.withColumn("hour_start", F.explode(hours))
    covered = F.least(F.coalesce("until", "ts"), F.col("hour_start") + size) - F.greatest("ts", "hour_start")
    parts = parts.withColumn("covered", covered)
    return (parts.groupBy("id", "hour_start")
            .agg(F.count_if(F.col("ts") >= F.col("hour_start")).alias("readings"), F.sum("covered").alias("seconds"),
                 F.sum(F.col("vc") * F.col("covered")).alias("_area"))
            .filter("seconds > 0")
            .select("id", "hour_start", "readings", "seconds", (F.col("_area") / F.col("seconds")).alias("mean_level")))
