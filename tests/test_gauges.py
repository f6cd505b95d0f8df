import pytest
from pyspark.sql import functions as F

from eventlens.operators import rolling, windows
from eventlens.plans import gauges

from oracle import assert_same, duck

CASES = [
    (gauges.rolling_max, gauges.ROLLING_MAX_SQL),
    (gauges.rolling_max_by, gauges.ROLLING_MAX_BY_SQL),
    (gauges.rolling_reduce, gauges.ROLLING_REDUCE_SQL),
    (gauges.running_sum, gauges.RUNNING_SUM_SQL),
    (gauges.running_avg, gauges.RUNNING_AVG_SQL),
    (gauges.running_top_k, gauges.RUNNING_TOP_K_SQL),
    (gauges.jump_alert, gauges.JUMP_ALERT_SQL),
    (gauges.side_output, gauges.SIDE_OUTPUT_SQL),
    (gauges.key_by, gauges.KEY_BY_SQL),
    (gauges.keyed_process, gauges.KEYED_PROCESS_SQL),
    (gauges.shuffle_rows, gauges.ALL_RECORDS_SQL),
    (gauges.rebalance_rows, gauges.ALL_RECORDS_SQL),
    (gauges.source_collection, gauges.SOURCE_COLLECTION_SQL),
    (gauges.window_tumbling_event, gauges.WINDOW_TUMBLING_EVENT_SQL),
    (gauges.window_sliding_event, gauges.WINDOW_SLIDING_EVENT_SQL),
    (gauges.window_reduce, gauges.WINDOW_REDUCE_SQL),
    (gauges.window_aggregate, gauges.WINDOW_AGGREGATE_SQL),
    (gauges.window_process, gauges.WINDOW_PROCESS_SQL),
    (gauges.window_apply, gauges.WINDOW_APPLY_SQL),
    (gauges.window_session_event, gauges.WINDOW_SESSION_EVENT_SQL),
    (gauges.window_session_dynamic, gauges.WINDOW_SESSION_DYNAMIC_SQL),
    (gauges.window_count_tumbling, gauges.WINDOW_COUNT_TUMBLING_SQL),
    (gauges.window_count_sliding, gauges.WINDOW_COUNT_SLIDING_SQL),
    (gauges.late_data_drop, gauges.LATE_DATA_DROP_SQL),
    (gauges.watermark_bounded, gauges.WATERMARK_BOUNDED_SQL),
    (gauges.watermark_monotonic, gauges.WATERMARK_MONOTONIC_SQL),
    (gauges.window_sliding_arrival, gauges.WINDOW_SLIDING_ARRIVAL_SQL),
    (gauges.window_session_arrival, gauges.WINDOW_SESSION_ARRIVAL_SQL),
    (gauges.rolling_fold, gauges.ROLLING_FOLD_SQL),
    (gauges.flat_stretches, gauges.FLAT_STRETCHES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    import os
    sf = os.path.join(data_root, folder)
    assert_same(job(spark, sf), duck(sf), sql)


# Small blocks force every key across many blocks, so the carried values are exercised.
SMALL = {"rows_per_block": 97}


def test_blocked_rolling_jobs_match_sql(spark, sf_mid):
    con = duck(sf_mid)
    lv = gauges.levels(spark, sf_mid)
    o = gauges.ORDER
    assert_same(rolling.running_sum(lv, ["id"], "vc", o, **SMALL).select("seq", "id", "running_sum"),
                con, gauges.RUNNING_SUM_SQL)
    assert_same(rolling.running_avg(lv, ["id"], "vc", o, **SMALL).select("seq", "id", "running_avg"),
                con, gauges.RUNNING_AVG_SQL)
    assert_same(rolling.rolling_max(lv, ["id"], "vc", o, ["ts"], **SMALL).select("seq", "id", "ts", "vc"),
                con, gauges.ROLLING_MAX_SQL)
    assert_same(rolling.rolling_max_by(lv, ["id"], "vc", o, ["seq", "ts"], **SMALL)
                .select("seq", "id", "max_seq", "max_ts", "max_vc"), con, gauges.ROLLING_MAX_BY_SQL)
    assert_same(rolling.running_top_k(lv, ["id"], "vc", o, 3, **SMALL).select("seq", "id", "top"),
                con, gauges.RUNNING_TOP_K_SQL)
    assert_same(rolling.jump_alerts(lv, ["id"], "vc", o, 10, **SMALL).select("seq", "id", "ts", "vc", "prev_vc"),
                con, gauges.JUMP_ALERT_SQL)


def test_blocked_windows_match_sql(spark, sf_mid):
    con = duck(sf_mid)
    raw = gauges.sensor_log(spark, sf_mid)
    s = windows.sessions(raw, ["id"], F.col("ts"), F.col("ts") + 5, ["ts", "seq"],
                         [F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")],
                         **SMALL)
    assert_same(s.select("id", "session_start", "session_end", "readings", "vc_sum"), con,
                gauges.WINDOW_SESSION_EVENT_SQL)
    t = windows.count_windows_tumbling(raw, ["id"], ["seq"], 5, [F.sum(F.col("vc").cast("bigint")).alias("vc_sum")],
                                       **SMALL)
    assert_same(t.select("id", "window_no", "first_seq", "last_seq", "vc_sum"), con, gauges.WINDOW_COUNT_TUMBLING_SQL)
    c = windows.count_windows_sliding(raw, ["id"], ["seq"], 5, 2, [F.sum(F.col("vc").cast("bigint")).alias("vc_sum")],
                                      **SMALL)
    assert_same(c.select("id", "last_seq", "readings", "vc_sum"), con, gauges.WINDOW_COUNT_SLIDING_SQL)
    late = windows.late_rows(raw.select("seq", "id", "ts"), "ts", 5, 2, ["seq"], **SMALL)
    assert_same(late.select("seq", "id", "ts", "window_start", "watermark_ts"), con, gauges.LATE_DATA_DROP_SQL)


def six_readings(spark):
    # Sensor a at times 1, 2, 4, 6 and sensor b at 3, 5; the level is ten times the time.
    rows = [(t, "a" if t in (1, 2, 4, 6) else "b", t, 10 * t) for t in range(1, 7)]
    return spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int")


def test_six_reading_rolling_values(spark):
    df = six_readings(spark)
    o = ["seq"]
    k3 = {r.seq: r.running_sum for r in rolling.running_sum(df, ["id"], "vc", o).collect()}
    assert [k3[s] for s in (1, 2, 4, 6)] == [10, 30, 70, 130] and [k3[3], k3[5]] == [30, 80]
    k4 = {r.seq: r.running_avg for r in rolling.running_avg(df, ["id"], "vc", o).collect()}
    assert [k4[s] for s in (1, 2, 4, 6)] == pytest.approx([10, 15, 70 / 3, 32.5])
    top = {r.seq: r.top for r in rolling.running_top_k(df, ["id"], "vc", o, 3).collect()}
    assert top[6] == [60, 40, 20] and top[5] == [50, 30]
    alerts = sorted(r.ts for r in rolling.jump_alerts(df, ["id"], "vc", o, 10).collect())
    assert alerts == [4, 5, 6]


def test_six_reading_windows(spark):
    df = six_readings(spark)
    sl = windows.sliding(df, ["id"], "ts", 5, 2, [F.count(F.lit(1)).alias("n")])
    got = sorted((r.id, r.window_start, r.window_end, r.n) for r in sl.collect())
    assert [g for g in got if g[0] == "a"] == [("a", -2, 3, 2), ("a", 0, 5, 3), ("a", 2, 7, 3), ("a", 4, 9, 2),
                                               ("a", 6, 11, 1)]
    se = windows.sessions(df, ["id"], F.col("ts"), F.col("ts") + 5, ["ts", "seq"], [F.count(F.lit(1)).alias("n")])
    assert sorted((r.id, r.session_start, r.session_end, r.n) for r in se.collect()) == [("a", 1, 11, 4),
                                                                                       ("b", 3, 10, 2)]


def test_count_windows_edges(spark):
    rows = [(i, "g", i, i) for i in range(1, 13)] + [(3, "g", 3, 3)]
    df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int")
    t = windows.count_windows_tumbling(df, ["id"], ["seq"], 5, [F.sum("vc").alias("s")], rows_per_block=2)
    assert sorted((r.window_no, r.first_seq, r.last_seq, r.s) for r in t.collect()) == [(1, 1, 5, 15), (2, 6, 10, 40)]
    c = windows.count_windows_sliding(df, ["id"], ["seq"], 5, 2, [F.sum("vc").alias("s")], rows_per_block=2)
    assert [r.readings for r in c.orderBy("last_seq").collect()] == [2, 4, 5, 5, 5, 5]


def test_one_window_at_a_time_sees_single_windows(spark):
    df = six_readings(spark)
    seen = windows.apply_per_window(
        df, ["id"], "ts", 5,
        windows.one_window_at_a_time(lambda g: g.assign(n=len(g))[["id", "window_start", "n"]], ["id"]),
        "id string, window_start bigint, n long")
    got = sorted(set((r.id, r.window_start, r.n) for r in seen.collect()))
    assert got == [("a", 0, 3), ("a", 5, 1), ("b", 0, 1), ("b", 5, 1)]


def test_window_apply_with_tiny_arrow_batches(spark, sf_mid):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        calls = windows.apply_per_window(
            gauges.sensor_log(spark, sf_mid).dropDuplicates(["seq"]), ["id"], "ts", 5,
            lambda pdf: pdf.groupby(["id", "window_start"]).size().reset_index(name="n"),
            "id string, window_start bigint, n long")
        got = {(r.id, r.window_start): r.n for r in calls.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {(r.id, r.window_start): r.readings for r in gauges.window_tumbling_event(spark, sf_mid).collect()}
    assert got == want


def test_last_rolling_row_equals_final_values(spark, sf_mid):
    lv = gauges.levels(spark, sf_mid, with_ts=False)
    each = rolling.running_sum(lv, ["id"], "vc", ["seq"], rows_per_block=97)
    final = {r.id: r.running_sum for r in rolling.final_per_key(each, ["id"], "seq", ["running_sum"]).collect()}
    totals = {r.id: r.total for r in lv.dropDuplicates(["seq"]).groupBy("id").agg(
        F.sum(F.col("vc").cast("bigint")).alias("total")).collect()}
    assert final == totals


def test_rolling_max_by_tie_rule(spark):
    rows = [(1, "g", 10, 5), (2, "g", 11, 7), (3, "g", 12, 7), (4, "g", 13, 6)]
    df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int")
    first = {r.seq: r.max_seq for r in rolling.rolling_max_by(df, ["id"], "vc", ["seq"], ["seq", "ts"],
                                                               first=True, rows_per_block=1).collect()}
    latest = {r.seq: r.max_seq for r in rolling.rolling_max_by(df, ["id"], "vc", ["seq"], ["seq", "ts"],
                                                                first=False, rows_per_block=1).collect()}
    assert first == {1: 1, 2: 2, 3: 2, 4: 2}
    assert latest == {1: 1, 2: 2, 3: 3, 4: 3}
