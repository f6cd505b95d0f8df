import os
from collections import Counter

import duckdb
import pytest

from eventlens.operators.alerts import rising_alerts
from eventlens.plans import gauges

import brute
from oracle import rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rising_alert_matches_simulation(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT seq, id, ts, vc FROM '{sf}/sensor_log.parquet' WHERE vc IS NOT NULL").fetchall()
    want = Counter(brute.rising_alerts(rows, 5))
    assert rows_of_spark(gauges.rising_alert(spark, sf)) == want
    small = rising_alerts(gauges.levels(spark, sf), "id", "vc", "ts", "seq", 5, rows_per_block=31)
    assert rows_of_spark(small) == want


def test_rising_alert_example(spark):
    # Levels 10, 20, 40, 60 at times 1, 2, 4, 6 alert at 6 and 11.
    df = spark.createDataFrame([(1, "a", 1, 10), (2, "a", 2, 20), (3, "a", 4, 40), (4, "a", 6, 60)],
                               "seq bigint, id string, ts bigint, vc int")
    got = sorted((r.alert_ts, r.armed_seq) for r in rising_alerts(df, "id", "vc", "ts", "seq", 5).collect())
    assert got == [(6, 1), (11, 4)]


def test_flat_reading_cancels(spark):
    rows = [(1, "a", 1, 10), (2, "a", 3, 10), (3, "a", 4, 12), (4, "a", 8, 11), (5, "b", 1, 5), (6, "b", 2, 4)]
    df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int")
    got = sorted((r.key, r.alert_ts) for r in rising_alerts(df, "id", "vc", "ts", "seq", 5, rows_per_block=1).collect())
    assert got == sorted(brute.rising_alerts([tuple(r) for r in rows], 5) and
                         [(k, t) for k, t, _ in brute.rising_alerts([tuple(r) for r in rows], 5)])
