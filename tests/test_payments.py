import os
from collections import Counter

import duckdb
import pytest

from eventlens.plans import payments

import brute
from oracle import assert_same, duck, rows_of_spark

CASES = [
    (payments.reconcile_payments, payments.RECONCILE_PAYMENTS_SQL),
    (payments.unmatched_payments, payments.UNMATCHED_PAYMENTS_SQL),
    (payments.connect_streams, payments.CONNECT_STREAMS_SQL),
    (payments.order_timeouts, payments.ORDER_TIMEOUTS_SQL),
    (payments.settlement_delay, payments.SETTLEMENT_DELAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    sf = os.path.join(data_root, folder)
    assert_same(job(spark, sf), duck(sf), sql)


def _brute_inputs(sf):
    con = duckdb.connect()
    pays = con.execute(f"SELECT DISTINCT seq, order_id, tx_id, ts FROM '{sf}/order_log.parquet' "
                       "WHERE event_type = 'pay' AND tx_id <> ''").fetchall()
    receipts = con.execute(f"SELECT DISTINCT seq, tx_id, pay_channel, ts FROM '{sf}/receipt_log.parquet' "
                           "WHERE tx_id IS NOT NULL").fetchall()
    return brute.reconcile(pays, receipts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconcile_matches_sequential_simulation(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    want_matches, want_unmatched = _brute_inputs(sf)
    ev = payments.payment_events(spark, sf)
    aligned = payments.reconcile(ev, rows_per_block=40)
    assert rows_of_spark(payments.matches(aligned)) == Counter(want_matches)
    got_un = aligned.filter("not in_match").selectExpr(
        "CASE WHEN side = 0 THEN 'pay' ELSE 'receipt' END", "seq", "tx_id", "ts", "replaced")
    assert rows_of_spark(got_un) == Counter(want_unmatched)


def test_reconcile_small_cases(spark):
    # pay, pay, receipt matches only the second pay; pay, receipt, receipt matches once.
    rows = [(1, "a", 0, 10, 1, None), (2, "a", 0, 11, 2, None), (3, "a", 1, None, 3, "card"),
            (4, "b", 0, 20, 4, None), (5, "b", 1, None, 5, "card"), (6, "b", 1, None, 6, "bank"),
            (6, "b", 1, None, 6, "bank"), (7, "c", 1, None, 7, None), (7, "c", 0, 30, 7, None)]
    ev = spark.createDataFrame(rows, "seq bigint, tx_id string, side int, order_id bigint, ts bigint, pay_channel string")
    got = sorted(tuple(r) for r in payments.matches(payments.reconcile(ev, rows_per_block=1)).collect())
    assert got == [("a", 11, 2, 2, 3, 3, "card"), ("b", 20, 4, 4, 5, 5, "card"), ("c", 30, 7, 7, 7, 7, None)]


def test_order_timeouts_edges(spark):
    rows = [(1, 1, "create", 0), (2, 1, "pay", 899),       # paid just inside
            (3, 2, "create", 0), (4, 2, "pay", 900),       # exactly 900 s: timeout
            (5, 3, "create", 0), (6, 3, "modify", 5), (7, 3, "pay", 10),  # discarded
            (8, 4, "create", 0),                           # never paid
            (9, 5, "pay", 3), (10, 5, "create", 3),        # pay arrives first, same second: pay is before create
            (11, 6, "pay", 7)]                             # pay without create
    df = spark.createDataFrame(rows, "seq bigint, order_id bigint, event_type string, ts bigint")
    got = sorted((r.order_id, r.status, r.pay_seq) for r in payments.classify_orders(df, rows_per_block=1).collect())
    assert got == [(1, "paid", 2), (2, "timeout", None), (4, "timeout", None), (5, "timeout", None)]
