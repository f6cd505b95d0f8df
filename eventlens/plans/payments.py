"""Order and payment jobs over ``order_log`` and ``receipt_log``.

Payments are ``order_log`` records with ``event_type = 'pay'`` and a
non-empty ``tx_id`` (``create`` rows carry an empty ``tx_id`` and are dropped
before any shuffle). Receipts are ``receipt_log`` records with a ``tx_id``.
Both logs share one arrival clock, ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.reconcile import align
from eventlens.operators.scan import Step, scan
from eventlens.operators.transforms import connect, route_by_tag
from eventlens.session import work_dir
from eventlens.sources.logs import read_log, records

PAY_WINDOW = 900

_PAYS = "(SELECT DISTINCT seq, order_id, tx_id, ts FROM order_log WHERE event_type = 'pay' AND tx_id <> '')"
_RECEIPTS = "(SELECT DISTINCT seq, tx_id, pay_channel, ts FROM receipt_log WHERE tx_id IS NOT NULL)"
_ALIGNED = f"""
(SELECT *, (pos - run_from) % 2 = 0 AS first_of_pair,
        next_side IS NOT NULL AND next_side <> side AS differs_next
 FROM (SELECT *, max(CASE WHEN prev_side IS NULL OR prev_side = side THEN pos END)
                     OVER (PARTITION BY tx_id ORDER BY seq, side ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_from
       FROM (SELECT *, row_number() OVER w AS pos, lag(side) OVER w AS prev_side, lead(side) OVER w AS next_side,
                    lead(seq) OVER w AS next_seq, lead(ts) OVER w AS next_ts, lead(order_id) OVER w AS next_order_id,
                    lead(pay_channel) OVER w AS next_channel
             FROM (SELECT seq, tx_id, 0 AS side, order_id, ts, NULL AS pay_channel FROM {_PAYS} p
                   UNION ALL
                   SELECT seq, tx_id, 1 AS side, NULL AS order_id, ts, pay_channel FROM {_RECEIPTS} r) u
             WINDOW w AS (PARTITION BY tx_id ORDER BY seq, side)) a) b)
"""

RECONCILE_PAYMENTS_SQL = f"""
SELECT tx_id,
       CASE WHEN side = 0 THEN order_id ELSE next_order_id END AS order_id,
       CASE WHEN side = 0 THEN seq ELSE next_seq END AS pay_seq,
       CASE WHEN side = 0 THEN ts ELSE next_ts END AS pay_ts,
       CASE WHEN side = 1 THEN seq ELSE next_seq END AS receipt_seq,
       CASE WHEN side = 1 THEN ts ELSE next_ts END AS receipt_ts,
       CASE WHEN side = 1 THEN pay_channel ELSE next_channel END AS pay_channel
FROM {_ALIGNED} x WHERE first_of_pair AND differs_next
"""

UNMATCHED_PAYMENTS_SQL = f"""
SELECT CASE WHEN side = 0 THEN 'pay' ELSE 'receipt' END AS side, seq, tx_id, ts, next_side IS NOT NULL AS replaced
FROM {_ALIGNED} x WHERE first_of_pair AND NOT differs_next
"""

CONNECT_STREAMS_SQL = """
SELECT 'order' AS side, seq, tx_id, ts, CAST(order_id AS VARCHAR) AS detail
FROM (SELECT DISTINCT seq, order_id, tx_id, ts FROM order_log WHERE event_type = 'pay') o
UNION ALL
SELECT 'receipt' AS side, seq, tx_id, ts, pay_channel AS detail
FROM (SELECT DISTINCT seq, tx_id, pay_channel, ts FROM receipt_log) r
"""

ORDER_TIMEOUTS_SQL = """
SELECT order_id, seq AS create_seq, ts AS create_ts,
       CASE WHEN n_type = 'pay' AND n_ts - ts < 900 THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN n_type = 'pay' AND n_ts - ts < 900 THEN n_seq END AS pay_seq,
       CASE WHEN n_type = 'pay' AND n_ts - ts < 900 THEN n_ts END AS pay_ts
FROM (SELECT *, lead(event_type) OVER w AS n_type, lead(ts) OVER w AS n_ts, lead(seq) OVER w AS n_seq
      FROM (SELECT DISTINCT seq, order_id, event_type, ts FROM order_log) o
      WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq)) x
WHERE event_type = 'create' AND (n_ts IS NULL OR n_ts - ts >= 900 OR n_type = 'pay')
"""


def payment_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and receipts as one tagged sequence per ``tx_id`` (side 0 = payment, 1 = receipt).

    Copies are not removed here; ``reconcile`` drops them inside its scan.
    """
    pays = (read_log(spark, base_dir, "order_log")
            .filter((F.col("event_type") == "pay") & (F.col("tx_id") != ""))
            .select("seq", "tx_id", F.lit(0).alias("side"), "order_id", "ts",
                    F.lit(None).cast("string").alias("pay_channel")))
    receipts = (read_log(spark, base_dir, "receipt_log").filter(F.col("tx_id").isNotNull())
                .select("seq", "tx_id", F.lit(1).alias("side"), F.lit(None).cast("bigint").alias("order_id"),
                        "ts", "pay_channel"))
    return pays.unionByName(receipts)


def reconcile(events: DataFrame, with_partner: bool = True, **kw) -> DataFrame:
    """Aligned payment sequence per tx_id in (seq, side) order: every row with its match status.

    A record is (seq, side); its repeated deliveries are adjacent in that
    order and dropped inside the scan.
    """
    ev = events.withColumn("_rid", F.struct("seq", "side"))
    return align(ev, "tx_id", ["seq", "side"], dedupe_on="_rid", with_partner=with_partner, **kw).drop("_rid")


def matches(aligned: DataFrame) -> DataFrame:
    """One row per match: the payment's fields and the receipt's seq, ts and channel."""
    pay_first = F.col("side") == 0
    p = F.col("partner")
    return aligned.filter("pairs_next").select(
        "tx_id",
        F.when(pay_first, F.col("order_id")).otherwise(p["order_id"]).alias("order_id"),
        F.when(pay_first, F.col("seq")).otherwise(p["seq"]).alias("pay_seq"),
        F.when(pay_first, F.col("ts")).otherwise(p["ts"]).alias("pay_ts"),
        F.when(pay_first, p["seq"]).otherwise(F.col("seq")).alias("receipt_seq"),
        F.when(pay_first, p["ts"]).otherwise(F.col("ts")).alias("receipt_ts"),
        F.when(pay_first, p["pay_channel"]).otherwise(F.col("pay_channel")).alias("pay_channel"))


def reconcile_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments matched to receipts by tx_id in either arrival order, consuming matched rows."""
    return matches(reconcile(payment_events(spark, base_dir)))


def unmatched_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and receipts left out of every match, and whether a newer row replaced them."""
    events = payment_events(spark, base_dir).select("seq", "tx_id", "side", "ts")
    a = reconcile(events, with_partner=False)
    return a.filter(~F.col("in_match")).select(
        F.when(F.col("side") == 0, F.lit("pay")).otherwise(F.lit("receipt")).alias("side"),
        "seq", "tx_id", "ts", "replaced")


def connect_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and receipts mapped into one payment-event type, each by its own mapping."""
    pays = records(spark, base_dir, "order_log", "order_id", "event_type", "tx_id", "ts").filter(
        F.col("event_type") == "pay")
    receipts = records(spark, base_dir, "receipt_log", "tx_id", "pay_channel", "ts")
    common = {"seq": F.col("seq"), "tx_id": F.col("tx_id"), "ts": F.col("ts")}
    return connect(pays, receipts, {**common, "detail": F.col("order_id").cast("string")},
                   {**common, "detail": F.col("pay_channel")}, sides=("order", "receipt"))


def classify_orders(orders: DataFrame, limit: int = PAY_WINDOW, **kw) -> DataFrame:
    """Each ``create`` with the order's next record (by ts, seq): 'paid', 'timeout', or dropped.

    Paid: the next record is a pay less than ``limit`` seconds later. Timeout:
    no next record, or the next one comes ``limit`` or more seconds later.
    Any other next record discards the candidate without output.
    """
    nxt = F.struct("event_type", "ts", "seq")
    d = scan(orders, ["order_id"], ["ts", "seq"], [Step("_next", "next", nxt)], **kw)
    d = d.filter(F.col("event_type") == "create")
    n = F.col("_next")
    paid = (n["event_type"] == "pay") & (n["ts"] - F.col("ts") < limit)
    timeout = n.isNull() | (n["ts"] - F.col("ts") >= limit)
    status = F.when(paid, F.lit("paid")).when(timeout, F.lit("timeout"))
    return (d.withColumn("status", status).filter(F.col("status").isNotNull())
            .select("order_id", F.col("seq").alias("create_seq"), F.col("ts").alias("create_ts"), "status",
                    F.when(paid, n["seq"]).alias("pay_seq"), F.when(paid, n["ts"]).alias("pay_ts")))


def order_timeouts(spark: SparkSession, base_dir: str, limit: int = PAY_WINDOW) -> DataFrame:
    """Each order creation classified as paid within ``limit`` seconds or timed out."""
    orders = read_log(spark, base_dir, "order_log").select("seq", "order_id", "event_type", "ts")
    return classify_orders(orders, limit)


def order_timeout_outputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The 'paid' and 'timeout' rows as two separate outputs."""
    return route_by_tag(order_timeouts(spark, base_dir), ["paid", "timeout"], work_dir(spark, "tagged"), "status")


SETTLEMENT_DELAY_SQL = f"""
WITH d AS (SELECT pay_ts - ((pay_ts % 86400) + 86400) % 86400 AS day_start, pay_channel, receipt_ts - pay_ts AS delay
           FROM ({RECONCILE_PAYMENTS_SQL}) m),
     n AS (SELECT *, row_number() OVER (PARTITION BY day_start, pay_channel ORDER BY delay) AS i,
                  count(*) OVER (PARTITION BY day_start, pay_channel) AS n FROM d)
SELECT day_start, pay_channel, count(*) AS matches, min(delay) FILTER (i >= (n + 1) // 2) AS median_delay,
       min(delay) FILTER (i >= (95 * n + 99) // 100) AS p95_delay
FROM n GROUP BY day_start, pay_channel
"""


def settlement_delay(spark: SparkSession, base_dir: str, percents: tuple[int, ...] = (50, 95),
                     names: tuple[str, ...] = ("median_delay", "p95_delay")) -> DataFrame:
    """Exact percentiles of the seconds from payment to receipt, per UTC day of payment and channel.

    Matches are first counted by delay, in every task and then over all; the
    percentiles are read off the running sums of those counts. So the last step
    sees one row for each different delay, however many payments a channel has.
    """
    found = reconcile_payments(spark, base_dir).select(
        (F.col("pay_ts") - F.pmod("pay_ts", F.lit(86400))).alias("day_start"), "pay_channel",
        (F.col("receipt_ts") - F.col("pay_ts")).alias("delay"))
    counts = found.groupBy("day_start", "pay_channel", "delay").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("day_start", "pay_channel")
    upto = F.sum("n").over(group.orderBy("delay"))
    ranked = counts.withColumns({"upto": upto, "all": F.sum("n").over(group)})
    at = [F.min(F.when(100 * F.col("upto") >= percent * F.col("all"), F.col("delay"))).alias(name) for percent, name in zip(percents, names)]
    return ranked.groupBy("day_start", "pay_channel").agg(F.sum("n").alias("matches"), *at)
