"""Login jobs over ``login_log``: failure bursts and event patterns per user.

Per user, records are ordered by (ts, seq). A failed login is
``event_type = 'fail'`` and a success ``event_type = 'success'``, both exact;
a null event type is neither but still takes a position in the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import patterns as P
from eventlens.operators.transforms import route_by_tag
from eventlens.session import work_dir
from eventlens.sources.logs import read_log, records

KEYS = ["user_id"]
LIMIT = 60
BURST_LIMIT = 2
WITHIN_LIMIT = 2


def is_fail():
    """Failed login: event_type exactly 'fail'."""
    return F.col("event_type") == F.lit("fail")


def is_success():
    """Successful login: event_type exactly 'success'."""
    return F.col("event_type") == F.lit("success")


_R = "(SELECT DISTINCT seq, user_id, ip, event_type, ts FROM login_log)"
_W = "PARTITION BY user_id ORDER BY ts, seq"
_A = f"(SELECT user_id, seq, ts, row_number() OVER ({_W}) AS ao FROM {_R} r WHERE event_type = 'fail')"
_B = f"(SELECT user_id, seq, ts FROM {_R} r WHERE event_type = 'success')"
_NEXT = f"""(SELECT *, lead(event_type) OVER ({_W}) AS n_type, lead(seq) OVER ({_W}) AS n_seq,
                lead(ts) OVER ({_W}) AS n_ts, row_number() OVER ({_W}) AS pos FROM {_R} r)"""
_AFTER = "(b.ts > {x}.ts OR (b.ts = {x}.ts AND b.seq > {x}.seq))"

PATTERN_SINGLE_SQL = f"SELECT user_id, seq, ts FROM {_R} r WHERE event_type = 'fail'"

PATTERN_NEXT_SQL = f"""
SELECT user_id, seq AS a_seq, n_seq AS b_seq, ts AS a_ts, n_ts AS b_ts FROM {_NEXT} x
WHERE event_type = 'fail' AND n_type = 'success'
"""

PATTERN_WITHIN_SQL = PATTERN_NEXT_SQL + " AND n_ts - ts < 2"

PATTERN_NOT_NEXT_SQL = f"""
SELECT user_id, seq AS a_seq, ts AS a_ts FROM {_NEXT} x
WHERE event_type = 'fail' AND n_seq IS NOT NULL AND (n_type IS NULL OR n_type <> 'success')
"""

_FIRST_B = f"""
(SELECT a.user_id, a.seq AS a_seq, a.ts AS a_ts, a.ip AS a_ip,
        arg_min(b.seq, (b.ts, b.seq)) AS b_seq, min(b.ts) AS b_ts, arg_min(struct_pack(ip := b.ip), (b.ts, b.seq)).ip AS b_ip,
        count(b.seq) AS nb
 FROM {_R} a LEFT JOIN {_R} b ON b.user_id = a.user_id AND b.event_type = 'success' AND {_AFTER.format(x='a')}
 WHERE a.event_type = 'fail'
 GROUP BY 1, 2, 3, 4)
"""

PATTERN_FOLLOWED_BY_SQL = f"SELECT user_id, a_seq, b_seq, a_ts, b_ts FROM {_FIRST_B} f WHERE nb > 0"

PATTERN_SELECT_SQL = f"""
SELECT user_id, a_seq, a_ip AS fail_ip, b_ip AS success_ip, b_ts - a_ts AS wait_s, a_ip = b_ip AS same_ip
FROM {_FIRST_B} f WHERE nb > 0
"""

PATTERN_TIMEOUTS_SQL = f"""
SELECT user_id, a_seq, CASE WHEN nb > 0 AND b_ts - a_ts < 60 THEN 'matched' ELSE 'timeout' END AS status,
       CASE WHEN nb > 0 AND b_ts - a_ts < 60 THEN b_seq END AS b_seq,
       CASE WHEN nb > 0 AND b_ts - a_ts < 60 THEN b_ts ELSE a_ts + 60 END AS end_ts
FROM {_FIRST_B} f
"""

PATTERN_FOLLOWED_BY_ANY_SQL = f"""
SELECT a.user_id, a.seq AS a_seq, b.seq AS b_seq, a.ts AS a_ts, b.ts AS b_ts
FROM {_A} a JOIN {_B} b ON b.user_id = a.user_id AND {_AFTER.format(x='a')} AND b.ts - a.ts < 60
"""

PATTERN_TIMES_SQL = f"""
SELECT s.user_id, [s.seq, m.seq] AS seqs, s.ts AS first_ts, m.ts AS last_ts
FROM {_A} s JOIN {_A} m ON m.user_id = s.user_id AND m.ao = s.ao + 1
"""

PATTERN_TIMES_RANGE_SQL = f"""
SELECT s.user_id, list(m.seq ORDER BY m.ao) AS seqs, s.ts AS first_ts, arg_max(m.ts, m.ao) AS last_ts
FROM {_A} s, (SELECT unnest([2, 3, 4]) AS k) ks, {_A} m
WHERE m.user_id = s.user_id AND m.ao BETWEEN s.ao AND s.ao + k - 1
GROUP BY s.user_id, s.seq, s.ts, k HAVING count(*) = k
"""

_RUNS_WITHIN = f"""
SELECT s.user_id, list(m.seq ORDER BY m.ao) AS seqs, s.ts AS first_ts, e.ts AS last_ts
FROM {_A} s JOIN {_A} e ON e.user_id = s.user_id AND e.ao >= s.ao + {{skip}} AND e.ts - s.ts < 60
     JOIN {_A} m ON m.user_id = s.user_id AND m.ao BETWEEN s.ao AND e.ao
GROUP BY s.user_id, s.seq, s.ts, e.seq, e.ts
"""

PATTERN_ONE_OR_MORE_SQL = _RUNS_WITHIN.format(skip=0)

PATTERN_TIMES_OR_MORE_SQL = _RUNS_WITHIN.format(skip=1)

PATTERN_CONSECUTIVE_SQL = f"""
SELECT x.user_id, [x.seq, x.n_seq, b.seq] AS seqs, x.ts AS first_ts, b.ts AS last_ts
FROM {_NEXT} x JOIN {_B} b ON b.user_id = x.user_id
     AND (b.ts > x.n_ts OR (b.ts = x.n_ts AND b.seq > x.n_seq)) AND b.ts - x.ts < 60
WHERE x.event_type = 'fail' AND x.n_type = 'fail'
"""

PATTERN_COMBINATIONS_SQL = f"""
SELECT a1.user_id, [a1.seq, a2.seq, b.seq] AS seqs, a1.ts AS first_ts, b.ts AS last_ts
FROM {_A} a1 JOIN {_A} a2 ON a2.user_id = a1.user_id AND a2.ao > a1.ao
     JOIN {_B} b ON b.user_id = a1.user_id AND {_AFTER.format(x='a2')} AND b.ts - a1.ts < 60
"""

PATTERN_OPTIONAL_SQL = f"""
SELECT user_id, [seq] AS seqs, ts AS first_ts, ts AS last_ts FROM {_B} b
UNION ALL
SELECT a1.user_id, [a1.seq, a2.seq, b.seq] AS seqs, a1.ts AS first_ts, b.ts AS last_ts
FROM {_A} a1 JOIN {_A} a2 ON a2.user_id = a1.user_id AND a2.ao = a1.ao + 1
     JOIN {_B} b ON b.user_id = a1.user_id AND {_AFTER.format(x='a2')} AND b.ts - a1.ts < 60
"""

PATTERN_GREEDY_SQL = f"""
WITH a AS (SELECT x.*, row_number() OVER ({_W}) AS ao FROM {_NEXT} x WHERE event_type = 'fail'),
g AS (SELECT s.user_id, list(m.seq ORDER BY m.ao) AS a_seqs, s.ts AS first_ts,
             arg_max(struct_pack(t := m.n_type, s := m.n_seq, ts := m.n_ts), m.ao) AS c
      FROM a s, (SELECT unnest([2, 3]) AS k) ks, a m
      WHERE m.user_id = s.user_id AND m.ao BETWEEN s.ao AND s.ao + k - 1
      GROUP BY s.user_id, s.seq, s.ts, k HAVING count(*) = k)
SELECT user_id, list_append(a_seqs, c.s) AS seqs, first_ts, c.ts AS last_ts FROM g
WHERE c.t IS NOT NULL AND c.t <> 'fail'
"""

PATTERN_GROUP_SQL = f"""
WITH p AS (SELECT x.*, a.ao FROM {_NEXT} x JOIN {_A} a ON a.seq = x.seq
           WHERE x.event_type = 'fail' AND x.n_type = 'success')
SELECT p1.user_id, [p1.seq, p1.n_seq, p2.seq, p2.n_seq] AS seqs, p1.ts AS first_ts, p2.n_ts AS last_ts
FROM p p1 JOIN p p2 ON p2.user_id = p1.user_id AND p2.ao = p1.ao + 1
"""

LOGIN_FAILURE_BURSTS_SQL = f"""
WITH x AS (SELECT *, max(CASE WHEN event_type = 'fail' AND (p_type IS NULL OR p_type <> 'fail') THEN pos END)
                     OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
           FROM (SELECT *, lag(event_type) OVER ({_W}) AS p_type FROM {_NEXT} y) z),
f AS (SELECT * FROM x WHERE event_type = 'fail')
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq, a.ts AS first_ts, b.ts AS last_ts,
       CAST(b.pos - a.pos + 1 AS INTEGER) AS fails
FROM f a JOIN f b ON b.user_id = a.user_id AND b.island = a.island AND b.pos > a.pos AND b.ts - a.ts < 2
"""


def logins(spark: SparkSession, base_dir: str, with_ip: bool = False) -> DataFrame:
    """Raw login records (copies dropped inside the order-aware scans).

    Only the columns a job uses are read, so each scan's branches share one shuffle.
    """
    cols = ["seq", "user_id", "ip", "event_type", "ts"] if with_ip else ["seq", "user_id", "event_type", "ts"]
    return read_log(spark, base_dir, "login_log").select(*cols)


def _records(spark, base_dir):
    return records(spark, base_dir, "login_log", "user_id", "ip", "event_type", "ts")


def _pair_cols(d: DataFrame, b: str = "nxt") -> DataFrame:
    return d.select("user_id", F.col("seq").alias("a_seq"), F.col(f"{b}.seq").alias("b_seq"),
                    F.col("ts").alias("a_ts"), F.col(f"{b}.ts").alias("b_ts"))


def login_failure_bursts(spark: SparkSession, base_dir: str, limit: int = BURST_LIMIT) -> DataFrame:
    """Every run of two or more adjacent failed logins of a user spanning less than ``limit`` seconds."""
    return P.burst_runs(logins(spark, base_dir), KEYS, "ts", "seq", is_fail(), limit)


def pattern_single(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failed login."""
    return _records(spark, base_dir).filter(is_fail()).select("user_id", "seq", "ts")


def pattern_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """A failed login whose very next login of the user is a success."""
    return _pair_cols(P.next_pairs(logins(spark, base_dir), KEYS, "ts", "seq", is_fail(), is_success(), []))


def pattern_within(spark: SparkSession, base_dir: str, limit: int = WITHIN_LIMIT) -> DataFrame:
    """A failed login immediately followed by a success less than ``limit`` seconds later."""
    d = P.next_pairs(logins(spark, base_dir), KEYS, "ts", "seq", is_fail(), is_success(), [])
    return _pair_cols(d.filter(F.col("nxt.ts") - F.col("ts") < limit))


def pattern_not_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """A failed login that has a next login, which is not a success."""
    d = P.not_next(logins(spark, base_dir), KEYS, "ts", "seq", is_fail(), is_success())
    return d.select("user_id", F.col("seq").alias("a_seq"), F.col("ts").alias("a_ts"))


def _followed(spark, base_dir, with_ip: bool = False):
    carry = ["ip"] if with_ip else []
    return P.followed_by(logins(spark, base_dir, with_ip), KEYS, "ts", "seq", is_fail(), is_success(), carry)


def pattern_followed_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each failed login paired with the user's first later success."""
    return _pair_cols(_followed(spark, base_dir).filter(F.col("later").isNotNull()), "later")


def pattern_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each 'failure followed by success' match projected from its named stages."""
    d = _followed(spark, base_dir, with_ip=True).filter(F.col("later").isNotNull())
    return d.select("user_id", F.col("seq").alias("a_seq"), F.col("ip").alias("fail_ip"),
                    F.col("later.ip").alias("success_ip"), (F.col("later.ts") - F.col("ts")).alias("wait_s"),
                    (F.col("ip") == F.col("later.ip")).alias("same_ip"))


def pattern_timeouts(spark: SparkSession, base_dir: str, limit: int = LIMIT) -> DataFrame:
    """Each failed login: 'matched' with the first later success within ``limit``, else 'timeout'."""
    d = _followed(spark, base_dir)
    ok = F.col("later").isNotNull() & (F.col("later.ts") - F.col("ts") < limit)
    return d.select("user_id", F.col("seq").alias("a_seq"),
                    F.when(ok, F.lit("matched")).otherwise(F.lit("timeout")).alias("status"),
                    F.when(ok, F.col("later.seq")).alias("b_seq"),
                    F.when(ok, F.col("later.ts")).otherwise(F.col("ts") + limit).alias("end_ts"))


def pattern_timeout_outputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Matched and timed-out partial matches as two outputs."""
    return route_by_tag(pattern_timeouts(spark, base_dir), ["matched", "timeout"], work_dir(spark, "tagged"), "status")


def _fails(spark, base_dir):
    return _records(spark, base_dir).filter(is_fail()).select("user_id", "seq", "ts")


def _successes(spark, base_dir):
    return _records(spark, base_dir).filter(is_success()).select("user_id", "seq", "ts")


def pattern_followed_by_any(spark: SparkSession, base_dir: str, limit: int = LIMIT) -> DataFrame:
    """Each failed login paired with every later success less than ``limit`` seconds after it."""
    d = P.pairs_within(_fails(spark, base_dir), _successes(spark, base_dir), KEYS, "ts", "seq", limit)
    return d.select("user_id", "a_seq", "b_seq", "a_ts", "b_ts")


def pattern_times(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Every ``n`` successive failed logins of a user (other logins between them skipped)."""
    return P.runs(_fails(spark, base_dir), KEYS, "ts", "seq", n, n).drop("last")


def pattern_times_range(spark: SparkSession, base_dir: str, n: int = 2, m: int = 4) -> DataFrame:
    """Runs of ``n`` to ``m`` successive failed logins, one match per length."""
    return P.runs(_fails(spark, base_dir), KEYS, "ts", "seq", n, m).drop("last")


def pattern_one_or_more(spark: SparkSession, base_dir: str, limit: int = LIMIT) -> DataFrame:
    """Every run of one or more successive failed logins spanning less than ``limit`` seconds."""
    return P.runs_within(_fails(spark, base_dir), KEYS, "ts", "seq", limit, 1)


def pattern_times_or_more(spark: SparkSession, base_dir: str, n: int = 2, limit: int = LIMIT) -> DataFrame:
    """Every run of ``n`` or more successive failed logins spanning less than ``limit`` seconds."""
    return P.runs_within(_fails(spark, base_dir), KEYS, "ts", "seq", limit, n)


def _then_success(spark, base_dir, firsts: DataFrame, limit: int) -> DataFrame:
    """Join (a1, a2) candidates with every later success b (after a2, b.ts - a1.ts < limit)."""
    d = P.pairs_within(firsts, _successes(spark, base_dir), KEYS, "ts", "seq", limit,
                       after=("a2_ts", "a2_seq"))
    return d.select("user_id", F.array("a_seq", "a_a2_seq", "b_seq").alias("seqs"),
                    F.col("a_ts").alias("first_ts"), F.col("b_ts").alias("last_ts"))


def pattern_consecutive(spark: SparkSession, base_dir: str, limit: int = LIMIT) -> DataFrame:
    """Two adjacent failed logins, then any later success, within ``limit`` seconds of the first."""
    d = P.next_pairs(logins(spark, base_dir), KEYS, "ts", "seq", is_fail(), is_fail(), [])
    firsts = d.select("user_id", "seq", "ts", F.col("nxt.seq").alias("a2_seq"), F.col("nxt.ts").alias("a2_ts"))
    return _then_success(spark, base_dir, firsts, limit)


def pattern_combinations(spark: SparkSession, base_dir: str, limit: int = LIMIT) -> DataFrame:
    """Any two failed logins in order, then any later success, within ``limit`` seconds of the first."""
    fails = _fails(spark, base_dir)
    two = P.pairs_within(fails, fails, KEYS, "ts", "seq", limit)
    firsts = two.select("user_id", F.col("a_seq").alias("seq"), F.col("a_ts").alias("ts"),
                        F.col("b_seq").alias("a2_seq"), F.col("b_ts").alias("a2_ts"))
    return _then_success(spark, base_dir, firsts, limit)


def pattern_optional(spark: SparkSession, base_dir: str, limit: int = LIMIT) -> DataFrame:
    """Every success alone, and two successive failed logins then any later success within ``limit``."""
    alone = _successes(spark, base_dir).select("user_id", F.array("seq").alias("seqs"),
                                               F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"))
    two = P.runs(_fails(spark, base_dir), KEYS, "ts", "seq", 2, 2)
    firsts = two.select("user_id", F.col("seqs")[0].alias("seq"), F.col("first_ts").alias("ts"),
                        F.col("seqs")[1].alias("a2_seq"), F.col("last_ts").alias("a2_ts"))
    return alone.unionByName(_then_success(spark, base_dir, firsts, limit))


def pattern_greedy(spark: SparkSession, base_dir: str, n: int = 2, m: int = 3) -> DataFrame:
    """``n``..``m`` successive failed logins followed at once by a record that is not a failure.

    The following record must have an event type; greedy means it may not be
    a failure itself (it does not keep only the longest loop).
    """
    d = P.with_next(logins(spark, base_dir), KEYS, "ts", "seq", ["event_type"])
    fails = d.filter(is_fail()).select("user_id", "seq", "ts", "nxt")
    r = P.runs(fails, KEYS, "ts", "seq", n, m)
    c = F.col("last.nxt")
    ok = c.isNotNull() & c["event_type"].isNotNull() & (c["event_type"] != "fail")
    return r.filter(ok).select("user_id", F.concat("seqs", F.array(c["seq"])).alias("seqs"), "first_ts",
                               c["ts"].alias("last_ts"))


def pattern_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """(failed login immediately followed by success) twice, the repeat starting at the next failure."""
    rows = P.with_first_later(logins(spark, base_dir), KEYS, "ts", "seq", is_fail(), [], "next_fail")
    pairs = P.next_pairs(rows, KEYS, "ts", "seq", is_fail(), is_success(), ["next_fail"])
    p = pairs.select("user_id", "seq", "ts", F.col("nxt.seq").alias("b_seq"), F.col("nxt.ts").alias("b_ts"),
                     F.col("nxt.next_fail.seq").alias("a2_seq"))
    p2 = p.select("user_id", F.col("seq").alias("a2_seq"), F.col("b_seq").alias("b2_seq"),
                  F.col("b_ts").alias("b2_ts"))
    m = p.join(p2, on=["user_id", "a2_seq"], how="inner")
    return m.select("user_id", F.array("seq", "b_seq", "a2_seq", "b2_seq").alias("seqs"),
                    F.col("ts").alias("first_ts"), F.col("b2_ts").alias("last_ts"))


_SIX = "[" + ", ".join(f"lead({{0}}, {i}) OVER w" for i in range(3)) + "]"
PATTERN_SEQUENCE_SQL = f"""
WITH p AS (SELECT *, row_number() OVER ({_W}) AS pos FROM {_R} r),
     g AS (SELECT user_id, pos, ts, {_SIX.format('seq')} AS seqs, {_SIX.format('event_type')} AS kinds, lead(ts, 2) OVER w AS last_ts
           FROM p WINDOW w AS (PARTITION BY user_id ORDER BY pos)),
     h AS (SELECT * FROM g WHERE kinds = ['fail', 'fail', 'success'])
SELECT a.user_id, list_concat(a.seqs, b.seqs) AS seqs, a.ts AS first_ts, b.last_ts
FROM h a JOIN h b ON b.user_id = a.user_id
 AND b.pos = (SELECT min(pos) FROM p WHERE p.user_id = a.user_id AND p.pos >= a.pos + 3 AND p.event_type = 'fail')
"""


def pattern_sequence(spark: SparkSession, base_dir: str, stages: tuple[str, ...] = ("fail", "fail", "success"),
                     times: int = 2, **kw) -> DataFrame:
    """Logins that follow ``stages`` one after the other, ``times`` times; here, two break-ins after two failures each."""
    return P.repeated_sequence(logins(spark, base_dir), KEYS, "ts", "seq", "event_type", list(stages), times, **kw)
