"""Pattern operators against straightforward enumerations on random sequences (ties included)."""

from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators import patterns as P

events = st.lists(st.tuples(st.sampled_from([1, 2]), st.integers(0, 12),
                            st.sampled_from(["fail", "fail", "success", None])), min_size=1, max_size=25)
LIMIT = 4


def ordered(rows):
    """rows: (seq, user, ts, type); per user in (ts, seq) order."""
    by = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        by.setdefault(r[1], []).append(r)
    return by


def brute_runs_within(rows, min_len):
    out = set()
    for user, rs in ordered(rows).items():
        a = [r for r in rs if r[3] == "fail"]
        for i in range(len(a)):
            for j in range(i + min_len - 1, len(a)):
                if a[j][2] - a[i][2] < LIMIT:
                    out.add((user, tuple(r[0] for r in a[i:j + 1])))
    return out


def brute_combinations(rows):
    out = set()
    for user, rs in ordered(rows).items():
        for i, j, k in combinations(range(len(rs)), 3):
            a1, a2, b = rs[i], rs[j], rs[k]
            if a1[3] == "fail" and a2[3] == "fail" and b[3] == "success" and b[2] - a1[2] < LIMIT:
                out.add((user, (a1[0], a2[0], b[0])))
    return out


def brute_bursts(rows):
    out = set()
    for user, rs in ordered(rows).items():
        for i in range(len(rs)):
            for j in range(i + 1, len(rs)):
                if all(r[3] == "fail" for r in rs[i:j + 1]) and rs[j][2] - rs[i][2] < LIMIT:
                    out.add((user, rs[i][0], rs[j][0], j - i + 1))
    return out


def brute_followed_by(rows):
    out = set()
    for user, rs in ordered(rows).items():
        for i, r in enumerate(rs):
            if r[3] == "fail":
                later = [x for x in rs[i + 1:] if x[3] == "success"]
                out.add((r[0], later[0][0] if later else None))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(evs=events)
def test_patterns_match_enumeration(spark, evs):
    rows = [(i + 1, u, ts, t) for i, (u, ts, t) in enumerate(evs)]
    df = spark.createDataFrame(rows, "seq bigint, user_id bigint, ts bigint, event_type string")
    fail = F.col("event_type") == "fail"
    succ = F.col("event_type") == "success"
    fails = df.filter(fail).select("user_id", "seq", "ts")
    succs = df.filter(succ).select("user_id", "seq", "ts")
    got = {(r.user_id, tuple(r.seqs)) for r in P.runs_within(fails, ["user_id"], "ts", "seq", LIMIT, 1).collect()}
    assert got == brute_runs_within(rows, 1)
    pairs = P.pairs_within(fails, fails, ["user_id"], "ts", "seq", LIMIT).select(
        "user_id", F.col("a_seq").alias("seq"), F.col("a_ts").alias("ts"), F.col("b_seq").alias("a2_seq"),
        F.col("b_ts").alias("a2_ts"))
    combos = P.pairs_within(pairs, succs, ["user_id"], "ts", "seq", LIMIT, after=("a2_ts", "a2_seq"))
    assert {(r.user_id, (r.a_seq, r.a_a2_seq, r.b_seq)) for r in combos.collect()} == brute_combinations(rows)
    bursts = P.burst_runs(df, ["user_id"], "ts", "seq", fail, LIMIT, rows_per_block=3)
    assert {(r.user_id, r.first_seq, r.last_seq, r.fails) for r in bursts.collect()} == brute_bursts(rows)
    fb = P.followed_by(df, ["user_id"], "ts", "seq", fail, succ, [], rows_per_block=3)
    assert {(r.seq, r.later.seq if r.later else None) for r in fb.collect()} == brute_followed_by(rows)
