import os

import pytest

from eventlens.operators import patterns as P
from eventlens.plans import logins as L

from oracle import assert_same, duck

CASES = [
    (L.login_failure_bursts, L.LOGIN_FAILURE_BURSTS_SQL),
    (L.pattern_single, L.PATTERN_SINGLE_SQL),
    (L.pattern_next, L.PATTERN_NEXT_SQL),
    (L.pattern_within, L.PATTERN_WITHIN_SQL),
    (L.pattern_not_next, L.PATTERN_NOT_NEXT_SQL),
    (L.pattern_followed_by, L.PATTERN_FOLLOWED_BY_SQL),
    (L.pattern_select, L.PATTERN_SELECT_SQL),
    (L.pattern_timeouts, L.PATTERN_TIMEOUTS_SQL),
    (L.pattern_followed_by_any, L.PATTERN_FOLLOWED_BY_ANY_SQL),
    (L.pattern_times, L.PATTERN_TIMES_SQL),
    (L.pattern_times_range, L.PATTERN_TIMES_RANGE_SQL),
    (L.pattern_one_or_more, L.PATTERN_ONE_OR_MORE_SQL),
    (L.pattern_times_or_more, L.PATTERN_TIMES_OR_MORE_SQL),
    (L.pattern_consecutive, L.PATTERN_CONSECUTIVE_SQL),
    (L.pattern_combinations, L.PATTERN_COMBINATIONS_SQL),
    (L.pattern_optional, L.PATTERN_OPTIONAL_SQL),
    (L.pattern_greedy, L.PATTERN_GREEDY_SQL),
    (L.pattern_group, L.PATTERN_GROUP_SQL),
    (L.pattern_sequence, L.PATTERN_SEQUENCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    sf = os.path.join(data_root, folder)
    assert_same(job(spark, sf), duck(sf), sql)


def test_bursts_across_small_blocks(spark, sf_mid):
    d = P.burst_runs(L.logins(spark, sf_mid), ["user_id"], "ts", "seq", L.is_fail(), 2, rows_per_block=23)
    assert_same(d, duck(sf_mid), L.LOGIN_FAILURE_BURSTS_SQL)


def test_followed_by_across_small_blocks(spark, sf_mid):
    d = P.followed_by(L.logins(spark, sf_mid, with_ip=True), ["user_id"], "ts", "seq", L.is_fail(), L.is_success(), ["ip"],
                      rows_per_block=23).filter("later is not null")
    assert_same(L._pair_cols(d, "later"), duck(sf_mid), L.PATTERN_FOLLOWED_BY_SQL)


def sequence(spark):
    # One user: fails at 1, 2, 4, 6 and successes at 3, 5 (times double as ids).
    rows = [(t, 7, "ip", "fail" if t in (1, 2, 4, 6) else "success", t) for t in range(1, 7)]
    return spark.createDataFrame(rows, "seq bigint, user_id bigint, ip string, event_type string, ts bigint")


def seqs_of(df):
    return sorted(tuple(r.seqs) for r in df.collect())


def test_reference_example_sequences(spark):
    df = sequence(spark)
    fails = df.filter(L.is_fail()).select("user_id", "seq", "ts")
    succ = df.filter(L.is_success()).select("user_id", "seq", "ts")
    assert seqs_of(P.runs(fails, ["user_id"], "ts", "seq", 2, 2)) == [(1, 2), (2, 4), (4, 6)]
    assert seqs_of(P.runs(fails, ["user_id"], "ts", "seq", 2, 4)) == [(1, 2), (1, 2, 4), (1, 2, 4, 6), (2, 4),
                                                                      (2, 4, 6), (4, 6)]
    assert seqs_of(P.runs_within(fails, ["user_id"], "ts", "seq", 60, 1)) == [
        (1,), (1, 2), (1, 2, 4), (1, 2, 4, 6), (2,), (2, 4), (2, 4, 6), (4,), (4, 6), (6,)]
    nxt = P.next_pairs(df, ["user_id"], "ts", "seq", L.is_fail(), L.is_success(), [])
    assert sorted((r.seq, r.nxt.seq) for r in nxt.collect()) == [(2, 3), (4, 5)]
    fb = P.followed_by(df, ["user_id"], "ts", "seq", L.is_fail(), L.is_success(), [])
    assert sorted((r.seq, r.later.seq if r.later else None) for r in fb.collect()) == [(1, 3), (2, 3), (4, 5),
                                                                                       (6, None)]
    anyb = P.pairs_within(fails, succ, ["user_id"], "ts", "seq", 60)
    assert sorted((r.a_seq, r.b_seq) for r in anyb.collect()) == [(1, 3), (1, 5), (2, 3), (2, 5), (4, 5)]


def test_bursts_example(spark):
    # Made-up logins: fails at 10, 10, 11 give two pairs and the triple; fails at 20, 22 give none.
    rows = [(1, 1, "fail", 10), (2, 1, "fail", 10), (3, 1, "fail", 11), (4, 1, "success", 12),
            (5, 1, "fail", 20), (6, 1, "fail", 22), (7, 1, None, 22), (8, 1, "fail", 22)]
    df = spark.createDataFrame(rows, "seq bigint, user_id bigint, event_type string, ts bigint")
    got = sorted((r.first_seq, r.last_seq, r.fails) for r in
                 P.burst_runs(df, ["user_id"], "ts", "seq", L.is_fail(), 2, rows_per_block=2).collect())
    assert got == [(1, 2, 2), (1, 3, 3), (2, 3, 2)]
