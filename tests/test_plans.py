"""Plan checks: order-aware jobs never window a key's raw rows in one partition, and stay on the JVM."""

import re

import pytest

from eventlens.plans import gauges, logins, payments, text

SCAN_JOBS = [gauges.running_sum, gauges.running_top_k, gauges.jump_alert, gauges.rolling_max_by,
             gauges.window_session_event, gauges.window_count_sliding, gauges.late_data_drop,
             text.word_count_running, payments.reconcile_payments, payments.order_timeouts,
             logins.login_failure_bursts, logins.pattern_followed_by, logins.pattern_times, logins.pattern_group]


def plan_of(df):
    """The static physical plan (adaptive execution decides shuffle reuse only at run time)."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


@pytest.mark.parametrize("job", SCAN_JOBS, ids=[j.__name__ for j in SCAN_JOBS])
def test_windows_over_raw_rows_are_blocked(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)
    # Every window fed directly by the big shuffle is partitioned by a block column as well.
    for m in re.finditer(r"Window \[.*?\], \[([^\]]*)\], \[", plan):
        spec = m.group(1)
        if spec and "_block" not in spec:
            # Windows partitioned by key only run over per-block summaries (one row per key and block).
            assert "_s_" in plan[m.start(): m.start() + 400] or "_block" in plan[m.start(): m.start() + 400]


def test_scan_shuffles_input_once(spark, sf_small):
    plan = plan_of(gauges.running_sum(spark, sf_small))
    big = [line for line in plan.splitlines()
           if re.search(r"Exchange hashpartitioning\(id#\d+, _block", line) and "ReusedExchange" not in line]
    assert len(big) == 1 and "ReusedExchange" in plan
    # The only other read of the input is the sample that finds hot keys.
    assert plan.count("FileScan") == 2 and "Sample" in plan


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = plan_of(gauges.jump_alert(spark, sf_small))
    assert "PushedFilters: [IsNotNull(vc)" in plan
    assert "ReadSchema: struct<seq:bigint,id:string,ts:bigint,vc:int>" in plan
