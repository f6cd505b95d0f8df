"""Charged clicks, retention, item pairs, watermark delays and hourly levels: against SQL, small examples and their laws."""

import os

import pytest
from pyspark.sql import functions as F

from eventlens.plans import ads, gauges, marketing, shop
from eventlens.sources.logs import LOG_SCHEMAS

from oracle import assert_same, duck

JOBS = [
    (ads.billable_clicks, ads.BILLABLE_CLICKS_SQL, {"width": 20_000, "hot_rows": 20}),
    (marketing.channel_retention, marketing.CHANNEL_RETENTION_SQL, {}),
    (shop.bought_together, shop.BOUGHT_TOGETHER_SQL, {"items_per_part": 3}),
    (gauges.watermark_tradeoff, gauges.WATERMARK_TRADEOFF_SQL, {"width": 50}),
    (gauges.hourly_levels, gauges.HOURLY_LEVELS_SQL, {"width": 7000, "hot_rows": 50}),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,_", JOBS, ids=[c[0].__name__ for c in JOBS])
def test_job_matches_sql(spark, data_root, folder, job, sql, _):
    sf = os.path.join(data_root, folder)
    assert_same(job(spark, sf), duck(sf), sql)


@pytest.mark.parametrize("job,sql,small", [c for c in JOBS if c[2]], ids=[c[0].__name__ for c in JOBS if c[2]])
def test_splitting_hot_keys_changes_nothing(spark, sf_small, job, sql, small):
    assert_same(job(spark, sf_small, **small), duck(sf_small), sql)


@pytest.fixture
def logs(spark, tmp_path):
    def write(name, rows):
        spark.createDataFrame(rows, LOG_SCHEMAS[name]).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def test_free_clicks_do_not_restart_the_wait(spark, logs):
    rows = [(i, 1, 7, None, "", ts) for i, ts in enumerate([0, 400, 700, 1200, 1300])]
    folder = logs("ad_click_log", rows + rows[:2])
    assert [tuple(r) for r in ads.billable_clicks(spark, folder).collect()] == [(0, 7, 5, 3)]
    assert ads.billable_clicks(spark, folder, interval=0).first().billable == 5
    logs("ad_click_log", [(1, 1, 7, None, "", 86_399), (2, 1, 7, None, "", 86_399), (3, 1, 7, None, "", 86_401)])
    assert sorted(map(tuple, ads.billable_clicks(spark, folder).collect())) == [(0, 7, 2, 1), (86_400, 7, 1, 0)]
    assert sorted(r.billable for r in ads.billable_clicks(spark, folder, interval=0).collect()) == [1, 2]


def test_a_level_holds_until_the_next_reading(spark, logs):
    folder = logs("sensor_log", [(1, "a", 0, 10, None), (2, "a", 3600, 0, None), (3, "a", 900, 40, None),
                                 (4, "b", 100, 1, None), (5, "c", 3000, 6, None), (6, "c", 9000, 2, None)])
    found = sorted(map(tuple, gauges.hourly_levels(spark, folder).collect()))
    assert found == [("a", 0, 2, 3600, 32.5), ("c", 0, 1, 600, 6.0), ("c", 3600, 0, 3600, 6.0), ("c", 7200, 1, 1800, 6.0)]


def test_delays_agree_with_the_late_readings(spark, sf_mid):
    rows = sorted(gauges.watermark_tradeoff(spark, sf_mid).collect())
    assert rows[0].delay == 0 and rows[-1].lost == 0
    assert all(a.lost > b.lost for a, b in zip(rows, rows[1:]))
    assert max(r for r in rows if r.delay <= 2).lost == gauges.late_data_drop(spark, sf_mid).count()


def test_pairs_add_up_to_what_users_bought(spark, sf_mid):
    items = spark.read.parquet(f"{sf_mid}/user_behavior.parquet").filter("behavior = 'buy'").groupBy("user_id").agg(
        F.count_distinct("item_id").alias("k")).filter("user_id is not null")
    assert shop.bought_together(spark, sf_mid).agg(F.sum("buyers_both")).first()[0] == items.agg(F.sum(F.expr("k * (k - 1) div 2"))).first()[0]


@pytest.mark.parametrize("job,log", [(ads.billable_clicks, "ad_click_log"), (marketing.channel_retention, "marketing_log"),
                                     (shop.bought_together, "user_behavior"), (gauges.watermark_tradeoff, "sensor_log"),
                                     (gauges.hourly_levels, "sensor_log")])
def test_empty_logs_give_no_rows(spark, logs, job, log):
    assert job(spark, logs(log, [])).count() == 0
