import os

import pytest

from eventlens.plans import ads

from oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_ad_clicks_by_province_matches_sql(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    assert_same(ads.ad_clicks_by_province(spark, sf), duck(sf), ads.AD_CLICKS_BY_PROVINCE_SQL)


def test_ad_clicks_hourly_matches_sql(spark, sf_mid):
    assert_same(ads.ad_clicks_by_province_hourly(spark, sf_mid), duck(sf_mid),
                ads.AD_CLICKS_BY_PROVINCE_HOURLY_SQL)


def test_map_project_matches_sql(spark, sf_mid):
    assert_same(ads.map_project(spark, sf_mid), duck(sf_mid), ads.MAP_PROJECT_SQL)


def test_clicks_by_province_counts_each_seq_once(spark):
    rows = [(1, "a", 1), (1, "a", 1), (2, "a", 1), (3, None, 1), (4, "a ", 1), (5, "A", 2)]
    df = spark.createDataFrame(rows, "seq bigint, province string, ad_id bigint").dropDuplicates(["seq"])
    got = {(r.province, r.ad_id): r.clicks for r in ads.clicks_by_province(df).collect()}
    assert got == {("a", 1): 2, (None, 1): 1, ("a ", 1): 1, ("A", 2): 1}
