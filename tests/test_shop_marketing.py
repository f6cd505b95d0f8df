import pytest

from eventlens.plans import marketing, shop

from oracle import assert_same, duck, rows_of_sql

CASES = [
    (shop.page_views, shop.PAGE_VIEWS_SQL),
    (shop.unique_visitors, shop.UNIQUE_VISITORS_SQL),
    (shop.filter_rows, shop.FILTER_ROWS_SQL),
    (shop.hourly_page_views, shop.HOURLY_PAGE_VIEWS_SQL),
    (shop.hourly_unique_visitors, shop.HOURLY_UNIQUE_VISITORS_SQL),
    (shop.hourly_top_items, shop.HOURLY_TOP_ITEMS_SQL),
    (shop.purchase_funnel, shop.PURCHASE_FUNNEL_SQL),
    (marketing.marketing_by_channel, marketing.MARKETING_BY_CHANNEL_SQL),
    (marketing.marketing_by_behavior, marketing.MARKETING_BY_BEHAVIOR_SQL),
    (marketing.marketing_by_channel_hourly, marketing.MARKETING_BY_CHANNEL_HOURLY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    import os
    sf = os.path.join(data_root, folder)
    assert_same(job(spark, sf), duck(sf), sql)


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
def test_unique_visitors_approx_within_bound(spark, request, data_root, folder):
    import os
    sf = request.getfixturevalue("sf_mid") if folder == "sf_mid" else os.path.join(data_root, "odd")
    got = {r.window_start: (r.window_end, r.visitors_estimate) for r in shop.unique_visitors_approx(spark, sf).collect()}
    exact = {r[0]: (r[1], r[2]) for r in rows_of_sql(duck(sf), shop.HOURLY_UNIQUE_VISITORS_SQL)}
    assert got.keys() == exact.keys()
    for hour, (end, n) in exact.items():
        assert got[hour][0] == end
        assert abs(got[hour][1] - n) <= 0.05 * n


def test_page_view_matching_is_exact(spark):
    rows = [(1, "pv"), (1, "pv"), (2, "PV"), (3, " pv"), (4, "pv "), (5, None), (6, "pv"), (7, "buy")]
    df = spark.createDataFrame(rows, "seq bigint, behavior string").dropDuplicates(["seq"])
    assert df.filter(shop.is_page_view()).count() == 2


def test_top_k_keeps_ties(spark):
    rows = [(0, 1, 5), (0, 2, 5), (0, 3, 4), (0, 4, 4), (0, 5, 1), (3600, 9, 2)]
    df = spark.createDataFrame(rows, "window_start bigint, item_id bigint, views bigint")
    got = sorted((r.window_start, r.item_id, r.rank) for r in shop.top_k_per_group(df, "window_start", "views", 3).collect())
    assert got == [(0, 1, 1), (0, 2, 1), (0, 3, 3), (0, 4, 3), (3600, 9, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_running_forms_match_sql(spark, data_root, folder):
    import os
    sf = os.path.join(data_root, folder)
    assert_same(shop.page_views_running(spark, sf), duck(sf), shop.PAGE_VIEWS_RUNNING_SQL)
    assert_same(shop.unique_visitors_running(spark, sf), duck(sf), shop.UNIQUE_VISITORS_RUNNING_SQL)


def test_generated_feeds_are_reproducible(spark):
    from eventlens.sources import generated
    a = generated.generate_sensor(spark, 500, seed=3, partitions=4).collect()
    b = generated.generate_sensor(spark, 500, seed=3, partitions=2).collect()
    assert sorted(a) == sorted(b)
    assert all(0 <= r.vc < 100 for r in a) and len({r.id for r in a}) > 100
    m = generated.generate_marketing(spark, 300, seed=1)
    assert {r.channel for r in m.collect()} <= set(generated.CHANNELS)


def test_flat_map_with_setup_runs_teardown(spark):
    from eventlens.operators.transforms import flat_map_with_setup
    df = spark.range(10).selectExpr("id AS seq", "concat('w', id) AS word")
    out = flat_map_with_setup(df, lambda: {"prefix": ">"}, lambda ctx, pdf: pdf.assign(word=ctx["prefix"] + pdf["word"]),
                              lambda ctx: None, "seq long, word string")
    assert sorted(r.word for r in out.collect())[0] == ">w0"
