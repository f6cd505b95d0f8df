"""Rules that small logs, made up for these tests, show best."""

from eventlens.operators.transforms import keep_listed
from eventlens.plans import delivery, gauges, shop
from eventlens.plans.logins import pattern_single
from eventlens.sources.logs import LOG_SCHEMAS


def _sensor(spark, folder, rows):
    spark.createDataFrame(rows, LOG_SCHEMAS["sensor_log"]).write.parquet(f"{folder}/sensor_log.parquet")
    return str(folder)


def test_filters_reach_the_file_scan(spark, sf_small):
    for frame in (shop.page_views(spark, sf_small), gauges.source_collection(spark, sf_small), pattern_single(spark, sf_small)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "PushedFilters: [" in plan and "PushedFilters: []" not in plan


def test_a_long_list_keeps_the_columns(spark, sf_small):
    ids = [f"sensor_{i}" for i in range(1500)]
    assert gauges.source_collection(spark, sf_small, ids).columns == gauges.source_collection(spark, sf_small, ids[:2]).columns
    assert keep_listed(spark.range(3), "id", []).count() == 0


def test_level_differences_beyond_int(spark, tmp_path):
    folder = _sensor(spark, tmp_path, [(1, "g", 1, 2147483647, None), (2, "g", 2, -5, None)])
    assert [row.seq for row in gauges.jump_alert(spark, folder).collect()] == [2]
    outputs = gauges.side_outputs(spark, folder)
    assert outputs["main"].count() == 2
    assert [row.seq for row in outputs["alert"].collect()] == [2]


def test_labels_stay_strings(spark, tmp_path):
    folder = _sensor(spark, tmp_path, [(1, "g", 1, 5, None)])
    assert {row.label for row in delivery.sink_labelled(spark, folder, ("007", "x")).collect()} == {"007", "x"}
