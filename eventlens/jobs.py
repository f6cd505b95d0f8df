"""Every batch job by name: a function of (SparkSession, logs folder) returning a DataFrame."""

from __future__ import annotations

from eventlens.plans import ads, delivery, gauges, landing, logins, marketing, payments, shop, text

JOBS = {
    f.__name__: f
    for f in [
        ads.ad_clicks_by_province, ads.ad_clicks_by_province_hourly, ads.map_project,
        shop.page_views, shop.unique_visitors, shop.filter_rows, shop.hourly_page_views,
        shop.hourly_unique_visitors, shop.unique_visitors_approx, shop.hourly_top_items,
        shop.page_views_running, shop.unique_visitors_running,
        marketing.marketing_by_channel, marketing.marketing_by_behavior, marketing.marketing_by_channel_hourly,
        gauges.rolling_max, gauges.rolling_max_by, gauges.rolling_reduce, gauges.running_sum, gauges.running_avg,
        gauges.running_top_k, gauges.jump_alert, gauges.side_output, gauges.key_by, gauges.keyed_process,
        gauges.shuffle_rows, gauges.rebalance_rows, gauges.source_collection, gauges.window_tumbling_event,
        gauges.window_sliding_event, gauges.window_reduce, gauges.window_aggregate, gauges.window_process,
        gauges.window_apply, gauges.window_session_event, gauges.window_session_dynamic,
        gauges.window_session_dynamic_errors, gauges.window_count_tumbling, gauges.window_count_sliding,
        gauges.late_data_drop, gauges.watermark_bounded, gauges.watermark_monotonic,
        gauges.window_sliding_arrival, gauges.window_session_arrival, gauges.rising_alert,
        text.word_count, text.flat_map_split, text.word_count_running, text.window_tumbling_arrival,
        landing.ingest_delimited, landing.process_rows, landing.union_all,
        payments.reconcile_payments, payments.unmatched_payments, payments.connect_streams,
        payments.order_timeouts,
        logins.login_failure_bursts, logins.pattern_single, logins.pattern_next, logins.pattern_within,
        logins.pattern_not_next, logins.pattern_followed_by, logins.pattern_select, logins.pattern_timeouts,
        logins.pattern_followed_by_any, logins.pattern_times, logins.pattern_times_range,
        logins.pattern_one_or_more, logins.pattern_times_or_more, logins.pattern_consecutive,
        logins.pattern_combinations, logins.pattern_optional, logins.pattern_greedy, logins.pattern_group,
        logins.pattern_sequence, gauges.rolling_fold, gauges.flat_stretches, shop.purchase_funnel, payments.settlement_delay,
        ads.billable_clicks, marketing.channel_retention, shop.bought_together, gauges.watermark_tradeoff, gauges.hourly_levels,
        delivery.sink_topic_json, delivery.sink_kv_set, delivery.sink_kv_hash, delivery.sink_search_index,
    ]
}
