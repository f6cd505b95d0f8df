"""Ad-click jobs over ``ad_click_log``.

The flagship job counts clicks per (province, ad). Provinces are compared
exactly as stored, a null province is its own group, and the two fields stay
separate grouping columns (a joined "province_ad" string could collide).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import tumbling_start
from eventlens.operators.counts import count_by
from eventlens.operators.ordered import Fold, fold_rows
from eventlens.sources.logs import records

HOUR = 3600
DAY = 86_400

AD_CLICKS_BY_PROVINCE_SQL = """
SELECT province, ad_id, COUNT(*) AS clicks
FROM (SELECT DISTINCT seq, province, ad_id FROM ad_click_log) t
GROUP BY province, ad_id
"""

AD_CLICKS_BY_PROVINCE_HOURLY_SQL = """
SELECT province, ad_id, CAST(floor(ts / 3600) * 3600 AS BIGINT) AS window_start,
       CAST(floor(ts / 3600) * 3600 + 3600 AS BIGINT) AS window_end, COUNT(*) AS clicks
FROM (SELECT DISTINCT seq, province, ad_id, ts FROM ad_click_log) t
GROUP BY 1, 2, 3, 4
"""

MAP_PROJECT_SQL = "SELECT DISTINCT seq, province, ad_id FROM ad_click_log"


def clicks_by_province(clicks: DataFrame) -> DataFrame:
    """Clicks per (province, ad_id) over one-row-per-record click data."""
    return count_by(clicks, ["province", "ad_id"], "clicks")


def ad_clicks_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per province and ad over the whole click log, each record once."""
    return clicks_by_province(records(spark, base_dir, "ad_click_log", "province", "ad_id"))


def ad_clicks_by_province_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per province, ad and epoch-aligned hour of event time."""
    clicks = records(spark, base_dir, "ad_click_log", "province", "ad_id", "ts")
    start = tumbling_start("ts", HOUR)
    return (clicks.withColumn("window_start", start)
            .groupBy("province", "ad_id", "window_start")
            .agg(F.count(F.lit(1)).alias("clicks"))
            .select("province", "ad_id", "window_start",
                    (F.col("window_start") + HOUR).alias("window_end"), "clicks"))


def map_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click mapped to its grouping fields (seq, province, ad_id), one row per record."""
    return records(spark, base_dir, "ad_click_log", "province", "ad_id").select("seq", "province", "ad_id")


BILLABLE_CLICKS_SQL = """
WITH RECURSIVE clicks AS (SELECT DISTINCT seq, user_id, ad_id, ts FROM ad_click_log),
     charged(user_id, ad_id, ts) AS (
       SELECT user_id, ad_id, min(ts) FROM clicks GROUP BY user_id, ad_id
       UNION ALL
       SELECT c.user_id, c.ad_id, min(c.ts) FROM charged l JOIN clicks c
         ON c.user_id = l.user_id AND c.ad_id = l.ad_id AND c.ts >= l.ts + 600
       GROUP BY c.user_id, c.ad_id),
     days AS (SELECT ts, ad_id, 1 AS clicks, 0 AS billable FROM clicks
              UNION ALL SELECT ts, ad_id, 0, 1 FROM charged)
SELECT CAST(floor(ts / 86400) * 86400 AS BIGINT) AS day_start, ad_id,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(billable) AS BIGINT) AS billable
FROM days GROUP BY 1, 2
"""


def billable_clicks(spark: SparkSession, base_dir: str, interval: int = 600, **kw) -> DataFrame:
    """Clicks per UTC day and ad, and how many of them to charge for.

    A user's click on an ad is charged if none was charged in the ``interval``
    seconds before it; free clicks don't restart the wait. Clicks of one second
    are counted together first, so a click bot adds at most a row a second to
    the pass that follows each user and ad through time. ``kw`` goes to
    ``fold_rows``.
    """
    clicks = records(spark, base_dir, "ad_click_log", "user_id", "ad_id", "ts")
    seconds = clicks.groupBy("user_id", "ad_id", "ts").agg(F.count(F.lit(1)).alias("n"))

    def charge(click) -> tuple:
        return click.ts, click.n, 1 if interval > 0 else click.n

    def follow(state, click) -> tuple:
        return charge(click) if click.ts >= state[0] + interval else (state[0], click.n, 0)

    rule = Fold("charged_ts bigint, clicks bigint, billable bigint", start=charge, step=follow)
    charged = fold_rows(seconds, ["user_id", "ad_id"], ["ts"], rule, **kw)
    return (charged.groupBy(tumbling_start("ts", DAY).alias("day_start"), "ad_id")
            .agg(F.sum("clicks").alias("clicks"), F.sum("billable").alias("billable")))
