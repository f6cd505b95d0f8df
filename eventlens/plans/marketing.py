"""App-store marketing jobs over ``marketing_log`` (``ts`` in epoch milliseconds).

Channel and behaviour are grouped as two separate columns, compared exactly
as stored, with null as its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import tumbling_start
from eventlens.operators.counts import count_by
from eventlens.sources.logs import read_log, records

HOUR_MS = 3_600_000
DAY_MS = 86_400_000

MARKETING_BY_CHANNEL_SQL = """
SELECT channel, behavior, COUNT(*) AS events
FROM (SELECT DISTINCT seq, channel, behavior FROM marketing_log) t
GROUP BY channel, behavior
"""

MARKETING_BY_BEHAVIOR_SQL = """
SELECT behavior, COUNT(*) AS events
FROM (SELECT DISTINCT seq, behavior FROM marketing_log) t
GROUP BY behavior
"""

MARKETING_BY_CHANNEL_HOURLY_SQL = """
SELECT channel, behavior, CAST(floor(ts / 3600000) * 3600000 AS BIGINT) AS window_start,
       CAST(floor(ts / 3600000) * 3600000 + 3600000 AS BIGINT) AS window_end, COUNT(*) AS events
FROM (SELECT DISTINCT seq, channel, behavior, ts FROM marketing_log) t
GROUP BY 1, 2, 3, 4
"""


def marketing_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per (channel, behavior)."""
    events = records(spark, base_dir, "marketing_log", "channel", "behavior")
    return count_by(events, ["channel", "behavior"], "events")


def marketing_by_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per behavior over all channels."""
    return count_by(records(spark, base_dir, "marketing_log", "behavior"), ["behavior"], "events")


def marketing_by_channel_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per channel, behavior and epoch-aligned hour (window bounds in milliseconds)."""
    events = records(spark, base_dir, "marketing_log", "channel", "behavior", "ts")
    return (events.withColumn("window_start", tumbling_start("ts", HOUR_MS))
            .groupBy("channel", "behavior", "window_start")
            .agg(F.count(F.lit(1)).alias("events"))
            .select("channel", "behavior", "window_start",
                    (F.col("window_start") + HOUR_MS).alias("window_end"), "events"))


CHANNEL_RETENTION_SQL = """
WITH r AS (SELECT user_id, behavior, channel, {'t': ts, 's': seq} AS place FROM marketing_log),
     i AS (SELECT user_id, min(place) AS place, arg_min({'c': channel}, place).c AS channel
           FROM r WHERE behavior = 'install' GROUP BY user_id),
     l AS (SELECT user_id, min(r.place).t AS ts FROM r JOIN i USING (user_id)
           WHERE behavior = 'uninstall' AND r.place > i.place GROUP BY user_id),
     u AS (SELECT i.channel, l.ts IS NOT NULL AS gone,
                  (coalesce(l.ts, (SELECT max(ts) FROM marketing_log)) - i.place.t) // 86400000 AS day
           FROM i LEFT JOIN l USING (user_id)),
     d AS (SELECT DISTINCT channel, day FROM u WHERE gone),
     n AS (SELECT d.channel, d.day, count(*) AS at_risk, count(*) FILTER (gone AND u.day = d.day) AS lost
           FROM d JOIN u ON d.channel IS NOT DISTINCT FROM u.channel AND u.day >= d.day GROUP BY d.channel, d.day)
SELECT channel, day, at_risk, lost,
       product(1 - lost / at_risk) OVER (PARTITION BY channel ORDER BY day) AS kept FROM n
"""


def channel_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of users who still keep the app, per store and number of days since they installed it.

    A user leaves with the first uninstall after the first install. Users who
    never left count for as long as the log has watched them (a product-limit
    estimate). Both places are minima that each task takes before the shuffle;
    the running sums see one row per store and day.
    """
    events = read_log(spark, base_dir, "marketing_log").select(
        "user_id", "behavior", "channel", F.struct("ts", "seq").alias("at"))
    installs = events.filter("behavior = 'install'").groupBy("user_id").agg(
        F.min(F.struct("at", "channel")).alias("install"))
    removals = events.filter("behavior = 'uninstall'").select("user_id", "at")
    losses = (removals.join(installs, "user_id").filter(F.col("at") > F.col("install.at"))
              .groupBy("user_id").agg(F.min("at.ts").alias("lost_ts")))
    last_ts = read_log(spark, base_dir, "marketing_log").agg(F.max("ts")).scalar()
    watched = F.coalesce("lost_ts", last_ts) - F.col("install.at.ts")
    ages = (installs.join(losses, "user_id", "left")
            .groupBy(F.col("install.channel").alias("channel"), F.floor(watched / DAY_MS).alias("day"))
            .agg(F.count(F.lit(1)).alias("users"), F.count("lost_ts").alias("lost")))
    by_day = Window.partitionBy("channel").orderBy("day")
    older = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = ages.withColumn("at_risk", F.sum("users").over(older)).filter("lost > 0")
    kept = F.product(1 - F.col("lost") / F.col("at_risk")).over(by_day)
    return at_risk.select("channel", "day", "at_risk", "lost", kept.alias("kept"))
