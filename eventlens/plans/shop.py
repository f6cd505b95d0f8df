"""Shop click-stream jobs over ``user_behavior``.

A page view is a record whose ``behavior`` is exactly ``'pv'``: case and
white space are significant and null is not a page view. Every job counts a
record (a ``seq``) once, however often it was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import tumbling_start
from eventlens.operators.counts import approx_distinct_count, count_where, distinct_count
from eventlens.operators.scan import Step, scan
from eventlens.sources.logs import read_log, records

HOUR = 3600
PAGE_VIEW = "pv"

PAGE_VIEWS_SQL = """
SELECT COUNT(*) AS page_views
FROM (SELECT DISTINCT seq, behavior FROM user_behavior) t
WHERE behavior = 'pv'
"""

UNIQUE_VISITORS_SQL = """
SELECT COUNT(DISTINCT user_id) AS unique_visitors FROM user_behavior WHERE behavior = 'pv'
"""

FILTER_ROWS_SQL = """
SELECT DISTINCT seq, user_id, item_id, category_id, behavior, ts FROM user_behavior WHERE behavior = 'pv'
"""

HOURLY_PAGE_VIEWS_SQL = """
SELECT CAST(floor(ts / 3600) * 3600 AS BIGINT) AS window_start,
       CAST(floor(ts / 3600) * 3600 + 3600 AS BIGINT) AS window_end, COUNT(*) AS page_views
FROM (SELECT DISTINCT seq, behavior, ts FROM user_behavior) t
WHERE behavior = 'pv'
GROUP BY 1, 2
"""

HOURLY_UNIQUE_VISITORS_SQL = """
SELECT CAST(floor(ts / 3600) * 3600 AS BIGINT) AS window_start,
       CAST(floor(ts / 3600) * 3600 + 3600 AS BIGINT) AS window_end,
       COUNT(DISTINCT user_id) AS unique_visitors
FROM user_behavior WHERE behavior = 'pv'
GROUP BY 1, 2
"""

HOURLY_TOP_ITEMS_SQL = """
SELECT window_start, item_id, views, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT window_start, item_id, views, rank() OVER (PARTITION BY window_start ORDER BY views DESC) AS rnk
  FROM (
    SELECT CAST(floor(ts / 3600) * 3600 AS BIGINT) AS window_start, item_id, COUNT(*) AS views
    FROM (SELECT DISTINCT seq, item_id, behavior, ts FROM user_behavior) t
    WHERE behavior = 'pv' AND item_id IS NOT NULL
    GROUP BY 1, 2) v) r
WHERE rnk <= 3
"""


def is_page_view(col: str = "behavior"):
    return F.col(col) == F.lit(PAGE_VIEW)


def page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of page-view records in the click-stream."""
    views = records(spark, base_dir, "user_behavior", "behavior").filter(is_page_view())
    return count_where(views, F.lit(True), "page_views")


def unique_visitors(spark: SparkSession, base_dir: str, col: str = "user_id") -> DataFrame:
    """Exact number of distinct non-null ``col`` values among page views.

    ``col`` defaults to ``user_id``; ``item_id`` gives distinct viewed items.
    Repeated deliveries need no separate removal: they repeat a value.
    """
    views = read_log(spark, base_dir, "user_behavior").filter(is_page_view()).select(col)
    return distinct_count(views, col, name="unique_visitors")


def filter_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page-view records with all their columns unchanged."""
    return records(spark, base_dir, "user_behavior").filter(is_page_view())


def _hourly(df: DataFrame) -> DataFrame:
    return df.withColumn("window_start", tumbling_start("ts", HOUR))


def hourly_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per epoch-aligned hour of event time."""
    views = _hourly(records(spark, base_dir, "user_behavior", "behavior", "ts").filter(is_page_view()))
    return (views.groupBy("window_start").agg(F.count(F.lit(1)).alias("page_views"))
            .select("window_start", (F.col("window_start") + HOUR).alias("window_end"), "page_views"))


def _hourly_views(spark: SparkSession, base_dir: str) -> DataFrame:
    views = read_log(spark, base_dir, "user_behavior").filter(is_page_view())
    return _hourly(views.select("user_id", "ts"))


def hourly_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct non-null page-viewing users per hour; an hour of only anonymous views shows 0.

    Spark plans the distinct count as an aggregation on (hour, user) followed
    by a count per hour, so a busy hour is spread over many tasks.
    """
    views = _hourly_views(spark, base_dir)
    return (views.groupBy("window_start").agg(F.count_distinct("user_id").alias("unique_visitors"))
            .select("window_start", (F.col("window_start") + HOUR).alias("window_end"), "unique_visitors"))


def unique_visitors_approx(spark: SparkSession, base_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct page-viewing users per hour from fixed-size sketches.

    Each hour's estimate comes from an HLL sketch of 2^lg_config_k registers,
    so memory per hour is fixed however many users there are.
    """
    views = _hourly_views(spark, base_dir)
    est = approx_distinct_count(views, "user_id", ["window_start"], "visitors_estimate", lg_config_k)
    return est.select("window_start", (F.col("window_start") + HOUR).alias("window_end"), "visitors_estimate")


def top_k_per_group(df: DataFrame, group: str, measure: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly larger measure) is at most k.

    Spark plans the rank filter as a group limit applied before the shuffle,
    so each task forwards only its local top rows of a group.
    """
    w = Window.partitionBy(group).orderBy(F.col(measure).desc())
    return df.withColumn(rank_name, F.rank().over(w)).filter(F.col(rank_name) <= k)


def hourly_top_items(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The k most viewed items per hour, ties kept."""
    views = _hourly(records(spark, base_dir, "user_behavior", "item_id", "behavior", "ts")
                    .filter(is_page_view() & F.col("item_id").isNotNull()))
    per_item = views.groupBy("window_start", "item_id").agg(F.count(F.lit(1)).alias("views"))
    top = top_k_per_group(per_item, "window_start", "views", k)
    return top.select("window_start", "item_id", "views", F.col("rank").cast("int").alias("rank"))


PAGE_VIEWS_RUNNING_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) AS page_views
FROM (SELECT DISTINCT seq, behavior FROM user_behavior) t WHERE behavior = 'pv'
"""

UNIQUE_VISITORS_RUNNING_SQL = """
SELECT seq, SUM(CASE WHEN user_id IS NOT NULL AND rn = 1 THEN 1 ELSE 0 END)
            OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS unique_visitors
FROM (SELECT seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS rn
      FROM (SELECT DISTINCT seq, user_id, behavior FROM user_behavior) t WHERE behavior = 'pv') x
"""


def page_views_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each page view in arrival order, the page views so far (one update per view).

    A global running count: a blocked scan over seq ranges with the block
    totals carried forward, so no single task sees all rows.
    """
    views = read_log(spark, base_dir, "user_behavior").filter(is_page_view()).select("seq")
    return scan(views, [], ["seq"], [Step("page_views", "count", F.lit(1))]).select("seq", "page_views")


def unique_visitors_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each page view in arrival order, the distinct visitors so far.

    A view counts when it is its user's first (a per-user scan, which spreads
    a hot user over blocks); a global running sum of those flags follows.
    Anonymous views (null user) never count.
    """
    views = read_log(spark, base_dir, "user_behavior").select("seq", "user_id", "behavior").filter(is_page_view())
    known = scan(views.filter(F.col("user_id").isNotNull()).select("seq", "user_id"), ["user_id"], ["seq"],
                 [Step("_nth", "count", F.lit(1))])
    firsts = known.select("seq", (F.col("_nth") == 1).cast("int").alias("_first"))
    anonymous = views.filter(F.col("user_id").isNull()).select("seq", F.lit(0).alias("_first"))
    flags = firsts.unionByName(anonymous)
    d = scan(flags, [], ["seq"], [Step("unique_visitors", "sum", F.col("_first").cast("bigint"))])
    return d.select("seq", "unique_visitors")


PURCHASE_FUNNEL_SQL = """
WITH r AS (SELECT user_id, behavior, {'t': ts, 's': seq} AS place FROM user_behavior WHERE user_id IS NOT NULL),
     v AS (SELECT user_id, min(place) AS place FROM r WHERE behavior = 'pv' GROUP BY user_id),
     c AS (SELECT user_id, min(r.place) AS place FROM r JOIN v USING (user_id) WHERE behavior = 'cart' AND r.place > v.place GROUP BY user_id),
     b AS (SELECT DISTINCT user_id FROM r JOIN c USING (user_id) WHERE behavior = 'buy' AND r.place > c.place)
SELECT v.place.t - ((v.place.t % 86400) + 86400) % 86400 AS day_start, count(*) AS viewers, count(c.user_id) AS carters, count(b.user_id) AS buyers
FROM v LEFT JOIN c USING (user_id) LEFT JOIN b USING (user_id) GROUP BY 1
"""


def purchase_funnel(spark: SparkSession, base_dir: str, stages: tuple[str, ...] = ("pv", "cart", "buy"),
                    names: tuple[str, ...] = ("viewers", "carters", "buyers")) -> DataFrame:
    """Users who reach each stage after the one before it, per UTC day of their first stage.

    A stage's place is the earliest record of its kind after the user's place
    in the stage before: a minimum that every task takes before the shuffle. So
    a crawler's page views shrink to one row early, and no user's records are
    gathered. Repeated deliveries change no minimum.
    """
    rows = read_log(spark, base_dir, "user_behavior").filter("user_id is not null").select(
        "user_id", "behavior", F.struct("ts", "seq").alias("at"))
    reached = rows.filter(F.col("behavior") == stages[0]).groupBy("user_id").agg(F.min("at").alias("place"))
    day = F.col("place.ts") - F.pmod("place.ts", F.lit(86400))
    reached = reached.withColumn("day_start", day)
    counts = [reached.select("day_start", F.lit(0).alias("stage"))]
    for number, stage in enumerate(stages[1:], 1):
        later = rows.filter(F.col("behavior") == stage).join(reached, "user_id").filter(F.col("at") > F.col("place"))
        reached = later.groupBy("user_id").agg(F.min("at").alias("place"), F.first("day_start").alias("day_start"))
        counts.append(reached.select("day_start", F.lit(number).alias("stage")))
    users = counts[0]
    for more in counts[1:]:
        users = users.union(more)
    return users.groupBy("day_start").agg(*(F.count_if(F.col("stage") == i).alias(name) for i, name in enumerate(names)))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_behavior
           WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL),
     c AS (SELECT item_id, count(*) AS buyers FROM b GROUP BY item_id),
     p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS buyers_both
           FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id < y.item_id GROUP BY 1, 2)
SELECT item_a, item_b, buyers_both, ca.buyers AS buyers_a, cb.buyers AS buyers_b,
       buyers_both::DOUBLE * (SELECT count(DISTINCT user_id) FROM b) / (ca.buyers::DOUBLE * cb.buyers) AS lift
FROM p JOIN c ca ON ca.item_id = item_a JOIN c cb ON cb.item_id = item_b
"""


def bought_together(spark: SparkSession, base_dir: str, items_per_part: int = 2000) -> DataFrame:
    """Pairs of items with common buyers, and how much likelier a buyer of one is to buy the other.

    The work is one row for each pair that a user bought, added up in each task
    before the shuffle. A user with more than ``items_per_part`` items is dealt
    over several parts: an item stays in its own part on one side and visits
    all parts on the other, so no task has to pair all that one user bought.
    """
    buys = (read_log(spark, base_dir, "user_behavior")
            .filter("behavior = 'buy' and user_id is not null and item_id is not null")
            .select("user_id", "item_id").distinct())
    buyers = buys.groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers"))
    users = buys.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / items_per_part).cast("int").alias("parts"))
    dealt = buys.join(buyers, "item_id").join(users, "user_id")
    own = F.pmod(F.xxhash64("item_id"), F.col("parts")).cast("int")
    a = dealt.select("user_id", own.alias("part"), F.col("item_id").alias("item_a"), F.col("buyers").alias("buyers_a"))
    b = dealt.select("user_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                     F.col("item_id").alias("item_b"), F.col("buyers").alias("buyers_b"))
    pairs = (a.join(b, ["user_id", "part"]).filter("item_a < item_b")
             .groupBy("item_a", "item_b", "buyers_a", "buyers_b").agg(F.count(F.lit(1)).alias("buyers_both")))
    n = users.agg(F.count(F.lit(1)).cast("double")).scalar()
    lift = F.col("buyers_both") * n / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return pairs.select("item_a", "item_b", "buyers_both", "buyers_a", "buyers_b", lift.alias("lift"))
