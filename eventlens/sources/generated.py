"""Seeded synthetic feeds, generated in parallel by Spark.

Every field is a hash of the row number and the seed, so a run is
reproducible, any partition can be recomputed alone, and the same rows can
be produced by other engines from the same rule. Batch tables come from
``spark.range``; streams from the ``rate-micro-batch`` source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Marketing channels and behaviours of the generated feed.
CHANNELS = ["app_store", "play_store", "huawei_store", "xiaomi_store", "oppo_store", "vivo_store", "web"]
BEHAVIORS = ["download", "install", "update", "uninstall"]


def _pick(h: Column, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(h, F.lit(len(values))) + 1).cast("int"))


def _h(n: Column, seed: int, salt: int) -> Column:
    return F.xxhash64(n, F.lit(seed), F.lit(salt))


def sensor_rows(n: Column, seed: int, ids: int = 1000, start_ms: int = 0, step_ms: int = 1) -> list[Column]:
    """Columns (id, ts, vc) for row number ``n``: ``ids`` gauges, levels 0-99, ts in milliseconds."""
    return [F.concat(F.lit("sensor_"), (F.pmod(_h(n, seed, 1), F.lit(ids)) + 1).cast("string")).alias("id"),
            (F.lit(start_ms) + n * F.lit(step_ms)).cast("bigint").alias("ts"),
            F.pmod(_h(n, seed, 2), F.lit(100)).cast("int").alias("vc")]


def marketing_rows(n: Column, seed: int, users: int = 1_000_000, start_ms: int = 0, step_ms: int = 1
                   ) -> list[Column]:
    """Columns (user_id, behavior, channel, ts) for row number ``n``; ts in milliseconds."""
    return [(F.pmod(_h(n, seed, 3), F.lit(users)) + 1).cast("bigint").alias("user_id"),
            _pick(_h(n, seed, 4), BEHAVIORS).alias("behavior"),
            _pick(_h(n, seed, 5), CHANNELS).alias("channel"),
            (F.lit(start_ms) + n * F.lit(step_ms)).cast("bigint").alias("ts")]


def generate_sensor(spark: SparkSession, rows: int, seed: int = 0, partitions: int | None = None, **kw) -> DataFrame:
    """``rows`` synthetic gauge readings with ``seq`` = row number."""
    r = spark.range(0, rows, 1, partitions)
    return r.select(F.col("id").alias("seq"), *sensor_rows(F.col("id"), seed, **kw))


def generate_marketing(spark: SparkSession, rows: int, seed: int = 0, partitions: int | None = None,
                       **kw) -> DataFrame:
    """``rows`` synthetic marketing events with ``seq`` = row number."""
    r = spark.range(0, rows, 1, partitions)
    return r.select(F.col("id").alias("seq"), *marketing_rows(F.col("id"), seed, **kw))


def stream_sensor(spark: SparkSession, rows_per_batch: int, seed: int = 0, **kw) -> DataFrame:
    """An unbounded stream of synthetic gauge readings, ``rows_per_batch`` per micro-batch."""
    r = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    return r.select(F.col("value").alias("seq"), *sensor_rows(F.col("value"), seed, **kw))
