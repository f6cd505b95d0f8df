"""Keyed counts and distinct counts.

Grouped counts use Spark's partial (map-side) aggregation, so a hot key is
combined inside each task before the shuffle and never lands whole on one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per combination of ``keys``; nulls form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_where(df: DataFrame, cond: Column, name: str = "count") -> DataFrame:
    """One row: the number of rows satisfying ``cond`` (null counts as false)."""
    return df.agg(F.count(F.when(cond, F.lit(1))).alias(name))


def distinct_count(df: DataFrame, col: str, keys: list[str] | None = None, name: str = "distinct") -> DataFrame:
    """Exact number of distinct non-null values of ``col``, overall or per key.

    Spark plans this as an aggregation on (keys, value), which removes repeats
    with a shuffle spread over the values, followed by a count per key.
    """
    agg = F.count_distinct(F.col(col)).alias(name)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def approx_distinct_count(df: DataFrame, col: str, keys: list[str], name: str = "estimate",
                          lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct non-null values per key with a fixed-size HLL sketch.

    Each task builds sketches of at most 2^lg_config_k registers per key and
    only sketches are shuffled. With lg_config_k = 14 the relative standard
    error is about 0.8%; small counts are exact.
    """
    return df.groupBy(*keys).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k)), F.lit(0))
        .cast("double").alias(name)
    )
