"""Typed event logs: declared schemas, reading, and one-row-per-record views.

Every log carries ``seq``, the arrival position on one clock shared by all
logs. A record delivered twice appears twice with the same ``seq`` and
identical values, so ``seq`` identifies a record.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schema of each raw log, in the collectors' field order after seq.
LOG_SCHEMAS = {
    "user_behavior": "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts bigint",
    "sensor_log": "seq bigint, id string, ts bigint, vc int, arrival_ts timestamp",
    "marketing_log": "seq bigint, user_id bigint, behavior string, channel string, ts bigint",
    "ad_click_log": "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts bigint",
    "login_log": "seq bigint, user_id bigint, ip string, event_type string, ts bigint",
    "order_log": "seq bigint, order_id bigint, event_type string, tx_id string, ts bigint",
    "receipt_log": "seq bigint, tx_id string, pay_channel string, ts bigint",
    "word_lines": "seq bigint, line string, arrival_ts timestamp",
    "landing_lines": "seq bigint, source string, line string",
}

# Unit of ``ts`` per log; marketing events are stamped in milliseconds.
TS_UNIT = {name: "s" for name in LOG_SCHEMAS}
TS_UNIT["marketing_log"] = "ms"


def log_path(base_dir: str, name: str) -> str:
    """Location of a log inside a table folder (one Parquet dataset per log)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_log(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw log with its declared schema (copies included)."""
    return spark.read.schema(LOG_SCHEMAS[name]).parquet(log_path(base_dir, name))


def read_log_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of one log as a stream, picking up new files."""
    reader = spark.readStream.schema(LOG_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def distinct_records(df: DataFrame, *cols: str) -> DataFrame:
    """One row per record: drop repeated deliveries, which share ``seq``.

    ``cols`` prunes the columns first, so only they travel through the
    shuffle. Copies are equal in every column, so rows are compared whole:
    a filter applied afterwards then reaches the file scan, before the
    shuffle. The shuffle is never skewed: a ``seq`` has few copies.
    """
    if cols:
        keep = ["seq"] + [c for c in cols if c != "seq"]
        df = df.select(*keep)
    return df.distinct()


def records(spark: SparkSession, base_dir: str, name: str, *cols: str) -> DataFrame:
    """Read a log and keep one row per record, with only ``cols`` (all when empty)."""
    return distinct_records(read_log(spark, base_dir, name), *cols)


def event_time(ts_col: str = "ts", unit: str = "s"):
    """Event time as a timestamp from epoch seconds or milliseconds."""
    if unit == "ms":
        return F.timestamp_millis(F.col(ts_col))
    return F.timestamp_seconds(F.col(ts_col))
