"""Keyed time windows, sessions, count windows and watermark lateness.

Time windows are epoch-aligned and half-open, ``[start, end)``; empty
windows produce no row. Integer-time windows work on epoch numbers so that
results stay exact; timestamp windows use Spark's ``window`` function.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import sliding_starts, tumbling_start
from eventlens.operators.scan import Step, positions, scan
from eventlens.session import ship_package


def tumbling(df: DataFrame, keys: list[str], ts: str, size: int, aggs: list[Column]) -> DataFrame:
    """Aggregates per key and tumbling window [w, w + size) of an integer time column."""
    return (df.withColumn("window_start", tumbling_start(ts, size))
            .groupBy(*keys, "window_start").agg(*aggs)
            .withColumn("window_end", F.col("window_start") + F.lit(size)))


def sliding(df: DataFrame, keys: list[str], ts: str, size: int, slide: int, aggs: list[Column]) -> DataFrame:
    """Aggregates per key and sliding window [s, s + size), s a multiple of ``slide``.

    Each row is copied into the ceil(size / slide) or fewer windows that hold it.
    """
    return (df.withColumn("window_start", F.explode(sliding_starts(ts, size, slide)))
            .groupBy(*keys, "window_start").agg(*aggs)
            .withColumn("window_end", F.col("window_start") + F.lit(size)))


def time_windows(df: DataFrame, keys: list[str], time_col: str, size: str, slide: str | None,
                 aggs: list[Column]) -> DataFrame:
    """Aggregates per key and epoch-aligned window of a timestamp column (Spark's ``window``)."""
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (df.groupBy(*keys, win.alias("w")).agg(*aggs)
            .withColumn("window_start", F.col("w.start"))
            .withColumn("window_end", F.col("w.end")).drop("w"))


def sessions(df: DataFrame, keys: list[str], start: Column, end: Column, order: list[str],
             aggs: list[Column], consumed: tuple[str, ...] = (), **kw) -> DataFrame:
    """Merge each row's span [start, end) with overlapping or touching spans of its key.

    Rows are scanned per key in ``order`` (which must sort by ``start``). A
    row opens a new session when its start is beyond the largest end of all
    earlier rows; the session is then named by its first row's start. Both
    running values use the blocked scan, so a key with many rows is spread
    over many tasks, and the final grouping per session is pre-aggregated
    inside each task. Output: keys, ``session_start``, ``session_end`` (the
    largest end) and ``aggs``. ``consumed`` names input columns used only to
    build ``start`` / ``end``; they are dropped once those are computed.
    """
    d = df.withColumn("_start", start).withColumn("_end", end).drop(*consumed)
    d = scan(d, keys, order, [Step("_end_before", "max_before", F.col("_end"))], keep_block=True, **kw)
    opens = F.col("_end_before").isNull() | (F.col("_start") > F.col("_end_before"))
    # Helper columns are dropped before the second scan, so both scans read
    # the same columns and share one shuffle.
    d = d.withColumn("_opens", F.when(opens, F.col("_start"))).drop("_end_before", "_start")
    d = scan(d, keys, order, [Step("session_start", "max", F.col("_opens"))], blocked=True, dedupe_on=None)
    return (d.groupBy(*keys, "session_start")
            .agg(F.max("_end").alias("session_end"), *aggs))


def count_windows_tumbling(df: DataFrame, keys: list[str], order: list[str], size: int,
                           aggs: list[Column], **kw) -> DataFrame:
    """Windows of ``size`` consecutive rows per key; an incomplete last window is not emitted.

    Output: keys, ``window_no`` (1-based), ``first_seq``, ``last_seq`` and aggs.
    """
    d = positions(df, keys, order, "_pos", **kw)
    d = d.withColumn("window_no", F.floor((F.col("_pos") - 1) / F.lit(size)).cast("bigint") + 1)
    return (d.groupBy(*keys, "window_no")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"), *aggs)
            .filter(F.col("_n") == size).drop("_n"))


def count_windows_sliding(df: DataFrame, keys: list[str], order: list[str], size: int, slide: int,
                          aggs: list[Column], **kw) -> DataFrame:
    """On every ``slide``-th row of a key, aggregate its last ``size`` rows (fewer at the start).

    Each row is copied to the at most ceil(size / slide) firings that include
    it, then grouped per firing, so no group exceeds ``size`` rows.
    Output: keys, ``last_seq``, ``readings`` and aggs.
    """
    d = positions(df, keys, order, "_pos", **kw)
    first_fire = F.ceil(F.col("_pos") / F.lit(slide)).cast("bigint") * F.lit(slide)
    last_fire = F.floor((F.col("_pos") + F.lit(size - 1)) / F.lit(slide)).cast("bigint") * F.lit(slide)
    d = d.withColumn("_fire", F.explode(F.sequence(first_fire, last_fire, F.lit(slide).cast("bigint"))))
    return (d.groupBy(*keys, "_fire")
            .agg(F.max("_pos").alias("_top"), F.max_by("seq", "_pos").alias("last_seq"),
                 F.count(F.lit(1)).alias("readings"), *aggs)
            .filter(F.col("_top") == F.col("_fire")).drop("_top", "_fire"))


def watermark_before(df: DataFrame, ts: str, order: list[str], name: str = "watermark_ts", **kw) -> DataFrame:
    """Largest ``ts`` among rows earlier in ``order`` (all keys share one watermark).

    Computed as a global running maximum over blocks of the order column.
    """
    return scan(df, [], order, [Step(name, "max_before", F.col(ts))], **kw)


def late_rows(df: DataFrame, ts: str, size: int, delay: int, order: list[str],
              name: str = "watermark_ts", **kw) -> DataFrame:
    """Rows whose tumbling window [w, w + size) closed before they arrived.

    A row is late when an earlier-arriving row has ts >= w + size + delay.
    Adds ``window_start`` and the watermark column.
    """
    d = watermark_before(df, ts, order, name, **kw).withColumn("window_start", tumbling_start(ts, size))
    return d.filter(F.col(name) >= F.col("window_start") + F.lit(size + delay))


def on_time_rows(df: DataFrame, ts: str, size: int, delay: int, order: list[str], **kw) -> DataFrame:
    """Rows that arrive before their tumbling window closed under the shared watermark."""
    d = watermark_before(df, ts, order, "_wm", **kw).withColumn("window_start", tumbling_start(ts, size))
    late = F.col("_wm") >= F.col("window_start") + F.lit(size + delay)
    return d.filter(F.col("_wm").isNull() | ~late).drop("_wm")


def apply_per_window(df: DataFrame, keys: list[str], ts: str, size: int,
                     func: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run a pandas function over whole (key, tumbling window) groups.

    Rows get ``window_start`` and ``window_end`` columns. Rows are hash
    partitioned by (keys, window) and sorted inside each partition, so a
    window never spans partitions; each call of ``func`` receives one or more
    complete windows (a window cut by an Arrow batch boundary is held back
    and joined to the next batch). A function that must see one window at a
    time can be wrapped with ``one_window_at_a_time``. A window holds one
    key's rows of one window length, so no call grows with the data.
    """
    ship_package(df.sparkSession)
    group = [*keys, "window_start"]
    d = df.withColumn("window_start", tumbling_start(ts, size)).withColumn(
        "window_end", F.col("window_start") + F.lit(size))
    d = d.repartition(*[F.col(c) for c in group]).sortWithinPartitions(*group, ts)

    def run(batches):
        held = None
        for pdf in batches:
            if held is not None:
                pdf = pd.concat([held, pdf], ignore_index=True)
            last = pdf[group].iloc[-1]
            tail = (pdf[group] == last).all(axis=1)
            held = pdf[tail]
            if (~tail).any():
                yield func(pdf[~tail])
        if held is not None and len(held):
            yield func(held)

    return d.mapInPandas(run, schema)


def one_window_at_a_time(func: Callable[[pd.DataFrame], pd.DataFrame], keys: list[str]):
    """Adapt a function of exactly one window's rows to ``apply_per_window``."""
    def per_call(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = [func(g) for _, g in pdf.groupby([*keys, "window_start"], sort=True)]
        return pd.concat(parts, ignore_index=True) if parts else pdf.iloc[0:0]
    return per_call
