"""Timer-style alerts: a deadline armed by a rise fires unless a flat or falling reading comes first.

Per key, readings in (time, id) order. A reading is a rise when it is the
key's first or higher than the previous one. A rise arms a deadline
``time + duration`` only when none is pending; a flat or falling reading
cancels it; a pending deadline fires before a reading at or after it, and
at the end of input.

A flat or falling reading always leaves nothing pending, so each maximal run
of rises starts fresh and is independent of the others. The blocked scan
finds the runs (previous level, then a running count of non-rises); each run
together with the reading that ends it is handled by a small pandas
function: the first rise arms, and while a later rise of the run comes at or
after the deadline, the deadline fires and that rise arms the next one. A
strictly rising run has at most as many readings as there are distinct
levels, so a batch of runs stays small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import Step, scan
from eventlens.session import ship_package

ALERT_SCHEMA = "key string, alert_ts bigint, armed_seq bigint"


def _frame(key, alerts: list[int], armed: list[int]) -> pd.DataFrame:
    return pd.DataFrame({"key": pd.Series([key] * len(alerts), dtype=object),
                         "alert_ts": pd.Series(alerts, dtype="int64"),
                         "armed_seq": pd.Series(armed, dtype="int64")})


def _arms(t: np.ndarray, end_t: int | None, duration: int) -> list[int]:
    """Indexes of the rises of one run whose deadline fires."""
    fired = []
    i = 0
    while i < len(t):
        deadline = int(t[i]) + duration
        j = int(np.searchsorted(t, deadline, side="left"))
        if j < len(t):
            fired.append(i)
            i = j
            continue
        if end_t is None or end_t >= deadline:
            fired.append(i)
        break
    return fired


def _fire_runs(duration: int):
    def fire(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_run", "t", "seq"])
        runs = pdf["_run"].to_numpy()
        rise = pdf["rise"].to_numpy(dtype=bool)
        t = pdf["t"].to_numpy(dtype=np.int64)
        seqs = pdf["seq"].to_numpy(dtype=np.int64)
        starts = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
        stops = np.r_[starts[1:], len(pdf)]
        alerts, armed = [], []
        for a, b in zip(starts, stops):
            idx = a + np.flatnonzero(rise[a:b])
            if len(idx) == 0:
                continue
            ends = a + np.flatnonzero(~rise[a:b])
            end_t = int(t[ends[0]]) if len(ends) else None
            for i in _arms(t[idx], end_t, duration):
                alerts.append(int(t[idx[i]]) + duration)
                armed.append(int(seqs[idx[i]]))
        return _frame(pdf["key"].iloc[0] if len(pdf) else None, alerts, armed)

    return fire


def rising_alerts(df: DataFrame, key: str, value: str, time: str, id_col: str, duration: int,
                  runs_per_group: int = 4096, context_col: str | None = None, **kw) -> DataFrame:
    """Alerts (key, alert_ts, armed_seq) for levels that keep rising for ``duration`` time units.

    Consecutive runs of a key are handed to the pandas function in batches of
    ``runs_per_group``, so one call handles many short runs. Rows flagged
    true in ``context_col`` only supply the previous level: they never arm
    a deadline (a stream resumes from such a carried reading).
    """
    ship_package(df.sparkSession)
    order = [time, id_col]
    d = scan(df, [key], order, [Step("_prev", "prev", F.col(value))], keep_block=True, dedupe_on=id_col, **kw)
    rise = F.col("_prev").isNull() | (F.col(value) > F.col("_prev"))
    if context_col:
        rise = rise & ~F.coalesce(F.col(context_col), F.lit(False))
    d = d.withColumn("_rise", rise)
    d = scan(d, [key], order, [Step("_falls", "count", F.when(~F.col("_rise"), F.lit(1)))], blocked=True,
             dedupe_on=None)
    run = F.when(F.col("_rise"), F.col("_falls")).otherwise(F.col("_falls") - 1)
    rows = d.select(F.col(key).alias("key"), run.alias("_run"), F.col(time).cast("bigint").alias("t"),
                    F.col(id_col).cast("bigint").alias("seq"), F.col("_rise").alias("rise"))
    batch = F.floor(F.col("_run") / F.lit(runs_per_group))
    return rows.groupBy("key", batch.alias("_batch")).applyInPandas(_fire_runs(duration), ALERT_SCHEMA)
